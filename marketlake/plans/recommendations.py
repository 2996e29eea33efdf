"""Products for each person, from what similar buyers bought.

Buyers and products get a few numbers each by matrix factorisation of who
bought what, so that buyers with similar purchases have similar numbers.
Buyers are clustered by them, and each cluster has its list of best-selling
products. A person gets the first products of the cluster's list that the
person does not have yet, and after those the best sellers overall.

The work grows with the number of purchases: no person is compared with all
products or with other persons. A person who has bought n products looks at the
first n + 5 places of a list, which always leaves five new ones if the list is
long enough.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators.ranking import global_row_number
from marketlake.plans.gold import plan_silver

SEED = 42
SUGGESTED = 5
FACTORS = 12
CLUSTERS = 24
EVERYONE = -1  # the cluster number under which best sellers overall are listed


def buyer_clusters(purchases: DataFrame, clusters: int = CLUSTERS) -> DataFrame:
    """(customer_unique_id, cluster) from distinct purchases (customer_unique_id, product_id)."""
    numbers = {
        column: global_row_number(purchases.select(column).distinct(), [F.col(column)], number).select(column, F.col(number).cast("int"))
        for column, number in (("customer_unique_id", "buyer"), ("product_id", "product"))
    }
    bought = purchases.join(numbers["customer_unique_id"], "customer_unique_id").join(numbers["product_id"], "product_id")
    model = ALS(
        userCol="buyer", itemCol="product", ratingCol="bought", implicitPrefs=True, rank=FACTORS, alpha=20.0, regParam=0.05, seed=SEED
    ).fit(bought.select("buyer", "product", F.lit(1.0).alias("bought")))
    factors = model.userFactors.select(F.col("id").alias("buyer"), array_to_vector("features").alias("factors")).checkpoint(eager=True)
    pipeline = Pipeline(
        stages=[
            Normalizer(inputCol="factors", outputCol="direction"),
            KMeans(featuresCol="direction", predictionCol="cluster", k=clusters, maxIter=20, seed=SEED),
        ]
    )
    clustered = pipeline.fit(factors).transform(factors).select("buyer", "cluster")
    return clustered.join(numbers["customer_unique_id"], "buyer").select("customer_unique_id", "cluster")


def build_product_recommendations(
    fact_sales: DataFrame, dim_customers: DataFrame, suggested: int = SUGGESTED, clusters: int = CLUSTERS
) -> DataFrame:
    """(customer_unique_id, rank, product_id): up to ``suggested`` products that the person has not bought, best first.

    Everyone with a purchase gets that many, unless fewer products are left.
    """
    from marketlake.runtime import shared_root

    shared_root(fact_sales.sparkSession)
    purchases = (
        fact_sales.select("customer_id", "product_id")
        .join(dim_customers.select("customer_id", "customer_unique_id"), "customer_id")
        .select("customer_unique_id", "product_id")
        .distinct()
        .checkpoint(eager=True)
    )
    if purchases.isEmpty():
        return purchases.select("customer_unique_id", F.lit(0).alias("rank"), "product_id")
    clustered = buyer_clusters(purchases, clusters).checkpoint(eager=True)
    listed = purchases.join(clustered, "customer_unique_id").select("cluster", "product_id")
    buyers = listed.union(purchases.select(F.lit(EVERYONE), "product_id")).groupBy("cluster", "product_id").agg(
        F.count(F.lit(1)).alias("_buyers")
    )
    best_first = Window.partitionBy("cluster").orderBy(F.desc("_buyers"), "product_id")
    places = buyers.select("cluster", "product_id", F.row_number().over(best_first).alias("place")).checkpoint(eager=True)

    owned = purchases.groupBy("customer_unique_id").agg(F.count(F.lit(1)).cast("int").alias("_owned"))
    lists = F.explode(F.array(F.col("cluster"), F.lit(EVERYONE))).alias("cluster")
    looked_at = owned.join(clustered, "customer_unique_id").select("customer_unique_id", "_owned", lists).select(
        "customer_unique_id", "cluster", F.explode(F.sequence(F.lit(1), F.col("_owned") + suggested)).alias("place")
    )
    new = looked_at.join(places, ["cluster", "place"]).join(purchases, ["customer_unique_id", "product_id"], "left_anti")
    choices = new.groupBy("customer_unique_id", "product_id").agg(
        F.min(F.struct((F.col("cluster") == EVERYONE).alias("overall"), "place")).alias("_order")
    )
    rank = F.row_number().over(Window.partitionBy("customer_unique_id").orderBy("_order"))
    return choices.select("customer_unique_id", rank.alias("rank"), "product_id").where(F.col("rank") <= suggested)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five products for each person who has bought something."""
    s = plan_silver(spark, source_dir)
    return build_product_recommendations(s.fact_sales, s.dim_customers)
