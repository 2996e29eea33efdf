"""Market-basket analysis: product pairs bought together and frequent category sets.

Product pairs are counted exactly. Products bought in fewer orders than the
minimum pair support cannot be in a reported pair and are dropped first
(the Apriori property). Orders are then paired up with a self-join on
order_id; an order with very many products is split into blocks of its
products by hash, and each pair of blocks becomes its own join group, so even
an order holding a third of all rows is paired across many tasks instead of
one. Each product pair is produced by exactly one block pair.

Frequent category sets use Spark ML's parallel FP-growth over one transaction
per person (the set of categories the person bought; at most one entry per
category).
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.pairs import BLOCK_ITEMS, pairs_within_groups
from marketlake.operators.ranking import attach_scalars
from marketlake.plans.gold import plan_silver

MIN_PAIR_ORDERS = 3


def order_pairs(baskets: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """All unordered product pairs (product_a < product_b) within each order, skew-safe.

    ``baskets`` holds distinct (order_id, product_id) rows. An order with more
    than ``block_items`` products is split into blocks of about that size.
    """
    return pairs_within_groups(
        baskets, ["order_id"], "product_id", "product_a", "product_b", block_items=block_items
    )


def build_product_pair_cooccurrence(fact_sales: DataFrame, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Product pairs in at least ``min_orders`` orders, with support and lift."""
    baskets = fact_sales.select("order_id", "product_id").distinct()
    product_orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    frequent = product_orders.where(F.col("_orders") >= min_orders)
    pruned = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    pairs = order_pairs(pruned).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders"))
    pairs = pairs.where(F.col("pair_orders") >= min_orders)
    n = baskets.agg(F.count_distinct("order_id").alias("_n"))
    counts_a = frequent.select(F.col("product_id").alias("product_a"), F.col("_orders").alias("_oa"))
    counts_b = frequent.select(F.col("product_id").alias("product_b"), F.col("_orders").alias("_ob"))
    scored = attach_scalars(pairs.join(counts_a, "product_a").join(counts_b, "product_b"), n)
    return scored.select(
        "product_a",
        "product_b",
        "pair_orders",
        (F.col("pair_orders") / F.col("_n")).alias("support"),
        (F.col("pair_orders") * F.col("_n") / (F.col("_oa") * F.col("_ob"))).alias("lift"),
    )


def product_pair_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought together, with support and lift."""
    return build_product_pair_cooccurrence(plan_silver(spark, source_dir).fact_sales)


MIN_ITEMSET_COUNT = 20


def category_transactions(fact_sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """One row per person: the distinct categories the person bought."""
    sales = fact_sales.select("customer_id", "product_id").join(
        dim_products.select("product_id", "category_name").where(F.col("category_name").isNotNull()), "product_id"
    ).join(dim_customers.select("customer_id", "customer_unique_id"), "customer_id")
    pairs = sales.select("customer_unique_id", "category_name").distinct()
    return pairs.groupBy("customer_unique_id").agg(F.collect_set("category_name").alias("items"))


def build_frequent_itemsets(
    fact_sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame, min_count: int = MIN_ITEMSET_COUNT
) -> DataFrame:
    """Every category set contained in at least ``min_count`` persons' purchase histories."""
    transactions = category_transactions(fact_sales, dim_products, dim_customers)
    total = transactions.count()
    if total == 0:
        schema = "items array<string>, size int, freq bigint"
        return fact_sales.sparkSession.createDataFrame([], schema)
    # Just under min_count / total, so the fraction FP-growth rounds up lands on min_count.
    support = (min_count - 0.5) / total
    model = FPGrowth(itemsCol="items", minSupport=min(support, 1.0), minConfidence=1.0).fit(transactions)
    sets = model.freqItemsets.where(F.col("freq") >= min_count)
    return sets.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"), F.col("freq").cast("bigint")
    )


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category sets bought by at least 20 persons."""
    s = plan_silver(spark, source_dir)
    return build_frequent_itemsets(s.fact_sales, s.dim_products, s.dim_customers)
