"""Predictive reports trained and scored with Spark ML.

Feature tables are built with DataFrame aggregations and joins; models are
Spark ML pipelines (distributed training and scoring), so nothing leaves the
cluster:

* late delivery: gradient-boosted trees over facts known at purchase time
  (states, shipping distance, category, weight, price, freight, promised
  days, purchase calendar), trained on purchases before a cut-off date and
  scoring those after it;
* negative reviews: TF-IDF of comment words and logistic regression;
* repurchase propensity: logistic regression on recency, frequency, spend and
  experience features, trained on what happened in the 180 days after a past
  cut-off and applied to every person's history up to now;
* weekly category demand: a linear model on lagged weekly units, rolled
  forward eight weeks;
* behavioural segments: k-means on standardised recency, frequency, spend
  and review habits.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    Imputer,
    OneHotEncoder,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.geo import great_circle_km
from marketlake.functions.parse import parse_int
from marketlake.plans.geography import customer_places, seller_places, zip_coordinates
from marketlake.operators.ranking import attach_scalars
from marketlake.plans.gold import plan_silver, splittable
from marketlake.plans.reviews import WORD_SEPARATOR
from marketlake.sources.raw import read_raw

SEED = 42


def _stored(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """The model as loaded from storage, without the training data that a fitted one holds on to."""
    from marketlake.runtime import new_run_folder

    folder = new_run_folder(spark, "models")
    model.write().save(folder)
    return PipelineModel.load(folder)


def _positive_probability(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


# ---------------------------------------------------------------------------
# Late delivery

LATE_CUTOFF = "2023-01-01 00:00:00"
LATE_CATEGORICAL = ["customer_state", "seller_state", "category_name"]
LATE_NUMERIC = [
    "distance_km",
    "price_d",
    "freight_d",
    "weight_g",
    "promised_days",
    "purchase_month",
    "purchase_weekday",
    "purchase_hour",
]


def delivery_features(
    fact_sales: DataFrame, dim_products: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Delivered sales rows with the features known when the order was placed.

    The rows are dealt out evenly at the end: training reads each part of them
    many times, and those of one large seller would otherwise stay in one part.
    """
    zips = zip_coordinates(geolocation)
    cust = customer_places(customers).select(
        "customer_id", "customer_state", F.col("customer_zip_code_prefix").alias("zip_code")
    ).join(zips.select("zip_code", F.col("lat").alias("_clat"), F.col("lng").alias("_clng")), "zip_code", "left")
    sell = seller_places(sellers).select(
        "seller_id", "seller_state", F.col("seller_zip_code_prefix").alias("zip_code")
    ).join(zips.select("zip_code", F.col("lat").alias("_slat"), F.col("lng").alias("_slng")), "zip_code", "left")
    delivered = fact_sales.where(F.col("order_date").isNotNull() & F.col("actual_delivery").isNotNull())
    rows = (
        delivered.join(dim_products.select("product_id", "category_name", "product_weight_g"), "product_id", "left")
        .join(splittable(cust.drop("zip_code")), "customer_id", "left")
        .join(splittable(sell.drop("zip_code")), "seller_id", "left")
    )
    return rows.select(
        "order_id",
        "product_id",
        "order_date",
        F.col("is_delayed").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in LATE_CATEGORICAL],
        great_circle_km(F.col("_slat"), F.col("_slng"), F.col("_clat"), F.col("_clng")).alias("distance_km"),
        F.col("price").cast("double").alias("price_d"),
        F.col("freight_value").cast("double").alias("freight_d"),
        F.col("product_weight_g").cast("double").alias("weight_g"),
        F.datediff(F.to_date("estimated_delivery"), F.to_date("order_date")).cast("double").alias("promised_days"),
        F.month("order_date").cast("double").alias("purchase_month"),
        F.weekday("order_date").cast("double").alias("purchase_weekday"),
        F.hour("order_date").cast("double").alias("purchase_hour"),
    ).hint("rebalance")


def late_delivery_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in LATE_CATEGORICAL]
    encoded = [f"{c}_vec" for c in LATE_CATEGORICAL]
    imputed = [f"{c}_imp" for c in LATE_NUMERIC]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=LATE_CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            Imputer(inputCols=LATE_NUMERIC, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=encoded + imputed, outputCol="features", handleInvalid="keep"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=5, seed=SEED),
        ]
    )


def build_late_delivery_model(
    fact_sales: DataFrame,
    dim_products: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    cutoff: str = LATE_CUTOFF,
) -> DataFrame:
    """Probability of late delivery for every delivered item bought on or after ``cutoff``."""
    from marketlake.runtime import shared_root

    shared_root(fact_sales.sparkSession)
    rows = delivery_features(fact_sales, dim_products, customers, sellers, geolocation).checkpoint(eager=True)
    boundary = F.lit(cutoff).cast("timestamp_ntz")
    model = late_delivery_pipeline().fit(rows.where(F.col("order_date") < boundary))
    scored = model.transform(rows.where(F.col("order_date") >= boundary))
    return scored.select("order_id", "product_id", _positive_probability().alias("late_probability"))


def late_delivery_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-delivery probabilities for items bought from 2023 on."""
    s = plan_silver(spark, source_dir)
    return build_late_delivery_model(
        s.fact_sales, s.dim_products, s.raw("customers"), s.raw("sellers"), s.raw("geolocation")
    )


# ---------------------------------------------------------------------------
# Negative reviews

TEST_SUFFIXES = ("0", "1")


def review_texts(reviews: DataFrame) -> DataFrame:
    """Distinct reviews with a comment and a 1-5 score, labelled negative at 1 or 2."""
    score = parse_int("review_score")
    return (
        reviews.distinct()
        .where(F.col("review_comment_message").isNotNull())
        .withColumn("_score", score)
        .where(F.col("_score").between(1, 5))
        .select(
            "review_id",
            "order_id",
            "review_comment_message",
            (F.col("_score") <= 2).cast("double").alias("label"),
            F.substring(F.col("review_id"), -1, 1).isin(*TEST_SUFFIXES).alias("_test"),
        )
    )


def review_text_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="review_comment_message", outputCol="_words", pattern=WORD_SEPARATOR, toLowercase=True),
            HashingTF(inputCol="_words", outputCol="_tf", numFeatures=1 << 16),
            IDF(inputCol="_tf", outputCol="features", minDocFreq=2),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01),
        ]
    )


def build_review_low_score_classifier(reviews: DataFrame) -> DataFrame:
    """Probability that each held-out review (review_id ending in 0 or 1) is negative, from its comment alone.

    If the other reviews are all negative, all positive or missing, there is
    nothing to learn from words. Every held-out review then gets their share
    of negative ones, counted as if there were one more of either kind.
    """
    from marketlake.runtime import shared_root

    shared_root(reviews.sparkSession)
    rows = review_texts(reviews).checkpoint(eager=True)
    training, held_out = rows.where(~F.col("_test")), rows.where(F.col("_test"))
    size, negative = training.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
    if negative in (0, size):
        return held_out.select("review_id", "order_id", F.lit((negative + 1) / (size + 2)).alias("negative_probability"))
    scored = _stored(review_text_pipeline().fit(training), reviews.sparkSession).transform(held_out)
    return scored.select("review_id", "order_id", _positive_probability().alias("negative_probability"))


def review_low_score_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative-review probabilities for the held-out reviews."""
    return build_review_low_score_classifier(read_raw(spark, source_dir, "followup_reviews"))


# ---------------------------------------------------------------------------
# Person features shared by propensity and segments

REPURCHASE_DAYS = 180


def person_orders(fact_sales: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """One row per (person, order): purchase time, order value and whether it came late."""
    sales = fact_sales.where(F.col("order_date").isNotNull()).join(
        dim_customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id"
    )
    return sales.groupBy("customer_unique_id", "order_id").agg(
        F.min("order_date").alias("order_date"),
        F.sum("price").cast("double").alias("value"),
        F.max(F.col("is_delayed").cast("int")).alias("late"),
        F.min("customer_state").alias("customer_state"),
    )


def person_review_habits(fact_reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Per person: reviews written and their mean score."""
    return orders.select("customer_unique_id", "order_id").join(
        fact_reviews.select("order_id", "review_score"), "order_id"
    ).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("mean_score")
    )


def person_features(orders: DataFrame, as_of) -> DataFrame:
    """Recency, frequency, spend, tenure and late share per person from orders before ``as_of``."""
    before = orders.where(F.col("order_date") < as_of)
    return before.groupBy("customer_unique_id").agg(
        F.datediff(F.to_date(F.lit(as_of)), F.to_date(F.max("order_date"))).cast("double").alias("recency_days"),
        F.count(F.lit(1)).cast("double").alias("frequency"),
        F.sum("value").alias("monetary"),
        F.datediff(F.to_date(F.max("order_date")), F.to_date(F.min("order_date"))).cast("double").alias("tenure_days"),
        F.avg("late").alias("late_share"),
    )


PROPENSITY_FEATURES = ["recency_days", "frequency", "monetary", "tenure_days", "late_share", "reviews", "mean_score"]


def build_repurchase_propensity(fact_sales: DataFrame, dim_customers: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Chance that each person buys again within 180 days of the latest purchase.

    Training examples come from a cut-off 180 days before the last purchase in
    the data: features use the orders and reviews before it, the label is whether the
    person ordered in the 180 days after it. The fitted model then scores
    every person's full history.
    """
    from marketlake.runtime import shared_root

    shared_root(fact_sales.sparkSession)
    orders = person_orders(fact_sales, dim_customers).checkpoint(eager=True)
    habits = person_review_habits(fact_reviews, orders)
    last = orders.agg(F.max("order_date").alias("_last")).first()["_last"]
    if last is None:
        schema = "customer_unique_id string, recency_days double, frequency double, repurchase_probability double"
        return fact_sales.sparkSession.createDataFrame([], schema)
    cutoff = F.lit(last).cast("timestamp_ntz") - F.expr(f"INTERVAL {REPURCHASE_DAYS} DAYS")
    earlier = person_review_habits(fact_reviews.where(F.col("review_date") < cutoff), orders)
    train = person_features(orders, cutoff).join(earlier, "customer_unique_id", "left")
    later = (
        orders.where((F.col("order_date") >= cutoff) & (F.col("order_date") < cutoff + F.expr(f"INTERVAL {REPURCHASE_DAYS} DAYS")))
        .select("customer_unique_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    train = train.join(later, "customer_unique_id", "left").fillna({"label": 0.0})
    now = F.lit(last).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAYS")
    current = person_features(orders, now).join(habits, "customer_unique_id", "left")
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=["reviews", "mean_score"], outputCols=["reviews_i", "mean_score_i"], strategy="median"),
            VectorAssembler(
                inputCols=[c if c not in ("reviews", "mean_score") else f"{c}_i" for c in PROPENSITY_FEATURES],
                outputCol="_raw",
                handleInvalid="keep",
            ),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01),
        ]
    )
    fill = {"reviews": 0.0}
    model = _stored(pipeline.fit(train.fillna(fill).checkpoint(eager=True)), fact_sales.sparkSession)
    return model.transform(current.fillna(fill)).select(
        "customer_unique_id", "recency_days", "frequency", _positive_probability().alias("repurchase_probability")
    )


def repurchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of buying again within 180 days, per person."""
    s = plan_silver(spark, source_dir)
    return build_repurchase_propensity(s.fact_sales, s.dim_customers, s.fact_reviews)


# ---------------------------------------------------------------------------
# Weekly category demand

HORIZON_WEEKS = 8
LAGS = (1, 2, 3, 4)


def weekly_units(fact_sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Units per (category, week starting Monday), with zero for weeks without sales.

    A last week that the data do not cover to its Sunday is left out.
    """
    sales = fact_sales.where(F.col("order_date").isNotNull()).join(
        dim_products.select("product_id", "category_name").where(F.col("category_name").isNotNull()), "product_id"
    )
    weekly = sales.groupBy(
        "category_name", F.to_date(F.date_trunc("week", "order_date")).alias("week")
    ).agg(F.count(F.lit(1)).cast("double").alias("units"), F.max(F.to_date("order_date")).alias("_day"))
    last_whole_week = F.date_sub(F.date_trunc("week", F.date_add(F.max("_day"), 1)), 7)
    span = weekly.agg(F.min("week").alias("_first"), F.greatest(last_whole_week, F.min("week")).alias("_last"))
    # Every category over every week of the observed span, generated per category.
    grid = attach_scalars(weekly.select("category_name").distinct(), span).select(
        "category_name", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias("week")
    )
    return grid.join(weekly.drop("_day"), ["category_name", "week"], "left").fillna({"units": 0.0})


def _with_lags(series: DataFrame) -> DataFrame:
    w = Window.partitionBy("category_name").orderBy("week")
    out = series
    for lag in LAGS:
        out = out.withColumn(f"lag{lag}", F.lag("units", lag).over(w))
    angle = F.dayofyear("week") * (2 * math.pi / 365.25)
    return out.withColumn("season_sin", F.sin(angle)).withColumn("season_cos", F.cos(angle))


LAG_FEATURES = [f"lag{lag}" for lag in LAGS] + ["season_sin", "season_cos"]


def build_category_demand_forecast(fact_sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Forecast units per category for each of the next eight weeks.

    One linear model over all categories predicts a week from the four weeks
    before it and the season; forecasts are rolled forward one week at a time,
    feeding each prediction back as the latest lag.
    """
    from marketlake.runtime import shared_root

    spark = fact_sales.sparkSession
    shared_root(spark)
    history = weekly_units(fact_sales, dim_products).checkpoint(eager=True)
    train = _with_lags(history).dropna(subset=LAG_FEATURES)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=LAG_FEATURES, outputCol="features"),
            LinearRegression(labelCol="units", featuresCol="features", regParam=0.1, elasticNetParam=0.0),
        ]
    ).fit(train)
    series = history.select("category_name", "week", "units")
    forecasts = None
    for step in range(1, HORIZON_WEEKS + 1):
        last = series.agg(F.date_add(F.max("week"), 7).alias("week"))
        nxt = attach_scalars(series.select("category_name").distinct(), last).withColumn(
            "units", F.lit(None).cast("double")
        )
        frame = _with_lags(series.unionByName(nxt)).join(nxt.select("category_name", "week"), ["category_name", "week"])
        predicted = model.transform(frame).select(
            "category_name", "week", F.greatest(F.col("prediction"), F.lit(0.0)).alias("units")
        ).checkpoint(eager=True)
        series = series.unionByName(predicted)
        step_rows = predicted.withColumn("horizon", F.lit(step))
        forecasts = step_rows if forecasts is None else forecasts.unionByName(step_rows)
    return forecasts.select(
        "category_name", "week", "horizon", F.round("units", 2).alias("forecast_units")
    )


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight-week forecast of weekly units per category."""
    s = plan_silver(spark, source_dir)
    return build_category_demand_forecast(s.fact_sales, s.dim_products)


# ---------------------------------------------------------------------------
# Behavioural segments

SEGMENTS = 5
SEGMENT_FEATURES = ["recency_days", "frequency", "monetary", "reviews", "mean_score"]


def build_customer_kmeans_segments(
    fact_sales: DataFrame, dim_customers: DataFrame, fact_reviews: DataFrame, k: int = SEGMENTS
) -> DataFrame:
    """A behavioural segment (0..k-1) per person from recency, frequency, spend and reviews.

    Scaling and clustering pass over the features many times, so orders and
    features are stored once instead of being joined anew in every pass.
    """
    from marketlake.runtime import shared_root

    shared_root(fact_sales.sparkSession)
    orders = person_orders(fact_sales, dim_customers).drop("late", "customer_state").checkpoint(eager=True)
    last = orders.agg((F.max("order_date") + F.expr("INTERVAL 1 DAYS")).alias("_now"))
    features = (
        attach_scalars(orders, last)
        .groupBy("customer_unique_id")
        .agg(
            F.datediff(F.to_date(F.first("_now")), F.to_date(F.max("order_date"))).cast("double").alias("recency_days"),
            F.count(F.lit(1)).cast("double").alias("frequency"),
            F.log1p(F.sum("value")).alias("monetary"),
        )
        .join(person_review_habits(fact_reviews, orders), "customer_unique_id", "left")
        .fillna({"reviews": 0.0, "mean_score": 3.0})
        .checkpoint(eager=True)
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "customer_unique_id",
        F.col("segment").cast("int"),
        "recency_days",
        F.col("frequency").cast("bigint").alias("frequency"),
        F.round(F.expm1("monetary"), 2).alias("monetary"),
        F.col("reviews").cast("bigint").alias("reviews"),
        F.round("mean_score", 2).alias("mean_score"),
    )


def customer_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behavioural segments of persons."""
    s = plan_silver(spark, source_dir)
    return build_customer_kmeans_segments(s.fact_sales, s.dim_customers, s.fact_reviews)
