"""Model-based reports: held-out quality and output shape."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketlake.plans import models
from marketlake.plans.gold import plan_silver
from marketlake.sources.raw import read_raw


def _auc(df, score, label):
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(df)


def test_late_delivery_auc(spark, sf001):
    scored = models.late_delivery_model(spark, sf001)
    s = plan_silver(spark, sf001)
    rows = models.delivery_features(
        s.fact_sales, s.dim_products, s.raw("customers"), s.raw("sellers"), s.raw("geolocation")
    ).where(F.col("order_date") >= F.lit(models.LATE_CUTOFF).cast("timestamp_ntz"))
    assert scored.count() == rows.count()
    labels = rows.select("order_id", "product_id", "label").distinct()
    joined = scored.join(labels, ["order_id", "product_id"]).select(F.col("late_probability"), "label")
    assert scored.where("late_probability < 0 OR late_probability > 1").count() == 0
    assert _auc(joined, "late_probability", "label") >= 0.65


def test_review_classifier_scores_every_held_out_review(spark, sf001):
    scored = models.review_low_score_classifier(spark, sf001)
    texts = models.review_texts(read_raw(spark, sf001, "followup_reviews")).where("_test")
    assert scored.count() == texts.count()
    assert scored.where("negative_probability BETWEEN 0 AND 1").count() == scored.count()
    labels = texts.select("review_id", "label")
    assert _auc(scored.join(labels, "review_id"), "negative_probability", "label") >= 0.75


@pytest.mark.parametrize(("kept", "probability"), [("false", 0.5), ("review_score = '5'", None), ("review_score = '1'", None)])
def test_review_classifier_without_both_kinds_of_reviews(spark, sf001, kept, probability):
    reviews = read_raw(spark, sf001, "followup_reviews")
    held_out = F.substring("review_id", -1, 1).isin(*models.TEST_SUFFIXES)
    scored = models.build_review_low_score_classifier(reviews.where(held_out | F.expr(kept)))
    values = [r[0] for r in scored.select("negative_probability").distinct().collect()]
    assert scored.count() == models.review_texts(reviews).where("_test").count() and len(values) == 1
    assert values[0] == probability if probability else (values[0] < 0.1) == ("5" in kept)


def test_review_classifier_learns_from_text(spark):
    # Made-up survey answers whose wording depends on the score.
    import random

    rng = random.Random(3)
    bad, good, filler = ["quebrado", "atrasou", "péssimo"], ["ótimo", "recomendo", "perfeito"], ["produto", "loja", "entrega", "chegou"]
    rows = []
    for i in range(1200):
        score = rng.randint(1, 5)
        pool = bad if score <= 2 else good
        words = rng.sample(filler, 2) + [rng.choice(pool) if rng.random() < 0.8 else rng.choice(bad + good)]
        rows.append((f"r{i:05d}", f"o{i:05d}", str(score), None, " ".join(words), "2022-01-01 00:00:00", None))
    schema = ", ".join(f"{c} string" for c in (
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp"))
    df = spark.createDataFrame(rows, schema)
    scored = models.build_review_low_score_classifier(df)
    labels = models.review_texts(df).where("_test").select("review_id", "label")
    assert _auc(scored.join(labels, "review_id"), "negative_probability", "label") >= 0.75


def test_repurchase_scores_every_person(spark, sf001):
    out = models.repurchase_propensity(spark, sf001)
    s = plan_silver(spark, sf001)
    persons = s.fact_sales.where("order_date IS NOT NULL").join(s.dim_customers, "customer_id")
    assert out.count() == persons.select("customer_unique_id").distinct().count()
    assert out.where("repurchase_probability < 0 OR repurchase_probability > 1").count() == 0


def test_forecast_has_eight_weeks_per_category(spark, sf001):
    out = models.category_demand_forecast(spark, sf001)
    per = out.groupBy("category_name").agg(F.count(F.lit(1)).alias("n"), F.min("forecast_units").alias("lo"))
    rows = per.collect()
    assert rows and all(r.n == 8 and r.lo >= 0 for r in rows)


def test_forecast_follows_demand_and_skips_an_unfinished_week(spark):
    # Made-up sales: 30 toys and 3 pens each week from a Monday on, and one day of the week after.
    days = [(f"{product}", week * 7 + day) for week in range(20) for product, n in (("toy", 30), ("pen", 3)) for day in [i % 7 for i in range(n)]]
    sales = spark.createDataFrame([*days, ("toy", 140)], "product_id string, day int").select(
        "product_id", F.expr("CAST(date_add(DATE'2023-01-02', day) AS TIMESTAMP_NTZ)").alias("order_date")
    )
    products = spark.createDataFrame([("toy", "toys"), ("pen", "pens")], "product_id string, category_name string")
    out = models.build_category_demand_forecast(sales, products).collect()
    assert min(str(r.week) for r in out) == "2023-05-22"
    assert all(abs(r.forecast_units - (30 if r.category_name == "toys" else 3)) < 4 for r in out)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_segments(spark, request, folder):
    root = request.getfixturevalue(folder)
    out = models.customer_kmeans_segments(spark, root)
    assert out.select("customer_unique_id").distinct().count() == out.count()
    assert {r.segment for r in out.select("segment").distinct().collect()} <= set(range(models.SEGMENTS))


def test_segments_read_the_sales_once(spark):
    # Made-up sales of thirty persons; every price that is computed counts.
    computed = spark.sparkContext.accumulator(0)

    def priced(n):
        computed.add(1)
        return 10.0 * n

    price = F.udf(priced, "double").asNondeterministic()
    sales = spark.range(30).select(
        F.col("id").cast("string").alias("order_id"),
        F.col("id").cast("string").alias("customer_id"),
        F.expr("CAST(date_add(DATE'2023-01-02', CAST(id AS INT)) AS TIMESTAMP_NTZ)").alias("order_date"),
        price("id").alias("price"),
        F.lit(False).alias("is_delayed"),
    )
    customers = sales.select("customer_id", F.col("customer_id").alias("customer_unique_id"), F.lit("SP").alias("customer_state"))
    reviews = sales.select("order_id", F.lit(4).alias("review_score"))
    assert models.build_customer_kmeans_segments(sales, customers, reviews).count() == 30
    assert computed.value == 30


def test_deliveries_of_one_seller_are_spread_over_tasks(spark):
    # Made-up sales, all of one seller.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    before = {key: spark.conf.get(key) for key in settings}
    text = lambda names: spark.createDataFrame([("a",) * len(names.split())], ", ".join(f"{n} string" for n in names.split()))
    sales = spark.range(40_000).selectExpr(
        "md5(string(id)) AS order_id", "'a' AS product_id", "md5(string(-id)) AS customer_id", "'a' AS seller_id",
        "TIMESTAMP_NTZ'2022-01-01 00:00:00' AS order_date", "TIMESTAMP_NTZ'2022-01-09 00:00:00' AS estimated_delivery",
        "TIMESTAMP_NTZ'2022-01-08 00:00:00' AS actual_delivery", "false AS is_delayed", "id AS price", "1 AS freight_value",
    )
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = models.delivery_features(
            sales,
            text("product_id category_name").withColumn("product_weight_g", F.lit(1.0)),
            text("customer_id customer_unique_id customer_city customer_state customer_zip_code_prefix"),
            text("seller_id seller_city seller_state seller_zip_code_prefix"),
            text("geolocation_zip_code_prefix geolocation_lat geolocation_lng geolocation_city geolocation_state"),
        )
        rows = rows.checkpoint()
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(sizes) == 40_000
    assert max(sizes) < 20_000
