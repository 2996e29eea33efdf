"""Analytics reports agree with their SQL statements."""

from __future__ import annotations

import datetime

import pytest
from comparisons import assert_same_rows

from marketlake.plans import analytics
from marketlake.plans.analytics_sql import ANALYTICS_SQL


@pytest.mark.parametrize("name", list(ANALYTICS_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_analytics_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    assert_same_rows(getattr(analytics, name)(spark, root), ANALYTICS_SQL[name], root)


def test_global_row_number_is_exact(spark):
    from pyspark.sql import functions as F

    from marketlake.operators.ranking import global_row_number

    df = spark.range(0, 5000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 5000)
    numbered = global_row_number(df.repartition(5), [F.col("k").desc()], "r")
    rows = numbered.select("k", "r", "r_total").collect()
    assert sorted(r.r for r in rows) == list(range(1, 5001))
    assert all(r.r == 5000 - r.k for r in rows)
    assert {r.r_total for r in rows} == {5000}


def test_repeat_purchase_interval_hot_person(spark):
    import datetime as dt

    from marketlake.plans.analytics import INTERVAL_BANDS, LONGEST_INTERVAL

    # Made-up sales: one person with 400 orders (a hot key), one with two orders, one with a single order.
    start = dt.datetime(2020, 1, 1, 10, 0)
    sales = [(f"h{i:03d}", "c_hot", start + dt.timedelta(days=(i * 37) % 700, hours=i % 5)) for i in range(400)]
    sales += [("a1", "c_a", start), ("a2", "c_a", start + dt.timedelta(days=9)), ("a2", "c_a", start), ("b1", "c_b", start)]
    fact = spark.createDataFrame(sales, "order_id string, customer_id string, order_date timestamp_ntz")
    customers = spark.createDataFrame(
        [("c_hot", "p_hot", "SP"), ("c_a", "p_a", "RJ"), ("c_b", "p_b", "MG")],
        "customer_id string, customer_unique_id string, customer_state string",
    )
    got = {(r.customer_state, r.interval_band): (r.gaps, r.persons) for r in analytics.build_repeat_purchase_interval(fact, customers).collect()}

    def band(d):
        return next((label for label, upper in INTERVAL_BANDS if d <= upper), LONGEST_INTERVAL)

    expected = {}
    for person, state in (("c_hot", "SP"), ("c_a", "RJ"), ("c_b", "MG")):
        firsts = {}
        for o, c, t in sales:
            if c == person:
                firsts[o] = min(firsts.get(o, t), t)
        ordered = sorted(firsts.items(), key=lambda kv: (kv[1], kv[0]))
        for (_, t0), (_, t1) in zip(ordered, ordered[1:]):
            key = (state, band((t1.date() - t0.date()).days))
            g, _ = expected.get(key, (0, 1))
            expected[key] = (g + 1, 1)
    assert got == expected


def test_freight_by_lane_weight_skips_unusable_weights(spark):
    # Made-up items: a normal weight, a weight too large for exact grams, and a zero weight.
    fact = spark.createDataFrame(
        [("c1", "s1", "p1", 10.0), ("c1", "s1", "p2", 99.0), ("c1", "s1", "p3", 5.0)],
        "customer_id string, seller_id string, product_id string, freight_value double",
    ).selectExpr("customer_id", "seller_id", "product_id", "CAST(freight_value AS DECIMAL(18,2)) AS freight_value")
    products = spark.createDataFrame(
        [("p1", 500.0), ("p2", 1e30), ("p3", 0.0)], "product_id string, product_weight_g float"
    )
    customers = spark.createDataFrame([("c1", "SP")], "customer_id string, customer_state string")
    sellers = spark.createDataFrame([("s1", "RJ")], "seller_id string, seller_state string")
    got = [tuple(r) for r in analytics.build_freight_by_lane_weight(fact, customers, sellers, products).collect()]
    assert got == [("SP", "RJ", "light", 1, 10.0, 0.5, 20.0)]


def test_review_reports_count_each_order_once(spark):
    day = datetime.datetime(2022, 1, 5)
    # Order a has three items and its newest review has no valid score.
    sales = spark.createDataFrame(
        [("a", "s", day, False, 1)] * 3 + [("b", "s", day, True, 1)],
        "order_id string, seller_id string, order_date timestamp_ntz, is_delayed boolean, delivery_variance_days int",
    )
    reviews = spark.createDataFrame(
        [("a", "r1", 1, day), ("b", "r2", 5, day)], "order_id string, review_id string, review_score int, review_date timestamp_ntz"
    )
    trend = analytics.build_seller_review_trend(sales, reviews).first()
    assert (trend["items"], trend["late_rate"], trend["reviewed_orders"], trend["avg_review_score"]) == (4, 25.0, 2, 3.0)
    broken = spark.createDataFrame([("a", "r3", 9, datetime.datetime(2022, 2, 1))], reviews.schema)
    late = analytics.build_review_after_late_delivery(sales, reviews.union(broken)).first()
    assert (late["reviewed_orders"], late["avg_review_score"]) == (2, 3.0)
