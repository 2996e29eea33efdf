"""Plan checks and invariants over the report jobs.

Every job that takes (spark, source_dir) must stay inside the JVM (no Python
UDF in its plan), must not pair rows without a join key (no cartesian product
or nested-loop join), and must give the same rows whatever the session time
zone or ANSI setting.
"""

from __future__ import annotations

import inspect

import pytest
from comparisons import rows_of
from pyspark.sql import DataFrame

from marketlake.plans import analytics, approx, baskets, geography, gold, orders, quality, reviews, silver

MODULES = (silver, gold, quality, analytics, orders, geography, reviews, approx, baskets)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def report_jobs():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            hints = inspect.signature(fn)
            if list(hints.parameters) == ["spark", "source_dir"] and hints.return_annotation in ("DataFrame", DataFrame):
                yield pytest.param(fn, id=f"{module.__name__.rsplit('.', 1)[-1]}.{name}")


@pytest.mark.parametrize("job", list(report_jobs()))
def test_plan_stays_in_jvm_without_cartesian_products(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    found = [word for word in FORBIDDEN if word in plan]
    assert not found, found


TIME_DEPENDENT = (
    gold.build_sales_overview,
    analytics.build_hourly_weekday_demand,
    analytics.build_monthly_sales_trend,
    analytics.build_category_seasonality,
)


@pytest.mark.parametrize("build", TIME_DEPENDENT, ids=lambda f: f.__name__)
def test_results_ignore_session_time_zone_and_ansi(spark, sf001, build):
    def run(tz: str, ansi: str):
        spark.conf.set("spark.sql.session.timeZone", tz)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            s = gold.plan_silver(spark, sf001)
            args = [s.fact_sales] + ([s.dim_products] if build is analytics.build_category_seasonality else [])
            return rows_of(tuple(r) for r in build(*args).collect())
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            spark.conf.set("spark.sql.ansi.enabled", "true")

    base = run("UTC", "true")
    assert run("America/Sao_Paulo", "true") == base
    assert run("Asia/Tokyo", "false") == base


def test_mart_totals_agree(spark, sf001):
    """Daily revenue sums to the fact's total, and customer spend by state equals regional revenue."""
    s = gold.plan_silver(spark, sf001)
    fact_total = s.fact_sales.agg({"price": "sum"}).first()[0]
    daily_total = sum(r.total_revenue for r in gold.build_sales_overview(s.fact_sales).collect())
    assert abs(float(fact_total) - daily_total) < 0.01
    by_state = {}
    for r in gold.build_customer_segmentation(s.fact_sales, s.dim_customers).collect():
        by_state[r.customer_state] = by_state.get(r.customer_state, 0.0) + r.total_spent
    regional = {r.customer_state: r.total_revenue for r in gold.build_regional_sales(s.fact_sales, s.dim_customers).collect()}
    assert set(by_state) == set(regional)
    assert all(abs(by_state[k] - regional[k]) < 0.01 for k in regional)


def test_sales_of_a_hot_seller_are_split(spark):
    """Without broadcasts, a seller with a third of all sales does not stay in one task."""
    # Made-up sales; small thresholds stand in for large data.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    before = {name: spark.conf.get(name) for name in settings}
    keys = spark.range(60_000).selectExpr("uuid() AS order_id", "CAST(id % 900 AS STRING) AS customer_id", "IF(id % 3 = 0, 's', CAST(id % 500 AS STRING)) AS seller_id")
    sales = keys.selectExpr(
        "*", "CAST(1 AS DECIMAL(18,2)) AS freight_value", "TIMESTAMP_NTZ'2023-01-01' AS order_date",
        "TIMESTAMP_NTZ'2023-01-02' AS actual_delivery", "1 AS delivery_variance_days", "true AS is_delayed",
    )
    customers = keys.groupBy("customer_id").agg({"seller_id": "min"}).toDF("customer_id", "customer_state")
    sellers = keys.groupBy("seller_id").agg({"customer_id": "min"}).toDF("seller_id", "seller_state")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        lanes = gold.build_logistics_efficiency(sales, gold.splittable(customers), gold.splittable(sellers))
        lanes.collect()
        assert "skew=true" in lanes._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
