"""Approximate reports that stay cheap on very large inputs.

* daily unique buyers: HyperLogLog++ sketches (``approx_count_distinct``,
  1% relative standard deviation) merged map-side; days whose estimate is
  small are recounted exactly from just their rows, since an estimate of a
  small count is worth less than the count;
* delivery-day quantiles: Greenwald-Khanna summaries (``percentile_approx``)
  with rank error below 1/10000 of the group;
* best-selling products: per-product counts combined map-side, keeping only
  products above half the reporting threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.ranking import attach_scalars
from marketlake.plans.analytics import person_sales
from marketlake.plans.gold import delivery_days, plan_silver
from marketlake.sources.raw import read_raw

BUYERS_RSD = 0.01
EXACT_AT_MOST = 200  # days whose estimate is at most this are counted exactly


def build_approx_daily_unique_buyers(fact_sales: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Estimated distinct persons per purchase day, exact where the day is small."""
    sales = person_sales(fact_sales, dim_customers).select(
        F.to_date("order_date").alias("order_date"), "customer_unique_id", "order_id"
    )
    # Two aggregations: together, Spark would keep a sketch for every order.
    estimates = sales.groupBy("order_date").agg(
        F.approx_count_distinct("customer_unique_id", BUYERS_RSD).alias("_estimate")
    )
    orders = sales.groupBy(F.col("order_date").alias("_day")).agg(F.count_distinct("order_id").alias("orders"))
    daily = estimates.join(orders, F.col("order_date").eqNullSafe(F.col("_day"))).drop("_day")
    # One row per small day: bounded by the number of calendar days.
    small_days = daily.where(F.col("_estimate") <= EXACT_AT_MOST).select("order_date")
    exact = (
        sales.join(F.broadcast(small_days), "order_date", "left_semi")
        .groupBy("order_date")
        .agg(F.count_distinct("customer_unique_id").alias("_exact"))
    )
    return daily.join(exact, "order_date", "left").select(
        "order_date", F.coalesce("_exact", "_estimate").cast("bigint").alias("buyers_estimate"), "orders"
    )


QUANTILE_ACCURACY = 10000


def build_approx_delivery_days_quantiles(
    fact_sales: DataFrame, dim_customers: DataFrame, dim_sellers: DataFrame
) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state lane."""
    delivered = fact_sales.where(F.col("actual_delivery").isNotNull()).select(
        "customer_id", "seller_id", delivery_days().alias("_days")
    )
    lanes = delivered.join(dim_customers.select("customer_id", "customer_state"), "customer_id").join(
        dim_sellers.select("seller_id", "seller_state"), "seller_id"
    )
    agg = lanes.where(F.col("_days").isNotNull()).groupBy(
        F.col("customer_state").alias("destination_state"), F.col("seller_state").alias("origin_state")
    ).agg(
        F.count(F.lit(1)).alias("items"),
        F.percentile_approx("_days", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "destination_state",
        "origin_state",
        "items",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )


TOP_LIMIT = 100
MIN_SHARE = 0.005  # products below this share of all rows are never reported


def build_approx_top_products(order_items: DataFrame, limit: int = TOP_LIMIT) -> DataFrame:
    """Up to ``limit`` best-selling products by units, all above 0.5% of rows.

    Every product above 1% of rows is included, because fewer than 100 can be.
    """
    items = order_items.where(F.col("product_id").isNotNull())
    units = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("units_estimate"))
    total = items.agg(F.count(F.lit(1)).alias("_total"))
    ranked = attach_scalars(units, total).where(F.col("units_estimate") >= F.col("_total") * MIN_SHARE)
    return ranked.orderBy(F.col("units_estimate").desc(), F.col("product_id")).limit(limit).select(
        "product_id", "units_estimate"
    )


def approx_daily_unique_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per day."""
    s = plan_silver(spark, source_dir)
    return build_approx_daily_unique_buyers(s.fact_sales, s.dim_customers)


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate delivery-day median and 90th percentile per lane."""
    s = plan_silver(spark, source_dir)
    return build_approx_delivery_days_quantiles(s.fact_sales, s.dim_customers, s.dim_sellers)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best-selling products by units."""
    return build_approx_top_products(read_raw(spark, source_dir, "order_items"))
