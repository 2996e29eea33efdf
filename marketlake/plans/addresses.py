"""Where each person lived when: addresses of their orders as dated periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.parse import parse_timestamp
from marketlake.operators.dedup import keep_first
from marketlake.operators.ranking import global_row_number
from marketlake.plans.orders import current_order_rows
from marketlake.plans.orders_geo_sql import ORDER_LATEST_STATE_SQL
from marketlake.plans.silver_sql import ts_sql
from marketlake.sources.raw import read_raw


def build_customer_address_history(customers: DataFrame, order_headers: DataFrame) -> DataFrame:
    """One row per period in which a person's orders, in order of purchase, went to one zip prefix.

    ``valid_to`` is the start of the person's next period and null for the
    last one, so periods neither overlap nor leave gaps. Going back to an
    earlier address starts a new period.

    No person's orders are gathered in one task: all orders are numbered in
    one sort by person and time, and each is compared with the one numbered
    before it. The same is then done with the orders that start a period.
    """
    places = keep_first(
        customers.where(F.col("customer_id").isNotNull()).select(
            "customer_id", "customer_unique_id", "customer_city", "customer_state", F.col("customer_zip_code_prefix").alias("zip_code")
        ),
        ["customer_id"],
    )
    bought = parse_timestamp("order_purchase_timestamp")
    orders = (
        current_order_rows(order_headers)
        .select("order_id", "customer_id", bought.alias("valid_from"))
        .where(F.col("valid_from").isNotNull())
        .join(places, "customer_id")
    )
    person = F.col("customer_unique_id")
    numbered = global_row_number(
        orders.select("customer_unique_id", "zip_code", "valid_from", "order_id"), [person, F.col("valid_from"), F.col("order_id")], "_r"
    )
    before = numbered.select((F.col("_r") + 1).alias("_r"), person.alias("_person"), F.col("zip_code").alias("_zip"))
    is_first = ~person.eqNullSafe(F.col("_person"))
    starts = numbered.join(before, "_r", "left").withColumn("_first", is_first).where(
        F.col("_first") | ~F.col("zip_code").eqNullSafe(F.col("_zip"))
    )
    periods = global_row_number(starts.select("customer_unique_id", "zip_code", "valid_from", "_r", "_r_total", "_first"), [F.col("_r")], "_s")
    following = periods.select(
        (F.col("_s") - 1).alias("_s"), F.col("_r").alias("_next_r"), F.when(~F.col("_first"), F.col("valid_from")).alias("valid_to")
    )
    firsts = periods.where("_first").select("customer_unique_id", F.col("_s").alias("_first_s"))
    return (
        periods.join(following, "_s", "left")
        .join(firsts, "customer_unique_id")
        .select(
            "customer_unique_id",
            (F.col("_s") - F.col("_first_s") + 1).cast("int").alias("period"),
            "zip_code",
            "valid_from",
            "valid_to",
            (F.coalesce("_next_r", F.col("_r_total") + 1) - F.col("_r")).alias("orders"),
        )
    )


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's address over time as dated periods."""
    return build_customer_address_history(read_raw(spark, source_dir, "customers"), read_raw(spark, source_dir, "order_headers"))


CUSTOMER_ADDRESS_HISTORY_SQL = f"""
WITH places AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code FROM customers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY customer_unique_id, customer_city, customer_state, customer_zip_code_prefix) = 1),
orders AS (
  SELECT customer_unique_id, zip_code, {ts_sql('order_purchase_timestamp')} AS bought, order_id
  FROM ({ORDER_LATEST_STATE_SQL}) JOIN places USING (customer_id) WHERE bought IS NOT NULL),
marked AS (
  SELECT *, zip_code IS DISTINCT FROM lag(zip_code) OVER w OR row_number() OVER w = 1 AS starts
  FROM orders WINDOW w AS (PARTITION BY customer_unique_id ORDER BY bought, order_id)),
runs AS (
  SELECT *, CAST(count(*) FILTER (WHERE starts) OVER (
    PARTITION BY customer_unique_id ORDER BY bought, order_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS period FROM marked),
periods AS (
  SELECT customer_unique_id, period, min(zip_code) AS zip_code, min(bought) AS valid_from, count(*) AS orders
  FROM runs GROUP BY customer_unique_id, period)
SELECT customer_unique_id, period, zip_code, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY period) AS valid_to, orders
FROM periods
"""
