"""Current order state from repeated and outdated order rows.

Order exports repeat rows and keep older snapshots of an order (for example
'shipped' without a delivery time next to the later 'delivered' row). The
current row of an order is the one that has reached furthest: most lifecycle
times filled in, then the most advanced status, then the first by all
columns. The rule is a total order, so the result does not depend on arrival
order and re-applying it to its own output (or to repeated rows) changes
nothing; that makes it usable as a batch dedup, an incremental upsert and a
streaming state update alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.measures import percent, ratio
from marketlake.functions.parse import parse_timestamp
from marketlake.operators.dedup import keep_first
from marketlake.operators.upsert import read_current, store_batch
from marketlake.sources.raw import RAW_COLUMNS, read_raw

ORDER_COLUMNS = RAW_COLUMNS["order_headers"]
LIFECYCLE_COLUMNS = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")

# Order statuses from most to least advanced; any other status ranks lowest.
STATUS_PRECEDENCE = ("delivered", "canceled", "unavailable", "shipped", "invoiced", "processing", "approved", "created")


def status_rank(status: Column) -> Column:
    """Higher for more advanced statuses; 0 for unknown ones."""
    rank = F.lit(0)
    for i, name in enumerate(reversed(STATUS_PRECEDENCE), start=1):
        rank = F.when(status == name, F.lit(i)).otherwise(rank)
    return rank


def lifecycle_filled(df_cols=LIFECYCLE_COLUMNS) -> Column:
    """How many lifecycle times a row has."""
    return sum((F.col(c).isNotNull().cast("int") for c in df_cols), F.lit(0))


def current_order_rows(order_rows: DataFrame) -> DataFrame:
    """One current row per non-NULL order_id, values as received."""
    rows = order_rows.select(*ORDER_COLUMNS).where(F.col("order_id").isNotNull())
    return keep_first(rows, ["order_id"], current_row_order())


def order_latest_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per order from the raw order headers."""
    return current_order_rows(read_raw(spark, source_dir, "order_headers"))


# ---------------------------------------------------------------------------
# Incremental upsert

def current_row_order() -> list:
    """The order that picks an order's current row (see :func:`current_order_rows`)."""
    return [(lifecycle_filled(), True), (status_rank(F.col("order_status")), True)]


def merge_order_batch(target_path: str, batch: DataFrame, number: int) -> None:
    """Upsert batch ``number`` of order rows into the current-order table at ``target_path``.

    Unseen orders are inserted and a stored row gives way when the incoming
    row is more advanced. Merging the latest batch again changes nothing.
    """
    rows = batch.select(*ORDER_COLUMNS).where(F.col("order_id").isNotNull())
    store_batch(rows, target_path, number, ["order_id"], current_row_order())


def read_order_table(spark: SparkSession, target_path: str) -> DataFrame:
    """The current row of every order merged so far."""
    return read_current(spark, target_path, ["order_id"], current_row_order())


# ---------------------------------------------------------------------------
# Reports over the current state


def build_order_status_funnel(current_orders: DataFrame) -> DataFrame:
    """Orders per purchase month and status, with the status share of the month."""
    month = F.date_format(parse_timestamp("order_purchase_timestamp"), "yyyy-MM")
    counts = current_orders.groupBy(month.alias("purchase_month"), "order_status").agg(
        F.count(F.lit(1)).alias("orders")
    )
    month_total = F.sum("orders").over(Window.partitionBy("purchase_month"))
    return counts.withColumn("share", percent(F.col("orders"), month_total))


def order_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per purchase month and current status."""
    return build_order_status_funnel(current_order_rows(read_raw(spark, source_dir, "order_headers")))


def build_seller_shipping_sla(order_items: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Per seller: items handed to the carrier, and those handed over after the limit."""
    items = (
        order_items.distinct()
        .select("order_id", "seller_id", parse_timestamp("shipping_limit_date").alias("_limit"))
        .where(F.col("seller_id").isNotNull() & F.col("_limit").isNotNull())
    )
    carrier = current_orders.select(
        "order_id", parse_timestamp("order_delivered_carrier_date").alias("_carrier")
    ).where(F.col("_carrier").isNotNull())
    joined = items.join(carrier, "order_id", "inner")
    agg = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(F.col("_carrier") > F.col("_limit")).alias("late_handover")
    )
    return agg.withColumn("late_handover_rate", percent(F.col("late_handover"), F.col("items")))


def seller_shipping_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each seller's items handed to the carrier after the shipping limit."""
    return build_seller_shipping_sla(
        read_raw(spark, source_dir, "order_items"), current_order_rows(read_raw(spark, source_dir, "order_headers"))
    )


def build_seller_weekly_late_rate(current_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Delivered and late items per seller and delivery week (Monday), from current order rows."""
    from marketlake.plans.silver import build_fact_sales

    facts = build_fact_sales(current_orders, order_items).where(
        F.col("seller_id").isNotNull() & F.col("actual_delivery").isNotNull()
    )
    agg = facts.groupBy("seller_id", F.to_date(F.date_trunc("week", "actual_delivery")).alias("week")).agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if("is_delayed").alias("late")
    )
    return agg.withColumn("late_rate", percent(F.col("late"), F.col("delivered")))


# ---------------------------------------------------------------------------
# Seller cancellations

CANCELLED_STATUSES = ("canceled", "unavailable")


def build_seller_cancellation_rate(current_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per seller and purchase month: orders, cancelled or unavailable orders and their share.

    Orders come from their current row; an order counts once for each seller
    with items in it.
    """
    sellers = order_items.select("order_id", "seller_id").where(
        F.col("order_id").isNotNull() & F.col("seller_id").isNotNull()
    ).distinct()
    orders = current_orders.select(
        "order_id",
        F.date_format(parse_timestamp("order_purchase_timestamp"), "yyyy-MM").alias("purchase_month"),
        F.col("order_status").isin(*CANCELLED_STATUSES).alias("_cancelled"),
    ).where(F.col("purchase_month").isNotNull())
    counts = orders.join(sellers, "order_id").groupBy("seller_id", "purchase_month").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("_cancelled").alias("cancelled_orders")
    )
    return counts.withColumn("cancellation_rate", percent(F.col("cancelled_orders"), F.col("orders")))


def seller_cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each seller's orders that end cancelled or unavailable, per purchase month."""
    return build_seller_cancellation_rate(
        current_order_rows(read_raw(spark, source_dir, "order_headers")), read_raw(spark, source_dir, "order_items")
    )


# ---------------------------------------------------------------------------
# Payment approval delay

APPROVAL_WITHIN_HOURS = 24


def build_order_approval_delay(current_orders: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """Per purchase month and payment type: orders, approved orders, mean hours to approval, share within a day.

    Each order's current row gives its purchase and approval times; an order
    paid in two ways counts under both types. An approval is counted when it
    parses and is not before the purchase.
    """
    orders = current_orders.select(
        "order_id",
        parse_timestamp("order_purchase_timestamp").alias("_bought"),
        parse_timestamp("order_approved_at").alias("_approved"),
    ).where(F.col("_bought").isNotNull())
    types = fact_payments.select("order_id", "payment_type").where(F.col("payment_type").isNotNull()).distinct()
    approved = F.col("_approved").isNotNull() & (F.col("_approved") >= F.col("_bought"))
    rows = orders.join(types, "order_id").select(
        F.date_format("_bought", "yyyy-MM").alias("purchase_month"),
        "payment_type",
        F.when(approved, F.timestamp_diff("SECOND", F.col("_bought"), F.col("_approved"))).alias("_s"),
    )
    return rows.groupBy("purchase_month", "payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("_s").alias("approved_orders"),
        ratio(F.sum("_s"), F.count("_s") * 3600).alias("avg_approval_hours"),
        percent(F.count_if(F.col("_s") <= APPROVAL_WITHIN_HOURS * 3600), F.count("_s")).alias("within_24h_pct"),
    )


def order_approval_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from purchase to payment approval per payment type and purchase month."""
    from marketlake.plans.silver import build_fact_payments

    return build_order_approval_delay(
        current_order_rows(read_raw(spark, source_dir, "order_headers")),
        build_fact_payments(read_raw(spark, source_dir, "order_payments")),
    )
