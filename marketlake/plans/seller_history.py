"""What was known about a seller at the moment of each purchase.

Risk and delivery models must not learn from what happened later. Every
purchase, delivery and survey answer of a seller is an event in time; the
record at a purchase sums the events before it. Sums run over whole days
first and within each day after that, so a seller with very many orders is
worked on by as many tasks as there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.parse import parse_int, parse_timestamp
from marketlake.plans.orders import current_order_rows
from marketlake.plans.orders_geo_sql import ORDER_LATEST_STATE_SQL
from marketlake.sources.raw import read_raw

COUNTS = ["orders", "delivered", "late", "reviews", "score"]


def _events(rows: DataFrame, time: str, **counts) -> DataFrame:
    """(seller_id, time, order_id, counts...): one event per row, with 0 for what it does not count."""
    columns = [counts.get(name, F.lit(0)).cast("long").alias(name) for name in COUNTS]
    return rows.where(F.col(time).isNotNull()).select("seller_id", F.col(time).alias("time"), "order_id", *columns)


def sum_before(events: DataFrame, group: str, time: str, columns: list[str]) -> DataFrame:
    """``events`` with each of ``columns`` replaced by its sum over the group's events of strictly earlier times."""
    dated = events.withColumn("_day", F.to_date(time))
    earlier_days = Window.partitionBy(group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(group, "_day").agg(*(F.sum(c).alias(c) for c in columns))
    before = days.select(group, "_day", *(F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"_{c}") for c in columns))
    micros = F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), F.col(time))
    same_day = Window.partitionBy(group, "_day").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    within = dated.select("*", *(F.coalesce(F.sum(c).over(same_day), F.lit(0)).alias(f"_{c}_today") for c in columns))
    total = {c: F.col(f"_{c}") + F.col(f"_{c}_today") for c in columns}
    return within.join(before, [group, "_day"]).select(*(total.get(c, F.col(c)).alias(c) for c in events.columns))


def build_seller_record_at_purchase(order_headers: DataFrame, order_items: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """One row per order and seller: the seller's orders, deliveries, delays and scores before the purchase."""
    times = {
        "purchased": "order_purchase_timestamp",
        "delivered_at": "order_delivered_customer_date",
        "promised": "order_estimated_delivery_date",
    }
    orders = current_order_rows(order_headers).select("order_id", *(parse_timestamp(c).alias(name) for name, c in times.items()))
    sellers = order_items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    sold = sellers.join(orders.where(F.col("purchased").isNotNull()), "order_id")
    score = parse_int("review_score")
    answers = (
        order_reviews.distinct()
        .select("order_id", score.alias("given"), parse_timestamp("review_answer_timestamp").alias("answered"))
        .where(F.col("given").between(1, 5))
    )
    late = F.coalesce(F.to_date("delivered_at") > F.to_date("promised"), F.lit(False))
    events = (
        _events(sold, "purchased", orders=F.lit(1))
        .union(_events(sold.withColumn("order_id", F.lit(None)), "delivered_at", delivered=F.lit(1), late=late))
        .union(_events(sold.join(answers, "order_id").withColumn("order_id", F.lit(None)), "answered", reviews=F.lit(1), score=F.col("given")))
    )
    # Only purchases carry their order.
    return (
        sum_before(events, "seller_id", "time", COUNTS)
        .where(F.col("order_id").isNotNull())
        .select(
            "order_id",
            "seller_id",
            F.col("time").alias("purchased_at"),
            *(F.col(name).alias(f"past_{name}") for name in COUNTS[:-1]),
            F.try_divide("score", "reviews").alias("past_score"),
        )
    )


def seller_record_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each seller's record as it was known at each purchase from them."""
    return build_seller_record_at_purchase(*(read_raw(spark, source_dir, t) for t in ("order_headers", "order_items", "order_reviews")))


SELLER_RECORD_AT_PURCHASE_SQL = f"""
WITH sold AS (
  SELECT order_id, seller_id, TRY_CAST(order_purchase_timestamp AS TIMESTAMP) AS purchased,
         TRY_CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered,
         TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) AS promised
  FROM (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL)
  JOIN ({ORDER_LATEST_STATE_SQL}) USING (order_id) WHERE purchased IS NOT NULL),
answers AS (
  SELECT seller_id, TRY_CAST(review_answer_timestamp AS TIMESTAMP) AS answered, CAST(review_score AS INTEGER) AS score
  FROM (SELECT DISTINCT * FROM order_reviews) JOIN sold USING (order_id) WHERE review_score IN ('1', '2', '3', '4', '5')),
past AS (
  SELECT s.order_id, s.seller_id, count(*) FILTER (WHERE o.purchased < s.purchased) AS orders,
         count(*) FILTER (WHERE o.delivered < s.purchased) AS delivered,
         count(*) FILTER (WHERE o.delivered < s.purchased AND CAST(o.delivered AS DATE) > CAST(o.promised AS DATE)) AS late
  FROM sold s JOIN sold o USING (seller_id) GROUP BY ALL),
scored AS (
  SELECT s.order_id, s.seller_id, count(*) AS reviews, avg(a.score) AS score
  FROM sold s JOIN answers a ON a.seller_id = s.seller_id AND a.answered < s.purchased GROUP BY ALL)
SELECT order_id, seller_id, purchased AS purchased_at, orders AS past_orders, past.delivered AS past_delivered,
       late AS past_late, coalesce(reviews, 0) AS past_reviews, score AS past_score
FROM sold JOIN past USING (order_id, seller_id) LEFT JOIN scored USING (order_id, seller_id)
"""
