"""What sellers are due: payments of each order split to the cent among its sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.parse import parse_money, parse_timestamp
from marketlake.plans.orders import current_order_rows
from marketlake.plans.orders_geo_sql import ORDER_LATEST_STATE_SQL
from marketlake.plans.silver_sql import money_sql, ts_sql
from marketlake.sources.raw import read_raw

CENTS = "decimal(18,0)"


def split_by_weight(shares: DataFrame, whole: str, amount: str, weight: str, member: str) -> DataFrame:
    """Add ``share``: the part of ``amount`` due to each row of its ``whole``, by ``weight``.

    Both are whole numbers, and ``amount`` is the same in all rows of a whole.
    Each share is rounded down; the units left over go one each to the rows
    that lost most by rounding, ties to the smaller ``member``, null last. So
    shares add up to the amount exactly. A whole without any weight is left out.
    """
    same = Window.partitionBy(whole)
    weighed = shares.withColumn("_all", F.sum(weight).over(same).cast(CENTS)).where(F.col("_all") > 0)
    sized = weighed.withColumn("_product", F.col(amount) * F.col(weight))
    divided = sized.withColumn("_lost", F.pmod("_product", F.col("_all"))).withColumn(
        "_down", F.expr("CAST((_product - _lost) DIV _all AS DECIMAL(18,0))")
    )
    by_loss = same.orderBy(F.desc("_lost"), F.col(member).asc_nulls_last())
    left = F.col(amount) - F.sum("_down").over(same)
    extra = (F.row_number().over(by_loss) <= left).cast("int")
    return divided.withColumn("share", F.col("_down") + extra).drop("_all", "_product", "_lost", "_down")


def build_seller_payouts(order_headers: DataFrame, order_items: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Orders and amount due per seller and purchase month.

    The parseable payments of an order are split by what its items cost with
    freight. Exact repeated rows count once. Orders without a payment, or
    whose items cost nothing, are left out; items without a seller make a
    group of their own.
    """
    items = order_items.distinct().withColumn("_price", parse_money("price")).where(F.col("_price").isNotNull())
    cost = F.col("_price") + F.coalesce(parse_money("freight_value"), F.lit(0))
    weights = items.groupBy("order_id", "seller_id").agg((F.sum(cost) * 100).cast(CENTS).alias("weight"))
    paid = order_payments.distinct().groupBy("order_id").agg((F.sum(parse_money("payment_value")) * 100).cast(CENTS).alias("paid"))
    orders = current_order_rows(order_headers).select(
        "order_id", F.date_format(parse_timestamp("order_purchase_timestamp"), "yyyy-MM").alias("month")
    )
    shares = weights.join(paid.where(F.col("paid").isNotNull()), "order_id").join(orders, "order_id")
    split = split_by_weight(shares, "order_id", "paid", "weight", "seller_id")
    return split.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("orders"), (F.sum("share") / 100).cast("decimal(18,2)").alias("payout")
    )


def seller_payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and amount due to each seller per purchase month."""
    return build_seller_payouts(*(read_raw(spark, source_dir, t) for t in ("order_headers", "order_items", "order_payments")))


SELLER_PAYOUTS_SQL = f"""
WITH weights AS (
  SELECT order_id, seller_id, CAST(100 * sum(price + freight) AS HUGEINT) AS weight
  FROM (SELECT order_id, seller_id, {money_sql('price')} AS price, coalesce({money_sql('freight_value')}, 0) AS freight
        FROM (SELECT DISTINCT * FROM order_items))
  WHERE price IS NOT NULL GROUP BY ALL),
paid AS (
  SELECT order_id, CAST(100 * sum({money_sql('payment_value')}) AS HUGEINT) AS paid
  FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
parts AS (
  SELECT order_id, seller_id, strftime({ts_sql('order_purchase_timestamp')}, '%Y-%m') AS month, paid,
         paid * weight AS product, sum(weight) OVER (PARTITION BY order_id) AS total
  FROM weights JOIN paid USING (order_id) JOIN ({ORDER_LATEST_STATE_SQL}) USING (order_id) WHERE paid IS NOT NULL),
down AS (
  SELECT *, product // CAST(total AS HUGEINT) AS cents, product % CAST(total AS HUGEINT) AS lost FROM parts WHERE total > 0),
final AS (
  SELECT *, cents + CAST(row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, seller_id NULLS LAST)
                         <= paid - sum(cents) OVER (PARTITION BY order_id) AS INTEGER) AS share FROM down)
SELECT seller_id, month, count(*) AS orders, CAST(sum(share) AS DECIMAL(18,2)) / 100 AS payout
FROM final GROUP BY seller_id, month
"""
