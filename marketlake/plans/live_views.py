"""Catalog views over silver and the marts that are evaluated on every read.

Saved marts show the data as of their last refresh. The views here hold no
rows: a silver view reads the table's folder when it is queried, and a mart
view computes the mart from those silver views. So they always show current
data, and a refresh never has to define them again. They live beside the saved
tables, under ``vw_`` names.

A view is stored as text, so the marts are stated in SQL here. They return the
same rows and columns as the jobs in :mod:`marketlake.plans.gold`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.gold import GOLD_MARTS, REGULAR_THRESHOLD, VIP_THRESHOLD
from marketlake.plans.silver import SILVER_TABLES


def _rounded(value: str) -> str:
    return f"CAST(round({value}, 2) AS DOUBLE)"


def _ratio(numerator: str, denominator: str) -> str:
    """Exact quotient, rounded once; null for a zero denominator."""
    return _rounded(f"try_divide(CAST({numerator} AS DECIMAL(24,4)), CAST({denominator} AS DECIMAL(20,2)))")


def _mean(column: str) -> str:
    return _ratio(f"sum({column})", f"count({column})")


def _whole_mean(total: str, values: str) -> str:
    """Mean of whole numbers, truncated toward zero."""
    return f"CAST({total} DIV nullif({values}, 0) AS INT)"


def _percent(hits: str, rows: str) -> str:
    return _ratio(f"100 * CAST({hits} AS DECIMAL(20,0))", rows)


DELIVERY_DAYS = "datediff(to_date(actual_delivery), to_date(order_date))"

# Sales with what the reviews of their order add up to; ``weight`` is how often a sale counts: once per review.
REVIEWED_SALES = """
WITH reviews AS (
  SELECT order_id, count(*) AS reviews, sum(review_score) AS score_sum, count(review_score) AS scores
  FROM silver.vw_fact_reviews GROUP BY order_id),
sales AS (
  SELECT s.*, coalesce(r.reviews, 1) AS weight, r.score_sum, r.scores
  FROM silver.vw_fact_sales s LEFT JOIN reviews r ON s.order_id = r.order_id)
"""

MART_VIEWS = {
    "sales_overview": f"""
SELECT order_date, year(order_date) AS order_year, month(order_date) AS order_month,
  concat_ws('', CAST(year(order_date) AS STRING), '-', lpad(CAST(month(order_date) AS STRING), 2, '0')) AS year_month,
  total_orders, unique_customers, {_rounded('revenue')} AS total_revenue, {_rounded('freight')} AS total_freight_cost,
  {_ratio('revenue', 'total_orders')} AS avg_order_value
FROM (
  SELECT day AS order_date, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
    sum(price) AS revenue, sum(freight_value) AS freight
  FROM (SELECT to_date(order_date) AS day, order_id, customer_id, price, freight_value FROM silver.vw_fact_sales)
  GROUP BY day)
""",
    "product_performance": f"""
{REVIEWED_SALES}
SELECT category_name, sum(weight) AS units_sold, {_rounded('sum(price * weight)')} AS total_sales,
  {_ratio('sum(price * weight)', 'sum(weight)')} AS avg_unit_price,
  {_whole_mean('sum(score_sum)', 'sum(scores)')} AS avg_review_score
FROM sales JOIN silver.vw_dim_products p ON sales.product_id = p.product_id
WHERE category_name IS NOT NULL GROUP BY category_name
""",
    "logistics_efficiency": f"""
SELECT customer_state AS destination_state, seller_state AS origin_state, count(DISTINCT order_id) AS total_shipments,
  {_mean('freight_value')} AS avg_freight_cost, {_whole_mean('sum(days)', 'count(days)')} AS avg_actual_delivery_days,
  {_whole_mean('sum(delivery_variance_days)', 'count(delivery_variance_days)')} AS avg_days_hidden_or_late,
  {_percent('count_if(is_delayed)', 'count(*)')} AS late_delivery_rate
FROM (SELECT *, {DELIVERY_DAYS} AS days FROM silver.vw_fact_sales WHERE actual_delivery IS NOT NULL) s
JOIN silver.vw_dim_customers c ON s.customer_id = c.customer_id
JOIN silver.vw_dim_sellers t ON s.seller_id = t.seller_id
GROUP BY customer_state, seller_state
""",
    "payment_behavior": f"""
SELECT payment_type, count(DISTINCT order_id) AS transaction_count, {_rounded('sum(payment_value)')} AS total_payment_volume,
  {_whole_mean('sum(payment_installments)', 'count(payment_installments)')} AS avg_selected_installments
FROM silver.vw_fact_payments GROUP BY payment_type
""",
    "customer_segmentation": f"""
SELECT customer_id, customer_state, total_orders, {_rounded('spent')} AS total_spent,
  {_ratio('spent', 'total_orders')} AS avg_order_value,
  CASE WHEN spent >= {VIP_THRESHOLD} THEN 'VIP Customer' WHEN spent >= {REGULAR_THRESHOLD} THEN 'Regular Customer'
    ELSE 'Low Value Customer' END AS customer_segment
FROM (
  SELECT c.customer_id, customer_state, count(DISTINCT order_id) AS total_orders, sum(price) AS spent
  FROM silver.vw_fact_sales s JOIN silver.vw_dim_customers c ON s.customer_id = c.customer_id
  GROUP BY c.customer_id, customer_state)
""",
    "seller_performance": f"""
{REVIEWED_SALES}
SELECT seller_id, seller_state, count(DISTINCT order_id) AS total_orders, {_rounded('sum(price * weight)')} AS total_revenue,
  {_ratio('sum(freight_value * weight)', 'sum(if(freight_value IS NULL, NULL, weight))')} AS avg_freight_cost,
  {_whole_mean('sum(days * weight)', 'sum(if(days IS NULL, NULL, weight))')} AS avg_delivery_days,
  {_percent('sum(if(is_delayed, weight, 0))', 'sum(weight)')} AS late_delivery_rate,
  {_whole_mean('sum(score_sum)', 'sum(scores)')} AS avg_review_score
FROM (
  SELECT sales.*, {DELIVERY_DAYS} AS days, seller_state
  FROM sales JOIN silver.vw_dim_sellers t ON sales.seller_id = t.seller_id)
GROUP BY seller_id, seller_state
""",
    "regional_sales": f"""
SELECT customer_state, count(DISTINCT order_id) AS total_orders, count(DISTINCT s.customer_id) AS unique_customers,
  {_rounded('sum(price)')} AS total_revenue, {_mean('price')} AS avg_item_price,
  {_rounded('sum(freight_value)')} AS total_freight_cost
FROM silver.vw_fact_sales s JOIN silver.vw_dim_customers c ON s.customer_id = c.customer_id
GROUP BY customer_state
""",
    "review_satisfaction": f"""
WITH orders AS (
  SELECT order_id, count(*) AS items, sum(price) AS price, sum(delivery_variance_days) AS variance,
    count(delivery_variance_days) AS variances, count_if(is_delayed) AS late
  FROM silver.vw_fact_sales GROUP BY order_id)
SELECT review_score, count(DISTINCT r.order_id) AS total_reviews, {_ratio('sum(price)', 'sum(items)')} AS avg_order_price,
  {_whole_mean('sum(variance)', 'sum(variances)')} AS avg_delivery_variance_days,
  {_percent('sum(late)', 'sum(items)')} AS late_delivery_rate
FROM silver.vw_fact_reviews r LEFT JOIN orders o ON r.order_id = o.order_id
GROUP BY review_score
""",
}

# The column of each mart that adds up to how much it covers.
VOLUME_COLUMNS = dict.fromkeys(GOLD_MARTS, "total_orders") | {
    "product_performance": "units_sold",
    "logistics_efficiency": "total_shipments",
    "payment_behavior": "transaction_count",
    "review_satisfaction": "total_reviews",
}


def define_live_views(spark: SparkSession, silver_root: str) -> None:
    """Define or replace the seven silver views and the eight mart views over the tables below ``silver_root``.

    The silver tables must exist, as a view takes its columns from them. Saved
    tables in the same namespaces stay as they are.
    """
    for namespace in ("silver", "gold"):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
    for name in SILVER_TABLES:
        spark.sql(f"CREATE OR REPLACE VIEW silver.vw_{name} AS SELECT * FROM parquet.`{silver_root}/{name}`")
    for name in GOLD_MARTS:
        spark.sql(f"CREATE OR REPLACE VIEW gold.vw_{name} AS {MART_VIEWS[name]}")


def view_volumes(spark: SparkSession) -> DataFrame:
    """How much each view shows now: rows of a silver view, orders, units or reviews that a mart covers."""
    volumes = [("silver", name, F.count(F.lit(1))) for name in SILVER_TABLES] + [
        ("gold", name, F.coalesce(F.sum(VOLUME_COLUMNS[name]), F.lit(0))) for name in GOLD_MARTS
    ]
    counted = [
        spark.table(f"{namespace}.vw_{name}").agg(volume.cast("bigint").alias("volume")).select(
            F.lit(namespace).alias("namespace"), F.lit(name).alias("name"), "volume"
        )
        for namespace, name, volume in volumes
    ]
    return reduce(DataFrame.unionByName, counted)
