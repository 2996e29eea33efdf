"""Analytics reports stated as plain SQL (DuckDB dialect), for cross-checking."""

from marketlake.plans.rounding_sql import half_up, money_total, rate
from marketlake.plans.silver_sql import with_silver

MONTHLY_SALES_TREND_SQL = with_silver(
    f"""
, monthly AS (
  SELECT date_trunc('month', order_date) AS m, sum(price) AS revenue, count(DISTINCT order_id) AS orders
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT strftime(a.m, '%Y-%m') AS month, CAST(a.revenue AS DOUBLE) AS revenue, a.orders,
       CAST(b.revenue AS DOUBLE) AS prev_revenue,
       {half_up('(a.revenue - b.revenue) * 1000000', 'CAST(b.revenue * 100 AS HUGEINT)')} AS growth_pct
FROM monthly a LEFT JOIN monthly b ON b.m = a.m - INTERVAL 1 MONTH
""",
    "fact_sales",
)

HOURLY_WEEKDAY_DEMAND_SQL = with_silver(
    f"""
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, CAST(hour(order_date) AS INTEGER) AS hour,
       count(DISTINCT order_id) AS orders, {money_total('price')} AS revenue
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2
""",
    "fact_sales",
)

LATE_DELIVERY_BY_MONTH_STATE_SQL = with_silver(
    f"""
SELECT strftime(f.order_date, '%Y-%m') AS purchase_month, c.customer_state,
       count(*) AS items, count(*) FILTER (WHERE f.is_delayed) AS late_items,
       {rate('count(*) FILTER (WHERE f.is_delayed)', 'count(*)')} AS late_rate
FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id
WHERE f.order_date IS NOT NULL AND f.actual_delivery IS NOT NULL
GROUP BY 1, 2
""",
    "fact_sales",
    "dim_customers",
)

TOP_SELLERS_SQL = with_silver(
    """
SELECT CAST(row_number() OVER (ORDER BY sum(price) DESC, seller_id) AS INTEGER) AS rank, seller_id,
       CAST(sum(price) AS DOUBLE) AS revenue, count(DISTINCT order_id) AS orders
FROM fact_sales WHERE seller_id IS NOT NULL GROUP BY seller_id
ORDER BY rank LIMIT 20
""",
    "fact_sales",
)

TOP_PRODUCTS_PER_CATEGORY_SQL = with_silver(
    """
SELECT category_name, CAST(rank AS INTEGER) AS rank, product_id, units, CAST(revenue AS DOUBLE) AS revenue FROM (
  SELECT p.category_name, f.product_id, count(*) AS units, sum(f.price) AS revenue,
         row_number() OVER (PARTITION BY p.category_name ORDER BY count(*) DESC, sum(f.price) DESC, f.product_id) AS rank
  FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
  WHERE p.category_name IS NOT NULL GROUP BY p.category_name, f.product_id)
WHERE rank <= 5
""",
    "fact_sales",
    "dim_products",
)

CATEGORY_REVENUE_SHARE_SQL = with_silver(
    f"""
SELECT category_name, CAST(revenue AS DOUBLE) AS revenue,
       {half_up('revenue * 100000000', 'CAST(total * 100 AS HUGEINT)', 4)} AS share_pct,
       {half_up('running * 100000000', 'CAST(total * 100 AS HUGEINT)', 4)} AS cumulative_pct
FROM (
  SELECT category_name, revenue, sum(revenue) OVER () AS total,
         sum(revenue) OVER (ORDER BY revenue DESC, category_name ASC NULLS LAST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM (SELECT p.category_name, sum(f.price) AS revenue
        FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id GROUP BY p.category_name))
""",
    "fact_sales",
    "dim_products",
)

SELLER_RUNNING_REVENUE_SQL = with_silver(
    """
SELECT seller_id, month, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY seller_id ORDER BY month
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_revenue,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS month_rank
FROM (SELECT seller_id, strftime(order_date, '%Y-%m') AS month, sum(price) AS revenue
      FROM fact_sales WHERE seller_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
""",
    "fact_sales",
)

REPEAT_CUSTOMER_RATE_SQL = with_silver(
    f"""
SELECT first_state AS customer_state, count(*) AS persons, count(*) FILTER (WHERE orders >= 2) AS repeat_persons,
       {rate('count(*) FILTER (WHERE orders >= 2)', 'count(*)')} AS repeat_rate
FROM (
  SELECT c.customer_unique_id, count(DISTINCT f.order_id) AS orders,
         arg_min(c.customer_state, (f.order_date IS NULL, f.order_date, c.customer_state)) AS first_state
  FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id
  GROUP BY c.customer_unique_id)
GROUP BY first_state
""",
    "fact_sales",
    "dim_customers",
)

CUSTOMER_LIFETIME_VALUE_SQL = with_silver(
    """
SELECT c.customer_unique_id, count(DISTINCT f.order_id) AS orders,
       CAST(sum(f.price + coalesce(f.freight_value, 0)) AS DECIMAL(18,2)) AS spend,
       min(f.order_date) AS first_purchase, max(f.order_date) AS last_purchase,
       CASE WHEN count(DISTINCT f.order_id) > 1
            THEN (epoch(max(f.order_date)) - epoch(min(f.order_date))) / 86400.0 / (count(DISTINCT f.order_id) - 1)
       END AS avg_days_between
FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id
WHERE f.order_date IS NOT NULL
GROUP BY c.customer_unique_id
""",
    "fact_sales",
    "dim_customers",
)

CUSTOMER_RFM_SCORES_SQL = with_silver(
    """
, persons AS (
  SELECT c.customer_unique_id, max(f.order_date) AS last_order, count(DISTINCT f.order_id) AS frequency,
         sum(f.price) AS monetary
  FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id
  WHERE f.order_date IS NOT NULL GROUP BY c.customer_unique_id),
ref AS (SELECT CAST(max(last_order) AS DATE) + 1 AS d FROM persons),
base AS (
  SELECT p.*, CAST(date_diff('day', CAST(p.last_order AS DATE), ref.d) AS INTEGER) AS recency_days,
         count(*) OVER () AS n
  FROM persons p, ref),
scored AS (
  SELECT *,
    CAST(floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_unique_id) - 1) / n) + 1 AS INTEGER) AS r_score,
    CAST(floor(5 * (row_number() OVER (ORDER BY frequency, customer_unique_id) - 1) / n) + 1 AS INTEGER) AS f_score,
    CAST(floor(5 * (row_number() OVER (ORDER BY monetary, customer_unique_id) - 1) / n) + 1 AS INTEGER) AS m_score
  FROM base)
SELECT customer_unique_id, recency_days, frequency, CAST(monetary AS DECIMAL(18,2)) AS monetary,
       r_score, f_score, m_score, concat(r_score, f_score, m_score) AS rfm
FROM scored
""",
    "fact_sales",
    "dim_customers",
)

COHORT_RETENTION_SQL = with_silver(
    f"""
, active AS (
  SELECT DISTINCT c.customer_unique_id, date_trunc('month', f.order_date) AS m
  FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id WHERE f.order_date IS NOT NULL),
cohorts AS (SELECT customer_unique_id, min(m) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT strftime(k.cohort, '%Y-%m') AS cohort,
       CAST(date_diff('month', k.cohort, a.m) AS INTEGER) AS months_after,
       count(*) AS active, s.cohort_size,
       {rate('count(*)', 's.cohort_size')} AS retention_pct
FROM active a JOIN cohorts k USING (customer_unique_id) JOIN sizes s ON s.cohort = k.cohort
GROUP BY k.cohort, a.m, s.cohort_size
""",
    "fact_sales",
    "dim_customers",
)

BASKET_SIZE_DISTRIBUTION_SQL = with_silver(
    f"""
SELECT units, distinct_products, count(*) AS orders,
       {half_up('sum(value) * 100', 'count(*)')} AS avg_order_value
FROM (SELECT order_id, count(*) AS units, count(DISTINCT product_id) AS distinct_products, sum(price) AS value
      FROM fact_sales GROUP BY order_id)
GROUP BY units, distinct_products
""",
    "fact_sales",
)

INSTALLMENT_MIX_SQL = with_silver(
    f"""
SELECT payment_type, payment_installments, payments, CAST(value AS DOUBLE) AS value,
       {half_up('value * 1000000', 'CAST(type_total * 100 AS HUGEINT)')} AS share_pct
FROM (SELECT payment_type, payment_installments, count(*) AS payments, sum(payment_value) AS value,
             sum(sum(payment_value)) OVER (PARTITION BY payment_type) AS type_total
      FROM fact_payments GROUP BY payment_type, payment_installments)
""",
    "fact_payments",
)

FREIGHT_RATIO_SQL = with_silver(
    f"""
SELECT p.category_name,
       CASE WHEN p.product_weight_g IS NULL THEN 'unknown' WHEN p.product_weight_g < 1000 THEN 'light'
            WHEN p.product_weight_g < 10000 THEN 'medium' ELSE 'heavy' END AS weight_class,
       count(*) AS items,
       {half_up('sum(f.freight_value) * 1000000', 'CAST(sum(f.price) * 100 AS HUGEINT)')} AS freight_ratio_pct
FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
WHERE f.freight_value IS NOT NULL
GROUP BY 1, 2
""",
    "fact_sales",
    "dim_products",
)

PRICE_OUTLIERS_SQL = with_silver(
    """
, rows_ AS (
  SELECT s.*, p.category_name FROM (SELECT DISTINCT * FROM fact_sales) s
  JOIN dim_products p ON s.product_id = p.product_id WHERE p.category_name IS NOT NULL),
stats AS (
  SELECT category_name, avg(CAST(price AS DOUBLE)) AS m, stddev_pop(CAST(price AS DOUBLE)) AS s
  FROM rows_ GROUP BY category_name)
SELECT r.order_id, r.product_id, r.category_name, r.price, (CAST(r.price AS DOUBLE) - st.m) / st.s AS z
FROM rows_ r JOIN stats st USING (category_name)
WHERE st.s > 0 AND abs(CAST(r.price AS DOUBLE) - st.m) > 3 * st.s
""",
    "fact_sales",
    "dim_products",
)

ANALYTICS_SQL = {
    "monthly_sales_trend": MONTHLY_SALES_TREND_SQL,
    "hourly_weekday_demand": HOURLY_WEEKDAY_DEMAND_SQL,
    "late_delivery_by_month_state": LATE_DELIVERY_BY_MONTH_STATE_SQL,
    "top_sellers_by_revenue": TOP_SELLERS_SQL,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "category_revenue_share": CATEGORY_REVENUE_SHARE_SQL,
    "seller_running_revenue": SELLER_RUNNING_REVENUE_SQL,
    "repeat_customer_rate": REPEAT_CUSTOMER_RATE_SQL,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
    "installment_mix_by_type": INSTALLMENT_MIX_SQL,
    "freight_ratio_by_category": FREIGHT_RATIO_SQL,
    "price_outliers_by_category": PRICE_OUTLIERS_SQL,
}

DELIVERY_PROMISE_ACCURACY_SQL = with_silver(
    f"""
SELECT purchase_month, lateness_band, items,
       {rate('items', 'sum(items) OVER (PARTITION BY purchase_month)')} AS share_pct
FROM (SELECT strftime(order_date, '%Y-%m') AS purchase_month,
             CASE WHEN delivery_variance_days <= -1 THEN 'early' WHEN delivery_variance_days <= 0 THEN 'on_time'
                  WHEN delivery_variance_days <= 3 THEN '1-3' WHEN delivery_variance_days <= 7 THEN '4-7'
                  ELSE '8+' END AS lateness_band,
             count(*) AS items
      FROM fact_sales WHERE order_date IS NOT NULL AND delivery_variance_days IS NOT NULL GROUP BY 1, 2)
""",
    "fact_sales",
)

SELLER_REVIEW_TREND_SQL = with_silver(
    f"""
, latest AS (
  SELECT order_id, review_score FROM fact_reviews
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_date DESC NULLS LAST, review_id) = 1),
orders AS (
  SELECT seller_id, strftime(order_date, '%Y-%m') AS month, order_id,
         count(*) AS items, count(*) FILTER (WHERE is_delayed) AS late
  FROM fact_sales WHERE seller_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT o.seller_id, o.month, CAST(sum(o.items) AS BIGINT) AS items, {rate('sum(o.late)', 'sum(o.items)')} AS late_rate,
       count(l.review_score) AS reviewed_orders,
       {half_up('sum(l.review_score) * 100', 'count(l.review_score)')} AS avg_review_score
FROM orders o LEFT JOIN latest l ON o.order_id = l.order_id
GROUP BY 1, 2
""",
    "fact_sales",
    "fact_reviews",
)


def _payment_shift_sql() -> str:
    from marketlake.plans.orders_geo_sql import ORDER_LATEST_STATE_SQL

    return with_silver(
        f"""
, months AS (
  SELECT order_id, strftime(TRY_CAST(order_purchase_timestamp AS TIMESTAMP), '%Y-%m') AS purchase_month
  FROM ({ORDER_LATEST_STATE_SQL}) WHERE TRY_CAST(order_purchase_timestamp AS TIMESTAMP) IS NOT NULL),
per_type AS (
  SELECT m.purchase_month, p.payment_type, count(DISTINCT p.order_id) AS orders, sum(p.payment_value) AS value
  FROM fact_payments p JOIN months m ON p.order_id = m.order_id GROUP BY 1, 2)
SELECT purchase_month, payment_type, orders, CAST(value AS DOUBLE) AS value,
       {half_up('value * 1000000', 'CAST(sum(value) OVER (PARTITION BY purchase_month) * 100 AS HUGEINT)')} AS share_pct
FROM per_type
""",
        "fact_payments",
    )


PAYMENT_METHOD_SHIFT_SQL = _payment_shift_sql()

ANALYTICS_SQL.update(
    {
        "delivery_promise_accuracy": DELIVERY_PROMISE_ACCURACY_SQL,
        "seller_review_trend": SELLER_REVIEW_TREND_SQL,
        "payment_method_shift": PAYMENT_METHOD_SHIFT_SQL,
    }
)

REPEAT_PURCHASE_INTERVAL_SQL = with_silver(
    f"""
, dated AS (
  SELECT c.customer_unique_id AS p, c.customer_state, f.order_id, f.order_date
  FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id WHERE f.order_date IS NOT NULL),
person_orders AS (SELECT p, order_id, min(order_date) AS t FROM dated GROUP BY 1, 2),
first_state AS (SELECT p, arg_min(customer_state, (order_date, customer_state)) AS st FROM dated GROUP BY 1),
gaps AS (
  SELECT p, date_diff('day', CAST(t AS DATE), CAST(lead(t) OVER (PARTITION BY p ORDER BY t, order_id) AS DATE)) AS d
  FROM person_orders),
banded AS (
  SELECT g.p, s.st, g.d,
         CASE WHEN g.d <= 7 THEN '0-7' WHEN g.d <= 30 THEN '8-30' WHEN g.d <= 90 THEN '31-90'
              WHEN g.d <= 180 THEN '91-180' WHEN g.d <= 365 THEN '181-365' ELSE '366+' END AS band
  FROM gaps g JOIN first_state s ON g.p = s.p WHERE g.d IS NOT NULL)
SELECT st AS customer_state, band AS interval_band, count(*) AS gaps, count(DISTINCT p) AS persons,
       {half_up('sum(d) * 100', 'count(*)')} AS avg_days,
       {half_up('count(*) * 10000', 'sum(count(*)) OVER (PARTITION BY st)')} AS share_pct
FROM banded GROUP BY 1, 2
""",
    "fact_sales",
    "dim_customers",
)

CATEGORY_SEASONALITY_SQL = with_silver(
    f"""
, weekly AS (
  SELECT p.category_name, CAST(date_trunc('week', f.order_date) AS DATE) AS week_start, count(*) AS units
  FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
  WHERE f.order_date IS NOT NULL AND p.category_name IS NOT NULL GROUP BY 1, 2),
yearly AS (SELECT category_name, year(week_start) AS y, sum(units) AS year_units FROM weekly GROUP BY 1, 2),
weeks AS (SELECT year(week_start) AS y, count(DISTINCT week_start) AS n FROM weekly GROUP BY 1)
SELECT w.category_name, w.week_start, CAST(year(w.week_start) AS INTEGER) AS year, w.units,
       {half_up('y.year_units * 100', 'k.n')} AS avg_weekly_units,
       {half_up('w.units * k.n * 10000', 'y.year_units')} AS seasonality_pct
FROM weekly w JOIN yearly y ON w.category_name = y.category_name AND year(w.week_start) = y.y
JOIN weeks k ON year(w.week_start) = k.y
""",
    "fact_sales",
    "dim_products",
)

ANALYTICS_SQL.update(
    {
        "repeat_purchase_interval": REPEAT_PURCHASE_INTERVAL_SQL,
        "category_seasonality": CATEGORY_SEASONALITY_SQL,
    }
)

SELLER_CHURN_SQL = with_silver(
    f"""
, sellers AS (
  SELECT seller_id, min(order_date) AS first_sale, max(order_date) AS last_sale,
         count(DISTINCT order_id) AS orders, sum(price) AS revenue
  FROM fact_sales WHERE seller_id IS NOT NULL AND order_date IS NOT NULL GROUP BY seller_id),
as_of AS (SELECT CAST(max(order_date) AS DATE) AS d FROM fact_sales WHERE order_date IS NOT NULL)
SELECT s.seller_id, d.seller_state, s.first_sale, s.last_sale, strftime(s.last_sale, '%Y-%m') AS last_month,
       CAST(date_diff('day', CAST(s.last_sale AS DATE), a.d) AS INTEGER) AS days_since_last_sale,
       s.orders, CAST(s.revenue AS DOUBLE) AS lifetime_revenue
FROM sellers s CROSS JOIN as_of a LEFT JOIN dim_sellers d ON s.seller_id = d.seller_id
WHERE date_diff('day', CAST(s.last_sale AS DATE), a.d) > 90
""",
    "fact_sales",
    "dim_sellers",
)

FREIGHT_BY_LANE_WEIGHT_SQL = with_silver(
    f"""
, lanes AS (
  SELECT c.customer_state, s.seller_state, f.freight_value, TRY_CAST(p.product_weight_g AS DECIMAL(18,2)) AS grams,
         CASE WHEN p.product_weight_g < 1000 THEN 'light' WHEN p.product_weight_g < 10000 THEN 'medium'
              ELSE 'heavy' END AS weight_class
  FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
  JOIN dim_customers c ON f.customer_id = c.customer_id JOIN dim_sellers s ON f.seller_id = s.seller_id
  WHERE f.freight_value IS NOT NULL AND TRY_CAST(p.product_weight_g AS DECIMAL(18,2)) > 0)
SELECT customer_state AS destination_state, seller_state AS origin_state, weight_class, count(*) AS items,
       {money_total('freight_value')} AS freight,
       {half_up('sum(grams) * 100', '1000')} AS kilograms,
       {half_up('sum(freight_value) * 10000000', 'CAST(sum(grams) * 100 AS HUGEINT)')} AS freight_per_kg
FROM lanes GROUP BY 1, 2, 3
""",
    "fact_sales",
    "dim_customers",
    "dim_sellers",
    "dim_products",
)

ANALYTICS_SQL.update(
    {
        "seller_churn": SELLER_CHURN_SQL,
        "freight_by_lane_weight": FREIGHT_BY_LANE_WEIGHT_SQL,
    }
)

STATE_DELIVERY_GAP_SQL = with_silver(
    f"""
, rows AS (
  SELECT c.customer_state, strftime(f.order_date, '%Y-%m') AS purchase_month,
         date_diff('day', CAST(f.order_date AS DATE), CAST(f.estimated_delivery AS DATE)) AS promised,
         date_diff('day', CAST(f.order_date AS DATE), CAST(f.actual_delivery AS DATE)) AS actual
  FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id
  WHERE f.order_date IS NOT NULL AND f.estimated_delivery IS NOT NULL AND f.actual_delivery IS NOT NULL)
SELECT customer_state, purchase_month, count(*) AS delivered_items,
       {half_up('sum(promised) * 100', 'count(*)')} AS avg_promised_days,
       {half_up('sum(actual) * 100', 'count(*)')} AS avg_actual_days,
       {half_up('sum(promised - actual) * 100', 'count(*)')} AS avg_slack_days
FROM rows GROUP BY 1, 2
""",
    "fact_sales",
    "dim_customers",
)

ANALYTICS_SQL["state_delivery_gap"] = STATE_DELIVERY_GAP_SQL

REVIEW_AFTER_LATE_DELIVERY_SQL = with_silver(
    f"""
, latest AS (
  SELECT order_id, review_score FROM fact_reviews WHERE review_score BETWEEN 1 AND 5
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_date DESC NULLS LAST, review_id) = 1),
lateness AS (SELECT order_id, max(delivery_variance_days) AS late FROM fact_sales GROUP BY order_id),
rows AS (
  SELECT l.review_score,
         CASE WHEN t.late IS NULL THEN 'undelivered' WHEN t.late <= -1 THEN 'early' WHEN t.late <= 0 THEN 'on_time'
              WHEN t.late <= 3 THEN '1-3' WHEN t.late <= 7 THEN '4-7' ELSE '8+' END AS band
  FROM latest l JOIN lateness t ON l.order_id = t.order_id
  WHERE l.review_score BETWEEN 1 AND 5)
SELECT band AS lateness_band, count(*) AS reviewed_orders,
       {half_up('sum(review_score) * 100', 'count(*)')} AS avg_review_score,
       {rate('count(*) FILTER (WHERE review_score <= 2)', 'count(*)')} AS low_score_pct
FROM rows GROUP BY 1
""",
    "fact_sales",
    "fact_reviews",
)

ANALYTICS_SQL["review_after_late_delivery"] = REVIEW_AFTER_LATE_DELIVERY_SQL
