"""Order-state and geography reports stated as plain SQL (DuckDB dialect), for cross-checking."""

from marketlake.plans.rounding_sql import half_up, rate
from marketlake.plans.orders import LIFECYCLE_COLUMNS, ORDER_COLUMNS, STATUS_PRECEDENCE
from marketlake.plans.silver_sql import FLOAT_RE, with_silver

_RANK = "CASE order_status " + " ".join(
    f"WHEN '{s}' THEN {len(STATUS_PRECEDENCE) - i}" for i, s in enumerate(STATUS_PRECEDENCE)
) + " ELSE 0 END"
_FILLED = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in LIFECYCLE_COLUMNS)
_ALL = ", ".join(f"{c} NULLS LAST" for c in ORDER_COLUMNS[1:])

ORDER_LATEST_STATE_SQL = f"""
SELECT {', '.join(ORDER_COLUMNS)} FROM order_headers WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ({_FILLED}) DESC, ({_RANK}) DESC, {_ALL}) = 1
"""

ORDER_STATUS_FUNNEL_SQL = f"""
SELECT purchase_month, order_status, orders,
       {rate('orders', 'sum(orders) OVER (PARTITION BY purchase_month)')} AS share
FROM (SELECT strftime(TRY_CAST(order_purchase_timestamp AS TIMESTAMP), '%Y-%m') AS purchase_month, order_status,
             count(*) AS orders
      FROM ({ORDER_LATEST_STATE_SQL}) GROUP BY 1, 2)
"""

SELLER_SHIPPING_SLA_SQL = f"""
SELECT i.seller_id, count(*) AS items,
       count(*) FILTER (WHERE TRY_CAST(o.order_delivered_carrier_date AS TIMESTAMP) > TRY_CAST(i.shipping_limit_date AS TIMESTAMP))
         AS late_handover,
       {rate("count(*) FILTER (WHERE TRY_CAST(o.order_delivered_carrier_date AS TIMESTAMP) > TRY_CAST(i.shipping_limit_date AS TIMESTAMP))", 'count(*)')}
         AS late_handover_rate
FROM (SELECT DISTINCT * FROM order_items) i
JOIN ({ORDER_LATEST_STATE_SQL}) o ON i.order_id = o.order_id
WHERE i.seller_id IS NOT NULL AND TRY_CAST(i.shipping_limit_date AS TIMESTAMP) IS NOT NULL
  AND TRY_CAST(o.order_delivered_carrier_date AS TIMESTAMP) IS NOT NULL
GROUP BY i.seller_id
"""


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{FLOAT_RE}') THEN TRY_CAST({c} AS DOUBLE) END"


VALID_POINTS_SQL = f"""
SELECT geolocation_zip_code_prefix AS zip_code,
       CAST(geolocation_lat AS DECIMAL(24,14)) AS lat, CAST(geolocation_lng AS DECIMAL(24,14)) AS lng,
       upper(trim(geolocation_state)) AS state
FROM geolocation
WHERE {_num('geolocation_lat')} BETWEEN -35 AND 6 AND {_num('geolocation_lng')} BETWEEN -75 AND -30
"""

ZIP_COORDINATES_SQL = f"SELECT zip_code, avg(lat) AS lat, avg(lng) AS lng FROM ({VALID_POINTS_SQL}) GROUP BY zip_code"

ZIP_CENTROIDS_SQL = f"""
WITH p AS ({VALID_POINTS_SQL}),
st AS (SELECT zip_code, state, count(*) AS n FROM p GROUP BY 1, 2)
SELECT c.zip_code, c.lat, c.lng, c.points, m.state
FROM (SELECT zip_code, CAST(avg(lat) AS DOUBLE) AS lat, CAST(avg(lng) AS DOUBLE) AS lng, count(*) AS points
      FROM p GROUP BY zip_code) c
JOIN (SELECT zip_code, arg_min(state, (-n, state IS NULL, state)) AS state FROM st GROUP BY zip_code) m USING (zip_code)
"""

CUSTOMER_PLACES_SQL = """
SELECT customer_id, customer_state, customer_zip_code_prefix FROM customers WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id NULLS LAST, customer_city NULLS LAST,
                           customer_state NULLS LAST, customer_zip_code_prefix NULLS LAST) = 1
"""

SELLER_PLACES_SQL = """
SELECT seller_id, seller_state, seller_zip_code_prefix FROM sellers
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY seller_city NULLS LAST, seller_state NULLS LAST,
                           seller_zip_code_prefix NULLS LAST) = 1
"""

CUSTOMER_LOCATION_ENRICHMENT_SQL = f"""
SELECT c.customer_id, c.customer_zip_code_prefix AS zip_code, CAST(z.lat AS DOUBLE) AS lat, CAST(z.lng AS DOUBLE) AS lng
FROM ({CUSTOMER_PLACES_SQL}) c LEFT JOIN ({ZIP_COORDINATES_SQL}) z ON c.customer_zip_code_prefix = z.zip_code
"""

_DISTANCE_ROWS = f"""
, z AS ({ZIP_COORDINATES_SQL}),
cp AS (SELECT c.customer_id, c.customer_state, CAST(z.lat AS DOUBLE) AS clat, CAST(z.lng AS DOUBLE) AS clng
       FROM ({CUSTOMER_PLACES_SQL}) c JOIN z ON c.customer_zip_code_prefix = z.zip_code),
sp AS (SELECT s.seller_id, s.seller_state, CAST(z.lat AS DOUBLE) AS slat, CAST(z.lng AS DOUBLE) AS slng
       FROM ({SELLER_PLACES_SQL}) s JOIN z ON s.seller_zip_code_prefix = z.zip_code),
d AS (
  SELECT f.*, sp.seller_state AS origin_state, cp.customer_state AS destination_state,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(clat) - radians(slat)) / 2), 2)
           + cos(radians(slat)) * cos(radians(clat)) * pow(sin((radians(clng) - radians(slng)) / 2), 2)))) AS km
  FROM fact_sales f JOIN cp ON f.customer_id = cp.customer_id JOIN sp ON f.seller_id = sp.seller_id)
"""

SHIPPING_DISTANCE_BY_LANE_SQL = with_silver(
    _DISTANCE_ROWS
    + """
SELECT origin_state, destination_state, count(*) AS items,
       CAST(sum(CAST(km AS DECIMAL(30,9))) AS DOUBLE) / count(*) AS avg_distance_km,
       CASE WHEN sum(CAST(km AS DECIMAL(30,9))) FILTER (WHERE freight_value IS NOT NULL) <> 0
            THEN CAST(sum(freight_value) FILTER (WHERE freight_value IS NOT NULL) AS DOUBLE)
                 / CAST(sum(CAST(km AS DECIMAL(30,9))) FILTER (WHERE freight_value IS NOT NULL) AS DOUBLE) END
         AS freight_per_km
FROM d GROUP BY origin_state, destination_state
""",
    "fact_sales",
)

DELIVERY_TIME_BY_DISTANCE_BAND_SQL = with_silver(
    _DISTANCE_ROWS
    + f"""
SELECT band, count(*) AS items, {half_up('sum(days) * 100', 'count(*)')} AS avg_delivery_days,
       {rate('count(*) FILTER (WHERE is_delayed)', 'count(*)')} AS late_rate
FROM (SELECT *, date_diff('day', CAST(order_date AS DATE), CAST(actual_delivery AS DATE)) AS days,
             CASE WHEN km >= 2000 THEN '2000+' WHEN km >= 1000 THEN '1000-2000' WHEN km >= 500 THEN '500-1000'
                  WHEN km >= 100 THEN '100-500' ELSE '0-100' END AS band
      FROM d WHERE actual_delivery IS NOT NULL AND order_date IS NOT NULL)
GROUP BY band
""",
    "fact_sales",
)

ORDER_APPROVAL_DELAY_SQL = with_silver(
    f"""
, o AS (
  SELECT order_id, TRY_CAST(order_purchase_timestamp AS TIMESTAMP) AS b, TRY_CAST(order_approved_at AS TIMESTAMP) AS a
  FROM ({ORDER_LATEST_STATE_SQL}) WHERE TRY_CAST(order_purchase_timestamp AS TIMESTAMP) IS NOT NULL),
t AS (SELECT DISTINCT order_id, payment_type FROM fact_payments WHERE payment_type IS NOT NULL),
r AS (
  SELECT strftime(o.b, '%Y-%m') AS purchase_month, t.payment_type,
         CASE WHEN o.a IS NOT NULL AND o.a >= o.b THEN date_diff('second', o.b, o.a) END AS s
  FROM o JOIN t ON o.order_id = t.order_id)
SELECT purchase_month, payment_type, count(*) AS orders, count(s) AS approved_orders,
       {half_up('sum(s) * 100', 'count(s) * 3600')} AS avg_approval_hours,
       {rate('count(*) FILTER (WHERE s <= 86400)', 'count(s)')} AS within_24h_pct
FROM r GROUP BY 1, 2
""",
    "fact_payments",
)

SELLER_CANCELLATION_RATE_SQL = f"""
WITH o AS (
  SELECT order_id, strftime(TRY_CAST(order_purchase_timestamp AS TIMESTAMP), '%Y-%m') AS purchase_month,
         order_status IN ('canceled', 'unavailable') AS cancelled
  FROM ({ORDER_LATEST_STATE_SQL}) WHERE TRY_CAST(order_purchase_timestamp AS TIMESTAMP) IS NOT NULL),
s AS (SELECT DISTINCT order_id, seller_id FROM order_items WHERE order_id IS NOT NULL AND seller_id IS NOT NULL)
SELECT s.seller_id, o.purchase_month, count(*) AS orders, count(*) FILTER (WHERE o.cancelled) AS cancelled_orders,
       {rate('count(*) FILTER (WHERE o.cancelled)', 'count(*)')} AS cancellation_rate
FROM o JOIN s ON o.order_id = s.order_id GROUP BY 1, 2
"""

ORDERS_GEO_SQL = {
    "order_latest_state": ORDER_LATEST_STATE_SQL,
    "order_status_funnel": ORDER_STATUS_FUNNEL_SQL,
    "seller_shipping_sla": SELLER_SHIPPING_SLA_SQL,
    "order_approval_delay": ORDER_APPROVAL_DELAY_SQL,
    "seller_cancellation_rate": SELLER_CANCELLATION_RATE_SQL,
    "zip_centroids": ZIP_CENTROIDS_SQL,
    "customer_location_enrichment": CUSTOMER_LOCATION_ENRICHMENT_SQL,
    "shipping_distance_by_lane": SHIPPING_DISTANCE_BY_LANE_SQL,
    "delivery_time_by_distance_band": DELIVERY_TIME_BY_DISTANCE_BAND_SQL,
}
