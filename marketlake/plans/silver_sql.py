"""The silver tables stated as plain SQL over the raw tables, for cross-checking.

Written in the DuckDB dialect with every raw table available as a view under
its own name. Tests run these statements in DuckDB and compare the rows with
the Spark plans. The statements are independent restatements of the rules in
:mod:`marketlake.plans.silver`, using window ranking instead of aggregation.
"""

# Patterns the parsers accept (see marketlake.functions.parse).
DECIMAL_RE = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"
FLOAT_RE = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_RE = "[+-]?[0-9]+"


def money_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{DECIMAL_RE}') THEN TRY_CAST({c} AS DECIMAL(18,2)) END"


def float_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{FLOAT_RE}') THEN TRY_CAST({c} AS FLOAT) END"


def int_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{INTEGER_RE}') THEN TRY_CAST({c} AS INTEGER) END"


def ts_sql(c: str) -> str:
    return f"TRY_CAST({c} AS TIMESTAMP)"


DIM_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_city, customer_state
FROM customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY customer_id
  ORDER BY customer_unique_id NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST) = 1
"""

CATEGORY_LOOKUP_SQL = """
SELECT DISTINCT ON (product_category_name) product_category_name, product_category_name_english
FROM category_translation
WHERE product_category_name IS NOT NULL
ORDER BY product_category_name, product_category_name_english NULLS LAST
"""

DIM_PRODUCTS_SQL = f"""
SELECT product_id, category_name, product_weight_g FROM (
  SELECT p.product_id, t.product_category_name_english AS category_name,
         {float_sql('p.product_weight_g')} AS product_weight_g
  FROM products p LEFT JOIN ({CATEGORY_LOOKUP_SQL}) t
    ON p.product_category_name = t.product_category_name)
QUALIFY row_number() OVER (
  PARTITION BY product_id ORDER BY category_name NULLS LAST, product_weight_g NULLS LAST) = 1
"""

DIM_PRODUCTS_UNKNOWN_CATEGORY_SQL = f"""
SELECT product_id, category_name, product_weight_g FROM (
  SELECT p.product_id, coalesce(t.product_category_name_english, 'Unknown') AS category_name,
         {float_sql('p.product_weight_g')} AS product_weight_g
  FROM products p LEFT JOIN ({CATEGORY_LOOKUP_SQL}) t
    ON p.product_category_name = t.product_category_name)
QUALIFY row_number() OVER (
  PARTITION BY product_id ORDER BY category_name NULLS LAST, product_weight_g NULLS LAST) = 1
"""

DIM_SELLERS_SQL = """
SELECT seller_id, seller_city, seller_state
FROM sellers
QUALIFY row_number() OVER (
  PARTITION BY seller_id ORDER BY seller_city NULLS LAST, seller_state NULLS LAST) = 1
"""

DIM_LOCATIONS_SQL = f"""
SELECT * FROM (
  SELECT geolocation_zip_code_prefix AS zip_code,
         {float_sql('geolocation_lat')} AS lat,
         {float_sql('geolocation_lng')} AS lng,
         geolocation_city AS city, geolocation_state AS state
  FROM geolocation)
WHERE lat IS NOT NULL AND lng IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY zip_code ORDER BY lat NULLS LAST, lng NULLS LAST, city NULLS LAST, state NULLS LAST) = 1
"""

FACT_SALES_SQL = f"""
SELECT order_id, customer_id, product_id, seller_id, price, freight_value,
       order_date, estimated_delivery, actual_delivery, delivery_variance_days,
       coalesce(delivery_variance_days > 0, false) AS is_delayed
FROM (
  SELECT h.order_id, h.customer_id, i.product_id, i.seller_id,
         {money_sql('i.price')} AS price,
         {money_sql('i.freight_value')} AS freight_value,
         {ts_sql('h.order_purchase_timestamp')} AS order_date,
         {ts_sql('h.order_estimated_delivery_date')} AS estimated_delivery,
         {ts_sql('h.order_delivered_customer_date')} AS actual_delivery,
         CAST(date_diff('day', CAST({ts_sql('h.order_estimated_delivery_date')} AS DATE),
                        CAST({ts_sql('h.order_delivered_customer_date')} AS DATE)) AS INTEGER)
           AS delivery_variance_days
  FROM order_headers h JOIN order_items i ON h.order_id = i.order_id)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL
"""

FACT_PAYMENTS_SQL = f"""
SELECT * FROM (
  SELECT order_id,
         {int_sql('payment_sequential')} AS payment_sequential,
         payment_type,
         {int_sql('payment_installments')} AS payment_installments,
         {money_sql('payment_value')} AS payment_value
  FROM order_payments)
WHERE order_id IS NOT NULL AND payment_value IS NOT NULL
"""

FACT_REVIEWS_SQL = f"""
SELECT * FROM (
  SELECT review_id, order_id,
         {int_sql('review_score')} AS review_score,
         {ts_sql('review_creation_date')} AS review_date
  FROM order_reviews WHERE order_id IS NOT NULL)
QUALIFY row_number() OVER (
  PARTITION BY review_id, order_id ORDER BY review_score NULLS LAST, review_date NULLS LAST) = 1
"""

SILVER_SQL = {
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "dim_sellers": DIM_SELLERS_SQL,
    "dim_locations": DIM_LOCATIONS_SQL,
    "fact_sales": FACT_SALES_SQL,
    "fact_payments": FACT_PAYMENTS_SQL,
    "fact_reviews": FACT_REVIEWS_SQL,
}


def with_silver(body: str, *names: str) -> str:
    """Prefix ``body`` with CTEs for the named silver tables."""
    ctes = ",\n".join(f"{n} AS ({SILVER_SQL[n]})" for n in names)
    return f"WITH {ctes}\n{body}"
