"""Data-quality reports stated as plain SQL (DuckDB dialect), for cross-checking."""

from marketlake.plans.quality import NATURAL_KEYS, REFERENCES, REQUIRED_COLUMNS
from marketlake.plans.silver_sql import float_sql, int_sql, money_sql, ts_sql

_PARSE_SQL = {"float": float_sql, "int": int_sql, "money": money_sql, "timestamp": ts_sql}


def _validation_sql() -> str:
    parts = []
    for table, required in REQUIRED_COLUMNS.items():
        for column, kind in required.items():
            parsed = _PARSE_SQL[kind](column) if kind in _PARSE_SQL else column
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, true AS present, "
                f"count(*) FILTER (WHERE {column} IS NULL) AS null_count, "
                f"count(*) FILTER (WHERE {column} IS NOT NULL AND ({parsed}) IS NULL) AS failed_cast "
                f"FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


INPUT_VALIDATION_SQL = _validation_sql()

QUARANTINE_COUNTS_SQL = f"""
SELECT silver_table, reason, count(*) AS rows FROM (
  SELECT 'dim_customers' AS silver_table, 'null_key' AS reason FROM customers WHERE customer_id IS NULL
  UNION ALL
  SELECT 'dim_locations', 'bad_coordinates' FROM geolocation
   WHERE ({float_sql('geolocation_lat')}) IS NULL OR ({float_sql('geolocation_lng')}) IS NULL
  UNION ALL
  SELECT 'fact_sales',
         CASE WHEN h.customer_id IS NULL OR i.product_id IS NULL THEN 'null_key'
              WHEN ({money_sql('i.price')}) IS NULL THEN 'bad_price' END
  FROM order_headers h JOIN order_items i ON h.order_id = i.order_id
  UNION ALL
  SELECT 'fact_sales', 'orphan_item' FROM order_items i
   WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = i.order_id)
  UNION ALL
  SELECT 'fact_payments', CASE WHEN order_id IS NULL THEN 'null_key'
                               WHEN ({money_sql('payment_value')}) IS NULL THEN 'bad_value' END
  FROM order_payments
  UNION ALL
  SELECT 'fact_reviews', 'null_key' FROM order_reviews WHERE order_id IS NULL
) WHERE reason IS NOT NULL
GROUP BY silver_table, reason
"""


def _duplicate_sql() -> str:
    parts = []
    for table, keys in NATURAL_KEYS.items():
        any_null = " OR ".join(f"{k} IS NULL" for k in keys)
        key_list = ", ".join(keys)
        parts.append(
            f"""SELECT '{table}' AS table_name,
  (SELECT count(*) FROM {table}) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
  (SELECT count(*) FROM {table} WHERE {any_null}) AS null_keys,
  (SELECT count(*) FROM (SELECT {key_list} FROM {table} WHERE NOT ({any_null})
                         GROUP BY {key_list} HAVING count(*) >= 2)) AS repeated_keys,
  (SELECT count(*) FROM (SELECT {key_list} FROM (SELECT DISTINCT * FROM {table}) WHERE NOT ({any_null})
                         GROUP BY {key_list} HAVING count(*) >= 2)) AS conflicting_keys"""
        )
    return "\nUNION ALL\n".join(parts)


DUPLICATE_KEYS_SQL = _duplicate_sql()


def _orphan_sql() -> str:
    parts = []
    for src, ref, dst, key in REFERENCES:
        parts.append(
            f"""SELECT '{src}.{ref}->{dst}' AS relation, count(*) AS rows,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {dst} t WHERE t.{key} = s.{ref})) AS orphan_rows
FROM {src} s WHERE s.{ref} IS NOT NULL"""
        )
    return "\nUNION ALL\n".join(parts)


ORPHAN_REFERENCES_SQL = _orphan_sql()

NORMALIZED_CUSTOMERS_SQL = r"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       lower(regexp_replace(regexp_replace(customer_city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS customer_city,
       upper(regexp_replace(customer_state, '^\s+|\s+$', '', 'g')) AS customer_state
FROM customers
"""

TRANSLATION_GAPS_SQL = """
WITH gaps AS (
  SELECT DISTINCT product_category_name, product_id FROM products p
  WHERE product_category_name IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM category_translation t WHERE t.product_category_name = p.product_category_name))
SELECT g.product_category_name, count(DISTINCT g.product_id) AS products,
       CAST(coalesce(sum(u.units), 0) AS BIGINT) AS units_sold
FROM gaps g
LEFT JOIN (SELECT product_id, count(*) AS units FROM order_items GROUP BY product_id) u ON g.product_id = u.product_id
GROUP BY g.product_category_name
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH items AS (
  SELECT order_id, sum(coalesce({money_sql('price')}, 0) + coalesce({money_sql('freight_value')}, 0)) AS item_total
  FROM (SELECT DISTINCT * FROM order_items) WHERE order_id IS NOT NULL GROUP BY order_id),
paid AS (
  SELECT order_id, sum(coalesce({money_sql('payment_value')}, 0)) AS paid_total
  FROM (SELECT DISTINCT * FROM order_payments) WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT coalesce(i.order_id, p.order_id) AS order_id,
       CAST(i.item_total AS DECIMAL(18,2)) AS item_total,
       CAST(p.paid_total AS DECIMAL(18,2)) AS paid_total,
       CAST(p.paid_total - i.item_total AS DECIMAL(18,2)) AS difference
FROM items i FULL OUTER JOIN paid p ON i.order_id = p.order_id
WHERE i.item_total IS NULL OR p.paid_total IS NULL OR abs(p.paid_total - i.item_total) > 0.01
"""
