"""Raw marketplace tables (bronze) as received: every column a nullable string.

Tables are located by name below a root folder that holds one
``<name>.parquet`` entry per table. Columns are always selected by name, never
by position, because exports may add or reorder columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The nine raw inputs of the refresh, and the manifest that lists the files to land.
RAW_TABLES = (
    "customers",
    "sellers",
    "products",
    "category_translation",
    "geolocation",
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
)
MANIFEST_TABLE = "landing_manifest"

# Columns of each raw table as exported.
RAW_COLUMNS = {
    "customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "products": [
        "product_id", "product_category_name", "product_name_length", "product_description_length",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    ],
    "category_translation": ["product_category_name", "product_category_name_english"],
    "geolocation": [
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state",
    ],
    "order_headers": [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    ],
    "order_items": [
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
    ],
    "order_payments": ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
    "order_reviews": [
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp",
    ],
    "landing_manifest": ["csv_relative_url", "file_name"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table by name from ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_all(spark: SparkSession, root: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """Lazily bind every named raw table; nothing is read until a plan runs."""
    return {n: read_raw(spark, root, n) for n in names}
