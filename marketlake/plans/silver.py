"""Silver star schema: four dimensions and three facts built from bronze.

Each ``build_*`` function is a pure DataFrame plan over raw tables; the
same-named job function reads the raw tables from a folder, writes the table
as Parquet (replacing the previous copy) and returns it as read back.

Rules:

* dimensions keep one row per key; customers drop the NULL key, the other
  dimensions keep one NULL-key row;
* the product category is translated through an exact-text lookup, so a
  missing or untranslated category is NULL (see :func:`build_dim_products`
  for the 'Unknown' variant);
* the sales fact joins every order header to every item of the order, with no
  dedup and no status filter, and flags a delivery as delayed when it lands on
  a later calendar day than promised (never NULL);
* payments keep repeated rows; reviews keep one row per (review, order).

Deliberate changes: money is ``decimal(18,2)`` (exact sums), times are
``timestamp_ntz`` (dates do not move with the session time zone), and the
row kept per key is the first in a stated order instead of an arbitrary one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.parse import parse_float, parse_int, parse_money, parse_timestamp
from marketlake.operators.dedup import keep_first
from marketlake.sinks.parquet import write_table
from marketlake.sources.raw import read_raw

SILVER_TABLES = (
    "dim_customers",
    "dim_products",
    "dim_sellers",
    "dim_locations",
    "fact_sales",
    "fact_payments",
    "fact_reviews",
)

# The raw table each silver table is counted against in refresh reports.
SILVER_SOURCES = {
    "dim_customers": "customers",
    "dim_products": "products",
    "dim_sellers": "sellers",
    "dim_locations": "geolocation",
    "fact_sales": "order_items",
    "fact_payments": "order_payments",
    "fact_reviews": "order_reviews",
}

UNKNOWN_CATEGORY = "Unknown"


def build_dim_customers(customers: DataFrame) -> DataFrame:
    """One row per non-NULL customer_id, values exactly as received."""
    dim = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    return keep_first(dim.where(F.col("customer_id").isNotNull()), ["customer_id"])


def category_lookup(category_translation: DataFrame) -> DataFrame:
    """One English name per source category; repeated translation rows collapse."""
    lookup = category_translation.select("product_category_name", "product_category_name_english")
    return keep_first(lookup.where(F.col("product_category_name").isNotNull()), ["product_category_name"])


def build_dim_products(
    products: DataFrame, category_translation: DataFrame, unknown_category: str | None = None
) -> DataFrame:
    """One row per product_id with its English category and parsed weight.

    With ``unknown_category`` set, a missing or untranslated category gets that
    label after the lookup, which is what the documentation promises; by
    default it stays NULL, as the standard dimension defines it.
    """
    lookup = category_lookup(category_translation)
    joined = products.select("product_id", "product_category_name", "product_weight_g").join(
        lookup, "product_category_name", "left"
    )
    category = F.col("product_category_name_english")
    if unknown_category is not None:
        category = F.coalesce(category, F.lit(unknown_category))
    dim = joined.select(
        "product_id",
        category.alias("category_name"),
        parse_float("product_weight_g").alias("product_weight_g"),
    )
    return keep_first(dim, ["product_id"])


def build_dim_sellers(sellers: DataFrame) -> DataFrame:
    """One row per seller_id (the NULL id kept as one row), values as received."""
    return keep_first(sellers.select("seller_id", "seller_city", "seller_state"), ["seller_id"])


def build_dim_locations(geolocation: DataFrame) -> DataFrame:
    """One observed point per zip prefix: rows without coordinates dropped first."""
    points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code"),
        parse_float("geolocation_lat").alias("lat"),
        parse_float("geolocation_lng").alias("lng"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
    ).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    return keep_first(points, ["zip_code"])


def build_fact_sales(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per (order header, item) pair of the same order, with delivery lateness."""
    # Times are read before the join, which then moves 8 bytes for each instead of its text.
    headers = order_headers.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()).select(
        "order_id",
        "customer_id",
        parse_timestamp("order_purchase_timestamp").alias("order_date"),
        parse_timestamp("order_estimated_delivery_date").alias("estimated_delivery"),
        parse_timestamp("order_delivered_customer_date").alias("actual_delivery"),
    )
    items = (
        order_items.select(
            "order_id",
            "product_id",
            "seller_id",
            parse_money("price").alias("price"),
            parse_money("freight_value").alias("freight_value"),
        )
        .where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .where(F.col("price").isNotNull())
    )
    sales = headers.join(items, "order_id", "inner")
    variance = F.datediff(F.to_date("actual_delivery"), F.to_date("estimated_delivery"))
    return sales.select(
        "order_id",
        "customer_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "order_date",
        "estimated_delivery",
        "actual_delivery",
        variance.alias("delivery_variance_days"),
        F.coalesce(variance > 0, F.lit(False)).alias("is_delayed"),
    )


def build_fact_payments(order_payments: DataFrame) -> DataFrame:
    """One row per payment row (repeats kept) with a parseable value and an order."""
    return order_payments.select(
        "order_id",
        parse_int("payment_sequential").alias("payment_sequential"),
        "payment_type",
        parse_int("payment_installments").alias("payment_installments"),
        parse_money("payment_value").alias("payment_value"),
    ).where(F.col("order_id").isNotNull() & F.col("payment_value").isNotNull())


def build_fact_reviews(order_reviews: DataFrame) -> DataFrame:
    """One row per (review_id, order_id) with an order, first by score then date."""
    reviews = order_reviews.select(
        "review_id",
        "order_id",
        parse_int("review_score").alias("review_score"),
        parse_timestamp("review_creation_date").alias("review_date"),
    ).where(F.col("order_id").isNotNull())
    return keep_first(reviews, ["review_id", "order_id"])


def build_silver(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All seven silver plans over a dict of raw tables."""
    return {
        "dim_customers": build_dim_customers(raw["customers"]),
        "dim_products": build_dim_products(raw["products"], raw["category_translation"]),
        "dim_sellers": build_dim_sellers(raw["sellers"]),
        "dim_locations": build_dim_locations(raw["geolocation"]),
        "fact_sales": build_fact_sales(raw["order_headers"], raw["order_items"]),
        "fact_payments": build_fact_payments(raw["order_payments"]),
        "fact_reviews": build_fact_reviews(raw["order_reviews"]),
    }


def _silver_job(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    from marketlake.runtime import table_folder

    path = table_folder(spark, "silver", source_dir, name)
    write_table(df, path)
    return spark.read.parquet(path)


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension written to silver and read back."""
    return _silver_job(spark, source_dir, "dim_customers", build_dim_customers(read_raw(spark, source_dir, "customers")))


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension (NULL category when untranslated) written to silver and read back."""
    df = build_dim_products(read_raw(spark, source_dir, "products"), read_raw(spark, source_dir, "category_translation"))
    return _silver_job(spark, source_dir, "dim_products", df)


def dim_products_unknown_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension labelling missing or untranslated categories 'Unknown'."""
    return build_dim_products(
        read_raw(spark, source_dir, "products"),
        read_raw(spark, source_dir, "category_translation"),
        unknown_category=UNKNOWN_CATEGORY,
    )


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension written to silver and read back."""
    return _silver_job(spark, source_dir, "dim_sellers", build_dim_sellers(read_raw(spark, source_dir, "sellers")))


def dim_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension written to silver and read back."""
    return _silver_job(spark, source_dir, "dim_locations", build_dim_locations(read_raw(spark, source_dir, "geolocation")))


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact written to silver and read back."""
    df = build_fact_sales(read_raw(spark, source_dir, "order_headers"), read_raw(spark, source_dir, "order_items"))
    return _silver_job(spark, source_dir, "fact_sales", df)


def fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments fact written to silver and read back."""
    return _silver_job(spark, source_dir, "fact_payments", build_fact_payments(read_raw(spark, source_dir, "order_payments")))


def fact_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews fact written to silver and read back."""
    return _silver_job(spark, source_dir, "fact_reviews", build_fact_reviews(read_raw(spark, source_dir, "order_reviews")))
