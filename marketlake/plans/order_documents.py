"""One nested document per order, for search and customer support."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.parse import parse_int, parse_money, parse_timestamp
from marketlake.plans.gold import plan_silver
from marketlake.plans.orders import current_order_rows

CUSTOMER = "struct<customer_unique_id:string,customer_city:string,customer_state:string>"
ITEMS = (
    "array<struct<order_item_id:int,product_id:string,category_name:string,seller_id:string,"
    "price:decimal(18,2),freight_value:decimal(18,2)>>"
)
PAYMENTS = (
    "array<struct<payment_sequential:int,payment_type:string,payment_installments:int,payment_value:decimal(18,2)>>"
)
REVIEWS = "array<struct<review_id:string,review_score:int,review_date:timestamp_ntz>>"
DOCUMENT = (
    f"order_id string, order_status string, purchased_at timestamp_ntz, customer {CUSTOMER}, "
    f"items {ITEMS}, payments {PAYMENTS}, reviews {REVIEWS}"
)


def _listed(rows: DataFrame, name: str, fields: Sequence[Column | str]) -> DataFrame:
    """(order_id, list of all its rows), sorted by the fields in order, nulls first."""
    return rows.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def build_order_documents(
    order_headers: DataFrame,
    order_items: DataFrame,
    order_payments: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    fact_reviews: DataFrame,
) -> DataFrame:
    """Each order's current row with its customer, items, payments and reviews.

    Exact repeated rows count once. A value that does not parse is null, and
    its entry stays. Orders without entries have empty lists; an unknown
    customer is null. One order's lists must fit in a task, as a document is
    one row.
    """
    orders = current_order_rows(order_headers).select(
        "order_id", "customer_id", "order_status", parse_timestamp("order_purchase_timestamp").alias("purchased_at")
    )
    customers = dim_customers.select(
        "customer_id", F.struct("customer_unique_id", "customer_city", "customer_state").alias("customer")
    )
    items = order_items.distinct().join(dim_products.select("product_id", "category_name"), "product_id", "left")
    lists = {
        "items": (items, [
            parse_int("order_item_id").alias("order_item_id"), "product_id", "category_name", "seller_id",
            parse_money("price").alias("price"), parse_money("freight_value").alias("freight_value"),
        ]),
        "payments": (order_payments.distinct(), [
            parse_int("payment_sequential").alias("payment_sequential"), "payment_type",
            parse_int("payment_installments").alias("payment_installments"), parse_money("payment_value").alias("payment_value"),
        ]),
        "reviews": (fact_reviews, ["review_id", "review_score", "review_date"]),
    }
    documents = orders.join(customers, "customer_id", "left")
    for name, (rows, fields) in lists.items():
        documents = documents.join(_listed(rows, name, fields), "order_id", "left")
    empty = {"items": ITEMS, "payments": PAYMENTS, "reviews": REVIEWS}
    return documents.select(
        "order_id", "order_status", "purchased_at", "customer",
        *(F.coalesce(F.col(name), F.array().cast(kind)).alias(name) for name, kind in empty.items()),
    )


def write_documents(documents: DataFrame, path: str) -> None:
    """Write one JSON document per line, replacing what was there; null fields are written too."""
    documents.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOCUMENT).json(path)


def order_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One document per order, written as JSON and read back."""
    from marketlake.runtime import new_run_folder

    s = plan_silver(spark, source_dir)
    path = f"{new_run_folder(spark, 'order_documents')}/orders.json"
    raw = (s.raw(name) for name in ("order_headers", "order_items", "order_payments"))
    write_documents(build_order_documents(*raw, s.dim_customers, s.dim_products, s.fact_reviews), path)
    return read_documents(spark, path)
