"""Sales cube, seller payouts, seller records and address history against SQL, and by hand on small tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from comparisons import assert_same_rows
from pyspark.sql import functions as F

from marketlake.plans import addresses, cube, seller_history, settlement
from marketlake.sources.raw import RAW_COLUMNS

JOBS = {
    "sales_cube": (cube.sales_cube, cube.SALES_CUBE_SQL),
    "seller_payouts": (settlement.seller_payouts, settlement.SELLER_PAYOUTS_SQL),
    "seller_record_at_purchase": (seller_history.seller_record_at_purchase, seller_history.SELLER_RECORD_AT_PURCHASE_SQL),
    "customer_address_history": (addresses.customer_address_history, addresses.CUSTOMER_ADDRESS_HISTORY_SQL),
}


@pytest.mark.parametrize("name", list(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = JOBS[name]
    assert_same_rows(job(spark, root), sql, root)


def test_cube_tells_totals_from_nulls(spark):
    # Made-up sales: one order with a known and an unknown category.
    sales = spark.createDataFrame(
        [("o", "c", "p", "10.00"), ("o", "c", "q", "5.00"), ("n", "gone", "p", "1.00")],
        "order_id string, customer_id string, product_id string, price string",
    ).withColumn("price", F.col("price").cast("decimal(18,2)")).withColumn("order_date", F.lit("2023-02-03").cast("timestamp_ntz"))
    customers = spark.createDataFrame([("c", "SP")], "customer_id string, customer_state string")
    products = spark.createDataFrame([("p", "toys"), ("q", None)], "product_id string, category_name string")
    rows = cube.build_sales_cube(sales, customers, products).where("NOT all_months AND NOT all_states").collect()
    assert {(r.category_name, r.all_categories, r.units, r.orders, r.revenue) for r in rows} == {
        ("toys", False, 1, 1, Decimal("10.00")), (None, False, 1, 1, Decimal("5.00")), (None, True, 2, 1, Decimal("15.00")),
    }


def test_cents_left_over_go_to_the_largest_losses(spark):
    # Made-up shares: 100 split by 1:1:1, and 7 by 5:3:0.
    rows = [("a", 100, 1, "x"), ("a", 100, 1, None), ("a", 100, 1, "b"), ("c", 7, 5, "x"), ("c", 7, 3, "y"), ("c", 7, 0, "z")]
    shares = spark.createDataFrame(rows, "order_id string, paid int, weight int, seller_id string").select(
        "order_id", "seller_id", *(F.col(c).cast(settlement.CENTS).alias(c) for c in ("paid", "weight"))
    )
    got = settlement.split_by_weight(shares, "order_id", "paid", "weight", "seller_id").collect()
    assert {(r.order_id, r.seller_id): int(r.share) for r in got} == {
        ("a", "b"): 34, ("a", "x"): 33, ("a", None): 33, ("c", "x"): 4, ("c", "y"): 3, ("c", "z"): 0,
    }


def test_returning_to_an_address_starts_a_period(spark):
    # Made-up orders of one person in zip codes 1, 1, 2, 1, and of another in 1.
    zips = {"a": "1", "b": "1", "c": "2", "d": "1", "e": "1"}
    customers = spark.createDataFrame(
        [(k, "q" if k == "e" else "p", z, "city", "SP") for k, z in zips.items()],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string",
    )
    columns = RAW_COLUMNS["order_headers"]
    headers = spark.createDataFrame(
        [(f"o{k}", k, "created", f"2023-01-0{n} 00:00:00", None, None, None, None) for n, k in enumerate(zips, 1)],
        ", ".join(f"{c} string" for c in columns),
    )
    got = sorted(
        (r.customer_unique_id, r.period, r.zip_code, r.valid_from.day, r.valid_to and r.valid_to.day, r.orders)
        for r in addresses.build_customer_address_history(customers, headers).collect()
    )
    assert got == [("p", 1, "1", 1, 3, 2), ("p", 2, "2", 3, 4, 1), ("p", 3, "1", 4, None, 1), ("q", 1, "1", 5, None, 1)]


def test_seller_record_counts_only_what_came_before(spark):
    # Made-up orders of one seller: two at the same second, then one after a late delivery and a survey answer.
    orders = [("a", "2023-01-01 10:00:00", "2023-01-05 09:00:00", "2023-01-03 00:00:00"), ("b", "2023-01-01 10:00:00", None, None)]
    orders += [("c", "2023-01-05 09:00:00", None, None), ("d", "2023-01-05 09:00:01", None, None), ("e", "n/a", None, None)]
    names = ["order_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]
    headers = spark.createDataFrame(orders, ", ".join(f"{n} string" for n in names))
    headers = headers.select(*(F.col(c) if c in names else F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS["order_headers"]))
    items = spark.createDataFrame([(i, "s") for i in "aabcde"] + [("a", None)], "order_id string, seller_id string")
    answers = [("a", "4", "2023-01-05 08:00:00"), ("a", "1", "2023-01-05 09:00:00"), ("a", "9", "2023-01-02 08:00:00")]
    reviews = spark.createDataFrame(answers + answers[:1], "order_id string, review_score string, review_answer_timestamp string")
    found = seller_history.build_seller_record_at_purchase(headers, items, reviews).drop("seller_id", "purchased_at")
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", 0, 0, 0, 0, None), ("b", 0, 0, 0, 0, None), ("c", 2, 0, 0, 1, 4.0), ("d", 3, 1, 1, 2, 2.5),
    ]
