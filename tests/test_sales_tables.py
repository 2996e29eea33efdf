"""Tables that grow by load equal those built at once, and renew only the days that a load touches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketlake.plans import gold, sales_tables
from marketlake.sources.raw import read_raw


def _files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names}


def test_loads_add_up_and_repeat_safely(spark, sf0001, tmp_path):
    headers, items = read_raw(spark, sf0001, "order_headers"), read_raw(spark, sf0001, "order_items")
    late = F.col("order_purchase_timestamp").substr(9, 2).isin("01", "15") & F.col("order_id").endswith("0")
    loads = [headers.where(~late), headers.where(late)]
    root = str(tmp_path)
    sales_tables.add_sales_load(loads[0], items, root, 0)
    first = {r.order_date: r for r in sales_tables.read_daily_sales(spark, root).collect()}
    first_files = _files(f"{root}/fact_sales") | _files(f"{root}/daily_sales")
    sales_tables.add_sales_load(loads[1], items, root, 1)
    second = {r.order_date: r for r in sales_tables.read_daily_sales(spark, root).collect()}
    assert first_files <= _files(root)
    sales_tables.add_sales_load(loads[1], items, root, 1)
    assert {r.order_date: r for r in sales_tables.read_daily_sales(spark, root).collect()} == second

    whole = gold.build_sales_overview(gold.plan_silver(spark, sf0001).fact_sales).collect()
    assert sorted(tuple(r)[:-1] for r in second.values() if r.order_date) == sorted(tuple(r) for r in whole if r.order_date)
    touched = {day for day, r in second.items() if r.load_number == 1}
    assert touched and {day.day for day in touched} == {1, 15}
    assert all(second[day] == first[day] for day in second.keys() - touched)
    assert sales_tables.read_sales(spark, root).count() == gold.plan_silver(spark, sf0001).fact_sales.count()


def test_small_loads_by_hand(spark, tmp_path):
    # Made-up orders: two on one day in different loads, one without a readable time.
    schema = "order_id string, customer_id string, order_purchase_timestamp string, order_estimated_delivery_date string, order_delivered_customer_date string"
    day = "2023-01-05 10:00:00"
    first = spark.createDataFrame([("a", "x", day, None, None), ("b", "y", "n/a", None, None)], schema)
    second = spark.createDataFrame([("c", "x", day, None, None)], schema)
    items = spark.createDataFrame(
        [(o, "p", "s", price, "1.00") for o, price in (("a", "10.00"), ("b", "5.00"), ("c", "2.50"), ("c", "2.50"))],
        "order_id string, product_id string, seller_id string, price string, freight_value string",
    )
    nothing, root = first.where("order_id = 'none'"), str(tmp_path)
    for number, load in enumerate((nothing, first, second)):
        sales_tables.add_sales_load(load, items, root, number)
    got = sales_tables.read_daily_sales(spark, root)
    rows = {(str(r.order_date), r.total_orders, r.unique_customers, r.total_revenue, r.total_freight_cost, r.load_number) for r in got.collect()}
    assert rows == {("2023-01-05", 2, 1, 15.0, 3.0, 2), ("None", 1, 1, 5.0, 1.0, 1)}
