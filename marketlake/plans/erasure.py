"""Removing everything about persons from raw tables, silver and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.plans import gold, refresh, silver
from marketlake.runtime import shared_root
from marketlake.sinks.parquet import write_table

# Raw tables with rows about a person's orders, and the silver tables built from them and from the customers.
ORDER_TABLES = ("order_headers", "order_items", "order_payments", "order_reviews", "followup_reviews")
PERSONAL_SILVER = ("dim_customers", "fact_sales", "fact_payments", "fact_reviews")


def without_persons(raw: dict[str, DataFrame], persons: DataFrame) -> dict[str, DataFrame]:
    """Raw tables without the rows of ``persons`` (column customer_unique_id) and of all their orders.

    An order belongs to a person if any of its header rows names one of the
    person's customer_ids. Ids are compared exactly, and a null id matches
    nothing. Tables without personal rows are returned as they are.
    """
    shared_root(persons.sparkSession)
    # Checkpointed because every table below is compared with them.
    named = persons.select("customer_unique_id").where(F.col("customer_unique_id").isNotNull()).distinct().checkpoint()
    accounts = raw["customers"].join(named, "customer_unique_id", "left_semi").select("customer_id")
    orders = raw["order_headers"].join(accounts, "customer_id", "left_semi").select("order_id").distinct().checkpoint()
    kept = {name: raw[name].join(orders, "order_id", "left_anti").select(*raw[name].columns) for name in ORDER_TABLES}
    customers = raw["customers"].join(named, "customer_unique_id", "left_anti").select(*raw["customers"].columns)
    return raw | kept | {"customers": customers}


def erase_persons(raw: dict[str, DataFrame], persons: DataFrame, lake: refresh.LakeLayout) -> DataFrame:
    """Write a lake without ``persons`` and report the rows of each table before and after.

    The new lake has the six raw tables that held personal rows, all silver
    tables that the marts need and the eight marts. It must lie elsewhere than
    the tables in ``raw``: those stay readable until the new lake is complete,
    and are then for their owner to delete. Erasing again from the new lake
    removes nothing.
    """
    spark = persons.sparkSession
    changed = ("customers", *ORDER_TABLES)
    for name, rows in without_persons(raw, persons).items():
        if name in changed:
            write_table(rows, f"{lake.bronze}/{name}")
    cleaned = raw | {name: spark.read.parquet(f"{lake.bronze}/{name}") for name in changed}
    built = (*PERSONAL_SILVER, "dim_products", "dim_sellers")
    for name in built:
        write_table(refresh.SILVER_BUILDERS[name](cleaned), f"{lake.silver}/{name}")
    stored = {name: spark.read.parquet(f"{lake.silver}/{name}") for name in built}
    for name, mart in gold.build_gold(stored).items():
        write_table(mart, f"{lake.gold}/{name}")
    counts = [("bronze", name, raw[name], cleaned[name]) for name in changed] + [
        ("silver", name, refresh.SILVER_BUILDERS[name](raw), stored[name]) for name in silver.SILVER_TABLES if name in PERSONAL_SILVER
    ]
    report = [(layer, name, before.count(), after.count()) for layer, name, before, after in counts]
    return spark.createDataFrame(report, "layer string, table_name string, rows_before bigint, rows_after bigint")
