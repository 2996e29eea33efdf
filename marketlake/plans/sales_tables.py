"""A sales fact and a daily sales mart that grow load by load.

A new load of orders touches few days, so it is not worth building everything
again. The sales of each load are stored in a folder of their own, by purchase
month. Then only the days that the load touches are summed up again, over the
sales of all loads, and take the place of their earlier rows in the mart. All
other days stay as they are. Delivering the same load again replaces its own
rows by equal ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.upsert import read_current, read_if_written, store_batch
from marketlake.plans.gold import build_sales_overview
from marketlake.plans.silver import build_fact_sales
from marketlake.sinks.parquet import write_table

LOAD, MONTH = "load_number", "purchase_month"


def newest_load_first() -> list:
    return [(F.col(LOAD), True)]


def read_sales(spark: SparkSession, root: str) -> DataFrame | None:
    """Sales of all loads with their load number and purchase month, or None while there are none."""
    return read_if_written(spark, f"{root}/fact_sales")


def read_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """The daily sales mart, with the number of the load that last renewed each day."""
    return read_current(spark, f"{root}/daily_sales", ["order_date"], newest_load_first())


def add_sales_load(order_headers: DataFrame, order_items: DataFrame, root: str, number: int) -> None:
    """Add load ``number`` of order headers to both tables below ``root``; ``order_items`` has their items.

    Loads are numbered 0, 1, ... and come in that order; the latest one may be
    delivered again. Sales without a parseable purchase time make one group,
    the null day.
    """
    spark = order_headers.sparkSession
    sales = build_fact_sales(order_headers, order_items).withColumn(MONTH, F.date_format("order_date", "yyyyMM").cast("int"))
    # Few files per month, but more than one for a month with very many sales.
    write_table(sales.hint("rebalance", MONTH), f"{root}/fact_sales/{LOAD}={number}", [MONTH])
    stored = read_sales(spark, root)
    if stored is None:
        touched = sales
    else:
        # A list of calendar days, so the scan below only opens the folders of their months.
        day = F.to_date("order_date")
        days = [row[0] for row in stored.where(F.col(LOAD) == number).select(day).distinct().collect()]
        dated = [date for date in days if date is not None]
        in_month = F.col(MONTH).isin(sorted({date.year * 100 + date.month for date in dated})) & day.isin(dated)
        touched = stored.where(in_month | (F.col("order_date").isNull() if None in days else F.lit(False)))
    renewed = build_sales_overview(touched).withColumn(LOAD, F.lit(number))
    store_batch(renewed, f"{root}/daily_sales", number, ["order_date"], newest_load_first())
