"""Sales by purchase month, customer state and category, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.gold import plan_silver
from marketlake.plans.silver_sql import with_silver

DIMENSIONS = {"month": "all_months", "customer_state": "all_states", "category_name": "all_categories"}


def build_sales_cube(fact_sales: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Units, orders and revenue for all eight ways to keep or total the three dimensions.

    A flag per dimension tells a total (the dimension is null and the flag
    true) from rows whose own value is null. Orders are counted once in each
    row, so those of a total may be fewer than the sum of its parts. Sales
    without a purchase time, or whose customer or product is unknown, are left
    out.

    Items are first added up per order, so the eightfold rows that the
    subtotals need are made from orders and not from items.
    """
    sales = (
        fact_sales.where(F.col("order_date").isNotNull())
        .select("order_id", "customer_id", "product_id", "price", F.date_format("order_date", "yyyy-MM").alias("month"))
        .join(dim_customers.select("customer_id", "customer_state"), "customer_id")
        .join(dim_products.select("product_id", "category_name"), "product_id")
    )
    per_order = sales.groupBy(*DIMENSIONS, "order_id").agg(F.count(F.lit(1)).alias("_units"), F.sum("price").alias("_revenue"))
    return (
        per_order.cube(*DIMENSIONS)
        .agg(
            *((F.grouping(column) == 1).alias(flag) for column, flag in DIMENSIONS.items()),
            F.sum("_units").alias("units"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("_revenue").cast("decimal(18,2)").alias("revenue"),
        )
        .select(*DIMENSIONS, *DIMENSIONS.values(), "units", "orders", "revenue")
    )


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, orders and revenue by month, state and category with all subtotals."""
    s = plan_silver(spark, source_dir)
    return build_sales_cube(s.fact_sales, s.dim_customers, s.dim_products)


SALES_CUBE_SQL = with_silver(
    """
SELECT strftime(order_date, '%Y-%m') AS month, customer_state, category_name,
       grouping(strftime(order_date, '%Y-%m')) = 1 AS all_months, grouping(customer_state) = 1 AS all_states,
       grouping(category_name) = 1 AS all_categories,
       count(*) AS units, count(DISTINCT order_id) AS orders, CAST(sum(price) AS DECIMAL(18,2)) AS revenue
FROM fact_sales JOIN dim_customers USING (customer_id) JOIN dim_products USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY CUBE (strftime(order_date, '%Y-%m'), customer_state, category_name)
""",
    "fact_sales",
    "dim_customers",
    "dim_products",
)
