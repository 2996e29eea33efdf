"""Gold KPI marts over the silver star schema.

Eight marts feed the dashboards: daily sales, product performance, logistics
lanes, payment behaviour, customer segments, seller scorecards, regional sales
and review satisfaction. ``build_*`` functions take silver DataFrames; the
same-named job functions take a raw folder and plan silver and gold together,
so Catalyst prunes every column the mart does not read.

Mart definitions: means of integer columns are
truncated toward zero, and the marts that attach reviews to sales count a
sale once per review of its order (and a review once per item of its order).
The fan-out is computed without materialising it: reviews (or sales) are
first reduced to one row per order with their counts and sums, the join
becomes many-to-one, and every measure is weighted by the number of rows the
fan-out would have produced. This keeps the join output no larger than the
fact, whatever the number of reviews per order.

``*_corrected`` marts keep one review per order (the latest) and use
fractional means instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.measures import (
    flag_rate,
    fractional_mean,
    integer_mean,
    mean,
    percent,
    ratio,
    to_double,
    total,
)
from marketlake.operators.dedup import keep_first
from marketlake.plans import silver
from marketlake.sources.raw import read_raw

GOLD_MARTS = (
    "sales_overview",
    "product_performance",
    "logistics_efficiency",
    "payment_behavior",
    "customer_segmentation",
    "seller_performance",
    "regional_sales",
    "review_satisfaction",
)

# Spend tiers of the customer mart, checked from the highest threshold down.
VIP_THRESHOLD = 1000
REGULAR_THRESHOLD = 500


def delivery_days(order_date: str = "order_date", actual: str = "actual_delivery") -> Column:
    """Calendar days from purchase to delivery, time of day ignored."""
    return F.datediff(F.to_date(actual), F.to_date(order_date))


def _int_div(num: str, den: str) -> Column:
    """``num div den`` on already aggregated columns, NULL when ``den`` is 0 or NULL."""
    return F.expr(f"`{num}` div nullif(`{den}`, 0)").cast("int")


def year_month(date_col: Column) -> Column:
    """'yyyy-MM' of a date; '-' when the date is NULL, as string concatenation gives."""
    return F.concat_ws(
        "",
        F.year(date_col).cast("string"),
        F.lit("-"),
        F.lpad(F.month(date_col).cast("string"), 2, "0"),
    )


def build_sales_overview(fact_sales: DataFrame) -> DataFrame:
    """Orders, buyers, revenue, freight and average order value per purchase date."""
    daily = fact_sales.groupBy(F.to_date("order_date").alias("order_date")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("price").alias("_revenue"),
        F.sum("freight_value").alias("_freight"),
    )
    d = F.col("order_date")
    return daily.select(
        d,
        F.year(d).alias("order_year"),
        F.month(d).alias("order_month"),
        year_month(d).alias("year_month"),
        "total_orders",
        "unique_customers",
        to_double(F.col("_revenue")).alias("total_revenue"),
        to_double(F.col("_freight")).alias("total_freight_cost"),
        ratio(F.col("_revenue"), F.col("total_orders")).alias("avg_order_value"),
    )


def reviews_per_order(fact_reviews: DataFrame) -> DataFrame:
    """Reviews reduced to one row per order: how many, and the sum and count of scores."""
    return fact_reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_reviews"),
        F.sum("review_score").alias("_score_sum"),
        F.count("review_score").alias("_score_count"),
    )


def _with_review_weight(sales: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Attach per-order review aggregates; ``_w`` is how often the sale repeats in the fan-out."""
    joined = sales.join(reviews_per_order(fact_reviews), "order_id", "left")
    return joined.withColumn("_w", F.greatest(F.coalesce(F.col("_reviews"), F.lit(0)), F.lit(1)).cast("long"))


def build_product_performance(fact_sales: DataFrame, dim_products: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Units, sales, mean price and truncated mean review score per English category.

    Reviews are attached first: the sales fact comes out of the header-item
    join already partitioned by order_id, so the review join reuses that
    partitioning. Sales are then added up per product before they meet the
    dimension, so the rows of a very popular product never meet in one task.
    """
    weighted = _with_review_weight(fact_sales.select("order_id", "product_id", "price"), fact_reviews)
    w = F.col("_w")
    per_product = weighted.groupBy("product_id").agg(
        F.sum(w).alias("_units"),
        F.sum(F.col("price") * w).alias("_price"),
        F.sum("_score_sum").alias("_score_sum"),
        F.sum("_score_count").alias("_score_count"),
    )
    named = dim_products.select("product_id", "category_name").where(F.col("category_name").isNotNull())
    agg = per_product.join(named, "product_id", "inner").groupBy("category_name").agg(
        F.sum("_units").alias("units_sold"),
        F.sum("_price").alias("_sales"),
        F.sum("_score_sum").alias("_ss"),
        F.sum("_score_count").alias("_sc"),
    )
    return agg.select(
        "category_name",
        "units_sold",
        to_double(F.col("_sales")).alias("total_sales"),
        ratio(F.col("_sales"), F.col("units_sold")).alias("avg_unit_price"),
        _int_div("_ss", "_sc").alias("avg_review_score"),
    )


def build_logistics_efficiency(fact_sales: DataFrame, dim_customers: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Shipments, freight, delivery days and lateness per destination/origin state lane."""
    delivered = fact_sales.where(F.col("actual_delivery").isNotNull()).select(
        "order_id",
        "customer_id",
        "seller_id",
        "freight_value",
        delivery_days().alias("_days"),
        "delivery_variance_days",
        "is_delayed",
    )
    lanes = delivered.join(dim_customers.select("customer_id", "customer_state"), "customer_id", "inner").join(
        dim_sellers.select("seller_id", "seller_state"), "seller_id", "inner"
    )
    return lanes.groupBy(
        F.col("customer_state").alias("destination_state"), F.col("seller_state").alias("origin_state")
    ).agg(
        F.count_distinct("order_id").alias("total_shipments"),
        mean("freight_value").alias("avg_freight_cost"),
        integer_mean("_days").alias("avg_actual_delivery_days"),
        integer_mean("delivery_variance_days").alias("avg_days_hidden_or_late"),
        flag_rate("is_delayed").alias("late_delivery_rate"),
    )


def build_payment_behavior(fact_payments: DataFrame) -> DataFrame:
    """Orders, payment volume and truncated mean installments per payment type."""
    return fact_payments.groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("transaction_count"),
        total("payment_value").alias("total_payment_volume"),
        integer_mean("payment_installments").alias("avg_selected_installments"),
    )


def build_customer_segmentation(fact_sales: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders, spend, average order value and value tier per buying customer."""
    sales = fact_sales.select("customer_id", "order_id", "price").join(
        dim_customers.select("customer_id", "customer_state"), "customer_id", "inner"
    )
    agg = sales.groupBy("customer_id", "customer_state").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("price").alias("_spent"),
    )
    spent = F.col("_spent")
    return agg.select(
        "customer_id",
        "customer_state",
        "total_orders",
        to_double(spent).alias("total_spent"),
        ratio(spent, F.col("total_orders")).alias("avg_order_value"),
        F.when(spent >= VIP_THRESHOLD, "VIP Customer")
        .when(spent >= REGULAR_THRESHOLD, "Regular Customer")
        .otherwise("Low Value Customer")
        .alias("customer_segment"),
    )


def build_seller_performance(fact_sales: DataFrame, dim_sellers: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Seller scorecard with the review fan-out (a sale once per review of its order) and truncated means.

    Sales are added up per seller before they meet the dimension, so those of
    a very large seller never meet in one task.
    """
    sales = fact_sales.select(
        "order_id", "seller_id", "price", "freight_value", delivery_days().alias("_days"), "is_delayed"
    )
    # Reviews first, on the order_id partitioning the sales fact already has.
    weighted = _with_review_weight(sales, fact_reviews)
    w = F.col("_w")

    def wsum(c: Column) -> Column:
        return F.sum(F.when(c.isNotNull(), w))

    agg = weighted.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(F.col("price") * w).alias("_revenue"),
        F.sum(F.col("freight_value") * w).alias("_freight"),
        wsum(F.col("freight_value")).alias("_freight_n"),
        F.sum(F.col("_days") * w).alias("_days_sum"),
        wsum(F.col("_days")).alias("_days_n"),
        F.sum(F.when(F.col("is_delayed"), w).otherwise(0)).alias("_late"),
        F.sum(w).alias("_rows"),
        F.sum("_score_sum").alias("_ss"),
        F.sum("_score_count").alias("_sc"),
    )
    return agg.join(dim_sellers.select("seller_id", "seller_state"), "seller_id", "inner").select(
        "seller_id",
        "seller_state",
        "total_orders",
        to_double(F.col("_revenue")).alias("total_revenue"),
        ratio(F.col("_freight"), F.col("_freight_n")).alias("avg_freight_cost"),
        _int_div("_days_sum", "_days_n").alias("avg_delivery_days"),
        percent(F.col("_late"), F.col("_rows")).alias("late_delivery_rate"),
        _int_div("_ss", "_sc").alias("avg_review_score"),
    )


def build_regional_sales(fact_sales: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders, buyers, revenue, mean item price and freight per customer state."""
    sales = fact_sales.select("customer_id", "order_id", "price", "freight_value").join(
        dim_customers.select("customer_id", "customer_state"), "customer_id", "inner"
    )
    return sales.groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        total("price").alias("total_revenue"),
        mean("price").alias("avg_item_price"),
        total("freight_value").alias("total_freight_cost"),
    )


def sales_per_order(fact_sales: DataFrame) -> DataFrame:
    """Sales reduced to one row per order: items, price total, lateness sums."""
    return fact_sales.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum("price").alias("_price"),
        F.sum("delivery_variance_days").alias("_var_sum"),
        F.count("delivery_variance_days").alias("_var_n"),
        F.count_if("is_delayed").alias("_late"),
    )


def build_review_satisfaction(fact_reviews: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Reviewed orders, item price and lateness per review score (a review repeats per item)."""
    joined = fact_reviews.select("order_id", "review_score").join(sales_per_order(fact_sales), "order_id", "left")
    agg = joined.groupBy("review_score").agg(
        F.count_distinct("order_id").alias("total_reviews"),
        F.sum("_price").alias("_price"),
        F.sum("_items").alias("_items"),
        F.sum("_var_sum").alias("_var_sum"),
        F.sum("_var_n").alias("_var_n"),
        F.sum("_late").alias("_late"),
    )
    return agg.select(
        "review_score",
        "total_reviews",
        ratio(F.col("_price"), F.col("_items")).alias("avg_order_price"),
        _int_div("_var_sum", "_var_n").alias("avg_delivery_variance_days"),
        percent(F.col("_late"), F.col("_items")).alias("late_delivery_rate"),
    )


def latest_review_per_order(fact_reviews: DataFrame) -> DataFrame:
    """At most one review per order: the latest review_date (NULLs last), then smallest review_id."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    recency = F.timestamp_diff("MICROSECOND", epoch, F.col("review_date"))
    return keep_first(
        fact_reviews.select("order_id", "review_id", "review_score", "review_date"),
        ["order_id"],
        [(recency, True), F.col("review_id")],
    )


def build_product_performance_corrected(
    fact_sales: DataFrame, dim_products: DataFrame, fact_reviews: DataFrame
) -> DataFrame:
    """Category mart with one review per order and a fractional mean score."""
    sales = fact_sales.select("order_id", "product_id", "price").join(
        dim_products.select("product_id", "category_name").where(F.col("category_name").isNotNull()),
        "product_id",
        "inner",
    )
    review = latest_review_per_order(fact_reviews).select("order_id", "review_score")
    joined = sales.join(review, "order_id", "left")
    return joined.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("units_sold"),
        total("price").alias("total_sales"),
        mean("price").alias("avg_unit_price"),
        fractional_mean("review_score").alias("avg_review_score"),
    )


def build_seller_performance_corrected(
    fact_sales: DataFrame, dim_sellers: DataFrame, fact_reviews: DataFrame
) -> DataFrame:
    """Seller scorecard with one review per order and fractional means."""
    sales = fact_sales.select(
        "order_id", "seller_id", "price", "freight_value", delivery_days().alias("_days"), "is_delayed"
    )
    review = latest_review_per_order(fact_reviews).select("order_id", "review_score")
    joined = sales.join(review, "order_id", "left")
    scores = joined.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        total("price").alias("total_revenue"),
        mean("freight_value").alias("avg_freight_cost"),
        fractional_mean("_days").alias("avg_delivery_days"),
        flag_rate("is_delayed").alias("late_delivery_rate"),
        fractional_mean("review_score").alias("avg_review_score"),
    )
    states = dim_sellers.select("seller_id", "seller_state")
    return states.join(scores, "seller_id", "inner")


def build_gold(silver_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All eight marts over a dict of silver tables."""
    s = silver_tables
    return {
        "sales_overview": build_sales_overview(s["fact_sales"]),
        "product_performance": build_product_performance(s["fact_sales"], s["dim_products"], s["fact_reviews"]),
        "logistics_efficiency": build_logistics_efficiency(s["fact_sales"], s["dim_customers"], s["dim_sellers"]),
        "payment_behavior": build_payment_behavior(s["fact_payments"]),
        "customer_segmentation": build_customer_segmentation(s["fact_sales"], s["dim_customers"]),
        "seller_performance": build_seller_performance(s["fact_sales"], s["dim_sellers"], s["fact_reviews"]),
        "regional_sales": build_regional_sales(s["fact_sales"], s["dim_customers"]),
        "review_satisfaction": build_review_satisfaction(s["fact_reviews"], s["fact_sales"]),
    }


# ---------------------------------------------------------------------------
# Jobs over a raw folder: silver is planned in the same query, never written.


def splittable(dimension: DataFrame) -> DataFrame:
    """``dimension`` dealt out evenly, so that a join on its key shuffles both sides itself.

    The aggregation that builds a dimension leaves it partitioned by key. A
    join would reuse that, and then adaptive execution could not split the
    sales of a product or seller that holds a large share of all rows.
    """
    return dimension.hint("rebalance")


class _Silver:
    """Lazily planned silver tables over a raw folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.source_dir = spark, source_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    @property
    def fact_sales(self) -> DataFrame:
        return silver.build_fact_sales(self.raw("order_headers"), self.raw("order_items"))

    @property
    def dim_products(self) -> DataFrame:
        return splittable(silver.build_dim_products(self.raw("products"), self.raw("category_translation")))

    @property
    def dim_customers(self) -> DataFrame:
        return splittable(silver.build_dim_customers(self.raw("customers")))

    @property
    def dim_sellers(self) -> DataFrame:
        return splittable(silver.build_dim_sellers(self.raw("sellers")))

    @property
    def fact_reviews(self) -> DataFrame:
        return silver.build_fact_reviews(self.raw("order_reviews"))

    @property
    def fact_payments(self) -> DataFrame:
        return silver.build_fact_payments(self.raw("order_payments"))


def plan_silver(spark: SparkSession, source_dir: str) -> _Silver:
    """Silver plans over the raw tables in ``source_dir``."""
    return _Silver(spark, source_dir)


def _gold_job(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Save a mart as Snappy Parquet in place of its last copy and return it as read back."""
    from marketlake.runtime import table_folder
    from marketlake.sinks.parquet import write_table

    path = table_folder(spark, "gold", source_dir, name)
    write_table(df, path)
    return spark.read.parquet(path)


def sales_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales mart from the raw tables in ``source_dir``, saved to gold."""
    return _gold_job(spark, source_dir, "sales_overview", build_sales_overview(plan_silver(spark, source_dir).fact_sales))


def preview(mart: DataFrame, order_column: str, n: int = 10) -> DataFrame:
    """First ``n`` rows of a mart in ``order_column`` order, NULL first: a quick look."""
    return mart.orderBy(F.col(order_column).asc_nulls_first()).limit(n)


def mart_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First ten days of the daily sales mart, the NULL date first."""
    return preview(build_sales_overview(plan_silver(spark, source_dir).fact_sales), "order_date")


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category mart from the raw tables in ``source_dir``."""
    s = plan_silver(spark, source_dir)
    return _gold_job(spark, source_dir, "product_performance", build_product_performance(s.fact_sales, s.dim_products, s.fact_reviews))


def logistics_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lane mart from the raw tables in ``source_dir``."""
    s = plan_silver(spark, source_dir)
    return _gold_job(spark, source_dir, "logistics_efficiency", build_logistics_efficiency(s.fact_sales, s.dim_customers, s.dim_sellers))


def payment_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment mart from the raw tables in ``source_dir``."""
    return _gold_job(spark, source_dir, "payment_behavior", build_payment_behavior(plan_silver(spark, source_dir).fact_payments))


def customer_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer mart from the raw tables in ``source_dir``."""
    s = plan_silver(spark, source_dir)
    return _gold_job(spark, source_dir, "customer_segmentation", build_customer_segmentation(s.fact_sales, s.dim_customers))


def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller scorecard from the raw tables in ``source_dir``."""
    s = plan_silver(spark, source_dir)
    return _gold_job(spark, source_dir, "seller_performance", build_seller_performance(s.fact_sales, s.dim_sellers, s.fact_reviews))


def regional_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional mart from the raw tables in ``source_dir``."""
    s = plan_silver(spark, source_dir)
    return _gold_job(spark, source_dir, "regional_sales", build_regional_sales(s.fact_sales, s.dim_customers))


def review_satisfaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Satisfaction mart from the raw tables in ``source_dir``."""
    s = plan_silver(spark, source_dir)
    return _gold_job(spark, source_dir, "review_satisfaction", build_review_satisfaction(s.fact_reviews, s.fact_sales))


def product_performance_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category mart with one review per order and fractional means."""
    s = plan_silver(spark, source_dir)
    return build_product_performance_corrected(s.fact_sales, s.dim_products, s.fact_reviews)


def seller_performance_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller scorecard with one review per order and fractional means."""
    s = plan_silver(spark, source_dir)
    return build_seller_performance_corrected(s.fact_sales, s.dim_sellers, s.fact_reviews)
