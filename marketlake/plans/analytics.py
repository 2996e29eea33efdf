"""Sales, customer and seller analytics over the silver star schema.

Trends, rankings, shares, cohorts, RFM scores and basket statistics that the
KPI marts do not answer. Every report aggregates first (map-side combine) and
applies windows only to the aggregated rows, partitioned by their group, so a
window never sees raw fact rows; rankings over a whole table use
:func:`marketlake.operators.ranking.global_row_number`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.measures import fractional_mean, mean, percent, ratio, to_double
from marketlake.operators.ranking import attach_scalars, global_row_number
from marketlake.plans.gold import delivery_days, plan_silver


def month_of(c: str | Column) -> Column:
    """'yyyy-MM' of a timestamp or date."""
    return F.date_format(c, "yyyy-MM")


# ---------------------------------------------------------------------------
# Trends


def build_monthly_sales_trend(fact_sales: DataFrame) -> DataFrame:
    """Monthly revenue and orders, with the previous calendar month and growth."""
    monthly = (
        fact_sales.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc(F.to_date("order_date"), "month").alias("_month"))
        .agg(F.sum("price").alias("_revenue"), F.count_distinct("order_id").alias("orders"))
    )
    previous = monthly.select(
        F.add_months("_month", 1).alias("_month"), F.col("_revenue").alias("_prev")
    )
    joined = monthly.join(previous, "_month", "left")
    growth = ratio((F.col("_revenue") - F.col("_prev")) * 100, F.col("_prev"))
    return joined.select(
        month_of("_month").alias("month"),
        to_double(F.col("_revenue")).alias("revenue"),
        "orders",
        to_double(F.col("_prev")).alias("prev_revenue"),
        growth.alias("growth_pct"),
    )


def build_hourly_weekday_demand(fact_sales: DataFrame) -> DataFrame:
    """Orders and revenue by weekday (1 = Monday) and hour of the purchase time."""
    sales = fact_sales.where(F.col("order_date").isNotNull())
    return sales.groupBy(
        (F.weekday("order_date") + 1).alias("weekday"), F.hour("order_date").alias("hour")
    ).agg(F.count_distinct("order_id").alias("orders"), to_double(F.sum("price")).alias("revenue"))


def build_late_delivery_by_month_state(fact_sales: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Late share of delivered items per purchase month and customer state."""
    delivered = fact_sales.where(F.col("order_date").isNotNull() & F.col("actual_delivery").isNotNull())
    joined = delivered.select("customer_id", "order_date", "is_delayed").join(
        dim_customers.select("customer_id", "customer_state"), "customer_id", "inner"
    )
    agg = joined.groupBy(month_of("order_date").alias("purchase_month"), "customer_state").agg(
        F.count(F.lit(1)).alias("items"), F.count_if("is_delayed").alias("late_items")
    )
    return agg.withColumn("late_rate", percent(F.col("late_items"), F.col("items")))


# ---------------------------------------------------------------------------
# Rankings and shares


def seller_revenue(fact_sales: DataFrame) -> DataFrame:
    return (
        fact_sales.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.sum("price").alias("_revenue"), F.count_distinct("order_id").alias("orders"))
    )


TOP_SELLERS = 20


def build_top_sellers_by_revenue(fact_sales: DataFrame, n: int = TOP_SELLERS) -> DataFrame:
    """The ``n`` sellers with the highest revenue (ties by seller_id), ranked 1..n."""
    order = [F.col("_revenue").desc(), F.col("seller_id").asc()]
    top = seller_revenue(fact_sales).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "seller_id",
        to_double(F.col("_revenue")).alias("revenue"),
        "orders",
    )


TOP_PRODUCTS_PER_CATEGORY = 5


def build_top_products_per_category(
    fact_sales: DataFrame, dim_products: DataFrame, n: int = TOP_PRODUCTS_PER_CATEGORY
) -> DataFrame:
    """The ``n`` best-selling products by units (then revenue, then id) of each category.

    ``row_number() <= n`` lets Spark keep only the top ``n`` per category in
    each task before the window shuffle, so a dominant category stays cheap.
    """
    sales = fact_sales.select("product_id", "price").join(
        dim_products.select("product_id", "category_name").where(F.col("category_name").isNotNull()), "product_id"
    )
    per_product = sales.groupBy("category_name", "product_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("_revenue")
    )
    w = Window.partitionBy("category_name").orderBy(F.col("units").desc(), F.col("_revenue").desc(), F.col("product_id"))
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "category_name", F.col("rank").cast("int"), "product_id", "units", to_double(F.col("_revenue")).alias("revenue")
    )


def build_category_revenue_share(fact_sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Each category's share of revenue and the running share, largest first.

    The window runs over one row per category, never over sales rows.
    """
    sales = fact_sales.select("product_id", "price").join(dim_products.select("product_id", "category_name"), "product_id")
    per_category = sales.groupBy("category_name").agg(F.sum("price").alias("_revenue"))
    everything = Window.partitionBy(F.lit(1))
    running = everything.orderBy(F.col("_revenue").desc(), F.col("category_name").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.sum("_revenue").over(everything)
    share = ratio(F.col("_revenue") * 100, total, 4)
    cumulative = ratio(F.sum("_revenue").over(running) * 100, total, 4)
    return per_category.select(
        "category_name",
        to_double(F.col("_revenue")).alias("revenue"),
        share.alias("share_pct"),
        cumulative.alias("cumulative_pct"),
    )


def build_seller_running_revenue(fact_sales: DataFrame) -> DataFrame:
    """Monthly revenue per seller with a running total and dense rank within the month."""
    monthly = (
        fact_sales.where(F.col("seller_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("seller_id", month_of("order_date").alias("month"))
        .agg(F.sum("price").alias("_revenue"))
    )
    to_date = Window.partitionBy("seller_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_month = Window.partitionBy("month").orderBy(F.col("_revenue").desc())
    return monthly.select(
        "seller_id",
        "month",
        to_double(F.col("_revenue")).alias("revenue"),
        to_double(F.sum("_revenue").over(to_date)).alias("running_revenue"),
        F.dense_rank().over(in_month).cast("int").alias("month_rank"),
    )


# ---------------------------------------------------------------------------
# Customers (a person is a customer_unique_id)


def person_sales(fact_sales: DataFrame, dim_customers: DataFrame, dated: bool = True) -> DataFrame:
    sales = fact_sales.where(F.col("order_date").isNotNull()) if dated else fact_sales
    return sales.join(
        dim_customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "inner"
    )


def build_repeat_customer_rate(fact_sales: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Persons and repeat buyers per state of each person's first purchase."""
    sales = person_sales(fact_sales, dim_customers, dated=False)
    first = F.struct(
        F.col("order_date").isNull().alias("_n"), F.col("order_date").alias("_d"), F.col("customer_state").alias("_s")
    )
    persons = sales.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("_orders"), F.min(first).alias("_first")
    )
    agg = persons.groupBy(F.col("_first._s").alias("customer_state")).agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(F.col("_orders") >= 2).alias("repeat_persons")
    )
    return agg.withColumn("repeat_rate", percent(F.col("repeat_persons"), F.col("persons")))


def build_customer_lifetime_value(fact_sales: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per person: orders, spend with freight, first and last purchase, mean days between orders."""
    sales = person_sales(fact_sales, dim_customers)
    zero = F.lit(0).cast("decimal(18,2)")
    persons = sales.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("price") + F.coalesce(F.col("freight_value"), zero)).alias("_spend"),
        F.min("order_date").alias("first_purchase"),
        F.max("order_date").alias("last_purchase"),
    )
    span_days = F.timestamp_diff("SECOND", F.col("first_purchase"), F.col("last_purchase")) / F.lit(86400.0)
    return persons.select(
        "customer_unique_id",
        "orders",
        F.col("_spend").cast("decimal(18,2)").alias("spend"),
        "first_purchase",
        "last_purchase",
        F.when(F.col("orders") > 1, span_days / (F.col("orders") - 1)).alias("avg_days_between"),
    )


RFM_BUCKETS = 5


def build_customer_rfm_scores(fact_sales: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per person with 1-5 quintile scores (5 best)."""
    sales = person_sales(fact_sales, dim_customers)
    persons = sales.groupBy("customer_unique_id").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("price").alias("monetary"),
    )
    reference = sales.agg(F.date_add(F.to_date(F.max("order_date")), 1).alias("_reference"))
    scored = attach_scalars(persons, reference).withColumn(
        "recency_days", F.datediff(F.col("_reference"), F.to_date("_last")).cast("int")
    )
    uid = F.col("customer_unique_id").asc()

    def score(df: DataFrame, order: list[Column], name: str) -> DataFrame:
        numbered = global_row_number(df, order, f"_r_{name}")
        r, n = F.col(f"_r_{name}"), F.col(f"_r_{name}_total")
        return numbered.withColumn(name, (F.floor(F.lit(RFM_BUCKETS) * (r - 1) / n) + 1).cast("int")).drop(
            f"_r_{name}", f"_r_{name}_total"
        )

    scored = score(scored, [F.col("recency_days").desc(), uid], "r_score")
    scored = score(scored, [F.col("frequency").asc(), uid], "f_score")
    scored = score(scored, [F.col("monetary").asc(), uid], "m_score")
    return scored.select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        F.col("monetary").cast("decimal(18,2)").alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]).alias("rfm"),
    )


def build_cohort_retention(fact_sales: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort active in each later calendar month."""
    sales = person_sales(fact_sales, dim_customers)
    active = sales.select("customer_unique_id", F.trunc(F.to_date("order_date"), "month").alias("_month")).distinct()
    cohorts = active.groupBy("customer_unique_id").agg(F.min("_month").alias("_cohort"))
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_after = (
        (F.year("_month") - F.year("_cohort")) * 12 + F.month("_month") - F.month("_cohort")
    ).cast("int")
    counts = (
        active.join(cohorts, "customer_unique_id")
        .groupBy("_cohort", months_after.alias("months_after"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return counts.join(sizes, "_cohort").select(
        month_of("_cohort").alias("cohort"),
        "months_after",
        "active",
        "cohort_size",
        percent(F.col("active"), F.col("cohort_size")).alias("retention_pct"),
    )


# ---------------------------------------------------------------------------
# Baskets, payments, freight and prices


def build_basket_size_distribution(fact_sales: DataFrame) -> DataFrame:
    """Orders by number of units and distinct products, with their mean order value."""
    orders = fact_sales.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.sum("price").alias("_value"),
    )
    return orders.groupBy("units", "distinct_products").agg(
        F.count(F.lit(1)).alias("orders"), mean("_value").alias("avg_order_value")
    )


def build_installment_mix_by_type(fact_payments: DataFrame) -> DataFrame:
    """Payment value by installment count within each payment type, with its share."""
    mix = fact_payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("_value")
    )
    type_total = F.sum("_value").over(Window.partitionBy("payment_type"))
    return mix.select(
        "payment_type",
        "payment_installments",
        "payments",
        to_double(F.col("_value")).alias("value"),
        ratio(F.col("_value") * 100, F.nullif(type_total, F.lit(0))).alias("share_pct"),
    )


def weight_class(weight: Column) -> Column:
    """'light' below 1 kg, 'medium' below 10 kg, 'heavy' otherwise, 'unknown' without a weight."""
    return (
        F.when(weight.isNull(), "unknown")
        .when(weight < 1000, "light")
        .when(weight < 10000, "medium")
        .otherwise("heavy")
    )


def build_freight_ratio_by_category(fact_sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Freight as a percentage of price per category and weight class."""
    sales = fact_sales.where(F.col("freight_value").isNotNull()).select("product_id", "price", "freight_value")
    joined = sales.join(dim_products, "product_id", "inner")
    agg = joined.groupBy("category_name", weight_class(F.col("product_weight_g")).alias("weight_class")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("freight_value").alias("_freight"), F.sum("price").alias("_price")
    )
    return agg.select(
        "category_name",
        "weight_class",
        "items",
        ratio(F.col("_freight") * 100, F.nullif(F.col("_price"), F.lit(0))).alias("freight_ratio_pct"),
    )


OUTLIER_SIGMAS = 3


def build_price_outliers_by_category(fact_sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Item rows priced more than three standard deviations from their category mean."""
    rows = fact_sales.distinct().join(
        dim_products.select("product_id", "category_name").where(F.col("category_name").isNotNull()), "product_id"
    )
    stats = rows.groupBy("category_name").agg(
        F.avg(F.col("price").cast("double")).alias("_m"), F.stddev_pop(F.col("price").cast("double")).alias("_s")
    )
    scored = rows.join(stats, "category_name")
    deviation = F.col("price").cast("double") - F.col("_m")
    return scored.where((F.col("_s") > 0) & (F.abs(deviation) > OUTLIER_SIGMAS * F.col("_s"))).select(
        "order_id", "product_id", "category_name", "price", (deviation / F.col("_s")).alias("z")
    )


# ---------------------------------------------------------------------------
# Jobs over a raw folder


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and orders with month-over-month growth."""
    return build_monthly_sales_trend(plan_silver(spark, source_dir).fact_sales)


def hourly_weekday_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue by weekday and hour of purchase."""
    return build_hourly_weekday_demand(plan_silver(spark, source_dir).fact_sales)


def late_delivery_by_month_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-delivery rate per purchase month and customer state."""
    s = plan_silver(spark, source_dir)
    return build_late_delivery_by_month_state(s.fact_sales, s.dim_customers)


def top_sellers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 sellers with the highest revenue."""
    return build_top_sellers_by_revenue(plan_silver(spark, source_dir).fact_sales)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-selling products of each category."""
    s = plan_silver(spark, source_dir)
    return build_top_products_per_category(s.fact_sales, s.dim_products)


def category_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's revenue share with the running share."""
    s = plan_silver(spark, source_dir)
    return build_category_revenue_share(s.fact_sales, s.dim_products)


def seller_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly seller revenue with running total and rank in the month."""
    return build_seller_running_revenue(plan_silver(spark, source_dir).fact_sales)


def repeat_customer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat buyers per state of first purchase."""
    s = plan_silver(spark, source_dir)
    return build_repeat_customer_rate(s.fact_sales, s.dim_customers)


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime spend, orders and purchase spacing per person."""
    s = plan_silver(spark, source_dir)
    return build_customer_lifetime_value(s.fact_sales, s.dim_customers)


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per person."""
    s = plan_silver(spark, source_dir)
    return build_customer_rfm_scores(s.fact_sales, s.dim_customers)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention of first-purchase cohorts."""
    s = plan_silver(spark, source_dir)
    return build_cohort_retention(s.fact_sales, s.dim_customers)


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders by basket size."""
    return build_basket_size_distribution(plan_silver(spark, source_dir).fact_sales)


def installment_mix_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment value by installment count within each payment type."""
    return build_installment_mix_by_type(plan_silver(spark, source_dir).fact_payments)


def freight_ratio_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight share of price per category and weight class."""
    s = plan_silver(spark, source_dir)
    return build_freight_ratio_by_category(s.fact_sales, s.dim_products)


def price_outliers_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item rows priced far from their category mean."""
    s = plan_silver(spark, source_dir)
    return build_price_outliers_by_category(s.fact_sales, s.dim_products)


# ---------------------------------------------------------------------------
# Delivery promise, seller service trend and payment mix over time

# Lateness bands of delivered items, by days after the promised date: (label, upper bound inclusive).
LATENESS_BANDS = (("early", -1), ("on_time", 0), ("1-3", 3), ("4-7", 7))
LATEST_BAND = "8+"


def lateness_band(days: Column) -> Column:
    band = None
    for label, upper in LATENESS_BANDS:
        band = F.when(days <= upper, label) if band is None else band.when(days <= upper, label)
    return band.otherwise(LATEST_BAND)


def build_delivery_promise_accuracy(fact_sales: DataFrame) -> DataFrame:
    """Delivered items per purchase month and lateness band, with the band's share of the month."""
    delivered = fact_sales.where(F.col("order_date").isNotNull() & F.col("delivery_variance_days").isNotNull())
    counts = delivered.groupBy(
        month_of("order_date").alias("purchase_month"),
        lateness_band(F.col("delivery_variance_days")).alias("lateness_band"),
    ).agg(F.count(F.lit(1)).alias("items"))
    month_items = F.sum("items").over(Window.partitionBy("purchase_month"))
    return counts.withColumn("share_pct", percent(F.col("items"), month_items))


def build_seller_review_trend(fact_sales: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Per seller and purchase month: items, late share, reviewed orders and mean score.

    Each order counts its latest review once, so orders with several reviews
    do not weigh more.
    """
    from marketlake.plans.gold import latest_review_per_order

    sales = fact_sales.where(F.col("seller_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "order_id", "seller_id", month_of("order_date").alias("month"), "is_delayed"
    )
    review = latest_review_per_order(fact_reviews).select("order_id", "review_score")
    orders = sales.groupBy("seller_id", "month", "order_id").agg(
        F.count(F.lit(1)).alias("_items"), F.count_if("is_delayed").alias("_late")
    )
    return orders.join(review, "order_id", "left").groupBy("seller_id", "month").agg(
        F.sum("_items").alias("items"),
        percent(F.sum("_late"), F.sum("_items")).alias("late_rate"),
        F.count("review_score").alias("reviewed_orders"),
        fractional_mean("review_score").alias("avg_review_score"),
    )


def build_payment_method_shift(fact_payments: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Orders and value per payment type and purchase month, with the type's share of the month's value."""
    from marketlake.functions.parse import parse_timestamp

    months = current_orders.select(
        "order_id", month_of(parse_timestamp("order_purchase_timestamp")).alias("purchase_month")
    ).where(F.col("purchase_month").isNotNull())
    paid = fact_payments.join(months, "order_id", "inner")
    per_type = paid.groupBy("purchase_month", "payment_type").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("payment_value").alias("_value")
    )
    month_value = F.sum("_value").over(Window.partitionBy("purchase_month"))
    return per_type.select(
        "purchase_month",
        "payment_type",
        "orders",
        to_double(F.col("_value")).alias("value"),
        ratio(F.col("_value") * 100, month_value).alias("share_pct"),
    )


def delivery_promise_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """How early or late deliveries land against the promised date, per purchase month."""
    return build_delivery_promise_accuracy(plan_silver(spark, source_dir).fact_sales)


def seller_review_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly service trend per seller: lateness and review score."""
    s = plan_silver(spark, source_dir)
    return build_seller_review_trend(s.fact_sales, s.fact_reviews)


def payment_method_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment type mix per purchase month."""
    from marketlake.plans.orders import current_order_rows

    s = plan_silver(spark, source_dir)
    return build_payment_method_shift(s.fact_payments, current_order_rows(s.raw("order_headers")))


# ---------------------------------------------------------------------------
# Repurchase spacing and category seasonality

# Bands of days between a person's consecutive orders: (label, upper bound inclusive).
INTERVAL_BANDS = (("0-7", 7), ("8-30", 30), ("31-90", 90), ("91-180", 180), ("181-365", 365))
LONGEST_INTERVAL = "366+"


def interval_band(days: Column) -> Column:
    band = None
    for label, upper in INTERVAL_BANDS:
        band = F.when(days <= upper, label) if band is None else band.when(days <= upper, label)
    return band.otherwise(LONGEST_INTERVAL)


def build_repeat_purchase_interval(fact_sales: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Calendar days between each person's consecutive orders, banded, per state of first purchase.

    An order's time is its earliest purchase timestamp; a person's orders are
    ordered by time, then order_id. Instead of a window per person (one task
    would hold every order of a person with a third of all orders), all orders
    are numbered in one range-partitioned sort by (person, time, order_id) and
    each is joined to the next number, which is spread evenly over tasks.
    """
    sales = person_sales(fact_sales, dim_customers)
    orders = sales.groupBy("customer_unique_id", "order_id").agg(F.min("order_date").alias("_t"))
    first = sales.groupBy("customer_unique_id").agg(
        F.min(F.struct(F.col("order_date").alias("_d"), F.col("customer_state").alias("_s"))).alias("_first")
    )
    numbered = global_row_number(
        orders, [F.col("customer_unique_id").asc(), F.col("_t").asc(), F.col("order_id").asc()], "_r"
    ).select("customer_unique_id", "_t", "_r")
    following = numbered.select(
        F.col("customer_unique_id").alias("_p"), F.col("_t").alias("_next"), (F.col("_r") - 1).alias("_r")
    )
    gaps = (
        numbered.join(following, "_r")
        .where(F.col("customer_unique_id") == F.col("_p"))
        .select("customer_unique_id", F.datediff(F.to_date("_next"), F.to_date("_t")).alias("_days"))
    )
    banded = gaps.join(first, "customer_unique_id").select(
        "customer_unique_id",
        F.col("_first._s").alias("customer_state"),
        interval_band(F.col("_days")).alias("interval_band"),
        "_days",
    )
    counts = banded.groupBy("customer_state", "interval_band").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.count_distinct("customer_unique_id").alias("persons"),
        ratio(F.sum("_days"), F.count(F.lit(1))).alias("avg_days"),
    )
    state_gaps = F.sum("gaps").over(Window.partitionBy("customer_state"))
    return counts.withColumn("share_pct", percent(F.col("gaps"), state_gaps))


def build_category_seasonality(fact_sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Weekly units per category against the category's mean week of the same year.

    Weeks start on Monday and belong to the year of their first day. The mean
    week of a year is the category's units that year over the weeks of that
    year in which anything sold, so weeks without a sale of the category count
    as zero. ``seasonality_pct`` is 100 for an average week.
    """
    sales = fact_sales.where(F.col("order_date").isNotNull()).select("product_id", "order_date").join(
        dim_products.select("product_id", "category_name").where(F.col("category_name").isNotNull()), "product_id"
    )
    weekly = sales.groupBy("category_name", F.to_date(F.date_trunc("week", "order_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("units")
    )
    weekly = weekly.withColumn("year", F.year("week_start"))
    # One row per (category, year) and per year: bounded by categories times years.
    yearly = weekly.groupBy("category_name", "year").agg(F.sum("units").alias("_year_units"))
    weeks = weekly.select("year", "week_start").distinct().groupBy("year").agg(F.count(F.lit(1)).alias("_weeks"))
    joined = weekly.join(yearly, ["category_name", "year"]).join(weeks, "year")
    return joined.select(
        "category_name",
        "week_start",
        "year",
        "units",
        ratio(F.col("_year_units"), F.col("_weeks")).alias("avg_weekly_units"),
        ratio(F.col("units") * F.col("_weeks") * 100, F.col("_year_units")).alias("seasonality_pct"),
    )


CHURN_DAYS = 90


def build_seller_churn(fact_sales: DataFrame, dim_sellers: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Sellers whose last sale lies more than ``churn_days`` calendar days before the data's last purchase day.

    The reference day is the latest purchase date of all dated sales, attached
    as a scalar subquery. Each seller keeps its state (NULL without a
    dimension row), first and last sale, orders and lifetime revenue.
    """
    dated = fact_sales.where(F.col("seller_id").isNotNull() & F.col("order_date").isNotNull())
    sellers = dated.groupBy("seller_id").agg(
        F.min("order_date").alias("first_sale"),
        F.max("order_date").alias("last_sale"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("_revenue"),
    )
    reference = fact_sales.where(F.col("order_date").isNotNull()).agg(F.to_date(F.max("order_date")).alias("_as_of"))
    idle = F.datediff(F.col("_as_of"), F.to_date("last_sale"))
    churned = attach_scalars(sellers, reference).withColumn("days_since_last_sale", idle).where(
        F.col("days_since_last_sale") > churn_days
    )
    return churned.join(dim_sellers.select("seller_id", "seller_state"), "seller_id", "left").select(
        "seller_id",
        "seller_state",
        "first_sale",
        "last_sale",
        month_of("last_sale").alias("last_month"),
        "days_since_last_sale",
        "orders",
        to_double(F.col("_revenue")).alias("lifetime_revenue"),
    )


def build_freight_by_lane_weight(
    fact_sales: DataFrame, dim_customers: DataFrame, dim_sellers: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Freight per kilogram for each customer-state and seller-state lane and weight class.

    Items need a freight value and a product weight that is positive as an
    exact decimal of grams (weights too large for ``decimal(18,2)`` count as
    missing). Weights are summed as those decimals, so the ratio does not
    depend on how rows are partitioned.
    """
    items = fact_sales.where(F.col("freight_value").isNotNull()).select(
        "customer_id", "seller_id", "product_id", "freight_value"
    )
    products = dim_products.select(
        "product_id", "product_weight_g", F.col("product_weight_g").try_cast("decimal(18,2)").alias("_grams")
    ).where(F.col("_grams") > 0)
    weighed = items.join(products, "product_id")
    lanes = weighed.join(dim_customers.select("customer_id", "customer_state"), "customer_id").join(
        dim_sellers.select("seller_id", "seller_state"), "seller_id"
    )
    grams = F.col("_grams")
    agg = lanes.groupBy(
        F.col("customer_state").alias("destination_state"),
        F.col("seller_state").alias("origin_state"),
        weight_class(F.col("product_weight_g")).alias("weight_class"),
    ).agg(F.count(F.lit(1)).alias("items"), F.sum("freight_value").alias("_freight"), F.sum(grams).alias("_grams"))
    return agg.select(
        "destination_state",
        "origin_state",
        "weight_class",
        "items",
        to_double(F.col("_freight")).alias("freight"),
        ratio(F.col("_grams"), F.lit(1000)).alias("kilograms"),
        ratio(F.col("_freight") * 1000, F.col("_grams")).alias("freight_per_kg"),
    )


def seller_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers without a sale in the last 90 days of the data."""
    s = plan_silver(spark, source_dir)
    return build_seller_churn(s.fact_sales, s.dim_sellers)


def freight_by_lane_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight per kilogram per state lane and weight class."""
    s = plan_silver(spark, source_dir)
    return build_freight_by_lane_weight(s.fact_sales, s.dim_customers, s.dim_sellers, s.dim_products)


def build_state_delivery_gap(fact_sales: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Promised against actual delivery days per customer state and purchase month.

    Delivered items with a parsed purchase, promise and delivery time count.
    Days are calendar days from the purchase date; slack is promised minus
    actual days, so a positive slack means the promise was loose (early
    delivery) and a negative one that it was missed. Means are exact and
    rounded once.
    """
    delivered = fact_sales.where(
        F.col("order_date").isNotNull() & F.col("estimated_delivery").isNotNull() & F.col("actual_delivery").isNotNull()
    ).select(
        "customer_id",
        month_of("order_date").alias("purchase_month"),
        delivery_days("order_date", "estimated_delivery").alias("_promised"),
        delivery_days("order_date", "actual_delivery").alias("_actual"),
    )
    rows = delivered.join(dim_customers.select("customer_id", "customer_state"), "customer_id")
    return rows.groupBy("customer_state", "purchase_month").agg(
        F.count(F.lit(1)).alias("delivered_items"),
        ratio(F.sum("_promised"), F.count(F.lit(1))).alias("avg_promised_days"),
        ratio(F.sum("_actual"), F.count(F.lit(1))).alias("avg_actual_days"),
        ratio(F.sum(F.col("_promised") - F.col("_actual")), F.count(F.lit(1))).alias("avg_slack_days"),
    )


def state_delivery_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery promise slack per customer state and purchase month."""
    s = plan_silver(spark, source_dir)
    return build_state_delivery_gap(s.fact_sales, s.dim_customers)


UNDELIVERED_BAND = "undelivered"
LOW_SCORE = 2


def build_review_after_late_delivery(fact_sales: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Review scores per lateness band of the reviewed order.

    Each order counts once, with its latest review that has a score from 1 to 5. An order's
    lateness is its largest delivery variance in days over its delivered
    items; an order without a delivery is 'undelivered'. Per band: reviewed
    orders, exact mean score and the share of scores 1 and 2.
    """
    from marketlake.plans.gold import latest_review_per_order

    lateness = fact_sales.groupBy("order_id").agg(F.max("delivery_variance_days").alias("_late"))
    review = latest_review_per_order(fact_reviews.where(F.col("review_score").between(1, 5)))
    rows = review.select("order_id", "review_score").join(lateness, "order_id")
    band = F.when(F.col("_late").isNull(), UNDELIVERED_BAND).otherwise(lateness_band(F.col("_late")))
    return rows.groupBy(band.alias("lateness_band")).agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        fractional_mean("review_score").alias("avg_review_score"),
        percent(F.count_if(F.col("review_score") <= LOW_SCORE), F.count(F.lit(1))).alias("low_score_pct"),
    )


def review_after_late_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review score by how late the reviewed order arrived."""
    s = plan_silver(spark, source_dir)
    return build_review_after_late_delivery(s.fact_sales, s.fact_reviews)


def repeat_purchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long persons take to order again, per state of first purchase."""
    s = plan_silver(spark, source_dir)
    return build_repeat_purchase_interval(s.fact_sales, s.dim_customers)


def category_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly category units as a share of the category's mean week of the year."""
    s = plan_silver(spark, source_dir)
    return build_category_seasonality(s.fact_sales, s.dim_products)
