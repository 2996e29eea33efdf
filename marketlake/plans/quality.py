"""Data-quality reports over the raw tables.

These jobs answer "can this input be trusted?" before or beside a refresh:
required columns and failed casts (validation), rows that cleaning drops
(quarantine), repeated and conflicting key copies, references to nothing,
inferred column types, untranslated categories, tidy place names, and orders
whose payments do not match their items.

Each report is one distributed pass per raw table (aggregations with
map-side combine); per-table results are combined with ``unionByName``. Only
schemas, never rows, are inspected on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.parse import (
    FLOAT_PATTERN,
    INTEGER_PATTERN,
    TIMESTAMP_PATTERN,
    parse_float,
    parse_int,
    parse_money,
    parse_timestamp,
)
from marketlake.sources.raw import RAW_TABLES, read_raw

# Columns each silver build needs, and the silver type a raw value must parse as.
REQUIRED_COLUMNS: dict[str, dict[str, str]] = {
    "customers": {"customer_id": "text", "customer_unique_id": "text", "customer_city": "text", "customer_state": "text"},
    "sellers": {"seller_id": "text", "seller_city": "text", "seller_state": "text"},
    "products": {"product_id": "text", "product_category_name": "text", "product_weight_g": "float"},
    "category_translation": {"product_category_name": "text", "product_category_name_english": "text"},
    "geolocation": {
        "geolocation_zip_code_prefix": "text",
        "geolocation_lat": "float",
        "geolocation_lng": "float",
        "geolocation_city": "text",
        "geolocation_state": "text",
    },
    "order_headers": {
        "order_id": "text",
        "customer_id": "text",
        "order_purchase_timestamp": "timestamp",
        "order_estimated_delivery_date": "timestamp",
        "order_delivered_customer_date": "timestamp",
    },
    "order_items": {"order_id": "text", "product_id": "text", "seller_id": "text", "price": "money", "freight_value": "money"},
    "order_payments": {
        "order_id": "text",
        "payment_sequential": "int",
        "payment_type": "text",
        "payment_installments": "int",
        "payment_value": "money",
    },
    "order_reviews": {"review_id": "text", "order_id": "text", "review_score": "int", "review_creation_date": "timestamp"},
}

_PARSERS = {"float": parse_float, "int": parse_int, "money": parse_money, "timestamp": parse_timestamp}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _long_rows(df: DataFrame, entries: list[Column]) -> DataFrame:
    """Turn one wide aggregate row into one row per entry struct."""
    return df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


# ---------------------------------------------------------------------------
# Validation


def build_input_validation(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per required (table, column): present, NULL count and failed casts."""
    frames = []
    for table, required in REQUIRED_COLUMNS.items():
        df = tables[table]
        aggs, entries = [], []
        for i, (column, kind) in enumerate(required.items()):
            present = column in df.columns
            if present:
                c = F.col(column)
                parsed = _PARSERS[kind](c) if kind in _PARSERS else c
                aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
                aggs.append(F.count_if(c.isNotNull() & parsed.isNull()).alias(f"f{i}"))
                nulls, failed = F.col(f"n{i}"), F.col(f"f{i}")
            else:
                nulls = failed = F.lit(None).cast("bigint")
            entries.append(
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.lit(present).alias("present"),
                    nulls.cast("bigint").alias("null_count"),
                    failed.cast("bigint").alias("failed_cast"),
                )
            )
        wide = df.agg(*aggs) if aggs else df.sparkSession.range(1)
        frames.append(_long_rows(wide, entries))
    return _union(frames)


def missing_columns(tables: dict[str, DataFrame]) -> list[tuple[str, str]]:
    """Required columns absent from the inputs (a schema check; no data is read)."""
    return [(t, c) for t, req in REQUIRED_COLUMNS.items() for c in req if t not in tables or c not in tables[t].columns]


class MissingColumnsError(ValueError):
    """Raised before any silver write when an input lacks a required column."""


def require_inputs(tables: dict[str, DataFrame]) -> None:
    """Reject a run whose inputs miss a required column."""
    missing = missing_columns(tables)
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(f"{t}.{c}" for t, c in missing))


def validate_bronze_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required-column and failed-cast report over the raw tables in ``source_dir``."""
    return build_input_validation({t: read_raw(spark, source_dir, t) for t in RAW_TABLES})


# ---------------------------------------------------------------------------
# Quarantine


def build_rejects(tables: dict[str, DataFrame]) -> DataFrame:
    """Every raw row that silver cleaning drops, with its silver table, reason and raw values.

    Reasons are checked in order and the first hit wins. The raw row is kept
    as JSON text so rows of different tables share one quarantine table.
    """

    def tagged(df: DataFrame, table: str, reason: Column) -> DataFrame:
        return df.select(
            F.lit(table).alias("silver_table"),
            reason.alias("reason"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("raw_row"),
        ).where(F.col("reason").isNotNull())

    customers = tables["customers"]
    geo = tables["geolocation"]
    headers, items = tables["order_headers"], tables["order_items"]
    payments, reviews = tables["order_payments"], tables["order_reviews"]

    pairs = headers.join(items.withColumnRenamed("order_id", "_item_order_id"), F.col("order_id") == F.col("_item_order_id"))
    pairs = pairs.select(
        *[headers[c] for c in headers.columns], *[F.col(c) for c in items.columns if c != "order_id"]
    )
    orphans = items.join(headers.select("order_id").distinct(), "order_id", "left_anti")

    frames = [
        tagged(customers, "dim_customers", F.when(F.col("customer_id").isNull(), "null_key")),
        tagged(
            geo,
            "dim_locations",
            F.when(parse_float("geolocation_lat").isNull() | parse_float("geolocation_lng").isNull(), "bad_coordinates"),
        ),
        tagged(
            pairs,
            "fact_sales",
            F.when(
                F.col("order_id").isNull() | F.col("customer_id").isNull() | F.col("product_id").isNull(), "null_key"
            ).when(parse_money("price").isNull(), "bad_price"),
        ),
        tagged(orphans, "fact_sales", F.lit("orphan_item")),
        tagged(
            payments,
            "fact_payments",
            F.when(F.col("order_id").isNull(), "null_key").when(parse_money("payment_value").isNull(), "bad_value"),
        ),
        tagged(reviews, "fact_reviews", F.when(F.col("order_id").isNull(), "null_key")),
    ]
    return _union(frames)


def quarantine(spark: SparkSession, rejects: DataFrame, folder: str) -> DataFrame:
    """Write rejected rows below ``folder`` by table and reason; return counts read back."""
    rejects.write.mode("overwrite").partitionBy("silver_table", "reason").parquet(folder)
    stored = spark.read.schema(rejects.schema).parquet(folder)  # no rejects leave no file to take a schema from
    return stored.groupBy("silver_table", "reason").agg(F.count(F.lit(1)).alias("rows"))


def quarantine_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected-row counts by silver table and reason; the rows go to a quarantine folder."""
    from marketlake.runtime import new_run_folder

    tables = {t: read_raw(spark, source_dir, t) for t in RAW_TABLES}
    return quarantine(spark, build_rejects(tables), f"{new_run_folder(spark, 'quarantine')}/rejects")


# ---------------------------------------------------------------------------
# Duplicate keys

NATURAL_KEYS = {
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "category_translation": ["product_category_name"],
    "order_headers": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id", "order_id"],
}


def build_duplicate_key_profile(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Rows, distinct rows, NULL keys, repeated keys and conflicting keys of one table.

    Whole rows are counted first (one row per distinct row with its
    multiplicity), then per key; both steps combine map-side, so a key held by
    a third of the table is never gathered in one task.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_m"))
        .groupBy(*keys)
        .agg(F.sum("_m").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    )
    return per_key.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(any_null, F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(~any_null & (F.col("_rows") >= 2)).alias("repeated_keys"),
        F.count_if(~any_null & (F.col("_versions") >= 2)).alias("conflicting_keys"),
    )


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated rows and conflicting key copies in every raw table with a natural key."""
    return _union(
        [build_duplicate_key_profile(read_raw(spark, source_dir, t), t, k) for t, k in NATURAL_KEYS.items()]
    )


# ---------------------------------------------------------------------------
# Orphan references

REFERENCES = [
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
]


def build_orphan_count(referring: DataFrame, ref: str, target: DataFrame, key: str, relation: str) -> DataFrame:
    """Non-NULL references and those matching no target value (exact text).

    References are counted per value before the join, so a frequent one is a single row there.
    """
    refs = referring.where(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    keys = target.select(F.col(key).alias("_ref")).where(F.col("_ref").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    joined = refs.join(keys, "_ref", "left")
    return joined.agg(
        F.lit(relation).alias("relation"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
    )


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """References from items, payments, reviews, orders and products that point at nothing."""
    frames = []
    for src, ref, dst, key in REFERENCES:
        relation = f"{src}.{ref}->{dst}"
        frames.append(
            build_orphan_count(read_raw(spark, source_dir, src), ref, read_raw(spark, source_dir, dst), key, relation)
        )
    return _union(frames)


# ---------------------------------------------------------------------------
# Type inference

INFERENCE_ORDER = ("int", "bigint", "double", "timestamp")
# First characters that the integer, float and timestamp layouts allow.
VALUE_FIRST_CHARACTERS = tuple("0123456789+-.")


def _fits(c: Column, kind: str) -> Column:
    if kind == "int":
        return c.rlike(INTEGER_PATTERN) & c.try_cast("int").isNotNull()
    if kind == "bigint":
        return c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()
    if kind == "double":
        return c.rlike(FLOAT_PATTERN) & c.try_cast("double").isNotNull()
    return c.rlike(TIMESTAMP_PATTERN) & c.try_cast("timestamp_ntz").isNotNull()


def _narrowest_level(c: Column) -> Column:
    """Index in INFERENCE_ORDER of the narrowest type a value fits (4 for none); NULL stays NULL.

    The types nest: a value fitting int fits bigint, and one fitting bigint
    fits double; no number matches the timestamp layout. So the first match
    decides every kind at once, and each value stops at its first match.
    """
    # Every layout starts with a digit, a sign or a dot: other text is a string without any regex.
    level = F.when(~F.substring(c, 1, 1).isin(*VALUE_FIRST_CHARACTERS), len(INFERENCE_ORDER))
    for index, kind in enumerate(INFERENCE_ORDER):
        level = level.when(_fits(c, kind), index)
    return F.when(c.isNotNull(), level.otherwise(len(INFERENCE_ORDER)))


def _misfits(level: Column, kind: str) -> Column:
    """Values that do not fit ``kind``, from their narrowest level."""
    index = INFERENCE_ORDER.index(kind)
    return F.count_if(level != index) if kind == "timestamp" else F.count_if(level > index)


def build_schema_profile(df: DataFrame, table: str) -> DataFrame:
    """Narrowest type all non-NULL values of each column fit, in one pass over the table."""
    aggs, entries = [], []
    levels = df.select(*[_narrowest_level(F.col(f"`{column}`")).alias(f"_l{i}") for i, column in enumerate(df.columns)])
    for i, column in enumerate(df.columns):
        level = F.col(f"_l{i}")
        aggs.append(F.count(level).alias(f"nn{i}"))
        for kind in INFERENCE_ORDER:
            aggs.append(_misfits(level, kind).alias(f"{kind}{i}"))
        nn = F.col(f"nn{i}")
        inferred = F.when(nn == 0, "string")
        for kind in INFERENCE_ORDER:
            inferred = inferred.when(F.col(f"{kind}{i}") == 0, kind)
        entries.append(
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                inferred.otherwise("string").alias("inferred_type"),
                nn.cast("bigint").alias("non_null"),
            )
        )
    return _long_rows(levels.agg(*aggs), entries)


def infer_csv_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inferred type and non-NULL count of every column of the nine raw tables."""
    return _union([build_schema_profile(read_raw(spark, source_dir, t), t) for t in RAW_TABLES])


# ---------------------------------------------------------------------------
# Text normalisation

_SPACE = r"(?U)\s+"


def tidy_place(c: Column) -> Column:
    """Trim, collapse inner white space to one space, lower-case (accents kept)."""
    return F.lower(F.regexp_replace(F.regexp_replace(c, f"^{_SPACE}|{_SPACE}$", ""), _SPACE, " "))


def tidy_state(c: Column) -> Column:
    """Trim and upper-case a state code."""
    return F.upper(F.regexp_replace(c, f"^{_SPACE}|{_SPACE}$", ""))


def build_normalized_customers(customers: DataFrame) -> DataFrame:
    """Customers with tidy city and state; every row kept, ids unchanged."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        tidy_place(F.col("customer_city")).alias("customer_city"),
        tidy_state(F.col("customer_state")).alias("customer_state"),
    )


def normalize_text_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with place names tidied so spelling variants compare equal."""
    return build_normalized_customers(read_raw(spark, source_dir, "customers"))


# ---------------------------------------------------------------------------
# Translation gaps


def build_translation_gaps(products: DataFrame, category_translation: DataFrame, order_items: DataFrame) -> DataFrame:
    """Source categories without an English name, with their products and units sold."""
    known = category_translation.select("product_category_name").where(F.col("product_category_name").isNotNull()).distinct()
    untranslated = (
        products.select("product_category_name", "product_id")
        .where(F.col("product_category_name").isNotNull())
        .join(known, "product_category_name", "left_anti")
        .distinct()
    )
    units = order_items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("_units"))
    return (
        untranslated.join(units, "product_id", "left")
        .groupBy("product_category_name")
        .agg(
            F.count("product_id").alias("products"),
            F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units_sold"),
        )
    )


def category_translation_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Untranslated source categories with product and unit counts."""
    return build_translation_gaps(
        read_raw(spark, source_dir, "products"),
        read_raw(spark, source_dir, "category_translation"),
        read_raw(spark, source_dir, "order_items"),
    )


# ---------------------------------------------------------------------------
# Payment reconciliation

RECONCILIATION_TOLERANCE = "0.01"


def build_payment_reconciliation(order_items: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Orders whose distinct payments and distinct items differ by more than a cent."""
    zero = F.lit(0).cast("decimal(18,2)")
    items = (
        order_items.distinct()
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(F.coalesce(parse_money("price"), zero) + F.coalesce(parse_money("freight_value"), zero)).alias("item_total"))
    )
    paid = (
        order_payments.distinct()
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(F.coalesce(parse_money("payment_value"), zero)).alias("paid_total"))
    )
    both = items.join(paid, "order_id", "full")
    difference = F.col("paid_total") - F.col("item_total")
    return both.where(
        F.col("item_total").isNull()
        | F.col("paid_total").isNull()
        | (F.abs(difference) > F.lit(RECONCILIATION_TOLERANCE).cast("decimal(18,2)"))
    ).select(
        "order_id",
        F.col("item_total").cast("decimal(18,2)").alias("item_total"),
        F.col("paid_total").cast("decimal(18,2)").alias("paid_total"),
        difference.cast("decimal(18,2)").alias("difference"),
    )


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments do not add up to item prices plus freight."""
    return build_payment_reconciliation(read_raw(spark, source_dir, "order_items"), read_raw(spark, source_dir, "order_payments"))
