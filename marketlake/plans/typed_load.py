"""Typed tables from CSV files whose schema is not known yet.

Each column gets the narrowest type that all its values fit (see
:func:`marketlake.plans.quality.build_schema_profile`). Unlike type inference
by a reader, this looks at every value, so no value turns null for lack of a
fitting type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.quality import build_schema_profile
from marketlake.sinks.parquet import write_table
from marketlake.sources.files import read_csv_raw

# Times have no zone: they keep their wall-clock value wherever they are read.
STORED_AS = {"timestamp": "timestamp_ntz"}
CALLED = {stored: name for name, stored in STORED_AS.items()}


def load_typed_csv(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the headered CSV at ``source`` into a typed Parquet table at ``target`` and return that table.

    Records may hold line breaks in quoted text. Values are not trimmed, empty
    text is not null, and a column of nulls is text.
    """
    text = read_csv_raw(spark, source, multiline=True)
    # One row per column.
    types = {row.column_name: row.inferred_type for row in build_schema_profile(text, "").collect()}
    typed = (F.col(f"`{name}`").cast(STORED_AS.get(kind, kind)).alias(name) for name, kind in types.items())
    write_table(text.select(*typed), target)
    return spark.read.parquet(target)


def profile_table(table: DataFrame, name: str) -> DataFrame:
    """Type, non-null values and distinct typed values of every column."""
    columns = [(column, CALLED.get(kind, kind)) for column, kind in table.dtypes]
    measured = table.agg(
        *(
            F.struct(F.count(f"`{column}`").alias("non_null"), F.count_distinct(f"`{column}`").alias("distinct_values")).alias(f"_{i}")
            for i, (column, _) in enumerate(columns)
        )
    )
    rows = [
        F.struct(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(kind).alias("column_type"),
            F.col(f"_{i}.non_null").alias("non_null"), F.col(f"_{i}.distinct_values").alias("distinct_values"),
        )
        for i, (column, kind) in enumerate(columns)
    ]
    return measured.select(F.inline(F.array(*rows)))
