"""Exact global row numbers without a single-partition window.

``row_number().over(Window.orderBy(...))`` with no ``partitionBy`` moves every
row into one task. :func:`global_row_number` instead sorts with a range
partitioner (many tasks), cuts the lineage at the sorted result so the
partition layout cannot change on recomputation, counts rows per partition,
and numbers each row as the rows in earlier partitions plus its position in
its own partition. Only one count per partition ever meets in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition index in its low 33 bits


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (which must be a total order).

    Also adds ``<name>_total``, the number of rows, for quantile scoring.
    """
    from marketlake.runtime import shared_root

    shared_root(df.sparkSession)  # make sure checkpoints go to the shared folder
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = sorted_df.withColumn("_part", F.shiftright(F.col("_mid"), _POSITION_BITS))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(before) - F.col("_n")).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias(f"{name}_total"),
    )
    # One row per partition of the sorted data: bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    position = F.col("_mid") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    return numbered.withColumn(name, (F.col("_offset") + position + 1).cast("long")).drop("_mid", "_part", "_offset")


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach each column of a one-row aggregate (no grouping keys) to every row.

    Each column becomes a scalar subquery: Spark computes the aggregate once
    (merging subqueries over the same plan) and inlines the value, with no
    join at all.
    """
    return df.select("*", *[scalars.select(c).scalar().alias(c) for c in scalars.columns])
