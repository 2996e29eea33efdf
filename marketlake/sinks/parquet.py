"""Parquet sinks for silver and gold tables.

A table is a folder of Snappy Parquet parts. Writes replace the folder's
previous contents (``mode("overwrite")``), so a rerun never appends a second
copy of the rows. Spark writes through a job-level commit protocol: parts are
staged and only moved into place when every task has succeeded, so a lost
executor is retried without leaving partial output behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Snappy Parquet at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def observed_count(df: DataFrame, write: Callable[[DataFrame], None], name: str = "") -> int:
    """Run ``write`` on ``df`` and return how many rows it wrote, counted by the write itself.

    The count comes from an :class:`Observation` attached to the written plan,
    so it needs no second pass over the data and cannot see other input.
    """
    observation = Observation(f"rows_{name}_{uuid.uuid4().hex}")
    write(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return int(observation.get["rows"])


def write_counted(df: DataFrame, path: str, name: str = "") -> int:
    """Write ``df`` as Parquet at ``path`` and return the number of rows written."""
    return observed_count(df, lambda counted: write_table(counted, path), name)
