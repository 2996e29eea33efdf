"""Contiguous shards of nearly equal size that keep equal texts together.

Texts are ordered by a 64-bit hash. Texts whose hashes share the leading 16
bits form one atomic group, so equal texts never part, and any table has at
most 65,536 group sizes to search. A binary search over these sizes finds the
smallest capacity for which shards filled greedily do not exceed the wanted
number; the cuts then go where sizes come out most even within that capacity.

Rows are numbered within a shard from counts per input partition, so no shard
and no group of copies is sorted or counted in one task.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.runtime import shared_root
from marketlake.sources.raw import read_raw

SHARDS = 40
ROW_BYTES = 16  # counted for each row beside its text
GROUP_BITS = 16


def smallest_capacity(totals: list[int], shards: int) -> int:
    """The least capacity with which greedy filling needs at most ``shards`` shards.

    ``totals`` are running totals of the ordered group sizes, starting with 0.
    """

    def fits(capacity: int) -> bool:
        end = 0
        for _ in range(shards):
            end = bisect_right(totals, totals[end] + capacity) - 1
        return end == len(totals) - 1

    largest = max((b - a for a, b in zip(totals, totals[1:], strict=False)), default=0)
    low = max(largest, -(-totals[-1] // shards))
    high = low + largest
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def even_cuts(totals: list[int], shards: int) -> list[int]:
    """For each shard but the last, how many groups lie before its end.

    No shard exceeds :func:`smallest_capacity`; within it, every cut is the
    one nearest to an equal share of the total.
    """
    capacity = smallest_capacity(totals, shards)
    earliest = [len(totals) - 1]  # from the last shard back: where a shard may start so that the rest fits
    for _ in range(shards - 1):
        earliest.append(bisect_left(totals, totals[earliest[-1]] - capacity))
    cuts, start = [], 0
    for shard in range(1, shards):
        first = max(start, earliest[shards - shard])
        last = bisect_right(totals, totals[start] + capacity) - 1
        share = totals[-1] * shard / shards
        near = min(max(bisect_left(totals, share), first), last)
        start = near - 1 if near > first and share - totals[near - 1] < totals[near] - share else near
        cuts.append(start)
    return cuts


def shard_texts(
    docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text", row_bytes: int = ROW_BYTES
) -> DataFrame:
    """Assign every row to a shard: (``key``, size, text_crc32, shard, slot).

    A null text has no bytes and counts as equal to an empty one. Null and
    repeated keys are kept row by row. ``slot`` numbers the rows of a shard
    from 0 without gaps. An empty table gives no rows.
    """
    shared_root(docs.sparkSession)
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("doc_id"),
        (F.octet_length(content) + row_bytes).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.shiftright(F.xxhash64(content), 64 - GROUP_BITS).alias("_group"),
    ).checkpoint(eager=True)  # partitions stay as they are, which the numbering below relies on

    sizes = rows.groupBy("_group").agg(F.sum("size").alias("size")).collect()  # at most 2 ** GROUP_BITS rows
    groups = sorted((r["_group"], r["size"]) for r in sizes)
    totals = [0, *accumulate(size for _, size in groups)]
    shard = F.lit(0)
    for cut in even_cuts(totals, shards) if groups else []:
        shard += (F.col("_group") > (groups[cut - 1][0] if cut else groups[0][0] - 1)).cast("int")

    placed = rows.select("*", shard.alias("shard"), F.spark_partition_id().alias("_part"))
    numbered = placed.sortWithinPartitions("shard").withColumn("_row", F.monotonically_increasing_id())
    counts = placed.groupBy("_part", "shard").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        "shard",
        # Rows of the shard in earlier partitions, less rows of earlier shards in this partition.
        (
            F.coalesce(F.sum("_rows").over(_before("shard", "_part")), F.lit(0))
            - F.coalesce(F.sum("_rows").over(_before("_part", "shard")), F.lit(0))
        ).alias("_offset"),
    )
    in_partition = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return numbered.join(offsets, ["_part", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (in_partition + F.col("_offset")).alias("slot")
    )


def _before(group: str, order: str):
    return Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return shard_texts(read_raw(spark, source_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
