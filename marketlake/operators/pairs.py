"""Every unordered pair of items within each group, spread over many tasks.

A plain self-join on the group key sends a group of ``k`` items to one task,
which then emits ``k * (k - 1) / 2`` rows on its own; a group holding a third
of all rows stalls the job there. :func:`pairs_within_groups` splits a large
group into blocks of its items by hash and makes every pair of blocks its own
join key, so a group of ``b`` blocks becomes ``b * (b + 1) / 2`` keys of similar
size. Each item pair comes from exactly one block pair, so
the output is the same as the plain self-join, without repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ITEMS = 256  # items per block before a group is split


def pairs_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    item: str,
    left: str = "item_a",
    right: str = "item_b",
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Rows (``*groups``, ``left``, ``right``) with ``left < right`` for each item pair of a group.

    ``df`` must hold distinct (``*groups``, ``item``) rows with a non-NULL item.
    """
    groups = list(groups)
    base = df.select(*groups, F.col(item).alias("_item"))
    blocks = base.groupBy(*groups).agg(
        F.ceil(F.count(F.lit(1)) / block_items).cast("int").alias("_blocks")
    )
    sized = base.join(blocks, groups).withColumn("_block", F.pmod(F.xxhash64("_item"), F.col("_blocks")).cast("int"))
    # Each row is offered to every block pair it belongs to: (min(b, j), max(b, j)) for all blocks j.
    offered = sized.withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).select(
        *groups,
        "_item",
        "_block",
        F.least("_block", "_j").alias("_lo"),
        F.greatest("_block", "_j").alias("_hi"),
    )
    keys = [*groups, "_lo", "_hi"]
    lo_side = offered.where(F.col("_block") == F.col("_lo")).select(*keys, F.col("_item").alias("_a"))
    hi_side = offered.where(F.col("_block") == F.col("_hi")).select(*keys, F.col("_item").alias("_b"))
    joined = lo_side.join(hi_side, keys)
    # Within one block both sides hold the same items: keep each pair once.
    distinct_sides = (F.col("_lo") < F.col("_hi")) | (F.col("_a") < F.col("_b"))
    return joined.where(distinct_sides).select(
        *groups,
        F.least("_a", "_b").alias(left),
        F.greatest("_a", "_b").alias(right),
    )
