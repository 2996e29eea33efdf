"""Near-duplicate groups by SimHash and covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint of its word shingles. To find all pairs
of fingerprints within ``radius`` differing bits, each bit position carries a
non-zero vector of ``radius + 1`` bits, and each non-zero vector v of that
length makes a table whose mask keeps the positions with an odd product with
v. For any ``radius`` positions some v has even products with all of them, so
two fingerprints that differ only there collide in that table: no pair is lost.

Colliding fingerprints are never paired with each other. Within a table two of
them are linked if flipping one dropped bit of each can make them equal, so
every fingerprint offers its few flipped forms, and a form joins at most 65
fingerprints however large the group of near copies is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.runtime import shared_root
from marketlake.sources.raw import read_raw

BITS = 64
RADIUS = 2
SHINGLE_WORDS = 3
SEED = 42


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in more than half of the shingles' hashes; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles count each time.
    """
    split = (text or "").encode().lower().split()
    if not split:
        return 0
    line = b" ".join(split)
    ends = np.cumsum([len(word) + 1 for word in split])
    starts = [0, *ends[: max(0, len(split) - words)].tolist()]
    stops = (ends[min(words, len(split)) - 1 :] - 1).tolist()
    hashes = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, stops, strict=True)]
    # Chunks bound the memory that the single bits of a very long text take.
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(np.array(hashes[at : at + 65_536], dtype=">u8").view(np.uint8))
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprint_texts(docs: DataFrame, words: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_hash, fingerprint as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), words) for t in batch.column(1)], dtype=np.uint64)
            columns = [batch.column(0), batch.column(2), pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fingerprint"])

    content = F.col(text).cast("string")
    columns = docs.select(F.col(key).cast("long").alias("doc_id"), content.alias("text"), F.xxhash64(content).alias("text_hash"))
    return columns.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def covering_masks(radius: int = RADIUS) -> list[int]:
    """One mask of kept bits per table."""
    vectors = [1 + position % (2 ** (radius + 1) - 1) for position in range(BITS)]
    return [
        sum(1 << position for position, vector in enumerate(vectors) if (vector & v).bit_count() % 2)
        for v in range(1, 2 ** (radius + 1))
    ]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def linked_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within two differing bits.

    Linked values share a flipped form and are joined to its smallest member,
    so there are fewer links than pairs, yet the same connected groups.
    """
    masks = covering_masks(RADIUS)
    tables = F.array(*(F.struct(F.lit(i).alias("table"), F.lit(_signed(m)).alias("mask")) for i, m in enumerate(masks)))
    offered = fingerprints.select("fingerprint", F.explode(tables).alias("_t")).select(
        "fingerprint", "_t.table", F.col("fingerprint").bitwiseAND(F.col("_t.mask")).alias("kept")
    )
    collided = (
        offered.groupBy("table", "kept")
        .agg(F.min("fingerprint").alias("_low"), F.max("fingerprint").alias("_high"))
        .where(F.col("_low") < F.col("_high"))
    )
    # Per table, the flips of dropped bits; 0 is the fingerprint itself.
    flips = F.array(
        *(F.array(*(F.lit(_signed(1 << b)) for b in range(BITS) if not m >> b & 1), F.lit(0).cast("long")) for m in masks)
    )
    forms = (
        offered.join(collided, ["table", "kept"])
        .select("fingerprint", "table", F.explode(F.get(flips, F.col("table"))).alias("_flip"))
        .select("fingerprint", "table", F.col("fingerprint").bitwiseXOR(F.col("_flip")).alias("form"))
    )
    return (
        forms.groupBy("table", "form")
        .agg(F.min("fingerprint").alias("a"), F.collect_set("fingerprint").alias("_all"))  # 65 values at most
        .where(F.size("_all") > 1)
        .select("a", F.explode("_all").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component, component_id) of every row.

    Rows are linked if their fingerprints differ in two bits or fewer;
    ``component_id`` is the smallest key that links lead to, the row itself
    included, and null if no row of the group has a key; ``component`` names
    the group in any case. Texts without words have fingerprint 0 and are
    linked like any other.
    """
    shared_root(docs.sparkSession)
    rows = fingerprint_texts(docs, words, key, text).checkpoint(eager=True)
    groups = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("_first")).checkpoint(eager=True)
    labels = connected_components(linked_fingerprints(groups.select("fingerprint")))
    # Only fingerprints with links have a label; the others are groups of their own.
    labelled = groups.join(labels.select(F.col("node").alias("fingerprint"), "component"), "fingerprint", "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("component")
    )
    firsts = labelled.groupBy("component").agg(F.min("_first").alias("component_id"))
    resolved = labelled.join(firsts, "component").checkpoint(eager=True)
    return rows.join(resolved.drop("_first"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component", "component_id"
    )


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest key, keys before nulls."""
    rank = F.struct(F.col("doc_id").isNull().alias("unkeyed"), "doc_id", "text_hash")
    kept = near_duplicate_groups(docs, key=key, text=text).groupBy("component").agg(F.min(rank).alias("_kept"))
    names = kept.select(F.coalesce("_kept.doc_id", F.lit(0)).alias("_key"), "_kept.unkeyed", F.col("_kept.text_hash").alias("_hash"))
    rows = docs.select(
        F.struct("*").alias("_row"),
        F.coalesce(F.col(key).cast("long"), F.lit(0)).alias("_key"),
        F.col(key).isNull().alias("unkeyed"),
        F.xxhash64(F.col(text).cast("string")).alias("_hash"),
    )
    joined = rows.join(names, ["_key", "unkeyed", "_hash"])
    return joined.dropDuplicates(["_key", "unkeyed", "_hash"]).select("_row.*")  # repeated rows share all three


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(read_raw(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
