"""Text quality as the probability of a good label, by a byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.byte_network import ByteNetwork
from marketlake.sources.raw import read_raw

TRAINING_TEXTS = 2_500
TRAINING_BYTES = 8_000  # of a text on average; longer ones are drawn where shorter ones leave room
KEEP_FROM = 0.3  # texts that score lower count as bad
FOLDS = 5


def fold(key: str, folds: int) -> Column:
    """The fold of a row, from its key only; null keys have none."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def fit_quality(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Train on labelled texts outside fold 0: at most ``TRAINING_TEXTS``, of ``TRAINING_BYTES`` bytes on average.

    Texts up to that length are drawn first, then longer ones, shortest first,
    until the bytes are used up. The sample is the same for the same rows. Rows
    with a null key, text or label are left out. Without any labelled text
    every score is near 0.5.
    """
    known = labels.where(F.col("quality").isNotNull() & (fold("doc_id", FOLDS) != 0)).select("doc_id", "quality")
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_draw"))
    # Twice as many labels as needed, because some belong to longer texts.
    drawn = known.orderBy(F.xxhash64("doc_id"), "quality").limit(2 * TRAINING_TEXTS)
    sizes = texts.select("doc_id", "_draw", F.octet_length("text").cast("long").alias("_bytes")).join(F.broadcast(drawn), "doc_id")
    order = [F.greatest("_bytes", F.lit(TRAINING_BYTES)), F.col("_draw"), F.col("quality")]
    # The running total is over the few drawn rows only, without their texts.
    before = F.sum("_bytes").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    room = F.coalesce(before, F.lit(0)) < TRAINING_TEXTS * TRAINING_BYTES
    chosen = sizes.orderBy(*order).limit(TRAINING_TEXTS).withColumn("_room", room).where("_room").select("doc_id", "_draw", "quality")
    sample = texts.join(F.broadcast(chosen.distinct()), ["doc_id", "_draw"]).orderBy("_draw", "quality").limit(TRAINING_TEXTS)
    rows = sample.collect()
    network = ByteNetwork()
    return network.fit([r["text"].encode() for r in rows], [r["quality"] for r in rows]) if rows else network


def score_quality(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(network.probabilities([(t or "").encode() for t in texts]), dtype="float64")

    return docs.withColumn("score", score(F.col(text).cast("string")))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = read_raw(spark, source_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, read_raw(spark, source_dir, "labels")))
    return scored.select(
        "doc_id",
        F.coalesce(fold("doc_id", FOLDS) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )
