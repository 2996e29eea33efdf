"""Token ids of a corpus in binary shards with keyed access.

A shard is a range of documents in ascending key order. Its payload file holds
nothing but ids, little-endian, two bytes each if the vocabulary allows it and
four otherwise. Its index file numbers the distinct keys by a minimal perfect
hash and stores for each a 32-bit fingerprint and the place of its first
document, so one document is found and read in constant time. Documents with
the same key follow each other; documents without a key come first.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.files import open_for_reading, open_for_writing
from marketlake.llm.perfect_hash import PerfectHash, fingerprints
from marketlake.llm.tokens import default_tokenizer, encoded_rows, text_encoder
from marketlake.runtime import new_run_folder
from marketlake.sources.raw import read_raw

END_ID = 2
ENTRY_SCHEMA = "shard int, file string, doc_id long, copy long, shard_tokens long"


class Shard:
    """Reads single documents of one shard."""

    def __init__(self, file: str):
        with open_for_reading(f"{file}.index") as index:
            stored = np.load(io.BytesIO(index.read()))
            self.width, self.unkeyed = stored["header"].tolist()
            self.hash = PerfectHash(stored["sizes"], stored["bits"])
            self.fingerprints, self.first, self.ends = stored["fingerprints"], stored["first"], stored["ends"]
        self.payload = open_for_reading(f"{file}.ids")

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Number of the first document of each key in the shard, -1 for keys it does not hold."""
        slots = self.hash(keys)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == fingerprints(keys[known])
        return np.where(known, self.first[slots], -1) if len(self.first) else np.full(len(keys), -1)

    def read(self, number: int) -> tuple[int, bytes]:
        """Ids before a document of the shard, and its own as little-endian unsigned 32-bit integers."""
        start, end = int(self.ends[number]), int(self.ends[number + 1])
        raw = self.payload.read_at((end - start) * self.width, start * self.width)
        return start, np.frombuffer(raw, dtype=f"<u{self.width}").astype("<u4").tobytes()


def write_shards(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode all documents into shards below ``folder`` and return their entries, one per document.

    An entry names the shard file, the key and the copy (from 0) among equal
    keys. Each attempt of a task writes files of its own; the returned rows,
    stored beside them, name the files that count. Null texts are empty.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        file = f"{folder}/shards/{task.partitionId():06d}-{task.taskAttemptId()}"
        width = 2 if max(end_id, len(text_encoder(tokenizer).id_bytes) - 1) < 1 << 16 else 4
        keys, lengths = [], []
        with open_for_writing(f"{file}.ids") as payload:
            for doc_id, ids in encoded_rows(batches, tokenizer, end_id):
                payload.write(np.frombuffer(ids, dtype="<u4").astype(f"<u{width}").tobytes())
                keys.append(doc_id)
                lengths.append(len(ids) // 4)
        if not keys:
            return
        unkeyed = keys.count(None)
        held, first, counts = np.unique(np.array(keys[unkeyed:], np.int64), return_index=True, return_counts=True)
        numbering = PerfectHash.build(held)
        slots = numbering(held)
        ordered = np.argsort(slots)
        stored = io.BytesIO()
        np.savez(
            stored,
            header=np.array([width, unkeyed]),
            sizes=numbering.sizes,
            bits=numbering.bits,
            fingerprints=fingerprints(held)[ordered],
            first=(first + unkeyed)[ordered],
            ends=np.cumsum([0, *lengths]),
        )
        with open_for_writing(f"{file}.index") as index:
            index.write(stored.getvalue())
        copies = np.concatenate([np.arange(unkeyed), np.arange(len(keys) - unkeyed) - np.repeat(first, counts)])
        n = len(keys)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(n, task.partitionId(), np.int32)),
                pa.array([file] * n),
                pa.array(keys, pa.int64()),
                pa.array(copies.astype(np.int64)),
                pa.array(np.full(n, sum(lengths))),
            ],
            ["shard", "file", "doc_id", "copy", "shard_tokens"],
        )

    ordered = (
        docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
        # The text's hash only splits rows that share one key.
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(write, ENTRY_SCHEMA).write.parquet(f"{folder}/entries")
    return docs.sparkSession.read.parquet(f"{folder}/entries")


def read_documents(entries: DataFrame) -> DataFrame:
    """Look every entry up in its shard: (doc_id, start, ids), ``start`` counting the ids of all documents before."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, shard = None, None
        for batch in batches:
            files, keys = batch.column("file").to_pylist(), batch.column("doc_id")
            copies = batch.column("copy").to_numpy()
            changes = [0, *(i for i in range(1, len(files)) if files[i] != files[i - 1]), len(files)]
            for a, b in zip(changes, changes[1:], strict=False):
                if a == b:
                    continue
                if files[a] != name:
                    name, shard = files[a], Shard(files[a])
                part = keys.slice(a, b - a)
                known = np.asarray(part.is_valid())
                numbers = np.where(known, shard.place(part.fill_null(0).to_numpy()), 0) + copies[a:b]
                for at in range(0, b - a, 500):
                    starts, ids = zip(*(shard.read(n) for n in numbers[at : at + 500].tolist()), strict=True)
                    rows = slice(a + at, a + at + len(ids))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("shard")[rows],
                            keys[rows],
                            pa.array(starts, pa.int64()),
                            pa.array(ids, pa.binary()),
                        ],
                        ["shard", "doc_id", "start", "ids"],
                    )

    found = entries.mapInArrow(read, "shard int, doc_id long, start long, ids binary")
    shards = entries.groupBy("shard").agg(F.max("shard_tokens").alias("_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    bases = shards.select("shard", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_base"))
    # One short row per shard file: at a million shards still some 20 MB.
    return found.join(F.broadcast(bases), "shard").select("doc_id", (F.col("start") + F.col("_base")).alias("start"), "ids")


def stored_document_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token shards, then read each one back by its key."""
    folder = new_run_folder(spark, "token_store")
    entries = write_shards(read_raw(spark, source_dir, "documents"), folder, default_tokenizer())
    return read_documents(entries).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) DIV 4").cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
