"""Nearest neighbours by cosine through multi-index hashing of learned binary codes.

A rotation, learned on a sample, turns each vector into 64 bits such that near
vectors differ in few of them. Codes are cut into four parts, each with its own
table. Two codes within radius r agree on some part up to r / 4 bits, so
probing all tables that far retrieves every code within the radius. Those
candidates are ranked by their cosine on the original vectors.

The radius is the one that held nearly all true neighbours in the sample. If
vectors have no structure, it is wide and probing visits much of the index.
Queries far from all others find too few vectors within it. They are searched
again with a radius of all bits, which compares them with every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.runtime import new_run_folder
from marketlake.sources.raw import read_raw

BITS, PARTS = 64, 4
PART_BITS = BITS // PARTS
SAMPLE_ROWS = 10_000  # vectors that rotation and radius are learned from; all vectors are indexed
SAMPLE_QUERIES = 400
HELD_NEIGHBOURS = 0.99  # share of the sample's true neighbours that the radius must hold
ROTATION_ROUNDS = 30
BLOCK_ROWS, QUERY_ROWS = 50_000, 256
NEIGHBOURS = 5
QUERY_EVERY = 50


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class Coder:
    """Centre, rotation and search radius of the binary codes."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    @classmethod
    def learn(cls, vectors: np.ndarray, neighbours: int) -> Coder:
        """Rotate the main axes until signs lose least, then measure how far true neighbours' codes lie apart."""
        points = unit(vectors)
        centre = points.mean(axis=0)
        axes = np.linalg.svd(points - centre, full_matrices=False)[2][:BITS].T
        flat = (points - centre) @ axes
        turn = np.linalg.qr(np.random.default_rng(0).normal(size=(flat.shape[1],) * 2))[0]
        for _ in range(ROTATION_ROUNDS):
            u, _, v = np.linalg.svd(np.sign(flat @ turn).T @ flat)
            turn = (u @ v).T
        coder = cls(centre, axes @ turn)
        codes, queries = coder.codes(vectors), points[:SAMPLE_QUERIES]
        near = queries @ points.T
        near[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
        best = np.argsort(-near, axis=1)[:, : min(neighbours, len(points) - 1)]
        apart = np.bitwise_count(codes[: len(queries), None] ^ codes[best])
        coder.radius = int(np.quantile(apart, HELD_NEIGHBOURS, method="higher")) if apart.size else BITS
        return coder

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        signs = (unit(vectors) - self.centre) @ self.rotation > 0
        padded = np.zeros((len(vectors), BITS), bool)
        padded[:, : signs.shape[1]] = signs
        return np.packbits(padded, axis=1).view(">u8").ravel().astype(np.uint64)


class MultiIndex:
    """Tables over the parts of the codes of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, coder: Coder):
        self.ids, self.units, self.coder = ids, unit(vectors), coder
        self.codes = coder.codes(vectors)
        self.tables = [np.unique(part, return_inverse=True) for part in self._parts(self.codes)]

    @staticmethod
    def _parts(codes: np.ndarray) -> list[np.ndarray]:
        return [(codes >> np.uint64(PART_BITS * i)).astype(np.uint16) for i in range(PARTS)]

    def within_radius(self, codes: np.ndarray) -> np.ndarray:
        """For each query code, which vectors' codes lie within the radius."""
        if self.coder.radius >= BITS:
            return np.ones((len(codes), len(self.codes)), bool)
        reached = np.zeros((len(codes), len(self.codes)), bool)
        for part, (values, bucket) in zip(self._parts(codes), self.tables, strict=True):
            near = np.bitwise_count(part[:, None] ^ values) <= self.coder.radius // PARTS
            reached |= near[:, bucket]
        query, row = np.nonzero(reached)
        reached[query, row] = np.bitwise_count(codes[query] ^ self.codes[row]) <= self.coder.radius
        return reached

    def nearest(self, ids: np.ndarray, vectors: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query id, neighbour ids, cosines), nearest first, ties to the smaller id."""
        for query, point, found in zip(ids.tolist(), unit(vectors), self.within_radius(self.coder.codes(vectors)), strict=True):
            rows = np.flatnonzero(found & (self.ids != query))
            rough = self.units[rows] @ point
            if len(rows) > count:
                rows = rows[rough >= np.partition(rough, -count)[-count] - 1e-9]
            exact = (self.units[rows] * point).sum(axis=1)  # the same for equal vectors, so ties stay ties
            best = np.lexsort((self.ids[rows], -exact))[:count]
            yield query, self.ids[rows[best]], exact[best]


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    vectors = batch.column("vector")
    return batch.column("vec_id").to_numpy(), vectors.flatten().to_numpy().reshape(len(vectors), -1)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, folder: str, count: int = NEIGHBOURS, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``count`` nearest other vectors.

    Vectors that are null, zero, of another length than most, or hold nulls or
    non-finite numbers take no part, nor do rows without a key. Of queries
    with the same key one counts. A query gets fewer than ``count`` rows only
    if there are fewer other vectors. Queries are stored below ``folder`` and
    read block by block by every task, so neither side is ever held whole.
    """

    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        named = rows.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
        return named.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    index = usable(vectors)
    sample = index.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).collect()
    schema = "query_id long, vec_id long, score double"
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = [len(row["vector"]) for row in sample]
    length = max(set(lengths), key=lengths.count)
    coder = Coder.learn(np.array([row["vector"] for row in sample if len(row["vector"]) == length]), count)
    right_length = F.size("vector") == length
    usable(queries).where(right_length).dropDuplicates(["vec_id"]).write.parquet(f"{folder}/queries")

    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")  # a few rows per task and query

    def search(asked: str, coder: Coder) -> DataFrame:
        """The nearest vectors within the coder's radius of the queries stored in ``asked``."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []

            def flush() -> Iterator[pa.RecordBatch]:
                ids, points = (np.concatenate(part) for part in zip(*map(_arrays, held), strict=True))
                tables = MultiIndex(ids, points, coder)
                system, path = fs.FileSystem.from_uri(asked)
                for block in ds.dataset(path, filesystem=system, format="parquet").to_batches(batch_size=QUERY_ROWS):
                    if block.num_rows:
                        found = list(tables.nearest(*_arrays(block), count))
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]), pa.int64()),
                                pa.array(np.concatenate([i for _, i, _ in found]), pa.int64()),
                                pa.array(np.concatenate([s for _, _, s in found])),
                            ],
                            ["query_id", "vec_id", "score"],
                        )

            for batch in batches:
                if batch.num_rows:
                    held.append(batch)
                if sum(b.num_rows for b in held) >= BLOCK_ROWS:
                    yield from flush()
                    held = []
            if held:
                yield from flush()

        ranked = index.where(right_length).mapInArrow(run, schema).withColumn("rank", F.row_number().over(nearest))
        return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")

    spark = vectors.sparkSession
    search(f"{folder}/queries", coder).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    served = found.where(F.col("rank") == count).select("query_id")
    stored = spark.read.parquet(f"{folder}/queries")
    stored.join(served, F.col("vec_id") == F.col("query_id"), "left_anti").write.parquet(f"{folder}/short_queries")
    if spark.read.parquet(f"{folder}/short_queries").isEmpty():
        return found
    return found.join(served, "query_id", "left_semi").union(search(f"{folder}/short_queries", replace(coder, radius=BITS)))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read_raw(spark, source_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(vectors, queries, new_run_folder(spark, "vector_search"))
