"""Removal of long byte strings that occur earlier in the corpus.

Every window of 100 bytes has an anchor: the 24 bytes in it with the smallest
hash. Equal windows have equal anchors, so windows only need to be compared
with others of their anchor. Neighbouring windows with the same anchor form a
segment. The work then shrinks in three steps:

* segments whose anchor occurs once repeat nothing and are dropped;
* of segments with equal content, only the first may stay;
* first segments with a common anchor but different content (they lie where a
  repeated passage begins or ends) are compared by suffix arrays: suffixes that
  share 100 bytes stand side by side, and all but the earliest are repeats.

Anchors of very common passages can have any number of different segments.
These are sorted across all tasks and cut to what neighbours share. Of equal
remainders the first stays, and only these are compared by hashes of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.suffix_array import common_prefixes, suffix_array
from marketlake.runtime import new_run_folder, shared_root
from marketlake.sources.raw import read_raw

WINDOW = 100
ANCHOR = 24
PLACES = WINDOW - ANCHOR + 1  # anchors to choose from in a window
BLOCK = 1 << 20
SHARD_BYTES = 200_000  # text per suffix array
COMMON = 1_000  # segments of an anchor beyond which windows are hashed one by one
_DOC = ["doc_id", "version"]
_SEGMENT = "anchor long, content long, doc_id long, version int, first int, last int"


def _anchor_hashes(part: bytes) -> np.ndarray:
    """A 64-bit hash of the 24 bytes at each place."""
    words = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))
    n = len(part) - ANCHOR + 1
    x = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    for at in (8, 16):
        x ^= x >> np.uint64(32)
        x += words[at : at + n]
        x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def segments(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor hashes, first windows, last windows), a block of the text at a time."""
    for base in range(0, len(text) - WINDOW + 1, BLOCK):
        part = text[base : base + BLOCK + WINDOW - 1]
        hashes = _anchor_hashes(part)
        # The smallest leading half of a hash wins, then the leftmost place.
        least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width * 2 <= PLACES:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        rest = PLACES - width
        least = np.minimum(least[: len(least) - rest], least[rest:])
        place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        yield hashes[place[first]].view(np.int64), first + base, last + base


def _texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Documents as bytes. ``version`` tells apart texts that share a key."""
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))).alias("doc_id"),
        F.hash(content).alias("version"),
        content.cast("binary").alias("bytes"),
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch.column("bytes"):
            for anchors, _, _ in segments(text.as_py()):
                yield pa.RecordBatch.from_arrays([pa.array(anchors)], ["anchor"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _SEGMENT.split(", ")]
    for batch in batches:
        for doc_id, version, value in zip(*(batch.column(c) for c in ("doc_id", "version", "bytes")), strict=True):
            text = value.as_py()
            for anchors, first, last in segments(text):
                ends = zip(first.tolist(), (last + WINDOW).tolist(), strict=True)
                contents = np.array([xxhash.xxh64_intdigest(text[a:b]) for a, b in ends], np.uint64).view(np.int64)
                n = len(anchors)
                columns = [anchors, contents, np.full(n, doc_id.as_py()), np.full(n, version.as_py(), np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, first.astype(np.int32), last.astype(np.int32))], names)


def repeated_starts(parts: list[bytes]) -> list[np.ndarray]:
    """For each part, in order of age, the places where 100 bytes begin that also begin earlier in these parts."""
    joined = b"\0".join([*parts, b""])
    text = np.frombuffer(joined, np.uint8).astype(np.int64) + 2
    bounds = np.cumsum([0, *(len(part) + 1 for part in parts)])
    text[bounds[1:] - 1] = 1  # parts the texts
    text[-1] = 0  # ends them
    order = np.array(suffix_array(text, 258))
    shared = common_prefixes(text, order)
    group = np.cumsum(shared[order] < WINDOW)
    earliest = np.full(group[-1] + 1, len(text))
    np.minimum.at(earliest, group, order)
    repeats = np.sort(order[earliest[group] < order])
    # Windows that reach beyond their part are not windows of the document.
    ends = bounds[np.searchsorted(bounds, repeats, side="right")] - 1
    repeats = repeats[repeats + WINDOW <= ends]
    return [repeats[a:b] - start for start, a, b in zip(bounds, *(np.searchsorted(repeats, x) for x in (bounds[:-1], bounds[1:])), strict=False)]


def _shared(one: bytes, other: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(one), len(other))
    differing = int.from_bytes(one[:n], "big") ^ int.from_bytes(other[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def _longest_shared(strings: list[bytes]) -> list[int]:
    """For each string the longest prefix that it shares with another one; sorted neighbours share most."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    longest = [0] * len(strings)
    for i, j in pairwise(order):
        shared = _shared(strings[i], strings[j])
        longest[i], longest[j] = max(longest[i], shared), max(longest[j], shared)
    return longest


def _anchor_place(anchor: int, part: bytes) -> int:
    """Where a segment has its anchor: the last window's leftmost place with this hash."""
    found = np.flatnonzero(_anchor_hashes(part).view(np.int64) == anchor)
    return int(found[np.searchsorted(found, len(part) - WINDOW)])


def shared_ranges(anchor: int, parts: list[bytes]) -> list[tuple[int, int]]:
    """For each part the range that can hold windows in common with another part of the anchor.

    A common window reaches no further to either side of the anchor than the
    longest agreement there, so most parts shrink and many have no room left.
    """
    places = [_anchor_place(anchor, part) for part in parts]
    left = _longest_shared([part[:place][::-1] for part, place in zip(parts, places, strict=True)])
    right = _longest_shared([part[place + ANCHOR :] for part, place in zip(parts, places, strict=True)])
    return [(place - a, place + ANCHOR + b) for place, a, b in zip(places, left, right, strict=True)]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ordered by anchor and age; whole anchors are gathered up to about ``SHARD_BYTES``."""
    held: list[tuple[int, int, int, int, bytes]] = []
    held_bytes = 0

    def flush() -> pa.RecordBatch:
        out = []
        held.sort(key=lambda row: row[1:4])
        for (_, doc_id, version, first, _), starts in zip(held, repeated_starts([row[4] for row in held]) if held else [], strict=True):
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else []:
                out.append((doc_id, version, first + int(run[0]), first + int(run[-1])))
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        columns = zip(*out, strict=True) if out else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*_DOC, "first", "last"])

    for anchor, rows in groupby(_rows(batches), key=itemgetter(0)):
        # At most ``COMMON``; a repeated row brings the same parts again, which must not count as earlier ones.
        group = list({row[1:4]: row for row in rows}.values())
        for (*name, first, part), (start, end) in zip(group, shared_ranges(anchor, [row[4] for row in group]), strict=True):
            if end - start >= WINDOW:
                held.append((*name, first + start, part[start:end]))
                held_bytes += end - start
        if held_bytes >= SHARD_BYTES:
            yield flush()
            held.clear()
            held_bytes = 0
    yield flush()


def _sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments taken apart at their anchor: the bytes before it, read backwards, and those from it on."""
    for batch in batches:
        anchor, doc_id, version, first, part = batch.columns
        parts = part.to_pylist()
        places = [_anchor_place(a, p) for a, p in zip(anchor.to_pylist(), parts, strict=True)]
        before = pa.array([p[:at][::-1] for p, at in zip(parts, places, strict=True)], pa.binary())
        after = pa.array([p[at:] for p, at in zip(parts, places, strict=True)], pa.binary())
        at = pa.array(np.asarray(first) + np.array(places, np.int32), pa.int32())
        yield pa.RecordBatch.from_arrays([anchor, doc_id, version, at, before, after], ["anchor", *_DOC, "at", "before", "after"])


def _trimmed(sides: DataFrame, side: str) -> DataFrame:
    """``side`` cut to what it shares with another segment of its anchor.

    Sorted neighbours share most. The ends of a batch don't see one of theirs and stay whole.
    """

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, strings = batch.column("anchor").to_pylist(), batch.column(side).to_pylist()
            pairs = pairwise(zip(anchors, strings, strict=True))
            shared = [_shared(x, y) if a == b else 0 for (a, x), (b, y) in pairs]
            whole = max(map(len, strings), default=0)
            kept = [s[: max(n)] for s, n in zip(strings, pairwise([whole, *shared, whole]), strict=True)] if strings else []
            yield batch.set_column(batch.schema.get_field_index(side), side, pa.array(kept, pa.binary()))

    return sides.repartitionByRange("anchor", side).sortWithinPartitions("anchor", side).mapInArrow(trim, sides.schema)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for doc_id, version, first, part in _rows(batches):
        n = len(part) - WINDOW + 1
        digests = [xxhash.xxh128_digest(part[at : at + WINDOW]) for at in range(n)]
        columns = [pa.array(digests), np.full(n, doc_id), np.full(n, version, np.int32), np.arange(first, first + n, dtype=np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["window", *_DOC, "first"])


def _common_repeats(segments: DataFrame, folder: str) -> DataFrame:
    """Repeats among segments of very common anchors, however many an anchor has.

    Each segment shrinks to what it can have in common with another one. Of
    equal remainders only the first is left to compare window by window.
    """
    sides = segments.mapInArrow(_sides, "anchor long, doc_id long, version int, at int, before binary, after binary")
    left, right = F.octet_length("before"), F.octet_length("after")
    shared = _trimmed(_trimmed(sides, "after"), "before").where(left + right >= WINDOW)
    first = F.col("at") - left
    shared.select(*_DOC, first.alias("first"), (first + left + right - WINDOW).alias("last"), "before", "after").write.parquet(f"{folder}/common")
    stored = segments.sparkSession.read.parquet(f"{folder}/common")
    start = F.struct(*_DOC, "first")
    firsts = stored.groupBy("before", "after").agg(F.min(start).alias("_first"))
    copies = stored.join(firsts, ["before", "after"]).where(start > F.col("_first")).select(*_DOC, "first", "last")
    # Bytes can only be reversed as text of one character each.
    backwards = F.encode(F.reverse(F.decode("before", "ISO-8859-1")), "ISO-8859-1")
    windows = firsts.select("_first.*", F.concat(backwards, "after").alias("part")).mapInArrow(
        _windows, "window binary, doc_id long, version int, first int"
    )
    earliest = windows.groupBy("window").agg(F.min(start).alias("_first"))
    hashed = windows.join(earliest, "window").where(start > F.col("_first")).select(*_DOC, "first", F.col("first").alias("last"))
    return copies.union(hashed)


def find_repeats(texts: DataFrame, folder: str) -> DataFrame:
    """(doc_id, version, first, last): windows from ``first`` to ``last`` that also start earlier in the corpus."""
    spark = texts.sparkSession
    long_enough = texts.where(F.octet_length("bytes") >= WINDOW)
    repeated = (
        long_enough.mapInArrow(_anchors, "anchor long").groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    )
    long_enough.mapInArrow(_segments, _SEGMENT).join(repeated.select("anchor"), "anchor").write.parquet(f"{folder}/segments")
    found = spark.read.parquet(f"{folder}/segments")
    age = F.struct(*_DOC, "first", "last")
    firsts = found.groupBy("anchor", "content").agg(F.min(age).alias("_first")).checkpoint(eager=True)
    copies = found.join(firsts, ["anchor", "content"]).where(age > F.col("_first")).select(*_DOC, "first", "last")

    counts = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    differing = firsts.join(counts, "anchor").select("anchor", "_n", "_first.*")
    wanted = differing.groupBy(*_DOC).agg(F.collect_list(F.struct("anchor", "_n", "first", "last")).alias("_parts"))
    cut = lambda p: F.struct(
        p["anchor"].alias("anchor"),
        p["_n"].alias("_n"),
        p["first"].alias("first"),
        F.substring(F.col("bytes"), p["first"] + 1, p["last"] - p["first"] + WINDOW).alias("part"),
    )
    parts = long_enough.join(wanted.hint("shuffle_hash"), _DOC).select(*_DOC, F.explode(F.transform("_parts", cut)).alias("_p"))
    parts.select("_p.anchor", *_DOC, "_p.first", "_p.part", "_p._n").write.parquet(f"{folder}/parts")
    stored = spark.read.parquet(f"{folder}/parts")
    rare = stored.where(F.col("_n") <= COMMON).drop("_n").repartition("anchor").sortWithinPartitions("anchor")
    compared = rare.mapInArrow(_compare, "doc_id long, version int, first int, last int")
    return copies.union(compared).union(_common_repeats(stored.where(F.col("_n") > COMMON).drop("_n"), folder))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, value, runs in zip(batch.column("doc_id").to_pylist(), batch.column("bytes"), batch.column("runs"), strict=True):
            text, kept, at, spans = value.as_py(), [], 0, 0
            for run in runs.as_py() or []:
                if run["first"] > at or not spans:
                    kept.append(text[at : run["first"]])
                    spans += 1
                at = max(at, run["last"] + WINDOW)
            rows.append((doc_id, len(text), b"".join([*kept, text[at:]]), spans))
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else [pa.array([], t) for t in types]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "kept", "n_spans"])


def remove_repeats(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, kept, n_spans) of every row; ``kept`` holds the bytes that remain.

    A byte goes if it lies in 100 bytes that also start earlier: in a text with
    a smaller key, or further left in the same text. Null texts are empty and
    null keys come first. Texts that share a key are ordered by a hash;
    rows that repeat key and text are treated alike.
    """
    shared_root(docs.sparkSession)
    texts = _texts(docs, key, text)
    runs = find_repeats(texts, folder).groupBy(*_DOC).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
    joined = texts.join(runs.hint("shuffle_hash"), _DOC, "left").select("doc_id", "bytes", "runs")
    cut = joined.mapInArrow(_cut, "doc_id long, n_bytes long, kept binary, n_spans long")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(-(2**63))))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of every document without passages that occur earlier."""
    found = remove_repeats(read_raw(spark, source_dir, "documents"), new_run_folder(spark, "repeats"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
