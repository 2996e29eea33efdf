"""Pack tokenized documents into training sequences of balanced cost.

Attention makes a document of n tokens cost about ``linear * n + quadratic *
n ** 2``. Documents go, in descending length, to the sequence of lowest cost
that still has room for them. What fits nowhere whole is cut and fills the
rooms left, so a window of text wastes less than one sequence. Each task packs
its own rows window by window: no shuffle, and memory is bounded by a window.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tokens import ID_BYTES, default_tokenizer, encoded_rows
from marketlake.sources.raw import read_raw

SEQUENCE_TOKENS = 2048
WINDOW_TOKENS = 2_000_000
LINEAR_COST = 1.0
QUADRATIC_COST = 1 / 2048  # both parts weigh the same for a document of 2048 tokens
END_ID = 1

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def balance(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start in it, length), each at most ``capacity`` tokens.

    Whole multiples of the capacity are cut off first and fill a sequence each.
    """
    cost = lambda n: LINEAR_COST * n + QUADRATIC_COST * n * n
    full = [[(d, at, capacity)] for d, n in enumerate(lengths) for at in range(0, n - capacity + 1, capacity)]
    rests = sorted(((n % capacity, d) for d, n in enumerate(lengths) if n % capacity), reverse=True)
    count = -(-sum(n for n, _ in rests) // capacity)
    costs, room = np.zeros(count), np.full(count, capacity)
    sequences: list[list[tuple[int, int, int]]] = [[] for _ in range(count)]

    def place(sequence: int, document: int, start: int, length: int) -> None:
        sequences[sequence].append((document, start, length))
        costs[sequence] += cost(length)
        room[sequence] -= length

    homeless = []
    for length, document in rests:
        best = int(np.argmin(np.where(room >= length, costs, np.inf)))
        if room[best] >= length:
            place(best, document, lengths[document] - length, length)
        else:
            homeless.append((length, document))
    open_rooms = [(-int(free), s) for s, free in enumerate(room) if free]
    heapq.heapify(open_rooms)  # largest room first, so documents are cut into few pieces
    for length, document in homeless:
        while length:
            free, sequence = heapq.heappop(open_rooms)
            piece = min(length, -free)
            place(sequence, document, lengths[document] - length, piece)
            length -= piece
            if piece < -free:
                heapq.heappush(open_rooms, (free + piece, sequence))
    return full + sequences


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece of a document, with its ids as little-endian unsigned 32-bit integers.

    A null text counts as empty: its end id alone is packed. Null and repeated
    keys are packed row by row. ``sequence_id`` is unique over all tasks;
    ``offset`` is the place in the sequence. An empty table gives no rows.
    """

    def pack(window: list[tuple[int | None, bytes]], first_sequence: int) -> tuple[pa.RecordBatch, int]:
        lengths = [len(ids) // ID_BYTES for _, ids in window]
        sequences = balance(lengths, capacity)
        pieces = []
        for number, sequence in enumerate(sequences, first_sequence):
            offset = 0
            for document, start, length in sequence:
                doc_id, ids = window[document]
                part = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                pieces.append((doc_id, start, length, part, lengths[document], number, offset))
                offset += length
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
        columns = [pa.array(c, t) for c, t in zip(zip(*pieces, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names), len(sequences)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        window: list[tuple[int | None, bytes]] = []
        held = 0
        for row in encoded_rows(batches, tokenizer, end_id):
            window.append(row)
            held += len(row[1]) // ID_BYTES
            if held >= WINDOW_TOKENS:
                packed, used = pack(window, sequence)
                yield packed
                sequence, window, held = sequence + used, [], 0
        if window:
            yield pack(window, sequence)[0]

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(run, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_raw(spark, source_dir, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
