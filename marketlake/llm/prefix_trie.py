"""The tree of shared beginnings of conversations, with totals for every node.

Conversations that begin with the same turns can share one computed prefix
when they are scored or trained on. Every distinct sequence of first turns is
a node of the tree; the root is the empty one.

Conversations are sorted by their turns, so the members of any node lie next
to each other, and the number of turns that each shares with the one before
(its LCP) tells where a node ends. Sorted rows are cut into blocks of equal
size. In a block, a sparse table holds the smallest LCP of every stretch whose
length is a power of two, and each prefix of each conversation finds the first
and last member of its node by binary search over that table. Totals of a node
are then differences of running sums.

Only nodes that reach over the edge of a block are put together across blocks:
as many as the conversations at the edge have turns. So no node, however many
conversations it has, meets in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.ranking import global_row_number

BLOCK = 2_000  # conversations
DIGEST_BYTES = 16
NODE_COLUMNS = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)
# Beside these: the keys of a node and of its parent if they reach over an edge, and the ids of conversations that end in such a node.
PART_COLUMNS = f"{NODE_COLUMNS}, node binary, parent binary, block long, ends string"


def ordered_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, turns): a digest and the UTF-8 bytes of each turn, in order."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256), 1, 2 * DIGEST_BYTES))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("_turn"),
    )
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where(F.col("conv_id").isNotNull())
        grouped = ids.distinct().join(grouped, "conv_id", "full")
    turn = F.coalesce("_turns", F.array().cast(grouped.schema["_turns"].dataType))
    return grouped.select("conv_id", F.transform(turn, lambda t: t["digest"]).alias("digests"), F.transform(turn, lambda t: t["size"]).alias("sizes"))


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry i of level k is the least of the 2**k values from i on."""
    levels = [values]
    while 2 ** len(levels) <= len(values):
        below, half = levels[-1], 2 ** (len(levels) - 1)
        levels.append(np.minimum(below[:-half], below[half:]))
    return levels


def member_extents(minima: list[np.ndarray], rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share the first ``depths`` turns with ``rows``; ``minima`` is the table of LCPs."""
    left, right, last = rows.copy(), rows.copy(), len(minima[0]) - 1
    for level in reversed(range(len(minima))):
        step, table = 2**level, minima[level]
        # Rows left - step to left are alike if the LCPs of all but the first of them are large enough.
        can = left >= step
        can[can] = table[left[can] - step + 1] >= depths[can]
        left[can] -= step
        can = right + step <= last
        can[can] = table[right[can] + 1] >= depths[can]
        right[can] += step
    return left, right


def shared_turns(digests: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before; -1 for the first."""
    shared = np.minimum(lengths, np.concatenate([[0], lengths[:-1]]))
    row = np.repeat(np.arange(len(lengths)), shared)
    place = np.arange(len(row)) - np.repeat(np.cumsum(shared) - shared, shared)
    differ = digests[starts[row] + place] != digests[starts[row - 1] + place]
    np.minimum.at(shared, row[differ], place[differ])
    shared[:1] = -1
    return shared


def _prefix_keys(digests: np.ndarray) -> list[bytes]:
    """A key for each prefix, from none to all of the turns."""
    state = hashlib.sha256()
    keys = [state.digest()]
    for digest in digests:
        state.update(digest.tobytes())
        keys.append(state.copy().digest())
    return keys


def block_nodes(key: tuple, rows: pa.Table) -> pa.Table:
    """The nodes of one block of sorted conversations, which also holds the conversation before and the one after."""
    rows = rows.sort_by("number").combine_chunks()
    lists = rows["digests"].combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    digests = np.frombuffer(b"".join(lists.flatten().to_pylist()), dtype=f"V{DIGEST_BYTES}")
    before = np.concatenate([[0], np.cumsum(rows["sizes"].combine_chunks().flatten().to_numpy(zero_copy_only=False))])
    shared = shared_turns(digests, starts, lengths)
    following = np.append(shared[1:], -1)
    own = rows["own"].combine_chunks().to_numpy(zero_copy_only=False)
    ids, lengths, starts, shared, following = (
        x[own] for x in (rows["conv_id"].to_numpy(), lengths, starts, shared, following)
    )

    # Every prefix of every conversation looks for the members of its node.
    offset = np.cumsum(lengths + 1) - lengths - 1
    row = np.repeat(np.arange(len(ids)), lengths + 1)
    depth = np.arange(len(row)) - offset[row]
    left, right = member_extents(range_minima(shared), row, depth)
    node_of = offset[left] + depth  # the prefix of its first member stands for a node
    is_node = left == row
    is_new = is_node & (shared[row] < depth)
    opens_left = (left == 0) & (shared[0] >= depth)
    is_open = opens_left | (right == len(ids) - 1) & (following[-1] >= depth)
    parent_of = np.where(depth > 0, node_of[np.maximum(np.arange(len(row)) - 1, 0)], -1)

    # Totals over members are differences of running sums.
    whole = before[starts + lengths] - before[starts]
    added = before[starts + lengths] - before[starts + np.maximum(shared, 0)]  # bytes in nodes that begin here

    def over(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[right + 1] - sums[left]

    members = right - left + 1
    above = before[starts[row] + np.maximum(depth - 1, 0)] - before[starts[row]]
    counted_here = np.where(shared[left] < depth, whole[left] - above - added[left], 0)
    saved = over(whole) - members * above - over(added) - counted_here
    children = np.bincount(parent_of[is_new & (depth > 0)], minlength=len(row))
    level = np.frexp(members)[1] - 1
    smallest = np.empty(len(row), dtype=np.int64)
    for k, table in enumerate(range_minima(ids)):
        at = level == k
        smallest[at] = np.minimum(table[left[at]], table[right[at] - 2**k + 1])

    # Conversations without further turns come first in their node.
    copies = np.append(np.flatnonzero((shared < lengths) | (np.append(-1, lengths[:-1]) != lengths) | (np.arange(len(ids)) == 0)), len(ids))
    ends = {offset[a] + lengths[a]: ",".join(map(str, ids[a:b].tolist())) for a, b in zip(copies, copies[1:], strict=False)}
    keys = {}
    for at, deepest in ((0, shared[0]), (len(ids) - 1, following[-1])):
        for d, name in enumerate(_prefix_keys(digests[starts[at] : starts[at] + max(deepest, 0)])):
            keys[node_of[offset[at] + d]] = name

    chosen = np.flatnonzero(is_node)
    parent = parent_of[chosen]
    closed = ~is_open[chosen]
    own_ends = [ends.get(c, "") for c in chosen.tolist()]
    columns = {
        "conv_id": smallest[chosen],
        "depth": depth[chosen],
        "parent_conv_id": pa.array(smallest[parent], mask=(parent < 0) | is_open[parent]),
        "n_convs": members[chosen],
        "n_children": children[chosen],
        "n_leaves": over(following < lengths)[chosen],
        "saved_tokens": saved[chosen],
        "ends_sha256": pa.array(
            [hashlib.sha256(e.encode()).hexdigest() if c else None for e, c in zip(own_ends, closed, strict=True)], pa.string()
        ),
        "node": pa.array([None if c else keys[n] for n, c in zip(chosen.tolist(), closed, strict=True)], pa.binary()),
        "parent": pa.array([keys[p] if p >= 0 and is_open[p] else None for p in parent.tolist()], pa.binary()),
        "block": np.full(len(chosen), key[0].as_py()),
        "ends": pa.array([None if c else e for e, c in zip(own_ends, closed, strict=True)], pa.string()),
    }
    return pa.table(columns)


def _joined_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal ``node``: counts add up, and the ids of its ends are hashed as they come."""
    held, digest, any_ends = None, None, False

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([held | {"ends_sha256": digest.hexdigest()}], schema=schema)

    for batch in batches:
        schema = batch.schema
        for part in batch.to_pylist():
            if held and held["node"] == part["node"]:
                held["conv_id"] = min(held["conv_id"], part["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    held[name] += part[name]
            else:
                if held:
                    yield finished()
                held, digest, any_ends = part | {"ends": None}, hashlib.sha256(), False
            if part["ends"]:
                digest.update(f"{',' * any_ends}{part['ends']}".encode())
                any_ends = True
    if held:
        yield finished()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_size: int = BLOCK) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text. A conversation is ordered by
    turn, nulls first; equal turns by role, then in a fixed order by content.
    Null roles and texts count as empty, repeated rows as turns of their own,
    and rows without conv_id are left out. ``conversations`` may name further
    conv_ids, which have no turns. Without any conversation there is no node.

    ``conv_id`` is the smallest member and, with ``depth``, names the node;
    ``parent_conv_id`` is that of the node one turn shorter. ``n_leaves`` and
    ``saved_tokens`` cover the node and all below it: nodes without children,
    and bytes of text that need not be processed again, that is, of each
    node's last turn once for every member but one. ``ends_sha256`` is the hash
    of the comma-joined conv_ids, in ascending order, that end with the node.
    """
    numbered = global_row_number(ordered_conversations(turns, conversations), [F.col("digests"), F.col("conv_id")], "number")
    block_of = [F.floor((F.col("number") + step) / block_size) for step in (-2, -1, 0)]
    # The first and last conversation of a block are also shown to its neighbours.
    last = F.floor((F.col("number_total") - 1) / block_size)
    blocks = F.filter(F.array_distinct(F.array(*block_of)), lambda block: block.between(0, last))
    columns = ["number", "conv_id", "digests", "sizes"]
    shown = numbered.select(*columns, block_of[1].alias("_own"), F.explode(blocks).alias("block")).select(
        *columns, "block", (F.col("_own") == F.col("block")).alias("own")
    )
    parts = shown.groupBy("block").applyInArrow(block_nodes, PART_COLUMNS).checkpoint(eager=True)
    split = parts.where(F.col("node").isNotNull())
    joined = split.repartition("node").sortWithinPartitions("node", "block").mapInArrow(_joined_nodes, PART_COLUMNS).checkpoint(eager=True)
    nodes = parts.where(F.col("node").isNull()).union(joined)
    tops = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("_top"))
    below_split = nodes.where(F.col("parent").isNotNull()).join(tops, "parent").withColumn("parent_conv_id", F.col("_top"))
    names = [column.split()[0] for column in NODE_COLUMNS.split(", ")]
    return nodes.where(F.col("parent").isNull()).select(*names).union(below_split.select(*names))
