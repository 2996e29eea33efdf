"""Generic operators agree with brute-force computations."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlake.operators.dedup import keep_first
from marketlake.operators.pairs import pairs_within_groups


def test_pairs_within_groups_two_keys(spark):
    # Made-up groups: one large (g, 1) group that is split into blocks, small groups, a one-item group.
    rows = [("g", 1, i) for i in range(500)] + [("g", 2, 3), ("g", 2, 1), ("h", 1, 7), ("h", 1, 8), ("h", 1, 9), ("k", 1, 1)]
    df = spark.createDataFrame(rows, "g string, band int, item long")
    got = Counter(tuple(r) for r in pairs_within_groups(df, ["g", "band"], "item", "a", "b", block_items=32).collect())
    expected = Counter()
    for key in {(g, b) for g, b, _ in rows}:
        items = sorted(i for g, b, i in rows if (g, b) == key)
        expected.update((*key, a, b) for a, b in itertools.combinations(items, 2))
    assert got == expected


def test_keep_first_moves_each_value_once(spark):
    rows = spark.createDataFrame([("a", "x", 2), ("a", None, 1), (None, "y", None)], "k string, v string, n int")
    kept = keep_first(rows, ["k"], [(F.col("n"), True)])
    assert sorted(map(tuple, kept.collect()), key=str) == [("a", "x", 2), (None, "y", None)]
    values = kept.select("k", "v")._jdf.queryExecution().analyzed().toString().split("min(struct(")[1].split(" AS _best")[0]
    assert values.count(", v#") == 1
