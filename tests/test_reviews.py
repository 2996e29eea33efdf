"""Review reports agree with SQL statements or brute-force computations."""

from __future__ import annotations

import itertools
import re

import pandas as pd
import pytest
from comparisons import assert_same_rows

from marketlake.plans import reviews
from marketlake.plans.reviews_sql import REVIEW_KEYWORD_COUNTS_SQL, REVIEW_RESPONSE_TIME_SQL


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_keyword_counts(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(reviews.review_keyword_counts(spark, root), REVIEW_KEYWORD_COUNTS_SQL, root)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_response_time(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(reviews.review_response_time(spark, root), REVIEW_RESPONSE_TIME_SQL, root)


def _components(frame: pd.DataFrame) -> dict[str, tuple[str, int]]:
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    edges = frame.dropna(subset=["order_id"])
    for _, group in edges.groupby("review_id"):
        ids = list(group["order_id"])
        for o in ids:
            find(o)
        for a, b in zip(ids, ids[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list[str]] = {}
    for o in list(parent):
        members.setdefault(find(o), []).append(o)
    out = {}
    for ms in members.values():
        if len(ms) >= 2:
            for o in ms:
                out[o] = (min(ms), len(ms))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_order_clusters_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    expected = _components(pd.read_parquet(f"{root}/order_reviews.parquet"))
    got = {r.order_id: (r.cluster_id, r.cluster_size) for r in reviews.review_order_clusters(spark, root).collect()}
    assert got == expected


def test_order_clusters_chain(spark):
    # Made-up chain a-b-c-d through three reviews, plus a lone order.
    rows = [("r1", "b"), ("r1", "a"), ("r2", "b"), ("r2", "c"), ("r3", "d"), ("r3", "c"), ("r4", "z"), ("r5", None)]
    df = spark.createDataFrame(rows, "review_id string, order_id string")
    got = {r.order_id: (r.cluster_id, r.cluster_size) for r in reviews.build_review_order_clusters(df).collect()}
    assert got == {o: ("a", 4) for o in "abcd"}


def _words(text: str) -> list[str]:
    return [w for w in re.split(r"[\W_]+", text.lower()) if w]


def _exact_near_duplicates(messages: list[str], threshold: float) -> dict[tuple[str, str], float]:
    sets = {}
    for m in set(messages):
        w = _words(m)
        if len(w) >= 5:
            sets[m] = {" ".join(w[i : i + 3]) for i in range(len(w) - 2)}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = sets[a], sets[b]
        sim = len(sa & sb) / len(sa | sb)
        if sim >= threshold:
            out[(a, b)] = sim
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_near_duplicates_recall_and_precision(spark, request, folder):
    root = request.getfixturevalue(folder)
    frame = pd.read_parquet(f"{root}/order_reviews.parquet")
    expected = _exact_near_duplicates([m for m in frame["review_comment_message"] if isinstance(m, str)], 0.8)
    got = {(r.message_a, r.message_b): r.similarity for r in reviews.near_duplicate_reviews(spark, root).collect()}
    assert all(sim >= 0.7 for sim in got.values())
    assert all(abs(got[p] - expected[p]) < 1e-9 for p in got if p in expected)
    found = sum(1 for p in expected if p in got)
    assert found >= 0.9 * len(expected), (found, len(expected))


def test_order_clusters_long_chain(spark):
    # Made-up chain of 300 orders, each review linking two neighbours, listed in shuffled order.
    orders = [f"o{i:04d}" for i in range(300)]
    rows = []
    for i in range(299):
        rows += [(f"r{i}", orders[i]), (f"r{i}", orders[i + 1])]
    rows = rows[1::2] + rows[0::2]
    df = spark.createDataFrame(rows, "review_id string, order_id string")
    got = {r.order_id: (r.cluster_id, r.cluster_size) for r in reviews.build_review_order_clusters(df).collect()}
    assert got == {o: ("o0000", 300) for o in orders}


def test_near_duplicates_hot_bucket(spark):
    # Made-up comments: 400 variants of one long sentence differing in the last word,
    # so one MinHash bucket holds nearly all of them, plus unrelated short texts.
    base = " ".join(f"palavra{i}" for i in range(40))
    messages = [f"{base} fim{k}" for k in range(400)] + ["bom produto chegou no prazo", "ok", None]
    df = spark.createDataFrame([(m,) for m in messages], "review_comment_message string")
    expected = _exact_near_duplicates([m for m in messages if m], 0.8)
    got = {(r.message_a, r.message_b): r.similarity for r in reviews.build_near_duplicate_reviews(df).collect()}
    assert len(expected) == 400 * 399 // 2
    assert set(got) <= set(expected)
    assert all(abs(got[p] - expected[p]) < 1e-9 for p in got)
    assert len(got) >= 0.9 * len(expected)
