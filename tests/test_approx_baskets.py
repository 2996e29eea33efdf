"""Approximate reports stay within their error bounds; basket mining matches brute force."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlake.plans import approx, baskets
from marketlake.plans.gold import plan_silver


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_buyers_within_bounds(spark, request, folder):
    root = request.getfixturevalue(folder)
    s = plan_silver(spark, root)
    exact = {
        r.d: (r.buyers, r.orders)
        for r in s.fact_sales.where("order_date IS NOT NULL")
        .join(s.dim_customers, "customer_id")
        .selectExpr("to_date(order_date) AS d", "customer_unique_id", "order_id")
        .groupBy("d")
        .agg(F.count_distinct("customer_unique_id").alias("buyers"), F.count_distinct("order_id").alias("orders"))
        .collect()
    }
    got = {r.order_date: (r.buyers_estimate, r.orders) for r in approx.approx_daily_unique_buyers(spark, root).collect()}
    assert set(got) == set(exact)
    close = 0
    for day, (buyers, orders) in exact.items():
        est, got_orders = got[day]
        assert got_orders == orders
        if buyers <= 50:
            assert est == buyers
        assert abs(est - buyers) <= 0.15 * buyers
        close += abs(est - buyers) <= 0.05 * buyers
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delivery_quantiles_rank_error(spark, request, folder):
    root = request.getfixturevalue(folder)
    s = plan_silver(spark, root)
    rows = (
        s.fact_sales.where("actual_delivery IS NOT NULL")
        .join(s.dim_customers, "customer_id")
        .join(s.dim_sellers, "seller_id")
        .selectExpr("customer_state", "seller_state", "datediff(to_date(actual_delivery), to_date(order_date)) AS d")
        .where("d IS NOT NULL")
        .collect()
    )
    lanes: dict = {}
    for r in rows:
        lanes.setdefault((r.customer_state, r.seller_state), []).append(r.d)
    got = {(r.destination_state, r.origin_state): r for r in approx.approx_delivery_days_quantiles(spark, root).collect()}
    assert set(got) == set(lanes)
    for lane, values in lanes.items():
        values.sort()
        n = len(values)
        assert got[lane].items == n
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, got[lane].p50), (0.9, got[lane].p90)):
            target = max(1, -(-n * int(q * 10) // 10))
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert values[lo - 1] <= v <= values[hi - 1], (lane, q, v)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_products_bounds(spark, request, folder):
    import pandas as pd

    root = request.getfixturevalue(folder)
    items = pd.read_parquet(f"{root}/order_items.parquet")
    counts = Counter(p for p in items["product_id"] if isinstance(p, str))
    total = sum(counts.values())
    got = {r.product_id: r.units_estimate for r in approx.approx_top_products(spark, root).collect()}
    assert len(got) <= 100
    for p, c in counts.items():
        if c > 0.01 * total:
            assert p in got
    for p, est in got.items():
        assert counts[p] >= 0.005 * total
        assert abs(est - counts[p]) <= 0.01 * total


def _brute_pairs(spark, root, min_orders=3):
    sales = plan_silver(spark, root).fact_sales.select("order_id", "product_id").distinct().collect()
    basket: dict = {}
    for r in sales:
        basket.setdefault(r.order_id, set()).add(r.product_id)
    n = len(basket)
    per_product = Counter(p for ps in basket.values() for p in ps)
    pairs = Counter(pair for ps in basket.values() for pair in itertools.combinations(sorted(ps), 2))
    return {
        (a, b): (c, c / n, c * n / (per_product[a] * per_product[b])) for (a, b), c in pairs.items() if c >= min_orders
    }


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pair_cooccurrence_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    expected = _brute_pairs(spark, root)
    got = {(r.product_a, r.product_b): (r.pair_orders, r.support, r.lift) for r in baskets.product_pair_cooccurrence(spark, root).collect()}
    assert set(got) == set(expected)
    for k, (c, s, lift) in expected.items():
        assert got[k][0] == c and abs(got[k][1] - s) < 1e-12 and abs(got[k][2] - lift) < 1e-9


def test_hot_order_is_split_exactly(spark):
    # Made-up baskets: one order with 300 products and a few small ones.
    rows = [("big", f"p{i:03d}") for i in range(300)] + [("s1", "p001"), ("s1", "p002"), ("s2", "p005")]
    df = spark.createDataFrame(rows, "order_id string, product_id string")
    got = Counter((r.order_id, r.product_a, r.product_b) for r in baskets.order_pairs(df, block_items=16).collect())
    expected = Counter()
    for o in ("big", "s1", "s2"):
        ps = sorted(p for oo, p in rows if oo == o)
        expected.update((o, a, b) for a, b in itertools.combinations(ps, 2))
    assert got == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_frequent_itemsets_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    s = plan_silver(spark, root)
    transactions = [frozenset(r.items) for r in baskets.category_transactions(s.fact_sales, s.dim_products, s.dim_customers).collect()]
    expected = {}
    level = {frozenset([c]) for t in transactions for c in t}
    while level:
        counts = {cand: sum(1 for t in transactions if cand <= t) for cand in level}
        frequent = {c: n for c, n in counts.items() if n >= 20}
        expected.update(frequent)
        keys = list(frequent)
        level = {a | b for a in keys for b in keys if len(a | b) == len(a) + 1}
    got = {tuple(r.items): (r.size, r.freq) for r in baskets.frequent_itemsets(spark, root).collect()}
    assert got == {tuple(sorted(k)): (len(k), v) for k, v in expected.items()}
