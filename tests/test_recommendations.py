"""Suggestions are new to the person, complete, and better than the best-seller list where tastes differ."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marketlake.plans.gold import plan_silver
from marketlake.plans.recommendations import build_product_recommendations, product_recommendations


def test_similar_buyers_beat_best_sellers(spark):
    # Made-up buyers of four tastes; one purchase of each is held back.
    draw = random.Random(1)
    bought, held = defaultdict(set), {}
    for person in range(1200):
        taste = draw.choice([0, 0, 1, 2, 3])
        products = draw.sample([f"{taste}-{i:02}" for i in range(25)], 5) if draw.random() < 0.9 else draw.sample([f"{t}-{i:02}" for t in range(4) for i in range(25)], 5)
        held[f"p{person}"] = products[0]
        bought[f"p{person}"] = set(products[1:])
    rows = [(person, product) for person, products in bought.items() for product in products]
    sales = spark.createDataFrame(rows + rows[:50], "customer_id string, product_id string")
    customers = sales.select("customer_id", F.col("customer_id").alias("customer_unique_id")).distinct()
    got = defaultdict(dict)
    for r in build_product_recommendations(sales, customers, clusters=6).collect():
        got[r.customer_unique_id][r.rank] = r.product_id
    assert got.keys() == bought.keys()
    assert all(set(g) == {1, 2, 3, 4, 5} and len(set(g.values())) == 5 and not set(g.values()) & bought[p] for p, g in got.items())
    best = [product for product, _ in Counter(product for _, product in rows).most_common()]
    listed = {person: [p for p in best if p not in bought[person]][:5] for person in bought}
    hits = sum(held[p] in g.values() for p, g in got.items())
    assert hits > 1.5 * sum(held[p] in listed[p] for p in bought)


def test_everyone_gets_new_products(spark, sf0001):
    s = plan_silver(spark, sf0001)
    owned = s.fact_sales.join(s.dim_customers, "customer_id").select("customer_unique_id", "product_id").distinct()
    got = product_recommendations(spark, sf0001)
    assert got.join(owned, ["customer_unique_id", "product_id"]).isEmpty()
    assert got.count() == 5 * owned.select("customer_unique_id").distinct().count()
    assert build_product_recommendations(s.fact_sales.where("order_id = 'none'"), s.dim_customers).isEmpty()
