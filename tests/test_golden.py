"""Silver and gold over a hand-checked micro fixture.

Every value below is made up for the test and small enough to verify by
hand. The expected marts pin the semantics that are easy to get wrong:
truncated integer means (-14 / 3 is -4), a sale counted once per review of
its order, exact decimal money (499.90 + 0.10 reaches the 500 tier), the
NULL purchase date forming its own '-' group, and reviews without a matching
sale keeping their own group.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import pytest

from marketlake.plans import gold, silver

# Each block: table name, then a CSV header and rows; an empty field is NULL.
FIXTURE = """
customers
customer_id,customer_unique_id,customer_city,customer_state
c1,u1,zeta,SP
c1,u1,alpha,SP
c2,u2,beta,RJ
c3,u1,gamma,SP
,u9,nowhere,MG

sellers
seller_id,seller_city,seller_state
s1,alpha,SP
s2,delta,PR
s2,delta,PR
,nowhere,MG

products
product_id,product_category_name,product_weight_g
p1,cat_a,100
p2,cat_b,heavy
p3,,250
p4,cat_x,50

category_translation
product_category_name,product_category_name_english
cat_a,toys
cat_b,books

geolocation
geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state
01001,bad,-46.5,alpha,SP
01001,-23.5,-46.5,alpha,SP
01001,-23.25,-46.75,alpha,SP
20000,,-43.25,beta,RJ

order_headers
order_id,customer_id,order_purchase_timestamp,order_estimated_delivery_date,order_delivered_customer_date
o1,c1,2018-01-05 23:50:00,2018-01-15 00:00:00,2018-01-08 00:10:00
o2,c1,2018-01-05 10:00:00,2018-01-11 00:00:00,2018-01-11 18:00:00
o3,c2,2018-02-01 09:00:00,2018-02-10 00:00:00,2018-02-13 08:00:00
o4,c3,2018-02-01 12:00:00,2018-02-20 00:00:00,
o5,c9,junk,2018-03-10 00:00:00,2018-03-12 00:00:00
o6,c2,2018-03-01 00:00:00,2018-03-09 00:00:00,

order_items
order_id,product_id,seller_id,price,freight_value
o1,p1,s1,400.00,10.00
o1,p1,s1,400.00,10.00
o2,p2,s1,200.00,5.00
o3,p1,s2,499.90,20.00
o3,p3,s2,0.10,
o4,p2,s2,50.00,7.00
o4,p2,s2,n/a,7.00
o5,p4,s1,30.00,3.00
o9,p1,s1,10.00,1.00

order_payments
order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,credit_card,4,800.00
o1,2,voucher,1,10.00
o1,3,voucher,1,10.00
o2,1,credit_card,1,205.00
o3,1,bank_slip,x,520.00
o4,1,bank_slip,1,

order_reviews
review_id,order_id,review_score,review_creation_date
r1,o1,5,2018-01-09 00:00:00
r1,o1,5,2018-01-09 00:00:00
r2,o1,4,2018-01-10 00:00:00
r1,o2,5,2018-01-12 00:00:00
r3,o3,1,2018-02-14 00:00:00
r4,o6,3,junk
r5,stray text,more text,
r6,,2,2018-03-01 00:00:00
"""

SILVER_ROWS = {
    "dim_customers": 3,
    "dim_products": 4,
    "dim_sellers": 3,
    "dim_locations": 1,
    "fact_sales": 7,
    "fact_payments": 5,
    "fact_reviews": 6,
}

N = None
EXPECTED_GOLD = {
    "sales_overview": [
        ("2018-01-05", 2018, 1, "2018-01", 2, 1, 1000.00, 25.00, 500.00),
        ("2018-02-01", 2018, 2, "2018-02", 2, 2, 550.00, 27.00, 275.00),
        (N, N, N, "-", 1, 1, 30.00, 3.00, 30.00),
    ],
    "product_performance": [
        ("toys", 5, 2099.90, 419.98, 3),
        ("books", 2, 250.00, 125.00, 5),
    ],
    "logistics_efficiency": [
        ("SP", "SP", 2, 8.33, 4, -4, 0.00),
        ("RJ", "PR", 1, 20.00, 12, 3, 100.00),
    ],
    "payment_behavior": [
        ("credit_card", 2, 1005.00, 2),
        ("voucher", 1, 20.00, 1),
        ("bank_slip", 1, 520.00, N),
    ],
    "customer_segmentation": [
        ("c1", "SP", 2, 1000.00, 500.00, "VIP Customer"),
        ("c2", "RJ", 1, 500.00, 500.00, "Regular Customer"),
        ("c3", "SP", 1, 50.00, 50.00, "Low Value Customer"),
    ],
    "seller_performance": [
        ("s1", "SP", 3, 1830.00, 8.00, 3, 16.67, 4),
        ("s2", "PR", 2, 550.00, 13.50, 12, 66.67, 1),
    ],
    "regional_sales": [
        ("SP", 3, 2, 1050.00, 262.50, 32.00),
        ("RJ", 1, 1, 500.00, 250.00, 20.00),
    ],
    "review_satisfaction": [
        (5, 2, 333.33, -4, 0.00),
        (4, 1, 400.00, -7, 0.00),
        (3, 1, N, N, N),
        (1, 1, 250.00, 3, 100.00),
        (N, 1, N, N, N),
    ],
}


def _tables(spark) -> dict:
    tables = {}
    for block in FIXTURE.strip().split("\n\n"):
        name, header, *lines = block.strip().splitlines()
        columns = header.split(",")
        rows = [tuple(v if v != "" else None for v in line.split(",")) for line in lines]
        tables[name] = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))
    return tables


def _norm(v):
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10]
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        return round(v, 2)
    return v


@pytest.fixture(scope="module")
def silver_tables(spark):
    return silver.build_silver(_tables(spark))


@pytest.mark.parametrize("name", list(SILVER_ROWS))
def test_silver_rows(silver_tables, name):
    assert silver_tables[name].count() == SILVER_ROWS[name]


def test_silver_details(silver_tables):
    customers = {r.customer_id: r.customer_city for r in silver_tables["dim_customers"].collect()}
    assert customers == {"c1": "alpha", "c2": "beta", "c3": "gamma"}
    products = {r.product_id: (r.category_name, r.product_weight_g) for r in silver_tables["dim_products"].collect()}
    assert products == {"p1": ("toys", 100.0), "p2": ("books", None), "p3": (None, 250.0), "p4": (None, 50.0)}
    locations = [tuple(r) for r in silver_tables["dim_locations"].collect()]
    assert locations == [("01001", -23.5, -46.5, "alpha", "SP")]
    delayed = {(r.order_id, r.is_delayed) for r in silver_tables["fact_sales"].collect()}
    assert delayed == {("o1", False), ("o2", False), ("o3", True), ("o4", False), ("o5", True)}
    reviews = Counter((r.review_id, r.order_id) for r in silver_tables["fact_reviews"].collect())
    assert reviews[("r1", "o1")] == 1 and reviews[("r5", "stray text")] == 1


@pytest.mark.parametrize("name", list(EXPECTED_GOLD))
def test_gold_marts(silver_tables, name):
    got = Counter(tuple(_norm(v) for v in row) for row in gold.build_gold(silver_tables)[name].collect())
    assert got == Counter(EXPECTED_GOLD[name])


def test_header_only_inputs_give_empty_tables_with_the_same_schema(spark, silver_tables):
    empty = {name: df.where("false") for name, df in _tables(spark).items()}
    empty_silver = silver.build_silver(empty)
    for name, df in empty_silver.items():
        assert df.count() == 0 and df.schema == silver_tables[name].schema, name
    full_gold = gold.build_gold(silver_tables)
    for name, df in gold.build_gold(empty_silver).items():
        assert df.count() == 0 and df.schema == full_gold[name].schema, name
