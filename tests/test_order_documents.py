"""Order documents against their parts put together in plain Python, and through JSON and back."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from marketlake.plans import gold, order_documents
from marketlake.plans.orders import current_order_rows
from marketlake.sources.raw import RAW_COLUMNS, read_raw


def _null_first(values):
    return [(v is not None, v.encode() if isinstance(v, str) else v if v is not None else 0) for v in values]


def _number(text, kind):
    try:
        return kind(text) if text is not None and not set(text) - set("0123456789.-+") else None
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_documents_hold_every_entry(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {r.order_id: r for r in order_documents.order_documents(spark, root).collect()}
    s = gold.plan_silver(spark, root)
    orders = current_order_rows(read_raw(spark, root, "order_headers")).collect()
    customers = {r.customer_id: tuple(r)[1:] for r in s.dim_customers.collect()}
    categories = {r.product_id: r.category_name for r in s.dim_products.collect()}
    lists = defaultdict(list)
    for r in set(read_raw(spark, root, "order_items").select(*RAW_COLUMNS["order_items"]).collect()):
        money = [None if (d := _number(v, Decimal)) is None else d.quantize(Decimal("0.01")) for v in (r.price, r.freight_value)]
        lists["items", r.order_id].append((_number(r.order_item_id, int), r.product_id, categories.get(r.product_id), r.seller_id, *money))
    for r in set(read_raw(spark, root, "order_payments").select(*RAW_COLUMNS["order_payments"]).collect()):
        value = _number(r.payment_value, Decimal)
        lists["payments", r.order_id].append(
            (_number(r.payment_sequential, int), r.payment_type, _number(r.payment_installments, int), value and value.quantize(Decimal("0.01")))
        )
    for r in s.fact_reviews.collect():
        lists["reviews", r.order_id].append((r.review_id, r.review_score, r.review_date))
    assert got.keys() == {r.order_id for r in orders}
    for r in orders:
        document = got[r.order_id]
        customer = document.customer and tuple(document.customer)
        assert (document.order_status, customer) == (r.order_status, customers.get(r.customer_id) if r.customer_id else None)
        for name in ("items", "payments", "reviews"):
            want = sorted(lists[name, r.order_id], key=lambda entry: _null_first(entry) if name != "reviews" else [
                (v is not None, v if v is not None else "") for v in entry])
            assert [tuple(entry) for entry in document[name]] == want, (name, r.order_id)


def test_text_survives_json(spark, tmp_path):
    # Made-up texts with quotes, line breaks and separators.
    odd_text = 'a "b"\n\r\t\\   é \U0001f600'
    row = ("o", None, datetime(2023, 1, 2, 3, 4, 5), (odd_text, None, ""), [(1, odd_text, None, "s", Decimal("1.10"), None)], [], [])
    documents = spark.createDataFrame([row], order_documents.DOCUMENT)
    path = str(tmp_path / "documents")
    order_documents.write_documents(documents, path)
    assert order_documents.read_documents(spark, path).collect() == documents.collect()
    assert spark.read.text(path).count() == 1
