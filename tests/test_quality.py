"""Quality reports agree with SQL statements or a brute-force computation."""

from __future__ import annotations

import re

import pandas as pd
import pytest
from comparisons import assert_same_rows

from marketlake.plans import quality
from marketlake.plans.quality_sql import (
    DUPLICATE_KEYS_SQL,
    INPUT_VALIDATION_SQL,
    NORMALIZED_CUSTOMERS_SQL,
    ORPHAN_REFERENCES_SQL,
    PAYMENT_RECONCILIATION_SQL,
    QUARANTINE_COUNTS_SQL,
    TRANSLATION_GAPS_SQL,
)

CASES = [
    (quality.validate_bronze_inputs, INPUT_VALIDATION_SQL),
    (quality.quarantine_rejects, QUARANTINE_COUNTS_SQL),
    (quality.duplicate_key_report, DUPLICATE_KEYS_SQL),
    (quality.orphan_reference_report, ORPHAN_REFERENCES_SQL),
    (quality.normalize_text_columns, NORMALIZED_CUSTOMERS_SQL),
    (quality.category_translation_gaps, TRANSLATION_GAPS_SQL),
    (quality.payment_reconciliation, PAYMENT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quality_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), sql, root)


def test_missing_column_is_rejected(spark, sf0001):
    from marketlake.sources.raw import RAW_TABLES, read_raw

    tables = {t: read_raw(spark, sf0001, t) for t in RAW_TABLES}
    quality.require_inputs(tables)
    tables["order_items"] = tables["order_items"].drop("price")
    with pytest.raises(quality.MissingColumnsError):
        quality.require_inputs(tables)
    report = quality.build_input_validation(tables).where("table_name = 'order_items' AND column_name = 'price'")
    row = report.collect()[0]
    assert row.present is False and row.null_count is None and row.failed_cast is None


def _brute_type(values: list[str]) -> str:
    vals = [v for v in values if v is not None]
    if not vals:
        return "string"

    def fits(v, kind):
        if kind in ("int", "bigint"):
            if not re.fullmatch(r"[+-]?[0-9]+", v):
                return False
            bound = 2**31 if kind == "int" else 2**63
            return -bound <= int(v) < bound
        if kind == "double":
            return re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?", v) is not None
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v):
            return False
        try:
            pd.Timestamp(v)
            return True
        except ValueError:
            return False

    for kind in ("int", "bigint", "double", "timestamp"):
        if all(fits(v, kind) for v in vals):
            return kind
    return "string"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_infer_schema_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r.table_name, r.column_name): (r.inferred_type, r.non_null) for r in quality.infer_csv_schema(spark, root).collect()}
    for table in {t for t, _ in got}:
        frame = pd.read_parquet(f"{root}/{table}.parquet")
        for column in frame.columns:
            values = [None if pd.isna(v) else v for v in frame[column].tolist()]
            expected = (_brute_type(values), sum(v is not None for v in values))
            assert got[(table, column)] == expected, (table, column)
    assert got[("customers", "customer_zip_code_prefix")][0] == "int"


def test_normalize_is_idempotent(spark):
    # Made-up place names with stray spaces and mixed case.
    rows = [("c1", "u1", "01001", "  São   PAULO ", " sp "), ("c2", "u2", "01002", "sao paulo", "SP"), ("c3", "u3", None, None, None)]
    df = spark.createDataFrame(rows, "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string")
    once = quality.build_normalized_customers(df)
    twice = quality.build_normalized_customers(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    cities = {r.customer_id: (r.customer_city, r.customer_state) for r in once.collect()}
    assert cities["c1"] == ("são paulo", "SP")
    assert cities["c2"] == ("sao paulo", "SP")
    assert cities["c3"] == (None, None)


def test_quarantine_without_rejects_is_empty(spark, tmp_path):
    none = spark.createDataFrame([], "silver_table string, reason string, row string")
    assert quality.quarantine(spark, none, str(tmp_path / "rejects")).count() == 0


def test_orphans_count_every_row_of_a_frequent_reference(spark):
    # Made-up references: one known value and one unknown value repeated, and a null.
    rows = spark.createDataFrame([("s1",)] * 50 + [("s9",)] * 20 + [(None,)], "seller_id string")
    sellers = spark.createDataFrame([("s1",), ("s1",), ("s2",), (None,)], "seller_id string")
    count = lambda referring: [tuple(r) for r in quality.build_orphan_count(referring, "seller_id", sellers, "seller_id", "r").collect()]
    assert count(rows) == [("r", 70, 20)]
    assert count(rows.limit(0)) == [("r", 0, 0)]


def test_reconciliation_by_hand(spark):
    # Made-up orders: a balances, b lacks a readable price (its freight counts), c has only unreadable payments (a total of 0), d has none.
    items = spark.createDataFrame(
        [("a", "1", "10.00", "1.00"), ("a", "1", "10.00", "1.00"), ("b", "1", "n/a", "2.00"), ("c", "1", "5.00", None), ("d", "1", "1.00", "0.00")],
        "order_id string, order_item_id string, price string, freight_value string",
    )
    payments = spark.createDataFrame([("a", "11.01"), ("b", "7.00"), ("c", "n/a"), ("e", "3.00")], "order_id string, payment_value string")
    got = {r[0]: tuple(None if v is None else float(v) for v in r[1:]) for r in quality.build_payment_reconciliation(items, payments).collect()}
    assert got == {"b": (2.0, 7.0, 5.0), "c": (5.0, 0.0, -5.0), "d": (1.0, None, None), "e": (None, 3.0, None)}
