"""Compare a Spark result with what SQL gives over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from marketlake.sources.raw import RAW_COLUMNS


def duck_for(folder: str, names=None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in names or RAW_COLUMNS:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in values)


def assert_same_rows(spark_df, sql: str, folder: str):
    """The Spark result and the SQL result hold the same multiset of rows."""
    con = duck_for(folder)
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in spark_df.collect()]
    e, g = rows_of(expected), rows_of(got)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
