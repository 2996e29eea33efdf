"""Exact rounding in SQL (DuckDB dialect), for statements that cross-check reports.

Rounding is done in integer arithmetic (cents), halves away from zero, because
DuckDB averages decimals as doubles.
"""


def half_up(scaled_sum: str, n: str, places: int = 2) -> str:
    """Round ``scaled_sum / n`` (scaled_sum already multiplied by 10**places) half away from zero."""
    s = f"CAST({scaled_sum} AS HUGEINT)"
    return (
        f"(CASE WHEN ({n}) IS NULL OR ({n}) = 0 THEN NULL "
        f"ELSE sign({s}) * ((2 * abs({s}) + ({n})) // (2 * ({n}))) / {10 ** places}.0 END)"
    )


def money_total(expr: str) -> str:
    return f"CAST(ROUND(SUM({expr}), 2) AS DOUBLE)"


def rate(hits: str, rows: str) -> str:
    return half_up(f"({hits}) * 10000", rows)
