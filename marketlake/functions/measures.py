"""Aggregate measures shared by the marts.

Money is ``decimal(18,2)`` in silver, so totals are exact and do not depend on
how rows are partitioned. Means and rates divide exact decimals, are rounded
once to the wanted places with halves away from zero (``round``, not
``bround``) and are returned as ``double``.

The standard marts average integer columns with integer arithmetic, so their
"means" of days, scores and installments are truncated toward zero (-14/3 is
-4). :func:`integer_mean` reproduces that; :func:`fractional_mean` is the
corrected form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: Column, places: int = 2) -> Column:
    """Round an exact value once, halves away from zero, and return it as double."""
    return F.round(c, places).cast("double")


def total(c: str | Column, places: int = 2) -> Column:
    """Exact sum returned as a rounded double; NULL when every input is NULL."""
    return to_double(F.sum(_col(c)), places)


# Operand types for exact division. Spark sizes a decimal quotient from its
# operands' precision; unbounded operands (sums are decimal(38, s)) leave only
# 6 fractional digits, and rounding those again to 2 or 4 places can round
# twice. These bounds (up to 1e20 and 1e18) keep at least 16 digits.
_NUMERATOR = "decimal(24,4)"
_DENOMINATOR = "decimal(20,2)"


def exact_quotient(numerator: Column, denominator: Column) -> Column:
    """Decimal quotient with at least 16 fractional digits; NULL for a zero denominator."""
    return F.try_divide(numerator.cast(_NUMERATOR), denominator.cast(_DENOMINATOR))


def ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded once; NULL for a zero or NULL denominator."""
    return to_double(exact_quotient(numerator, denominator), places)


def mean(c: str | Column, places: int = 2) -> Column:
    """Mean of the non-NULL values, from the exact sum and count; NULL if none."""
    c = _col(c)
    return ratio(F.sum(c), F.count(c), places)


def fractional_mean(c: str | Column, places: int = 2) -> Column:
    """Mean of an integer column as a rounded double (the corrected means)."""
    c = _col(c)
    return ratio(F.sum(c).cast("decimal(38,0)"), F.count(c), places)


def integer_mean(name: str) -> Column:
    """Sum over count of the non-NULL values of column ``name``, truncated toward zero.

    Integral ``div`` keeps the arithmetic exact at any scale; NULL when no
    value is present.
    """
    return F.expr(f"sum(`{name}`) div nullif(count(`{name}`), 0)").cast("int")


def percent(hits: Column, rows: Column, places: int = 2) -> Column:
    """``100 * hits / rows`` from exact integers, rounded once; NULL when ``rows`` is 0."""
    return ratio(hits.cast("decimal(20,0)") * F.lit(100), rows, places)


def flag_rate(flag: str | Column, places: int = 2) -> Column:
    """Percentage of rows whose boolean ``flag`` is true, over all rows of the group."""
    return percent(F.count_if(_col(flag)), F.count(F.lit(1)), places)
