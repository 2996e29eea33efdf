"""Safe parsing of raw text columns into typed silver values.

Bronze keeps every value as received text. These helpers turn text into
typed values without ever failing a job: a value that does not parse becomes
NULL. Each parser pairs a strict pattern with ``try_cast`` so the outcome does
not depend on the session's ANSI setting (a non-ANSI ``cast('4.0' as int)``
would silently give 4).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number with a dot: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# Number as written in exports: decimal with a dot and an optional exponent.
FLOAT_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Whole number: optional sign and digits, no fraction.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Export timestamp layout, local time without an offset.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

MONEY_TYPE = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c: str | Column) -> Column:
    """Text to ``decimal(18,2)``; NULL unless a decimal with a dot ('12,50', 'n/a' fail)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(MONEY_TYPE))


def parse_float(c: str | Column) -> Column:
    """Text to a 32-bit float; NULL for 'n/a', '1.250,0', 'NaN' and other non-numbers."""
    c = _col(c)
    return F.when(c.rlike(FLOAT_PATTERN), c.try_cast("float"))


def parse_double(c: str | Column) -> Column:
    """Text to a 64-bit float with the same acceptance rule as :func:`parse_float`."""
    c = _col(c)
    return F.when(c.rlike(FLOAT_PATTERN), c.try_cast("double"))


def parse_int(c: str | Column) -> Column:
    """Text to a 32-bit integer; '4.0', 'n/a' and out-of-range values give NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_timestamp(c: str | Column) -> Column:
    """Text to ``timestamp_ntz``: wall-clock time, independent of the session time zone."""
    return _col(c).try_cast("timestamp_ntz")


def parse_strict_timestamp(c: str | Column) -> Column:
    """Like :func:`parse_timestamp` but only for the exact 'yyyy-MM-dd HH:mm:ss' layout."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def is_unparseable(parsed: Column, raw: str | Column) -> Column:
    """True for a non-null raw value whose parse failed."""
    return _col(raw).isNotNull() & parsed.isNull()
