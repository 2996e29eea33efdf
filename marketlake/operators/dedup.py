"""Keep one row per key, chosen by a repeatable order.

``dropDuplicates`` keeps an arbitrary row per key, which makes silver depend
on file layout and task timing. :func:`keep_first` keeps the first row per key
in a stated order instead. It is an ordinary aggregation, ``min`` over a
struct whose fields encode the order, so Spark combines rows map-side before
the shuffle: a key holding a third of all rows is reduced in every task
instead of being sorted in one, and no group is ever collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_struct(order: Sequence[Column | tuple[Column, bool]]) -> Column:
    """Struct whose natural ordering is ``order`` ascending with NULLs last.

    Items of ``order`` are columns (ascending) or ``(column, descending)``
    pairs. Each contributes an is-NULL flag (false sorts first) and its value,
    negated for descending numeric keys.
    """
    fields: list[Column] = []
    for i, item in enumerate(order):
        c, desc = (item if isinstance(item, tuple) else (item, False))
        fields.append(c.isNull().alias(f"_n{i}"))
        fields.append((-c if desc else c).alias(f"_v{i}"))
    return F.struct(*fields)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column | tuple[Column, bool]] | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys form a group), first by ``order``.

    ``order`` defaults to the remaining columns in their column order; ties are
    broken by every remaining column, so the result never depends on row
    order. Column order of ``df`` is preserved.
    """
    others = [c for c in df.columns if c not in keys]
    if order is None:
        order = others
    # Remaining columns break ties, ascending with NULLs last.
    named = {o for o in order if isinstance(o, str)}
    ranked = [*order, *(c for c in others if c not in named)]
    best = order_struct([F.col(o) if isinstance(o, str) else o for o in ranked])
    # So every remaining column is in the struct already and is taken from there.
    place = {o: i for i, o in enumerate(ranked) if isinstance(o, str)}
    picked = df.groupBy(*keys).agg(F.min(best).alias("_best"))
    return picked.select(*[F.col(k) if k in keys else F.col(f"_best._v{place[k]}").alias(k) for k in df.columns])
