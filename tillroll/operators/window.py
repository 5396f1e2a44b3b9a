"""Next-row lookup in one table-wide order, without a single-task window.

``lead(v).over(Window.orderBy(...))`` with no partition sends every row to one
task. ``with_next_in_order`` gives the same answer with bounded tasks: rows
are bucketed by a prefix of the order keys and ``lead`` runs per bucket; the
last row of a bucket takes the first value of the next bucket, found by the
same method one level up on a table with one row per bucket. Only the top
level, whose rows are the distinct values of the coarsest prefix, uses an
unpartitioned window.

All keys sort ascending with nulls last. Ties in the order are broken
arbitrarily, as in the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def _order(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def with_next_in_order(
    df: DataFrame,
    order_by: Sequence[str],
    value: str,
    out: str,
    levels: Sequence[int] = (),
) -> DataFrame:
    """Adds ``out``: a struct ``{v}`` holding ``value`` of the next row in the order.

    ``out`` is null on the last row; ``out.v`` may be null when the next row's
    value is. ``levels`` are strictly decreasing prefix lengths of ``order_by``
    used as buckets, finest first, e.g. ``(3, 1)`` for (year, month, day) then
    (year). With no levels the plain global window is used, which suits small
    tables only.
    """
    order_by = list(order_by)
    if not levels:
        w = Window.orderBy(*_order(order_by))
        return df.withColumn(out, F.lead(F.struct(F.col(value).alias("v"))).over(w))

    k = levels[0]
    tag = f"__lvl{len(levels)}"
    mark, first, up = f"{tag}_first_mark", f"{tag}_first", f"{tag}_next"
    bucket, rest = order_by[:k], order_by[k:]
    w = Window.partitionBy(*bucket).orderBy(*_order(rest))
    nxt = F.lead(F.struct(F.col(value).alias("v"))).over(w)
    first_mark = F.lag(F.lit(1)).over(w).isNull()
    staged = df.withColumn(out, nxt).withColumn(mark, first_mark)

    firsts = staged.filter(F.col(mark)).select(*bucket, F.col(value).alias(first))
    renamed = [f"{tag}_b_{c}" for c in bucket]
    upper = with_next_in_order(firsts, bucket, first, up, levels[1:]).select(
        *[F.col(c).alias(r) for c, r in zip(bucket, renamed)], up
    )
    cond = F.lit(True)
    for c, r in zip(bucket, renamed):
        cond = cond & F.col(c).eqNullSafe(F.col(r))
    joined = staged.join(upper, on=cond, how="left")
    filled = F.when(F.col(out).isNull(), F.col(up)).otherwise(F.col(out))
    return joined.withColumn(out, filled).drop(mark, up, *renamed)
