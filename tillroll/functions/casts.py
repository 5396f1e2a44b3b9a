"""Strict typing of cleaned text columns.

A value that cannot take its target type fails the job with an error naming
the column, rather than silently becoming null. Each cast is a ``try_`` form
plus ``raise_error`` in the same expression, so it stays in codegen and the
check fires on exactly the rows that reach it.

For very large loads where one bad value should not stop the run, plans
built inside ``on_bad_value("null")`` give null for such values instead; the
quarantine job then shows which rows the cleaning rules dropped.
"""

from __future__ import annotations

import contextlib
import contextvars
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import dates, text

# What typing expressions built now do with a value that does not fit: "fail" or "null".
_ON_BAD_VALUE = contextvars.ContextVar("on_bad_value", default="fail")
BAD_VALUE_MODES = ("fail", "null")


@contextlib.contextmanager
def on_bad_value(mode: str) -> Iterator[None]:
    """Within the block, typing expressions fail the job on a bad value (``fail``) or give null (``null``)."""
    if mode not in BAD_VALUE_MODES:
        raise ValueError(f"unknown bad-value mode {mode!r}")
    token = _ON_BAD_VALUE.set(mode)
    try:
        yield
    finally:
        _ON_BAD_VALUE.reset(token)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fail_or_null(value: Column, bad: Column, message: str, data_type: str) -> Column:
    """``value``, except where ``bad`` holds: there the job fails with ``message``, or the result is null."""
    if _ON_BAD_VALUE.get() == "null":
        return F.when(~F.coalesce(bad, F.lit(False)), value)
    return F.when(bad, F.raise_error(F.lit(message)).cast(data_type)).otherwise(value)



def bounded_text(value: Column | str, limit: int, name: str) -> Column:
    """Text of at most ``limit`` characters once trailing spaces are cut.

    Extra trailing spaces beyond the limit are dropped; a longer value fails.
    """
    v = _c(value)
    too_long = F.length(F.rtrim(v)) > limit
    fitted = F.when(F.length(v) > limit, F.substring(v, 1, limit)).otherwise(v)
    return fail_or_null(fitted, too_long, f"{name}: text longer than {limit} characters", "string")


def strict_uuid(value: Column | str, name: str) -> Column:
    """Canonical UUID; a non-null value that is not a UUID fails."""
    v = _c(value)
    u = text.canonical_uuid(v)
    return fail_or_null(u, v.isNotNull() & u.isNull(), f"{name}: value is not a UUID", "string")


def with_strict_uuids(df: DataFrame, names: list[str] | tuple[str, ...]) -> DataFrame:
    """``df`` with each named column replaced by its canonical UUID; a non-null non-UUID fails.

    The canonical value is staged as a column of its own first. The optimizer
    does not inline an expensive expression that is used more than once, so
    the value is canonicalised once per row, not once per use in the failure
    test and the output.
    """
    staged = df.withColumns({f"__uuid_{n}": text.canonical_uuid(F.col(n)) for n in names})
    typed = {}
    for n in names:
        v, u = F.col(n), F.col(f"__uuid_{n}")
        typed[n] = fail_or_null(u, v.isNotNull() & u.isNull(), f"{n}: value is not a UUID", "string")
    return staged.withColumns(typed).drop(*[f"__uuid_{n}" for n in names])


def strict_smallint(value: Column | str, name: str) -> Column:
    """16-bit integer; empty text, non-numbers and overflow fail."""
    v = _c(value)
    n = v.try_cast("smallint")
    return fail_or_null(n, v.isNotNull() & n.isNull(), f"{name}: not a 16-bit integer", "smallint")


def strict_double(value: Column | str, name: str) -> Column:
    """Double from plain decimal text (optional sign, digits, one dot); others fail."""
    v = _c(value)
    ok = F.trim(v).rlike(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    d = F.when(ok, F.trim(v)).try_cast("double")
    return fail_or_null(d, v.isNotNull() & d.isNull(), f"{name}: not a number", "double")


def strict_date(value: Column | str, name: str, layouts: tuple[str, ...] = dates.DATE_LAYOUTS) -> Column:
    """Date by the shared layout list (or ``layouts``); null stays null, anything unparseable fails."""
    v = _c(value)
    d = dates.parse_date(v, layouts)
    return fail_or_null(d, v.isNotNull() & d.isNull(), f"{name}: not a date", "date")


def strict_iso_date_text(
    value: Column | str, name: str, guard: Column | None = None, parsed: Column | None = None
) -> Column:
    """``yyyy-MM-dd`` text of a date by the shared layouts.

    Empty text becomes null; other text that no layout parses fails, but only on
    rows where ``guard`` holds (rows an earlier cleaning rule keeps). ``parsed``
    is the value already parsed by ``dates.parse_date``, when the caller has it.
    """
    v = _c(value)
    d = dates.parse_date(v) if parsed is None else parsed
    bad = v.isNotNull() & (v != "") & d.isNull()
    if guard is not None:
        bad = bad & F.coalesce(guard, F.lit(False))
    return fail_or_null(F.date_format(d, "yyyy-MM-dd"), bad, f"{name}: no date layout fits", "string")
