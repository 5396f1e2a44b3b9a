"""Date and time parsing for the mixed layouts found in the sources.

A value takes the first layout that parses its whole text. Spark's parser is
case-insensitive for month names and rejects trailing text, so each layout is
a strict whole-value match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts, tried in this order; the first that parses wins.
DATE_LAYOUTS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyy MMMM d",
    "MMMM yyyy d",
    "d MMMM yyyy",
    "MMMM d, yyyy",
    "yyyy MMM d",
    "MMM yyyy d",
    "d MMM yyyy",
    "MMM d, yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "yyyyMMdd",
    "yyyy-M-d H:m:s",
)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str, layouts: tuple[str, ...] = DATE_LAYOUTS) -> Column:
    """Date of the first layout that parses the whole text, else null."""
    t = _c(text)
    return F.coalesce(*[F.try_to_date(t, fmt) for fmt in layouts])


def iso_date_text(text: Column | str, layouts: tuple[str, ...] = DATE_LAYOUTS) -> Column:
    """The parsed date written as ``yyyy-MM-dd`` text, or null."""
    return F.date_format(parse_date(text, layouts), "yyyy-MM-dd")


def sale_instant(year: Column | str, month: Column | str, day: Column | str, time: Column | str) -> Column:
    """Zone-free timestamp of unpadded year, month and day texts plus ``H:m:s``.

    Built from its parts, so no session time zone or daylight-saving gap can
    shift it. A combination that is not a real instant (month 13, 25:00:00)
    gives null.
    """
    t = _c(time)
    parts = F.split(t, ":")
    ymd = [_c(x) for x in (year, month, day)]
    ok = t.rlike(r"\A[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z")
    for x in ymd:
        ok = ok & x.rlike(r"\A[0-9]{1,9}\z")
    y, m, d = (x.try_cast("int") for x in ymd)
    h, mi = (F.get(parts, i).try_cast("int") for i in (0, 1))
    sec = F.get(parts, 2).try_cast("decimal(10,6)")
    return F.when(ok, F.try_make_timestamp_ntz(y, m, d, h, mi, sec))


def sale_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Calendar date from year, month and day texts read as numbers; null if impossible."""
    y, m, d = (_c(x).try_cast("int") for x in (year, month, day))
    text = F.concat_ws("-", y.cast("string"), m.cast("string"), d.cast("string"))
    return F.when(y.isNotNull() & m.isNotNull() & d.isNotNull(), F.try_to_date(text, "yyyy-M-d"))


def format_duration(seconds: Column | str) -> Column:
    """Renders a mean number of seconds as hours, minutes, seconds and milliseconds.

    Hours do not wrap at 24; the first three parts are floored and milliseconds
    rounded half up, so they can reach 1000. ``%`` keeps the dividend's sign.
    A null input prints the labels with no numbers, as SQL ``CONCAT`` skips nulls.
    """
    m = _c(seconds)
    # In whole microseconds, as dividing a decimal rounds its quotient up to the next hour at times.
    micros = F.round(m * 1_000_000).cast("long")
    hours = F.floor(micros / 3_600_000_000)
    minutes = F.floor((micros % 3_600_000_000) / 60_000_000)
    secs = F.floor((micros % 60_000_000) / 1_000_000)
    millis = F.round((m - F.floor(m)) * 1000).cast("long")
    return F.concat_ws(
        "",
        F.lit('"hours": '),
        hours.cast("string"),
        F.lit(', "minutes": '),
        minutes.cast("string"),
        F.lit(', "seconds": '),
        secs.cast("string"),
        F.lit(', "milliseconds": '),
        millis.cast("string"),
    )
