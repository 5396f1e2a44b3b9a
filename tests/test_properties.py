"""Properties of the spelling rules, over generated values."""

from __future__ import annotations

import datetime as dt
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions import dates, text

SPELLINGS = [
    lambda u: u,
    lambda u: u.upper(),
    lambda u: u.replace("-", ""),
    lambda u: "{" + u + "}",
    lambda u: "urn:uuid:" + u,
    lambda u: "{" + u.upper().replace("-", "") + "}",
]

# Each layout and how Python writes a date in it.
LAYOUTS = [
    ("yyyy-M-d", lambda d: f"{d.year}-{d.month}-{d.day}"),
    ("yyyy/M/d", lambda d: f"{d.year}/{d.month:02d}/{d.day:02d}"),
    ("yyyy MMMM d", lambda d: f"{d.year} {d.strftime('%B')} {d.day}"),
    ("MMMM yyyy d", lambda d: f"{d.strftime('%B')} {d.year} {d.day:02d}"),
    ("d MMMM yyyy", lambda d: f"{d.day} {d.strftime('%B')} {d.year}"),
    ("MMMM d, yyyy", lambda d: f"{d.strftime('%B')} {d.day}, {d.year}"),
    ("MMM d, yyyy", lambda d: f"{d.strftime('%b')} {d.day}, {d.year}"),
    ("yyyyMMdd", lambda d: d.strftime("%Y%m%d")),
    ("yyyy-M-d H:m:s", lambda d: f"{d.year}-{d.month}-{d.day} 10:11:12"),
]

FAST = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


@FAST
@given(st.lists(st.uuids(), min_size=1, max_size=40))
def test_every_spelling_of_a_uuid_canonicalises_alike(spark, ids):
    rows = [(str(u), spell(str(u))) for u in ids for spell in SPELLINGS]
    df = spark.createDataFrame(rows, "u string, spelt string")
    got = df.select("u", text.canonical_uuid("spelt").alias("c"), text.canonical_uuid(text.canonical_uuid("spelt")).alias("cc")).collect()
    assert all(r["c"] == r["u"] and r["cc"] == r["u"] for r in got)


@FAST
@given(st.lists(st.text(alphabet="0123456789abcdefxyz-{}", max_size=40), min_size=1, max_size=40))
def test_canonical_uuid_is_null_or_a_uuid(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", text.canonical_uuid("v").alias("c")).collect():
        if r["c"] is not None:
            assert str(uuid.UUID(r["c"])) == r["c"]


@FAST
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2099, 12, 31)), min_size=1, max_size=30))
def test_dates_written_in_any_layout_parse_back(spark, days):
    rows = [(d, write(d)) for d in days for _, write in LAYOUTS]
    df = spark.createDataFrame(rows, "d date, text string")
    got = df.select("d", dates.parse_date(F.col("text")).alias("p")).collect()
    # Day-first and month-first slash layouts are ambiguous, so only unambiguous layouts are written.
    assert all(r["p"] == r["d"] for r in got)
