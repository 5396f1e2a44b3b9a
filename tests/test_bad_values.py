"""Values no rule can type fail the job by default, or become null when asked."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll.functions.casts import on_bad_value
from tillroll.plans import conform, load
from tillroll.plans.star import Star
from tillroll.sources.files import read_source

TABLES = ("orders_table", "legacy_users", "card_details", "store_details", "products", "date_times")


@pytest.fixture(scope="module")
def source_with_bad_weight(spark, small_dir, tmp_path_factory):
    """The smallest tables with one product's weight made unreadable (a unit with no number), for this test."""
    folder = str(tmp_path_factory.mktemp("bad-weight"))
    products = read_source(spark, small_dir, "products")
    first = products.agg(F.min("index")).first()[0]
    products.withColumn("weight", F.when(F.col("index") == first, F.lit("kg")).otherwise(F.col("weight"))).write.parquet(
        os.path.join(folder, "products.parquet")
    )
    for name in TABLES:
        if name != "products":
            read_source(spark, small_dir, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder, first


def test_bad_weight_fails_by_default(spark, source_with_bad_weight):
    folder, _ = source_with_bad_weight
    with pytest.raises(Exception, match="unit without a number"):
        Star.from_sources(spark, folder).products.collect()


def test_bad_weight_becomes_null_when_asked(spark, source_with_bad_weight, small_dir):
    folder, bad_index = source_with_bad_weight
    lenient = {r["index"]: r for r in Star.from_sources(spark, folder, bad_values="null").products.collect()}
    strict = {r["index"]: r for r in Star.from_sources(spark, small_dir).products.collect()}
    assert set(lenient) == set(strict)
    assert lenient[bad_index]["weight"] is None and lenient[bad_index]["weight_class"] is None
    assert all(lenient[i] == strict[i] for i in strict if i != bad_index)


def test_mode_applies_to_plans_built_inside_the_block(spark):
    # Made-up store rows: an opening date no layout reads and a staff count with no digits.
    stores = spark.createDataFrame(
        [(1, "x", "1.0", "1.0", "Town", "GB0001-AAA", "", "not a date", "Local", "GB", "Europe")],
        "index bigint, address string, longitude string, latitude string, locality string, store_code string, "
        "staff_numbers string, opening_date string, store_type string, country_code string, continent string",
    )
    with pytest.raises(Exception):
        conform.conform_stores(stores).collect()
    with on_bad_value("null"):
        typed = conform.conform_stores(stores)
    row = typed.collect()[0]
    assert row["staff_numbers"] is None and row["opening_date"] is None and row["store_code"] == "GB0001-AAA"


def test_unknown_mode_is_refused():
    with pytest.raises(ValueError):
        with on_bad_value("skip"):
            pass


def test_cleaning_still_drops_rows_it_cannot_use(spark):
    # Made-up user rows: one with a birth date no layout reads.
    users = spark.createDataFrame(
        [
            (1, "A", "B", "1971-07-23", "Co", "a@b.c", "Street", "Germany", "DE", "030 1234", "2001-02-03", "u1"),
            (2, "C", "D", "gibberish", "Co", "c@d.e", "Road", "Germany", "DE", "030 5678", "2001-02-03", "u2"),
        ],
        "index bigint, first_name string, last_name string, date_of_birth string, company string, email_address string, "
        "address string, country string, country_code string, phone_number string, join_date string, user_uuid string",
    )
    with pytest.raises(Exception, match="no date layout fits"):
        load.clean_users(users).collect()
    with on_bad_value("null"):
        kept = load.clean_users(users)
    assert [r["index"] for r in kept.collect()] == [1]
