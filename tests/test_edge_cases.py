"""Edge cases of the cleaning rules, key checks and readers, on small made-up rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tillroll.plans import checks, load
from tillroll.sources import files, rest
from tillroll.sources.schemas import PRODUCTS, STORES, USERS


def _products(spark, rows):
    # Made-up product rows: (index, weight, removed); other columns filled with plausible text.
    full = [
        (i, f"Item {i}", "£9.99", w, "toys", "1234567890123", "2001-02-03", "0f8fad5b-d9cb-469f-a165-70867728950e", r, f"AB{i:05d}-1")
        for i, w, r in rows
    ]
    return spark.createDataFrame(full, PRODUCTS)


@pytest.mark.parametrize("weight", ["kg", "1.5g ."])
def test_weight_unit_without_a_number_fails(spark, weight):
    with pytest.raises(Exception, match="unit without a number"):
        load.clean_products(_products(spark, [(1, weight, "Removed")])).collect()


def test_padded_status_dropped_and_unknown_unit_kept(spark):
    df = _products(spark, [(1, "1.6kg", " Removed"), (2, "400ml", "Still_avaliable"), (3, "2 KG", "Still_available")])
    got = {r["index"]: r["weight"] for r in load.clean_products(df).collect()}
    assert got == {2: None}


def test_weights_written_as_kilograms(spark):
    df = _products(spark, [(1, "1.6kg", "Removed"), (2, "2 KG", "Removed"), (3, "590g", "Removed"), (4, "77g .", "Removed")])
    got = {r["index"]: r["weight"] for r in load.clean_products(df).collect()}
    assert got == {1: "1.6 kg", 2: "2.0 kg", 3: "0.59 kg", 4: "0.077 kg"}


def test_row_failing_country_is_dropped_without_parsing_its_dates(spark):
    # Made-up user rows: an unknown country with an unparseable date, and one good row.
    users = spark.createDataFrame(
        [
            (1, "A", "B", "not a date", "Co", "a@b.c", "x", "France", "FR", "01 23", "also bad", "u1"),
            (2, "C", "D", "1980-01-02", "Co", "c@d.e", "y", "Germany", "DEU", "030 1", "2001/2/3", "u2"),
        ],
        USERS,
    )
    got = load.clean_users(users).collect()
    assert [(r["index"], r["country_code"], r["date_of_birth"], r["join_date"]) for r in got] == [(2, "DE", "1980-01-02", "2001-02-03")]


def test_primary_key_reports_repeats_and_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    got = sorted((r["key_value"] or "", r["occurrences"]) for r in checks.primary_key_violations("t", df, "k").collect())
    assert got == [("", 2), ("a", 2)]


def test_foreign_key_reports_only_unmatched_non_null_values(spark):
    child = spark.createDataFrame([("a",), ("z",), ("z",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    got = [(r["key_value"], r["fact_rows"]) for r in checks.foreign_key_violations(child, "k", parent, "k").collect()]
    assert got == [("z", 2)]


def test_column_layout_json_with_a_number(spark, tmp_path):
    path = tmp_path / "dates.json"
    path.write_text(json.dumps({"m": {"0": "9", "1": "2"}, "y": {"0": 2012}}))
    schema = "m string, y string"
    got = sorted((tuple(r) for r in files.read_json(spark, str(path), spark.createDataFrame([], schema).schema, "columns").collect()), key=str)
    assert got == sorted([("9", "2012"), ("2", None)], key=str)


class Answers:
    """A made-up service: id 1 answers 500, the others a record."""

    def __call__(self, record_id: int):
        if record_id == 1:
            return 500, None
        return 200, json.dumps({"index": record_id, "store_code": f"GB{record_id:04d}-AAA"})


def test_fetch_keeps_the_failed_id_with_its_status(spark):
    got = {r["id"]: (r["status"], r["store_code"]) for r in rest.fetch_records(spark, Answers(), 3, STORES).collect()}
    assert got == {0: (200, "GB0000-AAA"), 1: (500, None), 2: (200, "GB0002-AAA")}


def test_delete_and_update_leave_rows_whose_test_is_null(spark):
    from tillroll.plans.warehouse import delete_where, update_where

    df = spark.createDataFrame([(1, None), (2, 5)], "id int, q int")
    assert sorted(r["id"] for r in delete_where(df, F.col("q") > 1).collect()) == [1]
    updated = {r["id"]: r["q"] for r in update_where(df, "q", F.lit(0), F.col("q") > 1).collect()}
    assert updated == {1: None, 2: 0}
