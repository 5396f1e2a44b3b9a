"""File readers, object-store paths, keyed fetches and document extraction, on small made-up inputs."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.sources import documents, files, rest
from tillroll.sources.schemas import CARDS, STORES

SCHEMA = StructType([StructField("a", StringType()), StructField("b", StringType())])


def test_json_column_layout_round_trip(spark, tmp_path):
    path = tmp_path / "cols.json"
    path.write_text(json.dumps({"a": {"0": "x", "1": "y", "2": None}, "b": {"0": "1", "1": "N/A", "2": "z"}}))
    got = sorted((tuple(r) for r in files.read_json(spark, str(path), SCHEMA, layout="columns").collect()), key=str)
    assert got == sorted([("x", "1"), ("y", "N/A"), (None, "z")], key=str)


def test_json_records(spark, tmp_path):
    path = tmp_path / "rows.json"
    path.write_text(json.dumps([{"a": "x", "b": "1"}, {"a": "y"}]))
    got = sorted((tuple(r) for r in files.read_json(spark, str(path), SCHEMA).collect()), key=str)
    assert got == [("x", "1"), ("y", None)]


def test_csv_missing_tokens_become_null(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('a,b\nx,NA\n"q, with comma",N/A\nNULL,ok\n,#N/A\n')
    got = sorted((tuple(r) for r in files.read_csv(spark, str(path), SCHEMA).collect()), key=str)
    assert got == sorted([("x", None), ("q, with comma", None), (None, "ok"), (None, None)], key=str)


@pytest.mark.parametrize(
    "address, path",
    [
        ("s3://my.bucket/data/products.csv", "s3a://my.bucket/data/products.csv"),
        ("https://my-bucket.s3.eu-west-1.amazonaws.com/date_details.json", "s3a://my-bucket/date_details.json"),
        ("/local/file.csv", "/local/file.csv"),
    ],
)
def test_object_store_paths(address, path):
    assert files.object_store_path(address) == path


def test_object_reader_refuses_unknown_types(spark):
    with pytest.raises(ValueError, match="unsupported"):
        files.read_object(spark, "s3://bucket/file.xlsx", SCHEMA)


class BusyService:
    """Made up for the test: notes each call; id 1 answers the third time, id 2 never, and id 3 doesn't exist."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, record_id: int) -> tuple[int, str | None]:
        calls = sum(name.startswith(f"{record_id}-") for name in os.listdir(self.folder))
        open(os.path.join(self.folder, f"{record_id}-{calls}"), "w").close()
        if record_id == 3:
            return 404, None
        if record_id == 2 or (record_id == 1 and calls < 2):
            return 503, None
        return 200, str(record_id)


def test_only_failed_ids_are_fetched_again(spark, tmp_path):
    answers = rest.fetch_in_rounds(spark.range(5), BusyService(str(tmp_path)), partitions=2, rounds=3, wait=0.01)
    for _ in range(2):  # reading twice fetches nothing anew
        got = {r["id"]: (r["status"], r["body"]) for r in answers.collect()}
        assert got == {0: (200, "0"), 1: (200, "1"), 2: (503, None), 3: (404, None), 4: (200, "4")}
    calls = [int(name.split("-")[0]) for name in os.listdir(tmp_path)]
    assert {i: calls.count(i) for i in range(5)} == {0: 1, 1: 3, 2: 3, 3: 1, 4: 1}


def test_fetch_keeps_failed_ids(spark, tmp_path):
    # Made-up store records served from files.
    for i in (0, 1, 3):
        (tmp_path / f"{i}.json").write_text(json.dumps({"index": i, "store_code": f"GB{i:04d}-ABC", "longitude": 1.5, "lat": None}))
    fetcher = rest.HttpFetcher("file://" + str(tmp_path) + "/{id}.json")
    got = {r["id"]: r for r in rest.fetch_records(spark, fetcher, 5, STORES, partitions=2).collect()}
    assert set(got) == set(range(5))
    assert {i for i, r in got.items() if r["status"] == 200} == {0, 1, 3}
    assert all(got[i]["status"] != 200 and got[i]["store_code"] is None for i in (2, 4))
    assert got[3]["store_code"] == "GB0003-ABC" and got[3]["longitude"] == "1.5" and got[3]["index"] == 3


def test_paged_csv_extractor():
    # A made-up two-page document: quoted commas, a null token and a blank page.
    doc = (
        "card_number,expiry_date,card_provider,date_payment_confirmed\n"
        '4111,01/26,"Visa, short",2019-01-02\n'
        "\\N,12/30,Amex,\\N\n"
        "\f\f"
        "card_number,expiry_date,card_provider,date_payment_confirmed\n"
        "5500,02/27,Mastercard,2020 July 3\n"
    ).encode()
    rows = list(documents.paged_csv_tables(doc))
    assert rows == [
        (1, {"card_number": "4111", "expiry_date": "01/26", "card_provider": "Visa, short", "date_payment_confirmed": "2019-01-02"}),
        (1, {"card_number": None, "expiry_date": "12/30", "card_provider": "Amex", "date_payment_confirmed": None}),
        (3, {"card_number": "5500", "expiry_date": "02/27", "card_provider": "Mastercard", "date_payment_confirmed": "2020 July 3"}),
    ]


def test_extract_tables_shifts_pages_by_first_page(spark, tmp_path):
    folder = tmp_path / "docs" / "first_page=11"
    folder.mkdir(parents=True)
    (folder / "doc.txt").write_text("card_number,expiry_date,card_provider,date_payment_confirmed\n1,01/26,Visa,2019-01-02\f"
                                    "card_number,expiry_date,card_provider,date_payment_confirmed\n2,01/27,JCB,2019-01-03\n")
    got = sorted(tuple(r) for r in documents.extract_tables(documents.read_documents(spark, str(tmp_path / "docs")), CARDS).collect())
    assert got == [("1", "01/26", "Visa", "2019-01-02", 11), ("2", "01/27", "JCB", "2019-01-03", 12)]


def test_table_path_and_exact_glob():
    from tillroll.streaming.sources import exact_glob

    assert files.table_path("/d", "orders_table") == os.path.join("/d", "orders_table.parquet")
    assert exact_glob("/d/orders_table.parquet") == "/d/[o]rders_table.parquet"
