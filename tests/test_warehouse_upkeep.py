"""Published tables that are corrected, refreshed, cleaned up and merged, on small tables made up for the tests."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import checks, warehouse
from tillroll.plans.analytics import products_bought_together, same_person_groups
from tillroll.plans.star import Star
from tillroll.plans.warehouse import Correction
from tillroll.session import checkpoint_root, delete_written, stored
from tillroll.sources import tables
from tillroll.sources.files import read_object_folder


@pytest.fixture()
def root(spark, tmp_path):
    """A warehouse with one published table."""
    folder = str(tmp_path / "warehouse")
    tables.replace_table(spark, spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, kind string"), folder, "things")
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _things(spark, root):
    return _rows(tables.read_current(spark, root, "things"))


def test_corrections_build_on_each_other_and_last(spark, root):
    kind = F.col("kind")
    warehouse.apply_corrections(spark, root, "things", [Correction(kind == "a"), Correction(kind == "b", "kind", F.lit("a"))])
    assert _things(spark, root) == [(2, "a"), (3, None)]
    warehouse.apply_corrections(spark, root, "things", [Correction(F.col("id") == 3, "kind", F.lit("c"))])
    assert _things(spark, root) == [(2, "a"), (3, "c")]


def test_a_correction_fails_if_another_job_published_meanwhile(spark, root):
    def edit(df):
        tables.replace_table(spark, spark.createDataFrame([(9, "z")], df.schema), root, "things")
        return df.where("id = 1")

    with pytest.raises(tables.PublishedMeanwhile, match="things"):
        warehouse.edit_table(spark, root, "things", edit)
    assert _things(spark, root) == [(9, "z")]
    assert len([f for f in os.listdir(os.path.join(root, "things")) if f.startswith("version=")]) == 2


def test_a_failing_correction_leaves_the_table(spark, root):
    bad = Correction(F.lit(True), "kind", F.raise_error(F.lit("bad value")))
    with pytest.raises(Exception, match="bad value"):
        warehouse.apply_corrections(spark, root, "things", [bad])
    assert _things(spark, root) == [(1, "a"), (2, "b"), (3, None)]


def test_a_missing_table_and_a_busy_warehouse_are_reported(spark, root, monkeypatch):
    with pytest.raises(ValueError, match="not been published"):
        warehouse.apply_corrections(spark, root, "other", [Correction(F.lit(True))])
    monkeypatch.setattr(tables, "PATIENCE", 0)
    open(os.path.join(root, "_publishing"), "w").close()
    with pytest.raises(TimeoutError, match="_publishing"):
        tables.publish(spark, root, {})


def test_purge_deletes_replaced_versions_only(spark, root):
    warehouse.apply_corrections(spark, root, "things", [Correction(F.col("kind") == "a")])
    assert not any(r["removed"] for r in tables.purge_replaced(spark, root, keep_seconds=3600).collect())
    assert _rows(tables.purge_replaced(spark, root)) == [("things", 1, 3, True), ("things", 2, 2, False)]
    assert _rows(tables.purge_replaced(spark, root)) == [("things", 2, 2, False)]
    assert _things(spark, root) == [(2, "b"), (3, None)]


def test_only_folders_of_this_process_are_deleted(spark, root, tmp_path, monkeypatch):
    with pytest.raises(ValueError, match="not written by this process"):
        delete_written(spark, str(tmp_path))
    warehouse.apply_corrections(spark, root, "things", [Correction(F.col("kind") == "a")])
    monkeypatch.setattr(tables, "written_here", lambda path: False)
    assert _rows(tables.purge_replaced(spark, root)) == [("things", 1, 3, False), ("things", 2, 2, False)]


def _texts_below(folder):
    for path, _, files in os.walk(folder):
        for name in files:
            if name.endswith(".parquet"):
                yield str(pq.read_table(os.path.join(path, name), partitioning=None).to_pydict())


def test_nothing_of_an_erased_buyer_stays(spark, small_dir, tmp_path):
    root, star = str(tmp_path / "warehouse"), Star.from_sources(spark, small_dir)
    first = {"orders_table": star.orders, "dim_users": star.users, "dim_card_details": star.cards}
    tables.publish(spark, root, {name: tables.write_version(df, root, name) for name, df in first.items()})
    buyer = star.orders.where("user_uuid is not null").first()["user_uuid"]
    holders = lambda: sum(buyer in text for text in _texts_below(root))
    copies = lambda: sorted(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    before = copies()
    assert holders()
    warehouse.erase_buyers(spark, Star.from_warehouse(spark, root), spark.createDataFrame([(buyer,)], "user_uuid string"), root)
    tables.purge_replaced(spark, root)
    assert not holders() and copies() == before


def test_an_upsert_takes_new_columns(spark, root):
    incoming = spark.createDataFrame([(7, "k", "new")], "index long, code string, added string")
    tables.replace_table(spark, spark.createDataFrame([(5, "j")], "index long, code string"), root, "dim")
    warehouse.upsert_dimension(spark, incoming, "code", root, "dim")
    assert _rows(tables.read_current(spark, root, "dim").select("index", "code", "added")) == [(5, "j", None), (7, "k", "new")]


def test_reports_leave_one_set_of_rows(spark, small_dir, tmp_path):
    for _ in range(2):
        jobs.run_all_reports(spark, small_dir, str(tmp_path))
    assert len([f for f in os.listdir(tmp_path / "sales_by_month") if f.startswith("version=")]) == 1


def _delivery(spark, lines, users=(), others=()):
    table = lambda rows, key: lambda: spark.createDataFrame(list(rows), f"index long, {key} string, name string")
    others = {key: table(others, key) for key in ("card_number", "store_code", "product_code", "date_uuid")}
    orders = "index long, date_uuid string, user_uuid string, card_number string, store_code string, product_code string, product_quantity int"
    return Star(
        orders=lambda: spark.createDataFrame([(i, "k", user, "k", "k", "k", 1) for i, user in lines], orders),
        users=table(users, "user_uuid"),
        cards=others["card_number"],
        stores=others["store_code"],
        products=others["product_code"],
        date_times=others["date_uuid"],
    )


def test_waiting_lines_are_published_once_their_rows_arrive(spark, tmp_path):
    root = str(tmp_path)
    counts = lambda df: {r["table_name"]: (r["published_rows"], r["set_aside_rows"]) for r in df.collect()}
    first = _delivery(spark, [(1, "u1"), (1, "u1"), (2, "u2"), (3, None)], [(1, "u1", "old"), (1, None, "?")], [(1, "k", "x")])
    got = counts(warehouse.refresh_warehouse(spark, first, root, "monday"))
    assert got["orders_table"] == (3, 1) and got["dim_users"] == (1, 1)

    second = _delivery(spark, [(4, "u3")], [(9, "u2", "new"), (8, "u1", "newer")])
    got = counts(warehouse.refresh_warehouse(spark, second, root, "tuesday"))
    assert got["orders_table"] == (4, 1) and got["dim_users"] == (2, 2) and got["dim_products"] == (1, 0)
    assert _rows(tables.read_current(spark, root, "dim_users")) == [(8, "u1", "newer"), (9, "u2", "new")]

    before = tables.current_versions(spark, root)
    assert counts(warehouse.refresh_warehouse(spark, second, root, "tuesday")) == got
    assert tables.current_versions(spark, root) == before


def test_a_dimension_without_new_rows_keeps_its_version(spark, tmp_path):
    root = str(tmp_path)
    warehouse.refresh_warehouse(spark, _delivery(spark, [(1, "u1")], [(1, "u1", "old")], [(1, "k", "x")]), root, "monday")
    before = tables.current_versions(spark, root)
    warehouse.refresh_warehouse(spark, _delivery(spark, [(2, "u2")], [(2, "u2", "new")]), root, "tuesday")
    after = tables.current_versions(spark, root)
    assert {name for name in after if name.startswith("dim_") and after[name] != before[name]} == {"dim_users"}
    warehouse.refresh_warehouse(spark, _delivery(spark, [(3, "u1")]), root, "wednesday")
    assert tables.read_current(spark, root, "orders_table").count() == 3


@pytest.mark.parametrize("publish", [lambda *a: warehouse.refresh_warehouse(*a, "monday"), warehouse.publish_repaired])
def test_order_lines_are_read_once(spark, tmp_path, publish):
    read = spark.sparkContext.accumulator(0)
    delivery = _delivery(spark, [(1, "u1"), (2, "u2"), (3, None)], [(1, "u1", "x")], [(1, "k", "y")])
    lines = delivery.orders

    def noted(row):
        read.add(1)
        return row

    orders = lambda: spark.createDataFrame(lines.rdd.map(noted), lines.schema)
    others = {name: (lambda name=name: getattr(delivery, name)) for name in ("users", "cards", "stores", "products", "date_times")}
    counts = {r["table_name"]: (r["published_rows"], r["set_aside_rows"]) for r in publish(spark, Star(orders=orders, **others), str(tmp_path)).collect()}
    assert read.value == 3 and counts["orders_table"] == (2, 1) and counts["dim_users"] == (1, 0)


def test_only_rows_of_broken_keys_are_copied_and_compared(spark, tmp_path, monkeypatch):
    root, copied = str(tmp_path), []
    monkeypatch.setattr(warehouse, "stored", lambda df, purpose: copied.append(df.count()) or stored(df, purpose))
    write = lambda rows, counts: warehouse._write_dimension(spark, spark.createDataFrame(rows, "index long, code string"), root, "dim", "code", counts)
    sound = [(1, "a"), (None, "b"), (3, "")]
    version, removed = write(sound, counts := {})
    assert counts == {version: 3} and not any(copied) and removed.isEmpty()
    assert _rows(tables.read_version(spark, root, "dim", version)) == sorted(sound, key=str)

    version, removed = write([*sound, (2, "a"), (2, "a"), (None, "a"), (7, None), (7, None), (None, "c"), (None, "c")], counts)
    assert counts[version] == 4 and max(copied) == 8
    assert _rows(tables.read_version(spark, root, "dim", version)) == sorted([(2, "a"), (None, "b"), (3, ""), (None, "c")], key=str)
    assert _rows(removed) == sorted([(1, "a"), (2, "a"), (None, "a"), (7, None), (7, None), (None, "c")], key=str)
    assert len([f for f in os.listdir(tmp_path / "dim") if f.startswith("version=")]) == 2


def test_an_empty_first_delivery_counts_nothing(spark, tmp_path):
    counts = warehouse.refresh_warehouse(spark, _delivery(spark, []), str(tmp_path), "monday").collect()
    assert len(counts) == 6 and {(r["published_rows"], r["set_aside_rows"]) for r in counts} == {(0, 0)}


def test_lines_are_marked_where_they_are_read(spark):
    """Even if Spark takes the values without a parent for many, the fact isn't shuffled for a few."""
    star = _delivery(spark, [(1, "u1"), (2, "u2"), (3, None)], [(1, "u1", "x")], [(1, "k", "y")])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = checks.with_dangling_key(star)
        assert "SortMergeJoin" not in marked._jdf.queryExecution().toString()
        assert _rows(marked.select("index", "dangling")) == [(1, None), (2, "user_uuid"), (3, None)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_shuffled_marks_are_stored_if_read_again(spark, monkeypatch):
    monkeypatch.setattr(checks, "SENT_VALUES", 0)
    star = _delivery(spark, [(1, "u1"), (2, "u2"), (3, None)], [(1, "u1", "x")], [(1, "k", "y")])
    marked = {again: checks.with_dangling_key(star, again) for again in (False, True)}
    assert ["Join" in df._jdf.queryExecution().optimizedPlan().toString() for df in marked.values()] == [True, False]
    assert _rows(marked[True].select("index", "dangling")) == _rows(marked[False].select("index", "dangling")) == [(1, None), (2, "user_uuid"), (3, None)]


def test_broken_keys_are_counted_for_each_table(spark):
    uuid = "0a1b2c3d-0000-4000-8000-00000000000f"
    lines = [(1, uuid), (2, uuid.replace("-", "")), (3, uuid.upper()), (4, None), (5, "")]
    star = _delivery(spark, lines, [(1, uuid, "x"), (2, None, "x")], [(1, "k", "y"), (2, "k", "z")])
    broken = dict(_rows(checks.broken_keys(star)))
    assert broken == {"orders_table": 3, "dim_users": 1, "dim_card_details": 1, "dim_store_details": 1, "dim_products": 1, "dim_date_times": 1}
    assert {r["key_value"] for r in checks.check_foreign_keys(star).collect()} == {uuid.replace("-", ""), uuid.upper(), ""}


def test_products_bought_together_counts_numbers(spark):
    """Pairs are counted by the numbers of their products, which keep the order of the codes."""
    bought = {"u1": "aZé", "u2": "aZé", "u3": "ab", "u4": "Zb", "u5": "a"}
    lines = [(user, code) for user, codes in bought.items() for code in codes * 2] + [(None, "a"), ("u1", None)]
    got = products_bought_together(Star(orders=lambda: spark.createDataFrame(lines, "user_uuid string, product_code string")), k=2)
    assert re.search(r"keys=\[product#\d+L, companion#\d+L\]", got._jdf.queryExecution().toString())
    want = [("Z", "a", 2, 1), ("Z", "é", 2, 2), ("a", "Z", 2, 1), ("a", "é", 2, 2), ("b", "Z", 1, 1), ("b", "a", 1, 2), ("é", "Z", 2, 1), ("é", "a", 2, 2)]
    assert sorted(map(tuple, got.collect())) == want


def test_pairs_of_products_are_counted_in_slices(spark):
    """No task holds the pairs of all products; one buyer of everything and repeated lines change nothing."""
    codes = [f"p{i:02d}" for i in range(20)]
    bought = {"u0": set(codes), "u1": set(codes[::2]), "u2": set(codes[::3]), "u3": {"p05"}, "": {"p01", ""}}
    lines = [(user, code) for user, theirs in bought.items() for code in theirs for _ in range(2)] + [(None, "p00"), ("u3", None)]
    got = products_bought_together(Star(orders=lambda: spark.createDataFrame(lines, "user_uuid string, product_code string")), k=4)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("% 8) = ") == 8
    want = []
    for code in [*codes, ""]:
        shared = {c: sum({code, c} <= theirs for theirs in bought.values()) for c in [*codes, ""] if c != code}
        best = sorted((-n, c) for c, n in shared.items() if n)[:4]
        want += [(code, c, -n, rank) for rank, (n, c) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_people_are_linked_by_email_or_phone(spark):
    users = [(1, "A@x.org ", "1"), (2, "a@X.ORG", "2"), (3, None, "2"), (4, "é@x.org", " "), (5, "e@x.org", " "), (6, "", None), (7, "", None)]
    users = spark.createDataFrame([(i, f"u{i}", e, p) for i, e, p in users], "index long, user_uuid string, email_address string, phone_number string")
    assert _rows(same_person_groups(Star(users=lambda: users))) == [(i, f"u{i}", 1, 3) for i in (1, 2, 3)]


def test_object_folder_reads_both_formats_and_refuses_others(spark, tmp_path):
    schema = "a string, b int, c string"
    (tmp_path / "1.csv").write_text('b,"a ""x""",a\n2,more,"one, ""two""\nthree"\n')
    (tmp_path / "2.csv").write_text("a\n007\nNA\n")
    (tmp_path / "3.json").write_text('[{"a": " x ", "b": 3}, {"c": "é"}]')
    (tmp_path / "4.json").write_text('{"c": {"0": "p", "1": null}, "b": {"1": 5}}')
    schema = spark.createDataFrame([], schema).schema
    got = read_object_folder(spark, str(tmp_path), schema)
    assert got.columns == ["a", "b", "c", 'a "x"']
    want = [('one, "two"\nthree', 2, None, "more"), ("007", None, None, None), (None, None, None, None), (" x ", 3, None, None)]
    want += [(None, None, "é", None), (None, None, "p", None), (None, 5, None, None)]
    assert _rows(got) == sorted(want, key=str)
    (tmp_path / "5.CSV").write_text("a\n1\n")
    with pytest.raises(ValueError, match="5.CSV"):
        read_object_folder(spark, str(tmp_path), schema)
