"""Warehouse builds, resumption, report publication, row edits and merges."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import checks, reports, warehouse
from tillroll.plans.star import Cleaned, Raw, Star
from tillroll.sources import tables
from tillroll.sources.files import read_source

SOURCES = ("orders_table", "legacy_users", "card_details", "store_details", "products", "date_times")


@pytest.fixture(scope="module")
def clean_source(spark, small_dir, tmp_path_factory):
    """The smallest tables with every fact row whose keys dangle removed, so all checks pass."""
    folder = str(tmp_path_factory.mktemp("clean-source"))
    star = Star.from_sources(spark, small_dir)
    dangling = checks.fact_rows_with_dangling_keys(star).select("index").distinct()
    orders = read_source(spark, small_dir, "orders_table").join(dangling, "index", "left_anti")
    orders.write.parquet(os.path.join(folder, "orders_table.parquet"))
    for name in SOURCES[1:]:
        read_source(spark, small_dir, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_build_publishes_clean_star(spark, clean_source, tmp_path):
    root = str(tmp_path / "wh")
    out = {r["table_name"]: r for r in warehouse.build_warehouse(spark, clean_source, root).collect()}
    assert set(out) == {"orders_table", "dim_users", "dim_card_details", "dim_store_details", "dim_products", "dim_date_times"}
    assert all(r["published"] for r in out.values())
    assert all(r["key_violations"] == 0 for r in out.values())
    raw = Raw.read(spark, clean_source)
    assert out["orders_table"]["raw_rows"] == raw.orders.count() == out["orders_table"]["loaded_rows"]
    assert out["dim_users"]["loaded_rows"] == Cleaned.of(raw).users.count()
    published = tables.read_current(spark, root, "dim_store_details")
    assert _rows(published) == _rows(Star.from_sources(spark, clean_source).stores)


def test_reports_over_the_published_star_match_the_sources(spark, clean_source, tmp_path):
    root = str(tmp_path / "wh")
    warehouse.build_warehouse(spark, clean_source, root).collect()
    warehouse.build_warehouse(spark, clean_source, root).collect()
    published = Star.from_warehouse(spark, root)
    from_sources = Star.from_sources(spark, clean_source)
    assert published.orders.count() == from_sources.orders.count()
    for fn in reports.REPORTS.values():
        assert [tuple(r) for r in fn(published).collect()] == [tuple(r) for r in fn(from_sources).collect()]


def test_run_all_reports_over_the_published_star(spark, clean_source, tmp_path):
    root = str(tmp_path / "wh")
    warehouse.build_warehouse(spark, clean_source, root).collect()
    from_warehouse = {r["report_name"]: r["rows"] for r in jobs.run_all_reports(spark, clean_source, str(tmp_path / "r1"), root).collect()}
    from_sources = {r["report_name"]: r["rows"] for r in jobs.run_all_reports(spark, clean_source, str(tmp_path / "r2")).collect()}
    assert from_warehouse == from_sources


def test_unpublished_warehouse_is_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="not been published"):
        Star.from_warehouse(spark, str(tmp_path / "empty")).orders


def test_failed_checks_leave_published_star_alone(spark, clean_source, small_dir, tmp_path):
    root = str(tmp_path / "wh")
    warehouse.build_warehouse(spark, clean_source, root)
    before = tables.current_versions(spark, root)
    out = warehouse.build_warehouse(spark, small_dir, root).collect()
    assert not any(r["published"] for r in out)
    by_name = {r["table_name"]: r["key_violations"] for r in out}
    assert by_name["orders_table"] == checks.fact_rows_with_dangling_keys(Star.from_sources(spark, small_dir)).count() > 0
    assert tables.current_versions(spark, root) == before


def test_missing_target_is_created(spark, clean_source, tmp_path):
    root = str(tmp_path / "does" / "not" / "exist")
    assert tables.current_versions(spark, root) == {}
    warehouse.build_warehouse(spark, clean_source, root).collect()
    assert len(tables.current_versions(spark, root)) == 6


class Stop(Exception):
    pass


def test_resume_after_stop_equals_uninterrupted_build(spark, clean_source, tmp_path):
    root = str(tmp_path / "wh")
    seen = []

    def stop_after_two(name):
        seen.append(name)
        if len(seen) == 2:
            raise Stop()

    with pytest.raises(Stop):
        warehouse.build_warehouse(spark, clean_source, root, after_table=stop_after_two, parallel_tables=1)
    assert tables.current_versions(spark, root) == {}
    run_id = warehouse.run_id_for(Raw.read(spark, clean_source))
    finished = tables.finished_tables(spark, root, run_id)
    assert set(seen) <= set(finished) and len(finished) < 6

    resumed = _rows(warehouse.resume_warehouse_load(spark, clean_source, root))
    fresh = _rows(warehouse.build_warehouse(spark, clean_source, str(tmp_path / "fresh")))
    assert resumed == fresh
    current = tables.current_versions(spark, root)
    for name, (version, _, _) in finished.items():
        assert current[name] == version
    typed = Star.from_sources(spark, clean_source)
    assert _rows(tables.read_current(spark, root, "orders_table")) == _rows(typed.orders)


def test_stop_during_parallel_writes_loses_nothing(spark, clean_source, tmp_path):
    root = str(tmp_path / "wh")

    def stop_at_first(name):
        raise Stop()

    with pytest.raises(Stop):
        warehouse.build_warehouse(spark, clean_source, root, after_table=stop_at_first, parallel_tables=3)
    run_id = warehouse.run_id_for(Raw.read(spark, clean_source))
    finished = tables.finished_tables(spark, root, run_id)
    assert 1 <= len(finished) < 6
    resumed = _rows(warehouse.resume_warehouse_load(spark, clean_source, root))
    assert resumed == _rows(warehouse.build_warehouse(spark, clean_source, str(tmp_path / "fresh")))
    current = tables.current_versions(spark, root)
    assert all(current[name] == version for name, (version, _, _) in finished.items())


def test_run_all_reports_writes_each_report_in_order(spark, small_dir, tmp_path):
    root = str(tmp_path / "reports")
    counts = {r["report_name"]: r["rows"] for r in jobs.run_all_reports(spark, small_dir, root).collect()}
    assert set(counts) == set(reports.REPORTS)
    star = Star.from_sources(spark, small_dir)
    for name, fn in reports.REPORTS.items():
        written = [tuple(r) for r in tables.read_current(spark, root, name).collect()]
        assert written == [tuple(r) for r in fn(star).collect()], name
        assert counts[name] == len(written)


def test_delete_where_keeps_rows_where_test_is_null(spark):
    df = spark.createDataFrame([(1, 5), (2, 500), (3, None)], "id int, q int")
    kept = warehouse.delete_where(df, F.col("q") > 100)
    assert sorted(r["id"] for r in kept.collect()) == [1, 3]


def test_update_where_changes_only_matching_rows(spark):
    df = spark.createDataFrame([(1, "EUROPE "), (2, "Europe"), (3, None)], "id int, continent string")
    c = F.col("continent")
    repaired = F.initcap(F.lower(F.trim(c)))
    out = {r["id"]: r["continent"] for r in warehouse.update_where(df, "continent", repaired, c != repaired).collect()}
    assert out == {1: "Europe", 2: "Europe", 3: None}
    everywhere = warehouse.update_where(df, "continent", F.lit("x")).collect()
    assert {r["continent"] for r in everywhere} == {"x"}


def test_merge_by_key_newest_index_wins_and_is_idempotent(spark):
    existing = spark.createDataFrame([("a", 1, "old a"), ("b", 2, "old b")], "code string, index bigint, v string")
    incoming = spark.createDataFrame(
        [("a", 5, "new a"), ("a", 3, "older a"), ("c", 4, "c"), (None, 9, "no key")], "code string, index bigint, v string"
    )
    once = warehouse.merge_by_key(existing, incoming, "code")
    got = {r["code"]: (r["index"], r["v"]) for r in once.collect()}
    assert got == {"a": (5, "new a"), "b": (2, "old b"), "c": (4, "c")}
    twice = warehouse.merge_by_key(once, incoming, "code")
    assert _rows(twice) == _rows(once)


def test_upsert_job_twice_leaves_dimension_unchanged(spark, small_dir, tmp_path):
    root = str(tmp_path / "dims")
    first = _rows(jobs.upsert_store_details(spark, small_dir, root))
    second = _rows(jobs.upsert_store_details(spark, small_dir, root))
    assert first == second
    stores = Star.from_sources(spark, small_dir).stores.filter(F.col("store_code").isNotNull())
    assert len(first) == stores.select("store_code").distinct().count()
