"""Streaming jobs: results equal the batch jobs, across stops and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import analytics, load, reports
from tillroll.plans.star import Star
from tillroll.sources.files import read_source
from tillroll.sources.schemas import RAW_SCHEMAS
from tillroll.streaming import jobs as streams
from tillroll.streaming.sources import read_stream, run_to_end

PARTS = 3


def _split(spark, source_dir, name, folder, parts=PARTS):
    """Writes the raw table as ``parts`` separate files, each its own arrival, and returns their paths."""
    df = read_source(spark, source_dir, name, keep_extra=False).withColumn("_part", F.abs(F.hash("index" if name != "date_times" else "date_uuid")) % parts)
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part-{p}")
        df.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(landing, path, p):
    """Moves one written part into the landing folder, as a new file would arrive."""
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            os.link(os.path.join(path, f), os.path.join(landing, f"arrival-{p}-{f}"))


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple("" if v is None else str(v) for v in r))


@pytest.fixture()
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return str(folder)


def _run_in_steps(spark, small_dir, name, landing, tmp_path, start):
    """Delivers the parts one at a time, restarting the stream after each; returns the stream root."""
    paths = _split(spark, small_dir, name, str(tmp_path / "parts"))
    root = str(tmp_path / "stream")
    for p, path in enumerate(paths):
        _arrive(landing, path, p)
        stream = read_stream(spark, landing, RAW_SCHEMAS[name])
        queries = start(stream, root)
        for q in queries if isinstance(queries, list) else [queries]:
            run_to_end(q)
    return root


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_orders_ingest_survives_restarts(spark, small_dir, odd_dir, landing, tmp_path, tables):
    source = small_dir if tables == "small" else odd_dir
    root = _run_in_steps(spark, source, "orders_table", landing, tmp_path, streams.start_orders_ingest)
    got = streams.table_result(spark, root)
    assert _bag(got) == _bag(Star.from_sources(spark, source).orders)


def test_orders_ingest_replays_nothing_without_new_files(spark, small_dir, landing, tmp_path):
    root = _run_in_steps(spark, small_dir, "orders_table", landing, tmp_path, streams.start_orders_ingest)
    before = streams.table_result(spark, root).count()
    run_to_end(streams.start_orders_ingest(read_stream(spark, landing, RAW_SCHEMAS["orders_table"]), root))
    assert streams.table_result(spark, root).count() == before


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_date_times_ingest_and_quarantine(spark, small_dir, odd_dir, landing, tmp_path, tables):
    small_dir = small_dir if tables == "small" else odd_dir
    root = _run_in_steps(spark, small_dir, "date_times", landing, tmp_path, streams.start_date_times_quarantine)
    raw = read_source(spark, small_dir, "date_times")
    want = raw.select(load.date_times_reject_reason(raw).alias("reason")).filter("reason is not null").groupBy("reason").count()
    assert _bag(streams.quarantine_counts(spark, root)) == _bag(want)
    valid = spark.read.parquet(os.path.join(root, "date_times"))
    assert _bag(valid) == _bag(Star.from_sources(spark, small_dir).date_times)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_dedup_keeps_one_row_per_index_across_batches(spark, small_dir, odd_dir, landing, tmp_path, tables):
    small_dir = small_dir if tables == "small" else odd_dir
    paths = _split(spark, small_dir, "orders_table", str(tmp_path / "parts"))
    root = str(tmp_path / "stream")
    for p, path in enumerate(paths + paths[:1]):
        _arrive(landing, path, p)
        run_to_end(streams.start_dedup_orders(read_stream(spark, landing, RAW_SCHEMAS["orders_table"]), root))
    got = streams.table_result(spark, root)
    want = load.clean_orders(read_source(spark, small_dir, "orders_table")).dropDuplicates(["index"])
    assert got.count() == got.select("index").distinct().count()
    assert _bag(got) == _bag(want)


def test_store_running_totals_match_batch(spark, small_dir, landing, tmp_path):
    root = _run_in_steps(spark, small_dir, "orders_table", landing, tmp_path, streams.start_store_running_totals)
    raw = read_source(spark, small_dir, "orders_table").filter("store_code is not null")
    want = raw.groupBy("store_code").agg(F.count(F.lit(1)).alias("sales"), F.sum("product_quantity").alias("units"))
    assert _bag(streams.store_running_totals_result(spark, root)) == _bag(want)


def test_sales_by_channel_stream_matches_batch(spark, small_dir, landing, tmp_path):
    star = Star.from_sources(spark, small_dir)
    root = _run_in_steps(
        spark, small_dir, "orders_table", landing, tmp_path, lambda s, r: streams.start_sales_by_channel(s, star, r)
    )
    assert _bag(streams.sales_by_channel_result(spark, root)) == _bag(reports.sales_by_channel(star))


def test_hourly_revenue_stream_matches_batch(spark, small_dir, landing, tmp_path):
    star = Star.from_sources(spark, small_dir)
    root = _run_in_steps(spark, small_dir, "orders_table", landing, tmp_path, lambda s, r: streams.start_hourly_revenue(s, star, r))
    cal = analytics.sale_calendar(star).filter("sale_at is not null")
    lines = reports.priced_lines(star).join(cal, "date_uuid")
    want = lines.groupBy(F.window("sale_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("product_quantity").cast("long").alias("units"),
        F.round(F.sum("revenue"), 2).cast("double").alias("total_sales"),
    )
    got = streams.hourly_revenue_result(spark, root, star).drop("window_end")
    assert _bag(got) == _bag(want)


def test_lines_that_arrive_before_their_sale_time_count_later(spark, small_dir, landing, tmp_path):
    star = Star.from_sources(spark, small_dir)
    late = Star(products=lambda: star.products, date_times=lambda: star.date_times.limit(5))
    root = _run_in_steps(spark, small_dir, "orders_table", landing, tmp_path, lambda s, r: streams.start_hourly_revenue(s, late, r))
    before = streams.hourly_revenue_result(spark, root, late).agg(F.sum("sales")).first()[0]
    after = streams.hourly_revenue_result(spark, root, star)
    assert before < after.agg(F.sum("sales")).first()[0]
    want = jobs.stream_hourly_revenue(spark, small_dir)
    assert _bag(after) == _bag(want)
