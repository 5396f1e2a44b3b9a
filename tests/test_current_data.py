"""Sources that change between jobs, merges in any order, and two reports over buyers and stores."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql.types import StructType

from tillroll import jobs
from tillroll.functions import dates, measures
from tillroll.plans import analytics, warehouse
from tillroll.plans.star import Star
from tillroll.sources.files import read_csv


def test_a_new_build_reads_replaced_files(spark, small_dir, tmp_path):
    source = tmp_path / "source"
    # The given tables may be read-only.
    shutil.copytree(small_dir, source, copy_function=shutil.copyfile)
    source.chmod(0o755)
    raw_rows = lambda: {r["table_name"]: r["raw_rows"] for r in jobs.build_warehouse(spark, str(source), str(tmp_path / "warehouse")).collect()}
    before = raw_rows()
    path = str(source / "orders_table.parquet")
    more = spark.read.parquet(path).limit(100).withColumnRenamed("unnamed_1", "added_later").toPandas()
    more.to_parquet(path)
    spark.catalog.refreshByPath(path)
    after = raw_rows()
    assert sorted(after.values()) != sorted(before.values()) and 100 in after.values()
    assert "added_later" in jobs.load_orders(spark, str(source)).columns


def test_largest_index_wins_in_any_order(spark):
    new, old = (spark.createDataFrame([(i, "k", v)], "index long, key string, v string") for i, v in ((10, "new"), (5, "old")))
    for first, second in ((new, old), (old, new)):
        assert warehouse.merge_by_key(first, second, "key").first()["v"] == "new"


def test_csv_columns_go_by_name(spark, tmp_path):
    (tmp_path / "x.csv").write_text("extra,b,a\nmore,2,one\n,x,NA\n")
    got = read_csv(spark, str(tmp_path), StructType().add("a", "string").add("b", "integer").add("c", "string"))
    assert got.columns == ["a", "b", "c", "extra"]
    assert [tuple(r) for r in got.collect()] == [("one", 2, None, "more"), (None, None, None, None)]


def test_rounding_happens_once(spark):
    row = spark.sql("select 7199.999BD as s, 4.999999BD as p, 100000BD as w").select(dates.format_duration("s"), measures.percentage("p", "w")).first()
    assert row[0].startswith('"hours": 1, "minutes": 59, "seconds": 59') and row[1] == 0.0


def test_store_trend_and_card_reuse(spark, small_dir):
    star = Star.from_sources(spark, small_dir)
    trend = analytics.store_revenue_trend(star).toPandas().sort_values(["store_code", "year"])
    shifted = trend.groupby("store_code")[["year", "total_sales"]].shift()
    assert trend["prev_year"].fillna(-1).tolist() == shifted["year"].fillna(-1).tolist()
    assert (trend["total_sales"] - shifted["total_sales"] - trend["change"]).abs().max() < 0.01
    pairs = star.orders.select("user_uuid", "card_number").toPandas().dropna().drop_duplicates()
    users = star.users.select("user_uuid", "country_code").toPandas().drop_duplicates()
    pairs = pairs.merge(users, on="user_uuid")
    got = {r["country_code"]: (r["multi_card_buyers"], r["shared_cards"]) for r in analytics.card_reuse_by_buyer(star).collect()}
    several = pairs.groupby("card_number")["user_uuid"].nunique()
    for country, own in pairs.groupby("country_code"):
        multi = (own.groupby("user_uuid")["card_number"].nunique() > 1).sum()
        assert got[country] == (multi, (several[own["card_number"].unique()] > 1).sum())


@pytest.mark.parametrize("job", [jobs.load_cards, jobs.conform_cards])
def test_loads_replace_their_table(spark, small_dir, job):
    first, second = job(spark, small_dir).count(), job(spark, small_dir)
    assert first == second.count() and second.inputFiles()
