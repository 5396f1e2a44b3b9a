"""Publishing only rows whose keys hold, erasing buyers, and loads from folders of files. All rows are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll import jobs
from tillroll.plans import checks, warehouse
from tillroll.plans.star import Raw, Star
from tillroll.sources import tables
from tillroll.sources.files import read_csv_files, read_json_files


def test_repaired_star_has_sound_keys_and_keeps_every_row_somewhere(spark, odd_dir, tmp_path):
    root = str(tmp_path)
    counts = jobs.repair_and_publish_warehouse(spark, odd_dir, root).collect()
    star = Star.from_warehouse(spark, root)
    assert checks.check_primary_keys(star).count() == 0 and checks.check_foreign_keys(star).count() == 0
    aside = tables.read_current(spark, root, "set_aside_rows")
    assert len(counts) == 6 and aside.count() == sum(r["set_aside_rows"] for r in counts) > 0
    assert aside.filter("reason is null or row is null").count() == 0


def test_erased_buyers_leave_sales_and_shared_cards(spark, tmp_path):
    orders = [(1, "a", "own"), (2, "a", "shared"), (3, "b", "shared"), (4, None, "loose"), (5, "a", "loose"), (6, "a", None)]
    star = Star(
        orders=lambda: spark.createDataFrame(orders, "index long, user_uuid string, card_number string"),
        users=lambda: spark.createDataFrame([("a",), ("b",), (None,)], "user_uuid string"),
        cards=lambda: spark.createDataFrame([("own",), ("shared",), ("loose",), (None,)], "card_number string"),
    )
    buyers = spark.createDataFrame([("a",), ("a",), (None,), ("unknown",)], "user_uuid string")
    for _ in range(2):
        counts = {r[0]: tuple(r[1:]) for r in warehouse.erase_buyers(spark, star, buyers, str(tmp_path)).collect()}
        assert counts == {"orders_table": (6, 0, 4), "dim_users": (3, 1, 0), "dim_card_details": (4, 1, 0)}
        left = lambda name: sorted(map(tuple, tables.read_current(spark, str(tmp_path), name).collect()), key=str)
        assert left("orders_table") == [(1, None, None), (2, None, None), (3, "b", "shared"), (4, None, "loose"), (5, None, None), (6, None, None)]
        assert left("dim_card_details") == [("loose",), ("shared",), (None,)]


def test_files_with_their_own_column_order(spark, tmp_path):
    (tmp_path / "1.csv").write_text('a,b\n1,"x, ""y""\nz"\n')
    (tmp_path / "2.csv").write_text("b,a\n é ,2\nNA,3\n")
    (tmp_path / "3.csv").write_text("b,a\n007,4\n")
    got = read_csv_files(spark, str(tmp_path), StructType().add("a", "long").add("b", "string"), multi_line=True)
    assert sorted(map(tuple, got.collect())) == [(1, 'x, "y"\nz'), (2, " é "), (3, None), (4, "007")]


def test_json_files_of_records_and_of_columns(spark, tmp_path):
    (tmp_path / "1.json").write_text(json.dumps([{"b": "NULL", "a": "7"}, {"a": "07"}, {"a": "7", "b": "NULL"}], indent=1))
    (tmp_path / "2.json").write_text(json.dumps({"a": {"0": "7.0", "1": None}, "b": {"1": "x"}}))
    (tmp_path / "3.json").write_text(json.dumps({"b": {"0": "y"}, "a": {"0": "z"}}))
    got = read_json_files(spark, str(tmp_path), StructType().add("a", "string").add("b", "string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("7", "NULL"), ("07", None), ("7", "NULL"), ("7.0", None), (None, "x"), ("z", "y")], key=str
    )


def test_rejected_products_keep_their_text(spark, odd_dir):
    raw = Raw.read(spark, odd_dir)
    marked = raw.products.withColumn("product_name", F.lit("N/A"))
    others = {a: (lambda a=a: getattr(raw, a)) for a in ("users", "cards", "stores", "date_times")}
    rows = checks.rejected_rows(Raw(products=lambda: marked, **others)).filter("table_name = 'products'")
    names = rows.select(F.get_json_object("row", "$.product_name").alias("name"), "reason").distinct().collect()
    assert [tuple(r) for r in names] == [("N/A", "null_column")]
