"""Column functions on small hand-built rows, including the odd spellings the sources carry."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.functions import casts, dates, measures, text


def one_column(spark, values, dtype=StringType()):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("v", dtype, True)]))


def apply(spark, fn, values, dtype=StringType()):
    rows = one_column(spark, values, dtype).select("v", fn(F.col("v")).alias("out")).collect()
    return {r["v"]: r["out"] for r in rows}


def test_country_code_is_exact(spark):
    got = apply(spark, text.country_code, ["Germany", "United Kingdom", "United States", "germany", " Germany", "GB", None])
    assert got == {
        "Germany": "DE",
        "United Kingdom": "GB",
        "United States": "US",
        "germany": None,
        " Germany": None,
        "GB": None,
        None: None,
    }


def test_expiry_format(spark):
    got = apply(spark, text.is_valid_expiry, ["01/26", "12/00", "1/26", "13/26", "00/26", "01/2026", "01/26\n", "01/26 ", "card_number"])
    assert got == {
        "01/26": True,
        "12/00": True,
        "1/26": False,
        "13/26": False,
        "00/26": False,
        "01/2026": False,
        "01/26\n": False,
        "01/26 ": False,
        "card_number": False,
    }


def test_coordinate_format(spark):
    got = apply(spark, text.is_valid_coordinate, ["12.5", "7", "N/A", "-1.2", ".5", "5.", "n/a", " 5", "1.2.3"])
    assert got == {"12.5": True, "7": True, "N/A": True, "-1.2": False, ".5": False, "5.": False, "n/a": False, " 5": False, "1.2.3": False}


def test_canonical_uuid_spellings_agree(spark):
    u = "0f8fad5b-d9cb-469f-a165-70867728950e"
    spellings = [u, u.upper(), u.replace("-", ""), "{" + u + "}", "urn:uuid:" + u, "{{" + u.upper() + "}}"]
    got = apply(spark, text.canonical_uuid, spellings + ["NULL", "ABCDEFGHIJ", u[:-1], u + "0", None])
    for s in spellings:
        assert got[s] == u
    assert got["NULL"] is None and got["ABCDEFGHIJ"] is None and got[u[:-1]] is None and got[u + "0"] is None
    assert got[None] is None


def test_canonical_uuid_is_idempotent(spark):
    u = "0F8FAD5B-D9CB-469F-A165-70867728950E"
    once = one_column(spark, [u]).select(text.canonical_uuid("v").alias("v"))
    twice = once.select(text.canonical_uuid("v").alias("v"))
    assert once.collect() == twice.collect()


def test_phone_separators(spark):
    got = apply(spark, text.normalize_phone, ["+44 (0)20 7946-0.1x2", "030\t1234 5678", "(555) 123.4567 ext. 89"])
    assert got == {"+44 (0)20 7946-0.1x2": "+44(0)20794601x2", "030\t1234 5678": "03012345678", "(555) 123.4567 ext. 89": "(555)1234567ext89"}


def test_digits_only(spark):
    assert apply(spark, text.digits_only, ["J78", "3e9", "abc", "12"]) == {"J78": "78", "3e9": "39", "abc": "", "12": "12"}


def test_trim_whitespace_takes_tabs_and_newlines(spark):
    assert apply(spark, text.trim_whitespace, [" a b\t\n", " x"]) == {" a b\t\n": "a b", " x": "x"}


def test_missing_tokens(spark):
    got = apply(spark, text.missing_token_to_null, ["", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None", "<NA>", "Na", "x"])
    assert sorted(k for k, v in got.items() if v is not None) == ["Na", "x"]


@pytest.mark.parametrize(
    "raw, kg",
    [
        ("1.6kg", "1.600"),
        ("590g", "0.590"),
        ("12 x 100g", "12.100"),
        ("77g .", "0.077"),
        ("0.5 KG", "0.500"),
        ("500mg", "0.500"),
        ("400ml", None),
        ("16oz", None),
        ("-5kg", "5.000"),
        ("1.0005kg", "1.001"),
    ],
)
def test_weight_kg(spark, raw, kg):
    got = apply(spark, measures.weight_kg, [raw])[raw]
    assert got == (None if kg is None else decimal.Decimal(kg))


def test_weight_kg_reads_multipacks_when_asked(spark):
    got = apply(spark, lambda c: measures.weight_kg(c, multipacks=True), ["12 x 100g", "3 x 0.5kg", "590g", "400ml"])
    assert got == {"12 x 100g": decimal.Decimal("1.200"), "3 x 0.5kg": decimal.Decimal("1.500"), "590g": decimal.Decimal("0.590"), "400ml": None}


def test_kg_text(spark):
    got = apply(spark, lambda c: measures.kg_text(c.cast("decimal(12,3)")), ["1.600", "2.000", "0.077", "12.100"])
    assert got == {"1.600": "1.6 kg", "2.000": "2.0 kg", "0.077": "0.077 kg", "12.100": "12.1 kg"}


def test_weight_class_rounds_to_cents_first(spark):
    got = apply(spark, lambda c: measures.weight_class(c.cast("decimal(12,3)")), ["1.995", "1.994", "39.999", "139.994", "140", None])
    assert got == {"1.995": "Mid_Sized", "1.994": "Light", "39.999": "Heavy", "139.994": "Heavy", "140": "Truck_Required", None: None}


def test_availability_flag(spark):
    got = apply(spark, measures.availability_flag, ["Still_avaliable", "STILL_AVALIABLE", "Removed", "removed", "Still_available", " Removed"])
    assert got == {
        "Still_avaliable": True,
        "STILL_AVALIABLE": True,
        "Removed": False,
        "removed": False,
        "Still_available": None,
        " Removed": None,
    }


def test_sales_channel(spark):
    got = apply(spark, measures.sales_channel, ["Web Portal", "Local", "Super Store", "Mall Kiosk", "Outlet", "web portal", None])
    assert got == {"Web Portal": "Web", "Local": "offline", "Super Store": "offline", "Mall Kiosk": "offline", "Outlet": "offline", "web portal": None, None: None}


@pytest.mark.parametrize(
    "raw, iso",
    [
        ("1971-07-23", dt.date(1971, 7, 23)),
        ("1971-7-3", dt.date(1971, 7, 3)),
        ("1971/07/23", dt.date(1971, 7, 23)),
        ("1971 July 23", dt.date(1971, 7, 23)),
        ("July 1971 23", dt.date(1971, 7, 23)),
        ("Jul 23, 1971", dt.date(1971, 7, 23)),
        ("23 July 1971", dt.date(1971, 7, 23)),
        ("July 23, 1971", dt.date(1971, 7, 23)),
        ("23 jul 1971", dt.date(1971, 7, 23)),
        ("13/02/2001", dt.date(2001, 2, 13)),
        ("02/03/2001", dt.date(2001, 2, 3)),
        ("19710723", dt.date(1971, 7, 23)),
        ("1971-07-23 10:11:12", dt.date(1971, 7, 23)),
        ("2001-02-30", None),
        ("", None),
        ("GHQWERTYUI", None),
        ("1971-07-23 ", None),
    ],
)
def test_parse_date_layouts(spark, raw, iso):
    assert apply(spark, dates.parse_date, [raw])[raw] == iso


def test_sale_instant(spark):
    df = spark.createDataFrame(
        [("2004", "7", "3", "1:02:03"), ("2004", "13", "3", "01:02:03"), ("2004", "7", "3", "25:00:00"), ("2004", "02", "29", "23:59:59"), ("x", "1", "1", "00:00:00")],
        "y string, m string, d string, t string",
    )
    got = [r[0] for r in df.select(dates.sale_instant("y", "m", "d", "t")).collect()]
    assert got == [dt.datetime(2004, 7, 3, 1, 2, 3), None, None, dt.datetime(2004, 2, 29, 23, 59, 59), None]


def test_format_duration(spark):
    df = spark.createDataFrame([(3661.5,), (59.9996,), (-1.5,), (None,)], "m double")
    got = [r[0] for r in df.select(dates.format_duration(F.col("m").cast("decimal(20,6)"))).collect()]
    assert got == [
        '"hours": 1, "minutes": 1, "seconds": 1, "milliseconds": 500',
        '"hours": 0, "minutes": 0, "seconds": 59, "milliseconds": 1000',
        '"hours": -1, "minutes": -1, "seconds": -2, "milliseconds": 500',
        '"hours": , "minutes": , "seconds": , "milliseconds": ',
    ]


def test_bounded_text_cuts_trailing_spaces_and_fails_long_values(spark):
    ok = one_column(spark, ["ab  ", "abc"]).select(casts.bounded_text("v", 3, "v").alias("v")).collect()
    assert [r[0] for r in ok] == ["ab ", "abc"]
    with pytest.raises(Exception, match="longer than 3"):
        one_column(spark, ["abcd"]).select(casts.bounded_text("v", 3, "v")).collect()


def test_strict_casts_fail_on_bad_values(spark):
    with pytest.raises(Exception, match="not a 16-bit integer"):
        one_column(spark, ["40000"]).select(casts.strict_smallint("v", "v")).collect()
    with pytest.raises(Exception, match="not a UUID"):
        one_column(spark, ["nope"]).select(casts.strict_uuid("v", "v")).collect()
    with pytest.raises(Exception, match="not a number"):
        one_column(spark, ["1.5d"]).select(casts.strict_double("v", "v")).collect()
    nulls = one_column(spark, [None]).select(casts.strict_smallint("v", "v"), casts.strict_uuid("v", "v"), casts.strict_date("v", "v")).collect()
    assert list(nulls[0]) == [None, None, None]


def test_percentage_and_money(spark):
    df = spark.createDataFrame([(decimal.Decimal("1.005"), decimal.Decimal("3"))], "a decimal(10,3), b decimal(10,0)")
    row = df.select(measures.money("a"), measures.percentage("a", "b"), measures.percentage("a", F.lit(0))).first()
    assert tuple(row) == (1.01, 33.5, None)
