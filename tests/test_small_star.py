"""The nine reports on a five-sale star whose answers are worked out by hand, rows in order."""

from __future__ import annotations

import pytest

from tillroll.plans import reports
from tillroll.plans.star import Star

D1, D2, D3 = "11111111-1111-1111-1111-111111111111", "22222222-2222-2222-2222-222222222222", "33333333-3333-3333-3333-333333333333"


@pytest.fixture(scope="module")
def star(spark):
    # Made-up typed tables: six stores, two products, three sale instants, five sales.
    stores = spark.createDataFrame(
        [
            ("ST-0", "Web Portal", "GB", "N/A", 300),
            ("ST-1", "Local", "GB", "Leeds", 10),
            ("ST-2", "Outlet", "GB", "Leeds", 5),
            ("ST-3", "Local", "DE", "Bonn", 20),
            ("ST-4", "Super Store", "DE", "Ulm", 40),
            ("ST-5", "Pop-up", "US", "Reno", 2),
        ],
        "store_code string, store_type string, country_code string, locality string, staff_numbers smallint",
    )
    products = spark.createDataFrame([("A", 10.0), ("B", 2.5)], "product_code string, product_price double")
    date_times = spark.createDataFrame(
        [(D1, "2020", "2", "1", "00:00:00", "Night"), (D2, "2020", "10", "1", "00:00:00", "Night"), (D3, "2021", "1", "1", "00:00:00", "Night")],
        "date_uuid string, year string, month string, day string, timestamp string, time_period string",
    )
    orders = spark.createDataFrame(
        [(D1, "ST-0", "A", 3), (D1, "ST-3", "B", 2), (D2, "ST-1", "A", 1), (D2, "ST-4", "B", 8), (D3, "ST-5", "B", 1)],
        "date_uuid string, store_code string, product_code string, product_quantity smallint",
    )
    return Star(
        orders=lambda: orders,
        stores=lambda: stores,
        products=lambda: products,
        date_times=lambda: date_times,
        users=lambda: None,
        cards=lambda: None,
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_stores_by_country(star):
    assert rows(reports.stores_by_country(star)) == [("GB", 3), ("DE", 2), ("US", 1)]


def test_stores_by_locality(star):
    assert rows(reports.stores_by_locality(star)) == [("Leeds", 2), ("Bonn", 1), ("N/A", 1), ("Reno", 1), ("Ulm", 1)]


def test_sales_by_month(star):
    assert rows(reports.sales_by_month(star)) == [(35.0, "2"), (30.0, "10"), (2.5, "1")]


def test_sales_by_channel(star):
    assert rows(reports.sales_by_channel(star)) == [(1, 1, None), (1, 3, "Web"), (3, 11, "offline")]


def test_sales_share_by_store_type(star):
    assert rows(reports.sales_share_by_store_type(star)) == [
        ("Web Portal", 30.0, 44.44),
        ("Super Store", 20.0, 29.63),
        ("Local", 15.0, 22.22),
        ("Pop-up", 2.5, 3.7),
    ]


def test_sales_by_year_month(star):
    assert rows(reports.sales_by_year_month(star)) == [(35.0, "2020", "2"), (30.0, "2020", "10"), (2.5, "2021", "1")]


def test_staff_by_country(star):
    assert rows(reports.staff_by_country(star)) == [(315, "GB"), (60, "DE"), (2, "US")]


def test_country_sales_by_store_type(star):
    assert rows(reports.country_sales_by_store_type(star)) == [(5.0, "Local", "DE"), (20.0, "Super Store", "DE")]


def test_sale_gap_by_year_in_date_text_order(star):
    assert rows(reports.sale_gap_by_year(star)) == [
        ("2021", '"hours": , "minutes": , "seconds": , "milliseconds": '),
        ("2020", '"hours": 552, "minutes": 0, "seconds": 0, "milliseconds": 0'),
    ]


def test_sale_gap_by_year_in_time_order(star):
    assert rows(reports.sale_gap_by_year_chronological(star)) == [
        ("2021", '"hours": , "minutes": , "seconds": , "milliseconds": '),
        ("2020", '"hours": 2010, "minutes": 0, "seconds": 0, "milliseconds": 0'),
    ]
