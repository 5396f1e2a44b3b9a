"""Cards used in different countries within a day, on sales made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from tillroll.plans.analytics import card_fraud_screen
from tillroll.plans.star import Star

START = datetime(2020, 3, 1, 23, 0, 0)


def _star(spark, sales):
    """``sales`` are (card, line, store, seconds after the start)."""
    orders, times = [], []
    for n, (card, line, store, second) in enumerate(sales):
        at = START + timedelta(seconds=second)
        orders.append((line, card, store, f"d{n}"))
        times.append((f"d{n}", str(at.year), str(at.month), str(at.day), at.strftime("%H:%M:%S"), "Night"))
    stores = [("gb", "Local", "GB"), ("de", "Outlet", "DE"), ("us", "Mall Kiosk", "US"), ("web", "Web Portal", "US"), ("none", "Local", None)]
    tables = {
        "orders": spark.createDataFrame(orders, "index long, card_number string, store_code string, date_uuid string"),
        "stores": spark.createDataFrame(stores, "store_code string, store_type string, country_code string"),
        "date_times": spark.createDataFrame(times, "date_uuid string, year string, month string, day string, timestamp string, time_period string"),
    }
    return Star(**{name: lambda table=table: table for name, table in tables.items()})


def test_cards_used_in_two_countries_within_a_day(spark):
    day = 86400
    sales = [("edge", 1, "gb", 0), ("edge", 2, "de", day), ("late", 3, "gb", 0), ("late", 4, "de", day + 1)]
    # Others lie between the two that conflict, and the last sale conflicts with none.
    sales += [("between", 10, "gb", 0), ("between", 11, "gb", 10), ("between", 12, "web", 15), ("between", 13, "us", 20), ("between", 14, "us", 5 * day)]
    # One line that was delivered twice, for two shops, isn't two sales.
    sales += [("twice", 20, "gb", 0), ("twice", 20, "de", 0), ("unknown", 30, "gb", 0), ("unknown", 31, "none", 1), (None, 40, "gb", 0), (None, 41, "de", 0)]
    # Every pair of neighbouring days, so that some pair lies across the edge of a week.
    sales += [(f"week{k}", 100 + 2 * k + i, store, k * day + i * (day - 1)) for k in range(8) for i, store in enumerate(("gb", "de"))]
    got = {r[0]: tuple(r)[1:] for r in card_fraud_screen(_star(spark, sales)).collect()}
    after = lambda seconds: START + timedelta(seconds=seconds)
    want = {"edge": (2, 2, START, after(day)), "between": (3, 2, START, after(20))}
    want |= {f"week{k}": (2, 2, after(k * day), after(k * day + day - 1)) for k in range(8)}
    assert got == want
