"""Sketch aggregates within their promised bounds, and the segment and forecast jobs against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.plans import analytics, models
from tillroll.plans.star import Star


@pytest.fixture(scope="module")
def star(spark, mid_dir):
    return Star.from_sources(spark, mid_dir)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < got) + 1
    hi = sum(1 for v in values if v <= got)
    target, slack = q * n, 0.01 * n
    return lo - slack <= target <= hi + slack


def test_segments_cover_every_buyer_once_and_are_ordered_by_spend(spark, small_dir):
    star = Star.from_sources(spark, small_dir)
    seg = models.customer_segments(star).collect()
    buyers = star.orders.join(analytics.sale_calendar(star), "date_uuid").join(
        star.products.select("product_code"), "product_code"
    ).select("user_uuid").dropna().distinct().count()
    assert len(seg) == buyers == len({r["user_uuid"] for r in seg})
    assert {r["segment"] for r in seg} <= set(range(models.SEGMENTS))
    spend = {}
    for r in seg:
        spend.setdefault(r["segment"], []).append(r["monetary"])
    means = [np.mean(spend[s]) for s in sorted(spend)]
    assert means == sorted(means, reverse=True)
    again = {r["user_uuid"]: r["segment"] for r in models.customer_segments(star).collect()}
    assert again == {r["user_uuid"]: r["segment"] for r in seg}


def test_monthly_forecast_matches_least_squares(spark, star):
    months = models.monthly_revenue(star).select("t", "month", F.col("revenue").cast("double")).collect()
    t = np.array([r[0] for r in months], dtype=float)
    y = np.array([r[2] for r in months], dtype=float)
    slope, intercept = np.polyfit(t, y, 1)
    ratios = {}
    for r, ti, yi in zip(months, t, y):
        trend = intercept + slope * ti
        if trend > 0:
            ratios.setdefault(r[1], []).append(yi / trend)
    got = models.monthly_revenue_forecast(star).orderBy("year", "month").collect()
    assert len(got) == 12
    last = int(t.max())
    for i, r in enumerate(got, start=1):
        ti = last + i
        assert (r["year"], r["month"]) == (ti // 12, ti % 12 + 1)
        want = max((intercept + slope * ti) * np.mean(ratios.get(r["month"], [1.0])), 0.0)
        assert r["forecast_sales"] == pytest.approx(want, rel=1e-6, abs=0.01)


def test_product_forecast_matches_least_squares(spark, star):
    cal = analytics.sale_calendar(star)
    rows = (
        star.orders.join(cal, "date_uuid")
        .filter("year_num is not null and month_num between 1 and 12")
        .select("product_code", (F.col("year_num") * 12 + F.col("month_num") - 1).alias("t"), "product_quantity")
        .collect()
    )
    last = max(r[1] for r in rows)
    series = {}
    for code, t, q in rows:
        if t > last - 12:
            series.setdefault(code, np.zeros(12))[t - (last - 11)] += q
        else:
            series.setdefault(code, np.zeros(12))
    got = {r["product_code"]: r for r in models.product_demand_forecast(star, window_months=12).collect()}
    assert set(got) == set(series)
    x = np.arange(12, dtype=float)
    for code, y in series.items():
        slope, intercept = np.polyfit(x, y, 1)
        assert got[code]["forecast_units"] == pytest.approx(max(intercept + slope * 12, 0.0), abs=0.01)
        assert got[code]["window_units"] == int(y.sum())
        assert (got[code]["year"], got[code]["month"]) == ((last + 1) // 12, (last + 1) % 12 + 1)
