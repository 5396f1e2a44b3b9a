"""Results do not depend on how many shuffle partitions a session uses."""

from __future__ import annotations

import pytest

from tillroll import jobs

ORDER_SENSITIVE = [
    "sale_gap_by_year",
    "sale_gap_by_year_chronological",
    "sale_gap_quantiles_by_year",
    "daily_revenue_running_total",
    "store_rank_in_country",
    "shared_card_groups",
    "monthly_revenue_growth",
]


@pytest.mark.parametrize("name", ORDER_SENSITIVE)
def test_same_rows_for_any_shuffle_partition_count(spark, small_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(sorted(tuple(r) for r in getattr(jobs, name)(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
