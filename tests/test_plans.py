"""Physical plans keep their intended shape: JVM-only, pruned, pre-aggregated, no cross products."""

from __future__ import annotations

import re

import pytest

from tillroll import jobs

# Jobs that only read and compute (no writes, no Python on executors).
PURE_JOBS = [
    "stores_by_country", "stores_by_locality", "sales_by_month", "sales_by_channel", "sales_share_by_store_type",
    "sales_by_year_month", "staff_by_country", "country_sales_by_store_type", "sale_instants",
    "country_code_lookup", "normalize_dates", "normalize_phone", "weight_to_kg", "availability_flag", "canonical_uuid",
    "expiry_format_check", "coordinate_check", "staff_count_repair", "profile_max_length", "check_primary_keys",
    "check_foreign_keys", "repeated_order_rows", "price_band_sales", "revenue_by_category", "revenue_by_weight_class",
    "top_products_by_revenue", "removed_product_sales", "store_sales_summary", "revenue_per_staff",
    "store_rank_in_country", "store_opening_cohorts", "sales_rollup_country_type", "monthly_revenue_growth",
    "daily_revenue_running_total", "sales_by_weekday", "sales_by_time_period", "sales_by_hour_of_day",
    "revenue_by_country_month", "new_buyers_by_month", "repeat_buyers_by_year", "join_to_first_purchase",
    "customer_lifetime_value", "sales_by_age_band", "users_by_country_join_year", "card_provider_mix",
    "expired_card_sales", "approx_distinct_buyers_by_month", "approx_distinct_products_by_store",
    "approx_quantity_quantiles_by_store_type", "approx_top_products", "monthly_revenue_forecast",
    "product_demand_forecast", "store_type_mix_by_country", "date_layout_mix", "basket_size_by_channel", "delete_where", "update_where",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_and_no_cross_products(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES), name
    assert not any(node in text for node in CROSS_NODES), name


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.sales_by_channel(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    orders = [s for s in schemas if "product_quantity" in s]
    assert orders and all(set(f.split(":")[0] for f in s.split(",")) == {"store_code", "product_quantity"} for s in orders)


def test_catalogue_joins_broadcast_and_aggregates_are_partial(spark, small_dir):
    text = plan_text(jobs.sales_share_by_store_type(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert "partial_sum" in text


@pytest.mark.parametrize("name", [
    "customer_lifetime_value", "new_buyers_by_month", "repeat_buyers_by_year", "join_to_first_purchase", "sales_by_age_band",
    "revenue_by_country_month", "expired_card_sales", "removed_product_sales",
])
def test_sale_times_join_before_the_first_grouping(spark, small_dir, name):
    assert "keys=[date_uuid" not in plan_text(getattr(jobs, name)(spark, small_dir))


def test_top_k_is_a_bounded_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_text(jobs.sales_by_month(spark, small_dir))


def test_sale_gap_orders_rows_within_days(spark, small_dir):
    text = plan_text(jobs.sale_gap_by_year(spark, small_dir))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", text)
    partitioned = [w for w in windows if w.strip()]
    assert partitioned, "per-bucket windows expected"
    assert text.count("Exchange SinglePartition") <= 1
