"""Named jobs: each takes a session and a folder of raw source tables.

These are the entry points a scheduler or the command line calls. Every job
reads the six raw sources (or a subset), builds its answer as one lazy plan
and returns the DataFrame; jobs that publish tables also write them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import components
from tillroll.plans import analytics, approx, checks, conform, load, lookups, models, reports, warehouse
from tillroll.plans.star import Raw, Star
from tillroll.session import checkpoint_root, scratch_dir
from tillroll.sources import tables
from tillroll.sources.files import read_csv_files, read_json_files, read_object_folder, read_source, table_path
from tillroll.sources.schemas import DATE_TIMES, PRODUCTS, RAW_SCHEMAS
from tillroll.streaming import jobs as streams
from tillroll.streaming.sources import exact_glob, read_stream, run_to_end


def _star(spark: SparkSession, source_dir: str) -> Star:
    return Star.from_sources(spark, source_dir)


def _raw(spark: SparkSession, source_dir: str) -> Raw:
    return Raw.read(spark, source_dir)


def _written(spark: SparkSession, source_dir: str, df: DataFrame, table: str) -> DataFrame:
    """Replaces a table of the source's warehouse folder with ``df``; returns what was written."""
    return tables.replace_table(spark, df, warehouse_dir_for(spark, source_dir), table)


# ------------------------------------------------------------------ loads


def load_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines as the fact table: name columns dropped, every row kept."""
    return _written(spark, source_dir, load.clean_orders(read_source(spark, source_dir, "orders_table")), "clean_orders")


def load_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned legacy users."""
    return _written(spark, source_dir, load.clean_users(read_source(spark, source_dir, "legacy_users")), "clean_users")


def load_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned card records."""
    return _written(spark, source_dir, load.clean_cards(read_source(spark, source_dir, "card_details")), "clean_cards")


def load_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned store records."""
    return _written(spark, source_dir, load.clean_stores(read_source(spark, source_dir, "store_details")), "clean_stores")


def load_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned products with weights in kilograms."""
    return _written(spark, source_dir, load.clean_products(read_source(spark, source_dir, "products")), "clean_products")


def load_date_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sale-time records."""
    return _written(spark, source_dir, load.clean_date_times(read_source(spark, source_dir, "date_times")), "clean_date_times")


def load_product_files(spark: SparkSession, files: str) -> DataFrame:
    """Cleaned products from a folder of CSV files, which may order their columns differently."""
    return _written(spark, files, load.clean_products(read_csv_files(spark, files, PRODUCTS, multi_line=True)), "clean_products")


def load_object_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned products from one object-store folder of CSV and JSON files; other files fail the load."""
    return _written(spark, folder, load.clean_products(read_object_folder(spark, folder, PRODUCTS)), "clean_products")


def load_date_time_files(spark: SparkSession, files: str) -> DataFrame:
    """Cleaned sale-time records from a folder of JSON files, of records or of columns."""
    return _written(spark, files, load.clean_date_times(read_json_files(spark, files, DATE_TIMES)), "clean_date_times")


# ---------------------------------------------------------------- conform


def conform_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed fact table."""
    return _written(spark, source_dir, conform.conform_orders(load_orders(spark, source_dir)), "typed_orders")


def conform_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed users dimension."""
    return _written(spark, source_dir, conform.conform_users(load_users(spark, source_dir)), "typed_users")


def conform_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed cards dimension."""
    return _written(spark, source_dir, conform.conform_cards(load_cards(spark, source_dir)), "typed_cards")


def conform_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed stores dimension."""
    return _written(spark, source_dir, conform.conform_stores(load_stores(spark, source_dir)), "typed_stores")


def conform_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed products dimension."""
    return _written(spark, source_dir, conform.conform_products(load_products(spark, source_dir)), "typed_products")


def conform_date_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed sale-times dimension."""
    return _written(spark, source_dir, conform.conform_date_times(load_date_times(spark, source_dir)), "typed_date_times")


# ---------------------------------------------------------------- reports


def stores_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three countries with most stores."""
    return reports.stores_by_country(_star(spark, source_dir))


def stores_by_locality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven localities with most stores."""
    return reports.stores_by_locality(_star(spark, source_dir))


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six best months by revenue."""
    return reports.sales_by_month(_star(spark, source_dir))


def sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web against offline sales."""
    return reports.sales_by_channel(_star(spark, source_dir))


def sales_share_by_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue share per store type."""
    return reports.sales_share_by_store_type(_star(spark, source_dir))


def sales_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best year-months by revenue."""
    return reports.sales_by_year_month(_star(spark, source_dir))


def staff_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff per country."""
    return reports.staff_by_country(_star(spark, source_dir))


def country_sales_by_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per store type in Germany."""
    return reports.country_sales_by_store_type(_star(spark, source_dir))


def sale_gap_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean gap between sales per year, sales in date-text order."""
    return reports.sale_gap_by_year(_star(spark, source_dir))


def sale_gap_by_year_chronological(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean gap between sales per year, sales in time order."""
    return reports.sale_gap_by_year_chronological(_star(spark, source_dir))


def sale_instants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical id and instant of every valid sale-time record."""
    return reports.sale_instants(_star(spark, source_dir))


# ------------------------------------------------------- value dictionaries


def country_code_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw country name and its two-letter code."""
    return lookups.country_code_lookup(_raw(spark, source_dir))


def normalize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw date text of the sources as a date."""
    return lookups.normalize_dates(_raw(spark, source_dir))


def normalize_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw phone number without separators."""
    return lookups.normalize_phone(_raw(spark, source_dir))


def weight_to_kg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw weight text in kilograms with its class."""
    return lookups.weight_to_kg(_raw(spark, source_dir))


def availability_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw product status and its availability flag."""
    return lookups.availability_flag(_raw(spark, source_dir))


def canonical_uuid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw UUID spelling and its canonical form."""
    return lookups.canonical_uuid(_raw(spark, source_dir))


def expiry_format_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw card expiry and whether it is well formed."""
    return lookups.expiry_format_check(_raw(spark, source_dir))


def coordinate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw store longitude and whether it is accepted."""
    return lookups.coordinate_check(_raw(spark, source_dir))


def staff_count_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw staff count and its repaired 16-bit value."""
    return lookups.staff_count_repair(_raw(spark, source_dir))


def profile_max_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest text form of every raw column."""
    return lookups.profile_max_length(_raw(spark, source_dir))


# ------------------------------------------------------------------ checks


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key violations of the typed dimensions."""
    return checks.check_primary_keys(_star(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact foreign-key values with no parent."""
    return checks.check_foreign_keys(_star(spark, source_dir))


def reconcile_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and units by which of their buyer, card, store, product and sale time find a match."""
    return checks.reconcile_order_lines(_star(spark, source_dir))


def quarantine_rejects(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Writes every dropped raw row with its table and first failed rule, then counts them.

    The quarantine table is written as a new published version under
    ``quarantine_dir`` (a new folder in the session's shared checkpoint folder
    when not given), and the counts are read back from what was written.
    """
    target = quarantine_dir or scratch_dir(spark, "quarantine")
    written = tables.replace_table(spark, checks.rejected_rows(_raw(spark, source_dir)), target, "quarantine")
    return checks.count_rejects(written)


def repeated_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order indexes delivered more than once and whether the copies are identical."""
    return checks.repeated_order_rows(read_source(spark, source_dir, "orders_table"))


# --------------------------------------------------------------- analytics


def price_band_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue by product price band (under 5, 5-20, 20-50, 50-100, 100+)."""
    return analytics.price_band_sales(_star(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and revenue share per product category."""
    return analytics.revenue_by_category(_star(spark, source_dir))


def revenue_by_weight_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and units per weight class; products without a usable weight form the null class."""
    return analytics.revenue_by_weight_class(_star(spark, source_dir))


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` products with the highest revenue; ties by product code."""
    return analytics.top_products_by_revenue(_star(spark, source_dir))


def removed_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of products flagged as no longer available, with the last sale date."""
    return analytics.removed_product_sales(_star(spark, source_dir))


def store_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per store and sale year with its change."""
    return analytics.store_revenue_trend(_star(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each product, the ten products that most of its buyers also bought."""
    return analytics.products_bought_together(_star(spark, source_dir))


def card_reuse_by_buyer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers with several cards and cards with several buyers, per country."""
    return analytics.card_reuse_by_buyer(_star(spark, source_dir))


def store_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, units and revenue for every store row; stores without sales show zeros."""
    return analytics.store_sales_summary(_star(spark, source_dir))


def revenue_per_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per staff member of every store with a positive staff count."""
    return analytics.revenue_per_staff(_star(spark, source_dir))


def store_rank_in_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores with sales ranked by revenue within their country; ties share a rank."""
    return analytics.store_rank_in_country(_star(spark, source_dir))


def store_opening_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores and their revenue grouped by opening decade; a null opening date is a group."""
    return analytics.store_opening_cohorts(_star(spark, source_dir))


def sales_rollup_country_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per country and store type, with country subtotals and a grand total."""
    return analytics.sales_rollup_country_type(_star(spark, source_dir))


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar month and its change in percent from the month before."""
    return analytics.monthly_revenue_growth(_star(spark, source_dir))


def daily_revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per sale date and the running total within its calendar year."""
    return analytics.daily_revenue_running_total(_star(spark, source_dir))


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and revenue per ISO day of the week (1 Monday to 7 Sunday)."""
    return analytics.sales_by_weekday(_star(spark, source_dir))


def sales_by_time_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, units and revenue per time-of-day period label, as stored."""
    return analytics.sales_by_time_period(_star(spark, source_dir))


def sales_by_hour_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and units per hour of the day, all dates pooled."""
    return analytics.sales_by_hour_of_day(_star(spark, source_dir))


def revenue_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and units per store country and calendar month; a null country is a group."""
    return analytics.revenue_by_country_month(_star(spark, source_dir))


def new_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers whose first purchase falls in each calendar month."""
    return analytics.new_buyers_by_month(_star(spark, source_dir))


def repeat_buyers_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: distinct buyers, buyers with two or more fact rows, and their share."""
    return analytics.repeat_buyers_by_year(_star(spark, source_dir))


def join_to_first_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average days from joining to first purchase, per buyer country."""
    return analytics.join_to_first_purchase(_star(spark, source_dir))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per buyer: purchases, units, revenue and first and last purchase instants."""
    return analytics.customer_lifetime_value(_star(spark, source_dir))


def sales_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and revenue by the buyer's age band on the sale date."""
    return analytics.sales_by_age_band(_star(spark, source_dir))


def users_by_country_join_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of users per country code and year of joining."""
    return analytics.users_by_country_join_year(_star(spark, source_dir))


def card_provider_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, distinct buyers and revenue per card provider."""
    return analytics.card_provider_mix(_star(spark, source_dir))


def expired_card_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales paid with a card whose expiry month had ended before the sale date, per sale year."""
    return analytics.expired_card_sales(_star(spark, source_dir))


def buyer_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers of each first-purchase year who bought in each later year, and their share."""
    return analytics.buyer_retention_by_cohort(_star(spark, source_dir))


def card_fraud_screen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards used in shops of different countries within one day, for fraud review."""
    return analytics.card_fraud_screen(_star(spark, source_dir))


def same_person_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """User records that share an email address or phone number, directly or through others."""
    return analytics.same_person_groups(_star(spark, source_dir))


# --------------------------------------------------------------- warehouse


def warehouse_dir_for(spark: SparkSession, source_dir: str) -> str:
    """The default warehouse folder for a source folder: fixed per source, in the shared checkpoint folder."""
    tag = hashlib.sha256(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), f"warehouse-{tag}")


def build_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Reads, cleans, types and checks all six sources; publishes the star only if every key holds."""
    return warehouse.build_warehouse(spark, source_dir, warehouse_dir or warehouse_dir_for(spark, source_dir))


def resume_warehouse_load(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Finishes a stopped warehouse build of the same inputs, reusing tables it already wrote."""
    return warehouse.resume_warehouse_load(spark, source_dir, warehouse_dir or warehouse_dir_for(spark, source_dir))


def run_all_reports(
    spark: SparkSession, source_dir: str, reports_dir: str | None = None, warehouse_dir: str | None = None
) -> DataFrame:
    """Runs the nine sales reports and writes each to its own folder.

    With ``warehouse_dir`` the reports read the star that a warehouse build
    last published there; otherwise the typed tables that they read are built from
    the sources and staged once, so the nine reports do not each redo the cleaning.
    """
    if warehouse_dir:
        star = Star.from_warehouse(spark, warehouse_dir)
    else:
        read = ("orders", "stores", "products", "date_times")
        star = warehouse.stage_star(spark, _star(spark, source_dir), scratch_dir(spark, "staged-star"), only=read)
    target = reports_dir or os.path.join(warehouse_dir_for(spark, source_dir), "reports")
    return warehouse.run_all_reports(spark, star, target)


def build_sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes every order line with its buyer, card, store, product and sale time as one wide table."""
    return _written(spark, source_dir, analytics.sales_mart(_star(spark, source_dir)), "sales_mart")


def repair_and_publish_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Sets aside the rows that break a key and publishes the rest of the star; returns row counts per table."""
    return warehouse.publish_repaired(spark, _star(spark, source_dir), warehouse_dir or warehouse_dir_for(spark, source_dir))


def delete_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deletes bulk lines (more than 100 units) from the typed fact; lines with no quantity stay."""
    return _corrected(spark, source_dir, "typed_orders", conform_orders, warehouse.Correction(F.col("product_quantity") > 100))


def update_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repairs continent names of the typed stores where they are upper-cased or padded."""
    continent = F.col("continent")
    repaired = F.initcap(F.lower(F.trim(continent)))
    return _corrected(spark, source_dir, "typed_stores", conform_stores, warehouse.Correction(continent != repaired, "continent", repaired))


def _corrected(spark: SparkSession, source_dir: str, table: str, build: Callable, correction: warehouse.Correction) -> DataFrame:
    """The published table after a correction; it is built from the sources only if there is none yet."""
    root = warehouse_dir_for(spark, source_dir)
    if table not in tables.current_versions(spark, root):
        build(spark, source_dir)
    return warehouse.apply_corrections(spark, root, table, [correction])


def upsert_users(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Merges the typed users into the users dimension by user UUID; the largest index wins."""
    root = warehouse_dir or warehouse_dir_for(spark, source_dir)
    return warehouse.upsert_dimension(spark, _star(spark, source_dir).users, "user_uuid", root, "dim_users")


def upsert_store_details(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Merges the typed stores into the stores dimension by store code; the largest index wins."""
    root = warehouse_dir or warehouse_dir_for(spark, source_dir)
    return warehouse.upsert_dimension(spark, _star(spark, source_dir).stores, "store_code", root, "dim_store_details")


def upsert_products(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Merges the typed products into the products dimension by product code; the largest index wins."""
    root = warehouse_dir or warehouse_dir_for(spark, source_dir)
    return warehouse.upsert_dimension(spark, _star(spark, source_dir).products, "product_code", root, "dim_products")



# --------------------------------------------------------------- streaming


def _stream_root(spark: SparkSession, source_dir: str, name: str) -> str:
    return os.path.join(warehouse_dir_for(spark, source_dir), "streams", name)


def _source_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_stream(spark, exact_glob(table_path(source_dir, name)), RAW_SCHEMAS[name], max_files_per_trigger=1000)


def stream_orders_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams order lines into the typed fact table, then returns the table."""
    root = _stream_root(spark, source_dir, "orders_ingest")
    run_to_end(streams.start_orders_ingest(_source_stream(spark, source_dir, "orders_table"), root))
    return streams.table_result(spark, root)


def stream_date_times_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams valid sale-time records into the typed sale-times table, then returns the table."""
    root = _stream_root(spark, source_dir, "date_times_ingest")
    run_to_end(streams.start_date_times_ingest(_source_stream(spark, source_dir, "date_times"), root))
    return streams.table_result(spark, root)


def stream_date_times_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams sale-time records, quarantining invalid ones; returns quarantined rows per reason."""
    root = _stream_root(spark, source_dir, "date_times_quarantine")
    for q in streams.start_date_times_quarantine(_source_stream(spark, source_dir, "date_times"), root):
        run_to_end(q)
    return streams.quarantine_counts(spark, root)


def stream_dedup_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams order lines, keeping the first line of each index; returns the deduplicated table."""
    root = _stream_root(spark, source_dir, "dedup_orders")
    run_to_end(streams.start_dedup_orders(_source_stream(spark, source_dir, "orders_table"), root))
    return streams.table_result(spark, root)


def stream_store_running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams order lines into running sales and units per raw store code; returns the totals."""
    root = _stream_root(spark, source_dir, "store_running_totals")
    run_to_end(streams.start_store_running_totals(_source_stream(spark, source_dir, "orders_table"), root))
    return streams.store_running_totals_result(spark, root)


def stream_sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams order lines into the running web-against-offline report; returns the report."""
    root = _stream_root(spark, source_dir, "sales_by_channel")
    stream = _source_stream(spark, source_dir, "orders_table")
    star = warehouse.stage_star(spark, _star(spark, source_dir), scratch_dir(spark, "static-dims"), only=("stores",))
    run_to_end(streams.start_sales_by_channel(stream, star, root))
    return streams.sales_by_channel_result(spark, root)


def stream_hourly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams order lines into running revenue per hour of sale time; returns the hours."""
    root = _stream_root(spark, source_dir, "hourly_revenue")
    stream = _source_stream(spark, source_dir, "orders_table")
    star = warehouse.stage_star(
        spark, _star(spark, source_dir), scratch_dir(spark, "static-dims"), only=("products", "date_times")
    )
    run_to_end(streams.start_hourly_revenue(stream, star, root))
    return streams.hourly_revenue_result(spark, root, star)



# ----------------------------------------------- sketches, graphs and models


def approx_distinct_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buyers per calendar month (year and month read as numbers)."""
    return approx.approx_distinct_buyers_by_month(_star(spark, source_dir))


def approx_distinct_products_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct products sold per non-null store code."""
    return approx.approx_distinct_products_by_store(_star(spark, source_dir))


def approx_quantity_quantiles_by_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line quantity per store type."""
    return approx.approx_quantity_quantiles_by_store_type(_star(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose units are at least ``support`` of all units sold, with their unit counts."""
    return approx.approx_top_products(_star(spark, source_dir))


def sale_gap_quantiles_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 95th percentile of the chronological gap between consecutive sales, per year."""
    return approx.sale_gap_quantiles_by_year(_star(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters buyers by recency, frequency and spend with k-means on scaled log features."""
    return models.customer_segments(_star(spark, source_dir))


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue forecast for the ``horizon`` calendar months after the last month with sales."""
    return models.monthly_revenue_forecast(_star(spark, source_dir))


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per product forecast for the month after the last month with sales."""
    return models.product_demand_forecast(_star(spark, source_dir))


def shared_card_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers linked, directly or through others, by paying with the same card."""
    return components.shared_card_groups(_star(spark, source_dir).orders)


# ------------------------------------------------------- mix and basket views


def store_type_mix_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores and staff per country and store type, the web store included."""
    return analytics.store_type_mix_by_country(_star(spark, source_dir))


def date_layout_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per source date column and per date layout that parses them."""
    return lookups.date_layout_mix(_raw(spark, source_dir))


def basket_size_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Baskets per sales channel, with lines and units per basket."""
    return analytics.basket_size_by_channel(_star(spark, source_dir))


__all__ = sorted(
    name
    for name, value in list(globals().items())
    if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_")
)
