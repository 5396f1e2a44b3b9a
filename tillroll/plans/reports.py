"""The nine sales reports over the typed star, plus the chronological gap report.

Conventions shared by every report:

* joins are inner equi-joins of the fact with a dimension on its key; every
  fact row counts, repeats included;
* revenue is the exact decimal sum of quantity times price taken to cents,
  rounded half up to two places at the end and shown as a double;
* sorts state their null placement and add the group keys as tie-breakers,
  so a report's order is fully determined.

Plan shape. Products and stores are catalogues, so Spark's size estimate
normally broadcasts them (``spark.sql.autoBroadcastJoinThreshold`` is the size
check; larger catalogues fall back to a sort-merge join). Sale times grow with
the fact, so the fact is first reduced to one row per ``date_uuid`` by a
partial-then-final aggregate, and that aggregate's hash partitioning is reused
by the sort-merge join with the sale-time table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import dates, measures
from tillroll.operators.window import with_next_in_order
from tillroll.plans.star import Star
from tillroll.session import cut_lineage


def priced_lines(star: Star) -> DataFrame:
    """Fact rows that join to a product, with their exact line revenue."""
    products = star.products.select("product_code", "product_price")
    return star.orders.join(products, "product_code").withColumn(
        "revenue", measures.line_revenue(F.col("product_quantity"), F.col("product_price"))
    )


def revenue_by_date_uuid(star: Star) -> DataFrame:
    """Exact revenue, units and line count per sale id, before meeting the sale times."""
    return priced_lines(star).groupBy("date_uuid").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("product_quantity").alias("units"),
        F.count(F.lit(1)).alias("sales"),
    )


def with_sale_times(per_date: DataFrame, star: Star, *columns: str) -> DataFrame:
    """Joins a per-``date_uuid`` table to the sale times, keeping ``columns`` of them."""
    return per_date.join(star.date_times.select("date_uuid", *columns), "date_uuid")


def stores_by_country(star: Star, k: int = 3) -> DataFrame:
    """The ``k`` countries with most stores, the web store included; ties by code."""
    return (
        star.stores.groupBy(F.col("country_code").alias("country"))
        .agg(F.count(F.lit(1)).alias("total_no_stores"))
        .orderBy(F.desc("total_no_stores"), F.asc_nulls_last("country"))
        .limit(k)
    )


def stores_by_locality(star: Star, k: int = 7) -> DataFrame:
    """The ``k`` localities with most stores; ties by locality in binary order."""
    return (
        star.stores.groupBy("locality")
        .agg(F.count(F.lit(1)).alias("total_no_stores"))
        .orderBy(F.desc("total_no_stores"), F.asc_nulls_last("locality"))
        .limit(k)
    )


def sales_by_month(star: Star, k: int = 6) -> DataFrame:
    """The ``k`` months with highest revenue over all years; ties by month text."""
    per_date = revenue_by_date_uuid(star).select("date_uuid", "revenue")
    return (
        with_sale_times(per_date, star, "month")
        .groupBy("month")
        .agg(F.sum("revenue").alias("total"))
        .select(measures.money("total").alias("total_sales"), "month")
        .orderBy(F.desc("total_sales"), F.asc_nulls_last("month"))
        .limit(k)
    )


def sales_by_channel(star: Star) -> DataFrame:
    """Fact rows and units through the web store against offline stores.

    Rows come null first, then ``Web``, then ``offline``: descending without
    regard to case, as a linguistic collation orders them.
    """
    stores = star.stores.select("store_code", measures.sales_channel("store_type").alias("location"))
    return (
        star.orders.join(stores, "store_code")
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("numbers_of_sales"),
            F.sum("product_quantity").cast("long").alias("product_quantity_count"),
        )
        .select("numbers_of_sales", "product_quantity_count", "location")
        .orderBy(F.desc_nulls_first(F.lower("location")))
    )


def _revenue_by_store(star: Star) -> DataFrame:
    """Exact revenue, units and lines per fact store code (fact joined to products)."""
    return priced_lines(star).groupBy("store_code").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("product_quantity").alias("units"),
        F.count(F.lit(1)).alias("sales"),
    )


def sales_share_by_store_type(star: Star) -> DataFrame:
    """Revenue per store type and its percentage of the sum of rounded totals."""
    per_type = (
        _revenue_by_store(star)
        .join(star.stores.select("store_code", "store_type"), "store_code")
        .groupBy("store_type")
        .agg(F.round(F.sum("revenue"), 2).alias("total"))
    )
    # One row per store type: the grand total is a window over these few rows,
    # so the fact is aggregated once.
    grand = F.sum("total").over(Window.partitionBy())
    return (
        per_type.select(
            "store_type",
            F.col("total").cast("double").alias("total_sales"),
            measures.percentage("total", grand).alias("percentage_total"),
        )
        .orderBy(F.desc("total_sales"), F.asc_nulls_last("store_type"))
    )


def sales_by_year_month(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` year-months with highest revenue; ties by year then month text."""
    per_date = revenue_by_date_uuid(star).select("date_uuid", "revenue")
    return (
        with_sale_times(per_date, star, "year", "month")
        .groupBy("year", "month")
        .agg(F.sum("revenue").alias("total"))
        .select(measures.money("total").alias("total_sales"), "year", "month")
        .orderBy(F.desc("total_sales"), F.asc_nulls_last("year"), F.asc_nulls_last("month"))
        .limit(k)
    )


def staff_by_country(star: Star) -> DataFrame:
    """Total staff per country code, largest first."""
    return (
        star.stores.groupBy("country_code")
        .agg(F.sum("staff_numbers").cast("long").alias("total_staff_numbers"))
        .select("total_staff_numbers", "country_code")
        .orderBy(F.desc_nulls_last("total_staff_numbers"), F.asc_nulls_last("country_code"))
    )


def country_sales_by_store_type(star: Star, country: str = "DE") -> DataFrame:
    """Revenue per store type for stores of one country, lowest first."""
    stores = star.stores.filter(F.col("country_code") == country).select("store_code", "store_type", "country_code")
    return (
        _revenue_by_store(star)
        .join(stores, "store_code")
        .groupBy("store_type", "country_code")
        .agg(F.sum("revenue").alias("total"))
        .select(measures.money("total").alias("total_sales"), "store_type", "country_code")
        .orderBy(F.asc("total_sales"), F.asc_nulls_last("store_type"))
    )


# ------------------------------------------------------------- sale gaps


def _gap_summary(keys: DataFrame, order_by: list[str], levels: tuple[int, ...]) -> DataFrame:
    """Gap sums and counts per year from a table of distinct ordered keys.

    ``keys`` has one row per distinct order key with ``c`` tied fact rows, the
    instant ``t`` and the ``year`` text. Tied rows add ``c - 1`` zero gaps; the
    last of them gaps to the next key's instant. The keys are checkpointed
    first: the ordering step reads them twice.
    """
    nxt = with_next_in_order(cut_lineage(keys), order_by, "t", "nxt", levels)
    t, tn = F.col("t"), F.col("nxt.v")
    to_next = F.when(t.isNotNull() & tn.isNotNull(), F.timestamp_diff("SECOND", t, tn))
    return nxt.groupBy("year").agg(
        F.sum(F.coalesce(to_next, F.lit(0))).alias("gap_sum"),
        F.sum(
            F.when(t.isNotNull(), F.col("c") - 1).otherwise(0) + F.when(to_next.isNotNull(), 1).otherwise(0)
        ).alias("gap_count"),
    )


def _format_gaps(summary: DataFrame) -> DataFrame:
    mean = F.when(
        F.col("gap_count") > 0,
        F.round(F.col("gap_sum").cast("decimal(38,6)") / F.col("gap_count").cast("decimal(20,0)"), 6),
    )
    return (
        summary.withColumn("mean", mean)
        .select("year", dates.format_duration("mean").alias("formatted_averages"), "mean")
        .orderBy(F.desc_nulls_first("mean"), F.asc_nulls_last("year"))
        .drop("mean")
    )


def _rows_per_sale_time(star: Star) -> DataFrame:
    per_date = star.orders.groupBy("date_uuid").agg(F.count(F.lit(1)).alias("n"))
    return with_sale_times(per_date, star, "year", "month", "day", "timestamp")


def sale_gap_by_year(star: Star) -> DataFrame:
    """Mean time from each sale to the next, per year, sales ordered by their date texts.

    The order is year, month, day, timestamp compared as text, so month 10
    comes before month 2 and a gap can be negative. Fact rows are first
    collapsed to distinct (year, month, day, timestamp) keys, which bounds the
    per-day window by the distinct times of a day.
    """
    keys = (
        _rows_per_sale_time(star)
        .groupBy("year", "month", "day", "timestamp")
        .agg(F.sum("n").alias("c"))
        .withColumn("t", dates.sale_instant("year", "month", "day", "timestamp"))
    )
    summary = _gap_summary(keys, ["year", "month", "day", "timestamp"], (3, 1))
    return _format_gaps(summary)


def sale_gap_by_year_chronological(star: Star) -> DataFrame:
    """Mean time from each sale to the next in true time order, per year of the earlier sale."""
    keys = (
        _rows_per_sale_time(star)
        .withColumn("t", dates.sale_instant("year", "month", "day", "timestamp"))
        .groupBy("t", "year")
        .agg(F.sum("n").alias("c"))
        .withColumn("_y", F.year("t"))
        .withColumn("_d", F.to_date("t"))
    )
    summary = _gap_summary(keys, ["_y", "_d", "t", "year"], (2, 1))
    return _format_gaps(summary)


def sale_instants(star: Star) -> DataFrame:
    """Each sale-time row with its canonical id and zone-free instant."""
    return star.date_times.select(
        "date_uuid",
        dates.sale_instant("year", "month", "day", "timestamp").alias("sale_at"),
        "time_period",
    )


# The nine standard reports in their published order: name -> function of a Star.
REPORTS = {
    "stores_by_country": stores_by_country,
    "stores_by_locality": stores_by_locality,
    "sales_by_month": sales_by_month,
    "sales_by_channel": sales_by_channel,
    "sales_share_by_store_type": sales_share_by_store_type,
    "sales_by_year_month": sales_by_year_month,
    "staff_by_country": staff_by_country,
    "country_sales_by_store_type": country_sales_by_store_type,
    "sale_gap_by_year": sale_gap_by_year,
}
