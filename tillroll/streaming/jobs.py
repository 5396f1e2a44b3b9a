"""Streaming jobs over order lines and sale times.

Each ``start_*`` function wires a source stream through the same cleaning and
typing expressions as the batch jobs and starts a query against sinks the
caller names; all of them keep a checkpoint there and resume from it. Each
``*_result`` function reads what the sinks hold.

Joins are stream-static: order lines meet the typed products, stores and sale
times as they stand when each micro-batch runs. Callers should pass those
dimensions staged as files (``plans.warehouse.stage_star``), so a micro-batch
reads them rather than re-cleaning the raw sources. Revenue per hour keeps lines
that find no partner yet, as sale times may arrive later. Other running totals keep their
state in the checkpoint; none of them sets a watermark, because every row
must count however late it arrives, so state grows with the number of keys
(store codes, locations, hours of history), not with the number of rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import measures
from tillroll.plans import conform, load
from tillroll.plans.analytics import sale_calendar
from tillroll.plans.star import Star
from tillroll.session import stored, working_copies
from tillroll.sources.tables import try_read
from tillroll.streaming.sources import append_to_table, append_updates, latest_per_key


def _paths(root: str) -> tuple[str, str]:
    return os.path.join(root, "table"), os.path.join(root, "_checkpoint")


# ------------------------------------------------------------------ ingest


def typed_orders(stream: DataFrame) -> DataFrame:
    """Order lines cleaned and typed exactly as the batch fact is."""
    return conform.conform_orders(load.clean_orders(stream))


def typed_date_times(stream: DataFrame) -> DataFrame:
    """Sale-time records with invalid rows dropped, typed as the batch dimension is."""
    return conform.conform_date_times(load.clean_date_times(stream))


def start_orders_ingest(orders: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Appends typed order lines to the fact table under ``root``."""
    table, checkpoint = _paths(root)
    return append_to_table(typed_orders(orders), table, checkpoint, available_now)


def start_date_times_ingest(date_times: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Appends valid, typed sale-time records to the sale-times table under ``root``."""
    table, checkpoint = _paths(root)
    return append_to_table(typed_date_times(date_times), table, checkpoint, available_now)


def start_date_times_quarantine(date_times: DataFrame, root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Routes invalid sale-time records, with their reason, to a quarantine table; valid ones to the sale-times table.

    Two queries over the same source, each with its own checkpoint, so both
    tables are written exactly once.
    """
    reason = load.date_times_reject_reason(date_times)
    rejects = date_times.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    q_rejects = append_to_table(
        rejects, os.path.join(root, "quarantine"), os.path.join(root, "_checkpoint_quarantine"), available_now
    )
    q_valid = append_to_table(
        typed_date_times(date_times), os.path.join(root, "date_times"), os.path.join(root, "_checkpoint_valid"), available_now
    )
    return [q_rejects, q_valid]


def quarantine_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per reason."""
    return spark.read.parquet(os.path.join(root, "quarantine")).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def start_dedup_orders(orders: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Appends order lines to a table, dropping any line whose index was seen before, across restarts.

    The seen indexes live in the checkpoint's state store; with no event time
    to expire them, the state holds one entry per distinct index.
    """
    table, checkpoint = _paths(root)
    return append_to_table(load.clean_orders(orders).dropDuplicates(["index"]), table, checkpoint, available_now)


def table_result(spark: SparkSession, root: str) -> DataFrame:
    """The rows a row-table stream has committed."""
    return spark.read.parquet(_paths(root)[0])


# ------------------------------------------------------------ running totals


def start_store_running_totals(orders: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Running sales and units per raw store code (exact text, no join)."""
    totals = (
        orders.filter(F.col("store_code").isNotNull())
        .groupBy("store_code")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("product_quantity").alias("units"))
    )
    log, checkpoint = _paths(root)
    return append_updates(totals, log, checkpoint, available_now)


def store_running_totals_result(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(_paths(root)[0]), ["store_code"]).select(
        "store_code", F.col("sales").cast("long"), F.col("units").cast("long")
    )


def start_sales_by_channel(orders: DataFrame, star: Star, root: str, available_now: bool = True) -> StreamingQuery:
    """Running fact rows and units through the web store against offline stores."""
    stores = star.stores.select("store_code", measures.sales_channel("store_type").alias("location"))
    totals = (
        typed_orders(orders)
        .join(stores, "store_code")
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("numbers_of_sales"), F.sum("product_quantity").alias("product_quantity_count"))
    )
    log, checkpoint = _paths(root)
    return append_updates(totals, log, checkpoint, available_now)


def sales_by_channel_result(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_per_key(spark.read.parquet(_paths(root)[0]), ["location"])
    return latest.select(
        F.col("numbers_of_sales").cast("long"), F.col("product_quantity_count").cast("long"), "location"
    )


#: What a line needs to be counted by hour.
_LINE = ["date_uuid", "product_code", "product_quantity"]


def _priced_and_timed(lines: DataFrame, star: Star) -> DataFrame:
    """``lines`` with price and sale time, and ``complete``: whether a product and a sale time were found."""
    products = star.products.select("product_code", "product_price", F.lit(True).alias("priced"))
    instants = sale_calendar(star).select("date_uuid", "sale_at", F.lit(True).alias("timed"))
    found = lines.join(products, "product_code", "left").join(instants, "date_uuid", "left")
    return found.withColumn("complete", F.coalesce(F.col("priced") & F.col("timed"), F.lit(False))).drop("priced", "timed")


def _by_hour(lines: DataFrame) -> DataFrame:
    revenue = F.sum(measures.line_revenue(F.col("product_quantity"), F.col("product_price"))).cast("decimal(38,2)")
    hours = lines.where("complete and sale_at is not null").groupBy(F.window("sale_at", "1 hour").alias("hour"))
    return hours.agg(F.count(F.lit(1)).alias("sales"), F.sum("product_quantity").alias("units"), revenue.alias("revenue"))


def start_hourly_revenue(orders: DataFrame, star: Star, root: str, available_now: bool = True) -> StreamingQuery:
    """Sales, units and exact revenue of each batch per hour of sale time.

    Order lines may arrive before their sale time or product does. Such lines are written
    beside the batch's hours and wait there; ``hourly_revenue_result`` counts them once
    they find both. A batch writes its hours and its waiting lines in one go, and a batch that
    was written already is passed over, so each line counts once whatever is restarted.
    """
    log, checkpoint = _paths(root)

    def add(batch: DataFrame, batch_id: int) -> None:
        written = try_read(batch.sparkSession, log)
        if written is not None and written.where(F.col("batch_id") == batch_id).limit(1).count():
            return
        lines = batch.select(*_LINE, F.monotonically_increasing_id().alias("number"))
        lines = stored(_priced_and_timed(lines, star), "hourly-lines")
        waiting = lines.where("not complete").dropDuplicates(["number"]).select(F.struct(*_LINE).alias("line"))
        both = _by_hour(lines).unionByName(waiting, allowMissingColumns=True)
        both.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(log)

    def add_and_clean(batch: DataFrame, batch_id: int) -> None:
        with working_copies(batch.sparkSession):
            add(batch, batch_id)

    writer = typed_orders(orders).writeStream.option("checkpointLocation", checkpoint).foreachBatch(add_and_clean)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_revenue_result(spark: SparkSession, root: str, star: Star) -> DataFrame:
    """Revenue per hour so far. Lines that waited for their sale time or product count if ``star`` has both."""
    log = spark.read.parquet(_paths(root)[0])
    found = _by_hour(_priced_and_timed(log.where("line is not null").select("line.*"), star))
    totals = log.where("hour is not null").select(found.columns).unionByName(found).groupBy("hour")
    return totals.agg(F.sum("sales").alias("sales"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")).select(
        F.col("hour.start").alias("window_start"),
        F.col("hour.end").alias("window_end"),
        F.col("sales").cast("long"),
        F.col("units").cast("long"),
        measures.money("revenue").alias("total_sales"),
    )
