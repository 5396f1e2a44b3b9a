"""Streaming sources and sinks shared by the streaming jobs.

Sources are file streams with explicit schemas. Sinks come in two kinds:

* row tables (ingest, deduplication, quarantine) use Spark's file sink in
  append mode, which commits each micro-batch exactly once through its own
  metadata log, so a restarted query neither loses nor repeats rows;
* running aggregates use ``foreachBatch`` in update mode and append each
  batch's changed rows, tagged with the batch id, to a Parquet log.
  ``latest_per_key`` reads the log back as current totals. A batch replayed
  after a failure writes the same rows under the same id again, which the
  read collapses, so the result is exact without deleting anything.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``; lets the file stream source watch a single file or folder."""
    head, tail = os.path.split(path.rstrip("/"))
    return os.path.join(head, f"[{tail[0]}]{tail[1:]}")


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files under ``path`` (a folder, file or glob), typed by ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def append_to_table(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Appends the stream's rows to a Parquet table, exactly once per micro-batch."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_dir)


def append_updates(
    stream: DataFrame, log_dir: str, checkpoint_dir: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Runs an aggregating stream in update mode, appending each batch's changed rows to a log."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(log_dir)

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current value of every key in an update log: its row from the highest batch id."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col("v").getField(c).alias(c) for c in values])


def run_to_end(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query to drain its input, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
