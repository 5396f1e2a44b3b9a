"""Versioned Parquet tables under a warehouse folder.

A table is never rewritten in place. Each write goes to a new version folder
(``<root>/<table>/version=<id>``), and a set of versions becomes current by
appending one record per table to the manifest (``<root>/_manifest``) in a
single file. A file appears whole when its write job commits, so readers see
either the previous publication or the new one, never a mix, and a failed
run leaves the published tables as they were. Spark also refuses to
overwrite a table it is reading, which versioning sidesteps.

A version may be made of several folders, their ids joined by ``+``: rows are
added to a large table by publishing its folders and one more. One job at a
time publishes, and a job that changes a table says which version it changed,
so it fails where another job has published that table meanwhile.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.session import delete_written, note_written, written_here

MANIFEST = "_manifest"
PROGRESS = "_progress"

MANIFEST_SCHEMA = StructType(
    [
        StructField("publication", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("version", StringType(), False),
    ]
)

PROGRESS_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("version", StringType(), False),
        StructField("raw_rows", LongType(), True),
        StructField("loaded_rows", LongType(), True),
    ]
)


def new_id() -> str:
    """A sortable, unique id: nanoseconds since the epoch and a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, table: str, version: str) -> str:
    return os.path.join(root, table, f"version={version}")


def read_version(spark: SparkSession, root: str, table: str, version: str) -> DataFrame:
    """The rows of one version, from all its folders; columns that only some have are null elsewhere."""
    folders = [version_path(root, table, v) for v in version.split("+")]
    return spark.read.option("mergeSchema", len(folders) > 1).parquet(*folders)


def try_read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_version(df: DataFrame, root: str, table: str, single_file: bool = False) -> str:
    """Writes ``df`` as a new, unpublished version of ``table``; returns the version id.

    ``single_file`` keeps a small, sorted result in one file in its row order.
    """
    version = new_id()
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").parquet(note_written(version_path(root, table, version)))
    return version


class PublishedMeanwhile(Exception):
    """Another job published a table while this one was changing it."""


#: Seconds that a job waits for another one to finish publishing.
PATIENCE = 60


@contextmanager
def _publishing(spark: SparkSession, root: str) -> Iterator[None]:
    """Lets one job at a time into the block: the one that could create the file ``_publishing``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, "_publishing"))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    until = time.monotonic() + PATIENCE
    while not files.createNewFile(path):
        if time.monotonic() > until:
            raise TimeoutError(f"another job is publishing; if none is running, delete {path}")
        time.sleep(0.2)
    try:
        yield
    finally:
        files.delete(path, False)


def publish(spark: SparkSession, root: str, versions: dict[str, str], replacing: dict[str, str | None] | None = None) -> str:
    """Makes the given table versions current together; returns the publication id.

    ``replacing`` names the versions from which the new ones were made (None: no such
    table yet). If one of them isn't current any more, nothing is published.
    """
    with _publishing(spark, root):
        if replacing:
            current = current_versions(spark, root)
            changed = sorted(t for t, v in replacing.items() if current.get(t) != v)
            if changed:
                raise PublishedMeanwhile(f"published by another job meanwhile: {', '.join(changed)}")
        publication = new_id()
        rows = [(publication, t, v) for t, v in sorted(versions.items())]
        spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, MANIFEST))
    return publication


def current_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """Table name -> its version in the latest publication that names it."""
    manifest = try_read(spark, os.path.join(root, MANIFEST), MANIFEST_SCHEMA)
    if manifest is None:
        return {}
    latest = manifest.groupBy("table_name").agg(F.max_by("version", "publication").alias("version"))
    return {r["table_name"]: r["version"] for r in latest.collect()}


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The published version of ``table``, or None if it was never published."""
    version = current_versions(spark, root).get(table)
    return None if version is None else read_version(spark, root, table, version)


def replace_table(spark: SparkSession, df: DataFrame, root: str, table: str, single_file: bool = False) -> DataFrame:
    """Writes ``df`` as a new version of ``table``, publishes it and returns the written table."""
    version = write_version(df, root, table, single_file)
    publish(spark, root, {table: version})
    return spark.read.parquet(version_path(root, table, version))


def purge_replaced(spark: SparkSession, root: str, keep_seconds: float = 0) -> DataFrame:
    """Deletes the versions that a later publication replaced; returns every version there was.

    One row for each table and version that was published, numbered from 1, with its rows and
    whether it was ``removed``. Folders that the current version still uses stay, and so do
    versions written in the last ``keep_seconds``, for readers that are not done yet. Only
    folders that this process wrote are deleted: older ones are listed with ``removed`` false.
    """
    manifest = try_read(spark, os.path.join(root, MANIFEST), MANIFEST_SCHEMA)
    published = [] if manifest is None else manifest.select("table_name", "version").distinct().orderBy("table_name", "version").collect()
    current = current_versions(spark, root)
    used = {(t, folder) for t, v in current.items() for folder in v.split("+")}
    newest = f"{time.time_ns() - int(keep_seconds * 1e9):020d}"
    found, gone, number = [], set(), {}
    for table, version in published:
        number[table] = number.get(table, 0) + 1
        folders = version.split("+")
        if not all(_exists(spark, version_path(root, table, f)) for f in folders):
            continue
        unused = {(table, f) for f in folders} - used
        removed = bool(unused) and all(f < newest and written_here(version_path(root, t, f)) for t, f in unused)
        found.append((table, number[table], read_version(spark, root, table, version).count(), removed))
        if removed:
            gone |= unused
    for table, folder in gone:
        delete_written(spark, version_path(root, table, folder))
    return spark.createDataFrame(found, "table_name string, version int, rows long, removed boolean")


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def record_progress(spark: SparkSession, root: str, run_id: str, table: str, version: str, raw_rows: int, loaded_rows: int) -> None:
    """Notes that ``table`` of run ``run_id`` is fully written as ``version``."""
    rows = [(run_id, table, version, raw_rows, loaded_rows)]
    path = os.path.join(root, PROGRESS, f"run_id={run_id}", f"table={table}")
    spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def finished_tables(spark: SparkSession, root: str, run_id: str) -> dict[str, tuple[str, int, int]]:
    """Tables run ``run_id`` has finished: name -> (version, raw_rows, loaded_rows)."""
    progress = try_read(spark, os.path.join(root, PROGRESS, f"run_id={run_id}"))
    if progress is None:
        return {}
    done = progress.groupBy("table_name").agg(
        F.max_by(F.struct("version", "raw_rows", "loaded_rows"), "version").alias("p")
    )
    return {r["table_name"]: (r["p"]["version"], r["p"]["raw_rows"], r["p"]["loaded_rows"]) for r in done.collect()}
