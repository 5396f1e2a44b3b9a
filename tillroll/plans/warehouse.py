"""Warehouse builds, report publication, row edits and dimension merges.

``build_warehouse`` reads, cleans and types the six sources, writes each
typed table as a new unpublished version, checks primary and foreign keys on
what was written, and publishes the version set only if every check passes.
Each finished table is recorded, so a stopped build started again with the
same run id reuses finished tables instead of redoing them.

A published warehouse is kept up by deliveries of new source rows, by corrections
of one table, by merges into a dimension and by erasure requests. Each publishes a
new version made from the current one, and fails if another job published meanwhile.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tillroll.plans import checks
from tillroll.plans.reports import REPORTS
from tillroll.plans.star import TYPED_NAMES, Cleaned, Raw, Star
from tillroll.session import delete_written, stored, working_copies
from tillroll.sources import tables

BUILD_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("raw_rows", LongType(), False),
        StructField("loaded_rows", LongType(), False),
        StructField("key_violations", LongType(), False),
        StructField("published", BooleanType(), False),
    ]
)

# Source attribute of the star -> raw source name, in build order.
SOURCES = (
    ("orders", "orders_table"),
    ("users", "legacy_users"),
    ("cards", "card_details"),
    ("stores", "store_details"),
    ("products", "products"),
    ("date_times", "date_times"),
)


def run_id_for(raw: Raw) -> str:
    """A run id fixed by the input files: their paths, sizes and modification times.

    Executors hash the files' metadata; the driver gets one row for each source.
    """
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    prints = []
    for attr, _ in SOURCES:
        files = getattr(raw, attr).select(file.alias("file")).distinct()
        prints.append(tuple(files.agg(F.count(F.lit(1)), F.sum(F.col("file").cast("decimal(38,0)"))).first()))
    return hashlib.sha256(repr(prints).encode()).hexdigest()[:16]


@dataclass
class BuildResult:
    run_id: str
    versions: dict[str, str]
    counts: list[tuple]
    published: bool


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_id: str | None = None,
    after_table: Callable[[str], None] | None = None,
    parallel_tables: int = 3,
    bad_values: str = "fail",
) -> DataFrame:
    """Builds and checks the star; publishes it only when every key holds. Returns per-table counts.

    Up to ``parallel_tables`` tables are written at once (Spark runs the jobs
    side by side). Each finished table is recorded under a run id fixed by the
    input files, for ``resume_warehouse_load``; a build itself starts afresh,
    unless it is given the ``run_id`` of a run to go on with. ``after_table`` is called with each table name once it is
    recorded; if it raises, tables not yet started are abandoned.
    ``bad_values="null"`` types a value that does not fit as null instead of
    failing the build.
    """
    result = _build(spark, source_dir, warehouse_dir, run_id, after_table, parallel_tables, bad_values)
    return spark.createDataFrame(result.counts, BUILD_SCHEMA)


def resume_warehouse_load(spark: SparkSession, source_dir: str, warehouse_dir: str, run_id: str | None = None) -> DataFrame:
    """Finishes a stopped build of the same, unchanged files (or runs a fresh one); same output as ``build_warehouse``."""
    return build_warehouse(spark, source_dir, warehouse_dir, run_id or run_id_for(Raw.read(spark, source_dir)))


def _build(spark, source_dir, warehouse_dir, run_id, after_table, parallel_tables=3, bad_values="fail") -> BuildResult:
    raw = Raw.read(spark, source_dir)
    star = Star.of(Cleaned.of(raw, bad_values), bad_values)
    done = dict(tables.finished_tables(spark, warehouse_dir, run_id)) if run_id else {}
    run_id = run_id or run_id_for(raw)

    def write_one(attr: str, name: str) -> tuple[str, int, int]:
        version = tables.write_version(getattr(star, attr), warehouse_dir, name)
        raw_rows = getattr(raw, attr).count()
        loaded_rows = spark.read.parquet(tables.version_path(warehouse_dir, name, version)).count()
        tables.record_progress(spark, warehouse_dir, run_id, name, version, raw_rows, loaded_rows)
        return version, raw_rows, loaded_rows

    todo = [(attr, TYPED_NAMES[source]) for attr, source in SOURCES if TYPED_NAMES[source] not in done]
    for _, name in [(a, TYPED_NAMES[s]) for a, s in SOURCES if TYPED_NAMES[s] in done]:
        if after_table is not None:
            after_table(name)
    if todo:
        pool = ThreadPoolExecutor(max_workers=max(1, min(parallel_tables, len(todo))))
        try:
            futures = {pool.submit(write_one, attr, name): name for attr, name in todo}
            for future in as_completed(futures):
                done[futures[future]] = future.result()
                if after_table is not None:
                    after_table(futures[future])
        finally:
            pool.shutdown(wait=True, cancel_futures=True)

    versions = {name: done[name][0] for name in TYPED_NAMES.values()}
    sizes = {name: (done[name][1], done[name][2]) for name in TYPED_NAMES.values()}
    written = Star(**{attr: _reader(spark, warehouse_dir, TYPED_NAMES[s], versions) for attr, s in SOURCES})
    violations = _violations(written)
    ok = all(v == 0 for v in violations.values())
    if ok and tables.current_versions(spark, warehouse_dir) != versions:
        tables.publish(spark, warehouse_dir, versions)
    counts = [
        (TYPED_NAMES[s], sizes[TYPED_NAMES[s]][0], sizes[TYPED_NAMES[s]][1], violations[TYPED_NAMES[s]], ok)
        for _, s in SOURCES
    ]
    return BuildResult(run_id, versions, counts, ok)


def _reader(spark, root, name, versions):
    return lambda: spark.read.parquet(tables.version_path(root, name, versions[name]))


def _violations(star: Star) -> dict[str, int]:
    """Primary-key violation rows per dimension and dangling fact rows, counted in one job."""
    pk = checks.check_primary_keys(star).groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
    fk = checks.fact_rows_with_dangling_keys(star).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("orders_table").alias("table_name"), "n"
    )
    found = {r["table_name"]: r["n"] for r in pk.unionByName(fk).collect()}
    return {name: int(found.get(name, 0)) for name in TYPED_NAMES.values()}


# ------------------------------------------------------------------ repairs


def publish_repaired(spark: SparkSession, star: Star, warehouse_dir: str) -> DataFrame:
    """Publishes the star without the rows that break a key; returns loaded, published and set-aside rows per table.

    Of dimension rows sharing a key the one with the largest index stays. Rows set
    aside are published beside the star in ``set_aside_rows``, as JSON with their
    table and reason. Nothing is published unless every key of the new version holds.
    """
    with working_copies(spark):
        versions, counts = _publish_repaired(spark, star, warehouse_dir)
    removed = tables.read_version(spark, warehouse_dir, "set_aside_rows", versions["set_aside_rows"])
    aside = {r["table_name"]: r["count"] for r in removed.groupBy("table_name").count().collect()}
    rows = [(name, counts[versions[name]], aside.get(name, 0)) for name in TYPED_NAMES.values()]
    found = [(name, published + set_aside, published, set_aside) for name, published, set_aside in rows]
    return spark.createDataFrame(found, "table_name string, loaded_rows long, published_rows long, set_aside_rows long")


def _publish_repaired(spark: SparkSession, star: Star, warehouse_dir: str) -> tuple[dict[str, str], dict[str, int]]:
    """The published version of each table, and the number of rows of each version."""
    versions: dict[str, str] = {}
    counts: dict[str, int] = {}
    aside: list[DataFrame] = []
    attributes = {TYPED_NAMES[source]: attr for attr, source in SOURCES}
    for name, key in checks.PRIMARY_KEYS.items():
        versions[name], removed = _write_dimension(spark, getattr(star, attributes[name]), warehouse_dir, name, key, counts)
        aside.append(_set_aside(removed, name, _reason(key)))
    dims = {attributes[name]: _reader(spark, warehouse_dir, name, versions) for name in checks.PRIMARY_KEYS}
    # Stored, so that the source is read and typed once.
    lines = stored(star.orders, "typed-orders")
    fact = checks.with_dangling_key(Star(orders=lambda: lines, **dims), reread=True)
    sound = F.col("dangling").isNull()
    versions["orders_table"] = _write_counted(fact.filter(sound).drop("dangling"), warehouse_dir, "orders_table", counts)
    reason = F.concat(F.lit("no parent: "), "dangling")
    aside.append(_set_aside(fact.filter(~sound), "orders_table", reason, "dangling"))
    versions["set_aside_rows"] = tables.write_version(reduce(DataFrame.unionByName, aside), warehouse_dir, "set_aside_rows")

    _check_keys(Star(orders=_reader(spark, warehouse_dir, "orders_table", versions), **dims))
    tables.publish(spark, warehouse_dir, versions)
    return versions, counts


def _write_counted(df: DataFrame, warehouse_dir: str, name: str, counts: dict[str, int]) -> str:
    """Writes ``df`` as a new version of a table, and notes its number of rows, counted on the way, in ``counts``."""
    written = Observation()
    version = tables.write_version(df.observe(written, F.count(F.lit(1)).alias("rows")), warehouse_dir, name)
    counts[version] = written.get["rows"]
    return version


def _write_dimension(
    spark: SparkSession, rows: DataFrame, warehouse_dir: str, name: str, key: str, counts: dict[str, int]
) -> tuple[str, DataFrame]:
    """Writes a dimension with one row for each key; returns its version and the rows that don't stand for their keys.

    Rows are written as they come. Only if a key is null or repeated is the table written again, without those rows.
    """
    version = _write_counted(rows, warehouse_dir, name, counts)
    kept, removed = _one_row_per_key(tables.read_version(spark, warehouse_dir, name, version), name, key)
    if removed.isEmpty():
        return version, removed
    mended = _write_counted(kept, warehouse_dir, name, counts)
    delete_written(spark, tables.version_path(warehouse_dir, name, version))
    return mended, removed


def _one_row_per_key(rows: DataFrame, name: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Dimension rows that stand for their keys, and the others.

    Only keys are shuffled and counted. Rows of null and repeated keys, which are few as a rule, are then compared;
    the others can be read from a stored copy of these rows alone.
    """
    counts = rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("n"))
    broken = stored(counts.where("_key is null or n > 1").select("_key"), "broken-keys")
    same = F.col(key).eqNullSafe(F.col("_key"))
    # Stored, so that a row keeps its number.
    rivals = stored(rows.join(broken, same, "left_semi").withColumn("_row", F.monotonically_increasing_id()), name)
    order = F.struct("index", "_row") if "index" in rows.columns else F.col("_row")
    best = rivals.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max_by("_row", order).alias("_best"))
    marked = rivals.join(best, F.col(key) == F.col("_key"), "left")
    stays = F.coalesce(F.col("_row") == F.col("_best"), F.lit(False))
    kept = rows.join(broken, same, "left_anti").unionByName(marked.where(stays).select(rows.columns))
    return kept, marked.where(~stays).select(rows.columns)


def _check_keys(star: Star) -> None:
    broken = {r["table_name"]: r["broken"] for r in checks.broken_keys(star).collect()}
    if broken:
        raise ValueError(f"rows that break a key remain: {broken}")


def _reason(key: str) -> Column:
    """Why a dimension row that no longer stands for its key was set aside."""
    return F.when(F.col(key).isNull(), "null key").otherwise("repeated key")


def _set_aside(rows: DataFrame, table: str, reason: Column, *without: str) -> DataFrame:
    columns = [F.col(f"`{c}`") for c in rows.columns if c not in without]
    return rows.select(F.lit(table).alias("table_name"), reason.alias("reason"), F.to_json(F.struct(*columns)).alias("row"))


def erase_buyers(spark: SparkSession, star: Star, buyers: DataFrame, warehouse_dir: str) -> DataFrame:
    """Publishes the star's fact, users and cards without the personal data of ``buyers`` (a ``user_uuid`` column).

    Their user rows go, and so do cards that only they paid with. Their order
    lines stay, without buyer and card. Returns the rows before, removed and
    changed of each table. Erasing the same buyers again changes nothing.
    """
    with working_copies(spark):
        return _erase_buyers(spark, star, buyers, warehouse_dir)


def _erase_buyers(spark: SparkSession, star: Star, buyers: DataFrame, warehouse_dir: str) -> DataFrame:
    listed = buyers.select("user_uuid").filter(F.col("user_uuid").isNotNull()).distinct()
    marked = star.orders.join(listed.withColumn("_listed", F.lit(True)), "user_uuid", "left")
    lines = stored(marked.withColumn("_listed", F.coalesce("_listed", F.lit(False))), "marked-orders")
    theirs = lines.groupBy("card_number").agg(F.min("_listed").alias("only")).filter("only").select("card_number")
    blank = [(F.when(~F.col("_listed"), F.col(c)) if c in ("user_uuid", "card_number") else F.col(f"`{c}`")).alias(c) for c in star.orders.columns]
    changed = {
        "orders_table": lines.select(*blank),
        "dim_users": star.users.join(listed, "user_uuid", "left_anti").select(star.users.columns),
        "dim_card_details": star.cards.join(theirs, "card_number", "left_anti").select(star.cards.columns),
    }
    versions = {name: tables.write_version(df, warehouse_dir, name) for name, df in changed.items()}
    tables.publish(spark, warehouse_dir, versions)

    count = F.count(F.lit(1))
    before = {"orders_table": lines, "dim_users": star.users, "dim_card_details": star.cards}
    rows = []
    for name, df in before.items():
        left = spark.read.parquet(tables.version_path(warehouse_dir, name, versions[name])).agg(count).first()[0]
        n = df.agg(count).first()[0]
        rows.append((name, n, n - left, lines.filter("_listed").count() if name == "orders_table" else 0))
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_removed long, rows_changed long")


# ------------------------------------------------------------------ reports


def run_all_reports(spark: SparkSession, star: Star, reports_dir: str) -> DataFrame:
    """Runs the nine sales reports, writes each to its own folder in row order, returns row counts.

    Each report is a small, sorted aggregate, written as one file so that its
    order survives; all nine are published together.
    """
    versions = {name: tables.write_version(fn(star), reports_dir, name, single_file=True) for name, fn in REPORTS.items()}
    tables.publish(spark, reports_dir, versions)
    tables.purge_replaced(spark, reports_dir)
    counts = [
        spark.read.parquet(tables.version_path(reports_dir, name, v)).select(
            F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("rows")
        )
        for name, v in versions.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def stage_star(spark: SparkSession, star: Star, staging_dir: str, only: tuple[str, ...] | None = None) -> Star:
    """Writes typed tables once and returns a star that reads them back.

    Cuts the lineage of the cleaning plans, so several reports (or every
    micro-batch of a stream joined to these tables) do not each redo the
    cleaning. ``only`` names the star attributes to stage; the others stay as
    they were.
    """
    chosen = [(a, s) for a, s in SOURCES if only is None or a in only]
    versions = {TYPED_NAMES[s]: tables.write_version(getattr(star, a), staging_dir, TYPED_NAMES[s]) for a, s in chosen}
    staged = {a: _reader(spark, staging_dir, TYPED_NAMES[s], versions) for a, s in chosen}
    kept = {a: (lambda a=a: getattr(star, a)) for a, _ in SOURCES if a not in staged}
    return Star(**staged, **kept)


# ------------------------------------------------------------------ row edits


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` for which ``condition`` is not true; rows where it is null stay."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def update_where(df: DataFrame, column: str, value: Column, condition: Column | None = None) -> DataFrame:
    """``df`` with ``column`` set to ``value`` where ``condition`` is true (every row when it is None).

    The column keeps its type; other columns and rows are unchanged.
    """
    current = F.col(f"`{column}`")
    new = value.cast(df.schema[column].dataType)
    updated = new if condition is None else F.when(F.coalesce(condition, F.lit(False)), new).otherwise(current)
    return df.select(*[updated.alias(c) if c == column else F.col(f"`{c}`") for c in df.columns])


@dataclass(frozen=True)
class Correction:
    """Sets ``column`` to ``value`` where ``where`` is true, or deletes these rows if no column is named."""

    where: Column
    column: str | None = None
    value: Column | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        return delete_where(df, self.where) if self.column is None else update_where(df, self.column, self.value, self.where)


def apply_corrections(spark: SparkSession, warehouse_dir: str, table: str, corrections: list[Correction]) -> DataFrame:
    """Publishes each correction of a published table before the next one starts; returns the table after the last.

    If another job publishes the table while a correction runs, that correction is
    refused (``tables.PublishedMeanwhile``). It then leaves nothing behind, and those before it last.
    """
    for correction in corrections:
        edit_table(spark, warehouse_dir, table, correction.apply)
    return tables.read_current(spark, warehouse_dir, table)


def edit_table(spark: SparkSession, warehouse_dir: str, table: str, edit: Callable[[DataFrame], DataFrame]) -> None:
    """Publishes what ``edit`` makes of a published table, unless another job has published it meanwhile."""
    version = tables.current_versions(spark, warehouse_dir).get(table)
    if version is None:
        raise ValueError(f"{table} has not been published under {warehouse_dir}")
    edited = tables.write_version(edit(tables.read_version(spark, warehouse_dir, table, version)), warehouse_dir, table)
    try:
        tables.publish(spark, warehouse_dir, {table: edited}, replacing={table: version})
    except tables.PublishedMeanwhile:
        delete_written(spark, tables.version_path(warehouse_dir, table, edited))
        raise


# ------------------------------------------------------------------ deliveries


def refresh_warehouse(spark: SparkSession, star: Star, warehouse_dir: str, delivery: str) -> DataFrame:
    """Adds a delivery of new source rows to the published warehouse; returns published and set-aside rows per table.

    ``star`` holds the rows of this delivery only, cleaned and typed. Of all dimension rows
    delivered so far with one key, the one with the largest index is published. Order lines
    whose keys find no dimension row wait in ``waiting_lines``, and are published with the
    first delivery that completes them. Published order lines are never written again: a
    delivery adds a folder with its own. A dimension without new rows keeps its version. A ``delivery`` that was applied already changes nothing.
    """
    with working_copies(spark):
        current, counts = tables.current_versions(spark, warehouse_dir), {}
        applied = tables.read_current(spark, warehouse_dir, "deliveries")
        if applied is None or not applied.where(F.col("delivery") == delivery).count():
            counts = _add_delivery(spark, star, warehouse_dir, delivery, current)
        return _delivered_rows(spark, warehouse_dir, counts)


def _add_delivery(spark: SparkSession, star: Star, warehouse_dir: str, delivery: str, current: dict[str, str]) -> dict[str, int]:
    """Publishes the warehouse with a delivery; returns the number of rows of each version written for it."""
    counts: dict[str, int] = {}
    added: dict[str, str] = {}
    published = lambda name: tables.read_version(spark, warehouse_dir, name, current[name]) if name in current else None
    attributes = {TYPED_NAMES[source]: attr for attr, source in SOURCES}
    aside = []
    for name, key in checks.PRIMARY_KEYS.items():
        rows, before = getattr(star, attributes[name]), published(name)
        if before is not None and rows.isEmpty():
            added[name] = current[name]
            continue
        rows = rows if before is None else before.unionByName(rows, allowMissingColumns=True)
        added[name], removed = _write_dimension(spark, rows, warehouse_dir, name, key, counts)
        aside.append(_set_aside(removed, name, _reason(key)))
    dims = {attributes[name]: _reader(spark, warehouse_dir, name, added) for name in checks.PRIMARY_KEYS}

    waiting = published("waiting_lines")
    lines = star.orders if waiting is None else star.orders.unionByName(waiting, allowMissingColumns=True)
    # Stored, so that the delivery is read and typed once.
    lines = stored(lines, "typed-orders")
    marked = checks.with_dangling_key(Star(orders=lambda: lines, **dims), reread=True)
    sound = F.col("dangling").isNull()
    added["waiting_lines"] = _write_counted(marked.filter(~sound).drop("dangling"), warehouse_dir, "waiting_lines", counts)
    growing = {
        "orders_table": marked.filter(sound).drop("dangling"),
        "deliveries": spark.createDataFrame([(delivery,)], "delivery string"),
    }
    if aside:
        growing["set_aside_rows"] = reduce(DataFrame.unionByName, aside)
    new = {name: _write_counted(df, warehouse_dir, name, counts) for name, df in growing.items()}

    # Lines published before keep their parents, as a key once held stays held.
    _check_keys(Star(orders=_reader(spark, warehouse_dir, "orders_table", new), **dims))
    added |= {name: f"{current[name]}+{version}" if name in current else version for name, version in new.items()}
    tables.publish(spark, warehouse_dir, added, replacing={name: current.get(name) for name in added})
    return counts


def _delivered_rows(spark: SparkSession, warehouse_dir: str, counts: dict[str, int]) -> DataFrame:
    """Published and set-aside rows per table; ``counts`` has the rows of versions that needn't be counted again."""
    current = tables.current_versions(spark, warehouse_dir)
    count = lambda name, version: counts[version] if version in counts else tables.read_version(spark, warehouse_dir, name, version).count()
    rows = lambda name: sum(count(name, version) for version in current[name].split("+"))
    removed = tables.read_version(spark, warehouse_dir, "set_aside_rows", current["set_aside_rows"])
    aside = {r["table_name"]: r["count"] for r in removed.groupBy("table_name").count().collect()}
    aside["orders_table"] = rows("waiting_lines")
    published = [(name, rows(name), aside.get(name, 0)) for name in TYPED_NAMES.values()]
    return spark.createDataFrame(published, "table_name string, published_rows long, set_aside_rows long")


# ------------------------------------------------------------------ merges


def latest_per_key(df: DataFrame, key: str, order: str = "index") -> DataFrame:
    """One row per non-null ``key``: the row with the largest ``order`` value.

    Uses ``max_by`` over a struct of the row, which aggregates partially on
    each task, so a key held by a third of all rows does not land whole in
    one task.
    """
    others = [c for c in df.columns if c != key]
    picked = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in others]), F.struct(F.col(order), *[F.col(f"`{c}`") for c in others if c != order])).alias("r"))
    )
    return picked.select(key, *[F.col("r").getField(c).alias(c) for c in others])


def merge_by_key(existing: DataFrame | None, incoming: DataFrame, key: str, order: str = "index") -> DataFrame:
    """Upsert: of all existing and incoming rows of a key, the one with the largest ``order`` stays.

    So neither merging an input again nor merging an older one later changes the table.
    """
    return latest_per_key(incoming if existing is None else existing.unionByName(incoming, allowMissingColumns=True), key, order)


def upsert_dimension(spark: SparkSession, incoming: DataFrame, key: str, warehouse_dir: str, table: str) -> DataFrame:
    """Merges ``incoming`` into the published ``table`` (created when missing) and publishes the result."""
    version = tables.current_versions(spark, warehouse_dir).get(table)
    existing = None if version is None else tables.read_version(spark, warehouse_dir, table, version)
    merged = tables.write_version(merge_by_key(existing, incoming, key), warehouse_dir, table)
    tables.publish(spark, warehouse_dir, {table: merged}, replacing={table: version})
    return tables.read_version(spark, warehouse_dir, table, merged)
