"""Prepares a corpus for training: from raw documents to shards.

Each stage is a function of (spark, docs, source_dir) that returns what it keeps.
Its result is written as Parquet before the next stage reads it, so a lost
executor costs part of one stage. ``source_dir`` holds the tables ``labels`` and
``benchmark``. Ids may be null or repeat: a stage numbers its rows, so each row is kept or
dropped for its own text. ``doc_id`` only finds the labels of a document.

All stages but the last return the columns that they were given. Mixing repeats
documents of rare languages; the last stage adds the ``shard``, and
writes each shard from one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import contamination
from tillroll.llm.mixing import fit_domains, mixing_rates
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.quality import fit_quality, quality
from tillroll.llm.queries import LANGUAGE_WEIGHTS
from tillroll.llm.rows import numbered
from tillroll.llm.sharding import shard_tree
from tillroll.session import stored
from tillroll.sources.files import table_path

#: Documents below this chance of being good are dropped.
LEAST_QUALITY = 0.5
SHARD_BYTES = 32 << 20


def _without(docs: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose numbers ``dropped`` has as ``id``. These are stored, so Spark knows how few they are."""
    return docs.join(stored(dropped.select(F.col("id").alias(row)), "dropped-documents"), row, "left_anti").drop(row)


def drop_poor_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps documents that the quality model doesn't reject."""
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    return docs.where(quality("text", fit_quality(docs, "doc_id", "text", labels, "quality")) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles."""
    docs, row = numbered(docs)
    return _without(docs, row, near_duplicate_groups(docs, row, "text").where("not kept"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more are passages of the benchmark."""
    items = spark.read.parquet(table_path(source_dir, "benchmark")).select("item_id", "text")
    docs, row = numbered(docs)
    return _without(docs, row, contamination.find_passages(docs, row, "text", items).where(contamination.is_contaminated()))


def mix_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeats documents so that each language has its weight in tokens; the labelled ones tell the languages apart."""
    labels = spark.read.parquet(table_path(source_dir, "labels")).select("doc_id")
    labelled = docs.select("doc_id", "lang").join(labels, "doc_id", "left_semi")
    model = fit_domains(docs, "doc_id", "text", labelled, "lang", list(LANGUAGE_WEIGHTS))
    docs, row = numbered(docs)
    rates = mixing_rates(docs, row, "text", model, LANGUAGE_WEIGHTS).where("copies <> 1")
    times = stored(rates.select(F.col("id").alias(row), F.col("copies").alias(f"{row}_times")), "document-copies")
    copies = F.array_repeat(F.lit(0), F.coalesce(f"{row}_times", F.lit(1)))
    return docs.join(times, row, "left").withColumn(f"{row}_copy", F.explode(copies)).drop(row, f"{row}_times", f"{row}_copy")


def shard(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Deals the documents into shards of like documents and near-equal bytes. An earlier ``shard`` column is replaced."""
    docs, row = numbered(docs.drop("shard"))
    tree = shard_tree(docs, row, "text", ["n_chars", "lang", "source"], target_bytes=SHARD_BYTES)
    return docs.withColumn("shard", tree.shard(docs, row, "text")).drop(row).repartitionById(tree.shards, F.col("shard"))


STAGES = [
    ("quality classifier", drop_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_languages),
    ("sharding", shard),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
