"""Corpus jobs over a folder of tables: each takes a session and the folder, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import contamination
from tillroll.llm.class_ngrams import class_bigram_scores
from tillroll.llm.collocations import collocations
from tillroll.llm.exact_duplicates import exact_duplicate_groups
from tillroll.llm.mixing import fit_domains, mixing_rates
from tillroll.llm.near_duplicates import NearDuplicates, near_duplicate_groups
from tillroll.llm.nearest_vectors import nearest_vectors
from tillroll.llm.quality import fit_quality, quality
from tillroll.llm.repeated_lines import SENTENCES, without_repeated_lines
from tillroll.llm.sharding import with_shards
from tillroll.llm.source_audit import source_divergence
from tillroll.sources.files import table_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


#: How much of a mixture each language makes up.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}


def _bucket(n: int):
    """A fixed part of all documents from 0 to ``n`` - 1, by their ids."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(n))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for each document, learned from labels outside the held-out quarter."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, "doc_id", "text", _table(spark, source_dir, "labels").where(_bucket(4) != 2), "quality")
    scores = docs.select("doc_id", (_bucket(4) == 2).alias("held_out"), quality("text", model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of each document, linked by 85 % of their three-word shingles, and whether it stands for the group."""
    docs = _table(spark, source_dir, "documents")
    rule = NearDuplicates(shingle_words=3, percent=85)
    return near_duplicate_groups(docs, "doc_id", "text", rule).withColumnRenamed("id", "doc_id")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in 13-word passages of benchmark items, and of which items."""
    found = contamination.find_passages(
        _table(spark, source_dir, "documents"), "doc_id", "text", _table(spark, source_dir, "benchmark").select("item_id", "text")
    )
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        contamination.words_covered().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every row whose id is divisible by 20."""
    found = nearest_vectors(_table(spark, source_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document, or an earlier part of the same, has already."""
    return without_repeated_lines(_table(spark, source_dir, "documents").select("doc_id", "text"), "doc_id", "text", SENTENCES)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in one of 40 shards of near-equal bytes."""
    docs = _table(spark, source_dir, "documents")
    placed = with_shards(docs, "doc_id", "text", ["n_chars", "lang", "source"], shards=40)
    return placed.withColumnRenamed("id", "doc_id").withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def language_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often to use each document, so that the languages' tokens reach their weights; languages are learned from labelled documents."""
    docs = _table(spark, source_dir, "documents")
    labelled = docs.join(_table(spark, source_dir, "labels").select("doc_id"), "doc_id", "left_semi").select("doc_id", "lang")
    model = fit_domains(docs, "doc_id", "text", labelled, "lang", list(LANGUAGE_WEIGHTS))
    return mixing_rates(docs, "doc_id", "text", model, LANGUAGE_WEIGHTS).withColumnRenamed("id", "doc_id")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log10 chance of each document under a class bigram model of all but the held-out seventh."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    scores = class_bigram_scores(docs, "doc_id", "text", docs.where(_bucket(7) != 2)).withColumnRenamed("id", "doc_id")
    return scores.withColumn("held_out", _bucket(7) == 2)


def identical_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The document that stands for each document's text, whitespace aside, and how many share that text."""
    return exact_duplicate_groups(_table(spark, source_dir, "documents"), "doc_id", "text").withColumnRenamed("id", "doc_id")


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(_table(spark, source_dir, "documents"), "text", "lang")


def source_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each two sources of a language lie apart in their words, and the words that tell each source."""
    return source_divergence(_table(spark, source_dir, "documents"), "text", "lang", "source")
