"""How far the sources of each language lie apart in the words they use.

Each source has a smoothed chance for each term. Two sources are as far apart as these
chances differ, summed over all terms. A chance depends only on how often the term
occurs in the source, its level. So terms need not be compared one by one: a matrix has
a row for each term and an indicator column for each source and level, and its product
with its own transpose tells how many terms have level i in one source and j in the
other. These joint tables, priced with the differences of the two levels' chances, are
the distances.

The product is built from blocks of terms, which may lie in any task: each block's joint
tables are exact whole numbers and are priced where they are made, so only one number for
each pair of sources leaves a task. Terms are taken in order of frequency, since rare terms
share few levels; a block with too many columns is halved. Many sources are taken in blocks
as well.

The list of sources goes to every task. The report has a row for each two sources of a
language, so that list stays small beside it.

Null texts, languages and sources count as empty ones. Every row is a document of its own,
whatever its id, and other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ranking import first_of_each
from tillroll.llm.words import slices, spelled, word_table
from tillroll.session import limit_text_batches, stored

_every = np.arange(256)
#: Terms are runs of letters; whatever lies beyond ASCII counts as a letter.
LETTERS = (_every >= 128) | ((_every >= 65) & (_every <= 90)) | ((_every >= 97) & (_every <= 122))

#: Chances are whole numbers of billionths. Each term counts as seen this often more.
UNIT, MORE = 1_000_000_000, 5
#: Indicator columns and sources of one block product.
COLUMNS, SOURCES = 1024, 32
#: Terms that a task multiplies at once. Counts up to here are exact as 32-bit floats.
TERMS = 4096
#: Numbers that a task holds of a table of terms or of distances.
CELLS = 1 << 22


def source_divergence(docs: DataFrame, text_column: str, lang_column: str, source_column: str, least: int = 30, first: int = 50) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, in billionths.

    Rows of part ``pair`` hold the distance to each other source of the language. Those of
    part ``term`` hold the ``first`` terms that the source uses more than its language does.
    Only terms in ``least`` documents of the language count.
    """
    limit_text_batches(docs.sparkSession)
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    texts = docs.select(filled(lang_column).alias("lang"), filled(source_column).alias("source"), F.col(text_column).alias("text"))
    seen = texts.mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
    cells = seen.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # A row for each term, with its count in each source that has it.
    rows = cells.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    terms = stored(rows.where(F.col("docs") >= least).drop("docs"), "source-terms")

    langs = terms.groupBy("lang").agg(F.sum("total").alias("lang_n"), F.count(F.lit(1)).alias("terms"))
    sums = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    groups = texts.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.na.fill(0), "source-sizes")
    return _pairs(terms, groups).unionByName(_telling_terms(terms, groups, first))


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs in the texts of each language and source, and in how many of them."""
    for batch in batches:
        for part in slices(batch, "text", 8 << 20):
            data, table = word_table(part.column("text"), LETTERS)
            coded = spelled(data, table, LETTERS)
            size = max(1, len(coded.dictionary))
            in_text, n = np.unique(table.text * size + coded.indices.to_numpy(), return_counts=True)
            names = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"])
            pairs, group = _numbered(names)
            keys, place = np.unique(group[in_text // size] * size + in_text % size, return_inverse=True)
            group, term = pairs.take(pa.array(keys // size)), coded.dictionary.take(pa.array(keys % size))
            counts = [pa.array(np.bincount(place, w, len(keys)).astype(np.int64)) for w in (n, None)]
            yield pa.RecordBatch.from_arrays([*group.flatten(), term, *counts], ["lang", "source", "term", "n", "docs"])


def _numbered(names: pa.StructArray) -> tuple[pa.StructArray, np.ndarray]:
    """The distinct entries, and the number of each row's entry among them."""
    lang, source = (c.dictionary_encode() for c in names.flatten())
    size = max(1, len(source.dictionary))
    keys, first, number = np.unique(lang.indices.to_numpy().astype(np.int64) * size + source.indices.to_numpy(), return_index=True, return_inverse=True)
    return names.take(pa.array(first)), number


def _chance(count: str, total: str) -> F.Column:
    """The smoothed chance of a term seen ``count`` times among ``total``, in billionths; exact at any size."""
    return F.expr(f"1 + cast({UNIT} * cast({count} + {MORE} as decimal(20,0)) div cast({total} + {MORE} * terms as decimal(20,0)) as long)")


def _telling_terms(terms: DataFrame, groups: DataFrame, first: int) -> DataFrame:
    cells = terms.select("lang", "term", "total", F.explode("counts").alias("c")).select("lang", "term", "total", "c.source", F.col("c.n").alias("count"))
    over = cells.join(groups, ["lang", "source"]).withColumn("value", _chance("count", "n") - _chance("total", "lang_n"))
    best = over.where(F.col("value") > 0).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    return first_of_each(best, ["lang", "source"], [F.desc("value"), "item"], first)


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    sizes = groups.orderBy("lang", "source").toPandas()
    tables = {lang: (list(t["source"]), t["n"].to_numpy(np.int64), int(t["terms"].iloc[0])) for lang, t in sizes.groupby("lang")}
    shared = terms.sparkSession.sparkContext.broadcast(tables)

    def distances(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                sources, n, kept = shared.value[lang]
                own = np.flatnonzero(langs.indices.to_numpy() == number)
                terms_at_once = max(1, min(TERMS, CELLS // len(sources)))
                for i in range(0, len(own), terms_at_once):
                    counts = _dense(batch.column("counts").take(pa.array(own[i : i + terms_at_once])), sources)
                    for one, other, found in _block_distances(counts, n + MORE * kept):
                        key = lang, one, other
                        sums[key] = sums[key] + found if key in sums else found
                        if len(sums) * SOURCES**2 > CELLS:
                            yield from (block_rows(*k, v) for k, v in sums.items())
                            sums = {}
        yield from (block_rows(*k, v) for k, v in sums.items())

    def block_rows(lang: str, one: int, other: int, found: np.ndarray) -> pa.RecordBatch:
        names = pa.array(shared.value[lang][0], pa.string())
        i, j = (x.ravel() for x in np.indices(found.shape))
        columns = [pa.array([lang] * len(i), pa.string()), names.take(pa.array(i + one)), names.take(pa.array(j + other)), pa.array(found.ravel())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    # Terms of like frequency come together, from whatever part of the table.
    parts = 1 + int(sum(kept for _, _, kept in tables.values())) // TERMS
    rows = terms.repartition(parts, "term").sortWithinPartitions("lang", "total").select("lang", "counts")
    half = rows.mapInArrow(distances, "lang string, source string, item string, value long").where("source <> item")
    found = half.unionByName(half.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    # Pairs of languages without terms are no distance apart.
    names = groups.select("lang", "source")
    every = names.join(names.withColumnRenamed("source", "item"), "lang").where("source <> item").withColumn("value", F.lit(0).cast("long"))
    value = found.unionByName(every).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    rows = value.select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return first_of_each(rows, ["lang", "source"], [F.desc("value"), "item"], (1 << 31) - 1)


def _dense(counts: pa.ListArray, sources: list[str]) -> np.ndarray:
    """Each term's count in each source, zeros included."""
    cells = counts.flatten()
    names = cells.field("source").dictionary_encode()
    place = {s: i for i, s in enumerate(sources)}
    column = np.array([place[s] for s in names.dictionary.to_pylist()], np.int64)
    table = np.zeros((len(counts), len(sources)), np.int64)
    row = np.repeat(np.arange(len(counts)), np.diff(counts.offsets.to_numpy()))
    table[row, column[names.indices.to_numpy()]] = cells.field("n").to_numpy()
    return table


def _levels(counts: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indicator columns of each source's levels, each column's price, and where each source's columns start."""
    columns, prices, starts = [], [], [0]
    for count, total in zip(counts.T, totals):
        level, own = np.unique(count, return_inverse=True)
        table = np.zeros((len(count), len(level)), np.float32)
        table[np.arange(len(count)), own] = 1
        columns.append(table)
        prices += [1 + UNIT * (int(c) + MORE) // int(total) for c in level]
        starts.append(starts[-1] + len(level))
    return np.concatenate(columns, 1), np.array(prices, np.int64), np.array(starts[:-1])


def _block_distances(counts: np.ndarray, totals: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """What the terms (rows) add to the distances between two blocks of sources (columns), which start at the numbers given.

    Each two sources come once: those of one block with the smaller number first.
    """
    blocks = range(0, counts.shape[1], SOURCES)
    widest = max(sum(len(np.unique(c)) for c in counts[:, b : b + SOURCES].T) for b in blocks)
    if widest > COLUMNS and len(counts) > 1:
        half = len(counts) // 2
        yield from _block_distances(counts[:half], totals)
        yield from _block_distances(counts[half:], totals)
        return
    for i in blocks:
        left, left_price, left_start = _levels(counts[:, i : i + SOURCES], totals[i : i + SOURCES])
        for j in blocks[i // SOURCES :]:
            right, right_price, right_start = (left, left_price, left_start) if i == j else _levels(counts[:, j : j + SOURCES], totals[j : j + SOURCES])
            joint = (left.T @ right).astype(np.int64)
            priced = joint * np.abs(left_price[:, None] - right_price)
            sums = np.add.reduceat(np.add.reduceat(priced, left_start, 0), right_start, 1)
            yield i, j, np.triu(sums, 1) if i == j else sums
