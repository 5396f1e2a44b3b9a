"""Benchmark passages inside documents, found by a Wu-Manber multi-pattern search over words.

The patterns are all windows of consecutive words of the benchmark items. For
each length of pattern, a shift table tells for every pair of words how far it
is from a pattern's end at least; the search moves ahead by that much, so most
words of clean text are never looked at. Where the shift is zero, the patterns
ending in that pair are tried, and the words themselves are compared.

Documents are searched where they lie, without a shuffle. Only the benchmark
travels, in blocks of bounded size: a larger benchmark means more passes, not
more memory. Every row of the documents comes back, also where ids are null or repeat.

An item with fewer words than a window is one shorter pattern; an item without
words, or with a null text, is none. Null texts have no words. Items that repeat
an id count as one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.groups import runs
from tillroll.llm.words import LETTERS_AND_DIGITS, LOWER, mixed, slices, word_table
from tillroll.session import limit_text_batches, stored

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
FOUND = "id long, n_words long, spans array<struct<start: long, stop: long>>, items array<string>"


def find_passages(docs: DataFrame, id_column: str, text_column: str, items: DataFrame, window: int = 13, block_bytes: int = 4 << 20) -> DataFrame:
    """For each document: ``id``, ``n_words``, ``spans`` of words covered by benchmark windows, and the ``items`` found.

    ``items`` has an id and a text column, in this order. ``spans`` are sorted and apart from each other.
    """
    limit_text_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    items = items.toDF("item", "text").select(F.col("item").cast("string").alias("item"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    block = lambda k: _patterns(items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k), window)
    if blocks == 1:
        return _search(texts, block(0))
    # Ids may be null or repeat, so what the blocks find in a row meets by the row's number.
    numbered = stored(texts.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    rows = numbered.select(F.col("row").alias("id"), "text")
    every = _search(rows, block(0))
    for k in range(1, blocks):
        every = every.unionByName(_search(rows, block(k)))
    merged = every.withColumnRenamed("id", "row").groupBy("row").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )
    return numbered.select("row", "id").join(merged, "row").select("id", "n_words", _apart(F.col("spans")).alias("spans"), "items")


def words_covered() -> Column:
    """How many words the ``spans`` cover."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def is_contaminated() -> Column:
    """True where benchmark windows cover at least a twentieth of the words."""
    return (words_covered() > 0) & (20 * words_covered() >= F.col("n_words"))


def _apart(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap joined."""
    last = lambda done: F.element_at(done, -1)
    join = lambda done, s: F.when(
        (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["stop"] >= s["start"]),
        F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["stop"], s["stop"]).alias("stop"))),
        ),
    ).otherwise(F.concat(done, F.array(s)))
    return F.aggregate(spans, F.slice(spans, 1, 0), join)


@dataclass
class Patterns:
    """All patterns of one length: where each starts among the benchmark's words, in order of their last pair of words."""

    length: int
    starts: np.ndarray
    suffixes: np.ndarray
    shifts: np.ndarray


@dataclass
class Benchmark:
    items: np.ndarray
    hashes: np.ndarray
    words: list[bytes]
    item_of_word: np.ndarray
    patterns: list[Patterns]


def _pairs(hashes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """A code of the last two words up to each end; of the last alone where patterns have one word."""
    code = hashes[ends]
    return code if length == 1 else mixed(hashes[ends - 1] * np.uint64(0x9E3779B97F4A7C15) + code)


def _patterns(items: DataFrame, window: int) -> Benchmark:
    """The search tables of one block of items."""
    rows = items.collect()
    data, table = word_table(pa.array([r["text"] for r in rows], pa.string()), LETTERS_AND_DIGITS)
    bounds = np.searchsorted(table.text, np.arange(len(rows) + 1))
    starts: dict[int, list[np.ndarray]] = {}
    for a, b in zip(bounds, bounds[1:]):
        if length := min(window, int(b - a)):
            starts.setdefault(length, []).append(np.arange(a, b - length + 1))
    patterns = []
    for length, several in sorted(starts.items()):
        first = np.concatenate(several)
        block = min(2, length)
        bits = max(12, int(len(first) * length).bit_length() + 2)
        shifts = np.full(1 << bits, length - block + 1, np.uint8 if length < 256 else np.int64)
        for back in range(length - block, -1, -1):
            shifts[_slot(_pairs(table.hash, first + length - 1 - back, length), bits)] = back
        suffixes = _pairs(table.hash, first + length - 1, length)
        order = np.argsort(suffixes, kind="stable")
        patterns.append(Patterns(length, first[order], suffixes[order], shifts))
    words = [LOWER[data[a:b]].tobytes() for a, b in zip(table.start, table.stop)]
    return Benchmark(np.array([r["item"] for r in rows], object), table.hash, words, table.text, patterns)


def _slot(codes: np.ndarray, bits: int) -> np.ndarray:
    return codes >> np.uint64(64 - bits)


def _search(texts: DataFrame, benchmark: Benchmark) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(benchmark)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _search_part(part, shared.value)

    return texts.mapInArrow(search, FOUND)


def _search_part(part: pa.RecordBatch, benchmark: Benchmark) -> pa.RecordBatch:
    data, table = word_table(part.column("text"), LETTERS_AND_DIGITS)
    counts = np.bincount(table.text, minlength=part.num_rows)
    first_word = np.cumsum(counts) - counts
    covered = np.zeros(len(table.hash) + 1, np.int64)
    pairs = []
    for p in benchmark.patterns:
        ends, starts = _occurrences(table.hash, benchmark.hashes, p)
        begins = ends - p.length + 1
        whole = table.text[begins] == table.text[ends]
        begins, ends, starts = begins[whole], ends[whole], starts[whole]
        same = np.fromiter(
            (
                WORD.findall(LOWER[data[table.start[a] : table.stop[b]]].tobytes()) == benchmark.words[s : s + p.length]
                for a, b, s in zip(begins, ends, starts)
            ),
            bool,
            len(begins),
        )
        np.add.at(covered, begins[same], 1)
        np.add.at(covered, ends[same] + 1, -1)
        pairs.append(np.stack([table.text[begins[same]], benchmark.item_of_word[starts[same]]], 1))
    # A span ends with its text, even where the next text's first words are covered as well.
    inside = np.cumsum(covered[:-1]) > 0
    spans = runs(np.where(inside, table.text, -1))[:-1] if len(inside) else np.zeros(0, np.int64)
    stops = np.append(spans[1:], len(inside))
    spans, stops = spans[inside[spans]], stops[inside[spans]]
    text = table.text[spans]
    span_values = pa.StructArray.from_arrays([pa.array(spans - first_word[text]), pa.array(stops - first_word[text])], ["start", "stop"])
    found = np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), np.int64)
    by_text = np.searchsorted(found[:, 0], np.arange(part.num_rows + 1)).astype(np.int32)
    names: list[str] = []
    offsets = [0]
    for a, b in zip(by_text, by_text[1:]):
        names += sorted({x for x in benchmark.items[found[a:b, 1]] if x is not None}) if b > a else []
        offsets.append(len(names))
    return pa.RecordBatch.from_arrays(
        [
            part.column("id"),
            pa.array(counts),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)), span_values),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(names, pa.string())),
        ],
        ["id", "n_words", "spans", "items"],
    )


def _occurrences(hashes: np.ndarray, known: np.ndarray, p: Patterns, lane: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Last words of likely occurrences, and where the pattern starts; many stretches of the text are searched side by side."""
    none = np.zeros(0, np.int64)
    if len(hashes) < p.length:
        return none, none
    bits = len(p.shifts).bit_length() - 1
    at = np.arange(p.length - 1, len(hashes), lane)
    stop = np.minimum(at + lane, len(hashes))
    ends = []
    while len(at):
        shift = p.shifts[_slot(_pairs(hashes, at, p.length), bits)].astype(np.int64)
        ends.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    end = np.concatenate(ends)
    code = _pairs(hashes, end, p.length)
    low, high = np.searchsorted(p.suffixes, code), np.searchsorted(p.suffixes, code, "right")
    several = high - low
    end = np.repeat(end, several)
    start = p.starts[np.arange(len(end)) - np.repeat(np.cumsum(several) - several - low, several)]
    for back in range(p.length):
        same = hashes[end - back] == known[start + p.length - 1 - back]
        end, start = end[same], start[same]
    return end, start
