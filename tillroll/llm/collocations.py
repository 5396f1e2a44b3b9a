"""Phrases whose words belong together, mined from relations of where phrases stand.

The relation of a length holds a row for each place where a frequent phrase of that
length begins, sorted by text and place. Two phrases at neighbouring places of one
piece of text make a phrase that is one word longer, so the next relation is a merge
join of the last one with itself. Its groups are counted, and only what stands in a
frequent group takes part in the next join: a long phrase can't be frequent unless
its parts are.

Texts hold a relation of single words already, in order, so that one isn't written
again. What a join finds is counted by hash first, and only places of promising phrases
are stored, since most phrases are rare. Hashes merely select; all counts in the result
are of the phrases themselves. Frequent and promising phrases reach the tasks as bitmaps
of fixed size. Where one is crowded, more places than needed are stored, and the result
stays the same.

Everything is counted for each language by itself. Texts of a null language count as
``und``; null and empty texts have no words. Each row is a text of its own, whatever
its id, and other columns play no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ranking import first_of_each
from tillroll.llm.words import all_words, mixed, run_breaks, slices, spelled, word_table
from tillroll.session import limit_text_batches, stored

_every = np.arange(256)
#: Sentence marks and line ends part a text into pieces; spaces and tabs part words.
PIECE_ENDS = np.isin(_every, np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
IN_WORD = ~(PIECE_ENDS | (_every == 32) | (_every == 9))
NOT_SPACE = _every != 32

#: Bits of the table that tells tasks which phrases are frequent, and of the hashes that are counted to select phrases.
BITS, COUNTED_BITS = 26, 40
#: Phrases that a task collects before it counts them.
AT_ONCE = 1 << 23


class Places(NamedTuple):
    """Where phrases stand: their text's row and the place in it, in order, and their hashes. ``spell`` gives the chosen ones as text."""

    lang: pa.Array
    row: np.ndarray
    at: np.ndarray
    hash: np.ndarray
    spell: Callable[[np.ndarray], pa.Array]


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of a phrase from those of its parts without the last and without the first word."""
    return mixed(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = _slots(hashes)
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _phrase_hashes(phrases: pa.Array, size: int) -> np.ndarray:
    """Hashes of phrases of ``size`` words each, which single spaces part."""
    hashes, _ = all_words(phrases, NOT_SPACE)
    table = hashes.reshape(-1, size)
    while table.shape[1] > 1:
        table = _joined(table[:, :-1], table[:, 1:])
    return table[:, 0]


def _bitmap(slots: DataFrame) -> np.ndarray:
    """The table of all ``slot`` numbers: 2 ** ``BITS`` bits at any size of the corpus."""
    chunks = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (BITS - 6), np.int64)
    table[chunks.column("at").to_numpy()] = chunks.column("bits").to_numpy()
    return table.view(np.uint8)


def _frequent_bitmap(counts: DataFrame, size: int) -> np.ndarray:
    def slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_slots(_phrase_hashes(batch.column("phrase"), size)))], ["slot"])

    return _bitmap(counts.select("phrase").mapInArrow(slots, "slot long"))


def collocations(docs: DataFrame, text_column: str, lang_column: str, longest: int = 3, least: int = 10, percent: int = 50, first: int = 2000) -> DataFrame:
    """The ``first`` best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Phrases have 2 to ``longest`` words and occur at ``least`` times: ``a``. A phrase is
    judged by the cut that parts it most easily, into a beginning seen ``l`` and a rest
    seen ``r`` times: ``score`` is a million times a * a / (l * r). A phrase inside a
    longer one that makes up ``percent`` of its occurrences is left out. ``n`` is the
    number of all words of the language.
    """
    limit_text_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    words = stored(texts.mapInArrow(_words, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "phrase-words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = [words.where(F.col("n") >= least)]
    relation = texts
    for size in range(2, longest + 1):
        find = _joiner(_shared(texts, _frequent_bitmap(counts[-1], size - 1)), size - 1)
        relation = relation.mapInArrow(_stored_places(find, _promising(relation, find, least)), PLACES)
        if size < longest:
            relation = stored(relation, f"places-{size}")
        found = relation.select("lang", F.explode("phrase").alias("phrase")).groupBy("lang", "phrase").agg(F.count(F.lit(1)).alias("n"))
        counts.append(stored(found.where(F.col("n") >= least), f"phrases-{size}"))
    return _best(counts, totals, percent, first)


def _shared(df: DataFrame, value: np.ndarray):
    return df.sparkSession.sparkContext.broadcast(value)


PLACES = "lang string, at array<int>, phrase array<string>"


def _words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in the texts of each language."""
    for batch in batches:
        for part in slices(batch, "text", 8 << 20):
            data, table = word_table(part.column("text"), IN_WORD)
            coded = spelled(data, table, IN_WORD)
            langs = part.column("lang").dictionary_encode()
            size = max(1, len(coded.dictionary))
            keys, times = np.unique(langs.indices.to_numpy()[table.text].astype(np.int64) * size + coded.indices.to_numpy(), return_counts=True)
            lang, word = langs.dictionary.take(pa.array(keys // size)), coded.dictionary.take(pa.array(keys % size))
            yield pa.RecordBatch.from_arrays([lang, word, pa.array(times)], ["lang", "phrase", "n"])


def _joiner(frequent, size: int) -> Callable[[pa.RecordBatch], Iterator[Places]]:
    """Joins each frequent phrase of ``size`` words with the one that begins a word later."""

    def join(batch: pa.RecordBatch) -> Iterator[Places]:
        if size > 1:
            yield _longer(batch, frequent.value, size)
        else:
            yield from (_pairs(part, frequent.value) for part in slices(batch, "text", 4 << 20))

    return join


def _pairs(part: pa.RecordBatch, frequent: np.ndarray) -> Places:
    data, table = word_table(part.column("text"), IN_WORD)
    known = _contains(frequent, table.hash)
    at = np.flatnonzero(run_breaks(data, table, PIECE_ENDS) & known[1:] & known[:-1])
    row = table.text[at]

    def spell(chosen: np.ndarray) -> pa.Array:
        coded = spelled(data, table, IN_WORD)
        word = coded.indices.to_numpy()
        return _spelled_pairs(coded.dictionary, word[at[chosen]], word[at[chosen] + 1])

    first = np.searchsorted(table.text, np.arange(part.num_rows))
    return Places(part.column("lang"), row, at - first[row], _joined(table.hash[at], table.hash[at + 1]), spell)


def _longer(batch: pa.RecordBatch, frequent: np.ndarray, size: int) -> Places:
    lists = batch.column("phrase")
    coded = lists.flatten().dictionary_encode()
    hashes = _phrase_hashes(coded.dictionary, size)
    phrase, at = coded.indices.to_numpy(), batch.column("at").flatten().to_numpy()
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    own = _contains(frequent, hashes)[phrase]
    i = np.flatnonzero((at[1:] == at[:-1] + 1) & (row[1:] == row[:-1]) & own[1:] & own[:-1])

    def spell(chosen: np.ndarray) -> pa.Array:
        last = pc.replace_substring_regex(coded.dictionary, "^.* ", "")
        return _spelled_pairs(coded.dictionary, phrase[i[chosen]], phrase[i[chosen] + 1], last)

    return Places(batch.column("lang"), row[i], at[i], _joined(hashes[phrase[i]], hashes[phrase[i + 1]]), spell)


def _promising(relation: DataFrame, find: Callable[[pa.RecordBatch], Iterator[Places]], least: int):
    """A bitmap of the hashes that ``least`` or more places have."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for places in find(batch):
                held.append(places.hash >> np.uint64(64 - COUNTED_BITS))
                size += len(held[-1])
                if size >= AT_ONCE:
                    yield from counted(held)
                    held, size = [], 0
        if held:
            yield from counted(held)

    def counted(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        hashes, times = np.unique(np.concatenate(held), return_counts=True)
        for i in range(0, len(hashes), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(hashes[i : i + (1 << 16)].view(np.int64)), pa.array(times[i : i + (1 << 16)])], ["hash", "n"])

    # The tasks have added up their own already, so they meet before Spark adds them.
    hashes = relation.mapInArrow(count, "hash long, n long").repartition("hash").groupBy("hash").agg(F.sum("n").alias("n"))
    return _shared(relation, _bitmap(hashes.where(F.col("n") >= least).select(F.shiftright("hash", COUNTED_BITS - BITS).alias("slot"))))


def _stored_places(find: Callable[[pa.RecordBatch], Iterator[Places]], promising):
    """A row for each text that has promising phrases, with all their places in order."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places in find(batch):
                chosen = np.flatnonzero(_contains(promising.value, places.hash))
                texts, starts = np.unique(places.row[chosen], return_index=True)
                offsets = pa.array(np.append(starts, len(chosen)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, x) for x in (pa.array(places.at[chosen].astype(np.int32)), places.spell(chosen))]
                yield pa.RecordBatch.from_arrays([places.lang.take(pa.array(texts)), *lists], ["lang", "at", "phrase"])

    return rows


def _spelled_pairs(texts: pa.Array, first: np.ndarray, second: np.ndarray, last: pa.Array | None = None) -> pa.Array:
    """``texts[first]`` and the entries ``second`` of ``last``, or else of ``texts``, with a space between; each pair is spelled once."""
    size = max(1, len(texts))
    codes = pa.array(first.astype(np.int64) * size + second).dictionary_encode()
    pairs = codes.dictionary.to_numpy()
    made = pc.binary_join_element_wise(texts.take(pa.array(pairs // size)), (texts if last is None else last).take(pa.array(pairs % size)), " ")
    return made.take(codes.indices)


def _best(counts: list[DataFrame], totals: DataFrame, percent: int, first: int) -> DataFrame:
    every = reduce(DataFrame.unionByName, counts)
    phrases = reduce(DataFrame.unionByName, counts[1:]).select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    words = F.size("words")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), words - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, words).alias("tail"))
    seen = lambda column, count: every.select("lang", F.col("phrase").alias(column), F.col("n").alias(count))
    # Products of two counts pass 64 bits; decimals of 38 digits hold them.
    score = F.expr("cast(1000000 * (cast(a as decimal(16,0)) * cast(a as decimal(16,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0))) as long)")
    scored = cuts.join(seen("head", "l"), ["lang", "head"]).join(seen("tail", "r"), ["lang", "tail"]).withColumn("score", score)
    judged = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Every shorter phrase inside a phrase, with the most frequent phrase around it.
    inner = phrases.where(words > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), words - 1)).alias("size"))
    inner = inner.select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), words - F.col("size") + 1)).alias("start"))
    around = inner.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("around"))
    kept = judged.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < percent * F.col("a"), F.lit(True)))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    return first_of_each(rows, ["lang"], order, first).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
