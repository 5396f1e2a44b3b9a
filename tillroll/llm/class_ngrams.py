"""Scores texts with a Brown class-based bigram model of a training corpus.

Every word of the corpus is in one class. The chance of a text is the product,
over its words, of the chance of a word's class after the class before, and of
the word within its class; a text begins and ends with an end mark. Both are
smoothed, so no text has a chance of zero.

Classes come from exchange clustering in three steps, from few words to all. First the
most frequent words and groups of words with like endings change classes one after
another, on a table of bounded size. Then some thousands of frequent words choose for
themselves, in sweeps: a word moves to the class that best explains the classes before
and after it, as long as that makes the corpus clearly more likely. For these sweeps each
text is stored once as the numbers of its frequent words. At last every other word of the
corpus chooses its class by the frequent words it was seen beside. What words of like
endings do counts as well, which matters for words seen once or twice.

The most frequent words travel to the texts as a table of bounded size; counts and
classes of all others are looked up by joins. Only a word that the corpus lacks
takes its class from its ending alone: the one of most words that end alike.

Null and empty texts are an end mark only. With an empty corpus every word is as
likely as any other unknown one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import BETWEEN_SPACES, LOWER, mixed, slices, word_table
from tillroll.session import limit_text_batches, stored, working_copies

#: Words with a symbol of their own in the first step, symbols for endings, and classes.
FREQUENT, ENDINGS, CLASSES = 1024, 512, 32
#: Words that choose their classes in sweeps, and words whose counts and classes travel to every task.
SWEPT, CARRIED = 8192, 1 << 19
#: Sweeps end when one adds less than this to the mean log chance of a word.
LEAST_GAIN = 0.01
#: Stands for the end mark among the hashes of words.
END = 0


@dataclass
class Symbols:
    """The most frequent words in order of their hashes. The end mark's symbol is the last."""

    frequent: np.ndarray

    @property
    def end(self) -> int:
        return len(self.frequent) + ENDINGS

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.frequent, hashes)
        known = np.zeros(len(hashes), bool)
        inside = place < len(self.frequent)
        known[inside] = self.frequent[place[inside]] == hashes[inside]
        return np.where(known, place, len(self.frequent) + endings)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, the hash and the ending of every word; an ending is a number for the last three bytes."""
    data, table = word_table(column, BETWEEN_SPACES)
    code = np.zeros(len(table.hash), np.uint64)
    for back in (3, 2, 1):
        at = table.stop - back
        code = code * np.uint64(257) + np.where(at >= table.start, LOWER[data[np.maximum(at, 0)]], 0) if len(data) else code
    return table.text, table.hash, (mixed(code) % np.uint64(ENDINGS)).astype(np.int64)


def _sequences(texts: int, text: np.ndarray, values: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' values in a row, each text followed by ``end``, and where these ends are."""
    counts = np.bincount(text, minlength=texts)
    ends = np.cumsum(counts + 1) - 1
    row = np.full(len(values) + texts, end)
    row[np.arange(len(values)) + text] = values
    return row, ends


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = 20) -> np.ndarray:
    """A class for each symbol, from the counts of their bigrams.

    The most frequent symbols open the classes, the others join them one by one;
    then symbols change classes for as long as that explains the bigrams better.
    """
    order = np.argsort(-(bigrams.sum(0) + bigrams.sum(1)), kind="stable")
    own = np.full(len(bigrams), classes)
    table = np.zeros((classes, classes))
    f = lambda x: x * np.log(np.maximum(x, 1e-300))
    for sweep in range(sweeps):
        moved = 0
        for i, s in enumerate(order):
            a = own[s]
            own[s] = classes
            alone = bigrams[s, s]
            # What goes to and from the symbols placed so far, by their class.
            after, before = (np.bincount(own, x, classes + 1)[:classes] for x in (bigrams[s], bigrams[:, s]))
            if sweep:
                table[a] -= after
                table[:, a] -= before
                table[a, a] -= alone
            if not sweep and i < classes:
                best = i
            else:
                # Neighbours' totals count this symbol wherever it goes.
                rows, columns, within = table.sum(1) + before, table.sum(0) + after, np.diag(table)
                gain = (f(table + after) - f(table)).sum(1) + (f(table + before[:, None]) - f(table)).sum(0)
                gain += f(within + after + before + alone) - f(within + after) - f(within + before) + f(within)
                gain -= f(rows + after.sum() + alone) - f(rows) + f(columns + before.sum() + alone) - f(columns)
                best = int(gain.argmax())
                if sweep and gain[best] <= gain[a] + 1e-9:
                    best = a
            own[s] = best
            table[best] += after
            table[:, best] += before
            table[best, best] += alone
            moved += best != a
        if not moved:
            break
    return own


@dataclass
class Carried:
    """The most frequent words and the end mark in order of their hashes, with their counts and classes."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place in the table, and whether it is there."""
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return place, self.words[place] == hashes

    def classes_of(self, hashes: np.ndarray) -> np.ndarray:
        """-1 for words that aren't carried."""
        place, there = self.find(hashes)
        return np.where(there, self.classes[place], -1)


@dataclass
class ClassModel:
    """What scoring a text needs, but for the words that aren't carried."""

    carried: Carried
    #: Words with fewer occurrences aren't carried.
    least: int
    #: The class of unknown words by their ending.
    by_ending: np.ndarray
    #: log10 of a class after another; of one word's part in its class, before its count; and of one word's part in all words.
    moves: np.ndarray
    part_of_class: np.ndarray
    part_of_all: float
    texts: int
    tokens: int


def class_bigram_scores(docs: DataFrame, id_column: str, text_column: str, corpus: DataFrame) -> DataFrame:
    """For each of ``docs``: ``id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Both scores are log10 chances of the whole text: ``base_score`` of its words
    one by one, ``score`` of the class model. The model learns from the texts of
    ``corpus``, which has the same columns.
    """
    limit_text_batches(docs.sparkSession)
    texts = lambda df: df.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    counts = stored(_word_counts(texts(corpus)), "word-counts")
    model, words = _learn(texts(corpus), counts)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                yield _score_part(part, shared.value)

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _score_rest(batch, shared.value)

    part = "id long, n_tokens long, n_known long, known double, class_part double, rare array<struct<at: int, word: long, guess: int, before: int, after: int>>"
    scored = stored(texts(docs).mapInArrow(score, part).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("r")).select("row", "r.*")
    looked_up = rare.join(words.where(F.col("n") < model.least).select("word", "n", "class"), "word", "left")
    rest = looked_up.groupBy("row").agg(
        F.count("n").alias("more_known"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more"),
        F.sort_array(F.collect_list(F.struct("at", F.coalesce("class", "guess").alias("class"), "before", "after"))).alias("steps"),
    )
    found = rest.mapInArrow(finish, "row long, more_known long, more double, more_class double")
    known = F.col("known") + F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(found, "row", "left").select(
        "id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (known + F.col("n_tokens") * model.part_of_all).alias("base_score"),
        (known + F.col("class_part") + F.coalesce("more_class", F.lit(0.0))).alias("score"),
    )


def _word_counts(corpus: DataFrame) -> DataFrame:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                _, hashes, endings = _words(part.column("text"))
                values, first, times = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(endings[first].astype(np.int32)), pa.array(times)], ["word", "ending", "n"])

    return corpus.mapInArrow(count, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def _learn(corpus: DataFrame, counts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model, and the count and class of every word."""
    # Counts in steps of an eighth of a power of two: a bounded table that tells where to cut.
    steps = counts.groupBy(F.floor(8 * F.log2("n")).alias("step")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).orderBy(F.desc("step")).collect()
    least, carried = 1 << 62, 0
    for r in steps:
        carried += r["words"]
        if carried > CARRIED:
            break
        least = r["least"]
    texts = corpus.count()
    first = stored(_first_classes(corpus, counts, least, texts), "first-classes")
    by_ending = _by_ending(first)
    swept, table = _swept_classes(corpus, first, by_ending)
    words = stored(_chosen(_neighbours(corpus, first, swept), table, by_ending, swept), "word-classes")
    head = _carried(words.where((F.col("n") >= least) | (F.col("word") == END)))
    table = _class_bigrams(corpus, head, words.where((F.col("n") < least) & (F.col("word") != END)))

    sums = words.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    sizes = np.zeros(CLASSES)
    sizes[sums["class"]] = sums["n"] + sums["words"]
    by_ending = _by_ending(words).argmax(1)
    part_of_all = -float(np.log10(sizes.sum() + 1))
    return ClassModel(head, least, by_ending, _moves(table), -np.log10(sizes + 1), part_of_all, texts, int(sums["n"].sum())), words


def _first_classes(corpus: DataFrame, counts: DataFrame, least: int, texts: int) -> DataFrame:
    """``word``, ``ending``, ``n`` and ``class`` of all words and the end mark, from exchange clustering of symbols."""
    # The most frequent words are among those carried.
    top = counts.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(FREQUENT).select("word").toArrow()
    symbols = Symbols(np.sort(top.column("word").to_numpy().view(np.uint64)))
    size = symbols.end + 1
    pairs = _symbol_bigrams(corpus, symbols).toArrow()
    bigrams = np.zeros(size * size)
    bigrams[pairs.column("pair").to_numpy()] = pairs.column("n").to_numpy()
    classes = exchange_classes(bigrams.reshape(size, size))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = classes[symbols.of(batch.column("word").to_numpy().view(np.uint64), batch.column("ending").to_numpy())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.astype(np.int32))], ["word", "ending", "n", "class"])

    schema = "word long, ending int, n long, class int"
    end = corpus.sparkSession.createDataFrame([(END, ENDINGS, texts, int(classes[-1]))], schema)
    return counts.select("word", "ending", "n").mapInArrow(assign, schema).unionByName(end)


def _carried(words: DataFrame) -> Carried:
    head = words.select("word", "n", "class").toArrow()
    hashes, n, classes = (head.column(c).to_numpy() for c in ("word", "n", "class"))
    order = np.argsort(hashes.view(np.uint64))
    return Carried(hashes.view(np.uint64)[order], n[order], classes[order])


def _swept_classes(corpus: DataFrame, first: DataFrame, by_ending: np.ndarray) -> tuple[Carried, np.ndarray]:
    """Classes of the most frequent words after all sweeps, and how often each class follows each among them."""
    end = first.where(F.col("word") == END)
    frequent = first.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(SWEPT).unionByName(end)
    endings = frequent.select("word", "ending").toArrow()
    swept = _carried(frequent)
    ending = np.zeros(len(swept.words), np.int64)
    ending[swept.find(endings.column("word").to_numpy().view(np.uint64))[0]] = endings.column("ending").to_numpy()
    with working_copies(corpus.sparkSession):
        numbers = stored(_numbered_texts(corpus, swept.words), "numbered-texts")
        best, classes = -np.inf, swept.classes.astype(np.int64)
        while True:
            beside = _beside(numbers, classes, int(swept.find(np.array([END], np.uint64))[0][0]))
            table = np.zeros((CLASSES, CLASSES))
            np.add.at(table, classes, beside[:, :CLASSES])
            fit = _mean_log_chance(table)
            if fit > best:
                found = Carried(swept.words, swept.counts, classes), table
            if fit < best + LEAST_GAIN:
                return found
            best = fit
            classes = _best_classes(beside, swept.counts, classes, ending, table, by_ending)


def _numbered_texts(corpus: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Each text as 16-bit numbers: the places of its words and end mark in ``frequent``, which other words are past."""
    shared = corpus.sparkSession.sparkContext.broadcast(frequent)

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Carried(shared.value, shared.value, shared.value)
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                row = _word_row(part)[1:]
                place, there = known.find(row)
                numbers = np.where(there, place, len(known.words)).astype(np.uint16)
                stops = 2 * (np.flatnonzero(row == END) + 1)
                offsets = np.concatenate([[0], stops]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(numbers)])], ["numbers"])

    return corpus.mapInArrow(number, "numbers binary")


def _beside(numbers: DataFrame, classes: np.ndarray, end: int) -> np.ndarray:
    """For each frequent word (row) how often each class stands after and before it."""
    size, places = len(classes), 2 * CLASSES
    shared = numbers.sparkSession.sparkContext.broadcast(np.append(classes, -1))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * places, np.int64)
        for batch in batches:
            texts = [np.frombuffer(t.as_buffer(), np.uint16) for t in batch.column("numbers")]
            row = np.concatenate([[end], *texts]).astype(np.int64)
            own = shared.value[row]
            both = (own[1:] >= 0) & (own[:-1] >= 0)
            before, after = row[:-1][both], row[1:][both]
            total += np.bincount(before * places + own[1:][both], minlength=len(total))
            total += np.bincount(after * places + CLASSES + own[:-1][both], minlength=len(total))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

    found = numbers.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * places)
    table[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return table.reshape(size, places)


def _word_row(part: pa.RecordBatch) -> np.ndarray:
    """The hashes of all texts' words in a row, with the end mark before the first text and after each."""
    text, hashes, _ = _words(part.column("text"))
    row = np.full(len(hashes) + part.num_rows + 1, END, np.uint64)
    row[1 + np.arange(len(hashes)) + text] = hashes
    return row


def _neighbours(corpus: DataFrame, words: DataFrame, carried: Carried) -> DataFrame:
    """For each ``word`` the classes of its neighbours, as far as these are carried: a list of ``place`` and ``n``.

    Places are the classes after the word, then the classes before it. One more place, from
    ``2 * CLASSES`` on, holds the word's own class and ending, and its count.
    """
    shared = corpus.sparkSession.sparkContext.broadcast(carried)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                values, word = np.unique(_word_row(part), return_inverse=True)
                own = shared.value.classes_of(values)[word]
                # Swept words have their classes.
                after, before = (own[1:] >= 0) & (own[:-1] < 0), (own[:-1] >= 0) & (own[1:] < 0)
                keys = np.concatenate([(word[:-1] * 2 * CLASSES + own[1:])[after], (word[1:] * 2 * CLASSES + CLASSES + own[:-1])[before]])
                keys, times = np.unique(keys, return_counts=True)
                hashes = values[keys // (2 * CLASSES)].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array((keys % (2 * CLASSES)).astype(np.int32)), pa.array(times)], ["word", "place", "n"])

    own = words.select("word", (2 * CLASSES + F.col("ending") * CLASSES + F.col("class")).alias("place"), "n")
    counted = corpus.mapInArrow(count, "word long, place int, n long").groupBy("word", "place").agg(F.sum("n").alias("n"))
    return counted.unionByName(own).groupBy("word").agg(F.collect_list(F.struct("place", "n")).alias("near"))


def _by_class(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ending, count and class of each word of ``_neighbours``, and its neighbours as a table with a column for each place."""
    near = batch.column("near")
    row = np.repeat(np.arange(len(near)), np.diff(near.offsets.to_numpy()))
    place, n = (x.to_numpy() for x in near.flatten().flatten())
    own = place >= 2 * CLASSES
    table = np.zeros((len(near), 2 * CLASSES))
    table[row[~own], place[~own]] = n[~own]
    ending, count, kind = (np.zeros(len(near), np.int64) for _ in range(3))
    ending[row[own]], kind[row[own]] = np.divmod(place[own] - 2 * CLASSES, CLASSES)
    count[row[own]] = n[own]
    return ending, count, kind, table


def _class_bigrams(corpus: DataFrame, carried: Carried, others: DataFrame) -> np.ndarray:
    """How often each class follows each, over all neighbouring words.

    Pairs of carried words are counted where they are read. In other pairs, words that aren't
    carried stand by their hashes until two joins with ``others`` tell the classes of the first and the second.
    """
    shared = corpus.sparkSession.sparkContext.broadcast(carried)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**2, np.int64)
        names = ["first", "first_word", "second", "second_word", "n"]
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                row = _word_row(part)
                own = shared.value.classes_of(row).astype(np.int32)
                word = np.where(own < 0, row.view(np.int64), END)
                both = (own[1:] >= 0) & (own[:-1] >= 0)
                total += np.bincount(own[:-1][both] * CLASSES + own[1:][both], minlength=CLASSES**2)
                waiting = [x[~both] for x in (own[:-1], word[:-1], own[1:], word[1:])]
                yield pa.RecordBatch.from_arrays([*map(pa.array, waiting), pa.array(np.ones(len(waiting[0]), np.int64))], names)
        first, second = (x.astype(np.int32) for x in np.divmod(np.arange(CLASSES**2), CLASSES))
        none = np.full(CLASSES**2, END, np.int64)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (first, none, second, none, total))], names)

    pairs = corpus.mapInArrow(count, "first int, first_word long, second int, second_word long, n long")
    with working_copies(corpus.sparkSession):
        for side, keys in (("first", ["first", "second", "second_word"]), ("second", ["first", "second"])):
            pairs = stored(pairs, "class-pairs")
            known = F.col(side) >= 0
            classes = others.select(F.col("word").alias(f"{side}_word"), F.col("class").alias(side))
            found = pairs.where(~known).drop(side).join(classes, f"{side}_word")
            pairs = pairs.where(known).unionByName(found).groupBy(*keys).agg(F.sum("n").alias("n"))
        counted = pairs.collect()
    table = np.zeros((CLASSES, CLASSES))
    for r in counted:
        table[r["first"], r["second"]] = r["n"]
    return table


def _mean_log_chance(table: np.ndarray) -> float:
    """What the classes add to the mean log chance of a word."""
    f = lambda x: (x * np.log(np.maximum(x, 1))).sum()
    return float(f(table) - f(table.sum(0)) - f(table.sum(1))) / max(1.0, table.sum())


def _moves(table: np.ndarray) -> np.ndarray:
    """log10 of the chance of a class (column) after another (row)."""
    alone = (table.sum(0) + 1) / (table.sum() + CLASSES)
    return np.log10((table + 5 * alone) / (table.sum(1, keepdims=True) + 5))


def _by_ending(words: DataFrame) -> np.ndarray:
    """log10 of the chance that a word with an ending (row) is in a class (column)."""
    alike = np.zeros((ENDINGS + 1, CLASSES))
    for r in words.groupBy("ending", "class").agg(F.count(F.lit(1)).alias("words")).collect():
        alike[r["ending"], r["class"]] = r["words"]
    alone = (alike.sum(0) + 1) / (alike.sum() + CLASSES)
    return np.log10((alike + alone) / (alike.sum(1, keepdims=True) + 1))


def _best_classes(beside: np.ndarray, n: np.ndarray, own: np.ndarray, ending: np.ndarray, table: np.ndarray, by_ending: np.ndarray) -> np.ndarray:
    """The most likely class of each word by its neighbours' classes and, where these are few, by its ending."""
    moves, part = _moves(table), -np.log10(table.sum(0) + 1)
    chance = beside[:, :CLASSES] @ moves.T + beside[:, CLASSES:] @ moves + n[:, None] * part + by_ending[ending]
    best, every = chance.argmax(1), np.arange(len(own))
    return np.where(chance[every, best] > chance[every, own] + 1e-9, best, own)


def _chosen(near: DataFrame, table: np.ndarray, by_ending: np.ndarray, swept: Carried) -> DataFrame:
    """All words with their classes: those swept keep theirs, the others choose."""
    shared = near.sparkSession.sparkContext.broadcast(swept)

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ending, n, kind, beside = _by_class(batch)
            known = shared.value.classes_of(batch.column("word").to_numpy().view(np.uint64))
            best = np.where(known >= 0, known, _best_classes(beside, n, kind, ending, table, by_ending))
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(ending.astype(np.int32)), pa.array(n), pa.array(best.astype(np.int32))], ["word", "ending", "n", "class"])

    return near.mapInArrow(choose, "word long, ending int, n long, class int")


def _symbol_bigrams(corpus: DataFrame, symbols: Symbols) -> DataFrame:
    size = symbols.end + 1

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                text, hashes, endings = _words(part.column("text"))
                row, _ = _sequences(part.num_rows, text, symbols.of(hashes, endings), symbols.end)
                total += np.bincount(np.concatenate([[symbols.end], row[:-1]]) * size + row, minlength=size * size)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "n"])

    return corpus.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _score_part(part: pa.RecordBatch, model: ClassModel) -> pa.RecordBatch:
    text, hashes, endings = _words(part.column("text"))
    texts = part.num_rows
    place, carried = model.carried.find(hashes)
    end = int(model.carried.classes_of(np.array([END], np.uint64))[0])
    row, ends = _sequences(texts, text, np.where(carried, model.carried.classes[place], -1), end)
    # Every text ends with the end mark, so the one before stands for the start of the next.
    before = np.concatenate([[end], row[:-1]])
    steps = np.where((row >= 0) & (before >= 0), model.moves[before, row], 0) + np.where(row >= 0, model.part_of_class[row], 0)
    class_part = np.diff(np.concatenate([[0.0], np.cumsum(steps)])[np.concatenate([[0], ends + 1])])

    known = np.bincount(text[carried], np.log10(model.carried.counts[place[carried]] + 1), texts) + np.log10(model.texts + 1)
    # Steps from and to other words wait for their classes.
    at = np.flatnonzero(row < 0)
    waiting = [at, hashes[~carried].view(np.int64), model.by_ending[endings[~carried]], before[at], row[at + 1]]
    kinds = [np.int32, np.int64, np.int32, np.int32, np.int32]
    items = pa.StructArray.from_arrays([pa.array(x.astype(k)) for x, k in zip(waiting, kinds)], ["at", "word", "guess", "before", "after"])
    rare = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[~carried], np.arange(texts + 1)).astype(np.int32)), items)
    n_known = np.bincount(text[carried], minlength=texts) + (model.texts > 0)
    arrays = [part.column("id"), *map(pa.array, (np.bincount(text, minlength=texts) + 1, n_known, known, class_part)), rare]
    return pa.RecordBatch.from_arrays(arrays, ["id", "n_tokens", "n_known", "known", "class_part", "rare"])


def _score_rest(batch: pa.RecordBatch, model: ClassModel) -> pa.RecordBatch:
    """The steps of each text from and to words that aren't carried."""
    steps = batch.column("steps")
    _, own, before, after = (x.to_numpy() for x in steps.flatten().flatten())
    # Where the word before isn't carried either, it is the one before in the list.
    before = np.where(before >= 0, before, np.concatenate([[0], own[:-1]]))
    chance = model.moves[before, own] + model.part_of_class[own] + np.where(after >= 0, model.moves[own, after], 0)
    row = np.repeat(np.arange(len(steps)), np.diff(steps.offsets.to_numpy()))
    more = np.bincount(row, chance, len(steps))
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "more_known", "more")), pa.array(more)], ["row", "more_known", "more", "more_class"])
