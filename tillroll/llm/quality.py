"""Text quality by a generalised additive model with pairwise interactions.

Each document becomes a dozen numbers: its length, the mix of its characters,
and how often words, runs of words and neighbours repeat. For every feature the
model holds a table with one value for each bin, and for a few pairs of features
a table with one value for each pair of bins. A score is the sum of the values
looked up, so every decision can be read from the tables.

The tables are learned by cyclic boosting: round after round, each feature in
turn gets a small step from a shallow tree over its own bins, then the pairs in
which most is left to explain get theirs.

The model is fitted on the labelled rows, or on a sample of ``MOST_LABELLED`` of
them; scoring reads each text where it lies. Null and empty texts are scored like
any other, by features that are all zero. Without labels every score is a half.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import BETWEEN_SPACES, shingles, slices, text_bytes, words
from tillroll.session import limit_text_batches

#: Labelled rows that a model is fitted on at most, chosen by a hash of their ids.
MOST_LABELLED = 20_000

_byte = np.arange(256)
_CAPITALS = (_byte >= 65) & (_byte <= 90)
_DIGITS = (_byte >= 48) & (_byte <= 57)
_SPACES = ~BETWEEN_SPACES
_STOPS = np.isin(_byte, np.frombuffer(b".,;:?'\"-()", np.uint8))
_SYMBOLS = (_byte < 128) & ~_SPACES & ~_STOPS & ~_DIGITS & ~_CAPITALS & ~((_byte >= 97) & (_byte <= 122))

FEATURES = [
    "length", "words", "word_length", "capitals", "digits", "symbols", "stops", "spaces", "line_ends", "distinct_words", "distinct_runs", "same_as_last_word",
]


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text."""
    data, offsets = text_bytes(column)
    size = np.diff(offsets)
    n_words, distinct, runs_of, distinct_runs, same = np.zeros((5, len(size)))
    hashes, counts = [np.zeros(0, np.uint64)], np.zeros(len(size), np.int64)
    for piece in words(data, offsets, BETWEEN_SPACES):
        hashes.append(piece.hash)
        counts += np.bincount(piece.text, minlength=len(size))
    every, ends = np.concatenate(hashes), np.concatenate([[0], np.cumsum(counts)])
    for i in np.flatnonzero(counts):
        own = every[ends[i] : ends[i + 1]]
        runs = shingles(own, 3)
        n_words[i], distinct[i], runs_of[i], distinct_runs[i] = len(own), len(np.unique(own)), len(runs), len(np.unique(runs))
        same[i] = np.count_nonzero(own[1:] == own[:-1])

    filled = np.flatnonzero(size)

    def share(kind: np.ndarray) -> np.ndarray:
        found = np.zeros(len(size))
        if len(filled):
            found[filled] = np.add.reduceat(kind[data], offsets[:-1][filled], dtype=np.int64) / size[filled]
        return found

    per = lambda part, whole: part / np.maximum(whole, 1)
    spaces = share(_SPACES)
    return np.stack(
        [
            np.log1p(size), np.log1p(n_words), per(size * (1 - spaces), n_words), share(_CAPITALS), share(_DIGITS), share(_SYMBOLS), share(_STOPS),
            spaces, share(_byte == 10), per(distinct, n_words), per(distinct_runs, runs_of), per(same, n_words),
        ],
        axis=1,
    )


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2, ridge: float = 1.0) -> np.ndarray:
    """The step for each bin from a tree that cuts ordered bins ``depth`` levels deep."""
    g, h = gradient.cumsum(), weight.cumsum()
    step = np.full(len(gradient), g[-1] / (h[-1] + ridge))
    if depth and len(gradient) > 1:
        gain = g[:-1] ** 2 / (h[:-1] + ridge) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + ridge)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g[-1] ** 2 / (h[-1] + ridge) + 1e-9:
            step[:cut] = _tree(gradient[:cut], weight[:cut], depth - 1, ridge)
            step[cut:] = _tree(gradient[cut:], weight[cut:], depth - 1, ridge)
    return step


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """The step for each pair of bins from the best cut of both features at once, and its gain."""
    g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    a, b = np.arange(1, gradient.shape[0]), np.arange(1, gradient.shape[1])
    quarters = lambda s: (s[np.ix_(a, b)], s[a, -1][:, None] - s[np.ix_(a, b)], s[-1, b] - s[np.ix_(a, b)], s[-1, -1] - s[a, -1][:, None] - s[-1, b] + s[np.ix_(a, b)])
    steps = [x / (y + ridge) for x, y in zip(quarters(g), quarters(h))]
    gain = sum(x * s for x, s in zip(quarters(g), steps))
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    step = np.empty_like(gradient)
    step[: i + 1, : j + 1], step[: i + 1, j + 1 :], step[i + 1 :, : j + 1], step[i + 1 :, j + 1 :] = (s[i, j] for s in steps)
    return step, float(gain[i, j] - g[-1, -1] ** 2 / (h[-1, -1] + ridge))


def _chance(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


@dataclass
class AdditiveModel:
    """Cuts between the bins of each feature, and the tables of features and of pairs."""

    start: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_cuts: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.1, bins: int = 64, pair_bins: int = 12, pairs: int = 8) -> AdditiveModel:
        if not len(labels):
            return cls()
        split = lambda n: [np.unique(np.quantile(x, np.linspace(0, 1, n + 1)[1:-1])) for x in features.T]
        good = (labels.sum() + 0.5) / (len(labels) + 1)
        model = cls(float(np.log(good / (1 - good))), split(bins), [], split(pair_bins), {})
        model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
        places = [np.searchsorted(c, x, "right") for c, x in zip(model.cuts, features.T)]
        total = np.full(len(labels), model.start)
        for _ in range(rounds):
            for table, place in zip(model.tables, places):
                p = _chance(total)
                sums = [np.bincount(place, w, len(table)) for w in (labels - p, p * (1 - p))]
                step = rate * _tree(*sums)
                table += step
                total += step[place]

        coarse = [np.searchsorted(c, x, "right") for c, x in zip(model.pair_cuts, features.T)]
        shape = lambda i, j: (len(model.pair_cuts[i]) + 1, len(model.pair_cuts[j]) + 1)

        def pair_step(i: int, j: int) -> tuple[np.ndarray, float]:
            p, (m, n) = _chance(total), shape(i, j)
            sums = [np.bincount(coarse[i] * n + coarse[j], w, m * n).reshape(m, n) for w in (labels - p, p * (1 - p))]
            return _pair_tree(*sums)

        splittable = [(i, j) for i, j in combinations(range(len(coarse)), 2) if min(shape(i, j)) > 1]
        chosen = sorted(splittable, key=lambda ij: -pair_step(*ij)[1])[:pairs]
        model.pairs = {ij: np.zeros(shape(*ij)) for ij in chosen}
        for _ in range(rounds // 2):
            for (i, j), table in model.pairs.items():
                step = rate * pair_step(i, j)[0]
                table += step
                total += step[coarse[i], coarse[j]]
        return model

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        total = np.full(len(features), self.start)
        for cuts, table, x in zip(self.cuts, self.tables, features.T):
            total += table[np.searchsorted(cuts, x, "right")]
        coarse = [np.searchsorted(c, x, "right") for c, x in zip(self.pair_cuts, features.T)]
        for (i, j), table in self.pairs.items():
            total += table[coarse[i], coarse[j]]
        return _chance(total)


def labelled_sample(docs: DataFrame, id_column: str, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """``docs`` with the labels of at most ``most`` of them; ``labels`` has the id column, too. Only the sample travels."""
    limit_text_batches(docs.sparkSession)
    chosen = labels.dropna().orderBy(F.xxhash64(id_column), id_column).limit(most)
    return docs.join(F.broadcast(chosen), id_column)


def fit_quality(docs: DataFrame, id_column: str, text_column: str, labels: DataFrame, label: str) -> AdditiveModel:
    """A model of ``label`` (0 or 1), learned from the texts of labelled documents."""
    texts = labelled_sample(docs.select(id_column, F.col(text_column).alias("text")), id_column, labels.select(id_column, label))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), pa.array(list(text_features(part.column("text"))), pa.list_(pa.float64()))], ["id", "label", "features"])

    rows = texts.select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("double").alias("label"), "text").mapInArrow(measure, "id long, label double, features array<double>").toPandas().sort_values("id")
    features = np.stack(rows["features"].to_list()) if len(rows) else np.zeros((0, len(FEATURES)))
    return AdditiveModel.fit(features, rows["label"].to_numpy())


def quality(text_column: str, model: AdditiveModel) -> Column:
    """The score of a text, as a column; other columns of the row stay where they are."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.concat_arrays([pa.array([], pa.float64()), *(pa.array(model.score(text_features(part.column(0)))) for part in slices(batch, "text"))])

    return score(F.col(text_column))
