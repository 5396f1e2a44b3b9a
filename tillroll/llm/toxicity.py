"""Toxicity by ordinal regression on sparse text features.

Severity grades 0, 1, 2 ... are ordered, so one set of weights serves all of
them: a text's weighted sum is compared with a rising row of thresholds, and
the logistic of each difference is the chance that its severity lies above that
grade (a cumulative-link model). The sum of these chances is the expected severity.

Features are the distinct words of a text and the distinct beginnings of words,
hashed. Only those clearly more common in graded texts than in others carry a
weight, so a text isn't toxic for its length, nor clean for it.

The model is fitted on the graded rows, or on a sample of them; scoring reads
each text where it lies. Null and empty texts have no features and get what the
thresholds alone say. Without grades every severity is zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.quality import labelled_sample
from tillroll.llm.words import LETTERS_AND_DIGITS, slices, text_bytes, words

BITS = 20
#: Bytes of a word that make its beginning.
BEGINNING = 4


def text_features(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text and feature, each once and in order; only ``known`` features where given (a flag for each)."""
    data, offsets = text_bytes(column)
    found = [np.zeros(0, np.int64)]
    for piece in words(data, offsets, LETTERS_AND_DIGITS):
        long = piece.stop - piece.start > BEGINNING
        heads = np.zeros(int(long.sum()), np.uint64)
        for i in range(BEGINNING):
            byte = data[piece.start[long] + i]
            # Capitals count as small letters, as they do in whole words.
            heads = heads * np.uint64(257) + byte + np.uint64(32) * ((byte >= 65) & (byte <= 90))
        for text, code in ((piece.text, piece.hash), (piece.text[long], heads * np.uint64(0x9E3779B97F4A7C15))):
            feature = (code >> np.uint64(64 - BITS)).astype(np.int64)
            if known is not None:
                text, feature = text[known[feature]], feature[known[feature]]
            found.append(np.unique((text << BITS) | feature))
    pairs = np.unique(np.concatenate(found))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def _above(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """A weight for each feature and a threshold for each step between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, text: np.ndarray, feature: np.ndarray, grades: np.ndarray, rounds: int = 300, ridge: float = 0.02) -> OrdinalModel:
        """``text`` and ``feature`` are pairs as ``text_features`` gives them; ``grades`` has one grade for each text."""
        weights, steps = np.zeros(1 << BITS), int(grades.max()) if len(grades) else 0
        above = grades[:, None] > np.arange(steps)
        rates = (above.sum(0) + 0.5) / (len(grades) + 1)
        thresholds = -np.log(rates / (1 - rates))
        if not steps or above[:, 0].all():
            return cls(weights, thresholds)
        # Features that graded texts have clearly more often than others.
        some, every = (np.bincount(feature, w, 1 << BITS) for w in (above[text, 0].astype(float), None))
        expected = every * above[:, 0].mean()
        telling = np.flatnonzero((every >= 3) & (some - expected > 4 * np.sqrt(expected * (1 - above[:, 0].mean()) + 1e-9)))
        place = np.full(1 << BITS, -1)
        place[telling] = np.arange(len(telling))
        has = place[feature] >= 0
        text, feature = text[has], place[feature[has]]
        w, rate = np.zeros(len(telling)), np.zeros(len(telling) + steps)
        for _ in range(rounds):
            total = np.bincount(text, w[feature], len(grades))
            error = above - _above(total[:, None] - thresholds)
            gradient = np.concatenate([np.bincount(feature, error.sum(1)[text], len(w)) - ridge * len(grades) * 0.01 * w, -error.sum(0)])
            rate += gradient**2
            step = 0.3 * gradient / np.sqrt(rate + 1e-9)
            w += step[: len(w)]
            # Thresholds keep their order.
            thresholds = np.maximum.accumulate(thresholds + step[len(w) :])
        weights[telling] = w
        return cls(weights, thresholds)

    def chances(self, text: np.ndarray, feature: np.ndarray, texts: int) -> np.ndarray:
        """For each text the chance that its severity is above each grade but the last."""
        return _above(np.bincount(text, self.weights[feature], texts)[:, None] - self.thresholds)


def fit_toxicity(docs: DataFrame, id_column: str, text_column: str, grades: DataFrame, grade: str) -> OrdinalModel:
    """A model of ``grade`` (0, 1, 2 ...), learned from the texts of graded documents."""
    texts = labelled_sample(docs.select(id_column, F.col(text_column).alias("text")), id_column, grades.select(id_column, grade))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, feature = text_features(part.column("text"))
                ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = pa.BinaryArray.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(ends * 4), pa.py_buffer(feature.astype(np.int32))])
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("grade"), lists], ["id", "grade", "features"])

    rows = texts.select(F.col(id_column).cast("long").alias("id"), F.col(grade).cast("int").alias("grade"), "text").mapInArrow(measure, "id long, grade int, features binary").toArrow().sort_by("id")
    lists = [np.frombuffer(x, np.int32) for x in rows.column("features").to_pylist()]
    text = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    return OrdinalModel.fit(text, np.concatenate([np.zeros(0, np.int32), *lists]), rows.column("grade").to_numpy())


def toxicity_scores(docs: DataFrame, id_column: str, text_column: str, model: OrdinalModel) -> DataFrame:
    """``id``, expected ``severity``, likeliest ``grade`` and ``toxic`` (more likely than not above grade 0)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        known = own.weights != 0
        for batch in batches:
            for part in slices(batch, "text"):
                above = own.chances(*text_features(part.column("text"), known), part.num_rows)
                edges = np.pad(above, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
                grade = (edges[:, :-1] - edges[:, 1:]).argmax(1)
                toxic = above[:, 0] > 0.5 if above.shape[1] else np.zeros(part.num_rows, bool)
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, (above.sum(1), grade.astype(np.int32), toxic))], ["id", "severity", "grade", "toxic"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(score, "id long, severity double, grade int, toxic boolean")
