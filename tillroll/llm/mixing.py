"""Mixes documents so that the tokens of each domain reach target weights.

Few documents have a known domain, and some belong to several. So a classifier,
learned from a labelled table, gives every document a share in each domain, and
each document gets a rate: how often it is used. The rates solve a least squares
problem, that the expected tokens of each domain match their targets, with no
rate below zero.

The problem is solved by projected gradient steps over the whole table. A step
needs one sum for each domain; every document then moves its own rate along its
shares and back to zero where it fell below. Steps are scaled by how domains
overlap, so a few suffice. A domain that no document belongs to stays short of its
target. The rates come as whole copies: the rest of a rate is the chance of one
more copy, drawn from a hash of the id.

Null and empty texts have no tokens and belong to each domain as often as the
labelled table says. Without labels all domains share each document evenly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.quality import MOST_LABELLED, labelled_sample
from tillroll.llm.words import BETWEEN_SPACES, slices, text_bytes
from tillroll.session import limit_text_batches, stored


def _letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text, and how its letters are spread: roots of the shares of all 256 bytes."""
    data, offsets = text_bytes(column)
    size = np.diff(offsets)
    text = np.repeat(np.arange(len(size)), size)
    counts = np.bincount((text << 8) | data, minlength=len(size) << 8).reshape(-1, 256)
    inside = BETWEEN_SPACES[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | (text[1:] != text[:-1])
    return np.bincount(text[starts], minlength=len(size)), np.sqrt(counts / np.maximum(size, 1)[:, None])


@dataclass
class DomainModel:
    """A softmax classifier over the spread of letters."""

    domains: list[str]
    weights: np.ndarray
    start: np.ndarray

    @classmethod
    def fit(cls, letters: np.ndarray, domain: np.ndarray, domains: list[str], rounds: int = 300) -> DomainModel:
        """``domain`` has the place in ``domains`` for each row."""
        weights = np.zeros((letters.shape[1], len(domains)))
        known = np.eye(len(domains))[domain]
        start = np.log((known.sum(0) + 1) / (len(domain) + len(domains)))
        speed = np.zeros_like(weights)
        for _ in range(rounds if len(domain) else 0):
            model = cls(domains, weights + 0.9 * speed, start)
            speed = 0.9 * speed + 2 * letters.T @ (known - model.shares(letters)) / len(domain) - 1e-4 * weights
            weights = weights + speed
        return cls(domains, weights, start)

    def shares(self, letters: np.ndarray) -> np.ndarray:
        total = letters @ self.weights + self.start
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)


def fit_domains(docs: DataFrame, id_column: str, text_column: str, labels: DataFrame, domain: str, domains: list[str], most: int = MOST_LABELLED) -> DomainModel:
    """Learns from labelled documents; labels outside ``domains`` don't count."""
    texts = labelled_sample(docs.select(id_column, F.col(text_column).alias("text")), id_column, labels.select(id_column, domain).where(F.col(domain).isin(domains)), most)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                letters = _letters(part.column("text"))[1].astype(np.float32)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("domain"), pa.array([x.tobytes() for x in letters], pa.binary())], ["id", "domain", "letters"])

    rows = texts.select(F.col(id_column).cast("long").alias("id"), F.col(domain).alias("domain"), "text").mapInArrow(measure, "id long, domain string, letters binary").toArrow().sort_by("id")
    letters = np.frombuffer(b"".join(rows.column("letters").to_pylist()), np.float32).reshape(-1, 256)
    return DomainModel.fit(letters, np.array([domains.index(d) for d in rows.column("domain").to_pylist()], int), domains)


def mixing_rates(docs: DataFrame, id_column: str, text_column: str, model: DomainModel, targets: dict[str, float], tokens: float | None = None, steps: int = 50) -> DataFrame:
    """``id``, ``tokens``, ``shares`` (one for each domain of the model), ``rate`` and ``copies`` of each document.

    ``targets`` are weights of domains. ``tokens`` is what the mixture has in
    all; by default so many that the domain with the most to spare is used once.
    """
    limit_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                count, letters = _letters(part.column("text"))
                shares = pa.array(list(shared.value.shares(letters)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(count), shares], ["id", "tokens", "shares"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    measured = stored(texts.mapInArrow(measure, "id long, tokens long, shares array<double>"), "domain-shares")
    k = len(model.domains)
    share = [F.get("shares", F.lit(i)) for i in range(k)]
    sums = lambda columns: np.array([x or 0.0 for x in measured.agg(*[F.sum(c) for c in columns]).first()])
    overlap = sums([F.col("tokens") * a * b for a in share for b in share]).reshape(k, k)
    there = overlap.sum(1)
    wanted = np.array([targets.get(d, 0.0) for d in model.domains])
    wanted = wanted / wanted.sum()
    if tokens is None:
        tokens = float((there[wanted > 0] / wanted[wanted > 0]).max())
    goal = wanted * tokens

    rate: Column = F.lit(1.0)
    moves: list[np.ndarray] = []
    best = np.inf
    for _ in range(steps):
        miss = sums([F.col("tokens") * rate * s for s in share]) - goal
        size = float(np.abs(miss).sum())
        if size > 0.999 * best or size < 1e-6 * tokens:
            break
        best = size
        moves.append(np.linalg.lstsq(overlap, miss, rcond=1e-9)[0])
        rate = _moved(moves)
    draw = F.pmod(F.xxhash64("id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return measured.withColumn("rate", rate).withColumn("copies", (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")).cast("int"))


def _moved(moves: list[np.ndarray]) -> Column:
    """A document's rate after all steps, each along its shares and not below zero."""
    steps = F.array(*[F.array(*[F.lit(float(x)) for x in move]) for move in moves])
    along = lambda move: F.aggregate(F.zip_with("shares", move, lambda a, b: a * b), F.lit(0.0), lambda x, y: x + y)
    return F.aggregate(steps, F.lit(1.0), lambda rate, move: F.greatest(F.lit(0.0), rate - along(move)))
