"""Word counts and base scores against a plain count, and the class model on texts made up for the test."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import class_ngrams
from tillroll.llm.class_ngrams import class_bigram_scores, exchange_classes
from tillroll.llm.queries import language_model_scores


def test_exchange_finds_alternating_classes():
    rng = np.random.default_rng(3)
    bigrams = np.zeros((40, 40))
    kind = rng.integers(0, 2, 40)
    apart = kind[:, None] != kind[None, :]
    bigrams[apart] = rng.integers(5, 50, apart.sum())
    found = exchange_classes(bigrams, classes=2)
    assert len(set(zip(kind, found))) == 2


@pytest.mark.parametrize("carried", [1 << 19, 3, 0])
def test_base_score_equals_plain_count(documents, monkeypatch, carried):
    monkeypatch.setattr(class_ngrams, "CARRIED", carried)
    rng = random.Random(5)
    text = lambda: " ".join(f"W{int(rng.expovariate(0.2))}" for _ in range(rng.randint(0, 30)))
    corpus = [text() for _ in range(50)] + [None]
    texts = [text() + " new" for _ in range(20)] + [None, "", " ", "new " * 300]
    got = class_bigram_scores(documents(texts), "doc_id", "text", documents(corpus)).collect()
    counts = Counter(w for t in corpus for w in [*(t or "").lower().split(), None])
    tokens, distinct = counts.total(), len(counts)
    assert len(got) == len(texts)
    for r in got:
        own = [*(texts[r["id"]] or "").lower().split(), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), tokens)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (tokens + distinct + 1)) for w in own))
        assert r["score"] < 0


def test_class_chances_add_up(documents):
    """All words that may follow the start of a text, and one unknown word for each class, share a chance of one."""
    corpus = documents(["a b", "a c", "b a", "xx yy"])
    words = ["a", "b", "c", "xx", "yy"]
    rows = class_bigram_scores(documents([*words, None]), "doc_id", "text", corpus).collect()
    assert all(r["score"] < 0 for r in rows) and sum(10 ** r["score"] for r in rows) < 1


def test_beats_single_words_on_held_out_documents(spark, data_root):
    got = language_model_scores(spark, os.path.join(data_root, "sf0.01")).where("held_out").toPandas()
    assert got["score"].sum() > 0.95 * got["base_score"].sum()


@pytest.mark.parametrize("carried", [1 << 19, 40])
def test_rare_words_with_one_ending_learn_their_own_classes(documents, monkeypatch, carried):
    """Two kinds of made-up words take turns. All end alike, so only their neighbours tell the kinds apart."""
    monkeypatch.setattr(class_ngrams, "FREQUENT", 8)
    monkeypatch.setattr(class_ngrams, "CARRIED", carried)
    rng = random.Random(6)
    word = lambda kind: f"{kind}{min(int(rng.expovariate(0.03)), 150)}ing"
    corpus = [" ".join(word("ab"[k % 2]) for k in range(40)) for _ in range(200)]
    turns, pairs = "a60ing b61ing a62ing b63ing a64ing b65ing", "a60ing a62ing a64ing b61ing b63ing b65ing"
    got = {r["id"]: r for r in class_bigram_scores(documents([turns, pairs]), "doc_id", "text", documents(corpus)).collect()}
    assert got[0]["base_score"] == pytest.approx(got[1]["base_score"])
    assert got[0]["score"] > got[1]["score"] + 2


def test_scores_are_the_same_however_few_words_are_carried(documents, monkeypatch):
    """Words that aren't carried count in the order of classes as all others do."""
    monkeypatch.setattr(class_ngrams, "FREQUENT", 8)
    rng = random.Random(7)
    word = lambda kind: f"{kind}{min(int(rng.expovariate(0.03)), 150)}ing"
    corpus = documents([" ".join(word("aab"[k % 3]) for k in range(30)) for _ in range(100)])
    texts = documents(["a60ing a61ing b62ing", "b3ing a90ing a2ing b1ing", "b100ing b101ing", None])
    scores = []
    for carried in (1 << 19, 40):
        monkeypatch.setattr(class_ngrams, "CARRIED", carried)
        scores.append([r["score"] for r in class_bigram_scores(texts, "doc_id", "text", corpus).orderBy("id").collect()])
    assert scores[1] == pytest.approx(scores[0])


def test_empty_corpus(documents):
    got = class_bigram_scores(documents(["a", None]), "doc_id", "text", documents([])).collect()
    assert {(r["n_known"], r["train_tokens"]) for r in got} == {(0, 0)} and all(math.isfinite(r["score"]) for r in got)
