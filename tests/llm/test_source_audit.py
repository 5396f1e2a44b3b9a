"""Distances between sources against a plain sum over all terms, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import source_audit
from tillroll.llm.source_audit import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, n long, item string"


def _plain(rows, least, first):
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lowered)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        sources[lang].add(source)
    found = set()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        every = sum((counts[lang, s] for s in names), Counter())

        def chance(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        whole, own = chance(every), {s: chance(counts[lang, s]) for s in names}
        for s in names:
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in names if o != s]
            telling = [(own[s][t] - whole[t], t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", telling, first)):
                ordered = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                found |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ordered)}
    return found


def _texts():
    rng = random.Random(2)
    words = [f"{rng.choice('abcXYZé')}{chr(97 + i)}" for i in range(26)]
    text = lambda at: " 1,".join(words[int(rng.triangular(0, 26, at))] for _ in range(rng.randint(0, 80)))
    rows = [(text(s % 26), rng.choice(["en", "en", "de"]), f"s{s}") for s in rng.choices(range(9), k=500)]
    return rows + [(None, None, None), ("", "en", "silent"), ("rare words", "fr", "x"), ("rare words", "fr", "y"), ("a" * 100_000 + " aa" * 50_000, "en", None)]


def test_equals_plain_sums(spark):
    rows = _texts()
    docs = spark.createDataFrame([(1, *r, None, "?") for r in rows], SCHEMA).repartition(4)
    got = source_divergence(docs, "text", "lang", "source", 30, 5).collect()
    assert {tuple(r) for r in got} == _plain(rows, 30, 5)


@pytest.mark.parametrize("columns, sources", [(1024, 32), (40, 4), (1, 1)])
def test_block_products_add_up_to_the_distances(monkeypatch, columns, sources):
    monkeypatch.setattr(source_audit, "COLUMNS", columns)
    monkeypatch.setattr(source_audit, "SOURCES", sources)
    counts = np.random.default_rng(4).geometric(0.2, (300, 10)) - 1
    totals = counts.sum(0) + 5 * 300
    chance = 1 + 10**9 * (counts + 5) // totals
    found = np.zeros((10, 10), np.int64)
    for i, j, sums in source_audit._block_distances(counts, totals):
        found[i : i + sums.shape[0], j : j + sums.shape[1]] += sums
    assert (found == np.triu(np.abs(chance[:, :, None] - chance[:, None]).sum(0), 1)).all()


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA), "text", "lang", "source").count() == 0
