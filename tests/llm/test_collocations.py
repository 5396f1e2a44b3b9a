"""Collocations against plain counting of all phrases, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tillroll.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def _plain(rows, longest, least, percent, first):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    candidates = {k: n for k, n in counts.items() if len(k[1]) > 1 and n >= least}
    found = {}
    for (lang, p), a in candidates.items():
        inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        if any(other == lang and len(q) > len(p) and 100 * n >= percent * a and inside(q) for (other, q), n in candidates.items()):
            continue
        cuts = [(1_000_000 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for lang, ps in found.items() for i, (s, a, p, l, r) in enumerate(sorted(ps)[:first])}


def _texts():
    rng = random.Random(11)
    words = ["a", "B", "b", "New", "york", "New York City", "é", "É", "x-1", "the"]
    mark = lambda: rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! "])
    rows = [("".join(rng.choice(words) + mark() for _ in range(rng.randint(0, 60))), rng.choice(["en", "en", "de", None, "und"])) for _ in range(150)]
    return rows + [(None, "en"), ("", None), (" .. ,", "fr"), ("one", "fr"), ("again and " * 20_000, "fr")]


@pytest.mark.parametrize("longest, percent, first", [(3, 50, 2000), (4, 20, 25), (2, 50, 7)])
def test_equals_plain_counting(spark, longest, percent, first):
    rows = _texts()
    docs = spark.createDataFrame([(1, t, lang, None, "?") for t, lang in rows], SCHEMA).repartition(4)
    got = collocations(docs, "text", "lang", longest, 10, percent, first).collect()
    assert {tuple(r) for r in got} == _plain(rows, longest, 10, percent, first)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA), "text", "lang").count() == 0
