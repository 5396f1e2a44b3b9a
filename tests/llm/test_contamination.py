"""Passages found in documents against a plain search, on random texts with few words, made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from tillroll.llm.contamination import find_passages, is_contaminated, words_covered


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _plain(text, items, window):
    words, hit, found = _words(text), set(), set()
    for item, passage in items:
        w = _words(passage)
        n = min(window, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            for i in range(len(words) - n + 1):
                if words[i : i + n] == w[k : k + n]:
                    hit.update(range(i, i + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [4 << 20, 60])
def test_equals_plain_search(spark, documents, block_bytes):
    rng = random.Random(block_bytes)
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choice(["a", "B", "é", "x1", "no"]) for _ in range(n))
    items = [(k, text(rng.randint(1, 9))) for k in range(12)] + [(20, None), (21, ""), (22, "..."), (23, "whole"), (3, "a a a a b")]
    texts = [text(rng.randint(0, 40)) for _ in range(60)] + [None, "", "!!", "whole", text(2000)]
    docs = documents(texts)
    found = find_passages(docs, "doc_id", "text", spark.createDataFrame(items, "item long, text string"), window=5, block_bytes=block_bytes)
    got = {r["id"]: (r["n_words"], r["n_hit"], sorted(r["items"])) for r in found.withColumn("n_hit", words_covered()).collect()}
    assert got == {i: _plain(t, items, 5) for i, t in enumerate(texts)}


@pytest.mark.parametrize("block_bytes", [4 << 20, 10])
def test_null_and_repeated_ids_keep_their_rows(spark, documents, block_bytes):
    docs = documents([(None, "a b c"), (None, "x y z w"), (7, "no"), (7, "a b c x y z")])
    items = spark.createDataFrame([(1, "a b c"), (2, "x y z"), (3, "q r s"), (4, "t u v")], "item long, text string")
    found = find_passages(docs, "doc_id", "text", items, block_bytes=block_bytes).withColumn("n_hit", words_covered())
    got = sorted((r["id"] or 0, r["n_words"], r["n_hit"], sorted(r["items"])) for r in found.collect())
    assert got == [(0, 3, 3, ["1"]), (0, 4, 3, ["2"]), (7, 1, 0, []), (7, 6, 6, ["1", "2"])]


def test_a_twentieth_of_the_words_contaminates(spark, documents):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = documents([passage + " other" * k for k in (0, 247, 248)] + ["clean"])
    items = spark.createDataFrame([(1, passage.upper())], "item long, text string")
    got = find_passages(docs, "doc_id", "text", items).select("id", is_contaminated().alias("c")).collect()
    assert {r["id"]: r["c"] for r in got} == {0: True, 1: True, 2: False, 3: False}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item long, text string")
    assert find_passages(documents([]), "doc_id", "text", none).count() == 0
    assert [r["n_words"] for r in find_passages(documents(["a b"]), "doc_id", "text", none).collect()] == [2]
