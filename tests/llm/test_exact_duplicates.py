"""Groups of equal texts against a plain grouping, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from tillroll.llm.exact_duplicates import Trie, exact_duplicate_groups


def _plain(rows):
    groups = {}
    for doc, text in rows:
        bare = (text or "").translate({c: None for c in (32, 9, 10, 11, 12, 13)})
        groups.setdefault(bare, []).append((-len(text or ""), doc is None, doc or 0))
    found = []
    for bare, docs in groups.items():
        best = min(docs)
        for rank in docs:
            found.append((None if rank[1] else rank[2], None if best[1] else best[2], len(docs), hashlib.sha256(bare.encode()).hexdigest()))
    return sorted(found, key=str)


def _texts():
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab \t\n") for _ in range(rng.randint(0, 9))) for _ in range(600)]
    texts += [None, "", " ", "é e", "ée", " ", "long " * 40_000, "long " * 40_000 + "x", "long" * 40_000, "a copy"] + ["a  copy"] * 300
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("trie_bytes", [1 << 26, 20], ids=["one trie", "subtrees handed over"])
def test_equals_plain_grouping(documents, trie_bytes):
    rows = _texts()
    got = exact_duplicate_groups(documents(rows).repartition(5), "doc_id", "text", trie_bytes).collect()
    assert sorted(((r["id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got), key=str) == _plain(rows)
    assert all(r["kept"] == (r["id"] == r["keep_id"]) for r in got)


def test_null_and_repeated_ids_keep_one_row_of_each_text(documents):
    got = exact_duplicate_groups(documents([(None, "x"), (None, "x"), (5, "y"), (5, "y"), (5, "z"), (None, "y")]), "doc_id", "text").collect()
    assert sorted((str(r["id"]), str(r["keep_id"]), r["group_size"]) for r in got if r["kept"]) == [("5", "5", 1), ("5", "5", 3), ("None", "None", 2)]
    assert len(got) == 6


def test_empty_table_and_other_columns(spark, documents):
    assert exact_duplicate_groups(documents([]), "doc_id", "text").count() == 0
    clash = spark.createDataFrame([(1, "x", 7, "?")], "doc_id long, text string, group long, kept string")
    assert exact_duplicate_groups(clash, "doc_id", "text").first()["keep_id"] == 1


def test_trie_gives_back_each_text_once():
    rng = random.Random(5)
    texts = {bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 12))) for _ in range(2000)}
    trie = Trie()
    for text in [*texts, *texts]:
        trie.find(text).owner = text
    assert sorted(trie.take(ord("a"))) == sorted((t, t) for t in texts if t[:1] == b"a")
    assert sorted(trie.take()) == sorted((t, t) for t in texts if t[:1] != b"a")
    assert not list(trie.take())
