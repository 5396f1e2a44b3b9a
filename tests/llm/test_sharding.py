"""Shards on tables made up for the test: equal bytes, gapless slots, hot groups."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from tillroll.llm.sharding import shard_tree, with_shards

DIMENSIONS = ["n_chars", "source", "lang"]


def test_bytes_are_near_equal_despite_copies(spark):
    rng = random.Random(8)
    rows = [(i, "é" * rng.randint(0, 300), rng.choice(["en", "de", None]), rng.choice(["web", None, "á"])) for i in range(3000)]
    rows += [(i, "one text with very many copies " * 5, "en", "web") for i in range(3000, 5000)] + [(9000, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "length(text) as n_chars")
    got = with_shards(docs, "doc_id", "text", DIMENSIONS, shards=7).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    text = {r[0]: r[1] or "" for r in rows}
    for r in got:
        assert r["size"] == len(text[r["id"]].encode()) + 16 and r["text_crc32"] == zlib.crc32(text[r["id"]].encode())
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(got) == len(rows) and sorted(sizes) == list(range(7))
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 7 + 2 * 616
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    tree = shard_tree(docs, "doc_id", "text", DIMENSIONS, shards=7)
    alone = docs.select("doc_id", tree.shard(docs, "doc_id", "text").alias("shard")).collect()
    assert {r["doc_id"]: r["shard"] for r in alone} == {r["id"]: r["shard"] for r in got}


def test_small_and_empty_tables(documents):
    assert with_shards(documents([]), "doc_id", "text", DIMENSIONS, shards=40).count() == 0
    got = with_shards(documents(["a", None]), "doc_id", "text", DIMENSIONS, shards=40).collect()
    assert len(got) == 2 and all(0 <= r["shard"] < 40 for r in got)
    assert {r["shard"] for r in with_shards(documents(["a" * 84] * 10), "doc_id", "text", DIMENSIONS, target_bytes=500).collect()} == {0, 1}
