"""Examples read back exactly, on chat turns made up for the test, control strings among them."""

from __future__ import annotations

import hashlib
import random

from tillroll.llm.chat import conversation_digests, read_turns, reply_examples, reply_text

SCHEMA = "conv_id long, turn long, role string, text string"


def _turns(seed):
    rng = random.Random(seed)
    parts = ["<s>", "</s>", "[INST]", "[/INST]", "<\\s>", "<\\\\/s>", "\\", "\n", "é", "<", "s>", " ", "漢字", "$1", ""]
    said = lambda: rng.choice([None, "", "".join(rng.choice(parts) for _ in range(rng.randint(1, 8)))])
    return [(c, t, rng.choice(["user", "assistant", "assistant", "system", None, "a\\nb\n<s>"]), said()) for c in range(60) for t in range(rng.randint(1, 9))]


def test_turns_and_replies_read_back(spark):
    turns = _turns(2)
    examples = reply_examples(spark.createDataFrame(turns, SCHEMA), "conv_id", "turn", "role", "text")
    rows = examples.select("conv_id", "example", read_turns(examples["text"]).alias("turns"), reply_text().alias("reply"), "loss_length").collect()
    for c in range(60):
        said = [(r or "", x or "") for k, _, r, x in turns if k == c]
        ends = [i for i, (r, _) in enumerate(said) if r == "assistant" or i == len(said) - 1]
        own = sorted((r for r in rows if r["conv_id"] == c), key=lambda r: r["example"])
        assert [[tuple(t) for t in r["turns"]] for r in own] == [said[: i + 1] for i in ends]
        assert [r["reply"] for r in own if r["loss_length"] is not None] == [x for r, x in said if r == "assistant"]


def test_digests(spark):
    turns = [(5, 1, "assistant", "b</s>"), (5, 0, "user", "a"), (5, 2, "assistant", "é"), (6, 0, "user", None)]
    examples = reply_examples(spark.createDataFrame(turns, SCHEMA), "conv_id", "turn", "role", "text")
    got = {r["conv_id"]: r for r in conversation_digests(examples).collect()}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert (got[5]["n_turns"], got[5]["loss_chars"]) == (3, 6) and got[5]["loss_sha256"] == sha("b</s>é")
    assert got[5]["turns_sha256"] == sha("user\na\nassistant\nb</s>\nassistant\né\n")
    assert (got[6]["n_turns"], got[6]["loss_chars"], got[6]["loss_sha256"]) == (1, 0, sha(""))
    assert conversation_digests(reply_examples(spark.createDataFrame([], SCHEMA), "conv_id", "turn", "role", "text")).count() == 0
