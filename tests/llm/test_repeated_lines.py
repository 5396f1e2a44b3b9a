"""Repeated lines against a plain search, on lines made up for the test."""

from __future__ import annotations

import random

from tillroll.llm.repeated_lines import SENTENCES, without_repeated_lines


def _plain(texts, least):
    seen, out = set(), {}
    split = {i: [x + "\n" for x in t.split("\n")[:-1]] + [t.split("\n")[-1]] for i, t in texts.items() if t is not None}
    for i in sorted(split):
        lines, covered = split[i], set()
        for at in range(max(1, len(lines) - 2)):
            run = lines[at : at + 3]
            key = tuple(x.strip(" \n") for x in run)
            if key in seen:
                covered.update(range(at, at + len(run)))
            seen.add(key)
        for start in [k for k in covered if k - 1 not in covered]:
            stop = next(k for k in range(start, len(lines) + 1) if k not in covered)
            if sum(map(len, lines[start:stop])) < least:
                covered -= set(range(start, stop))
        out[i] = "".join(x for k, x in enumerate(lines) if k not in covered)
    return out


def test_equals_plain_search(documents):
    rng = random.Random(3)
    line = lambda: rng.choice(["", "x", "one line", "another one", "a third  ", "a rather long line of text"])
    texts = {i: "\n".join(line() for _ in range(rng.randint(1, 12))) for i in range(60)}
    texts |= {100: None, 101: "", 102: "\n\n\n\n", 103: texts[5], 104: "only one line, which is long enough", 105: "only one line, which is long enough"}
    got = without_repeated_lines(documents(texts.items()), "doc_id", "text", least_chars=20).collect()
    assert {r["doc_id"]: r["text"] for r in got} == _plain(texts, 20) | {100: None}
    assert next(r for r in got if r["doc_id"] == 105)["lines_removed"] == 1


def test_passage_inside_running_text(documents):
    passage = "This part was pasted here. It has some sentences of its own. They are the same each time. "
    got = without_repeated_lines(documents(["First. " + passage + "End.", "Other words. " + passage + "Bye."]), "doc_id", "text", SENTENCES, 40)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {0: "First. " + passage + "End.", 1: "Other words. Bye."}


def test_long_passage_of_short_lines(documents):
    menu = "".join(f"dish {k}\n" for k in range(30))
    got = without_repeated_lines(documents(["Monday\n" + menu, "Tuesday\n" + menu + "Bye", "dish 1\ndish 2\ndish 3\nand more"]), "doc_id", "text").collect()
    assert {r["doc_id"]: r["text"] for r in got} == {0: "Monday\n" + menu, 1: "Tuesday\nBye", 2: "dish 1\ndish 2\ndish 3\nand more"}


def test_empty_table(documents):
    assert without_repeated_lines(documents([]), "doc_id", "text").count() == 0


def test_rows_count_by_themselves_whatever_their_ids(spark):
    passage = "".join(f"line {k} of a passage that two texts share\n" for k in range(6))
    rows = [(5, passage), (5, "Own text of the second row.\n" + "x\n" * 3), (5, passage), (None, passage), (None, "Own text without an id."), (None, None)]
    docs = spark.createDataFrame([(i, t, "c", "r", 7) for i, t in rows], "doc_id long, text string, covered string, row string, lines_removed int")
    got = without_repeated_lines(docs, "doc_id", "text").collect()
    assert sorted(map(str, (r["text"] for r in got))) == sorted(map(str, [passage, rows[1][1], "", "", rows[4][1], None]))
    assert {(r["covered"], r["row"]) for r in got} == {("c", "r")} and sum(r["lines_removed"] for r in got) == 14
    # Null ids come first.
    assert next(r for r in got if r["text"] == passage)["doc_id"] is None


def test_a_passage_in_most_texts_and_a_very_long_text(documents):
    passage = "".join(f"line {k} that a great many texts share\n" for k in range(4))
    long = "".join(f"own line {k}\n" for k in range(50_000))
    got = without_repeated_lines(documents([long, *[f"Text {k}.\n{passage}" for k in range(2000)], long]), "doc_id", "text").collect()
    assert {r["doc_id"]: r["text"] for r in got} == {0: long, 1: f"Text 0.\n{passage}", **{k + 1: f"Text {k}.\n" for k in range(1, 2000)}, 2001: ""}
