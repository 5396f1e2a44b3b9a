"""Near-duplicate groups against a plain comparison of all pairs, on random texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillroll.llm.near_duplicates import NearDuplicates, linked_sets, near_duplicate_groups


def _plain(texts, size, percent):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def _copies(seed):
    """Groups of texts that differ in a few words from one another, some of them through others only."""
    rng = random.Random(seed)
    word = lambda: f"W{rng.randint(0, 400)}"
    texts = []
    for size in (40, 9, 3, 2, 1, 1):
        text = [word() for _ in range(rng.randint(30, 120))]
        for _ in range(size):
            text = [word() if rng.random() < 0.02 else w for w in text]
            texts.append(" ".join(text))
    texts += texts[:5] + [None, "", " \n", "one", "One", "one two", "one two", " ".join(word() for _ in range(5000))]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(
    "limits", [{}, {"small_node": 4}, {"block_members": 5}], ids=["whole clusters", "large nodes meet a pivot", "clusters in blocks"]
)
def test_equals_comparison_of_all_pairs(documents, limits):
    texts = _copies(len(limits) + limits.get("small_node", 0))
    got = near_duplicate_groups(documents(texts.items()), "doc_id", "text", NearDuplicates(3, 85, **limits)).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in got} == _plain(texts, 3, 85)
    assert all(r["kept"] == (r["id"] == r["component_id"]) for r in got) and len(got) == len(texts)


def test_empty_table_and_null_id(documents):
    assert near_duplicate_groups(documents([]), "doc_id", "text").count() == 0
    got = near_duplicate_groups(documents([(None, "a b c"), (2, "a b c")]), "doc_id", "text").collect()
    assert {r["id"]: (r["component_id"], r["kept"]) for r in got} == {None: (None, True), 2: (2, True)}


def test_threshold_is_exact():
    sets = [np.arange(100), np.arange(15, 100), np.arange(16, 100) + 0, np.arange(200, 210)]
    sets = [s.astype(np.uint64) for s in sets]
    assert linked_sets(np.array([7, 8, 9, 3]), sets[:2] + sets[3:] + sets[3:], 85).tolist() == [7, 7, 3, 3]
    assert linked_sets(np.array([7, 9]), [sets[0], sets[2]], 85).tolist() == [7, 9]
