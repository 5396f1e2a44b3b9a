"""Word cutting and hashing against plain regular expressions, on text made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import words as w

PATTERNS = {
    "between spaces": (w.BETWEEN_SPACES, r"[^\x20\x09-\x0D]+"),
    "letters and digits": (w.LETTERS_AND_DIGITS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
}


def _texts(seed):
    rng = random.Random(seed)
    letters = "abC dE\n\t.,é ñ1 9\x00~漢"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(80)]
    return texts + [None, "", "x" * 5000, "ab", "a b", None, " "]


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("name", PATTERNS)
@pytest.mark.parametrize("stretch", [1, 7, 100, 1 << 20])
def test_words_equal_those_of_the_pattern(name, stretch):
    table, pattern = PATTERNS[name]
    texts = _texts(stretch)
    data, offsets = w.text_bytes(pa.array(["cut off", *texts])[1:])
    got = [[] for _ in texts]
    by_hash = {}
    for piece in w.words(data, offsets, table, stretch):
        for text, start, stop, code in zip(*piece):
            word = w.LOWER[data[start:stop]].tobytes().decode()
            got[text].append(word)
            assert by_hash.setdefault(int(code), word) == word
    assert got == [re.findall(pattern, _lower(t)) for t in texts]
    assert len(by_hash) == len({x for words in got for x in words})


def test_all_words_keeps_texts_apart():
    hashes, offsets = w.all_words(pa.array(["one two", None, "TWO", ""]), w.BETWEEN_SPACES)
    assert offsets.tolist() == [0, 2, 2, 3, 3]
    assert hashes[1] == hashes[2] != hashes[0]
    assert w.all_words(pa.array([], pa.string()), w.BETWEEN_SPACES)[1].tolist() == [0]


def test_shingles():
    hashes = np.arange(1, 6, dtype=np.uint64)
    assert len(set(w.shingles(hashes, 3).tolist())) == 3
    assert len(w.shingles(hashes[:2], 3)) == 1 and len(w.shingles(hashes[:0], 3)) == 0
    assert w.shingles(hashes[1:4], 3)[0] == w.shingles(hashes, 3)[1]
