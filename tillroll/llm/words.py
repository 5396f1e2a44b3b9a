"""Words of whole text columns as numpy arrays: where they lie, and a 64-bit hash of each.

A word is a run of bytes that a table marks as belonging to words; A-Z count
as a-z. Texts are cut into words a stretch at a time, so scratch memory stays
the same for any length of text, and a word never crosses from one text into
the next.

The hash of a word is a polynomial over its bytes, taken from running sums, so
no loop over words or letters runs in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STRETCH = 1 << 20

_every = np.arange(256)
#: Words are what stands between whitespace: space, and the bytes 9 to 13.
BETWEEN_SPACES = ~((_every == 32) | ((_every >= 9) & (_every <= 13)))
#: Words are runs of digits, letters and whatever lies beyond ASCII.
LETTERS_AND_DIGITS = (_every >= 128) | np.isin(_every, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))

#: Each byte as its lower-case form.
LOWER = np.where((_every >= 65) & (_every <= 90), _every + 32, _every).astype(np.uint8)


class Words(NamedTuple):
    """Words of one stretch: the text each belongs to, its first byte and the one past its last, and its hash."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    hash: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over the whole word; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[LOWER]
_BASE = 0x5851F42D4C957F2D
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(max(n, STRETCH + 4096), base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = (made[0], made[1])
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each starts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, stretch: int = STRETCH) -> Iterator[Words]:
    """The words of all texts in order, in pieces of about ``stretch`` bytes."""
    at = 0
    while at < len(data):
        end = _word_break(data, offsets, in_word, min(len(data), at + stretch))
        piece = data[at:end]
        inside = in_word[piece]
        new_text = np.zeros(len(piece) + 1, bool)
        new_text[offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end, "right")] - at] = True
        new_text[[0, -1]] = True
        begins, ends = inside & new_text[:-1], inside & new_text[1:]
        begins[1:] |= inside[1:] & ~inside[:-1]
        ends[:-1] |= inside[:-1] & ~inside[1:]
        start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        up, down = _base_powers(len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[piece] * up[: len(piece)], out=sums[1:])
        code = (sums[stop] - sums[start]) * down[start]
        hashed = mixed(code + (stop - start).astype(np.uint64))
        yield Words(np.searchsorted(offsets, start + at, "right") - 1, start + at, stop + at, hashed)
        at = end


def _word_break(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, end: int) -> int:
    """The first place from ``end`` on where no word goes on."""
    limit = int(offsets[np.searchsorted(offsets, end)])
    while end < limit:
        found = np.flatnonzero(~in_word[data[end : min(limit, end + 4096)]])
        if len(found):
            return end + int(found[0])
        end = min(limit, end + 4096)
    return end


def slices(batch: pa.RecordBatch, text: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in parts with about ``most`` bytes of text each, and one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(sizes):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def word_table(column: pa.Array, in_word: np.ndarray) -> tuple[np.ndarray, Words]:
    """The bytes of a column's texts end to end, and all their words."""
    data, offsets = text_bytes(column)
    pieces = list(words(data, offsets, in_word))
    none = Words(*(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64)))
    return data, Words(*map(np.concatenate, zip(none, *pieces)))


def all_words(column: pa.Array, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a column end to end, and where each text's words start."""
    data, offsets = text_bytes(column)
    hashes, counts = [np.zeros(0, np.uint64)], np.zeros(len(offsets) - 1, np.int64)
    for piece in words(data, offsets, in_word):
        hashes.append(piece.hash)
        counts += np.bincount(piece.text, minlength=len(counts))
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(counts)])


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text; a shorter text is one run, an empty one has none."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - size + 1 + i]
    return mixed(runs + np.uint64(size))


def spelled(data: np.ndarray, table: Words, in_word: np.ndarray) -> pa.DictionaryArray:
    """The words of a ``word_table`` as text in lower case: a number for each word, and every spelling once."""
    letters = LOWER[data[in_word[data]]]
    ends = np.concatenate([[0], np.cumsum(table.stop - table.start)])
    text = pa.LargeStringArray.from_buffers(len(table.start), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters))
    coded = text.dictionary_encode()
    return pa.DictionaryArray.from_arrays(coded.indices, coded.dictionary.cast(pa.string()))


def run_breaks(data: np.ndarray, table: Words, breaks: np.ndarray) -> np.ndarray:
    """For each word but the last: whether the next one is of the same text, with none of the bytes ``breaks`` between."""
    passed = np.cumsum(breaks[data], dtype=np.int64)[table.start] if len(data) else np.zeros(0, np.int64)
    return (table.text[1:] == table.text[:-1]) & (passed[1:] == passed[:-1])
