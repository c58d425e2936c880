"""Hash the words, word n-grams and lines of an Arrow string column with numpy.

Words are runs of letters, digits and any non-ASCII character, compared in
lower case.  All work is done on the column's byte buffer, a quarter of a
megabyte at a time, so memory does not depend on the batch size; a
single longer text forms its own slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# A random code for each byte of a word; 0 for bytes that separate words.
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[[c for c in range(128) if not chr(c).isalnum()]] = 0


class Words(NamedTuple):
    """One entry per word, in text order."""

    row: np.ndarray    # index of the text in the slice
    hash: np.ndarray   # uint64 hash of the lower-case word
    line: np.ndarray   # line number within the text, counted from 0


class _Powers:
    """Powers of the hash base and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), SLICE_BYTES)
            step = np.full(size, _BASE)
            step[0] = 1
            back = np.full(size, _BASE_INVERSE)
            back[0] = 1
            self.up, self.down = np.multiply.accumulate(step), np.multiply.accumulate(back)
        return self.up, self.down


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each run values[start:end]; equal sequences get equal hashes anywhere."""
    up, down = _POWERS.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, pa.Array]]:
    """Split a string column into slices of about SLICE_BYTES: (first row, slice)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)), dtype=np.int64)
    first = 0
    while first < len(texts):
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def hash_words(texts: pa.Array) -> Words:
    """Hash every word of a slice of texts; null texts have no words."""
    lower = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    ended = pc.binary_join_element_wise(lower, *(pa.scalar(x, pa.large_string()) for x in ("", "\n")))
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset: ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    codes = _BYTE_CODES[data]
    inside = np.zeros(len(data) + 1, bool)
    np.not_equal(codes, 0, out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    firsts = np.searchsorted(starts, offsets - offsets[0])
    row = np.repeat(np.arange(len(texts)), np.diff(firsts))
    breaks = np.flatnonzero(data == 10)
    line = np.repeat(np.arange(len(breaks) + 1), np.diff(np.searchsorted(starts, breaks), prepend=0, append=len(starts)))
    line -= np.searchsorted(breaks, offsets[:-1] - offsets[0])[row]
    return Words(row, run_hashes(codes, starts, stops), line)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` consecutive words of a text, and the index of
    each run's first word."""
    count = len(words.hash) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.row[:count] == words.row[size - 1:])
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _BASE + words.hash[k: k + count]
    return mix(total[at]), at
