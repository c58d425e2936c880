"""Blocks of whole texts, and integer arrays packed into small binary values.

Operators that look up every word of a text treat many texts at once: a block holds
each distinct word once, and the texts only refer to it by number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard


def text_blocks(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Join Arrow batches until their column `text` reaches `limit` bytes; a longer text
    makes a block of its own size."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch["text"].nbytes
        if size >= limit:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if sum(map(len, waiting)):
        yield pa.Table.from_batches(waiting)


def pack(values: np.ndarray) -> bytes:
    """Compress whole numbers below 2 ** 32; bytes of equal weight lie side by side."""
    planes = np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    """The numbers that `pack` compressed."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(kind, copy=False)


def bounds(sizes: np.ndarray) -> np.ndarray:
    """Where runs of the given sizes start and the last one ends."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)])


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
