"""Hashes of words and of runs of words for whole Arrow columns, in numpy.

Words are maximal runs of characters other than space, tab, newline, vertical
tab, form feed and carriage return. Hashes are 64-bit and depend on content
alone, so they agree between tasks and runs. A run's hash is a polynomial in
its parts, read off prefix sums, so its cost does not depend on its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MODULUS = 1 << 64
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Words:
    """Words of consecutive documents of one column.

    ``first`` is the row of the first document; document ``i`` holds the words
    ``doc_at[i]`` to ``doc_at[i + 1]``. ``start`` and ``end`` are byte
    positions in ``data``, where document ``i`` is ``ends[i]`` to ``ends[i + 1]``.
    """

    first: int
    ends: np.ndarray
    doc_at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.doc_at) - 1

    def hashes(self) -> np.ndarray:
        return mix(runs(_BYTE_VALUES[self.data], self.start, self.end))

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash and document (counted from 0) of every line that holds a word."""
        size = len(self.data)
        bounds = np.unique(np.concatenate([[0], self.ends, np.flatnonzero(self.data == 10) + 1]))
        start, end = bounds[:-1], bounds[1:].copy()
        end[self.data[end - 1] == 10] -= 1
        held = np.searchsorted(self.start, end) > np.searchsorted(self.start, start)
        owner = np.searchsorted(self.ends, start, "right") - 1
        values = _BYTE_VALUES[self.data] if size else np.zeros(0, np.uint64)
        return mix(runs(values, start[held], end[held])), owner[held]

    def text(self, i: int, j: int) -> str:
        """Words ``i`` to ``j - 1`` joined by single spaces."""
        raw = self.data[self.start[i] : self.end[j - 1]].tobytes() if j > i else b""
        return b" ".join(raw.split()).decode("utf-8")


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, _MODULUS), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def runs(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each run ``start`` to ``end``: sum of ``values[start + k] * base**k``."""
    up, down = _powers(1 << max(20, int(len(values) + 1).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return (sums[end] - sums[start]) * down[start]


def windows(hashes: np.ndarray, doc_at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one document, and where each document's runs begin."""
    counts = np.maximum(np.diff(doc_at) - size + 1, 0)
    at = np.concatenate([[0], np.cumsum(counts)])
    start = np.arange(at[-1]) + np.repeat(doc_at[:-1] - at[:-1], counts)
    return mix(runs(hashes, start, start + size)), at


def split(column: pa.Array) -> Iterator[Words]:
    """The words of a string column, some documents at a time; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + CHUNK_BYTES, "right")) - 1)
        ends = offsets[i : j + 1] - offsets[i]
        chunk = data[offsets[i] : offsets[j]]
        inside = ~_IS_SPACE[chunk]
        before = np.concatenate([[False], inside[:-1]]) if len(chunk) else inside
        bounds = ends[:-1][ends[:-1] < len(chunk)]
        before[bounds] = False
        start = np.flatnonzero(inside & ~before)
        last = ~np.concatenate([inside[1:], [False]]) if len(chunk) else inside
        last[ends[1:][ends[1:] > 0] - 1] = True
        end = np.flatnonzero(inside & last) + 1
        yield Words(i, ends, np.searchsorted(start, ends), start, end, chunk)
        i = j
