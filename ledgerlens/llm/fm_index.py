"""A compressed index of symbol sequences that answers many searches at once, in numpy."""

from __future__ import annotations

import numpy as np

BLOCK = 16384
"""Patterns searched together; few enough for their positions to stay in the processor's cache."""
_BELOW = (1 << np.arange(32, dtype=np.int64)) - 1


def _packed(ones: np.ndarray) -> np.ndarray:
    """A row of bits in numbers of 32 each, whose upper halves count the ones before them."""
    padded = np.zeros((len(ones) // 32 + 1) * 32, bool)
    padded[: len(ones)] = ones
    bits = np.packbits(padded, bitorder="little").view("<u4").astype(np.int64)
    before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
    return before << 32 | bits


class FmIndex:
    """Burrows-Wheeler transform of some sequences, held in a wavelet tree of packed bits.

    A symbol takes two bits in each level of the tree, and four bytes for its place in the sequences.

    ``symbols`` holds the sequences one after the other, each ended by 0; other
    symbols are positive and below ``alphabet``. Suffixes are ordered by their
    first ``depth`` symbols, which is all that patterns up to that length need.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int, depth: int) -> None:
        self.order = self._suffixes(symbols, depth).astype(np.int32)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))])
        column = symbols[self.order - 1]
        self.levels = []
        for bit in range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1):
            ones = (column >> bit & 1).astype(bool)
            self.levels.append((bit, _packed(ones), int((~ones).sum())))
            column = np.concatenate([column[~ones], column[ones]])
        # Following a symbol from two positions, the results differ by its occurrences between them.
        every = np.arange(alphabet)
        self.shift = self.smaller[:-1] - self._follow(self._branches(every), np.zeros_like(every))

    @staticmethod
    def _suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
        """Start of every suffix in order, by sorting pairs of ranks of twice the length each time."""
        rank, length = symbols.astype(np.int64), 1
        while True:
            following = np.roll(rank, -length)
            keys = rank * (int(rank.max()) + 1) + following
            order = np.argsort(keys, kind="stable")
            length *= 2
            if length >= depth:
                return order
            steps = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
            rank = np.empty_like(rank)
            rank[order] = steps

    def _follow(self, bits: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where positions of the transform lead in the last level when each takes its row of branches."""
        for (_, packed, zeros), one in zip(self.levels, bits, strict=True):
            held = packed[at >> 5]
            before = (held >> 32) + np.bitwise_count(held & _BELOW[at & 31])
            at = np.where(one, zeros + before, at - before)
        return at

    def _branches(self, symbols: np.ndarray) -> np.ndarray:
        return np.stack([(symbols >> bit & 1).astype(bool) for bit, _, _ in self.levels])

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of ``patterns`` that occur twice or more, and the range of ``order`` whose suffixes begin with each."""
        parts = [self._search(patterns[i : i + BLOCK], i) for i in range(0, len(patterns), BLOCK)]
        rows, low, high = np.concatenate([np.zeros((3, 0), np.int64), *parts], axis=1)
        return rows, low, high

    def _search(self, patterns: np.ndarray, first: int) -> np.ndarray:
        rows = np.arange(len(patterns))
        last = patterns[:, -1]
        ends = np.stack([self.smaller[last], self.smaller[last + 1]])
        for k in range(patterns.shape[1] - 2, -1, -1):
            # An end of a pattern that occurs once can't begin to occur more often.
            often = ends[1] - ends[0] > 1
            rows, ends = rows[often], ends[:, often]
            symbol = patterns[rows, k]
            ends = self.shift[symbol] + self._follow(self._branches(symbol), ends)
        often = ends[1] - ends[0] > 1
        return np.stack([rows[often] + first, *ends[:, often]])
