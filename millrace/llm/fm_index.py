"""A compressed index of many short texts that is searched backwards.

The Burrows-Wheeler transform of all texts is kept in a wavelet tree (as a
matrix: one row of packed bits per bit of a symbol), which counts any symbol
before any place in one step per bit.
"""

from __future__ import annotations

import numpy as np


class FmIndex:
    """Index of texts of whole numbers from 1 on.

    ``symbols`` holds all texts, each followed by a 0. Intervals are ranges of
    the sorted suffixes; matches are followed up to ``depth`` symbols.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        size, ends = len(symbols), symbols == 0
        longest = int(np.diff(np.flatnonzero(ends), prepend=-1).max(initial=1))
        # Ends sort first and differ from each other, so no comparison runs into the next text.
        rank = np.where(ends, np.cumsum(ends) - 1, symbols + np.count_nonzero(ends)).astype(np.int64)
        width, parts, covered = 1, [], 0
        while True:
            if depth & width:  # ranks of the pieces that make up ``depth`` symbols
                parts.append((covered, rank))
                covered += width
            if width >= longest and width > depth:
                break
            later = np.zeros(size, np.int64)
            later[:-width] = rank[width:] + 1
            _, rank = np.unique(rank * (size + longest + int(symbols.max(initial=0)) + 2) + later, return_inverse=True)
            width *= 2
        order = np.empty(size, np.int64)
        order[rank] = np.arange(size)
        self.order = order

        # Suffixes with equal first ``depth`` symbols lie side by side.
        new = np.zeros(size, bool)
        new[:1] = True
        for shift, part in parts:
            at = part[np.minimum(order + shift, size - 1)]
            new[1:] |= at[1:] != at[:-1]
        self.firsts = np.flatnonzero(new)
        self.group = np.cumsum(new) - 1
        self.lasts = np.append(self.firsts[1:], size)

        # Where the suffixes that start with each symbol begin.
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=2))))
        before = symbols[order - 1]
        self.rows: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for shift in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            bits = before >> shift & 1 > 0
            packed = np.zeros((size >> 6) + 1 << 3, np.uint8)
            packed[: size + 7 >> 3] = np.packbits(bits, bitorder="little")
            words = packed.view("<u8")
            ones = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.rows.append((shift, words, ones, size - int(np.count_nonzero(bits))))
            before = np.concatenate((before[~bits], before[bits]))
        self.base = self._descend(np.arange(len(self.starts) - 1), np.zeros(len(self.starts) - 1, np.int64))

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for shift, words, ones, zeros in self.rows:
            word, bit = places >> 6, (places & 63).astype(np.uint64)
            below = words.take(word) & ((np.uint64(1) << bit) - np.uint64(1))
            one = ones.take(word) + np.bitwise_count(below)
            places = np.where(symbols >> shift & 1, zeros + one, places - one)
        return places

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the same matches with one more symbol in front of each."""
        both = self._descend(np.concatenate((symbols, symbols)), np.concatenate((low, high)))
        start = self.starts[symbols] - self.base[symbols]
        return both[: len(low)] + start, both[len(low) :] + start

    def shorten(self, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the first ``depth`` symbols of longer matches."""
        group = self.group[low]
        return self.firsts[group], self.lasts[group]
