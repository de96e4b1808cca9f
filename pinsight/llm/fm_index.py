"""A compressed FM-index over many short runs of words, for searches in bulk.

All searches run side by side: each step of a backward search is one array
operation for all of them.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Rank queries over a sequence of small integers, one bit vector for each of their bits."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, -len(ones) % 64 + 64)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype="i8")])
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(1 << bits)
        self.first = self._descend(every, np.zeros_like(every))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            word = at >> 6
            low = packed[word] & ((np.uint64(1) << (at & 63).astype("u8")) - np.uint64(1))
            ones = before[word] + np.bitwise_count(low)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its end."""
        return self._descend(symbols, ends) - self.first[symbols]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; quick if no long part of the sequence repeats."""
    width = int(symbols.max() + 1).bit_length()
    step = max(1, 63 // width)  # so many symbols fit one number to begin with
    keys = np.zeros(len(symbols), "i8")
    for i in range(step):
        keys = keys << width
        keys[: max(0, len(symbols) - i)] += symbols[i:] + 1
    while True:
        order = np.argsort(keys)
        ranked = keys[order]
        new = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        if new[-1] == len(order) - 1:
            return order
        rank = np.empty(len(order), "i8")
        rank[order] = new
        after = np.zeros(len(rank), "i8")
        after[: max(0, len(rank) - step)] = rank[step:] + 1
        keys = rank * (len(rank) + 1) + after
        step *= 2


class FMIndex:
    """Index over runs of words, given as lists."""

    def __init__(self, runs: list[list[bytes]]):
        known: dict[bytes, int] = {}
        self.lengths = np.array([len(run) for run in runs])
        words = np.fromiter((known.setdefault(word, len(known) + 1) for run in runs for word in run), "i8")
        # Each run ends with a mark of its own, all below the words; so no match goes beyond a run.
        self.run_of = np.repeat(np.arange(len(runs)), self.lengths + 1)
        self.text = np.zeros(len(self.run_of), "i8")
        marks = np.cumsum(self.lengths + 1) - 1
        inner = np.ones(len(self.text), bool)
        inner[marks] = False
        self.text[inner] = words
        ordered = self.text + len(runs)
        ordered[marks] = np.arange(len(runs))
        self.order = suffix_array(ordered)
        last = self.text[self.order - 1]
        self.tree = WaveletMatrix(last, max(1, len(known).bit_length()))
        self.before = np.concatenate([[0], np.cumsum(np.bincount(last, minlength=len(known) + 1))])

    def matching_statistics(self, ends: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Length, up to ``most``, of the longest match that ends before each text position, and its suffix range."""
        length = np.zeros(len(ends), "i8")
        low, high = np.zeros(len(ends), "i8"), np.full(len(ends), len(self.text), "i8")
        going = np.arange(len(ends))
        for back in range(1, most + 1):
            symbol = self.text[ends[going] - back]
            start = self.before[symbol]
            lower, upper = start + self.tree.rank(np.tile(symbol, 2), np.concatenate([low[going], high[going]])).reshape(2, -1)
            found = (upper > lower) & (symbol > 0)
            going = going[found]
            low[going], high[going], length[going] = lower[found], upper[found], back
        return length, low, high

    def smallest_owner(self, owners: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest owner of the runs in each suffix range; ranges are equal or disjoint, as for matches of one length."""
        starts, where = np.unique(low, return_inverse=True)
        stops = np.zeros(len(starts), "i8")
        stops[where] = high
        bounds = np.stack([starts, stops], axis=1).ravel()
        held = np.append(owners[self.run_of[self.order]], np.iinfo("i8").max)
        return np.minimum.reduceat(held, bounds)[::2][where]
