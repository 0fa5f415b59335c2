"""FM-index of a sequence of small integers, with many patterns searched at once."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    step, n = 1, len(text)
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate([[False], key[order][1:] != key[order][:-1]])
        rank[order] = np.cumsum(fresh)
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class WaveletTree:
    """Ranks of symbols in a sequence: one row of bit counts for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        self.levels: list[tuple[int, np.ndarray]] = []
        for bit in range(max(1, int(largest).bit_length()) - 1, -1, -1):
            zero = (symbols >> bit) & 1 == 0
            counts = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(zero, out=counts[1:])
            self.levels.append((bit, counts))
            symbols = np.concatenate([symbols[zero], symbols[~zero]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its end position."""
        start = np.zeros(len(end), np.int64)
        for bit, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            below_end, below_start = zeros[end], zeros[start]
            end = np.where(one, zeros[-1] + end - below_end, below_end)
            start = np.where(one, zeros[-1] + start - below_start, below_start)
        return end - start


class FMIndex:
    """Backward search over a text of integers from 0 up; 0 separates its parts."""

    def __init__(self, text: np.ndarray, largest: int, sample_every: int = 8) -> None:
        text, largest = np.append(text + 1, 0), largest + 1  # a unique end makes steps exact
        order = suffix_array(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last, largest)
        self.before = np.searchsorted(np.sort(text), np.arange(largest + 2))
        sampled = order % sample_every == 0
        self.sampled, self.samples = sampled, order[sampled]
        self.sample_rank = np.cumsum(sampled) - 1
        self.size = len(text)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of equal length to ``(pattern number, first suffix, end suffix)`` of hits."""
        number = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[number, column] + 1
            low = self.before[symbol] + self.tree.rank(symbol, low)
            high = self.before[symbol] + self.tree.rank(symbol, high)
            found = low < high
            number, low, high = number[found], low[found], high[found]
        return number, low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, stepping back to the next sampled position."""
        at, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        walking = np.flatnonzero(~self.sampled[at])
        while len(walking):
            symbol = self.last[at[walking]]
            at[walking] = self.before[symbol] + self.tree.rank(symbol, at[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[at[walking]]]
        return self.samples[self.sample_rank[at]] + steps
