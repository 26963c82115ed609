"""A full-text index of symbol sequences: backward search over a wavelet matrix, positions from sampled suffixes."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Where the suffixes begin, in sorted order; doubles the compared length until no two are equal."""
    size, width = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (size + 1)
        key[:-width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        steps = np.append(0, np.cumsum(np.diff(key[order]) != 0))
        rank[order] = steps
        if steps[-1] == size - 1 or width >= size:
            return order
        width *= 2


class FmIndex:
    """Finds symbol sequences in runs of symbols.

    ``symbols`` holds runs, each followed by one 0; the symbols of the runs are 1 or greater. Of the suffix
    order it keeps the positions divisible by ``every`` and the first of each run; the others are reached
    by steps to the left.
    """

    def __init__(self, symbols: np.ndarray, every: int = 16):
        ends = symbols == 0
        size, marks = len(symbols), np.cumsum(ends)
        order = suffix_order(np.where(ends, marks, symbols + marks[-1]))  # every end differs, so no suffix outruns its run
        self.before = np.cumsum(np.bincount(symbols, minlength=symbols.max() + 2)) - np.bincount(symbols, minlength=symbols.max() + 2)
        self.size = size
        left = symbols[order - 1]
        self.levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            ones = (left >> bit) & 1
            zeros_before = np.append(0, np.cumsum(1 - ones))
            self.levels.append((bit, zeros_before))
            left = np.concatenate([left[ones == 0], left[ones == 1]])
        sampled = (order % every == 0) | (symbols[order - 1] == 0)
        self.sampled_before, self.samples = np.append(0, np.cumsum(sampled)), order[sampled]

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often the symbol stands left of the first ``at`` suffixes."""
        low = np.zeros_like(at)
        for bit, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            low = np.where(one, zeros[-1] + low - zeros[low], zeros[low])
            at = np.where(one, zeros[-1] + at - zeros[at], zeros[at])
        return at - low

    def left_of(self, at: np.ndarray) -> np.ndarray:
        """The symbol left of a suffix."""
        symbol = np.zeros_like(at)
        for bit, zeros in self.levels:
            one = zeros[at + 1] == zeros[at]
            symbol |= one.astype(symbol.dtype) << bit
            at = np.where(one, zeros[-1] + at - zeros[at], zeros[at])
        return symbol

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For phrases of equal length, a row each: pairs of phrase and position, one for every occurrence."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        alive = np.arange(len(phrases))
        for symbol in phrases.T[::-1]:
            symbol = symbol[alive]
            low, high = (self.before[symbol] + self.rank(symbol, x) for x in (low, high))
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        count = high - low
        at = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
        position, steps = np.empty(len(at), np.int64), 0
        waiting = np.arange(len(at))
        while len(waiting):
            known = self.sampled_before[at + 1] > self.sampled_before[at]
            position[waiting[known]] = self.samples[self.sampled_before[at[known]]] + steps
            waiting, at = waiting[~known], at[~known]
            symbol = self.left_of(at)
            at = self.before[symbol] + self.rank(symbol, at)
            steps += 1
        return np.repeat(alive, count), position
