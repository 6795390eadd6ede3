"""An FM-index over a sequence of small integers, searched for many phrases at once.

The Burrows-Wheeler transform of the sequence is kept in a wavelet matrix: one
bit vector per bit of the symbols, with running counts, answers how often a
symbol occurs before a place. Backward search narrows the range of suffixes
that begin with a phrase symbol by symbol, from its last to its first. Every
eighth text position of the suffix array is kept; other positions are found by
stepping back through the text to the nearest kept one.
"""

from __future__ import annotations

import numpy as np

#: Distance of the text positions whose place among the suffixes is kept.
SAMPLED = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by sorting on twice as many symbols each time."""
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranks, step = np.empty(size, dtype=np.int64), 1
    changes = np.diff(symbols[order].astype(np.int64), prepend=-1) != 0
    while True:
        ranks[order] = np.cumsum(changes)
        if changes.all():
            return order
        following = np.zeros(size, dtype=np.int64)
        following[:-step] = ranks[step:]
        pairs = ranks * (size + 1) + following
        order = np.argsort(pairs)
        changes = np.diff(pairs[order], prepend=-1) != 0
        step *= 2


class FMIndex:
    """``symbols`` are at least 1; the index adds an end symbol 0."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int64)
        suffixes = suffix_array(text)
        last = text[suffixes - 1]
        self.size, self.last = len(text), last
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (last >> bit) & 1
            counts = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, counts, len(last) - int(counts[-1])))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.sampled = suffixes % SAMPLED == 0
        self.place = np.cumsum(self.sampled) - 1
        self.kept = suffixes[self.sampled]

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before its place."""
        start = np.zeros_like(places)
        for bit, ones, zeros in self.levels:
            high = (symbols >> bit) & 1 == 1
            start = np.where(high, zeros + ones[start], start - ones[start])
            places = np.where(high, zeros + ones[places], places - ones[places])
        return places - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For phrases of equal length (one a row), the range of suffixes that begin with each."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.size, dtype=np.int64)
        for column in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((low < high) & (phrases[:, column] < len(self.first) - 1))
            symbols = phrases[live, column]
            found = self.first[symbols] + self.rank(symbols, low[live]), self.first[symbols] + self.rank(symbols, high[live])
            high = low.copy()
            low[live], high[live] = found
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text positions of suffixes, given by their rows."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        while len(away := np.flatnonzero(~self.sampled[rows])):
            symbols = self.last[rows[away]]
            rows[away] = self.first[symbols] + self.rank(symbols, rows[away])
            steps[away] += 1
        return self.kept[self.place[rows]] + steps
