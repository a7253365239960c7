"""A full-text index of integer symbols with wavelet-tree ranks."""

from __future__ import annotations

import numpy as np

from .suffixes import suffix_array

SAMPLE_STEP = 8


class FMIndex:
    """Counts and locates phrases in ``text`` (symbols from 1).

    The wavelet tree is stored level by level: symbols are stably split by one
    bit a level, and running counts of ones give ranks in one look-up each.
    Searches take many phrases at a time.
    """

    def __init__(self, text: np.ndarray):
        text = np.append(np.asarray(text, np.int64), 0)
        order = suffix_array(text)
        self._last = text[order - 1]
        self._first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self._levels = []
        symbols = self._last
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            one = (symbols >> bit) & 1
            self._levels.append((bit, np.concatenate([[0], np.cumsum(one)]), int(len(one) - one.sum())))
            symbols = np.concatenate([symbols[one == 0], symbols[one == 1]])
        self._sampled = order % SAMPLE_STEP == 0
        self._sample_rank = np.cumsum(self._sampled) - 1
        self._samples = order[self._sampled]

    def _rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol among the first ``rows`` last symbols."""
        start, end = np.zeros_like(rows), rows
        for bit, ones, zeros in self._levels:
            one = (symbols >> bit) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges [low, high) of suffixes that start with each phrase (one
        a line of the array), by backward search."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self._last), np.int64)
        live = np.arange(len(phrases))
        for symbols in phrases.T[::-1]:
            known = symbols[live] < len(self._first) - 1
            high[live[~known]] = low[live[~known]]
            live = live[known]
            symbol = symbols[live]
            low[live] = self._first[symbol] + self._rank(symbol, low[live])
            high[live] = self._first[symbol] + self._rank(symbol, high[live])
            live = live[high[live] > low[live]]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row's suffix, found by stepping back to the
        nearest sampled position."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        live = np.flatnonzero(~self._sampled[rows])
        while len(live):
            symbol = self._last[rows[live]]
            rows[live] = self._first[symbol] + self._rank(symbol, rows[live])
            steps[live] += 1
            live = live[~self._sampled[rows[live]]]
        return self._samples[self._sample_rank[rows]] + steps
