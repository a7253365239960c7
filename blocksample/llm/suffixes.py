"""Suffix arrays by the difference-cover algorithm, on numpy arrays."""

from __future__ import annotations

import numpy as np


def _triple_names(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rank (from 1) of the three symbols at each position; equal triples tie."""
    pair = text[at] * (int(text.max()) + 1) + text[at + 1]
    if int(text.max()) >= 1 << 20:
        pair = np.unique(pair, return_inverse=True)[1]
    return np.unique(pair * (int(text.max()) + 1) + text[at + 2], return_inverse=True)[1] + 1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` in sorted order.

    Suffixes at positions not divisible by three are sorted first: their
    triples get names, and the string of names is sorted by recursion when
    names repeat.  The rest follow from one symbol and a known rank, and both
    lists are merged.
    """
    n = len(symbols)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    text = np.concatenate([np.asarray(symbols, np.int64) + 1, np.zeros(4, np.int64)])
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    names = _triple_names(text, sample)
    if int(names.max()) == len(sample):
        order = np.argsort(names)
    else:
        order = suffix_array(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sample = sample[order]
    sample = sample[sample < n]

    width = len(rank) + 1
    zeros = np.arange(0, n, 3)
    zeros = zeros[np.argsort(text[zeros] * width + rank[zeros + 1])]
    ones, twos = sample[sample % 3 == 1], sample[sample % 3 == 2]
    before = np.searchsorted(text[ones] * width + rank[ones + 1], text[zeros] * width + rank[zeros + 1])
    both = np.concatenate([twos, zeros])
    pair = np.unique(text[both] * (int(text.max()) + 1) + text[both + 1], return_inverse=True)[1]
    key = pair * width + rank[both + 2]
    before += np.searchsorted(key[:len(twos)], key[len(twos):])

    place = before + np.arange(len(zeros))
    merged, free = np.empty(n, np.int64), np.ones(n, bool)
    merged[place], free[place] = zeros, False
    merged[free] = sample
    return merged
