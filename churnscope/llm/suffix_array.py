"""Suffix arrays of bounded blocks of bytes, by difference-cover sampling in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order.

    ``symbols`` are small non-negative integers. The cover {1, 2} modulo 3 is ranked first (by sorting triples, recursively while
    triples tie); any two suffixes then differ within two symbols or reach
    cover positions whose ranks settle the tie, however long it runs.
    """
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate((symbols.astype(np.int64) + 1, np.zeros(3, np.int64)))
    base = int(s.max()) + 1
    ones = np.arange(1, n + (n % 3 == 1), 3)  # with a sentinel at n, so that both halves of the cover line up
    cover = np.concatenate((ones, np.arange(2, n, 3)))
    _, pairs = np.unique(s[:-1] * base + s[1:], return_inverse=True)
    _, names = np.unique(pairs[cover] * base + s[cover + 2], return_inverse=True)
    if names.max() + 1 < len(cover):
        order = suffix_array(names)
    else:
        order = np.argsort(names)
    rank = np.zeros(n + 3, np.int64)
    rank[cover[order]] = np.arange(1, len(cover) + 1)

    def by_one(i: np.ndarray) -> np.ndarray:
        return s[i] * (n + 3) + rank[i + 1]

    def by_two(i: np.ndarray) -> np.ndarray:
        return pairs[i] * (n + 3) + rank[i + 2]

    sampled = cover[order]
    sampled = sampled[sampled < n]
    first, second = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(by_one(rest))]
    before = np.searchsorted(by_one(first), by_one(rest)) + np.searchsorted(by_two(second), by_two(rest))
    merged = np.empty(n, np.int64)
    slots = before + np.arange(len(rest))
    taken = np.zeros(n, bool)
    taken[slots] = True
    merged[slots] = rest
    merged[~taken] = sampled
    return merged


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of ``starts`` (distinct positions in ``data``) whose next ``length`` bytes also begin at another start."""
    chosen = np.zeros(len(data), bool)
    chosen[starts] = True
    order = suffix_array(data)
    order = order[chosen[order]]
    padded = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    words = np.zeros(len(data), np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k: k + len(data)]
    alike = np.arange(len(order) - 1)
    for step in [*range(0, length - 7, 8), length - 8]:
        alike = alike[words[order[alike] + step] == words[order[alike + 1] + step]]
    return np.unique(np.concatenate((order[alike], order[alike + 1])))
