"""Suffix sorting of integer sequences by prefix doubling."""

from __future__ import annotations

import numpy as np


def suffix_array(seq: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``seq`` (non-negative integers) in
    lexicographic order; a suffix sorts before its own extensions.

    The first pass packs as many symbols as fit 62 bits into one key. Each
    further pass doubles the compared length and sorts again only suffixes
    that are still tied.
    """
    n = len(seq)
    if n == 0:
        return np.zeros(0, np.int64)
    bits = (int(seq.max()) + 1).bit_length()
    depth = max(1, 62 // bits)
    key = np.zeros(n, np.int64)
    symbols = seq.astype(np.int64) + 1
    for k in range(depth):
        key <<= bits
        key[:max(n - k, 0)] |= symbols[k:]
    sa = np.argsort(key)
    rank = np.empty(n, np.int64)
    slots, ordered = np.arange(n), key[sa]
    while True:
        head = np.append(True, ordered[1:] != ordered[:-1])
        rank[sa[slots]] = slots[np.maximum.accumulate(np.where(head, np.arange(len(slots)), 0))]
        slots = slots[~(head & np.append(head[1:], True))]
        if not len(slots):
            return sa
        at = sa[slots]
        after = np.where(at + depth < n, rank[np.minimum(at + depth, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + after
        order = np.argsort(key)
        sa[slots], ordered = at[order], key[order]
        depth *= 2
