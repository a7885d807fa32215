"""Texts of an Arrow batch as flat NumPy arrays, and their words as hashes.

Python tasks here never loop over characters: a block of texts is one byte
array with row offsets, and words, shingles and windows are array operations
on it. Blocks keep the temporary arrays small whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(seed: int = 0) -> np.ndarray:
    """One random-looking odd 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the ``n + 1`` row offsets; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``size`` bytes (one row at least):
    ``(first row, bytes, offsets)``."""
    data, offsets = flat_bytes(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


#: Word characters: ASCII letters and digits and everything beyond ASCII. A-Z count as a-z.
_WORD = np.zeros(256, np.bool_)
_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = byte_values()
_LOWER[0x41:0x5B] = _LOWER[0x61:0x7B]
_STEP = 0xD6E8FEB86659FD93


def powers(n: int) -> np.ndarray:
    """``_STEP ** i`` modulo 2**64 for i below ``n``."""
    out = np.full(n, _STEP, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and the ``n + 1`` offsets of each row's words."""
    inside = _WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    start = np.flatnonzero(first)
    counts = np.searchsorted(start, offsets)
    if not len(start):
        return np.zeros(0, np.uint64), counts
    at = np.flatnonzero(inside)
    begins = np.flatnonzero(first[at])
    place = np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))
    value = _LOWER[data[at]] * powers(int(place.max()) + 1)[place]
    return mix(np.add.reduceat(value, begins)), counts


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values (``len - size + 1`` of them)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(_STEP) + hashes[k:k + n]
    return mix(out)


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word runs of ``size`` within each row, as ``(row, hash)``; a row of fewer
    words, but not none, has one shingle of all its words."""
    n = np.diff(counts)
    row = np.repeat(np.arange(len(n)), np.maximum(n - size + 1, 0))
    before = np.cumsum(np.maximum(n - size + 1, 0)) - np.maximum(n - size + 1, 0)
    at = np.arange(len(row)) - before[row] + counts[:-1][row]
    values = windows(hashes, size)[at] if len(at) else np.zeros(0, np.uint64)
    short = np.flatnonzero((n > 0) & (n < size))
    tails = [windows(hashes[counts[i]:counts[i + 1]], int(n[i]))[0] for i in short]
    return np.concatenate([row, short]), np.concatenate([values, np.array(tails, np.uint64)])
