"""Find and remove long passages that occur more than once in a corpus.

A window is every string of ``length`` bytes. Each window is filed under its
anchor, the least of its short byte runs by hash; equal windows have equal
anchors. Neighbouring windows mostly share one, so a document falls into a few
segments, and only segments whose anchor occurs again can hold a repeat.

Those segments are gathered by anchor and indexed in blocks. The index is the
Burrows-Wheeler transform as runs, with the text positions and common prefix
lengths sampled at the run ends alone. They are enough for the longest match of
every position with the rest of the block: between samples, it shrinks by one
a byte. The more repetitive the text, the fewer runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.llm import arrays
from learnlytics.llm.suffixes import suffix_array
from learnlytics.session import scratch_path, ship_package, stage_table

ANCHOR = 64
INDEX_BYTES = 2_000_000
#: An anchor with more segments than this is too much for one block; its windows are counted by hash instead.
HOT_SEGMENTS = 20_000
#: Bytes whose anchors are found at a time, and windows of a segment at most.
CHUNK = 1 << 22
SEGMENT = 50_000
#: Never part of UTF-8, so it keeps segments apart.
SEPARATOR = 0xFF


def byte_runs(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    part, width, step = arrays.byte_values(7)[data], 1, 0x9E3779B97F4A7C15
    out, used = None, 0
    while True:
        if size & width:
            # parts of falling significance, joined from the left
            out = part[:len(data) - width + 1] if out is None else out[:n] * np.uint64(step) + part[used:used + n]
            used += width
        if used == size:
            return arrays.mix(out[:n])
        part = part[:-width] * np.uint64(step) + part[width:]
        width, step = 2 * width, step * step % 2**64


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of each window's anchor: its least run by hash, the leftmost of equal ones."""
    runs = byte_runs(data, ANCHOR)
    span = length - ANCHOR + 1
    # position in the low bits
    low = (runs >> np.uint64(29)).astype(np.int64) << 28 | np.arange(len(runs))
    width = 1
    while 2 * width <= span:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if span > width:
        low = np.minimum(low[:width - span], low[span - width:])
    position = low & ((1 << 28) - 1)
    return position, runs[position]


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Neighbouring windows with equal anchors: ``(row, first start in the row,
    number of windows, anchor hash, number of places of the anchor)``.

    In a run of one letter the anchor moves along, but its hash stays: that is
    one segment with many places, cut only if it gets long.
    """
    found = [(at, *anchors(data[at:at + CHUNK + length - 1], length)) for at in range(0, len(data) - length + 1, CHUNK)]
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    place, hashes = np.concatenate([at + p for at, p, _ in found]), np.concatenate([h for *_, h in found])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(place)]
    start = np.flatnonzero(np.arange(len(place)) + length <= offsets[1:][row])
    row, place, hashes = row[start], place[start], hashes[start]
    if not len(start):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    new = np.append(True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1]))
    at = np.arange(len(start))
    first = np.flatnonzero((at - np.maximum.accumulate(np.where(new, at, 0))) % SEGMENT == 0)
    moved = np.append(True, place[1:] != place[:-1])
    moved[first] = True
    count = np.diff(np.append(first, len(start)))
    return row[first], start[first] - offsets[:-1][row[first]], count, hashes[first].view(np.int64), np.add.reduceat(moved.astype(np.int64), first)


def longest_matches(text: np.ndarray) -> np.ndarray:
    """For every position of ``text`` the length of the longest string there that
    also starts somewhere else, from the run-length transform's samples."""
    n = len(text)
    sa = suffix_array(text)
    before = text[sa - 1]
    # run ends; the suffixes beside the whole text have no common predecessor
    cut = before[1:] != before[:-1]
    whole = int(np.flatnonzero(sa == 0)[0])
    cut[max(whole - 1, 0):whole + 1] = True
    ends = np.flatnonzero(cut)
    common = _common_prefix(text, sa[ends], sa[ends + 1])
    best = np.zeros(n, np.int64)
    at = np.arange(n)
    for position, edge in ((sa[ends + 1], sa[0]), (sa[ends], sa[-1])):
        value, sampled = np.zeros(n, np.int64), np.zeros(n, bool)
        value[position], sampled[position] = common, True
        sampled[edge] = True
        last = np.maximum.accumulate(np.where(sampled, at, 0))
        best = np.maximum(best, value[last] - (at - last))
    return best


def _common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, eight bytes a step."""
    n = len(text)
    padded = np.append(text, np.zeros(16, np.uint8)).astype(np.uint64)
    word = np.zeros(n + 8, np.uint64)
    for k in range(8):
        word |= padded[k:k + n + 8] << np.uint64(8 * k)
    out, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(open_):
        x, y = a[open_] + out[open_], b[open_] + out[open_]
        differ = word[np.minimum(x, n)] ^ word[np.minimum(y, n)]
        same = (differ == 0) & (x < n) & (y < n)
        stop, bits = open_[~same], differ[~same]
        lowest = bits & (~bits + np.uint64(1))
        out[stop] += np.where(bits > 0, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8, 0)
        open_ = open_[same]
        out[open_] += 8
    return np.minimum(out, n - np.maximum(a, b))


def repeated_windows(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each of some distinct segments, which of its windows also occur elsewhere among them."""
    text = np.frombuffer(b"".join([p + bytes([SEPARATOR]) for p in parts]), np.uint8)
    repeated = longest_matches(text) >= length
    starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
    return [repeated[s:s + len(p) - length + 1] for s, p in zip(starts.tolist(), parts)]


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """``[start, end)`` of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges.reshape(-1, 2).tolist()


def _index(length: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repeats in segments sorted by anchor: whole anchors are gathered up to a block's size."""
        owners: dict[bytes, list[tuple[int, int]]] = {}
        size, now = 0, None

        def flush() -> Iterator[pa.RecordBatch]:
            rows = []
            parts = list(owners)
            for part, flags in zip(parts, repeated_windows(parts, length) if parts else []):
                own = owners[part]
                for a, b in [(0, len(flags))] if len(own) > 1 else _runs(flags):
                    rows += [(key, start + a, start + b + length - 1) for key, start in own]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["key", "start", "end"])

        for batch in batches:
            for anchor, key, start, part in zip(*(batch.column(c).to_pylist() for c in ("anchor", "key", "start", "part"))):
                if anchor != now and size > INDEX_BYTES:
                    yield from flush()
                    owners, size = {}, 0
                now = anchor
                if part not in owners:
                    size += len(part)
                owners.setdefault(part, []).append((key, start))
        yield from flush()

    return mark


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text", hot_segments: int = HOT_SEGMENTS) -> DataFrame:
    """One row per distinct text: ``text_key`` (``xxhash64`` of the text),
    ``spans`` (``[start, end)`` of the removed bytes), ``n_bytes`` and ``kept``
    (the remaining bytes).

    Every byte is removed that a string of ``length`` bytes covers which also
    starts anywhere else in ``docs``, in the same text or another. Texts count
    as UTF-8; a null text counts as an empty one. Copies of a text of at least
    ``length`` bytes remove each other whole.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # one row per distinct text, bucketed by key: the joins below don't move texts again
    texts = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).select(F.xxhash64("text").alias("key"), "text")
    texts = texts.groupBy("key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    name = f"texts_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts.write.bucketBy(buckets, "key").option("path", scratch_path(spark, "texts")).saveAsTable(name)
    texts = spark.table(name)
    texts.schema  # resolved before the catalog entry goes; the files stay
    spark.sql(f"DROP TABLE {name}")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in arrays.blocks(batch.column("text")):
                row, start, count, anchor, places = segments(data, offsets, length)
                keys = batch.column("key").slice(first, len(offsets) - 1).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(keys[row]), pa.array(start), pa.array(count), pa.array(anchor), pa.array(places)],
                                                 ["key", "start", "count", "anchor", "places"])

    found = stage_table(texts.select("key", "text").mapInArrow(find, "key long, start long, count long, anchor long, places long"), "segments")
    again = found.groupBy("anchor").agg(F.count("*").alias("n"), F.sum("places").alias("all")).filter("all > 1").select("anchor", "n")
    again = found.join(again, "anchor").groupBy("key").agg(F.collect_list(F.struct("start", "count", "anchor", "n")).alias("own"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                rows = []
                for key, body, own in zip(*(whole.slice(at, 200).column(c).to_pylist() for c in ("key", "text", "own"))):
                    body = body.encode()
                    rows += [(s["anchor"], s["n"], key, s["start"], body[s["start"]:s["start"] + s["count"] + length - 1]) for s in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["anchor", "n", "key", "start", "part"])

    parts = texts.select("key", "text").join(again, "key").mapInArrow(cut, "anchor long, n long, key long, start long, part binary")
    parts = stage_table(parts, "parts")
    spans = parts.filter(F.col("n") <= hot_segments).repartition("anchor").sortWithinPartitions("anchor")
    spans = spans.mapInArrow(_index(length), "key long, start long, end long")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, start, part in zip(*(batch.column(c).to_pylist() for c in ("key", "start", "part"))):
                value = byte_runs(np.frombuffer(part, np.uint8), length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(value), pa.array(np.full(len(value), key)), pa.array(start + np.arange(len(value)))],
                                                 ["value", "key", "start"])

    hot = parts.filter(F.col("n") > hot_segments).mapInArrow(windows, "value long, key long, start long")
    twice = hot.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1").select("value")
    spans = spans.union(hot.join(twice, "value").select("key", "start", (F.col("start") + length).alias("end")))
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch, removed, kept, sizes = whole.slice(at, 200), [], [], []
                for body, copies, own in zip(*(batch.column(c).to_pylist() for c in ("text", "copies", "spans"))):
                    body = body.encode()
                    cover = np.zeros(len(body) + 1, np.int64)
                    own = [(0, len(body))] if copies > 1 and len(body) >= length else [(s["start"], s["end"]) for s in own or []]
                    if own:
                        a, b = np.array(own).T
                        np.add.at(cover, a, 1)
                        np.add.at(cover, b, -1)
                    gone = np.cumsum(cover)[:-1] > 0
                    removed.append([{"start": a, "end": b} for a, b in _runs(gone)])
                    kept.append(np.frombuffer(body, np.uint8)[~gone].tobytes())
                    sizes.append(len(body))
                yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(removed, pair), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary())],
                                                 ["text_key", "spans", "n_bytes", "kept"])

    return texts.join(spans, "key", "left").select("key", "text", "copies", "spans").mapInArrow(
        drop, "text_key long, spans array<struct<start:long,end:long>>, n_bytes long, kept binary")
