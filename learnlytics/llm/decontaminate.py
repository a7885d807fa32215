"""Find benchmark passages in documents with an FM-index per shard.

Each shard of documents becomes one FM-index over words: a Burrows-Wheeler
transform held in a wavelet matrix. Every window of a benchmark item is
searched backwards, all windows at once; occurrences are located through
sampled suffix positions and merged into spans of hit words.

A word that no item contains can't lie in an occurrence, and neither can a
run of known words shorter than the shortest window. Such words are left out
of the index and only keep the runs apart, so the index grows with what could
match, not with the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from learnlytics.llm import arrays
from learnlytics.llm.suffixes import suffix_array
from learnlytics.session import ship_package

SHARD_BYTES = 8_000_000
#: The phrases are held by the driver and each Python worker, about 100 bytes a word.
MAX_PHRASE_WORDS = 5_000_000


class WordIndex:
    """FM-index over runs of symbols 1, 2, ..., each run followed by a 0."""

    def __init__(self, seq: np.ndarray, every: int = 16):
        n = self.size = len(seq)
        sa = suffix_array(seq)
        bwt = seq[sa - 1]
        # stepping back must stop at a run's first word: separators aren't in the order of what follows them
        self.sampled = (sa % every == 0) | (bwt == 0)
        self.levels = max(1, int(seq.max()).bit_length())
        self.below = np.append(0, np.cumsum(np.bincount(seq, minlength=1 << self.levels)))
        self.bits, self.ranks, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bit = (bwt >> level) & 1
            self.bits.append(bit)
            self.ranks.append(np.append(0, np.cumsum(bit)))
            self.zeros.append(n - int(self.ranks[-1][-1]))
            bwt = np.concatenate([bwt[bit == 0], bwt[bit == 1]])
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = sa[self.sampled]

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each ``symbol`` in the transform before row ``at``."""
        low, high = np.zeros_like(at), at
        for level, ranks, zeros in zip(reversed(range(self.levels)), self.ranks, self.zeros):
            one = (symbol >> level) & 1 == 1
            low = np.where(one, zeros + ranks[low], low - ranks[low])
            high = np.where(one, zeros + ranks[high], high - ranks[high])
        return high - low

    def symbol(self, row: np.ndarray) -> np.ndarray:
        """The transform's symbol in each row."""
        out = np.zeros_like(row)
        for bits, ranks, zeros in zip(self.bits, self.ranks, self.zeros):
            one = bits[row] == 1
            out = 2 * out + one
            row = np.where(one, zeros + ranks[row], row - ranks[row])
        return out

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the suffixes that start with each phrase (rows of a
        matrix, filled up with -1 on the left)."""
        low = np.zeros(len(phrases), np.int64)
        # words beyond the indexed symbols occur nowhere
        high = np.where((phrases < 1 << self.levels).all(axis=1), self.size, 0)
        for column in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((phrases[:, column] >= 0) & (low < high))
            symbol = phrases[live, column]
            low[live] = self.below[symbol] + self.rank(symbol, low[live])
            high[live] = self.below[symbol] + self.rank(symbol, high[live])
        return low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step back until a sampled one is met."""
        steps, at, open_ = np.zeros_like(row), row.copy(), np.flatnonzero(~self.sampled[row])
        while len(open_):
            symbol = self.symbol(at[open_])
            at[open_] = self.below[symbol] + self.rank(symbol, at[open_])
            steps[open_] += 1
            open_ = open_[~self.sampled[at[open_]]]
        return self.samples[self.sample_rank[at]] + steps


class Phrases:
    """The distinct windows of all items, as symbols 1, 2, ... of their vocabulary."""

    def __init__(self, items: list[tuple[object, str | None]], size: int):
        data = pa.array([t for _, t in items], pa.string())
        hashes, counts = arrays.words(*arrays.flat_bytes(data))
        if len(hashes) > MAX_PHRASE_WORDS:
            raise ValueError(f"{len(hashes)} benchmark words; {MAX_PHRASE_WORDS} fit one search, so search the items in parts")
        self.vocabulary, symbols = np.unique(hashes, return_inverse=True)
        found: dict[tuple[int, ...], list[int]] = {}
        for item, (a, b) in enumerate(zip(counts[:-1].tolist(), counts[1:].tolist())):
            own = (symbols[a:b] + 1).tolist()
            for k in range(max(1, len(own) - size + 1) if own else 0):
                found.setdefault(tuple(own[k:k + size]), []).append(item)
        self.windows = np.array([(-1,) * (size - len(w)) + w for w in found], np.int64).reshape(-1, size)
        self.lengths = (self.windows >= 0).sum(axis=1)
        self.items = [np.unique(i) for i in found.values()]
        self.ids = [i for i, _ in items]

    def hits(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[set[int]]]:
        """Which words are hit, and for each document the items that occur in it."""
        hit, items = np.zeros(len(hashes) + 1, np.int64), [set() for _ in counts[1:]]
        if not len(self.windows) or not len(hashes):
            return hit[:-1] > 0, items
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        # runs of known words within one document
        head = known.copy()
        head[1:] &= ~known[:-1]
        starts = counts[:-1][counts[:-1] < len(known)]
        head[starts] = known[starts]
        word = np.flatnonzero(known)
        run = np.cumsum(head[word]) - 1
        word = word[np.bincount(run, minlength=1)[run] >= self.lengths.min()] if len(word) else word
        if not len(word):
            return hit[:-1] > 0, items
        # each run is followed by a separator
        new = np.append(head[word][1:], True)
        seq = np.zeros(len(word) + int(new.sum()), np.int64)
        place = np.arange(len(word)) + np.cumsum(new) - new
        seq[place] = at[word] + 1
        origin = np.zeros(len(seq), np.int64)
        origin[place] = word
        index = WordIndex(seq)
        low, high = index.search(self.windows)
        window = np.repeat(np.arange(len(low)), high - low)
        row = np.arange(len(window)) + np.repeat(low - (np.cumsum(high - low) - (high - low)), high - low)
        begin = origin[index.locate(row)]
        np.add.at(hit, begin, 1)
        np.add.at(hit, begin + self.lengths[window], -1)
        doc = np.searchsorted(counts, begin, "right") - 1
        for d, w in np.unique(np.stack([doc, window], 1), axis=0).tolist():
            items[d].update(self.items[w].tolist())
        return np.cumsum(hit)[:-1] > 0, items


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 13, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (hit words as ``[start, end)`` word
    numbers) and ``items`` (sorted ids, as strings, of the items with a window
    in the document).

    Words are runs of ASCII letters and digits and of anything beyond ASCII,
    with A-Z lower-cased. A window is ``size`` consecutive words of an item;
    an item of fewer words, but not none, is one window. Null texts have no
    words; items with a null id are searched but not listed. Columns of
    ``docs`` with the new names are replaced.
    """
    ship_package(docs.sparkSession)
    rows = benchmark.select(F.col(f"`{item_id}`").cast("string"), F.col(f"`{item_text}`"))
    phrases = docs.sparkSession.sparkContext.broadcast(Phrases([tuple(r) for r in rows.toLocalIterator()], size))
    kept = docs.drop("n_words", "spans", "items")
    schema = docs.sparkSession.range(0).select(
        F.lit(0).cast("long").alias("n_words"), F.lit(None).cast("array<struct<start:long,end:long>>").alias("spans"),
        F.lit(None).cast("array<string>").alias("items")).schema
    full = StructType([*kept.schema, *schema])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = phrases.value
        for whole in batches:
            for first, data, offsets in arrays.blocks(whole.column(text), SHARD_BYTES):
                hashes, counts = arrays.words(data, offsets)
                hit, items = p.hits(hashes, counts)
                spans = []
                for a, b in zip(counts[:-1].tolist(), counts[1:].tolist()):
                    own = hit[a:b]
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], own.view(np.int8), [0]]))) if own.any() else np.zeros(0, np.int64)
                    spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
                names = [sorted({p.ids[i] for i in own if p.ids[i] is not None}) for own in items]
                yield pa.RecordBatch.from_arrays(
                    [*whole.slice(first, len(spans)).columns, pa.array(np.diff(counts)),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(names, pa.list_(pa.string()))], full.names)

    return kept.mapInArrow(search, full)


def hit_words() -> Column:
    """The number of words in ``spans``."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contaminated() -> Column:
    """Whether benchmark passages make up a twentieth of the words or more."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))


#: Characters outside words.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def cut_passages(text: Column, spans: Column, least: int = 13) -> Column:
    """``text`` without the passages of at least ``least`` words in ``spans``, each with the characters up to the next word.

    Shorter ones stay: an item of a few words may be an everyday phrase."""
    cut = F.filter(spans, lambda s: s["end"] - s["start"] >= least)
    head = F.regexp_extract(text, rf"\A{GAP}*", 0)
    words = F.split(F.substring(text, F.length(head) + 1, F.length(text)), rf"(?<={GAP})(?!{GAP}|\z)", -1)
    # what is kept lies between the end of one passage and the start of the next
    begin = F.concat(F.array(F.lit(0).cast("long")), F.transform(cut, lambda s: s["end"]))
    end = F.concat(F.transform(cut, lambda s: s["start"]), F.array(F.size(words).cast("long")))
    part = lambda a, b: F.array_join(F.slice(words, (a + 1).cast("int"), (b - a).cast("int")), "")
    return F.when(F.size(cut) > 0, F.concat(head, F.array_join(F.zip_with(begin, end, part), ""))).otherwise(text)
