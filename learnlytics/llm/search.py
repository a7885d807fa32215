"""Ranked lexical search, the wrong way round: documents stream past the queries.

The queries are few and the documents many, so it's the queries that are
indexed: an inverted index from each term to the items that hold it goes to
every task. A document's term counts run through it and give the document's
score for every item at once. Each task keeps the best documents of each item
in a heap of fixed size; the heaps are merged at the end. No document is
shuffled, and no index of the documents is built.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.llm import arrays
from learnlytics.session import ship_package

#: Terms of items that one index may hold; more items are searched in parts.
INDEX_TERMS = 2_000_000
ITEMS_PER_INDEX = 5_000
#: Scores and index entries in memory at a time.
CELLS = 4_000_000
_NO_ID = np.iinfo(np.int64).max


@dataclass
class ItemIndex:
    """Terms of a set of items as sorted hashes, each with the items that hold it."""

    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    n_items: int

    @staticmethod
    def build(texts: pa.Array, item: np.ndarray) -> ItemIndex:
        """Index texts, each under the number of its item; a term counts once per item."""
        hashes, counts = arrays.words(*arrays.flat_bytes(texts))
        owner = np.repeat(item, np.diff(counts))
        order = np.lexsort((owner, hashes))
        hashes, owner = hashes[order], owner[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[:len(hashes)]
        terms, starts = np.unique(hashes[new], return_index=True)
        return ItemIndex(terms, np.append(starts, new.sum()), owner[new], int(item.max()) + 1 if len(item) else 0)

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Length of each text in terms, and ``(row, term number, occurrences)`` of the index's terms in them."""
        hashes, bounds = arrays.words(data, offsets)
        length = np.diff(bounds)
        if not len(self.terms):
            return length, *(np.zeros(0, np.int64),) * 3
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        held = self.terms[at] == hashes
        pair = np.repeat(np.arange(len(length)), length)[held] * len(self.terms) + at[held]
        pair, n = np.unique(pair, return_counts=True)
        return length, pair // len(self.terms), pair % len(self.terms), n

    def score(self, row: np.ndarray, term: np.ndarray, part: np.ndarray, n_rows: int) -> np.ndarray:
        """Sum each term's part over the items that hold it: ``n_rows`` by items."""
        items = np.diff(self.starts)[term]
        entry = np.repeat(self.starts[term] - np.cumsum(items) + items, items) + np.arange(items.sum())
        cell = np.repeat(row, items) * self.n_items + self.items[entry]
        # sums of whole numbers below 2**53, so exact
        return np.bincount(cell, np.repeat(part, items), n_rows * self.n_items).reshape(n_rows, self.n_items)


def _runs(values: np.ndarray) -> tuple[list[int], list[int]]:
    """Begins and ends of the runs of equal values."""
    cuts = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return [0, *cuts], [*cuts, len(values)]


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` entries of each item by score, then by least document."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    place = np.arange(len(item)) - np.searchsorted(item, item)
    return item[place < top], score[place < top], doc[place < top]


def _search(docs: DataFrame, index: ItemIndex, top: int) -> DataFrame:
    """``(item, doc, score)``: the best documents of each item, by its number in the index."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(index)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        holders, n_docs, n_terms = np.zeros(len(own.terms), np.int64), 0, 0
        for batch in batches:
            for _, data, offsets in arrays.blocks(batch.column("text")):
                length, _, term, _ = own.counts(data, offsets)
                holders += np.bincount(term, minlength=len(holders))
                n_docs, n_terms = n_docs + int((length > 0).sum()), n_terms + int(length.sum())
        seen = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.append([-2, -1], seen)), pa.array(np.append([n_docs, n_terms], holders[seen]))], ["term", "n"])

    totals = docs.select("text").mapInArrow(tally, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(len(index.terms) + 2, np.int64)
    sums[totals.column("term").to_numpy()] = totals.column("n").to_numpy()
    n_docs, n_terms = int(sums[-2]), int(sums[-1])
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in sums[:-2]], np.int64)
    weighted = spark.sparkContext.broadcast(weights)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, weight = shared.value, weighted.value
        heap = (np.zeros(0, np.int64),) * 3
        bar = np.zeros(own.n_items)
        for batch in batches:
            ids = batch.column("doc").to_numpy(zero_copy_only=False)
            for first, data, offsets in arrays.blocks(batch.column("text")):
                length, row, term, n = own.counts(data, offsets)
                norm = np.array([10 + 90 * x * n_docs // max(n_terms, 1) for x in length.tolist()], np.int64)
                part = weight[term] * (1_000_000_000 * n // (1000 * n + 8 * norm[row]))
                items = np.diff(own.starts)[term]
                # a few rows at a time, so that the table of scores stays small
                cost = np.cumsum(np.bincount(row, items, len(length)) + own.n_items) // CELLS
                for begin, end in zip(*_runs(cost)):
                    score = own.score(*(x[slice(*np.searchsorted(row, [begin, end]))] for x in (row - begin, term, part)), end - begin)
                    doc, item = np.nonzero((score > 0) & (score >= bar))
                    new = item, score[doc, item].astype(np.int64), ids[first + begin + doc]
                    heap = _best(*(np.concatenate(x) for x in zip(heap, new)), top)
                    full = np.flatnonzero(np.bincount(heap[0], minlength=own.n_items) == top)
                    bar[full] = heap[1][np.searchsorted(heap[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in heap], ["item", "score", "doc"])

    heaps = docs.mapInArrow(rank, "item long, score long, doc long")
    # merged in two steps, so that no task gets the heaps of all others
    order = [F.desc("score"), F.asc("doc")]
    some = Window.partitionBy("item", F.pmod(F.xxhash64("doc"), F.lit(64))).orderBy(*order)
    heaps = heaps.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= top)
    return heaps.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).filter(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = 10, text: str = "text", doc_id: str = "doc_id", item_id: str = "item_id") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents of each item.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count
    as a-z. A document scores for each distinct term of an item that it holds:
    more if the term is rare, if it occurs often, and if the document is short.
    All arithmetic but the logarithm is in whole numbers, so equal scores are
    equal; they go by least ``doc_id``, a whole number. Rows without one come
    last. Repeated documents are ranked one by one; all rows of an ``item_id``
    are one item, null included. Items and documents without terms have no
    rows, nor have documents that share no term.

    The items must fit the driver; they are searched in parts of a fixed size,
    with two passes over the documents for each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(_NO_ID)).alias("doc"), F.col(f"`{text}`").alias("text"))
    asked = items.select(F.col(f"`{item_id}`").alias("id"), F.col(f"`{text}`").alias("text")).distinct().toArrow()
    coded, texts = asked.column("id").combine_chunks().dictionary_encode(null_encoding="encode"), asked.column("text").combine_chunks()
    item = coded.indices.to_numpy()
    sizes = np.bincount(item, np.diff(arrays.words(*arrays.flat_bytes(texts))[1]))
    begin, held, parts = 0, 0, []
    for i, n in enumerate(sizes):
        if i > begin and (held + n > INDEX_TERMS or i - begin == ITEMS_PER_INDEX):
            parts.append((begin, i))
            begin, held = i, 0
        held += n
    names = spark.createDataFrame(pa.table({"item": pa.array(range(len(sizes)), pa.int64()), "id": coded.dictionary}), items.select(
        F.lit(0).cast("long").alias("item"), F.col(f"`{item_id}`").alias("id")).schema)
    found = names.select("item", F.lit(0).cast("long").alias("score"), F.lit(0).cast("long").alias("doc"), F.lit(0).alias("rank")).limit(0)
    for begin, end in [*parts, (begin, len(sizes))] if len(sizes) else []:
        own = (item >= begin) & (item < end)
        index = ItemIndex.build(texts.filter(pa.array(own)), item[own] - begin)
        found = found.unionByName(_search(rows, index, top).withColumn("item", F.col("item") + begin))
    return found.join(F.broadcast(names), "item").select(
        F.col("id").alias(item_id), "rank", F.nullif("doc", F.lit(_NO_ID)).alias(doc_id), "score")
