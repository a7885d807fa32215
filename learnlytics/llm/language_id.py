"""Language identification by compression: which language codes a text shortest?

For each language, prediction by partial matching gives every byte a
probability from the longest context seen in training. A byte that is new in
its context costs an escape, and is then coded with a context shorter by one
byte, without the bytes that the longer context would have coded itself. So
the probabilities of all bytes in a context add up to one, and code lengths
are exact. Statistics are frozen after training: a byte's cost depends on its
context alone, and a text's code length is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from learnlytics.llm import arrays
from learnlytics.session import ship_package

ORDER = 4
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] = _FOLD[0x61:0x7B]


def grams(data: np.ndarray, offsets: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``order`` bytes before it as one integer, the byte
    itself lowest, and the row of each; A-Z count as a-z, and line breaks
    precede every row."""
    n = len(offsets) - 1
    row = np.repeat(np.arange(n), np.diff(offsets))
    padded = np.full(len(data) + order * n, 0x0A, np.uint8)
    at = np.arange(len(data)) + order * (row + 1)
    padded[at] = _FOLD[data]
    out = np.zeros(len(data), np.int64)
    for k in range(order, -1, -1):
        out = out << 8 | padded[at - k]
    return out, row


@dataclass
class ContextTree:
    """Costs in nats for every language, by context length.

    ``keys[o]`` are the sorted contexts of length ``o`` with their byte;
    ``costs[o]`` has a row for each, with a column per language. ``contexts[o]``
    and ``escapes[o]`` hold the cost of leaving a context.
    """

    languages: list[str]
    keys: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    @staticmethod
    def fit(languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray, order: int = ORDER) -> ContextTree:
        """Build the tree from counts of full-length grams per language."""
        tree, size = ContextTree(languages, [], [], [], []), len(languages)
        for o in range(order + 1):
            if o == 0:
                keys, at = np.arange(256), gram & 255
            else:
                keys, at = np.unique(gram & ((1 << 8 * (o + 1)) - 1), return_inverse=True)
            n = np.bincount(at * size + language, count, len(keys) * size).reshape(-1, size)
            shorter = np.exp(-tree.code(keys & ((1 << 8 * o) - 1), o - 1)) if o else np.full((256, size), 1 / 256)
            contexts, of = np.unique(keys >> 8, return_inverse=True)
            add = lambda x: np.stack([np.bincount(of, x[:, i], len(contexts)) for i in range(size)], 1)
            total, kinds, covered = add(n), add(n > 0), add(np.where(n > 0, shorter, 0))
            # a context that has seen every byte never escapes
            rest = np.maximum(1 - covered, 1e-12)
            every = kinds == 256
            leave = np.where(total > 0, np.where(every, 1e-12, kinds / np.maximum(total + kinds, 1) / rest), 1)
            seen = n / np.maximum(total + np.where(every, 0, kinds), 1)[of]
            tree.keys.append(keys)
            tree.costs.append(-np.log(np.where(n > 0, np.maximum(seen, 1e-300), leave[of] * shorter)))
            tree.contexts.append(contexts)
            tree.escapes.append(-np.log(leave))
        return tree

    def code(self, gram: np.ndarray, order: int | None = None) -> np.ndarray:
        """Code length of each gram's last byte, a column per language."""
        order = len(self.keys) - 1 if order is None else order
        out, open_ = np.zeros((len(gram), len(self.languages))), np.arange(len(gram))
        for o in range(order, -1, -1):
            key = gram[open_] & ((1 << 8 * (o + 1)) - 1)
            at = np.minimum(np.searchsorted(self.keys[o], key), len(self.keys[o]) - 1)
            found = self.keys[o][at] == key
            out[open_[found]] += self.costs[o][at[found]]
            open_, key = open_[~found], key[~found] >> 8
            if not len(open_):
                break
            at = np.minimum(np.searchsorted(self.contexts[o], key), len(self.contexts[o]) - 1)
            known = self.contexts[o][at] == key
            out[open_[known]] += self.escapes[o][at[known]]
        return out

    def lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length of each row in each language."""
        gram, row = grams(data, offsets, len(self.keys) - 1)
        # equal grams cost the same: look each up once
        distinct, at = np.unique(gram, return_inverse=True)
        cost = self.code(distinct)
        return np.stack([np.bincount(row, cost[at, i], len(offsets) - 1) for i in range(len(self.languages))], 1)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", docs_per_language: int = 400) -> ContextTree | None:
    """Fit a context tree to a sample of about ``docs_per_language`` distinct whole
    texts of each language, picked by hash; copies count once. Rows without text or language are left
    out; without any other there is no tree. The tree grows with the sample's distinct contexts, not with the corpus."""
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")).filter("lang is not null and text is not null")
    share = rows.select("lang", F.xxhash64("text")).distinct().groupBy("lang").agg((F.lit(docs_per_language) / F.count("*")).alias("share"))
    picked = rows.join(F.broadcast(share), "lang").filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    picked = picked.select("lang", "text").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for first, data, offsets in arrays.blocks(batch.column("text")):
                gram, row = grams(data, offsets)
                own = names[first:first + len(offsets) - 1]
                for name in set(own.tolist()):
                    value, n = np.unique(gram[(own == name)[row]], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(value), pa.string()), pa.array(value), pa.array(n)], ["lang", "gram", "n"])

    counts = picked.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    if not table.num_rows:
        return None
    names = table.column("lang").to_numpy(zero_copy_only=False)
    languages, language = np.unique(names.astype(str), return_inverse=True)
    return ContextTree.fit(languages.tolist(), language, table.column("gram").to_numpy(), table.column("n").to_numpy())


def identify(docs: DataFrame, tree: ContextTree | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, the language with the shortest code for the
    whole text, and ``score``, that language's share of the probability. A text
    that is null or has no letter is ``und`` with a score of 0; so are all texts
    without a tree. Ties go to the first language in alphabetical order.
    Existing columns of these names are replaced, and one named ``_letters`` is dropped."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tree)
    kept = docs.drop("lang_pred", "score", "_letters")
    if tree is None:
        return kept.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    rows = kept.withColumn("_letters", F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False)))
    schema = StructType([*kept.schema, *spark.range(0).select(F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema])

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, "und"], object)
        for batch in batches:
            for first, data, offsets in arrays.blocks(batch.column(text)):
                part = batch.slice(first, len(offsets) - 1)
                length = shared.value.lengths(data, offsets)
                best = length.argmin(axis=1)
                score = 1 / np.exp(length.min(axis=1, keepdims=True) - length).sum(axis=1)
                letters = part.column("_letters").to_numpy(zero_copy_only=False).astype(bool)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(names[np.where(letters, best, -1)], pa.string()), pa.array(np.where(letters, score, 0.0))],
                    schema.names)

    return rows.mapInArrow(guess, schema)
