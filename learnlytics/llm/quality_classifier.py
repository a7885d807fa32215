"""Text classification by averaged word and character n-gram embeddings.

Every word, pair of neighbouring words and run of three or four bytes is
hashed to one of a fixed number of vectors. A text is the average of its
vectors, and a softmax layer turns that into a probability for each label.
Vectors and layer are learned together by stochastic gradient descent, one
text at a time.

The layer is linear, so a learned vector contributes the same to every text
that holds its n-gram. After training each vector shrinks to one number per
label, and scoring a text means adding up table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from learnlytics.llm import arrays
from learnlytics.session import ship_package

BUCKET_BITS = 18
_VALUE = arrays.byte_values(1)
_BLANK = np.zeros(256, np.bool_)
_BLANK[list(b" \t\n\x0b\x0c\r")] = True


def ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(row, bucket)`` of every n-gram of a block of texts, one kind at a time.

    Words are what blanks part, as written. All pairs of equal words are one
    n-gram, whatever the word.
    """
    rows = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    gram = data.astype(np.uint32)
    for n in (2, 3, 4):
        gram = gram[:-1] | data[n - 1:].astype(np.uint32) << np.uint32(8 * (n - 1)) if len(data) >= n else gram[:0]
        if n > 2:
            whole = rows[:len(gram)] == rows[len(rows) - len(gram):]
            yield rows[:len(gram)][whole], ((gram[whole] + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    inside = ~_BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    at = np.flatnonzero(inside)
    begins = np.flatnonzero(first[at])
    if not len(begins):
        return
    place = np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))
    word = arrays.mix(np.add.reduceat(_VALUE[data[at]] * arrays.powers(int(place.max()) + 1)[place], begins))
    row, shift = rows[at[begins]], np.uint64(64 - BUCKET_BITS)
    yield row, word >> shift
    near = row[1:] == row[:-1]
    pair = np.where(word[1:] == word[:-1], np.uint64(0), arrays.mix(word[:-1] * np.uint64(3) + word[1:]))
    yield row[1:][near], pair[near] >> shift


@dataclass
class Classifier:
    """``table[label, bucket]``: what an n-gram adds to a label's log-odds; ``bias``: each label's start."""

    labels: list
    table: np.ndarray
    bias: np.ndarray

    @staticmethod
    def fit(labels: list, label: np.ndarray, texts: list[tuple[np.ndarray, np.ndarray]], dim: int = 16, epochs: int = 5,
            rate: float = 5.0, seed: int = 1) -> Classifier:
        """Learn from texts given as ``(buckets, share of each)``, with ``label`` as numbers into ``labels``."""
        rng = np.random.default_rng(seed)
        vectors = rng.uniform(-1 / dim, 1 / dim, (1 << BUCKET_BITS, dim))
        out, bias = np.zeros((dim, len(labels))), np.zeros(len(labels))
        steps, step = epochs * len(texts), 0
        for _ in range(epochs):
            for i in rng.permutation(len(texts)):
                bucket, share = texts[i]
                own = share @ vectors[bucket]
                odds = own @ out + bias
                error = np.exp(odds - odds.max())
                error /= error.sum()
                error[label[i]] -= 1
                error *= rate * (1 - step / steps)
                vectors[bucket] -= share[:, None] * (out @ error)
                out -= own[:, None] * error
                bias -= error
                step += 1
        return Classifier(labels, np.ascontiguousarray((vectors @ out).T), bias)

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each label, a row per text; a text without n-grams has the bias alone."""
        n = len(offsets) - 1
        sums, total = np.zeros((n, len(self.labels))), np.zeros(n)
        for row, bucket in ngrams(data, offsets):
            total += np.bincount(row, minlength=n)
            for k, table in enumerate(self.table):
                sums[:, k] += np.bincount(row, table[bucket], n)
        odds = self.bias + sums / np.maximum(total, 1)[:, None]
        odds = np.exp(odds - odds.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def pick(labelled: DataFrame, label: str, key: str, per_label: int = 1000) -> DataFrame:
    """About ``per_label`` rows of each label, picked by a hash of ``key``; all if there are fewer. Rows
    without a label or key are left out."""
    rows = labelled.filter(F.col(f"`{label}`").isNotNull() & F.col(f"`{key}`").isNotNull()).select(F.col(f"`{key}`").alias(key), F.col(f"`{label}`").alias(label))
    share = rows.groupBy(label).agg((F.lit(per_label) / F.count("*")).alias("_share"))
    return rows.join(F.broadcast(share), label).filter(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < F.col("_share") * (1 << 30)).select(key, label)


def train(labelled: DataFrame, text: str = "text", label: str = "label", **settings) -> Classifier | None:
    """Learn the labels of a bounded sample of whole texts, such as that of ``pick``.

    Copies with the same label count once; null is an empty text. Tasks turn
    texts into n-gram counts, of which a text has at most as many as there are
    buckets, and the driver learns from these. Without rows there is no classifier.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in arrays.blocks(batch.column("text"), 200_000):
                n = len(offsets) - 1
                rows, buckets = (np.concatenate(x).astype(np.int64) for x in zip(*ngrams(data, offsets), (np.zeros(0),) * 2))
                pair, times = np.unique(rows << BUCKET_BITS | buckets, return_counts=True)
                ends = np.searchsorted(pair, np.arange(n + 1) << BUCKET_BITS).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (pair & ((1 << BUCKET_BITS) - 1), times)]
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, n), *lists], ["label", "bucket", "times"])

    rows = labelled.select(F.col(f"`{label}`").alias("label"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).filter("label is not null").distinct()
    numbers = ArrayType(IntegerType())
    counts = rows.mapInArrow(count, StructType([rows.schema["label"]]).add("bucket", numbers).add("times", numbers)).toArrow()
    if not counts.num_rows:
        return None
    names, number = np.unique(counts.column("label").to_numpy(), return_inverse=True)
    texts = []
    for part in counts.to_batches():
        bucket, times = part.column("bucket"), part.column("times")
        texts += [(b, t / max(t.sum(), 1)) for b, t in zip(bucket.to_numpy(zero_copy_only=False), times.to_numpy(zero_copy_only=False))]
    # the same order whatever the tasks' order, so the same classifier
    order = sorted(range(len(texts)), key=lambda i: (number[i], len(texts[i][0]), texts[i][0].tobytes(), texts[i][1].tobytes()))
    return Classifier.fit(names.tolist(), number[order], [texts[i] for i in order], **settings)


def score(docs: DataFrame, classifier: Classifier | None, label, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the probability of ``label`` for each whole text, in a column that replaces any of its name.

    Null counts as an empty text, which gets a score too. It's one half for all
    texts without a classifier, and 0 or 1 if the classifier knows no other or not this label.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kept = docs.drop(out)
    if classifier is None or label not in classifier.labels:
        return docs.withColumn(out, F.lit(0.5 if classifier is None else 0.0))
    shared, at = spark.sparkContext.broadcast(classifier), classifier.labels.index(label)
    schema = StructType([*kept.schema.fields]).add(out, "double")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in arrays.blocks(batch.column(text)):
                found = shared.value.probabilities(data, offsets)[:, at]
                yield pa.RecordBatch.from_arrays([*batch.slice(first, len(found)).columns, pa.array(found)], schema.names)

    return kept.mapInArrow(rate, schema)
