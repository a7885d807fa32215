"""Concatenate and cut: all documents' tokens as one stream, in fixed windows.

The first pass tokenizes every document once and writes its ids with the
number of tokens before it in its partition. The partitions' totals, added
up, give each partition's place in the stream; so the second pass knows every
document's global offset without sorting or shuffling anything, and cuts it
where the windows end. Only the last sequence can be short.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.session import ship_package, stage_table

#: The split pattern of the byte-level BPE vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 0
_CACHE_WORDS = 400_000


class WordTokenizer:
    """Token ids of texts, with the ids of each space-separated word remembered.

    No token spans a space that stands between two non-spaces or before one,
    so a text's ids are those of its words with their leading space. Texts
    with other white space around spaces are split with more care. Added tokens
    of the vocabulary, such as an end-of-text mark, keep their own ids inside
    texts; they are read from the JSON file of the same name, if there is one.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.mark = self.encode("\r")[0]
        described = os.path.splitext(ranks_file)[0] + ".json"
        self.added: dict[str, bytes] = {}
        if os.path.exists(described):
            with open(described, encoding="utf-8") as file:
                tokens = json.load(file)["added_tokens"]
            if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in tokens):
                raise ValueError(f"{described} has added tokens that depend on the text around them")
            self.added = {t["content"]: _packed([t["id"]]) for t in tokens}
        longest = sorted(self.added, key=len, reverse=True)
        self.split = re.compile(f"({'|'.join(map(re.escape, longest))})").split if longest else lambda text: [text]
        self.words: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Encode new words in one call, with a carriage return after each."""
        regular = [w for w in words if w and "\r" not in w and not w[0].isspace() and not w[-1].isspace()]
        ids = np.array(self.encode("".join([f" {w}\r" for w in regular])), "<u4")
        raw, start = ids.tobytes(), 0
        for word, end in zip(regular, (4 * np.flatnonzero(ids == self.mark)).tolist()):
            self.words[word] = raw[start:end]
            start = end + 4

    def ids(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        out = self._plain_ids([t if not any(a in t for a in self.added) else "" for t in texts])
        for i, text in enumerate(texts):
            if text and not out[i]:
                parts = self.split(text)
                out[i] = b"".join([self.added.get(p) or own for p, own in zip(parts, self._plain_ids(["" if p in self.added else p for p in parts]))])
        return out

    def _plain_ids(self, texts: list[str]) -> list[bytes]:
        """The ids of texts without added tokens."""
        parts = [t.split(" ") for t in texts]
        if len(self.words) > _CACHE_WORDS:
            self.words.clear()
        self._learn(set().union(*[p[1:] for p in parts]) - self.words.keys())
        out = []
        for text, (first, *rest) in zip(texts, parts):
            try:
                if first[-1:].isspace():
                    raise KeyError(first)
                out.append(_packed(self.encode(first)) + b"".join([self.words[w] for w in rest]))
            except KeyError:  # white space that a split at single spaces would tokenize differently
                out.append(b"".join([_packed(self.encode(part)) for part in re.split(r"(?= \S)", text)]))
        return out


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenize(docs: DataFrame, ranks_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``ids`` (binary, little-endian unsigned
    32-bit, ended by ``END_ID``), ``part`` (its partition) and ``before`` (tokens
    of earlier documents there). ``ranks_file`` must be readable on every
    executor. A null text is empty and has the end id alone."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    schema = rows.select("doc_id", F.lit(b"").alias("ids"), F.lit(0).alias("part"), F.lit(0).cast("long").alias("before")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if ranks_file not in _TOKENIZERS:
            _TOKENIZERS[ranks_file] = WordTokenizer(ranks_file)
        tokenizer, part, seen, end = _TOKENIZERS[ranks_file], TaskContext.get().partitionId(), 0, _packed([END_ID])
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = [i + end for i in tokenizer.ids([t or "" for t in batch.column("text").to_pylist()])]
                sizes = np.array([len(i) // 4 for i in ids], np.int64)
                before = seen + np.cumsum(sizes) - sizes
                seen += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(np.full(len(ids), part, np.int32)), pa.array(before)],
                    ["doc_id", "ids", "part", "before"])

    return rows.mapInArrow(encode, schema)


def with_offsets(rows: DataFrame, size: Column) -> DataFrame:
    """``rows`` with ``at``, the sum of ``size`` over all rows before, from ``part``
    (partition number) and ``before`` (that sum within the partition). Only one
    number per partition is gathered, however many rows there are."""
    totals = rows.groupBy("part").agg(F.max(F.col("before") + size).cast("long").alias("total"))
    bases = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    return rows.join(F.broadcast(bases), "part").withColumn("at", F.col("base") + F.col("before")).drop("base")


def pack(docs: DataFrame, ranks_file: str | None = None, length: int = 1024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut the documents' token stream into sequences of ``length`` tokens.

    One row per piece of a document: ``doc_id``, ``start`` (its document's
    tokens before it), ``length``, ``ids`` (binary, little-endian unsigned
    32-bit), ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset``
    (its place in the sequence). Every token lies in exactly one piece, and
    all sequences but the last are full. Repeated documents are packed as
    often as they occur; an empty table gives no pieces.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = stage_table(tokenize(docs, ranks_file, doc_id, text), "tokens")
    placed = with_offsets(tokens, F.length("ids") / 4).select("doc_id", "ids", "at")
    schema = placed.select("doc_id", F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("length"), "ids",
                           F.lit(0).cast("long").alias("doc_tokens"), F.lit(0).cast("long").alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = batch.column("ids").to_pylist()
                size = np.array([len(i) // 4 for i in ids], np.int64)
                begin = batch.column("at").to_numpy()
                first = begin // length
                pieces = (begin + size - 1) // length - first + 1
                row = np.repeat(np.arange(len(ids)), pieces)
                sequence = first[row] + np.arange(len(row)) - (np.cumsum(pieces) - pieces)[row]
                start = np.maximum(sequence * length, begin[row]) - begin[row]
                stop = np.minimum((sequence + 1) * length, (begin + size)[row]) - begin[row]
                cuts = [ids[r][4 * a:4 * b] for r, a, b in zip(row.tolist(), start.tolist(), stop.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(stop - start), pa.array(cuts, pa.binary()),
                     pa.array(size[row]), pa.array(sequence), pa.array(begin[row] + start - sequence * length)], schema.names)

    return placed.mapInArrow(cut, schema)
