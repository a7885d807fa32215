"""Collocations: phrases whose words occur together more often than apart.

Every word starts a suffix of its sentence. Sorting the suffixes by their
words puts equal phrases side by side, so the size of a run of suffixes that
agree in their first words is that phrase's count. A three-way quicksort of
pointers to the suffixes finds these runs word by word, and gives a partition
up as soon as it is too small to hold a frequent phrase.

Words and pairs are counted first. A suffix is only sorted as far as all its
pairs are frequent, and the suffixes are dealt to tasks by their leading words
in sorted order. A task then holds all suffixes of a phrase, except for the
phrases that begin its first or its last suffix; those are added up over tasks.
So one word, pair or group may start any share of the suffixes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.llm import arrays
from learnlytics.session import ship_package, stage_table

#: Bytes that part words, and those of them that no phrase crosses.
_BREAK = np.zeros(256, np.bool_)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAP = _BREAK.copy()
_GAP[list(b" \t")] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] = _FOLD[0x61:0x7B]
_VALUE = arrays.byte_values()
_STEP = np.uint64(0xD6E8FEB86659FD93)

#: Size of the bitmaps of frequent words and pairs that tasks get. Beyond some
#: ten million of them more rare ones pass, which are then counted for nothing.
BITMAP_BITS = 1 << 26
#: Suffixes that one task sorts.
ROWS_PER_TASK = 250_000
#: Strings cut out of a text at a time; their places take eight times their size.
SLICES_AT_ONCE = 50_000


def split(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block of texts: hash, row and sentence of each, and the
    words themselves in lower case, one blank after each, with ``n + 1`` offsets."""
    inside = ~_GAP[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    start, at = np.flatnonzero(first), np.flatnonzero(inside)
    begins = np.flatnonzero(first[at])
    length = np.diff(np.append(begins, len(at)))
    letters = _FOLD[data[at]]
    place = np.arange(len(at)) - np.repeat(begins, length)
    value = _VALUE[letters] * arrays.powers(int(length.max()) if len(length) else 0)[place]
    hashes = arrays.mix(np.add.reduceat(value, begins)) if len(begins) else np.zeros(0, np.uint64)
    text = np.full(len(at) + len(start), 0x20, np.uint8)
    text[np.arange(len(at)) + np.repeat(np.arange(len(start)), length)] = letters
    row = np.searchsorted(offsets, start, "right") - 1
    sentence = np.searchsorted(np.flatnonzero(_BREAK[data]), start) + row
    return hashes, row, sentence, text, np.append(0, np.cumsum(length + 1))


def slices(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Strings ``text[start:end]``; they may overlap."""
    length = end - start
    offsets = np.append(0, np.cumsum(length))
    chars = np.empty(offsets[-1], np.uint8)
    for i in range(0, len(start), SLICES_AT_ONCE):
        at = offsets[i:i + SLICES_AT_ONCE + 1]
        shift = np.repeat(start[i:i + SLICES_AT_ONCE] - at[:-1], np.diff(at))
        chars[at[0]:at[-1]] = text[shift + np.arange(at[0], at[-1])]
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(chars))


def _hash(name: str) -> int:
    return zlib.crc32(name.encode()) << 32 | zlib.adler32(name.encode())


def _phrases(docs: DataFrame, words: int, known: np.ndarray | None) -> DataFrame:
    """``(group, phrase, block, n)``: phrases of the given length with
    their counts per block of texts. One word: every word, and the empty phrase
    for the number of words. Two: pairs of ``known`` words. More: suffixes of
    three to ``words`` words as far as their pairs are ``known``."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(known)

    def has(key: np.ndarray) -> np.ndarray:
        bit = key & np.uint64(BITMAP_BITS - 1)
        return (shared.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(np.bool_)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("group").to_pylist()
            for begin, data, offsets in arrays.blocks(batch.column("text")):
                hashes, row, sentence, text, at = split(data, offsets)
                if not len(hashes):
                    continue
                own = names[begin:begin + len(offsets) - 1]
                key = _keys(hashes, row, own)
                n_words = np.ones(len(key), np.int64)
                if words > 1:
                    pair = _pair_keys(key)
                    ok = sentence[:-1] == sentence[1:]
                    if words == 2:
                        ok &= has(key[:-1]) & has(key[1:])
                        first, key, n_words = np.flatnonzero(ok), pair[ok], 2
                    else:
                        ok &= has(pair)
                        # pairs in a row from each word on, up to the longest phrase
                        run = np.zeros(len(ok) + words, np.int64)
                        for _ in range(words - 1):
                            run[:len(ok)] = np.where(ok, run[1:len(ok) + 1] + 1, 0)
                        first = np.flatnonzero(run >= 2)
                        n_words, whole = run[first] + 1, key[first]
                        for k in range(1, words):
                            more = n_words > k
                            whole[more] = whole[more] * _STEP + key[first[more] + k]
                        key = arrays.mix(whole)
                else:
                    first = np.arange(len(key))
                key, one, n = np.unique(key, return_index=True, return_counts=True)
                first = first[one]
                size = n_words if isinstance(n_words, int) else n_words[one]
                phrase, group = slices(text, at[first], at[first + size]), pa.array(names).take(pa.array(begin + row[first]))
                if words == 1:
                    totals = np.bincount(row, minlength=len(own))
                    phrase = pa.concat_arrays([phrase, pa.array([""] * len(own), pa.string())])
                    group = pa.concat_arrays([group, pa.array(own, pa.string())])
                    n = np.append(n, totals)
                block = np.full(len(n), zlib.crc32(data) & 0x7FFFFFFF, np.int32)
                yield pa.RecordBatch.from_arrays([group, phrase, pa.array(block), pa.array(n)], ["group", "phrase", "block", "n"])

    return docs.mapInArrow(count, "group string, phrase string, block int, n long")


def _keys(hashes: np.ndarray, row: np.ndarray, groups: list[str]) -> np.ndarray:
    """Hash of each word with its group."""
    return arrays.mix(hashes ^ np.array([_hash(x) for x in groups], np.uint64)[row])


def _pair_keys(keys: np.ndarray) -> np.ndarray:
    """Hash of each word with the next one."""
    return arrays.mix(keys[:-1] * _STEP + keys[1:])


def _bitmap(phrases: DataFrame, words: int) -> np.ndarray:
    """A bit for the hash of each phrase of one or two words, in an array of fixed size."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(BITMAP_BITS // 64, np.uint64)
        for batch in batches:
            hashes, row, *_ = split(*arrays.flat_bytes(batch.column("phrase")))
            key = _keys(hashes, row, batch.column("group").to_pylist())
            bit = (key if words == 1 else _pair_keys(key)[::2]) & np.uint64(BITMAP_BITS - 1)
            np.bitwise_or.at(out, bit >> np.uint64(6), np.uint64(1) << (bit & np.uint64(63)))
        at = np.flatnonzero(out)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(out[at].view(np.int64))], ["at", "bits"])

    rows = phrases.select("group", "phrase").mapInArrow(bits, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(BITMAP_BITS // 64, np.uint64)
    out[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return out


def equal_runs(keys: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort rows of ``keys`` by three-way quicksort and report their common beginnings.

    Returns ``(pointer, depth, weight)`` for every beginning of ``depth`` keys
    whose rows weigh at least ``least`` together; the pointer is one of them.
    A key of 0 ends its row. All partitions take a step at once: each is split at
    its middle row's key into less, equal and greater; the equal part moves on to
    the next key, and parts that weigh too little are given up.
    """
    pointer, part = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    depth, found = np.zeros(1, np.int64), []
    while len(pointer):
        begins = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        key = keys[pointer, depth[part]]
        pivot = key[(begins + np.append(begins[1:], len(part)) - 1) // 2]
        side = part * 3 + 1 + (key > pivot[part]) - (key < pivot[part])
        weight = np.bincount(side, weights[pointer], 3 * len(depth)).astype(np.int64)
        equal = np.arange(len(weight)) % 3 == 1
        live = weight >= least
        live[1::3] &= pivot != 0
        deeper = np.repeat(depth, 3) + equal
        one = np.zeros(len(weight), np.int64)
        one[side] = pointer
        new = np.flatnonzero(live & equal)
        found.append((one[new], deeper[new], weight[new]))
        live &= deeper < keys.shape[1]
        kept = live[side]
        pointer, side = pointer[kept], side[kept]
        order = np.argsort(side, kind="stable")
        pointer, side = pointer[order], side[order]
        depth, part = deeper[live], (np.cumsum(live) - 1)[side]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _word_keys(data: np.ndarray, offsets: np.ndarray, out: np.ndarray) -> None:
    """Write the odd hash of each row's ``i``-th word to column ``i``; a blank ends every word."""
    ends = np.flatnonzero(data == 0x20)
    row = np.searchsorted(offsets, ends, "right") - 1
    nth = np.arange(len(ends)) - np.searchsorted(ends, offsets[:-1])[row]
    starts = np.append(0, ends[:-1] + 1)
    place = np.arange(len(data)) - np.repeat(starts, ends - starts + 1)
    value = _VALUE[data] * arrays.powers(int(place.max()) + 1)[place]
    out[row, nth] = arrays.mix(np.add.reduceat(value, starts)) | np.uint64(1)


def _sorted_counts(suffixes: DataFrame, words: int, min_count: int) -> DataFrame:
    """``(group, phrase, n)`` of the phrases of three words or more, from suffixes in sorted ranges."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        group, suffix = (table.column(c).chunk(0) for c in ("group", "suffix"))
        weights = table.column("n").to_numpy()
        data, offsets = arrays.flat_bytes(suffix)
        ends = np.flatnonzero(data == 0x20)
        keys = np.zeros((len(suffix), words + 1), np.uint64)
        for begin, part, own in arrays.blocks(suffix):
            _word_keys(part, own, keys[begin:begin + len(own) - 1, 1:])
        coded = group.dictionary_encode()
        keys[:, 0] = coded.indices.to_numpy().astype(np.uint64) + np.uint64(1)
        pointer, depth, n = equal_runs(keys, weights, min_count)
        # beginnings of the least and the greatest suffix may go on in other tasks
        edges = []
        for extreme in ("min", "max"):
            own = pc.equal(group, pc.min_max(group)[extreme])
            edge = pc.index(pc.and_(own, pc.equal(suffix, pc.min_max(suffix.filter(own))[extreme])), True).as_py()
            edges.append((edge, np.cumprod((keys == keys[edge]) & (keys[edge] != 0), axis=1).sum(1)))
        inner = np.ones(len(pointer), np.bool_)
        for _, shared in edges:
            inner &= shared[pointer] < depth
        pointer, depth, n = [pointer[inner]], [depth[inner]], [n[inner]]
        for i, (edge, shared) in enumerate(edges):
            for d in range(1, words + 2):
                # a beginning of both is reported once
                if keys[edge, d - 1:d].all() and not (i and edges[0][1][edge] >= d):
                    pointer.append([edge]), depth.append([d]), n.append([weights[shared >= d].sum()])
        pointer, depth, n = (np.concatenate(x).astype(np.int64) for x in (pointer, depth, n))
        long = depth > 3
        pointer, depth, n = pointer[long], depth[long], n[long]
        last = ends[np.searchsorted(ends, offsets[pointer]) + depth - 2] + 1
        yield pa.RecordBatch.from_arrays([group.take(pa.array(pointer)), slices(data, offsets[pointer], last), pa.array(n)], ["group", "phrase", "n"])

    # each task sorts about as many suffixes, whatever the input's size
    tasks = max(suffixes.count() // ROWS_PER_TASK + 1, int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = suffixes.repartitionByRange(tasks, "group", "suffix", "block").select("group", "suffix", "n")
    return ranged.mapInArrow(count, "group string, phrase string, n long")


def frequent_phrases(docs: DataFrame, min_count: int = 100, words: int = 5, text: str = "text", group: str = "lang") -> DataFrame:
    """``(group, phrase, n)``: every phrase of up to ``words`` words that occurs
    ``min_count`` times or more in a group's texts, overlaps included.

    Words are parted by blanks and by ``.,;:!?`` and line breaks, which phrases
    don't cross; A-Z count as a-z. The empty phrase counts all words. Texts
    without a group belong to ``und``; null is an empty text. A phrase's words are
    parted by one blank each.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(f"`{group}`").cast("string"), F.lit("und")).alias("group"), F.col(f"`{text}`").alias("text"))

    def frequent(counts: DataFrame, name: str) -> DataFrame:
        return stage_table(counts.groupBy("group", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count), name)

    out = single = frequent(_phrases(rows, 1, None), "words")
    if words > 1:
        pairs = frequent(_phrases(rows, 2, _bitmap(single.filter("phrase != ''"), 1)), "pairs")
        out = single.unionByName(pairs)
    if words > 2:
        suffixes = stage_table(_phrases(rows, words, _bitmap(pairs, 2)).select("group", F.col("phrase").alias("suffix"), "block", "n"), "suffixes")
        longer = _sorted_counts(suffixes, words, min_count).groupBy("group", "phrase").agg(F.sum("n").alias("n"))
        out = out.unionByName(longer.filter(F.col("n") >= min_count))
    return out.select("group", F.expr("left(phrase, length(phrase) - 1)").alias("phrase"), "n")


def collocations(docs: DataFrame, min_count: int = 100, words: int = 5, top: int = 2000, text: str = "text", group: str = "lang") -> DataFrame:
    """The ``top`` phrases of each group whose words attract each other most.

    A phrase of count ``a`` is cut in two where its parts, of counts ``l`` and
    ``r``, explain it best; its score is ``1000 * a * n / (l * r)``, rounded
    down, with ``n`` words in all: a thousand times how much more often the
    parts meet than by chance. A phrase that never occurs without a longer one
    around it is left out. Equal scores go by count, then by phrase in byte
    order. Columns: ``group, rank, phrase, a, l, r, n, score``. Without frequent
    phrases there are no rows; copies of a text count each time.
    """
    counts = stage_table(frequent_phrases(docs, min_count, words, text, group), "phrases")
    parts = F.split("phrase", " ")
    long = counts.filter("phrase like '% %'").select("group", "phrase", F.col("n").alias("a"), parts.alias("parts"))
    size = F.size("parts")
    # a phrase lies in a longer one as often as it occurs only if it does so with one more word
    inner = long.filter(size > 2).select("group", "a", F.explode(F.array(F.slice("parts", F.lit(1), size - 1), F.slice("parts", F.lit(2), size - 1))).alias("p"))
    inner = inner.select("group", F.array_join("p", " ").alias("phrase"), "a").distinct()
    long = long.join(inner, ["group", "phrase", "a"], "left_anti")
    cut = lambda k: F.struct(k.alias("k"), F.array_join(F.slice("parts", F.lit(1), k), " ").alias("left"),
                             F.array_join(F.slice("parts", k + 1, size), " ").alias("right"))
    cuts = long.select("group", "phrase", "a", F.inline(F.transform(F.sequence(F.lit(1), size - 1), cut)))
    cuts = cuts.join(counts.select("group", F.col("phrase").alias("left"), F.col("n").alias("l")), ["group", "left"])
    cuts = cuts.join(counts.select("group", F.col("phrase").alias("right"), F.col("n").alias("r")), ["group", "right"])
    cuts = cuts.join(F.broadcast(counts.filter("phrase = ''").select("group", "n")), "group")
    # counts of up to 16 digits, so that the products fit 38
    exact = {c: F.col(c).cast("decimal(16,0)") for c in "anlr"}
    score = F.call_function("div", exact["a"] * F.lit(1000).cast("decimal(4,0)") * exact["n"], exact["l"] * exact["r"])
    best = cuts.groupBy("group", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("b"))
    order = Window.partitionBy("group").orderBy(F.desc("b.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("group", "rank", "phrase", "a", "b.l", "b.r", "n", "b.score")
