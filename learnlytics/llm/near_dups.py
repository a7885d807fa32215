"""Near-duplicate documents by weighted MinHash with hashed darts.

A document is a weighted set: its runs of five words, each weighing as often
as it occurs. Darts are thrown at a plane of weight and rank from hashes of
the element alone, so equal elements of different documents get equal darts. A
document keeps the darts below its elements' weights, and of those the
earliest in each of the signature's coordinates. Two signatures agree in a
coordinate with the probability of the documents' weighted Jaccard similarity.

Documents whose signatures agree in a whole band are compared exactly. Within
a band's bucket nobody meets everybody: members are compared with a leader,
the one that shares its bands with the most documents. That is the text at the
heart of a group, to which edited copies are closer than to each other. Members
left over are compared with a leader of their own in the next pass, until a pass
joins no more classes. So each pass costs one comparison a member.

Classes that still share a bucket then are compared member by member, so that
no link is lost. Members are dealt into cells, and two cells at a time are
compared as a whole: a text is moved once for each cell it meets, not once for
each text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.llm import arrays
from learnlytics.llm.components import components
from learnlytics.session import ship_package, stage_table


def weighted(rows: np.ndarray, elements: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``(row, element)`` pairs with the number of times each occurs."""
    pair = arrays.mix(elements + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, count = np.unique(pair, return_index=True, return_counts=True)
    return rows[first], elements[first], count


def signatures(rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """DartMinHash signatures, ``n_rows`` by ``size``; a row without elements has zeros.

    An element's weight axis is split at 1, 2, 4, ...; in each region darts
    arrive in order of rank as a Poisson process, drawn from hashes. About
    ``size * (ln size + 3)`` darts fill all coordinates of a row, whatever its
    number of elements; a row with a gap is thrown again up to twice the rank.
    """
    out = np.zeros((n_rows, size), np.uint64)
    total = np.bincount(rows, weights, n_rows)
    limit = np.divide(size * (math.log(size) + 3), total, out=np.zeros(n_rows), where=total > 0)
    while len(rows):
        region = np.concatenate([np.flatnonzero(weights > low) for low in _lows(weights)])
        low = np.concatenate([np.full(int((weights > x).sum()), float(x)) for x in _lows(weights)])
        width = np.maximum(low, 1.0)
        row, weight = rows[region], weights[region]
        seed = arrays.mix(elements[region] + low.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
        rank, cells, ranks, darts = np.zeros(len(row)), [], [], []
        while len(row):
            seed = arrays.mix(seed + np.uint64(0x9E3779B97F4A7C15))
            rank = rank - np.log1p((seed >> np.uint64(11)) * -(2.0**-53)) / width
            live = rank <= limit[row]
            row, weight, seed, rank, low, width = (x[live] for x in (row, weight, seed, rank, low, width))
            dart = arrays.mix(seed ^ np.uint64(0xA0761D6478BD642F))
            hit = low + width * ((dart >> np.uint64(11)) * 2.0**-53) < weight
            cells.append(row[hit] * size + (arrays.mix(dart[hit]) % np.uint64(size)).astype(np.int64))
            ranks.append(rank[hit])
            darts.append(dart[hit])
        cell, rank, dart = np.concatenate(cells), np.concatenate(ranks), np.concatenate(darts)
        order = np.lexsort((rank, cell))
        cell, first = np.unique(cell[order], return_index=True)
        filled = np.bincount(cell // size, minlength=n_rows)
        full = filled[cell // size] == size
        out.reshape(-1)[cell[full]] = dart[order][first[full]]
        again = filled[rows] < size
        rows, elements, weights = rows[again], elements[again], weights[again]
        limit = limit * 2
    return out


def _lows(weights: np.ndarray) -> list[int]:
    """Lower ends of the weight regions in use: 0, 1, 2, 4, ..."""
    return [0, *(1 << i for i in range(int(weights.max() - 1).bit_length()))] if weights.max() > 1 else [0]


def similarities(a: pa.Array, b: pa.Array, size: int = 5) -> np.ndarray:
    """Exact weighted Jaccard similarity of word runs, pair by pair."""
    out = []
    for first, data, offsets in arrays.blocks(a):
        n = len(offsets) - 1
        sides = []
        for d, o in ((data, offsets), arrays.flat_bytes(b.slice(first, n))):
            rows, elements, counts = weighted(*arrays.shingles(*arrays.words(d, o), size))
            sides.append((rows, elements, counts))
        rows, elements, counts = (np.concatenate(x) for x in zip(*sides))
        pair = arrays.mix(elements + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(pair)
        same = np.flatnonzero(pair[order][1:] == pair[order][:-1])
        shared = np.bincount(rows[order[same]], np.minimum(counts[order[same]], counts[order[same + 1]]), n)
        total = np.bincount(rows, counts, n)
        out.append(np.divide(shared, total - shared, out=np.zeros(n), where=total > shared))
    return np.concatenate(out) if out else np.zeros(0)


def all_similarities(texts: pa.Array, size: int = 5) -> np.ndarray:
    """Exact weighted Jaccard similarity of word runs, of every text with every other.

    An element that occurs k times counts as k elements, so that the weight two
    texts share is a number of common elements. Elements of the same texts are
    counted together.
    """
    n = len(texts)
    rows, elements, counts = weighted(*arrays.shingles(*arrays.words(*arrays.flat_bytes(texts)), size))
    total = np.bincount(rows, counts, n)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    rows, elements = np.repeat(rows, counts), arrays.mix(np.repeat(elements, counts) + nth.astype(np.uint64))
    order = np.argsort(elements)
    rows, elements = rows[order], elements[order]
    first = np.flatnonzero(np.append(True, elements[1:] != elements[:-1])[:len(elements)])
    holders = np.diff(np.append(first, len(elements)))
    sets = np.add.reduceat(arrays.mix(rows.astype(np.uint64) + np.uint64(1)), first) if len(first) else elements
    _, one, times = np.unique(sets, return_index=True, return_counts=True)
    one, times = one[holders[one] > 1], times[holders[one] > 1]
    shared = np.zeros((n, n))
    for at in range(0, len(one), 4096):
        sizes = holders[one[at:at + 4096]]
        column = np.repeat(np.arange(len(sizes)), sizes)
        entry = np.repeat(first[one[at:at + 4096]] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(column))
        held = np.zeros((n, len(sizes)))
        held[rows[entry], column] = 1
        shared += (held * times[at:at + 4096]) @ held.T
    both = total[:, None] + total - shared
    return np.divide(shared, both, out=np.zeros((n, n)), where=both > 0)


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, words: int = 5, bands: int = 16, band_size: int = 4,
                           text: str = "text") -> DataFrame:
    """``(text_key, class_key)`` for every distinct text with a near duplicate.

    Keys are ``xxhash64`` of the text. Two texts with a similarity of
    ``threshold`` or more are linked, and linked texts share a class. Words
    are compared in lower case, without punctuation. Texts without words, null
    and empty ones included, have no near duplicates.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.xxhash64(f"`{text}`").alias("key"), F.col(f"`{text}`").alias("text")).filter("text is not null")
    size = bands * band_size

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in arrays.blocks(batch.column("text")):
                hashes, counts = arrays.words(data, offsets)
                n = len(counts) - 1
                signed = signatures(*weighted(*arrays.shingles(hashes, counts, words)), n, size)
                band = np.repeat(np.arange(bands, dtype=np.uint64)[None], n, 0)
                for i in range(band_size):
                    band = arrays.mix(band + signed[:, i::band_size])
                rows = np.flatnonzero(np.diff(counts))
                keys = batch.column("key").slice(first, n).to_numpy()[rows]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(keys, bands)), pa.array(band[rows].view(np.int64).reshape(-1))],
                                                 ["key", "band"])

    # copies of one text have equal bands and meet here, before anything is compared
    members = stage_table(texts.mapInArrow(sign, "key long, band long").distinct(), "bands")
    # texts that share no bucket have nothing to be compared with
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    central = members.join(sizes, "band").groupBy("key").agg(
        F.struct(F.sum(F.col("n") - 1), F.xxhash64("key")).alias("rank"), F.collect_list(F.struct("band", "n")).alias("bands"))
    central = stage_table(central, "central")

    leader = F.max(F.struct("rank", "key", "root"))
    links = labels = None
    while True:
        if labels is None:
            named = central.select("key", "rank", "bands", F.col("key").alias("root"))
        else:
            named = central.join(labels, F.col("key") == F.col("node"), "left").select("key", "rank", "bands", F.coalesce("root", "key").alias("root"))
        # a bucket of two has nothing left to compare after the first pass
        named = named.select("key", "rank", "root", F.inline("bands")).filter(F.col("n") > (1 if labels is None else 2))
        heads = named.groupBy("band", "n").agg(leader.alias("head"), F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
        if labels is not None:
            rest = _meet(named, heads.select("band", "n", F.col("head.root").alias("done"))).filter("root != done")
            heads = rest.groupBy("band", "n").agg(leader.alias("head"))
        pairs = _meet(named, heads.select("band", "n", "head")).filter(F.col("root") != F.col("head.root"))
        pairs = pairs.select(F.greatest("key", "head.key").alias("a"), F.least("key", "head.key").alias("b")).distinct()
        if links is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = stage_table(pairs, "pairs")
        own = stage_table(_texts_of(pairs, texts), "compared")
        if links is None:
            # all that share a bucket with others; later passes compare no others, so the corpus is moved only once
            texts = own
        new = stage_table(_linked(pairs, own, threshold, words), "linked")
        if links is not None and new.isEmpty():
            break
        compared = pairs if links is None else compared.union(pairs)
        links = new if links is None else links.union(new)
        labels = components(links)
    new = stage_table(_linked_classes(central, labels, texts, threshold, words), "linked")
    if not new.isEmpty():
        labels = components(links.union(new))
    return labels.select(F.col("node").alias("text_key"), F.col("root").alias("class_key"))


#: Members of a bucket that meet its leader in one task, on average at most.
PART_MEMBERS = 1000


def _meet(members: DataFrame, heads: DataFrame) -> DataFrame:
    """Every member beside the row of its bucket in ``heads``; a bucket of many members is split over several tasks."""
    parts = F.ceil(F.col("n") / PART_MEMBERS)
    dealt = members.withColumn("part", F.pmod(F.xxhash64("key"), parts))
    return dealt.join(heads.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))), ["band", "n", "part"])


#: Bits of the key filter, in 64-bit words: 8 MB at most, whatever the number of keys.
FILTER_WORDS = 1 << 20


def _texts_of(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """One row ``(key, text)`` for every key in ``pairs``.

    A bitmap of the keys, broadcast, keeps most other texts out of the shuffle.
    With tens of millions of keys it fills up and lets more of them through;
    the join that follows is exact either way.
    """
    used = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    word = F.shiftrightunsigned("key", 6).bitwiseAND(F.lit(FILTER_WORDS - 1)).cast("int").alias("word")
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    bitmap = used.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    likely = texts.withColumn("word", word).join(F.broadcast(bitmap), "word").filter(F.col("bits").bitwiseAND(bit) != 0)
    # copies of one text are merged before the shuffle, however many there are
    return likely.groupBy("key").agg(F.first("text").alias("text")).join(used, "key")


def _linked(pairs: DataFrame, texts: DataFrame, threshold: float, words: int) -> DataFrame:
    """The pairs of text keys whose texts are similar enough."""
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                alike = similarities(batch.column("text_a"), batch.column("text_b"), words) >= threshold
                yield batch.select(["a", "b"]).filter(pa.array(alike))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


#: Texts, and bytes of text, that a cell holds on average at most.
CELL_TEXTS, CELL_BYTES = 200, 4_000_000


def _linked_classes(central: DataFrame, labels: DataFrame, texts: DataFrame, threshold: float, words: int) -> DataFrame:
    """Pairs of classes that share a bucket and have similar enough members there.

    The largest class of a bucket isn't compared with itself; its cells only
    meet those of the other members.
    """
    named = central.join(labels, F.col("key") == F.col("node"), "left").select("key", F.coalesce("root", "key").alias("root"), F.inline("bands"))
    # in a bucket of two the first pass has compared all there is
    named = named.filter("n > 2").select("band", "key", "root")
    mixed = named.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"),
                                      F.bit_xor(F.xxhash64("key")).alias("members")).filter("low != high")
    # buckets of the same members are searched once
    mixed = mixed.groupBy("n", "members").agg(F.min("band").alias("band")).select("band")
    named = named.join(mixed, "band").join(texts.select("key", F.octet_length("text").alias("size")), "key")
    named = stage_table(named, "mixed")

    cells = lambda n, size: F.ceil(F.greatest(n / CELL_TEXTS, size / CELL_BYTES))
    parts = named.groupBy("band", "root").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    parts = parts.groupBy("band").agg(F.max(F.struct("n", "size", "root")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"))
    parts = parts.withColumn("whole", cells(F.col("n"), F.col("size")) == 1).select(
        "band", F.when(~F.col("whole"), F.col("main.root")).alias("main"),
        F.when(F.col("whole"), 1).otherwise(cells(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size"))).alias("others"),
        F.when(F.col("whole"), 0).otherwise(cells(F.col("main.n"), F.col("main.size"))).alias("mains"))
    own = F.when(F.col("root") == F.col("main"), F.col("others") + F.pmod(F.xxhash64("key"), "mains")).otherwise(F.pmod(F.xxhash64("key"), "others"))
    met = F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") + F.col("mains") - 1))
    tiles = named.join(parts, "band").withColumn("own", own).withColumn("met", met).select(
        "band", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"), "others", "key", "root").filter("i < others")

    def compare(tile: pa.Table) -> pa.Table:
        root = tile.column("root").to_numpy()
        a, b = np.nonzero(np.triu(all_similarities(tile.column("text").combine_chunks(), words) >= threshold) & (root[:, None] != root))
        pairs = np.unique(np.sort(np.stack([root[a], root[b]], 1), 1), axis=0)
        return pa.table({"a": pairs[:, 1], "b": pairs[:, 0]})

    moved = tiles.join(texts, "key").select("band", "i", "j", "root", "text")
    return moved.groupBy("band", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def classify(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with ``class_key``, equal for near and exact copies; null where
    the text has no words. An existing column of that name is replaced."""
    kept = docs.drop("class_key")
    classes = near_duplicate_classes(kept, text=text, **options)
    key = F.when(F.col(f"`{text}`").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"), F.xxhash64(f"`{text}`"))
    names = [F.col(f"`{c}`") for c in kept.columns]
    rows = kept.select(F.struct(*names).alias("_row"), key.alias("_key"))
    return rows.join(classes, F.col("_key") == F.col("text_key"), "left").select(
        "_row.*", F.coalesce("class_key", "_key").alias("class_key"))


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of every class, that of the least id (a null
    id comes last; of equal ids, one picked by the text's hash). Documents without words all stay."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = classify(docs.select(F.struct(*columns).alias("_row"), F.col(f"`{doc_id}`").alias("_id"), F.col(f"`{text}`").alias("_text")),
                    text="_text", **options)
    order = Window.partitionBy("class_key").orderBy(F.col("_id").asc_nulls_last(), F.xxhash64("_text"))
    # a rank filter keeps one row per class and task before the shuffle
    first = rows.filter("class_key is not null").withColumn("_rank", F.row_number().over(order)).filter("_rank = 1")
    return first.select("_row.*").union(rows.filter("class_key is null").select("_row.*"))
