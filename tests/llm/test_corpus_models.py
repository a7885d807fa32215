"""Collocations, ranked search and the quality classifier: against plain
versions and reference SQL, on made-up tables with odd rows."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from learnlytics.llm import arrays, phrases, quality_classifier, queries, queries_sql, search
from tests.helpers import data_dir, duck
from tests.llm import plain


def sql_rows(folder, sql):
    con = duck(folder)
    for t in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted(con.execute(sql).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["frequent_collocations", "ranked_documents"])
def test_queries_equal_reference_sql(spark, folder, name):
    got = getattr(queries, name)(spark, data_dir(folder))
    assert sorted(map(tuple, got.collect())) == sql_rows(data_dir(folder), getattr(queries_sql, f"{name.upper()}_SQL"))


# --- collocations ----------------------------------------------------------

def plain_collocations(rows, least, words, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain.ascii_lower(text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i:i + k]) for k in range(1, words + 1) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if p[i:j] != p and a >= f[p[i:j]]}
        best = []
        for p in set(often) - inside:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def chatter():
    """Made-up texts of few words, with control characters, repeated rows and a text of one word over and over."""
    rng = random.Random(3)
    words, gaps = ["a", "B", "c", "É", "x1", "the", "\x01q", "a\x00", "漢", "(d)"], [" "] * 8 + ["  ", "\t", ", ", ".", "\n"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60)))) for _ in range(300)]
    return rows + [("en", None), ("en", ""), (None, "a" * 50), ("und", "the " * 7), ("fr", "non " * 40_000)] * 3


@pytest.mark.parametrize("least,words,top", [(5, 5, 2000), (2, 5, 50), (3, 2, 100), (4, 3, 100)])
def test_collocations_equal_plain_ones(spark, chatter, least, words, top):
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in chatter], "lang string, text string, n int, phrase string").repartition(5)
    assert sorted(map(tuple, phrases.collocations(docs, least, words, top).collect())) == plain_collocations(chatter, least, words, top)


def test_sorting_suffixes_takes_little_memory_beside_them():
    """Made-up suffixes of 9 MB; one array of places for all their bytes would take 72 MB."""
    suffixes = pa.array([f"{i:08} some more words follow here " for i in range(225_000)])
    data, offsets = arrays.flat_bytes(suffixes)
    keys = np.zeros((len(suffixes), 6), np.uint64)
    tracemalloc.start()
    try:
        for begin, part, own in arrays.blocks(suffixes):
            phrases._word_keys(part, own, keys[begin:begin + len(own) - 1])
        cut = phrases.slices(data, offsets[:-1], offsets[1:])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert cut.equals(suffixes) and peak < 100e6
    assert len(np.unique(keys[:, 0])) == len(keys) and (keys[:, 1:] == keys[0, 1:]).all()


def test_phrases_spread_over_tasks_are_added_up(spark, chatter, monkeypatch):
    monkeypatch.setattr(phrases, "ROWS_PER_TASK", 40)
    docs = spark.createDataFrame(chatter, "lang string, text string").repartition(7)
    assert sorted(map(tuple, phrases.collocations(docs, 5).collect())) == plain_collocations(chatter, 5, 5, 2000)


def test_full_bitmaps_change_nothing(spark, chatter, monkeypatch):
    """Bitmaps of a single word let nearly all phrases through; they are counted and dropped."""
    monkeypatch.setattr(phrases, "BITMAP_BITS", 64)
    docs = spark.createDataFrame(chatter, "lang string, text string").repartition(2)
    assert sorted(map(tuple, phrases.collocations(docs, 20).collect())) == plain_collocations(chatter, 20, 5, 2000)


def test_equal_runs_of_rows():
    rng = np.random.default_rng(2)
    keys = rng.integers(1, 4, (500, 4)).astype(np.uint64)
    keys[np.arange(4) >= rng.integers(1, 5, 500)[:, None]] = 0
    weights = rng.integers(1, 5, 500)
    want = Counter()
    for row, w in zip(keys.tolist(), weights.tolist()):
        for d in range(1, 5):
            if row[d - 1]:
                want[tuple(row[:d])] += w
    found = zip(*phrases.equal_runs(keys, weights, 12))
    assert {tuple(keys[p, :d].tolist()): n for p, d, n in found} == {k: n for k, n in want.items() if n >= 12}


def test_no_texts_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


# --- ranked search ---------------------------------------------------------

def plain_search(docs, items, top):
    words = [(i, Counter(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain.ascii_lower(t or "")))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in words), sum(c.total() for _, c in words)
    held = Counter(t for _, c in words for t in c)
    asked = defaultdict(set)
    for i, t in items:
        asked[i] |= set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain.ascii_lower(t or "")))
    out = []
    for item, terms in asked.items():
        scores = []
        for doc, c in words:
            m = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
            s = sum(int(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held[t] + 1)))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            if s > 0:
                scores.append((-s, doc is None, doc))
        out += [(item, r + 1, doc, -s) for r, (s, _, doc) in enumerate(sorted(scores)[:top])]
    return Counter(out)


@pytest.mark.parametrize("per_index,cells", [(5000, 4_000_000), (2, 50)])
def test_search_equals_a_plain_one(spark, monkeypatch, per_index, cells):
    monkeypatch.setattr(search, "ITEMS_PER_INDEX", per_index)
    monkeypatch.setattr(search, "CELLS", cells)
    rng = random.Random(1)
    say = lambda n: " ".join(f"{rng.choice('WwÉ')}{rng.randrange(30)}" for _ in range(n))
    docs = [(i, say(rng.randrange(40))) for i in range(200)] + [(7, "w1 w2"), (7, "w1 w2"), (None, "w3 w4"), (900, None), (901, ""), (902, "w5 " * 30_000)]
    items = [("a", say(5)), ("b", "W1 w1 w2"), ("b", "w1 w2"), ("b", "w9"), (None, "w3"), ("none", None), ("blank", " . "), ("unknown", "zebra"), ("c", "w5")]
    found = search.search(spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, score int").repartition(4),
                          spark.createDataFrame([(i, t, 0) for i, t in items], "item_id string, text string, rank int"), 6)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == plain_search(docs, items, 6)


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert search.search(docs.limit(0), items).collect() == [] == search.search(docs, items.limit(0)).collect()


# --- quality classifier ----------------------------------------------------

def test_held_out_documents_get_their_label(spark):
    folder = data_dir("sf0.01")
    scores = queries.quality_scores(spark, folder)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert scores.count() == docs.count() and scores.filter("score is null or score not between 0 and 1").isEmpty()
    known = scores.filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = known.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count_if(F.col("quality") == 0)).first()
    assert right[0] > 0.97 and right[1] >= 5


def test_classifier_on_odd_rows(spark):
    """Made-up labels: good texts have words, bad ones noise."""
    rng = random.Random(4)
    make = lambda good: " ".join(rng.choice(["sun", "moon", "star"]) + ("" if good else rng.choice(["$$", "##"])) for _ in range(30))
    rows = [(i, make(i % 3), "good" if i % 3 else "bad") for i in range(90)] + [(0, make(0), "bad"), (None, "x", "bad"), (91, None, "good"), (92, "", "good"), (93, "y", None)]
    known = quality_classifier.pick(spark.createDataFrame(rows, "id int, text string, mark string").drop("text"), "mark", "id", 1000)
    docs = spark.createDataFrame([(i, t, "old") for i, t, _ in rows], "id int, text string, score string")
    model = quality_classifier.train(docs.join(known, "id"), label="mark")
    again = quality_classifier.train(docs.join(known, "id").repartition(5), label="mark")
    assert model.labels == ["bad", "good"] and np.array_equal(model.table, again.table)
    odd = spark.createDataFrame([(None, make(0), None), (1, make(1), "x"), (2, None, "x"), (3, "", "x"), (4, "moon " * 50_000, "x")], docs.schema)
    got = {r.id: r.score for r in quality_classifier.score(odd.repartition(2), model, "good").collect()}
    assert got[None] < 0.5 < got[1] and got[4] > 0.5 and got[2] == got[3]
    assert quality_classifier.score(odd.limit(0), model, "good").count() == 0
    assert quality_classifier.train(docs.join(known, "id").limit(0), label="mark") is None
    assert {r.score for r in quality_classifier.score(odd, None, "good").collect()} == {0.5}


def test_ngrams_stay_within_their_text():
    texts = [b"abc abc abc", b"", b"ab", b"zz\tyy zz"]
    data = np.frombuffer(b"".join(texts), np.uint8)
    found = [sorted(zip(r.tolist(), b.tolist())) for r, b in quality_classifier.ngrams(data, np.cumsum([0, *map(len, texts)]))]
    assert [Counter(r for r, _ in kind) for kind in found] == [{0: 9, 3: 6}, {0: 8, 3: 5}, {0: 3, 2: 1, 3: 3}, {0: 2, 3: 2}]
    alone = [sorted(b for _, b in zip(*quality_classifier_kind)) for quality_classifier_kind in quality_classifier.ngrams(np.frombuffer(texts[3], np.uint8), np.array([0, 8]))]
    assert alone == [[b for r, b in kind if r == 3] for kind in found]
