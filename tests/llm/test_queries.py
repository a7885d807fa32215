"""The corpus queries and the pipeline on a small folder of made-up tables, against plain versions."""

import hashlib
from base64 import b32encode
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from learnlytics.llm import decontaminate, queries
from tests.llm import plain

RNG = np.random.default_rng(11)


def prose(n, words=5000):
    return " ".join(f"w{i}" for i in RNG.integers(0, words, n))


ITEM, COPIED, PLAIN = prose(40), prose(300), prose(300)
CUT = f"({prose(400)}. "
#: Made-up documents; the last two hold a benchmark item, and invented credentials stand in some.
TEXTS = [None, "", "?!", "few words", COPIED, COPIED, COPIED + " more", PLAIN, f"{prose(200)} password: hunter22x {prose(200)}",
         "the same words " * 60, f"AKIA{'Q7' * 10} and {'0a' * 16}", f"{prose(30)} {ITEM.upper()}", f"{CUT}{ITEM}, {prose(600)}\n"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")
    save("documents", [(i, t, "xx", "made up", len(t or "")) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, source string, n_chars long")
    save("benchmark", [(1, ITEM), (2, "few words"), (3, None)], "item_id long, text string")
    save("pages", [(1, "http://a.net/x", "<p>é"), (2, "https://EXAMPLE.net/en/?q", None), (3, None, "<p>é"), (4, "x://b.example.com/de/", ""), (5, "x://k.org", "b")],
         "page_id long, url string, html string")
    return out


def rows_of(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_pages(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    got = rows_of(queries.url_verdicts(spark, folder), "page_id", "host", "path", "rule", "verdict")
    assert got == Counter((p.page_id, *plain.host_path(p.url), *plain.url_rule(p.url, queries.URL_RULES)) for p in pages)
    data = {p.page_id: (p.html or "").encode() for p in pages}
    last = {b: i for i, b in sorted(data.items())}
    want = [(i, len(b), b32encode(hashlib.sha1(b).digest()).decode(), "response" if last[b] == i else "revisit", None if last[b] == i else last[b])
            for i, b in data.items()]
    assert rows_of(queries.page_archives(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == Counter(want)


def test_documents(spark, folder):
    ledger = queries.quality_ledger(spark, folder)
    measured = {i: plain.quality(t) for i, t in enumerate(TEXTS)}
    assert rows_of(ledger, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == Counter(
        (i, *m, m[0] < 50 or 100 * m[4] > 50 * m[0]) for i, m in measured.items())
    assert ledger.filter("base_failed and kept").isEmpty()
    found = {i: plain.passages(t, [(1, ITEM), (2, "few words")]) for i, t in enumerate(TEXTS)}
    assert rows_of(queries.benchmark_passages(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == Counter(
        (i, n, hit, len(ids), plain.sha256(",".join(ids)), hit > 0 and 20 * hit >= n) for i, (n, hit, ids) in found.items())
    assert rows_of(queries.secret_spans(spark, folder), "doc_id", "base_sha256", "spans") == Counter(
        (i, plain.sha256(",".join(plain.secrets(t))), ",".join(plain.secrets(t))) for i, t in enumerate(TEXTS))
    assert rows_of(queries.repeated_passages(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == Counter(
        (i, *r) for i, r in enumerate(plain.repeats(TEXTS, 200)))
    classes = {r.doc_id: (r.class_id, r.class_size) for r in queries.near_duplicates(spark, folder).collect()}
    assert classes == {i: (4, 3) if 4 <= i <= 6 else (i, 1) for i in range(len(TEXTS))}


def test_pipeline(spark, folder):
    """Each stage takes what the one before it kept."""
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert [sorted(k) for k in kept] == [[4, 5, 6, 7, 8, 11, 12], [4, 7, 8, 11, 12], [4, 7, 8, 12], [4, 7, 8, 12]]
    assert kept[2][12] == TEXTS[12].replace(f"{ITEM}, ", "") and kept[2][7] == PLAIN
    assert kept[3][8] == TEXTS[8].replace("password: hunter22x", "[secret]")
    assert docs.filter("n_chars != length(text)").isEmpty()
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {4, 7, 8, 12}
    assert all(stage(spark, docs.limit(0), folder).isEmpty() for _, stage in corpus_pipeline.STAGES)


def test_passages_are_cut_between_words(spark):
    rows = [("a b c d", [(1, 3)], "a d"), (" (a-b) c! ", [(0, 2)], " (c! "), ("é🙂, b", [(1, 2)], "é🙂, "), ("a b c d e", [(0, 2), (3, 5)], "c "),
            ("a b", [], "a b"), ("a b", [(0, 1)], "a b"), (None, [], None)]
    df = spark.createDataFrame(rows, "text string, spans array<struct<start:long,end:long>>, want string")
    got = df.select(decontaminate.cut_passages(df.text, df.spans, 2), decontaminate.cut_passages(df.text, df.spans, 1), "want").collect()
    assert [r[1 if r.want and r.want.startswith("é") else 0] for r in got] == [r[2] for r in rows]
