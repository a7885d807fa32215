"""Texts made to stall an operator, and empty tables. All secrets are made up."""

import base64
import gzip
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlytics.llm import language_id, repeats, secret_scan
from tests.llm import plain


@pytest.mark.parametrize("text", ["%" + "25" * 100_000 + "41", "\\" + "u005c" * 40_000 + "u0041", "%5Cx25" + "5Cx25" * 40_000 + "41", "%25" * 60_000])
def test_deeply_nested_escapes_take_no_time(text):
    begin = time.process_time()
    found = secret_scan.find_secrets(f"token = {text}bcdefgh end")[1]
    assert time.process_time() - begin < 20
    if "%25%25" not in text:
        assert any(s.kind == "assign" and s.end == len(text) + 15 for s in found)


def test_nested_escapes_of_letters_of_several_bytes():
    layer = secret_scan._unescaped(secret_scan.Layer("%2525C3%2525A9 %25 %5c %C3%A9"))
    assert layer.text == "%C3%A9 % \\ é" and secret_scan._unescaped(layer).text == "é % \\ é"


@pytest.mark.parametrize("tail", [b"", b"password=trailing1"])
def test_every_member_of_a_gzip_file_is_searched(tail):
    packed = b"".join(gzip.compress(x) for x in (b"nothing here " * 500, b"password=hunter2abc", b"", b"token: abcdefgh")) + tail
    assert secret_scan._unpacked(packed, 10**6) == b"nothing here " * 500 + b"password=hunter2abctoken: abcdefgh" + tail
    assert secret_scan._unpacked(packed, 5000) is None
    assert secret_scan.find_secrets(base64.b64encode(gzip.compress(b"x") + gzip.compress(b"password=hunter2abc")).decode())[1]


def test_many_small_members_take_no_time():
    begin = time.process_time()
    assert secret_scan._unpacked(gzip.compress(b"ab") * 50_000, 10**6) == b"ab" * 50_000
    assert time.process_time() - begin < 20


def test_long_runs_are_few_segments():
    data = np.frombuffer(b"a" * 1_000_000 + b"xy" * 100_000, np.uint8)
    row, start, count, _, places = repeats.segments(data, np.array([0, 1_000_000, len(data)]), 200)
    assert len(row) < 40 and count.sum() == len(data) - 2 * 199 and places.min() > 1


def test_repeats_in_repetitive_texts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 700)
    monkeypatch.setattr(repeats, "SEGMENT", 300)
    word = "".join(chr(97 + i * i % 23) for i in range(230))
    texts = ["a" * 5000, "ab" * 700 + "c" * 199, "b" * 200, "c" * 201, "x" * 199 + "y" + "x" * 199, word + "z" + word[:199], word[10:] + "q", " " * 1999 + word]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text_key: (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), plain.sha256(bytes(r.kept))) for r in repeats.remove_repeats(df).collect()}
    assert [got[k[0]] for k in df.select(F.xxhash64("text")).collect()] == plain.repeats(texts, 200)


def test_a_huge_run_of_one_letter(spark):
    df = spark.createDataFrame([("a" * 20_000_000,), ("b" * 10,)], "text string")
    begin = time.time()
    assert sorted((r.n_bytes, len(r.kept)) for r in repeats.remove_repeats(df).collect()) == [(10, 10), (20_000_000, 0)]
    assert time.time() - begin < 120


def test_no_language_to_learn(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "id int, text string, lang string")
    assert language_id.train(docs) is None
    assert [(r.lang_pred, r.score) for r in language_id.identify(docs, None).collect()] == [("und", 0.0)]
    assert language_id.identify(docs.limit(0), language_id.train(docs.limit(0))).count() == 0
