"""Lists and evaluations of both recommenders against a plain version."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from learnlytics.plans import jobs, recommend
from learnlytics.schema import TEST_TERMS, TRAIN_TERMS
from learnlytics.sources.tables import load_tables
from tests.helpers import data_dir
from tests.plain_recommenders import GOOD, Plain, ndcg

FOLDER = "sf0.001"


def tables():
    return (pd.read_parquet(f"{data_dir(FOLDER)}/{t}.parquet") for t in ("student_info", "courses"))


@pytest.fixture(scope="module")
def plain():
    return Plain(*tables())


def lists(df):
    out = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: r["rank"]):
        out[r["id_student"]].append((r["code_module"], r["score"]))
        assert r["rank"] == len(out[r["id_student"]])
    return out


def assert_lists(got, want):
    want = {s: x for s, x in want.items() if x}
    assert {s: [m for m, _ in x] for s, x in got.items()} == {s: [m for m, _ in x] for s, x in want.items()}
    for s, x in want.items():
        assert [v for _, v in got[s]] == pytest.approx([v for _, v in x], abs=6e-5)


def test_lists_for_all_students(spark, plain):
    assert_lists(lists(recommend.recommend_collab(spark, data_dir(FOLDER))), {s: plain.collab(s) for s in plain.passed})
    assert_lists(lists(recommend.recommend_content(spark, data_dir(FOLDER))), {s: plain.content(s) for s in plain.passed})


def test_holdout_metrics_and_coverage(spark, plain):
    passes = plain.info[plain.info.good].groupby("id_student").code_module
    hidden = {s: max(m) for s, m in passes if len(m) >= 2}
    seen = {s: plain.passed[s] - {h} for s, h in hidden.items()}
    found = {"content": {s: [m for m, _ in plain.content(s, seen[s], seen[s])] for s in hidden},
             "collab": {s: [m for m, _ in plain.collab(s, seen[s])] for s in hidden}}
    hits = {r.recommender: (r.total, r.hits, r.hit_rate) for r in recommend.holdout_hit_rate(spark, data_dir(FOLDER)).collect()}
    gain = {r.recommender: (r.students, r.mean_ndcg) for r in recommend.holdout_ndcg(spark, data_dir(FOLDER)).collect()}
    for name, x in found.items():
        n = sum(h in x[s] for s, h in hidden.items())
        assert hits[name] == (len(hidden), n, pytest.approx(n / len(hidden)))
        assert gain[name] == (len(hidden), pytest.approx(np.mean([ndcg(x[s], {h}) for s, h in hidden.items()])))
    listed = {"content": {m for s in plain.passed for m, _ in plain.content(s)}, "collab": {m for s in plain.passed for m, _ in plain.collab(s)}}
    for r in recommend.catalog_coverage(spark, data_dir(FOLDER)).collect():
        assert (r.modules, r.catalog, r.coverage) == (len(listed[r.recommender]), len(plain.modules), len(listed[r.recommender]) / len(plain.modules))


def test_personas_get_their_own_lists(spark, plain):
    rows = recommend.persona_recommendations(spark, data_dir(FOLDER)).collect()
    assert {r.persona for r in rows} == {"Distinction", "Pass", "Fail", "Unknown"}
    for s in {r.id_student for r in rows}:
        for name in ("content", "collab"):
            own = sorted((r["rank"], r.code_module) for r in rows if r.id_student == s and r.recommender == name)
            assert [m for _, m in own] == [m for m, _ in getattr(plain, name)(s)]
    results = {(r.id_student, r.persona) for r in rows if r.persona != "Unknown"}
    assert results <= set(zip(plain.info.id_student, plain.info.final_result)) and {r.id_student for r in rows if r.persona == "Unknown"} == {-1}


def test_requests(spark):
    """Made-up requests: an unknown student, unknown modules, nothing known, everything excluded, and a repeated request."""
    plain = Plain(*tables(), keep_ties=True)
    a, b, c, *_ = map(int, sorted(plain.passed))
    first, second = plain.modules[:2]
    asked = [(a, [first, "no such module"], [first]), (b, [], []), (c, [second], plain.modules), (-5, [second], [second]), (-6, ["no such module"], []),
             (a, [first, "no such module"], [first])]
    got = recommend.recommend_on_request(spark, data_dir(FOLDER), spark.createDataFrame(asked, "id_student long, known array<string>, excluded array<string>"))
    assert got.columns == ["recommender", "id_student", "rank", "code_module", "score"]
    assert_lists(lists(got.where("recommender = 'content'")), {s: plain.content(s, x, k) for s, k, x in asked})
    assert_lists(lists(got.where("recommender = 'collab'")), {s: plain.collab(s, x) for s, k, x in asked})


def test_backtest_on_the_next_terms(spark, tmp_path):
    info, courses = tables()
    past = info[info.code_presentation.isin(TRAIN_TERMS)]
    plain = Plain(past, courses[courses.code_presentation.isin(TRAIN_TERMS)], keep_ties=True)
    taken = past.groupby("id_student").code_module.apply(set).to_dict()
    later = info[info.code_presentation.isin(TEST_TERMS) & info.final_result.isin(GOOD)]
    new = {s: set(m) - taken[s] for s, m in later.groupby("id_student").code_module if s in taken and set(m) - taken[s]}
    rows = {r.recommender: r for r in recommend.next_term_backtest(spark, data_dir(FOLDER)).collect()}
    for name in ("content", "collab"):
        found = {s: [m for m, _ in getattr(plain, name)(s, taken[s])] for s in new}
        hits = sum(bool(set(found[s]) & new[s]) for s in new)
        assert (rows[name].students, rows[name].hits, rows[name].hit_rate) == (len(new), hits, pytest.approx(hits / max(len(new), 1)))
        assert rows[name].mean_ndcg == pytest.approx(np.mean([ndcg(found[s], new[s]) for s in new]) if new else 0)
    for name, df in load_tables(spark, data_dir(FOLDER), ["student_info", "courses"]).items():
        df.where(~F.col("code_presentation").isin(*TRAIN_TERMS)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert {tuple(r)[1:] for r in recommend.next_term_backtest(spark, str(tmp_path)).collect()} == {(0, 0, 0.0, 0.0)}


def test_recommendation_job_twice_into_one_folder(spark, tmp_path):
    runs = [sorted(map(tuple, jobs.recommendation_job(spark, data_dir(FOLDER), str(tmp_path)).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and [r[0] for r in runs[0]] == ["collab", "content"]
    for name, rows in (("student_profiles", recommend.student_profiles), ("course_profiles", recommend.course_profiles)):
        assert spark.read.parquet(f"{tmp_path}/{name}").exceptAll(rows(spark, data_dir(FOLDER))).isEmpty()
