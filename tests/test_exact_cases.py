"""Small hand-built inputs with known answers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from learnlytics.functions.columns import band_fraction, week_index
from learnlytics.operators import engagement as E
from learnlytics.operators import features as FT
from learnlytics.operators import metrics as M
from learnlytics.operators import recommend as RC
from learnlytics.schema import struct_type

KEY = ("AAA", "2013J", 1)


@pytest.fixture(scope="module")
def one_enrolment(spark):
    """One enrolment: site 1 is a resource, site 2 a forum, site 3 unknown."""
    t0 = dt.datetime(2013, 10, 1)
    clicks = spark.createDataFrame(
        [(*KEY, site, day, n, t0) for day, site, n in
         [(-1, 1, 9), (0, 1, 2), (0, 2, 3), (2, 1, 4), (6, 3, 10), (7, 1, 7), (42, 1, 6), (273, 1, 1)]],
        struct_type("student_vle"))
    vle = spark.createDataFrame([(1, "AAA", "2013J", "resource", None, None), (2, "AAA", "2013J", "forum", None, None)],
                                struct_type("vle"))
    assessments = spark.createDataFrame(
        [(11, "AAA", "2013J", "TMA", 5, 10.0), (12, "AAA", "2013J", "CMA", 5, 10.0),
         (13, "AAA", "2013J", "Exam", None, 80.0)], struct_type("assessments"))
    subs = spark.createDataFrame([(11, 1, 3, 0, 80.0), (12, 1, 6, 0, None), (13, 1, 20, 0, 60.0)],
                                 struct_type("student_assessment"))
    return clicks, vle, subs, assessments


def test_weekly_features(one_enrolment):
    clicks, vle, subs, assessments = one_enrolment
    rows = {r["week"]: r for r in FT.weekly_features(clicks, vle, subs, assessments).collect()}
    assert sorted(rows) == [1, 2, 7]
    w1 = rows[1]
    assert (w1.total_clicks, w1.active_days, w1.activity_diversity) == (19, 3, 2)
    assert w1.click_trend_slope == pytest.approx(13 / 14)
    assert w1.recency_score == pytest.approx(6 / 7)
    assert (w1.assessment_submissions, w1.avg_submission_lead_time) == (2, 0.5)
    assert (rows[2].total_clicks, rows[2].active_days, rows[2].click_trend_slope, rows[2].recency_score) == (7, 1, 0, 0)
    assert (rows[7].total_clicks, rows[7].assessment_submissions) == (6, 0)


def test_early_features(one_enrolment):
    clicks, vle, subs, assessments = one_enrolment
    a = FT.early_click_activity(clicks, vle).collect()[0]
    assert (a.total_clicks_w6, a.active_days_w6, a.activity_diversity_w6, a.num_sessions_w6) == (32, 5, 2, 3)
    assert (a.first_active_day_w6, a.last_active_day_w6, a.active_span, a.recency_from_w6) == (0, 42, 42, 0)
    assert a.mean_daily_clicks == pytest.approx(5.333333, abs=1e-6)
    assert a.std_daily_clicks == pytest.approx(2.943920, abs=1e-6)
    w = FT.early_weekly_clicks(clicks).collect()[0]
    assert [w[f"clicks_week_{i}"] for i in range(1, 7)] == [19, 7, 0, 0, 0, 0]
    assert w.click_trend_w6 == pytest.approx(-3.314286, abs=1e-6)
    s = FT.early_assessments(subs, assessments).collect()[0]
    assert (s.num_submissions_w6, s.mean_score_w6, s.mean_lead_time_w6) == (3, 70.0, 0.5)
    assert s.std_score_w6 == pytest.approx(14.142136, abs=1e-6)
    assert (s.late_submissions_w6, s.tma_count, s.cma_count) == (1, 1, 1)
    assert s.score_peer_z is None  # a module with one enrolment has no deviation


def test_lifetime_profile(spark, one_enrolment):
    clicks, vle, subs, assessments = one_enrolment
    info = spark.createDataFrame([(*KEY, "M", "East", "A Level or Equivalent", "20-30%", "0-35", 0, 60, "N", "Pass")],
                                 struct_type("student_info"))
    p = RC.student_profiles(info, clicks, subs, assessments).collect()[0]
    assert (p.total_clicks, p.mean_score, p.num_assessments, p.edu_level, p.result_num) == (42, 70.0, 3, 2, 2)


def test_week_index_and_band(spark):
    df = spark.createDataFrame([(d,) for d in (-8, -1, 0, 6, 7, 272, 273)], "d int")
    assert [r[0] for r in df.select(week_index("d")).collect()] == [-1, 0, 1, 1, 2, 39, 40]
    bands = spark.createDataFrame([("0-10%",), ("10-20",), ("90-100%",), ("?",), (None,)], "b string")
    assert [r[0] for r in bands.select(band_fraction("b")).collect()] == [0.0, 0.1, 0.9, 0.5, 0.5]


def test_registration_features(spark):
    reg = spark.createDataFrame([("A", "T", i, d, None) for i, d in enumerate([-31, -30, 5, None])],
                                struct_type("student_registration"))
    rows = sorted(FT.registration_features(reg).collect(), key=lambda r: r.id_student)
    assert [(r.registered_early, r.days_before_start) for r in rows] == [(1, 31), (0, 30), (0, 0), (0, 0)]


def test_cohort_zscore(spark):
    rows = [("M", "T", i, 1, float(x)) for i, x in enumerate([1, 2, 3])] + \
           [("N", "T", 10 + i, 1, 5.0) for i in range(2)] + [("O", "T", 20, 1, 9.0)]
    df = spark.createDataFrame(rows, "code_module string, code_presentation string, id_student long, week int, x double")
    z = {r.id_student: r.x_adj for r in FT.peer_zscore(df, ["x"], ["code_module", "week"], "_adj").collect()}
    assert [z[0], z[1], z[2]] == pytest.approx([-1.0, 0.0, 1.0])
    assert (z[10], z[11], z[20]) == (0.0, 0.0, None)


def test_quantile_scale(spark):
    df = spark.createDataFrame([(i, 1, x) for i, x in enumerate([1.0, 2.0, 3.0, 10.0, None])],
                               "id_student long, week int, v_adj double")
    got = {r.id_student: r.v_s for r in E.quantile_scale(df, ["v_adj"]).collect()}
    assert [got[i] for i in range(5)] == pytest.approx([0.0, 0.110731, 0.224886, 1.0, 0.5], abs=1e-6)


def test_trajectory_resampling(spark):
    scores = spark.createDataFrame([(*KEY, w, s) for w, s in [(1, 10.0), (2, 40.0), (9, 10.0), (30, 70.0)]],
                                   "code_module string, code_presentation string, id_student long, week int, "
                                   "engagement_score double")
    info = spark.createDataFrame([(*KEY, "Pass")], "code_module string, code_presentation string, id_student long, "
                                                   "final_result string")
    t = E.score_trajectories(scores, info).collect()[0].trajectory
    assert t == pytest.approx([10, 20, 30, 40, 30, 20, 10, 30, 50, 70])
    one = E.score_trajectories(scores.where("week = 9"), info).collect()[0].trajectory
    assert one == [10.0] * 10


def test_archetype_labels(spark):
    prof = spark.createDataFrame([(i, 1, [0.0], lv, de) for i, (lv, de) in
                                  enumerate([(10.0, -30.0), (40.0, -5.0), (50.0, 20.0), (70.0, 0.0)])],
                                 "cluster int, members long, mean_trajectory array<double>, level double, delta double")
    got = {r.cluster: r.archetype for r in E.label_archetypes(prof).collect()}
    assert got == {0: "Declining Engager", 1: "Steady Engager", 2: "Late Recoverer", 3: "Steady Engager"}


def test_alert_tiers_and_curves(spark):
    s = spark.createDataFrame([(p,) for p in (0.19, 0.20, 0.50, 0.75)], "risk double")
    assert [r.tier for r in M.alert_tiers(s).orderBy("risk").collect()] == ["none", "watch", "alert", "critical"]
    lab = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.8)], "target int, risk double")
    cm = {r.threshold: r for r in M.confusion_matrix(lab).collect()}
    assert (cm[0.5].tn, cm[0.5].fp, cm[0.5].fn, cm[0.5].tp) == (1, 1, 0, 2)
    assert M.roc_auc(lab).collect()[0].auc == pytest.approx(0.875)
    assert M.approx_roc_auc(lab).collect()[0].auc == pytest.approx(0.875, abs=0.005)
    roc = sorted((r.threshold, r.fpr, r.tpr) for r in M.roc_curve(lab).collect())
    assert roc[0] == (0.1, 1.0, 1.0) and roc[-1] == (0.8, 0.0, 0.5)
    cal = spark.createDataFrame([(0.0, 0), (0.3, 1), (0.30000001, 1), (1.0, 1)], "risk double, target int")
    assert sorted((r.bin, r.rows) for r in M.calibration_curve(cal).collect()) == [(1, 1), (3, 1), (4, 1), (10, 1)]


def test_empty_class_auc_is_null(spark):
    only = spark.createDataFrame([(1, 0.3), (1, 0.4)], "target int, risk double")
    assert M.roc_auc(only).collect()[0].auc is None


def test_ndcg(spark):
    rel = spark.createDataFrame([(u, "X") for u in range(4)] + [(9, "A"), (9, "C")], "id_student long, code_module string")
    recs = spark.createDataFrame(
        [(0, 1, "X"), (0, 2, "Y"), (0, 3, "Z"), (1, 1, "Y"), (1, 2, "X"), (1, 3, "Z"),
         (2, 1, "Y"), (2, 2, "Z"), (2, 3, "X"), (3, 1, "Y"), (3, 2, "Z"), (3, 3, "W"),
         (9, 1, "A"), (9, 2, "B"), (9, 3, "C")], "id_student long, rank int, code_module string")
    got = {r.id_student: r.ndcg for r in M.ndcg_at_k(recs, rel).collect()}
    assert [got[i] for i in (0, 1, 2, 3, 9)] == pytest.approx([1.0, 0.630930, 0.5, 0.0, 0.919721], abs=1e-6)


# Made-up courses of a craft school: pass, distinction and withdrawal rates,
# enrolments, mean attempts, credits and length.
PROFILES = [
    ("Dyeing", 0.44, 0.05, 0.12, 36, 0.5, 12.0, 45.0),
    ("Glazing", 0.92, 0.31, 0.02, 12, 0.0, 24.0, 90.0),
    ("Kilns", 0.59, 0.22, 0.25, 20, 1.5, 6.0, 30.0),
    ("Weaving", 0.61, 0.47, 0.33, 55, 0.25, 18.0, 120.0),
    ("Whittling", 0.15, 0.01, 0.70, 8, 2.0, 3.0, 15.0),
]
PROFILE_SCHEMA = ("code_module string, avg_pass_rate double, avg_distinction_rate double, withdrawal_rate double, "
                  "total_students long, avg_prev_attempts double, avg_credits double, avg_length double")


@pytest.fixture(scope="module")
def content_setup(spark):
    prof = spark.createDataFrame(PROFILES, PROFILE_SCHEMA)
    vectors = RC.course_vectors(prof)
    cat = RC.collect_catalog(vectors, RC.course_difficulty(prof), RC.content_prior(prof))
    return prof, vectors, cat


def _lists(df):
    return [(r.code_module, r.score) for r in df.orderBy("rank").collect()]


def test_difficulty_and_cold_start(content_setup):
    prof, _, _ = content_setup
    d = {r.code_module: r.difficulty for r in RC.course_difficulty(prof).collect()}
    assert d == {"Dyeing": "hard", "Glazing": "easy", "Kilns": "medium", "Weaving": "easy", "Whittling": "hard"}
    # 0.6 * pass rate - 0.4 * withdrawal rate
    assert _lists(RC.top_n_table(RC.content_prior(prof), 3)) == [("Glazing", 0.544), ("Kilns", 0.254), ("Weaving", 0.234)]


def _expected_list(passed, excluded, struggling):
    """The modules nearest to the passed one by cosine of their standardised
    profiles; a pick loses score for its likeness to better picks."""
    import numpy as np

    x = np.array([p[1:] for p in PROFILES])
    z = (x - x.mean(0)) / x.std(0)
    z = dict(zip([p[0] for p in PROFILES], z / np.linalg.norm(z, axis=1, keepdims=True)))
    hard = {p[0] for p in PROFILES if p[1] < 0.45}
    picks = sorted((m for m in z if m not in excluded and not (struggling and m in hard)), key=lambda m: (-round(z[m] @ z[passed], 12), m))[:3]
    score = lambda i, m: z[m] @ z[passed] * (1 - (RC.DIVERSITY * max(z[m] @ z[q] for q in picks[:i]) if i else 0))
    return [(m, pytest.approx(score(i, m), abs=1e-4)) for i, m in enumerate(picks)]


@pytest.mark.parametrize("passed,excluded,result", [
    ("Kilns", [], "Pass"), ("Kilns", ["Kilns"], "Pass"), ("Glazing", ["Glazing"], "Pass"), ("Dyeing", [], "Fail")])
def test_content_recommendations(spark, content_setup, passed, excluded, result):
    _, vectors, cat = content_setup
    info = spark.createDataFrame([(passed, "2014J", 7, result)],
                                 "code_module string, code_presentation string, id_student long, final_result string")
    known = spark.createDataFrame([(7, passed)], "id_student long, code_module string")
    ex = spark.createDataFrame([(7, m) for m in excluded], "id_student long, code_module string") if excluded else None
    recs = RC.recommend_content(spark.createDataFrame([(7,)], "id_student long"), info, vectors, cat, 3, ex, known)
    assert _lists(recs) == _expected_list(passed, excluded, result == "Fail")


def test_unknown_student_gets_cold_start(spark, content_setup):
    _, vectors, cat = content_setup
    info = spark.createDataFrame([("Dyeing", "2014J", 7, "Pass")],
                                 "code_module string, code_presentation string, id_student long, final_result string")
    recs = RC.recommend_content(spark.createDataFrame([(-1,)], "id_student long"), info, vectors, cat)
    assert [m for m, _ in _lists(recs)] == ["Glazing", "Kilns", "Weaving"]


def test_module_similarity_laws(content_setup):
    _, vectors, _ = content_setup
    sim = {(r.module_a, r.module_b): r.cosine for r in RC.module_similarity(vectors).collect()}
    assert len(sim) == len(PROFILES) ** 2
    for (a, b), c in sim.items():
        assert -1 - 1e-12 <= c <= 1 + 1e-12
        assert c == pytest.approx(sim[(b, a)])
    assert all(sim[(m, m)] == pytest.approx(1.0) for m, *_ in PROFILES)


def test_holdout_split_laws(spark):
    rows = [("A", "T1", 1, "Pass"), ("B", "T1", 1, "Distinction"), ("C", "T1", 1, "Fail"),
            ("A", "T1", 2, "Pass"), ("A", "T2", 2, "Pass"), ("B", "T1", 3, "Pass")]
    info = spark.createDataFrame(rows, "code_module string, code_presentation string, id_student long, "
                                       "final_result string")
    split = {r.id_student: r for r in RC.holdout_split(info, 7).collect()}
    assert sorted(split) == [1, 2]
    assert split[1].hidden_module in ("A", "B") and sorted([split[1].hidden_module, *split[1].visible_modules]) == ["A", "B"]
    assert (split[2].hidden_module, split[2].visible_modules, split[2].passes) == ("A", [], 2)
    last = {r.id_student: r.hidden_module for r in RC.holdout_split(info, pick="last").collect()}
    assert last[1] == "B"


def test_svd_matches_dense(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    x = (rng.random((40, 7)) < 0.35).astype(int)
    rows = [(i, f"M{j}", int(x[i, j])) for i in range(40) for j in range(7) if x[i, j] or rng.random() < 0.3]
    im = spark.createDataFrame(rows, "id_student long, code_module string, success int")
    model = RC.fit_svd(im, 4)
    dense = np.zeros((40, 7))
    for i, m, s in rows:
        dense[i, int(m[1:])] = s
    _, sv, vt = np.linalg.svd(dense, full_matrices=False)
    v = vt[:4].T
    assert model.singular_values == pytest.approx(list(sv[:4]), rel=1e-9)
    assert model.projection() == pytest.approx(v @ v.T, abs=1e-9)
    u = dense @ v
    assert model.explained_variance() == pytest.approx(u.var(0).sum() / dense.var(0).sum(), rel=1e-9)
    got = {(r.id_student, r.code_module): r.score for r in RC.svd_scores(im, model).collect()}
    recon = dense @ v @ v.T
    for (i, m), s in got.items():
        assert s == pytest.approx(recon[i, int(m[1:])], abs=1e-9)
    assert len(got) == len({i for i, _, _ in rows}) * 7


def test_threshold_sweep_matches_brute_force(spark):
    # scores with ties, a null score and both classes at one score
    rows = [(0.9, 1), (0.9, 0), (0.8, 1), (0.7, 1), (0.7, 1), (0.5, 0), (0.4, 1), (0.2, 0), (0.1, 0),
            (None, 1), (0.05, 1)]
    df = spark.createDataFrame(rows, "risk double, target int")
    got = {r["threshold"]: r for r in M.threshold_sweep(df, "risk", min_recall=0.8, min_f1=0.4).collect()}
    scored = [(p, y) for p, y in rows if p is not None]
    pos_all = sum(y for _, y in scored)
    assert sorted(got) == sorted({p for p, _ in scored})
    qualifying = []
    for t, r in got.items():
        tp = sum(1 for p, y in scored if p >= t and y == 1)
        fp = sum(1 for p, y in scored if p >= t and y == 0)
        prec, rec = tp / (tp + fp), tp / pos_all
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        assert (r["tp"], r["fp"], r["fn"]) == (tp, fp, pos_all - tp)
        assert r["precision"] == pytest.approx(prec) and r["recall"] == pytest.approx(rec)
        assert r["f1"] == pytest.approx(f1)
        if rec >= 0.8 and f1 >= 0.4:
            qualifying.append(t)
    assert [t for t, r in got.items() if r["chosen"]] == [max(qualifying)]
    none = M.threshold_sweep(df, "risk", min_recall=1.1).where("chosen").count()
    assert none == 0


def test_shares_within_groups(spark):
    from learnlytics.operators import stats as ST

    rows = [("a", "Pass")] * 3 + [("a", "Fail")] + [("b", "Withdrawn")] * 2 + [("b", None)]
    df = spark.createDataFrame(rows, "archetype string, final_result string")
    got = {(r["archetype"], r["final_result"]): (r["enrolments"], r["share"])
           for r in ST.shares_within(df, "archetype", "final_result", "enrolments").collect()}
    assert got == {("a", "Pass"): (3, 0.75), ("a", "Fail"): (1, 0.25),
                   ("b", "Withdrawn"): (2, pytest.approx(2 / 3)), ("b", None): (1, pytest.approx(1 / 3))}


def test_scores_on_a_bin_edge_lie_in_the_bin_that_begins_there(spark):
    from learnlytics.operators import stats as ST

    scores = [x / 10 for x in range(3, 404)]  # 40 bins of one point each: 0.3, 1.3, ...
    df = spark.createDataFrame([("a", x) for x in scores] + [("one", 7.2)] * 3, "g string, x double")
    got = {(r.g, r.bin): r for r in ST.density_histogram(df, "x", "g", 40).collect()}
    assert [got["a", b]["count"] for b in range(1, 41)] == [10] * 39 + [11]
    assert (got["one", 21]["count"], got["one", 21].density) == (3, pytest.approx(40)) and len(got) == 41


def test_many_page_kinds_fall_back_to_sets(spark):
    # 70 page kinds, more than a 63-bit mask holds
    vle = spark.createDataFrame([(i, "AAA", "2013J", f"kind{i:02d}", None, None) for i in range(70)],
                                struct_type("vle"))
    t0 = dt.datetime(2013, 10, 1)
    clicks = spark.createDataFrame([(*KEY, i, i % 5, 1, t0) for i in range(70)] + [(*KEY, 99, 1, 1, t0)],
                                   struct_type("student_vle"))
    assert FT.activity_type_bits(vle) is None
    w = FT.weekly_activity(clicks, vle).collect()
    assert [(r["week"], r["activity_diversity"], r["active_days"]) for r in w] == [(1, 70, 5)]
    e = FT.early_click_activity(clicks, vle).collect()[0]
    assert (e["activity_diversity_w6"], e["num_sessions_w6"], e["active_days_w6"]) == (70, 71, 5)
    few = vle.where("id_site < 10")
    assert FT.activity_type_bits(few) is not None
    assert FT.weekly_activity(clicks, few).collect()[0]["activity_diversity"] == 10


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_group_quantiles_match_numpy(spark, partitions):
    import numpy as np

    from learnlytics.operators import stats as ST

    rng = np.random.default_rng(7)
    rows = []
    for week in range(1, 6):
        size = [1, 2, 5, 40, 200][week - 1]
        for i in range(size):
            a = float(rng.integers(0, 4))  # many ties
            b = None if i % 3 == 0 else float(rng.normal())
            rows.append((week, a, b, None))
    df = spark.createDataFrame(rows, "week int, a double, b double, c double")
    qs = [0.01, 0.5, 0.99]
    got = {r["week"]: r for r in ST.group_quantiles(df, ["a", "b", "c"], "week", qs, partitions).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    for week, r in got.items():
        for col in ("a", "b"):
            vals = [x[1 if col == "a" else 2] for x in rows if x[0] == week]
            vals = [v for v in vals if v is not None]
            for i, q in enumerate(qs):
                want = float(np.quantile(vals, q)) if vals else None
                assert r[f"{col}__q{i}"] == (pytest.approx(want, abs=1e-12) if want is not None else None)
        assert all(r[f"c__q{i}"] is None for i in range(len(qs)))


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_auc_of_many_scores_is_exact(spark, reuse):
    import numpy as np

    rng = np.random.default_rng(11)
    y = rng.random(50_000) < 0.3
    p = rng.normal(size=50_000) + 0.5 * y
    rank = np.empty(len(p))
    rank[np.argsort(p)] = np.arange(1, len(p) + 1)
    want = (rank[y].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (~y).sum())
    rows = spark.createDataFrame(list(zip(p.tolist(), y.astype(int).tolist())), "risk double, target int").repartition(6)
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        for _ in range(2):
            assert M.roc_auc(rows).first().auc == pytest.approx(want, abs=1e-9)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
