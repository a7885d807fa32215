"""Invariants of the fitted models and of the Shapley explanations."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from learnlytics.operators import engagement as E
from learnlytics.operators import explain as X
from learnlytics.operators import risk as R

from tests.plain_shap import tree_shap

# A hand-built tree over three features: node arrays as read from a model.
TINY = {
    "left": [1, 3, 5, -1, -1, -1, -1], "right": [2, 4, 6, -1, -1, -1, -1],
    "feat": [0, 1, 2, -1, -1, -1, -1], "thr": [0.5, 0.5, 0.5, 0, 0, 0, 0],
    "value": [0, 0, 0, 1.0, -2.0, 3.0, 0.5], "cover": [10.0, 6.0, 4.0, 2.0, 4.0, 1.0, 3.0], "scale": 1.0,
}


def _expected_given(tree, x, known, node=0):
    """Path-dependent expectation of the tree with only ``known`` features fixed."""
    if tree["left"][node] < 0:
        return tree["value"][node]
    f, lft, rgt = tree["feat"][node], tree["left"][node], tree["right"][node]
    if f in known:
        return _expected_given(tree, x, known, lft if x[f] <= tree["thr"][node] else rgt)
    c = tree["cover"][node]
    return (tree["cover"][lft] * _expected_given(tree, x, known, lft)
            + tree["cover"][rgt] * _expected_given(tree, x, known, rgt)) / c


def _brute_shapley(tree, x, n):
    phi = [0.0] * n
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for size in range(n):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
                phi[i] += w * (_expected_given(tree, x, set(s) | {i}) - _expected_given(tree, x, set(s)))
    return phi


@pytest.mark.parametrize("x", [[0, 0, 0], [1, 0, 1], [0, 1, 0], [1, 1, 1]])
def test_tree_shap_equals_brute_force(x):
    phi = [0.0] * 3
    tree_shap(x, TINY, phi)
    assert phi == pytest.approx(_brute_shapley(TINY, x, 3), abs=1e-12)
    assert sum(phi) == pytest.approx(_expected_given(TINY, x, {0, 1, 2}) - X.expected_value(TINY), abs=1e-12)


def test_repeated_feature_on_path():
    t = {"left": [1, 3, -1, -1, -1], "right": [2, 4, -1, -1, -1], "feat": [0, 0, -1, -1, -1],
         "thr": [5.0, 2.0, 0, 0, 0], "value": [0, 0, 4.0, 1.0, 2.0], "cover": [8.0, 5.0, 3.0, 2.0, 3.0], "scale": 1.0}
    for x in ([1.0], [3.0], [9.0]):
        phi = [0.0]
        tree_shap(x, t, phi)
        assert phi == pytest.approx(_brute_shapley(t, x, 1), abs=1e-12)


def _random_tree(rng, n_features, depth):
    """A random binary tree in node-array form; features may repeat on a path
    and leaves sit at uneven depths."""
    left, right, feat, thr, value, cover = [], [], [], [], [], []

    def grow(level, c):
        j = len(left)
        left.append(-1), right.append(-1), feat.append(-1), thr.append(0.0), value.append(0.0), cover.append(c)
        if level < depth and (level < 2 or rng.random() < 0.8):
            feat[j] = int(rng.integers(n_features))
            thr[j] = float(rng.normal())
            share = float(rng.uniform(0.1, 0.9))
            left[j] = grow(level + 1, c * share)
            right[j] = grow(level + 1, c * (1 - share))
        else:
            value[j] = float(rng.normal())
        return j

    grow(0, 100.0)
    return {"left": left, "right": right, "feat": feat, "thr": thr, "value": value, "cover": cover,
            "scale": float(rng.uniform(0.5, 2.0))}


@pytest.mark.parametrize("seed", [0, 1, 2, 3])
def test_leaves_equal_recursion(seed):
    rng = np.random.default_rng(seed)
    n = 4
    trees = [_random_tree(rng, n, int(rng.integers(1, 7))) for _ in range(6)]
    x = rng.normal(size=(40, n))
    x[::7, 1] = np.nan  # missing values go right
    x[3] = [t for t in (trees[0]["thr"][0], 0.0, 0.0, 0.0)]  # a value on a threshold goes left
    got = np.zeros((len(x), n))
    for t in trees:
        if t["left"][0] >= 0:
            X.Leaves(t, n).add_to(x, got)
    for r in range(len(x)):
        want = [0.0] * n
        for t in trees:
            tree_shap(list(x[r]), t, want)
        assert got[r] == pytest.approx(want, abs=1e-10)


def test_deep_trees_equal_recursion():
    rng = np.random.default_rng(9)
    n = 12
    deep = _random_tree(rng, n, 10)
    x = rng.normal(size=(6, n))
    want = np.zeros((len(x), n))
    for r in range(len(x)):
        row = [0.0] * n
        tree_shap(list(x[r]), deep, row)
        want[r] = row
    got = np.zeros((len(x), n))
    assert max(len(path) for _, path in X.leaf_paths(deep)) > 8
    X.Leaves(deep, n).add_to(x, got)
    assert np.allclose(got, want, atol=1e-12)


def test_leaves_match_brute_force():
    for x in ([0, 0, 0], [1, 0, 1], [0, 1, 0], [1, 1, 1]):
        phi = np.zeros((1, 3))
        X.Leaves(TINY, 3).add_to(np.array([x], dtype=float), phi)
        assert list(phi[0]) == pytest.approx(_brute_shapley(TINY, x, 3), abs=1e-12)


@pytest.fixture(scope="module")
def risk_rows(spark):
    """Made-up early-warning rows with a planted signal in two features."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(240):
        y = int(rng.random() < 0.4)
        f = [float(rng.normal()) for _ in range(4)]
        f[0] += 1.5 * y
        f[2] -= 1.0 * y
        rows.append(("M", "2013J" if i < 160 else "2014J", i, *f, y))
    return spark.createDataFrame(rows, "code_module string, code_presentation string, id_student long, "
                                       "a double, b double, c double, d double, target int")


def test_boosted_model_learns_and_explains(spark, risk_rows):
    feats = ["a", "b", "c", "d"]
    train, test = R.cohort_split(risk_rows)
    model = R.fit_boosted(train, R.BoostSettings(trees=15, depth=3, min_instances=5), features=feats)
    pred = R.predict_risk(model, test)
    from learnlytics.operators.metrics import roc_auc
    assert roc_auc(pred).collect()[0].auc > 0.7
    shap = X.shap_values(test, model, feats).join(pred, ["code_module", "code_presentation", "id_student"])
    for r in shap.collect():
        assert r.base_value + sum(r.contributions) == pytest.approx(math.log(r.risk / (1 - r.risk)), abs=1e-9)
    ranks = X.rank_features(X.contributions_long(X.shap_values(test, model, feats), feats)).orderBy("feature_rank")
    assert ranks.first().feature in ("a", "c")


def test_fits_take_as_many_tasks_as_the_rows_ask_for(spark, risk_rows, monkeypatch):
    seen, fit = [], R.Pipeline.fit
    monkeypatch.setattr(R.Pipeline, "fit", lambda self, rows: seen.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    small = R.BoostSettings(trees=2, depth=2)
    R.fit_boosted(risk_rows.repartition(40), small, ["a", "b"])
    R.fit_calibrated(risk_rows.repartition(40), small, 2, ["a", "b"])
    monkeypatch.setattr(R, "ROWS_PER_TASK", 60)
    R.fit_forest(risk_rows.coalesce(1), R.ForestSettings(trees=2, depth=2), ["a", "b"])
    assert seen == [1, 1, 1, 4]


def test_boosted_fits_take_larger_tasks(spark, risk_rows, monkeypatch):
    seen, fit = [], R.Pipeline.fit
    monkeypatch.setattr(R.Pipeline, "fit", lambda self, rows: seen.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    monkeypatch.setattr(R, "ROWS_PER_TASK", 60)
    monkeypatch.setattr(R, "BOOSTED_PER_TASK", 120)
    R.fit_boosted(risk_rows.coalesce(1), R.BoostSettings(trees=2, depth=2), ["a", "b"])
    assert seen == [2]


def test_more_trees_need_no_more_jobs(spark, risk_rows):
    tracker = spark.sparkContext.statusTracker()
    for trees in (1, 30):
        spark.sparkContext.setJobGroup(f"{trees} trees", "")
        R.fit_boosted(risk_rows, R.BoostSettings(trees=trees, depth=2), ["a", "b"])
    spark.sparkContext.setJobGroup("other", "")
    assert len(tracker.getJobIdsForGroup("30 trees")) == len(tracker.getJobIdsForGroup("1 trees")) > 0


def test_scores_and_explanations_take_as_many_tasks_as_the_rows_ask_for(spark, risk_rows, monkeypatch):
    model = R.fit_boosted(risk_rows, R.BoostSettings(trees=2, depth=2), ["a", "b"])
    monkeypatch.setattr(R, "SCORED_PER_TASK", 60)
    monkeypatch.setattr(X, "ROWS_PER_TASK", 60)
    rows = risk_rows.coalesce(1)
    assert R.predict_risk(model, rows).rdd.getNumPartitions() == 4
    assert X.shap_values(rows, model, ["a", "b"]).rdd.getNumPartitions() == 4


def test_calibrated_model_reloads_identically(spark, risk_rows, tmp_path):
    feats = ["a", "b", "c", "d"]
    train, test = R.cohort_split(risk_rows)
    model = R.fit_calibrated(train, R.BoostSettings(trees=5, depth=2, min_instances=5), folds=3, features=feats)
    before = {r.id_student: r.risk for r in model.predict(test).collect()}
    model.save(str(tmp_path / "m"))
    after = {r.id_student: r.risk for r in R.CalibratedModel.load(spark, str(tmp_path / "m")).predict(test).collect()}
    assert before == after
    assert all(0.0 <= v <= 1.0 for v in before.values())


def test_stratified_folds_balance(spark, risk_rows):
    folds = R.stratified_folds(risk_rows, 5, rows_per_bucket=37).groupBy("fold", "target").count().collect()
    per = {}
    for r in folds:
        per.setdefault(r.target, []).append(r["count"])
    for counts in per.values():
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_learned_weights_match_newton(spark):
    rng = np.random.default_rng(11)
    n = 300
    x = rng.normal(size=(n, 7))
    y = (x[:, 0] - 0.5 * x[:, 3] + rng.normal(size=n) > 0).astype(int)
    rows = [("M", "T", i, *map(float, x[i])) for i in range(n)]
    means = spark.createDataFrame(rows, "code_module string, code_presentation string, id_student long, "
                                  + ", ".join(f"{c} double" for c in E.ADJ))
    info = spark.createDataFrame([("M", "T", i, "Pass" if y[i] else "Fail") for i in range(n)],
                                 "code_module string, code_presentation string, id_student long, final_result string")
    w = E.learn_feature_weights(means, info)
    z = (x - x.mean(0)) / x.std(0)
    xb = np.hstack([z, np.ones((n, 1))])
    b = np.zeros(8)
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ b))
        g = xb.T @ (p - y) + np.r_[b[:7], 0]
        h = (xb * (p * (1 - p))[:, None]).T @ xb + np.diag([1.0] * 7 + [0.0])
        b -= np.linalg.solve(h, g)
    want = np.abs(b[:7]) / np.abs(b[:7]).sum()
    assert list(w.values()) == pytest.approx(list(want), abs=1e-4)
    assert sum(w.values()) == pytest.approx(1.0) and min(w.values()) >= 0


def test_kmeans_laws(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(scale=20, size=(4, 10))
    rows = [("M", "T", i, "Pass", [float(v) for v in centres[i % 4] + rng.normal(size=10)]) for i in range(120)]
    traj = spark.createDataFrame(rows, "code_module string, code_presentation string, id_student long, "
                                       "final_result string, trajectory array<double>")
    clustered, found, cost = E.cluster_trajectories(traj, k=4, restarts=5)
    pts = clustered.toPandas()
    assert sorted(pts.cluster.unique()) == [0, 1, 2, 3]
    means = {c: np.mean(np.stack(g.trajectory.to_list()), 0) for c, g in pts.groupby("cluster")}
    total = 0.0
    for r in pts.itertuples():
        d = {c: float(((np.array(r.trajectory) - m) ** 2).sum()) for c, m in means.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9
        total += d[r.cluster]
    assert cost == pytest.approx(total, rel=1e-9)
    elbow = E.kmeans_elbow(traj, ks=[2, 4], restarts=3)
    assert elbow[0][1] > elbow[1][1]


def test_k_means_passes_spread_over_tasks_and_equal_a_plain_pass(spark, monkeypatch):
    monkeypatch.setattr(E.KMeansRuns, "POINTS_PER_TASK", 500)
    monkeypatch.setattr(E.KMeansRuns, "BLOCK", 64)
    x = np.random.default_rng(3).normal(size=(2000, 3))
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(x)], "id long, v array<double>").coalesce(1)
    km = E.KMeansRuns(rows, "v", 3, ["id"])
    try:
        assert km.points.rdd.getNumPartitions() == 4
        centres = {(2, 0): x[:2].tolist(), (3, 0): x[5:8].tolist()}
        new, cost = km.step(centres)
    finally:
        km.close()
    for run, c in centres.items():
        d = ((x[:, None] - np.array(c)) ** 2).sum(-1)
        assert cost[run] == pytest.approx(d.min(1).sum())
        assert np.allclose(new[run], [x[d.argmin(1) == i].mean(0) for i in range(run[0])])
