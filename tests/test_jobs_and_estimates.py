"""Risk jobs with small models, also run twice into one folder, and approximate against exact figures."""

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from learnlytics.operators import metrics as M
from learnlytics.operators import risk as R
from learnlytics.operators.features import RISK_FEATURES
from learnlytics.plans import engagement, risk
from learnlytics.schema import KEY, TEST_TERMS
from tests.helpers import assert_frames_match, data_dir


@pytest.fixture
def small_models(monkeypatch):
    few = R.BoostSettings(trees=3, depth=2)
    monkeypatch.setitem(risk.FITS, "boosted", (R.fit_boosted, few))
    monkeypatch.setitem(risk.FITS, "calibrated", (lambda rows, s: R.fit_calibrated(rows, s, folds=2), few))
    monkeypatch.setitem(risk.FITS, "forest", (R.fit_forest, R.ForestSettings(trees=5, depth=3)))


def test_early_risk_job_twice_into_one_folder(spark, tmp_path, small_models):
    folder = data_dir("sf0.01")
    for _ in range(2):
        scored = risk.early_risk_job(spark, folder, str(tmp_path))
    test = risk.early_features(spark, folder).where(F.col("code_presentation").isin(*TEST_TERMS))
    assert_frames_match(spark.read.parquet(f"{tmp_path}/risk_features").where(F.col("code_presentation").isin(*TEST_TERMS)).toPandas(), test.toPandas(), KEY)
    again = R.predict_risk(risk.load_model(spark, "calibrated", f"{tmp_path}/model"), test)
    rows = scored.toPandas()
    assert_frames_match(rows[[*KEY, "target", "risk"]], again.toPandas(), KEY)
    pairs = [(a > b) + (a == b) / 2 for a in rows.risk[rows.target == 1] for b in rows.risk[rows.target == 0]]
    auc = {r.model: r.auc for r in spark.read.parquet(f"{tmp_path}/risk_auc").collect()}
    assert auc["calibrated_boosted"] == pytest.approx(sum(pairs) / len(pairs)) and auc["random_forest"] > 0.5
    for r in spark.read.parquet(f"{tmp_path}/risk_confusion").collect():
        assert r.tn + r.fp + r.fn + r.tp == len(rows)
    assert spark.read.parquet(f"{tmp_path}/risk_report").count() == 20


def test_saved_models_score_rank_and_alert(spark, tmp_path, small_models):
    folder = data_dir("sf0.01")
    every = risk.risk_batch_scoring(spark, folder, str(tmp_path / "all")).toPandas()
    assert len(every) == spark.read.parquet(f"{folder}/student_info.parquet").count() and every.risk.between(0, 1).all()
    listed = risk.risk_alerts(spark, folder).toPandas()
    due = every[every.code_presentation.isin(TEST_TERMS) & (every.risk >= 0.2)]
    assert_frames_match(listed[[*KEY, "risk", "tier"]], due[[*KEY, "risk", "tier"]], KEY)
    factors = listed[["factor_1", "factor_2", "factor_3"]]
    assert set(factors.stack()) <= set(RISK_FEATURES) and all(r.dropna().is_unique for _, r in factors.iterrows())
    weights = risk.feature_importance(spark, folder).toPandas().sort_values("rank")
    assert sorted(weights.feature) == sorted(RISK_FEATURES) and weights.importance.sum() == pytest.approx(1)
    assert weights.importance.is_monotonic_decreasing and weights.driver.tolist() == [True] * 3 + [False] * 35
    forest = risk.fit_forest_risk(spark, folder)
    assert forest.where("risk not between 0 and 1").isEmpty() and M.roc_auc(forest).first().auc > 0.5


@pytest.mark.parametrize("job, other", [(risk.risk_alerts, "boosted"), (risk.early_risk_job, "forest")])
def test_two_models_are_fitted_side_by_side(spark, monkeypatch, small_models, job, other):
    both = Barrier(2, timeout=120)  # fails unless the second fit starts before the first ends
    few = R.BoostSettings(trees=2, depth=2)
    monkeypatch.setitem(risk.FITS, "calibrated", (lambda rows, s: both.wait() < 2 and R.fit_calibrated(rows, s, folds=2), few))
    fit, settings = {"boosted": (R.fit_boosted, few), "forest": (R.fit_forest, R.ForestSettings(trees=2, depth=2))}[other]
    monkeypatch.setitem(risk.FITS, other, (lambda rows, s: both.wait() < 2 and fit(rows, s), settings))
    assert job(spark, data_dir("sf0.001")).count() > 0


def test_estimates_are_close(spark):
    folder = data_dir("sf0.01")
    exact, near = (q(spark, folder).toPandas().set_index("table_name") for q in (engagement.table_overview, engagement.approx_table_overview))
    assert (exact.rows == near.rows).all()
    assert ((exact.students - near.students).abs().dropna() <= 0.03 * exact.students.dropna() + 1).all()
    exact, near = (q(spark, folder).toPandas().set_index([*KEY, "week"]).sort_index() for q in (engagement.quantile_scale, engagement.approx_quantile_scale))
    assert (exact - near).abs().mean().max() < 0.05 and near.min().min() >= 0 and near.max().max() <= 1
    scores = engagement.engagement_score(spark, folder).toPandas().groupby("week").engagement_score
    for r in engagement.approx_weekly_score_quantiles(spark, folder).collect():
        own = scores.get_group(r.week).sort_values().tolist()
        assert r.rows == len(own)
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            below, upto = sum(x < value for x in own) / len(own), sum(x <= value for x in own) / len(own)
            assert below - 1 / len(own) <= q <= upto + 1 / len(own)


def test_trajectories_of_archetypes(spark):
    rows = engagement.archetype_trajectories(spark, data_dir("sf0.001")).toPandas()
    assert rows.archetype.notna().all() and not rows.duplicated(["archetype", "week"]).any()
    assert rows.filter(like="score").stack().between(0, 100).all()


def test_clusters_read_trajectories_written_once(spark):
    read = engagement.cluster_trajectories(spark, data_dir("sf0.001")).inputFiles()
    assert read and all("/trajectories-" in path for path in read)
