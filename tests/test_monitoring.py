"""Checks of deliveries, pages, features and risks, and notifications through a course."""

import pytest
from pyspark.sql import functions as F

from learnlytics.operators import monitoring as W
from learnlytics.operators import risk as R
from learnlytics.plans import engagement, risk
from learnlytics.schema import KEY
from learnlytics.sources.tables import load_tables
from tests.helpers import assert_frames_match, data_dir

LEVEL = {"none": 0, "watch": 0, "alert": 1, "critical": 2}


@pytest.fixture
def few_trees(monkeypatch):
    few = R.BoostSettings(trees=3, depth=2)
    monkeypatch.setitem(risk.FITS, "boosted", (R.fit_boosted, few))
    monkeypatch.setitem(risk.FITS, "calibrated", (lambda rows, s: R.fit_calibrated(rows, s, folds=2), few))


def test_unmatched_rows_are_written_whole(spark, tmp_path):
    """Two copies of a made-up click row of an unknown student, one with an unknown page."""
    folder = tmp_path / "tables"
    for name, df in load_tables(spark, data_dir("sf0.001")).items():
        if name == "student_vle":
            one = df.limit(1).withColumn("id_student", F.lit(-5).cast("long"))
            df = df.unionByName(one).unionByName(one).unionByName(one.withColumn("id_site", F.lit(None).cast("long")))
        if name == "student_info":
            df = df.unionByName(df)
        df.write.parquet(f"{folder}/{name}.parquet")
    base = {(r.table_name, r.refers_to): r for r in engagement.audit_relations(spark, data_dir("sf0.001")).collect()}
    got = {(r.table_name, r.refers_to): r for r in engagement.audit_relations(spark, str(folder), str(tmp_path / "out")).collect()}
    assert len(got) == 9
    students, pages = ("student_vle", "student_info"), ("student_vle", "vle")
    assert got[students].unmatched_rows == base[students].unmatched_rows + 3 and got[students].unmatched_keys == base[students].unmatched_keys + 1
    assert got[pages].unmatched_keys == base[pages].unmatched_keys + 1
    for (a, b), r in got.items():
        assert spark.read.parquet(f"{tmp_path}/out/{a}_without_{b}").count() == r.unmatched_rows
    rows = spark.read.parquet(f"{tmp_path}/out/student_vle_without_student_info").where("id_student = -5").collect()
    assert len(rows) == 3 and all(r.sum_click >= 1 and r.loaded_at for r in rows)


def test_distance_between_terms(spark):
    rows = [("2013J", x, 1.0) for x in (0, 0, 1, 2)] + [("2014B", x, 1.0) for x in (0, 2, 2, 2)] + [("2014J", x, 1.0) for x in (7, 8)]
    df = spark.createDataFrame([(t, float(x), y) for t, x, y in rows], "code_presentation string, a double, b double")
    got = {(r.code_presentation, r.feature): r for r in W.feature_drift(df, ["a", "b"], ["2013B", "2013J"]).collect()}
    assert {k: round(r.distance, 12) for k, r in got.items()} == {
        ("2014B", "a"): 0.5, ("2014B", "b"): 0.0, ("2014J", "a"): 1.0, ("2014J", "b"): 0.0}
    assert got["2014J", "a"].term_mean == 7.5 and got["2014J", "a"].training_mean == 0.75
    alone = W.feature_drift(df.where("code_presentation > '2014'"), ["a", "b"], ["2013B", "2013J"]).collect()
    assert len(alone) == 4 and all(r.distance is None and r.training_rows == 0 for r in alone)
    assert W.feature_drift(df.limit(0), ["a", "b"], ["2013J"]).isEmpty()


def test_fairness_figures_follow_from_the_predictions(spark, tmp_path, few_trees):
    folder = data_dir("odd")
    got = risk.risk_fairness_audit(spark, folder, str(tmp_path)).toPandas()
    rows = spark.read.parquet(str(tmp_path)).join(load_tables(spark, folder)["student_info"], KEY).toPandas()
    rows["imd_band"] = [b[:-1] if b and b.endswith("%") else "unknown" if b in (None, "?") else b for b in rows.imd_band]
    assert len(got) == 2 * sum(rows[a].nunique() for a in W.GROUP_ATTRIBUTES)
    rate = lambda part, whole: pytest.approx(len(part) / len(whole)) if len(whole) else None
    for g in got.astype(object).where(got.notna(), None).itertuples():
        own = rows[rows[g.attribute] == g.group_value]
        bad, good, flagged = own[own.target == 1], own[own.target == 0], own[own.risk >= g.threshold]
        assert (g.enrolments, g.at_risk, g.flagged) == (len(own), len(bad), len(flagged))
        assert g.recall == rate(bad[bad.risk >= g.threshold], bad) and g.precision == rate(flagged[flagged.target == 1], flagged)
        assert g.false_positive_rate == rate(good[good.risk >= g.threshold], good)


def test_notified_once_a_tier_over_several_runs(spark, tmp_path, few_trees):
    """The first run knows one week; the second is cut short before it notes its last step; the third adds nothing."""
    folder, out = data_dir("odd"), str(tmp_path / "alerts")
    first = risk.course_alert_run(spark, folder, out, (6,)).toPandas()
    every = risk.course_alert_run(spark, folder, out, (6, 12, 18)).toPandas()
    key = [*KEY, "cutoff_week"]
    assert_frames_match(every[every.cutoff_week == 6], first, key)
    risks = spark.read.parquet(f"{out}/risks").orderBy("cutoff_week").collect()
    want, told = set(), {}
    for r in risks:
        who = tuple(r[c] for c in KEY)
        if LEVEL[r.tier] > LEVEL[told.get(who, "none")]:
            want.add((*who, r.cutoff_week, r.risk, r.tier, told.get(who)))
            told[who] = r.tier
    assert want and {tuple(None if v != v else v for v in r) for r in every.itertuples(index=False)} == want
    noted = spark.read.parquet(f"{out}/done").where("step = 'risks' or week < 18").collect()
    spark.createDataFrame(noted, "step string, week int").write.mode("overwrite").parquet(f"{out}/done")
    assert_frames_match(risk.course_alert_run(spark, folder, out, (6, 12, 18)).toPandas(), every, key)
