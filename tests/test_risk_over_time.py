"""Features at other weeks, and risk models refitted over a course and over terms."""

import pytest
from pyspark.sql import functions as F
from learnlytics.operators import risk as R
from learnlytics.plans import risk
from learnlytics.schema import KEY
from learnlytics.sources.tables import load_tables
from tests.helpers import assert_frames_match, data_dir

RENAMED = {"recency_from_w6": "recency_from_cutoff"}


@pytest.fixture
def few_trees(monkeypatch):
    monkeypatch.setitem(risk.FITS, "boosted", (R.fit_boosted, R.BoostSettings(trees=3, depth=2)))


def altered(spark, folder, path, **changes):
    """A copy of the tables, some of them changed."""
    for name, df in load_tables(spark, folder).items():
        changes.get(name, lambda x: x)(df).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_week_six_has_the_values_of_the_early_features(spark):
    early = risk.early_features(spark, data_dir("odd")).toPandas()
    week = risk.early_features_at_week(spark, data_dir("odd"), [6, 8]).where("cutoff_week = 6").drop("cutoff_week")
    week = week.select("*", *[F.col("weekly_clicks")[i].alias(f"clicks_week_{i + 1}") for i in range(6)]).toPandas()
    early.columns = [RENAMED.get(c, c.replace("_w6", "")) for c in early.columns]
    assert set(week.columns) - set(early.columns) == {"weekly_clicks"}
    assert_frames_match(week[list(early.columns)], early, KEY)


def test_what_comes_later_changes_no_risk(spark, tmp_path, few_trees):
    """Clicks and submissions after the week, and results of the same or a later term."""
    folder = data_dir("sf0.001")
    late = lambda day: lambda df: df.unionByName(df.where(F.col(day) > 42).withColumn(day, F.lit(43)))
    failed = lambda df: df.withColumn("final_result", F.when(F.col("code_presentation") >= "2014B", "Fail").otherwise(F.col("final_result")))
    other = altered(spark, folder, tmp_path / "later", student_vle=late("date"), student_assessment=late("date_submitted"))
    key = [*KEY, "cutoff_week"]
    base, again = (risk.risk_refit_by_week(spark, f, f"{tmp_path}/out", (6,)).toPandas() for f in (folder, other))
    assert_frames_match(base, again, key)
    assert base.risk.between(0, 1).all() and set(base.code_presentation) <= {"2014B", "2014J"}
    other = altered(spark, folder, tmp_path / "failed", student_info=failed)
    base, again = (risk.risk_walk_forward(spark, f).where("code_presentation <= '2014B'").drop("target").toPandas() for f in (folder, other))
    assert len(base) and base.risk.notna().any()
    assert_frames_match(base, again, KEY)


def test_walk_forward_over_few_terms(spark, tmp_path, few_trees):
    """Without an earlier term there is nothing to learn from; with one class of results, no risk."""
    cut = lambda *terms: lambda df: df.where(F.col("code_presentation").isin(*terms)).withColumn("final_result", F.lit("Pass"))
    one = altered(spark, data_dir("sf0.001"), tmp_path / "one", student_info=cut("2013J"))
    assert risk.risk_walk_forward(spark, one).count() == 0
    two = altered(spark, data_dir("sf0.001"), tmp_path / "two", student_info=cut("2013J", "2014J"))
    rows = risk.risk_walk_forward(spark, two, str(tmp_path / "out")).collect()
    assert rows and {(r.code_presentation, r.risk, r.training_at_risk) for r in rows} == {("2014J", None, 0)}
    assert spark.read.parquet(f"{tmp_path}/out/quality").first().auc is None
