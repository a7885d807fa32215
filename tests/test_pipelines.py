"""Properties of the pipelines on the small test tables, the streaming jobs
on hand-built arrivals, and ingestion with quarantine."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from learnlytics.operators import engagement as E
from learnlytics.operators import features as FT
from learnlytics.plans import engagement, recommend, risk
from learnlytics.schema import DECLARED, KEY, struct_type
from learnlytics.session import shared_dir
from learnlytics.sources.ingest import ingest_table, quarantined, typed_table
from learnlytics.sources.tables import load_tables
from learnlytics.streaming import clicks as S
from tests.helpers import assert_frames_match, data_dir


def test_weekly_features_ignore_partitioning(spark):
    t = load_tables(spark, data_dir("odd"), ["student_vle", "vle", "student_assessment", "assessments"])
    a = FT.weekly_features(t["student_vle"], t["vle"], t["student_assessment"], t["assessments"]).toPandas()
    shuffled = t["student_vle"].repartition(5, "id_site").orderBy(F.rand(3))
    b = FT.weekly_features(shuffled, t["vle"], t["student_assessment"], t["assessments"]).toPandas()
    assert_frames_match(a, b, [*KEY, "week"])


def test_late_events_do_not_change_early_features(spark):
    d = data_dir("sf0.001")
    t = load_tables(spark, d)
    base = FT.early_features(t["student_info"], t["student_vle"], t["vle"], t["student_assessment"],
                             t["assessments"], t["student_registration"]).toPandas()
    late_clicks = t["student_vle"].where("date > 42").withColumn("sum_click", F.col("sum_click") * 7)
    more = t["student_vle"].unionByName(late_clicks)
    late_subs = t["student_assessment"].where("date_submitted > 42").withColumn("score", F.lit(0.0))
    subs = t["student_assessment"].unionByName(late_subs)
    again = FT.early_features(t["student_info"], more, t["vle"], subs, t["assessments"],
                              t["student_registration"]).toPandas()
    assert_frames_match(base, again, KEY)


def test_scores_in_range(spark):
    s = engagement.engagement_score(spark, data_dir("odd"))
    lo, hi = s.agg(F.min("engagement_score"), F.max("engagement_score")).collect()[0]
    assert 0.0 <= lo <= hi <= 100.0


def test_sampling_is_reproducible(spark):
    a = engagement.sample_per_outcome(spark, data_dir("sf0.001"), seed=9).toPandas()
    b = engagement.sample_per_outcome(spark, data_dir("sf0.001"), seed=9).toPandas()
    assert_frames_match(a, b, KEY)
    assert a.groupby("final_result").size().max() <= 5


def test_stand_in_scores_cover_test_terms(spark):
    f = risk._features(spark, data_dir("sf0.001"))
    s = risk.stand_in_scores(f)
    assert s.where(~F.col("code_presentation").isin("2014B", "2014J")).count() == 0
    assert s.count() == f.where(F.col("code_presentation").isin("2014B", "2014J")).count()


def _click_rows(day_offset):
    """Made-up click rows for two enrolments, loaded at increasing times."""
    t0 = dt.datetime(2014, 2, 1)
    rows = []
    for i in range(30):
        day = (i * 3 + day_offset) % 50 - 3
        rows.append(("M", "2014J", 1 + i % 2, 100 + i % 4, day, 1 + i % 5, t0 + dt.timedelta(days=day_offset, hours=i)))
    rows.append(rows[0])  # an identical repeated row
    return rows


def test_stream_ingest_and_upsert_across_restart(spark, tmp_path):
    schema = struct_type("student_vle")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    vle = spark.createDataFrame([(100 + k, "M", "2014J", f"type{k % 2}", None, None) for k in range(4)],
                                struct_type("vle"))
    subs = spark.createDataFrame([], struct_type("student_assessment"))
    assessments = spark.createDataFrame([], struct_type("assessments"))
    waves = [_click_rows(0), _click_rows(7)]
    for rows in waves:
        spark.createDataFrame(rows, schema).repartition(2).write.mode("append").parquet(landing)
        stream = S.click_stream(spark, landing, files_per_batch=1)
        S.append_clicks(stream, f"{out}/clicks", f"{out}/ck1")
        S.upsert_weekly_features(S.click_stream(spark, landing, 1), f"{out}/table", f"{out}/ck2", vle)
        S.run_updates(S.weekly_activity_updates(S.click_stream(spark, landing, 1)), f"{out}/weekly", f"{out}/ck3")
    every = spark.createDataFrame(waves[0] + waves[1], schema)
    got = spark.read.parquet(f"{out}/clicks")
    assert got.count() == every.count() and got.exceptAll(every).count() == 0 and every.exceptAll(got).count() == 0
    batch = FT.weekly_features(every, vle, subs, assessments).toPandas()
    table = S.WeeklyClickTable(spark, f"{out}/table", vle).weekly_features(subs, assessments).toPandas()
    assert_frames_match(table, batch, [*KEY, "week"])
    act = FT.weekly_activity(every, vle).drop("activity_diversity").toPandas()
    streamed = S.latest(spark.read.parquet(f"{out}/weekly"), [*KEY, "week"]).toPandas()
    assert_frames_match(streamed[list(act.columns)], act, [*KEY, "week"])


def test_replayed_batch_publishes_its_scores_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    vle = spark.createDataFrame([(100, "M", "2014J", "forum", None, None)], struct_type("vle"))
    subs = spark.createDataFrame([], struct_type("student_assessment"))
    assessments = spark.createDataFrame([], struct_type("assessments"))
    every = spark.createDataFrame(_click_rows(0), struct_type("student_vle"))
    every.coalesce(1).write.parquet(landing)
    run = lambda: S.stream_weekly_scores(S.click_stream(spark, landing), out, f"{out}/ck", vle, subs, assessments)
    first = sorted(map(tuple, run().collect()))
    # the run stops after publishing, before the batch is committed
    for f in (tmp_path / "out" / "ck" / "commits").iterdir():
        f.unlink()
    assert sorted(map(tuple, run().collect())) == first
    weekly = FT.weekly_features(every, vle, subs, assessments)
    assert first == sorted(map(tuple, E.engagement_score(E.quantile_scale(E.cohort_zscore(weekly))).collect()))


def test_profiles_are_written(spark, tmp_path):
    for job in (recommend.student_profiles, recommend.course_profiles):
        returned = job(spark, data_dir("sf0.001"), str(tmp_path))
        written = spark.read.parquet(str(tmp_path / job.__name__))
        assert returned.count() == written.count() > 0 and returned.exceptAll(written).isEmpty()


def test_intermediate_tables_need_a_shared_folder_on_a_cluster():
    class Cluster:  # made-up session of a cluster without the setting
        conf = {}
        sparkContext = type("Context", (), {"master": "yarn"})

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Cluster)


def test_ingest_quarantines_bad_rows(spark, tmp_path):
    src = tmp_path / "raw"
    src.mkdir()
    # Made up for the test: a CSV copy of the courses table with a bad length
    # and a row without its module, plus a column the loader must ignore.
    (src / "courses.csv").write_text(
        "extra,code_presentation,code_module,module_presentation_length\n"
        "x,2013J,AAA,268\nx,2014J,AAA,long\nx,2014B,,240\nx,2013B,BBB,240\n")
    name, read, kept, bad = ingest_table(spark, str(src), "courses", str(tmp_path / "out"), fmt="csv")
    assert (read, kept, bad) == (4, 2, 2)
    rows = sorted((r.code_module, r.code_presentation, r.module_presentation_length)
                  for r in typed_table(spark, str(tmp_path / "out"), "courses").collect())
    assert rows == [("AAA", "2013J", 268), ("BBB", "2013B", 240)]
    assert spark.read.parquet(str(tmp_path / "out" / "courses")).columns == [c for c, _ in DECLARED["courses"]]
    reasons = sorted(r.reason for r in quarantined(spark, str(tmp_path / "out"), "courses").collect())
    assert reasons == ["bad module_presentation_length", "null key code_module"]


def test_engagement_job_outputs(spark, tmp_path):
    from learnlytics.plans import engagement_sql, jobs
    from tests.helpers import duck

    path = data_dir("sf0.001")
    out = str(tmp_path / "engagement")
    scored = jobs.engagement_job(spark, path, out).toPandas()
    weekly = duck(path).execute(engagement_sql.WEEKLY_FEATURES_SQL).df()
    assert_frames_match(scored[list(weekly.columns)], weekly, ["code_module", "code_presentation", "id_student", "week"],
                        atol=1e-6, rtol=1e-6)
    assert scored.engagement_score.between(0, 100).all()
    weights = spark.read.parquet(f"{out}/feature_weights").toPandas()
    assert len(weights) == 7 and abs(weights.weight.sum() - 1) < 1e-9 and (weights.weight >= 0).all()
    arche = spark.read.parquet(f"{out}/archetypes").toPandas()
    info = spark.read.parquet(f"{path}/student_info.parquet").dropna(subset=["final_result"]).toPandas()
    keys = ["code_module", "code_presentation", "id_student"]
    expected = scored[keys].drop_duplicates().merge(info[keys].drop_duplicates(), on=keys)
    assert len(arche) == len(expected) and not arche.duplicated(keys).any()
    assert set(arche.cluster) <= {0, 1, 2, 3} and arche.archetype.notna().all()
