"""Engagement analyses over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.operators import engagement as E
from learnlytics.operators import features as FT
from learnlytics.operators import pages as P
from learnlytics.operators import stats as ST
from learnlytics.schema import KEY, TABLES
from learnlytics.session import stage_table
from learnlytics.sources.tables import load_tables, read_raw


def _weekly(spark: SparkSession, data_dir: str, stage: bool = True) -> DataFrame:
    """Weekly features; staged as a table when several branches read them
    (the cohort and quantile statistics and the scored rows)."""
    t = load_tables(spark, data_dir, ["student_vle", "vle", "student_assessment", "assessments"])
    w = FT.weekly_features(t["student_vle"], t["vle"], t["student_assessment"], t["assessments"])
    return stage_table(w, "weekly-features") if stage else w


def _scores(spark: SparkSession, data_dir: str, approx: bool = False) -> DataFrame:
    adj = E.cohort_zscore(_weekly(spark, data_dir))
    return E.engagement_score(E.quantile_scale(adj, approx=approx))


def _trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trajectories written once, since clustering, profiles and results each read them."""
    info = load_tables(spark, data_dir, ["student_info"])["student_info"]
    return stage_table(E.score_trajectories(_scores(spark, data_dir), info), "trajectories")


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click total, active days, activity types and last day per enrolment-week."""
    t = load_tables(spark, data_dir, ["student_vle", "vle"])
    return FT.weekly_activity(t["student_vle"], t["vle"])


def weekly_click_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-week least-squares trend of daily clicks."""
    t = load_tables(spark, data_dir, ["student_vle"])
    return FT.weekly_click_slope(t["student_vle"])


def weekly_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions and mean lead time per enrolment and submission week."""
    t = load_tables(spark, data_dir, ["student_assessment", "assessments"])
    return FT.weekly_submissions(t["student_assessment"], t["assessments"])


def weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven weekly engagement features."""
    return _weekly(spark, data_dir, stage=False)


def cohort_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly features as z-scores within module and week."""
    return E.cohort_zscore(_weekly(spark, data_dir))


def quantile_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted features scaled between each week's 1st and 99th percentiles."""
    return E.quantile_scale(E.cohort_zscore(_weekly(spark, data_dir)))


def approx_quantile_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """As quantile_scale, with sketch-based percentiles for very large weeks."""
    return E.quantile_scale(E.cohort_zscore(_weekly(spark, data_dir)), approx=True)


def engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight weekly engagement score, 0..100."""
    return _scores(spark, data_dir)


def enrolment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-enrolment means of the adjusted weekly features."""
    return E.enrolment_means(E.cohort_zscore(_weekly(spark, data_dir)))


def learn_feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven learned engagement feature weights."""
    info = load_tables(spark, data_dir, ["student_info"])["student_info"]
    means = E.enrolment_means(E.cohort_zscore(_weekly(spark, data_dir)))
    return E.weights_table(spark, E.learn_feature_weights(means, info))


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, mean and median of all weekly scores."""
    return ST.score_summary(_scores(spark, data_dir))


def approx_weekly_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of the score per week."""
    return ST.weekly_score_quantiles(_scores(spark, data_dir))


def score_by_outcome_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per week (1..30) and final result."""
    info = load_tables(spark, data_dir, ["student_info"])["student_info"]
    return ST.score_by_outcome_week(_scores(spark, data_dir), info)


def score_density_by_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """40-bin density histogram of scores per final result."""
    info = load_tables(spark, data_dir, ["student_info"])["student_info"]
    j = _scores(spark, data_dir).join(info.select(*KEY, "final_result"), KEY, "inner")
    return ST.density_histogram(j, "engagement_score", "final_result", 40)


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolments per final result, largest first."""
    info = load_tables(spark, data_dir, ["student_info"])["student_info"]
    return ST.value_counts(info, "final_result", "enrolments")


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, stored columns, distinct students and modules per input table."""
    return ST.table_overview({t: read_raw(spark, data_dir, t) for t in TABLES})


def approx_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """As table_overview with approximate distinct counts."""
    return ST.table_overview({t: read_raw(spark, data_dir, t) for t in TABLES}, approx=True)


def sample_per_outcome(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Up to n enrolments drawn per final result, reproducible by seed."""
    info = load_tables(spark, data_dir, ["student_info"])["student_info"]
    return E.sample_per_group(info.select(*KEY, "final_result"), ["final_result"], n, seed, KEY)


def score_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-point trajectory of each enrolment's weekly scores."""
    info = load_tables(spark, data_dir, ["student_info"])["student_info"]
    return E.score_trajectories(_scores(spark, data_dir), info)


def cluster_trajectories(spark: SparkSession, data_dir: str, k: int = 4, restarts: int = 20) -> DataFrame:
    """Four trajectory clusters by k-means (best of 20 starts)."""
    traj = _trajectories(spark, data_dir)
    clustered, _, _ = E.cluster_trajectories(traj, k, restarts)
    return clustered


def archetype_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archetype naming of outcome-defined stand-in clusters."""
    traj = _trajectories(spark, data_dir)
    return E.label_archetypes(E.cluster_profiles(E.stand_in_clusters(traj)))


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best within-cluster sum of squares for k = 2..7."""
    traj = _trajectories(spark, data_dir)
    rows = E.kmeans_elbow(traj)
    return spark.createDataFrame(rows, "k int, inertia double")


def archetype_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean score of five sampled members per fitted archetype."""
    info = load_tables(spark, data_dir, ["student_info"])["student_info"]
    scores = _scores(spark, data_dir)
    traj = E.score_trajectories(scores, info)
    clustered, _, _ = E.cluster_trajectories(traj)
    labelled = clustered.join(
        F.broadcast(E.label_archetypes(E.cluster_profiles(clustered)).select("cluster", "archetype")),
        ["cluster"], "inner")
    return E.archetype_trajectories(scores, labelled)


def _labelled_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    traj = _trajectories(spark, data_dir)
    clustered, _, _ = E.cluster_trajectories(traj)
    return clustered.join(
        F.broadcast(E.label_archetypes(E.cluster_profiles(clustered)).select("cluster", "archetype")),
        ["cluster"], "inner")


def archetype_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolments and share of each final result within each fitted
    trajectory archetype: how the archetypes end."""
    return ST.shares_within(_labelled_clusters(spark, data_dir), "archetype", "final_result", "enrolments")


def weekly_engagement_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active enrolments and mean, minimum and maximum weekly engagement
    score per module, presentation and week, for course teams."""
    return ST.weekly_run_engagement(_scores(spark, data_dir))


def ingest_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed copies of the seven input tables with bad rows quarantined."""
    from learnlytics.session import scratch_path
    from learnlytics.sources.ingest import ingest_tables as ingest

    return ingest(spark, data_dir, out_dir or scratch_path(spark, "ingest"))


def click_log_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The click log without repeated rows, written as the cleaned click table."""
    from learnlytics.operators.cleaning import click_log_dedup as dedup
    from learnlytics.session import scratch_path
    from learnlytics.sources.sinks import write_table

    clicks = load_tables(spark, data_dir, ["student_vle"])["student_vle"]
    out = out_dir or scratch_path(spark, "clean-clicks")
    write_table(dedup(clicks), out)
    return spark.read.parquet(out)


def audit_relations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows that refer to runs, enrolments, pages or assessments that don't
    exist, counted per relation and written for correction."""
    from learnlytics.session import scratch_path
    from learnlytics.sources.relations import audit_relations as audit

    return audit(spark, data_dir, out_dir or scratch_path(spark, "unmatched"))


def page_use_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors and clicks of every page, and the share of passing, failing
    and withdrawn enrolments that opened it."""
    t = load_tables(spark, data_dir, ["vle", "student_vle", "student_info"])
    return P.page_use_by_outcome(t["vle"], t["student_vle"], t["student_info"])
