"""The three batch jobs (engagement, early risk, recommendation) and the
entry point that runs them in order over one set of input tables.

Every job writes its tables under one output folder and returns what it
wrote, read back from storage; any failure propagates to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from learnlytics.operators import engagement as E
from learnlytics.operators import features as FT
from learnlytics.operators import recommend as RC
from learnlytics.plans import recommend as rec_plans
from learnlytics.plans import risk as risk_plans
from learnlytics.schema import KEY
from learnlytics.session import scratch_path, stage_table
from learnlytics.sources.sinks import write_table
from learnlytics.sources.tables import load_tables


def engagement_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   k: int = 4, restarts: int = 20) -> DataFrame:
    """Weekly features, learned weights, weekly scores and archetypes.

    Writes ``weekly_scores`` (the weekly features plus engagement_score),
    ``feature_weights`` and ``archetypes`` (KEY, final_result, point_0 ..
    point_9, cluster, archetype). Returns the weekly scores.
    """
    out = (out_dir or scratch_path(spark, "engagement")).rstrip("/")
    t = load_tables(spark, data_dir, ["student_vle", "vle", "student_assessment", "assessments", "student_info"])
    info = t["student_info"]
    # the weekly features feed the cohort statistics, and with those the weights,
    # the quantiles and the scored rows: both are written once to the shared folder,
    # so a lost executor rereads them instead of rescanning the click log
    weekly = stage_table(FT.weekly_features(t["student_vle"], t["vle"], t["student_assessment"], t["assessments"]),
                         "weekly-features")
    adj = stage_table(E.cohort_zscore(weekly, keep=weekly.columns), "adjusted-features")
    weights = E.learn_feature_weights(E.enrolment_means(adj), info)
    write_table(E.weights_table(spark, weights), f"{out}/feature_weights")
    write_table(E.engagement_score(E.quantile_scale(adj), weights, keep=weekly.columns), f"{out}/weekly_scores")
    scored = spark.read.parquet(f"{out}/weekly_scores")
    traj = stage_table(E.score_trajectories(scored.select(*KEY, "week", "engagement_score"), info), "trajectories")
    clustered, _, _ = E.cluster_trajectories(traj, k, restarts)
    labels = E.label_archetypes(E.cluster_profiles(clustered)).select("cluster", "archetype")
    arche = clustered.join(F.broadcast(labels), ["cluster"], "inner").select(
        *KEY, "final_result", *[F.col("trajectory")[i].alias(f"point_{i}") for i in range(E.TRAJECTORY_STEPS)],
        "cluster", "archetype")
    write_table(arche, f"{out}/archetypes")
    return scored


def recommendation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Profiles, both recommenders and their random leave-one-out evaluation.

    Writes ``student_profiles``, ``course_profiles`` and
    ``recommender_metrics`` (recommender, total, hits, hit_rate, mean_ndcg,
    coverage) and returns the metrics. The models are fitted on all rows,
    hidden enrolments included.
    """
    out = (out_dir or scratch_path(spark, "recommendation")).rstrip("/")
    t = load_tables(spark, data_dir, ["student_info", "student_vle", "student_assessment", "assessments", "courses"])
    write_table(RC.student_profiles(t["student_info"], t["student_vle"], t["student_assessment"], t["assessments"]),
                f"{out}/student_profiles")
    r = rec_plans.Recommenders(spark, data_dir)
    write_table(r.profiles, f"{out}/course_profiles")
    split = RC.holdout_split(r.info, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        content, collab = rec_plans._holdout_metrics(r, split)
        cov = RC.coverage(r.content(), r.info, "content").unionByName(RC.coverage(r.collab(), r.info, "collab"))
        metrics = content.unionByName(collab).join(cov.select("recommender", "coverage"), ["recommender"], "inner")
        write_table(metrics.select("recommender", "total", "hits", "hit_rate", "mean_ndcg", "coverage"),
                    f"{out}/recommender_metrics")
    finally:
        split.unpersist()
    return spark.read.parquet(f"{out}/recommender_metrics")


OUTPUTS = [
    ("engagement", "weekly_scores"), ("engagement", "archetypes"),
    ("early_risk", "risk_features"), ("early_risk", "risk_predictions"),
    ("recommendation", "student_profiles"), ("recommendation", "course_profiles"),
    ("recommendation", "recommender_metrics"),
]


def run_all_jobs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the engagement, early-risk and recommendation jobs in that order
    and report the rows of every table written. A failing job stops the run
    with its error."""
    out = (out_dir or scratch_path(spark, "all-jobs")).rstrip("/")
    engagement_job(spark, data_dir, f"{out}/engagement")
    risk_plans.early_risk_job(spark, data_dir, f"{out}/early_risk")
    recommendation_job(spark, data_dir, f"{out}/recommendation")
    rows = [(job, name, spark.read.parquet(f"{out}/{job}/{name}").count()) for job, name in OUTPUTS]
    return spark.createDataFrame(rows, "job string, output string, rows bigint")


def export_result_csvs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the result tables as CSV files for notebooks and spreadsheets.

    Files, under ``out_dir`` (a fresh shared folder by default):
    ``task1_weekly_scores``, ``task1_archetypes`` (the trajectory in columns 0 to
    9), ``task2_features``, ``task3_student_profiles`` and
    ``task3_course_profiles``. Each is a folder of parts with a header. Returns
    the rows and columns of each file.
    """
    out = (out_dir or scratch_path(spark, "csv")).rstrip("/")
    engagement = scratch_path(spark, "engagement")
    scores = engagement_job(spark, data_dir, engagement)
    archetypes = spark.read.parquet(f"{engagement}/archetypes")
    tables = {
        "task1_weekly_scores": scores,
        "task1_archetypes": archetypes.withColumnsRenamed({f"point_{i}": str(i) for i in range(E.TRAJECTORY_STEPS)}),
        "task2_features": risk_plans.early_features(spark, data_dir),
        "task3_student_profiles": rec_plans.student_profiles(spark, data_dir),
        "task3_course_profiles": rec_plans.course_profiles(spark, data_dir),
    }
    rows = [(name, write_table(df, f"{out}/{name}.csv", "csv"), df.columns) for name, df in tables.items()]
    return spark.createDataFrame(rows, "file string, rows bigint, columns array<string>")
