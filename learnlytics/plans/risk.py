"""Early-warning analyses over a folder of input tables."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructField, StructType

from learnlytics.functions.columns import outcome_group, result_num, risk_flag, success_flag
from learnlytics.operators import alerts as A
from learnlytics.operators import cutoffs as CT
from learnlytics.operators import explain as X
from learnlytics.operators import features as FT
from learnlytics.operators import metrics as M
from learnlytics.operators import monitoring as W
from learnlytics.operators import risk as R
from learnlytics.operators import stats as ST
from learnlytics.schema import KEY, TEST_TERMS, TRAIN_TERMS
from learnlytics.session import scratch_path, shared_dir, stage_table
from learnlytics.sources.sinks import write_table
from learnlytics.sources.tables import load_tables, read_or_empty

ALL = ["student_info", "student_vle", "vle", "student_assessment", "assessments", "student_registration"]


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir, ALL)
    return FT.early_features(t["student_info"], t["student_vle"], t["vle"], t["student_assessment"],
                             t["assessments"], t["student_registration"],
                             stage=lambda df: stage_table(df, "early-clicks"))


def stand_in_scores(features: DataFrame) -> DataFrame:
    """A fixed, model-free score of the test rows for checking the metrics:
    ``p = (43 - active_days_w6) / 43``, with the target as label."""
    _, test = R.cohort_split(features)
    return test.select(*KEY, ((43 - F.col("active_days_w6")) / 43.0).alias("p"), "target")


def early_click_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click behaviour per enrolment over days 0..42."""
    t = load_tables(spark, data_dir, ["student_vle", "vle"])
    return FT.early_click_activity(t["student_vle"], t["vle"])


def early_weekly_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of weeks 1..6 and their trend."""
    t = load_tables(spark, data_dir, ["student_vle"])
    return FT.early_weekly_clicks(t["student_vle"])


def early_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission behaviour up to day 42."""
    t = load_tables(spark, data_dir, ["student_assessment", "assessments"])
    return FT.early_assessments(t["student_assessment"], t["assessments"])


def early_peer_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early click features as z-scores within the module."""
    t = load_tables(spark, data_dir, ["student_vle", "vle"])
    return FT.early_peer_zscores(FT.early_click_activity(t["student_vle"], t["vle"]))


def encode_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric demographics per enrolment."""
    return FT.encode_demographics(load_tables(spark, data_dir, ["student_info"])["student_info"])


def registration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration timing per enrolment."""
    return FT.registration_features(load_tables(spark, data_dir, ["student_registration"])["student_registration"])


def early_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 38-feature early-warning rows with target."""
    return _features(spark, data_dir)


def early_features_at_week(spark: SparkSession, data_dir: str, weeks: Sequence[int] = CT.WEEKS) -> DataFrame:
    """The early-warning rows at the end of each course week."""
    t = load_tables(spark, data_dir, ALL)
    return CT.features_at_cutoffs(t["student_info"], t["student_vle"], t["vle"], t["student_assessment"], t["assessments"],
                                  t["student_registration"], weeks)


def advisor_alert_facts(spark: SparkSession, data_dir: str, day: int = FT.EARLY_CUTOFF_DAY) -> DataFrame:
    """What an advisor reads on an alert: last login, assessments due and handed in, activity against the module."""
    t = load_tables(spark, data_dir, ["student_info", "student_vle", "student_assessment", "assessments"])
    return A.advisor_facts(t["student_info"], t["student_vle"], t["student_assessment"], t["assessments"], day)


def outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success and risk flags, numeric result and outcome group."""
    info = load_tables(spark, data_dir, ["student_info"])["student_info"]
    return info.select(*KEY, success_flag().alias("success"), risk_flag().alias("target"),
                       result_num().alias("result_num"), outcome_group().alias("outcome_group"))


def cohort_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, at-risk count and rate and terms of the train and test cohorts."""
    return ST.split_summary(_features(spark, data_dir), TRAIN_TERMS, TEST_TERMS)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-risk class weight on the training terms."""
    info = load_tables(spark, data_dir, ["student_info"])["student_info"]
    train = info.where(F.col("code_presentation").isin(*TRAIN_TERMS)).select(risk_flag().alias("target"))
    return R.class_weights(train)


def alert_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch and alert flags and tiers of the stand-in scores."""
    return M.alert_tiers(stand_in_scores(_features(spark, data_dir)), "p").drop("target")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the stand-in scores at 0.20 and 0.50."""
    return M.confusion_matrix(stand_in_scores(_features(spark, data_dir)), "p")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the stand-in scores."""
    return M.roc_curve(stand_in_scores(_features(spark, data_dir)), "p")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points of the stand-in scores."""
    return M.pr_curve(stand_in_scores(_features(spark, data_dir)), "p")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the stand-in scores."""
    return M.roc_auc(stand_in_scores(_features(spark, data_dir)), "p")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned ROC AUC of the stand-in scores."""
    return M.approx_roc_auc(stand_in_scores(_features(spark, data_dir)), "p")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class report of the stand-in scores at 0.20 and 0.50."""
    return M.classification_report(stand_in_scores(_features(spark, data_dir)), "p")


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin reliability table of the stand-in scores."""
    return M.calibration_curve(stand_in_scores(_features(spark, data_dir)), "p")


# ---------------------------------------------------------------------------
# Fitted models
# ---------------------------------------------------------------------------

#: What is fitted for each kind of model, with its settings.
FITS = {
    "boosted": (R.fit_boosted, R.BoostSettings()),
    "calibrated": (R.fit_calibrated, R.BoostSettings()),
    "forest": (R.fit_forest, R.ForestSettings()),
}


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test rows, from features computed once."""
    return R.cohort_split(stage_table(_features(spark, data_dir), "early-features"))


def load_model(spark: SparkSession, kind: str, path: str):
    """A saved risk model."""
    return R.CalibratedModel.load(spark, path) if kind == "calibrated" else PipelineModel.load(path)


def _entry(spark: SparkSession, kind: str, train: DataFrame) -> str:
    """Where the path of the model of exactly these training rows is noted."""
    rows = train.agg(F.count("*"), F.sum(F.xxhash64(*train.columns).cast("decimal(38,0)"))).first()
    name = hashlib.sha1(repr((tuple(rows), FITS[kind][1])).encode()).hexdigest()[:16]
    return f"{shared_dir(spark).rstrip('/')}/risk-models/{kind}-{name}"


def fit_model(spark: SparkSession, kind: str, train: DataFrame, path: str | None = None):
    """Fit a model, save it (under ``path``, in place of an earlier one, or in a
    fresh shared folder) and reload it."""
    fit, settings = FITS[kind]
    path = path or scratch_path(spark, f"{kind}-model")
    model = fit(train, settings)
    R.save_model(model, path)
    spark.createDataFrame([(path,)], "path string").write.mode("overwrite").parquet(_entry(spark, kind, train))
    return load_model(spark, kind, path)


def saved_model(spark: SparkSession, kind: str, train: DataFrame, path: str | None = None):
    """The model saved under ``path``; without it, the one saved for exactly
    these training rows, which is fitted if there is none or it can't be read any more."""
    if path is None:
        noted = read_or_empty(spark, _entry(spark, kind, train), StructType().add("path", "string")).first()
        if noted is not None:
            try:
                return load_model(spark, kind, noted.path)
            except (AnalysisException, Py4JJavaError):  # the saved files are gone
                pass
        return fit_model(spark, kind, train)
    return load_model(spark, kind, path)


def fit_boosted_risk(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save the weighted boosted trees; test-term risk from them."""
    train, test = _split(spark, data_dir)
    return R.predict_risk(fit_model(spark, "boosted", train, model_dir), test)


def fit_calibrated_risk(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save the calibrated boosted trees; test-term risk from them."""
    train, test = _split(spark, data_dir)
    return R.predict_risk(fit_model(spark, "calibrated", train, model_dir), test)


def fit_forest_risk(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save the weighted random forest; test-term risk from it."""
    train, test = _split(spark, data_dir)
    return R.predict_risk(fit_model(spark, "forest", train, model_dir), test)


def risk_threshold_sweep(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Precision, recall and F1 of the calibrated risk at every threshold on
    the test terms, marking the highest threshold with recall of at least
    0.9 and F1 of at least 0.4 as the operating point."""
    train, test = _split(spark, data_dir)
    return M.threshold_sweep(R.predict_risk(saved_model(spark, "calibrated", train, model_dir), test), "risk")


def feature_importance(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The 38 features ranked by gain importance in the boosted model; the
    first three are the risk drivers."""
    imp = R.feature_importance(saved_model(spark, "boosted", _split(spark, data_dir)[0], model_dir))
    return imp.withColumn("driver", F.col("rank") <= 3)


def early_risk_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit, save, reload and evaluate the calibrated early-risk model.

    Writes under ``out_dir`` (a fresh folder in the shared checkpoint folder
    by default): ``risk_features``, the saved ``model``,
    ``risk_predictions`` (test terms, scored by the reloaded model),
    ``risk_auc``, ``risk_confusion`` and ``risk_report`` for the calibrated
    model and the random forest. Returns the predictions.
    """
    out = (out_dir or scratch_path(spark, "early-risk")).rstrip("/")
    write_table(_features(spark, data_dir), f"{out}/risk_features")
    train, test = R.cohort_split(spark.read.parquet(f"{out}/risk_features"))
    with ThreadPoolExecutor(max_workers=1) as pool:  # the models don't need each other
        compared = pool.submit(fit_model, spark, "forest", train)
        model = fit_model(spark, "calibrated", train, f"{out}/model")
    write_table(M.alert_tiers(R.predict_risk(model, test), "risk"), f"{out}/risk_predictions")
    preds = spark.read.parquet(f"{out}/risk_predictions")
    forest = R.predict_risk(compared.result(), test)
    reports = {"risk_auc": M.roc_auc, "risk_confusion": M.confusion_matrix, "risk_report": M.classification_report}
    for name, report in reports.items():
        both = [report(s, "risk").withColumn("model", F.lit(m)) for m, s in (("calibrated_boosted", preds), ("random_forest", forest))]
        write_table(both[0].unionByName(both[1]), f"{out}/{name}")
    return preds


def risk_batch_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Score every enrolment's early features with the saved model and write
    the scored table."""
    feats = stage_table(_features(spark, data_dir), "early-features")
    model = saved_model(spark, "calibrated", R.cohort_split(feats)[0], model_dir)
    out = (out_dir or scratch_path(spark, "risk-scores")).rstrip("/")
    write_table(M.alert_tiers(R.predict_risk(model, feats, keep=KEY), "risk"), out)
    return spark.read.parquet(out)


def explain_risk(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Per test enrolment and feature: its log-odds Shapley contribution in
    the boosted model, with the feature's rank by mean absolute contribution."""
    train, test = _split(spark, data_dir)
    model = saved_model(spark, "boosted", train, model_dir)
    long = stage_table(X.contributions_long(X.shap_values(test, model)), "contributions")
    return long.join(F.broadcast(X.rank_features(long)), ["feature"], "inner").select(
        *KEY, "feature", "contribution", "mean_abs_contribution", "feature_rank")


def risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test enrolments at or above the watch threshold of the calibrated
    model, with risk, tier and the three features that raise their risk
    most in the boosted model. Only listed enrolments are explained."""
    train, test = _split(spark, data_dir)
    with ThreadPoolExecutor(max_workers=1) as pool:  # the models don't need each other
        boosted = pool.submit(saved_model, spark, "boosted", train)
        calibrated = saved_model(spark, "calibrated", train)
    scored = R.predict_risk(calibrated, test)
    at_risk = stage_table(M.alert_tiers(scored, "risk").where(F.col("tier") != "none"), "at-risk")
    listed = test.join(at_risk.select(*KEY), KEY, "left_semi")
    factors = X.top_risk_factors(X.contributions_long(X.shap_values(listed, boosted.result())))
    return at_risk.join(factors, KEY, "left").select(
        *KEY, "target", "risk", "tier", "factor_1", "factor_2", "factor_3")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each early feature has moved in later terms from the training terms."""
    return W.feature_drift(stage_table(_features(spark, data_dir), "early-features"), FT.RISK_FEATURES, TRAIN_TERMS)


def risk_fairness_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Recall, false alarms and precision of the calibrated risk per group of
    students on the test terms. The predictions behind the figures are written
    to ``out_dir`` (a fresh shared folder by default)."""
    train, test = _split(spark, data_dir)
    out = out_dir or scratch_path(spark, "audited-predictions")
    write_table(M.alert_tiers(R.predict_risk(saved_model(spark, "calibrated", train, model_dir), test), "risk"), out)
    return W.fairness_by_group(spark.read.parquet(out), load_tables(spark, data_dir, ["student_info"])["student_info"])


# ---------------------------------------------------------------------------
# The model at other times: later in a course, and term by term
# ---------------------------------------------------------------------------

def _score_splits(splits: list[tuple], out: str) -> list[DataFrame]:
    """For each ``(name, training rows, rows to score, features, columns to keep)``, fit and save boosted
    trees under ``out/model_<name>`` and score the rows. The fits run side by side."""

    def one(split: tuple) -> DataFrame:
        name, train, rows, features, keep = split
        return R.fit_and_score(train, rows, f"{out}/model_{name}", FITS["boosted"][1], features, keep)

    with ThreadPoolExecutor(max_workers=4) as pool:
        return list(pool.map(one, splits))


def _write_scores(scored: list[DataFrame], out: str, by: str) -> DataFrame:
    """Write all scored rows to ``out/scores`` and their quality per ``by`` to ``out/quality``; return the scores."""
    write_table(reduce(DataFrame.unionByName, scored), f"{out}/scores")
    scores = scored[0].sparkSession.read.parquet(f"{out}/scores")
    groups = sorted(r[0] for r in scores.select(by).distinct().collect())
    parts = [M.risk_quality(scores.where(F.col(by) == g)).select(F.lit(g).alias(by), "*") for g in groups]
    if parts:
        write_table(reduce(DataFrame.unionByName, parts), f"{out}/quality")
    return scores


def risk_refit_by_week(spark: SparkSession, data_dir: str, out_dir: str | None = None, weeks: Sequence[int] = (6, 12, 18, 24)) -> DataFrame:
    """Test-term risk at several weeks of the course, each from a model fitted for that week.

    A week's rows are the enrolments still registered after it: who has left by
    then has a known outcome. Writes ``scores``, ``quality`` per week and one
    model per week under ``out_dir`` (a fresh shared folder by default).
    """
    out = (out_dir or scratch_path(spark, "risk-by-week")).rstrip("/")
    rows = stage_table(early_features_at_week(spark, data_dir, weeks), "features-by-week")
    reg = load_tables(spark, data_dir, ["student_registration"])["student_registration"]
    splits = []
    for w in weeks:
        left = reg.where(F.col("date_unregistration") <= 7 * w).select(*KEY)
        own, features = CT.model_columns(rows.where(F.col("cutoff_week") == w), w)
        train, test = R.cohort_split(own.join(left, KEY, "left_anti"))
        splits.append((f"week_{w}", train, test, features, [*KEY, "cutoff_week", "target"]))
    return _write_scores(_score_splits(splits, out), out, "cutoff_week")


#: The log of notifications; the week is the name of a folder.
NOTIFICATIONS = StructType([StructField(c, T.StringType()) for c in KEY[:2]] + [
    StructField("id_student", T.LongType()), StructField("risk", T.DoubleType()), StructField("tier", T.StringType()),
    StructField("previous_tier", T.StringType()), StructField("cutoff_week", T.IntegerType())])


def course_alert_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, weeks: Sequence[int] = (6, 12, 18, 24)) -> DataFrame:
    """Go through the course week by week and notify once when an enrolment's risk
    reaches alert level, and once more if it becomes critical.

    ``out_dir`` (a fresh shared folder by default) keeps the ``risks`` of every week
    and the log of ``notifications`` between runs. Each step is noted in ``done`` when
    it is complete. A later run repeats only a step that was cut short, and goes on
    with weeks that are new to it; what was notified is never changed. Returns the log.
    """
    out = (out_dir or scratch_path(spark, "course-alerts")).rstrip("/")
    noted = read_or_empty(spark, f"{out}/done", StructType().add("step", "string").add("week", "integer"))
    done = {(r.step, r.week) for r in noted.collect()}

    def write(step: str, week: int, rows: DataFrame) -> None:
        rows.drop("cutoff_week").write.mode("overwrite").parquet(f"{out}/{step}/cutoff_week={week}")
        spark.createDataFrame([(step, week)], noted.schema).coalesce(1).write.mode("append").parquet(f"{out}/done")
        done.add((step, week))

    weeks = sorted(weeks)
    unscored = [w for w in weeks if ("risks", w) not in done]
    if unscored:
        scores = M.alert_tiers(risk_refit_by_week(spark, data_dir, weeks=unscored), "risk")
        for w in unscored:
            write("risks", w, scores.where(F.col("cutoff_week") == w))
    for w in weeks:
        if ("notifications", w) not in done:
            told = [v for step, v in done if step == "notifications"]
            log = read_or_empty(spark, f"{out}/notifications", NOTIFICATIONS).where(F.col("cutoff_week").isin(told))
            due = A.due_notifications(spark.read.parquet(f"{out}/risks/cutoff_week={w}"), log)
            write("notifications", w, due.select(*KEY, "risk", "tier", "previous_tier"))
    return spark.read.schema(NOTIFICATIONS).parquet(f"{out}/notifications").select(*KEY, "cutoff_week", "risk", "tier", "previous_tier")


def risk_walk_forward(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every term's early risk from a model fitted on all terms before it.

    Terms are in text order, which is their order in time, so no term's results
    touch its own or an earlier risk. Writes ``scores``, ``quality`` per term and
    one model per term under ``out_dir`` (a fresh shared folder by default).
    """
    out = (out_dir or scratch_path(spark, "walk-forward")).rstrip("/")
    rows = stage_table(_features(spark, data_dir), "early-features")
    term = F.col("code_presentation")
    counts = rows.groupBy(term).agg(F.count(F.lit(1)).alias("n"), F.sum("target").alias("at_risk")).orderBy(term).collect()
    splits, n, at_risk = [], 0, 0
    for r in counts:
        own = rows.where(term == r.code_presentation).withColumns({
            "training_rows": F.lit(n).cast("long"), "training_at_risk": F.lit(at_risk).cast("long")})
        splits.append((r.code_presentation, rows.where(term < r.code_presentation), own, FT.RISK_FEATURES,
                       [*KEY, "training_rows", "training_at_risk", "target"]))
        n, at_risk = n + r.n, at_risk + r.at_risk
    if len(splits) < 2:
        empty = rows.limit(0).select(*KEY, F.lit(0).cast("long").alias("training_rows"), F.lit(0).cast("long").alias("training_at_risk"), "target")
        return empty.withColumn("risk", F.lit(0.0))
    return _write_scores(_score_splits(splits[1:], out), out, "code_presentation")
