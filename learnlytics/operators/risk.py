"""Early-warning risk model: cohort split, class weights, boosted and forest
classifiers, sigmoid calibration over folds, scoring, importances, saved
models and Shapley explanations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from learnlytics.operators.boosting import BoostedTrees
from learnlytics.operators.features import RISK_FEATURES
from learnlytics.schema import KEY, TEST_TERMS, TRAIN_TERMS
from learnlytics.session import spread


def cohort_split(features: DataFrame, train_terms: Sequence[str] = TRAIN_TERMS,
                 test_terms: Sequence[str] = TEST_TERMS) -> tuple[DataFrame, DataFrame]:
    """Training and test rows by term; rows of other terms are left out.

    The split is by term only, so one student may be on both sides.
    """
    p = F.col("code_presentation")
    return features.where(p.isin(*train_terms)), features.where(p.isin(*test_terms))


def class_weights(train: DataFrame, label: str = "target", boost: float = 1.5) -> DataFrame:
    """One row: positives, negatives, ``boost * n_neg / n_pos`` (null without
    positives) and the negative weight 1."""
    a = train.agg(F.count_if(F.col(label) == 1).alias("n_pos"), F.count_if(F.col(label) != 1).alias("n_neg"))
    return a.select(
        "n_pos", "n_neg",
        F.try_divide(F.lit(boost) * F.col("n_neg"), F.col("n_pos").cast("double")).alias("positive_weight"),
        F.lit(1.0).alias("negative_weight"),
    )


# ---------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class BoostSettings:
    """Boosted-tree settings. ``min_instances`` gives the minimum child weight:
    a row's logistic hessian is at most 1/4, so 20 rows stand for a weight of 5.
    ``penalty`` is the L2 penalty on leaf values."""

    trees: int = 300
    depth: int = 6
    rate: float = 0.05
    subsample: float = 0.8
    colsample: float = 0.8
    seed: int = 42
    min_instances: int = 20
    boost: float = 1.5
    penalty: float = 1.0


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 200
    depth: int = 10
    features: str = "sqrt"
    seed: int = 42
    boost: float = 1.5
    # memory for the split statistics of one pass; more lets a pass grow
    # more nodes of the 200 trees, so fewer passes over the rows
    node_memory_mb: int = 1024


def positive_weight(train: DataFrame, label: str = "target", boost: float = 1.5) -> float:
    """``boost * n_neg / n_pos`` of the training rows (1 without positives)."""
    row = class_weights(train, label, boost).collect()[0]
    return float(row["positive_weight"]) if row["positive_weight"] is not None else 1.0


def _weighted(df: DataFrame, w_pos: float, label: str = "target") -> DataFrame:
    return df.withColumn("weight", F.when(F.col(label) == 1, F.lit(w_pos)).otherwise(F.lit(1.0)))


def _assembler(features) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


#: Training rows that one task of a forest fit passes over at a time, for many trees at once.
ROWS_PER_TASK = 25_000

#: The same for boosted trees. A task holds some 100 bytes a row and grows all trees by itself. Several
#: tasks need a job for each level of each tree, which takes longer until there are millions of rows.
BOOSTED_PER_TASK = 2_000_000


def _for_passes(data: DataFrame, rows_per_task: int) -> DataFrame:
    """The rows kept in memory for many passes, dealt evenly to as many tasks as
    their number asks for, in however many parts they came."""
    return spread(data, rows_per_task).persist(StorageLevel.MEMORY_AND_DISK)


#: Rows that one task scores. Each goes through hundreds of trees, so a table of a
#: few megabytes, which is read in one part, holds minutes of work.
SCORED_PER_TASK = 5_000


def fit_boosted(train: DataFrame, settings: BoostSettings = BoostSettings(), features=RISK_FEATURES,
                label: str = "target", w_pos: float | None = None) -> PipelineModel:
    """Weighted gradient-boosted trees (logistic loss) on the training rows."""
    w = positive_weight(train, label, settings.boost) if w_pos is None else w_pos
    data = _weighted(train, w, label).select(*features, F.col(label).cast("double").alias("label"), "weight")
    data = _for_passes(data, BOOSTED_PER_TASK)
    try:
        return Pipeline(stages=[_assembler(features), BoostedTrees(settings)]).fit(data)
    finally:
        data.unpersist()


def fit_forest(train: DataFrame, settings: ForestSettings = ForestSettings(), features=RISK_FEATURES,
               label: str = "target") -> PipelineModel:
    """Weighted random forest, uncalibrated, as a comparison model."""
    w = positive_weight(train, label, settings.boost)
    data = _weighted(train, w, label).select(*features, F.col(label).cast("double").alias("label"), "weight")
    rf = RandomForestClassifier(
        labelCol="label", weightCol="weight", numTrees=settings.trees, maxDepth=settings.depth,
        featureSubsetStrategy=settings.features, seed=settings.seed, maxMemoryInMB=settings.node_memory_mb,
    )
    data = _for_passes(data, ROWS_PER_TASK)
    try:
        return Pipeline(stages=[_assembler(features), rf]).fit(data)
    finally:
        data.unpersist()


def positive_probability(model: PipelineModel, rows: DataFrame, out: str = "risk") -> DataFrame:
    """Append the model's probability of the positive class."""
    scored = model.transform(rows)
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def predict_risk(model, rows: DataFrame, keep=(*KEY, "target")) -> DataFrame:
    """KEY, target and risk for each row, for any of the fitted risk models."""
    rows = spread(rows, SCORED_PER_TASK)
    if isinstance(model, CalibratedModel):
        return model.predict(rows, keep)
    scored = positive_probability(model, rows)
    return scored.select(*[c for c in keep if c in rows.columns], "risk")


def fit_and_score(train: DataFrame, rows: DataFrame, path: str, settings: BoostSettings, features: Sequence[str],
                  keep: Sequence[str], label: str = "target") -> DataFrame:
    """Fit boosted trees on ``train``, save them under ``path`` and score ``rows`` with the saved model:
    ``keep`` and ``risk``. Training rows of a single class teach nothing; then no model is saved and risk is null."""
    weights = class_weights(train, label, settings.boost).first()
    if not weights.n_pos or not weights.n_neg:
        return rows.select(*keep, F.lit(None).cast("double").alias("risk"))
    save_model(fit_boosted(train, settings, features, label, weights.positive_weight), path)
    return predict_risk(PipelineModel.load(path), rows, keep)


def stratified_folds(df: DataFrame, k: int, label: str = "target", seed: int = 42,
                     rows_per_bucket: int = 200_000) -> DataFrame:
    """Add ``fold`` in 0..k-1 so that every fold gets the same share of each
    class, give or take one row.

    Rows are dealt round-robin within each class in the order of a seeded
    hash of the key. The order is split into hash buckets so no window holds a
    whole class; each bucket starts where the previous one of its class ended
    (a prefix over the small bucket-count table).
    """
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    h = F.xxhash64(F.lit(seed), *KEY)
    d = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    counts = d.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(prior), F.lit(0))).drop("_n")
    w = Window.partitionBy(label, "_b").orderBy("_h", *KEY)
    ranked = d.join(F.broadcast(offsets), [label, "_b"], "inner").withColumn(
        "_r", F.row_number().over(w) - 1 + F.col("_off"))
    return ranked.withColumn("fold", F.pmod(F.col("_r"), F.lit(k)).cast("int")).drop("_h", "_b", "_off", "_r")


def save_model(model, path: str) -> None:
    """Save a fitted risk model, in place of any model under ``path``."""
    if isinstance(model, CalibratedModel):
        model.save(path)
    else:
        model.write().overwrite().save(path)


@dataclass
class CalibratedModel:
    """Fold models, each with its sigmoid ``1 / (1 + exp(-(a p + b)))`` on the
    fold model's probability p; the prediction averages the folds."""

    folds: list = field(default_factory=list)
    sigmoids: list = field(default_factory=list)

    def predict(self, rows: DataFrame, keep=(*KEY, "target")) -> DataFrame:
        cols = [c for c in keep if c in rows.columns]
        base = rows
        parts = []
        for i, (m, (a, b)) in enumerate(zip(self.folds, self.sigmoids)):
            base = positive_probability(m, base, f"_p{i}")
            parts.append(1.0 / (1.0 + F.exp(-(F.lit(a) * F.col(f"_p{i}") + F.lit(b)))))
        risk = sum(parts, F.lit(0.0)) / len(parts)
        return base.select(*cols, risk.alias("risk"))

    def save(self, path: str) -> None:
        from pyspark.sql import SparkSession

        for i, m in enumerate(self.folds):
            m.write().overwrite().save(f"{path}/fold_{i}")
        SparkSession.getActiveSession().createDataFrame(
            [(i, float(a), float(b)) for i, (a, b) in enumerate(self.sigmoids)],
            "fold int, a double, b double").coalesce(1).write.mode("overwrite").parquet(f"{path}/sigmoids")

    @classmethod
    def load(cls, spark, path: str) -> "CalibratedModel":
        sig = sorted((r["fold"], r["a"], r["b"]) for r in spark.read.parquet(f"{path}/sigmoids").collect())
        folds = [PipelineModel.load(f"{path}/fold_{i}") for i, _, _ in sig]
        return cls(folds, [(a, b) for _, a, b in sig])


def fit_sigmoid(scores: DataFrame, p: str = "p", label: str = "target") -> tuple[float, float]:
    """Platt scaling: fit ``a, b`` of ``sigmoid(a p + b)`` by maximum
    likelihood against smoothed targets ``(n+ + 1) / (n+ + 2)`` and
    ``1 / (n- + 2)``, each example written as two weighted rows."""
    counts = scores.agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
                        ).collect()[0]
    t_pos = (counts["pos"] + 1.0) / (counts["pos"] + 2.0)
    t_neg = 1.0 / (counts["neg"] + 2.0)
    t = F.when(F.col(label) == 1, F.lit(t_pos)).otherwise(F.lit(t_neg))
    rows = scores.select(F.col(p).alias("p"), t.alias("t"))
    two = rows.select("p", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("t").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1.0 - F.col("t")).alias("weight")))).alias("r")).select(
        "p", "r.label", "r.weight")
    data = VectorAssembler(inputCols=["p"], outputCol="features").transform(two)
    lr = LogisticRegression(labelCol="label", weightCol="weight", regParam=0.0, standardization=False,
                            maxIter=200, tol=1e-10)
    m = lr.fit(data)
    return float(m.coefficients[0]), float(m.intercept)


def fit_calibrated(train: DataFrame, settings: BoostSettings = BoostSettings(), folds: int = 5,
                   features=RISK_FEATURES, label: str = "target", parallel: bool = True) -> CalibratedModel:
    """Sigmoid-calibrated boosted trees over ``folds`` stratified folds.

    For each fold a boosted model is fitted on the other folds (with the
    class weight of the whole training set) and a sigmoid on its held-out
    probabilities. The folds are independent Spark jobs and are submitted
    concurrently.
    """
    w_pos = positive_weight(train, label, settings.boost)
    cut = _for_passes(stratified_folds(train, folds, label, settings.seed), BOOSTED_PER_TASK)

    def one(i):
        model = fit_boosted(cut.where(F.col("fold") != i), settings, features, label, w_pos)
        held = positive_probability(model, cut.where(F.col("fold") == i), "p")
        return model, fit_sigmoid(held, "p", label)

    try:
        if parallel:
            with ThreadPoolExecutor(max_workers=folds) as pool:
                fitted = list(pool.map(one, range(folds)))
        else:
            fitted = [one(i) for i in range(folds)]
    finally:
        cut.unpersist()
    return CalibratedModel([m for m, _ in fitted], [s for _, s in fitted])


def feature_importance(model: PipelineModel, features=RISK_FEATURES) -> DataFrame:
    """Normalised split-gain importance of each feature, ranked."""
    from pyspark.sql import SparkSession

    imp = model.stages[-1].importances()
    rows = sorted(((f, float(v)) for f, v in zip(features, imp)), key=lambda r: (-r[1], r[0]))
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")
