"""Evaluation of risk scores and of recommendation lists.

Curve metrics need running totals over scores sorted from high to low. They
are computed without an unpartitioned window: the distinct scores (already
reduced to one row each) are range-partitioned by score, running sums are
taken inside each range, and each range adds the totals of the ranges above
it (one small row per range).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.session import stage_table

DEFAULT_THRESHOLDS = (0.20, 0.50)


def alert_tiers(scored: DataFrame, score: str = "risk", watch: float = 0.20, alert: float = 0.50,
                critical: float = 0.75) -> DataFrame:
    """Watch and alert flags and a tier (none, watch, alert, critical);
    every boundary is inclusive."""
    p = F.col(score)
    tier = (F.when(p >= critical, "critical").when(p >= alert, "alert")
            .when(p >= watch, "watch").otherwise("none"))
    return scored.withColumn("watch", p >= watch).withColumn("alert", p >= alert).withColumn("tier", tier)


def confusion_matrix(scored: DataFrame, score: str = "risk", label: str = "target",
                     thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> DataFrame:
    """TN, FP, FN, TP of ``score >= t`` for every threshold, in one pass."""
    p, y = F.col(score), F.col(label)
    aggs = []
    for i, t in enumerate(thresholds):
        pos = p >= t
        aggs += [
            F.count_if(~pos & (y == 0)).alias(f"tn{i}"), F.count_if(pos & (y == 0)).alias(f"fp{i}"),
            F.count_if(~pos & (y == 1)).alias(f"fn{i}"), F.count_if(pos & (y == 1)).alias(f"tp{i}"),
        ]
    one = scored.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tn{i}").alias("tn"), F.col(f"fp{i}").alias("fp"),
                 F.col(f"fn{i}").alias("fn"), F.col(f"tp{i}").alias("tp"))
        for i, t in enumerate(thresholds)
    ])
    return one.select(F.inline(rows))


def score_counts(scored: DataFrame, score: str = "risk", label: str = "target") -> DataFrame:
    """Positives and negatives per distinct score (partially aggregated)."""
    return scored.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))


def running_totals_desc(counts: DataFrame, cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``<c>_ge``: the sum of ``c`` over all rows whose score is at least
    this row's score (one row per distinct score), and ``<c>_all``, the sum
    over all rows.

    The rows are range-partitioned by descending score; each range is summed
    on its own and offset by the totals of the ranges before it. The ranged
    rows are written once, so sums and totals agree on the ranges' bounds.
    """
    spark = counts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stage_table(counts.repartitionByRange(n, F.col("score").desc()).withColumn("_pid", F.spark_partition_id()), "ranges")
    w = Window.partitionBy("_pid").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(c).over(w).alias(f"_{c}_local") for c in cols])
    totals = ranged.groupBy("_pid").agg(*[F.sum(c).alias(f"_{c}_tot") for c in cols])
    # one row per range: exclusive prefix over the ranges before it
    wp = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "_pid",
        *[F.coalesce(F.sum(f"_{c}_tot").over(wp), F.lit(0)).alias(f"_{c}_off") for c in cols],
        *[F.sum(f"_{c}_tot").over(everything).alias(f"{c}_all") for c in cols],
    )
    j = local.join(F.broadcast(offsets), ["_pid"], "inner")
    keep = [c for c in counts.columns]
    return j.select(*keep, *[(F.col(f"_{c}_local") + F.col(f"_{c}_off")).alias(f"{c}_ge") for c in cols],
                    *[f"{c}_all" for c in cols])


def roc_curve(scored: DataFrame, score: str = "risk", label: str = "target") -> DataFrame:
    """False and true positive rate of ``score >= s`` at every distinct s."""
    run = running_totals_desc(score_counts(scored, score, label), ["pos", "neg"])
    return run.select(
        F.col("score").alias("threshold"),
        F.try_divide(F.col("neg_ge").cast("double"), F.col("neg_all")).alias("fpr"),
        F.try_divide(F.col("pos_ge").cast("double"), F.col("pos_all")).alias("tpr"),
    )


def pr_curve(scored: DataFrame, score: str = "risk", label: str = "target") -> DataFrame:
    """Precision and recall of ``score >= s`` at every distinct s."""
    run = running_totals_desc(score_counts(scored, score, label), ["pos", "neg"])
    return run.select(
        F.col("score").alias("threshold"),
        F.try_divide(F.col("pos_ge").cast("double"), (F.col("pos_ge") + F.col("neg_ge"))).alias("precision"),
        F.try_divide(F.col("pos_ge").cast("double"), F.col("pos_all")).alias("recall"),
    )


def threshold_sweep(scored: DataFrame, score: str = "risk", label: str = "target",
                    min_recall: float = 0.9, min_f1: float = 0.4) -> DataFrame:
    """Precision, recall and F1 of ``score >= t`` at every distinct score t,
    with the operating point marked.

    ``chosen`` is true on the highest threshold whose recall is at least
    ``min_recall`` and whose F1 is at least ``min_f1`` (no row when none
    qualifies): the most selective alert list that still reaches that share
    of the at-risk enrolments. The choice is one aggregate over the curve,
    broadcast back as one row.
    """
    run = running_totals_desc(score_counts(scored, score, label), ["pos", "neg"])
    tp, fp = F.col("pos_ge"), F.col("neg_ge")
    fn = F.col("pos_all") - F.col("pos_ge")
    precision = F.try_divide(tp.cast("double"), tp + fp)
    recall = F.try_divide(tp.cast("double"), F.col("pos_all"))
    curve = run.select(
        F.col("score").alias("threshold"), tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
        fn.cast("long").alias("fn"), precision.alias("precision"), recall.alias("recall"),
    ).withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                               F.col("precision") + F.col("recall")), F.lit(0.0)))
    ok = (F.col("recall") >= min_recall) & (F.col("f1") >= min_f1)
    best = curve.agg(F.max(F.when(ok, F.col("threshold"))).alias("_best"))
    j = curve.join(F.broadcast(best), how="left", on=F.col("threshold") == F.col("_best"))
    return j.select(*curve.columns, F.col("_best").isNotNull().alias("chosen"))


def roc_auc(scored: DataFrame, score: str = "risk", label: str = "target") -> DataFrame:
    """Exact area under the ROC curve: the share of (positive, negative)
    pairs ranked correctly, ties counting one half; null for an empty class.

    Each distinct score contributes ``pos * (negatives below + neg / 2)``.
    """
    counts = score_counts(scored, score, label)
    run = running_totals_desc(counts, ["neg"])
    part = run.agg(
        F.sum(F.col("pos") * (F.col("neg") * 0.5 - F.col("neg_ge"))).alias("s"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    auc = F.try_divide(F.col("s") + F.col("P") * F.col("N"), (F.col("P") * F.col("N")).cast("double"))
    return part.select(F.when((F.col("P") > 0) & (F.col("N") > 0), auc).alias("auc"))


def risk_quality(scored: DataFrame, score: str = "risk", label: str = "target",
                 thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> DataFrame:
    """One row: rows, at-risk rows, AUC, and recall and precision at each threshold
    (``recall_20`` for 0.20). What can't be told, as for rows without a score, is null."""
    out = scored.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(label).cast("long")).alias("at_risk"))
    out = out.crossJoin(roc_auc(scored, score, label))  # one row each
    for t in thresholds:
        at, name = confusion_matrix(scored, score, label, [t]), round(100 * t)
        out = out.crossJoin(at.select(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias(f"recall_{name}"),
                                      F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias(f"precision_{name}")))
    return out


def approx_roc_auc(scored: DataFrame, score: str = "risk", label: str = "target", bins: int = 100000) -> DataFrame:
    """Area under the ROC curve from ``bins`` equal-width score bins over the
    observed range; pairs inside one bin count one half. The bin table has a
    bounded size, so its running sums need no range partitioning."""
    p, y = F.col(score), F.col(label)
    lo, hi = scored.agg(F.min(score), F.max(score)).collect()[0]
    if lo is None:
        lo = hi = 0.0
    width = (hi - lo) / bins if hi > lo else 1.0
    b = F.least(F.lit(bins - 1), F.floor((p - F.lit(lo)) / F.lit(width)).cast("int"))
    g = scored.where(p.isNotNull()).groupBy(b.alias("bin")).agg(F.count_if(y == 1).alias("pos"), F.count_if(y != 1).alias("neg"))
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    below = g.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    part = below.agg(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("s"),
                     F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    auc = F.try_divide(F.col("s"), (F.col("P") * F.col("N")).cast("double"))
    return part.select(F.when((F.col("P") > 0) & (F.col("N") > 0), auc).alias("auc"))


def classification_report(scored: DataFrame, score: str = "risk", label: str = "target",
                          thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                          names: tuple[str, str] = ("Pass/Distinction", "Fail/Withdrawn")) -> DataFrame:
    """Per-class precision, recall, F1 and support of ``score >= t``, then
    accuracy, macro and weighted averages; 0/0 counts as 0."""
    cm = confusion_matrix(scored, score, label, thresholds)

    def div(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    f0 = div(2 * p0 * r0, p0 + r0)
    f1 = div(2 * p1 * r1, p1 + r1)
    s0, s1 = tn + fp, tp + fn
    n = s0 + s1
    acc = div(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("long").alias("support"))

    rows = F.array(
        row(names[0], p0, r0, f0, s0),
        row(names[1], p1, r1, f1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", div(p0 * s0 + p1 * s1, n), div(r0 * s0 + r1 * s1, n), div(f0 * s0 + f1 * s1, n), n),
    )
    return cm.select("threshold", F.inline(rows))


def calibration_curve(scored: DataFrame, score: str = "risk", label: str = "target", bins: int = 10) -> DataFrame:
    """Mean prediction and observed rate per equal-width bin over 0..1.

    Bin b holds scores in ((b-1)/bins, b/bins] and 0 falls in bin 1; the bin
    is found by comparing with the edges, not by ``ceil(p * bins)``, which
    would move 0.3 into bin 4.
    """
    p = F.col(score)
    b = F.lit(1)
    for i in range(1, bins):
        b = b + F.when(p > F.lit(i / bins), 1).otherwise(0)
    return scored.where(p.isNotNull()).groupBy(b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(score).alias("mean_predicted"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"))


# ---------------------------------------------------------------------------
# Ranking metrics of recommendation lists
# ---------------------------------------------------------------------------

def ndcg_at_k(recs: DataFrame, relevant: DataFrame, user: str = "id_student", item: str = "code_module",
              k: int = 3) -> DataFrame:
    """Binary NDCG@k per user: the sum of ``1 / log2(rank + 1)`` over listed
    relevant items, divided by the ideal sum for ``min(#relevant, k)`` items;
    0 when nothing is relevant. ``recs`` has (user, rank, item); users are
    those of ``relevant``."""
    hits = recs.where(F.col("rank") <= k).join(relevant, [user, item], "inner").groupBy(user).agg(
        F.sum(1.0 / F.log2(F.col("rank") + 1.0)).alias("dcg"))
    nrel = relevant.groupBy(user).agg(F.count(F.lit(1)).alias("nrel"))
    m = F.least(F.col("nrel"), F.lit(k))
    ideal = F.aggregate(F.sequence(F.lit(1), m), F.lit(0.0), lambda acc, r: acc + 1.0 / F.log2(r + 1.0))
    j = nrel.join(hits, [user], "left")
    return j.select(user, F.when(F.col("nrel") > 0, F.coalesce(F.col("dcg"), F.lit(0.0)) / ideal)
                    .otherwise(0.0).alias("ndcg"))


def hit_rate(recs: DataFrame, hidden: DataFrame, user: str = "id_student", item: str = "code_module",
             k: int = 3) -> DataFrame:
    """Users whose hidden item is in their top k, over ``max(users, 1)``."""
    hit = recs.where(F.col("rank") <= k).join(hidden, [user, item], "left_semi").select(user).distinct()
    flagged = hidden.select(user).distinct().join(hit.withColumn("_hit", F.lit(1)), [user], "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("total"), F.count("_hit").alias("hits"),
    ).withColumn("hit_rate", F.col("hits") / F.greatest(F.col("total"), F.lit(1)))
