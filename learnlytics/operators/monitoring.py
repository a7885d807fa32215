"""Watch the risk model in use: do the features still look as they did in
training, and does the model serve all groups of students alike?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.operators.metrics import DEFAULT_THRESHOLDS, running_totals_desc
from learnlytics.schema import KEY

GROUP_ATTRIBUTES = ["gender", "disability", "age_band", "highest_education", "imd_band"]


def feature_drift(rows: DataFrame, features: Sequence[str], train_terms: Sequence[str]) -> DataFrame:
    """Compare each feature's values in every other term with those of the training terms.

    ``distance`` is the greatest difference between the two cumulative distributions
    (0: the same, 1: no overlap), with values rounded to 9 decimals. Without training
    rows it is null, as is ``training_mean``. ``rows`` is read several times.

    The rows are counted by feature and value, and these counts are added up in one
    order over all features. Every feature has a value in each row, so the features
    ahead of it raise both shares alike and cancel out in their difference.
    """
    spark = rows.sparkSession
    term = F.col("code_presentation")
    side = F.when(~term.isin(*train_terms), term)  # null for the training rows
    means = rows.groupBy(side.alias("side")).agg(F.count(F.lit(1)).alias("rows"), *[F.avg(F.col(f).cast("double")).alias(f) for f in features]).collect()
    training = next((r for r in means if r.side is None), None)
    later = [r for r in means if r.side is not None]
    schema = "code_presentation string, feature string, training_rows long, term_rows long, training_mean double, term_mean double"
    table = spark.createDataFrame(
        [(r.side, f, training.rows if training else 0, r.rows, training[f] if training else None, r[f]) for r in later for f in features], schema)
    if not training or not later:
        return table.withColumn("distance", F.lit(None).cast("double"))

    long = rows.select(side.alias("side"), *[F.round(F.col(f).cast("double"), 9).alias(f) for f in features]).unpivot("side", list(features), "feature", "value")
    sides = {"n": training, **{f"n{i}": r for i, r in enumerate(later)}}
    counts = long.groupBy(F.struct("feature", "value").alias("score")).agg(
        *[F.count_if(F.col("side").eqNullSafe(F.lit(r.side))).alias(n) for n, r in sides.items()])
    totals = running_totals_desc(counts, list(sides))
    share = {n: F.col(f"{n}_ge") / r.rows for n, r in sides.items()}
    widest = totals.groupBy("score.feature").agg(*[F.max(F.abs(share[n] - share["n"])).alias(r.side) for n, r in sides.items() if n != "n"])
    return table.join(widest.unpivot("feature", [r.side for r in later], "code_presentation", "distance"), ["code_presentation", "feature"])


def fairness_by_group(scored: DataFrame, info: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> DataFrame:
    """How many at-risk students of each group are found, and how many others are flagged.

    ``scored`` holds KEY, ``target`` and ``risk``. Groups are the values stored in
    ``info``; a deprivation band counts with or without its percent sign, and a missing
    one is ``unknown``. A rate is null where it has no rows to divide by.
    """
    band = F.regexp_replace("imd_band", r"%\z", "")
    values = {c: F.col(c) for c in GROUP_ATTRIBUTES} | {"imd_band": F.when(F.col("imd_band") != "?", band).otherwise("unknown")}
    groups = F.array(*[F.struct(F.lit(c).alias("attribute"), v.alias("group_value")) for c, v in values.items()])
    rows = scored.select(*KEY, "target", "risk").join(info.select(*KEY, *GROUP_ATTRIBUTES), KEY).select("target", "risk", F.inline(groups))
    at_risk = F.col("target") == 1
    counts = [F.count(F.lit(1)).alias("enrolments"), F.count_if(at_risk).alias("at_risk")]
    for i, t in enumerate(thresholds):
        counts += [F.count_if(F.col("risk") >= t).alias(f"flagged_{i}"), F.count_if((F.col("risk") >= t) & at_risk).alias(f"found_{i}")]
    wide = rows.groupBy("attribute", "group_value").agg(*counts)
    each = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"flagged_{i}").alias("flagged"), F.col(f"found_{i}").alias("found"))
                     for i, t in enumerate(thresholds)])
    return wide.select("attribute", "group_value", "enrolments", "at_risk", F.inline(each)).select(
        "attribute", "group_value", "threshold", "enrolments", "at_risk", "flagged",
        F.try_divide("found", "at_risk").alias("recall"),
        F.try_divide(F.col("flagged") - F.col("found"), F.col("enrolments") - F.col("at_risk")).alias("false_positive_rate"),
        F.try_divide("found", "flagged").alias("precision"))
