"""Descriptive statistics and report tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.schema import KEY
from learnlytics.session import stage_table


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Rows per distinct value (compared as stored) and their share, largest first."""
    g = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    # one row per distinct value: the grand total over this small result
    total = F.sum(count_name).over(Window.partitionBy())
    return g.select(col, count_name, (F.col(count_name) / total).alias("share")).orderBy(
        F.desc(count_name), F.asc(col))


def table_overview(tables: Mapping[str, DataFrame], approx: bool = False, rsd: float = 0.004) -> DataFrame:
    """Rows, columns, distinct students and distinct modules per table.

    Every table is reduced in one aggregate; ``approx=True`` counts distinct
    values with HyperLogLog++ (relative error ``rsd``) instead of exactly.
    """
    parts = []
    for name, df in tables.items():
        def distinct(c):
            if c not in df.columns:
                return F.lit(None).cast("long")
            return (F.approx_count_distinct(c, rsd) if approx else F.count_distinct(c)).cast("long")
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.lit(len(df.columns)).cast("int").alias("columns"),
            distinct("id_student").alias("students"),
            distinct("code_module").alias("modules"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_summary(scores: DataFrame, col: str = "engagement_score", approx: bool = False) -> DataFrame:
    """Row count, min, max, mean and median of a score column.

    The exact median keeps a count per distinct value; engagement scores are
    rounded to one decimal in 0..100, so there are at most 1,001 of them
    whatever the number of rows.
    """
    med = F.percentile_approx(col, 0.5, 10000) if approx else F.median(col)
    return scores.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(col).alias("min_score"),
        F.max(col).alias("max_score"),
        F.avg(col).alias("mean_score"),
        med.cast("double").alias("median_score"),
    )


def score_by_outcome_week(scores: DataFrame, info: DataFrame, first_week: int = 1, last_week: int = 30) -> DataFrame:
    """Mean score per week and final result (as stored), weeks first..last."""
    s = scores.where(F.col("week").between(first_week, last_week))
    j = s.join(info.select(*KEY, "final_result"), KEY, "inner")
    return j.groupBy("week", "final_result").agg(
        F.count(F.lit(1)).alias("enrolment_weeks"), F.avg("engagement_score").alias("mean_score")
    )


def density_histogram(df: DataFrame, col: str, by: str, bins: int, decimals: int = 1) -> DataFrame:
    """Equal-width histogram over each group's own range, as densities.

    Bins are left-closed and the group maximum falls in the last bin; a
    group with one distinct value spans ``value +- 0.5``. The group ranges are
    one row per group, joined back; the count per bin is a plain aggregate.
    Values have up to ``decimals`` decimals, so bins are found in whole numbers
    and a value on an edge lies in the bin that begins there.
    """
    rng = df.groupBy(by).agg(F.min(col).alias("_lo0"), F.max(col).alias("_hi0"), F.count(col).alias("_n"))
    rng = rng.select(
        by, "_n",
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    j = df.where(F.col(col).isNotNull()).join(F.broadcast(rng), [by], "inner")
    whole = lambda c: F.round(F.col(c) * 2 * 10**decimals).cast("long")
    b = F.least(F.lit(bins), F.floor(bins * (whole(col) - whole("_lo")) / (whole("_hi") - whole("_lo"))).cast("int") + 1)
    g = j.groupBy(by, b.alias("bin"), "_lo", "_w", "_n").agg(F.count(F.lit(1)).alias("count"))
    return g.select(
        by, F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_hi"),
        "count",
        (F.col("count") / (F.col("_n") * F.col("_w"))).alias("density"),
    )


def weekly_score_quantiles(scores: DataFrame, qs: Sequence[float] = (0.1, 0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the score per week (mergeable sketch)."""
    q = F.percentile_approx("engagement_score", list(qs), accuracy)
    g = scores.groupBy("week").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in qs]
    return g.select("week", "rows", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def split_summary(features: DataFrame, train_terms: Sequence[str], test_terms: Sequence[str]) -> DataFrame:
    """Rows, at-risk count and rate and the sorted terms of each split."""
    p = F.col("code_presentation")
    split = F.when(p.isin(*train_terms), "train").when(p.isin(*test_terms), "test")
    s = features.withColumn("split", split).where(F.col("split").isNotNull())
    return s.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("target").cast("long").alias("at_risk"),
        (F.sum("target") / F.count(F.lit(1))).alias("at_risk_rate"),
        F.sort_array(F.collect_set("code_presentation")).alias("terms"),
    )


def shares_within(df: DataFrame, group: str, value: str, count_name: str = "count") -> DataFrame:
    """Rows per ``group, value`` and their share of the group's rows.

    The counts are one aggregate; the group totals are a second, small one
    (one row per group), joined back, so no group is gathered in one task.
    """
    g = df.groupBy(group, value).agg(F.count(F.lit(1)).alias(count_name))
    totals = g.groupBy(group).agg(F.sum(count_name).alias("_total"))
    j = g.join(totals, [group], "inner")
    return j.select(group, value, count_name, (F.col(count_name) / F.col("_total")).alias("share"))


def weekly_run_engagement(scores: DataFrame, score: str = "engagement_score") -> DataFrame:
    """Per module run and week: active enrolments (those with a scored
    week), mean, minimum and maximum score. Partially aggregated before the
    shuffle; the key is a run and a week, never a single large group."""
    return scores.groupBy("code_module", "code_presentation", "week").agg(
        F.count(F.lit(1)).alias("active_enrolments"),
        F.avg(score).alias("mean_score"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
    )


def group_quantiles(df: DataFrame, cols: Sequence[str], by: str, qs: Sequence[float],
                    partitions: int | None = None) -> DataFrame:
    """Exact quantiles of each column per ``by`` group, with linear
    interpolation at position ``q (n - 1)`` of the group's sorted non-null
    values. One row per group that has values: ``by`` and ``<col>__q<i>``.

    No task holds a whole group. The values are counted per (group, column,
    value), the counts are range-partitioned in that order, and each range
    takes running counts within its part of every group, offset by the
    counts of the same group in earlier ranges (one small row per range and
    group). Only the rows holding the ranks around ``q (n - 1)`` are kept.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("v")) for i, c in enumerate(cols)])
    long = df.select(by, F.explode(entries).alias("_e")).select(by, "_e.c", "_e.v").where(F.col("v").isNotNull())
    counts = long.groupBy(by, "c", "v").agg(F.count(F.lit(1)).alias("cnt"))
    # written once, so running counts and offsets agree on the ranges' bounds
    ranged = stage_table(counts.repartitionByRange(n_parts, by, "c", "v").withColumn("_pid", F.spark_partition_id()), "ranges")
    w = Window.partitionBy("_pid", by, "c").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_cum", F.sum("cnt").over(w))
    totals = ranged.groupBy("_pid", by, "c").agg(F.sum("cnt").alias("_tot"))
    before = Window.partitionBy(by, "c").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", by, "c", F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"),
        F.sum("_tot").over(Window.partitionBy(by, "c")).alias("_n"))
    j = local.join(F.broadcast(offsets), ["_pid", by, "c"], "inner")
    first = F.col("_cum") - F.col("cnt") + F.col("_off")  # rank of the value's first copy, from 0
    last = F.col("_cum") - 1 + F.col("_off")
    picks, hits = [], []
    for i, q in enumerate(qs):
        h = F.lit(float(q)) * (F.col("_n") - 1)
        r0 = F.floor(h)
        r1 = F.least(r0 + 1, F.col("_n") - 1)
        in0 = (first <= r0) & (r0 <= last)
        in1 = (first <= r1) & (r1 <= last)
        hits += [in0, in1]
        picks += [F.when(in0, F.col("v")).alias(f"_a{i}"), F.when(in1, F.col("v")).alias(f"_b{i}"),
                  (h - r0).alias(f"_f{i}")]
    anyhit = hits[0]
    for x in hits[1:]:
        anyhit = anyhit | x
    kept = j.where(anyhit).select(by, "c", *picks)
    per = kept.groupBy(by, "c").agg(
        *[x for i in range(len(qs)) for x in (F.max(f"_a{i}").alias(f"_a{i}"), F.max(f"_b{i}").alias(f"_b{i}"),
                                              F.first(f"_f{i}").alias(f"_f{i}"))])
    per = per.select(by, "c", *[(F.col(f"_a{i}") + F.col(f"_f{i}") * (F.col(f"_b{i}") - F.col(f"_a{i}")))
                                .alias(f"_q{i}") for i in range(len(qs))])
    return per.groupBy(by).agg(*[
        F.max(F.when(F.col("c") == k, F.col(f"_q{i}"))).alias(f"{col}__q{i}")
        for k, col in enumerate(cols) for i in range(len(qs))])
