"""Weekly and early (first six weeks) behaviour features.

Each aggregate is expressed so that Spark can combine partial results before
the shuffle: sums, minima, maxima, bit masks and bounded sets only. Distinct
days inside a week are kept as a 7-bit mask, which also yields the sums a
least-squares slope needs; distinct activity types and pages are bounded by
the site catalog. No step holds an unbounded group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.functions.columns import (
    band_fraction,
    day_in_week,
    education_level,
    age_level,
    flag_equals,
    lead_time,
    least_squares_slope,
    recency_score,
    risk_flag,
    week_index,
    zscore,
)
from learnlytics.schema import KEY, WEEKLY_FEATURE_COLUMNS

DAYS_PER_WEEK = 7
LAST_WEEKLY_DAY = 272  # day 272 closes week 39
EARLY_CUTOFF_DAY = 42  # the first six weeks, day 42 included


def day_window(df: DataFrame, col: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Keep rows with ``lo <= col <= hi``; an absent bound is open."""
    if lo is not None:
        df = df.where(F.col(col) >= lo)
    if hi is not None:
        df = df.where(F.col(col) <= hi)
    return df


def attach_activity_type(clicks: DataFrame, vle: DataFrame) -> DataFrame:
    """Add each click row's page kind; pages missing from ``vle`` get null.

    ``vle`` is the site catalog, a dimension of fixed size; the planner
    broadcasts it when it is under the broadcast threshold and sort-merges
    otherwise.
    """
    sites = vle.select("id_site", "activity_type")
    return clicks.join(sites, "id_site", "left")


def attach_assessment(subs: DataFrame, assessments: DataFrame) -> DataFrame:
    """Give each submission its run, deadline and assessment kind.

    Submissions of an id missing from the catalog are dropped (inner join);
    the enrolment of a submission is (the assessment's run, id_student).
    """
    a = assessments.select(
        "id_assessment", "code_module", "code_presentation",
        F.col("date").alias("deadline"), "assessment_type",
    )
    return subs.join(a, "id_assessment", "inner")


MASK_BITS = 63  # positions a signed 64-bit mask can hold


def activity_type_bits(vle: DataFrame) -> DataFrame | None:
    """The site catalog as ``id_site, type_bit``: one bit per page kind, in
    sorted order of the kinds, null for a page without a kind.

    A mask of these bits is combined with ``bit_or``, which Spark aggregates
    in its code-generated hash aggregate; a set of strings needs the slower
    object aggregate. Returns None when there are more kinds than bits (at
    most ``MASK_BITS + 1`` kinds are read to decide), and callers then keep
    sets. Page kinds are a short list of labels, so this is a tiny job.
    """
    kinds = [r[0] for r in vle.select("activity_type").where(F.col("activity_type").isNotNull())
             .distinct().orderBy("activity_type").limit(MASK_BITS + 1).collect()]
    if len(kinds) > MASK_BITS:
        return None
    if kinds:
        bit = F.create_map(*[x for i, k in enumerate(kinds) for x in (F.lit(k), F.lit(1 << i))])[F.col("activity_type")]
    else:
        bit = F.lit(None)
    return vle.select("id_site", bit.cast("long").alias("type_bit"))


def kind_count(df: DataFrame) -> F.Column:
    """Distinct page kinds of a partial row: bits of ``type_mask`` or the
    size of ``activity_types``."""
    if "type_mask" in df.columns:
        return F.coalesce(F.bit_count("type_mask"), F.lit(0)).cast("long")
    return F.size("activity_types").cast("long")


def _day_mask_sums(mask: F.Column, days: int = DAYS_PER_WEEK):
    """Count, sum and sum of squares of the positions set in a day bit mask."""
    bits = [((mask.bitwiseAND(F.lit(1 << i))) != 0).cast("long") for i in range(days)]
    n = F.bit_count(mask).cast("long")
    sx = sum((b * i for i, b in enumerate(bits)), F.lit(0).cast("long"))
    sxx = sum((b * (i * i) for i, b in enumerate(bits)), F.lit(0).cast("long"))
    return n, sx, sxx


def weekly_click_partials(clicks: DataFrame, vle: DataFrame | None,
                          lo: int = 0, hi: int = LAST_WEEKLY_DAY, kind_sets: bool = False) -> DataFrame:
    """One partial-aggregatable pass over the click log per ``KEY, week``.

    Columns: total_clicks, day_mask (bit x set when day x of the week has
    clicks), sxy (sum of x * clicks), last_active_day and, with ``vle``, the
    distinct page kinds: a ``type_mask`` of page-kind bits, or the set
    ``activity_types`` when ``kind_sets`` is set or the kinds do not fit a
    mask. Partials kept as sets, of disjoint slices of the log, merge exactly
    with ``merge_weekly_partials``; bit codes depend on the catalog, so
    stored partials use sets.
    """
    c = day_window(clicks, "date", lo, hi).select(*KEY, "id_site", "date", "sum_click")
    bits = activity_type_bits(vle) if vle is not None and not kind_sets else None
    if bits is not None:
        c = c.join(bits, "id_site", "left")
    elif vle is not None:
        c = attach_activity_type(c, vle)
    c = c.withColumn("week", week_index("date")).withColumn("x", day_in_week("date", "week").cast("int"))
    aggs = [
        F.sum(F.col("sum_click").cast("long")).alias("total_clicks"),
        F.bit_or(F.expr("shiftleft(1, x)")).alias("day_mask"),
        F.sum(F.col("x").cast("long") * F.col("sum_click")).alias("sxy"),
        F.max("date").alias("last_active_day"),
    ]
    if bits is not None:
        aggs.append(F.bit_or("type_bit").alias("type_mask"))
    elif vle is not None:
        aggs.append(F.collect_set("activity_type").alias("activity_types"))
    return c.groupBy(*KEY, "week").agg(*aggs)


def merge_weekly_partials(parts: DataFrame) -> DataFrame:
    """Combine partials of the same ``KEY, week`` (sums, mask union, maximum,
    set union); every set is bounded by the page-kind catalog."""
    return parts.groupBy(*KEY, "week").agg(
        F.sum("total_clicks").alias("total_clicks"),
        F.bit_or("day_mask").alias("day_mask"),
        F.sum("sxy").alias("sxy"),
        F.max("last_active_day").alias("last_active_day"),
        F.array_distinct(F.flatten(F.collect_list("activity_types"))).alias("activity_types"),
    )


def weekly_activity(clicks: DataFrame, vle: DataFrame, lo: int = 0, hi: int = LAST_WEEKLY_DAY) -> DataFrame:
    """Per ``KEY, week``: total_clicks, active_days, activity_diversity and
    last_active_day over click rows with day ``lo..hi``."""
    agg = weekly_click_partials(clicks, vle, lo, hi)
    return agg.select(
        *KEY, "week", "total_clicks",
        F.bit_count("day_mask").cast("long").alias("active_days"),
        kind_count(agg).alias("activity_diversity"), "last_active_day",
    )


def _slope_from(agg: DataFrame) -> F.Column:
    n, sx, sxx = _day_mask_sums(F.col("day_mask"))
    return least_squares_slope(n, sx, F.col("total_clicks"), F.col("sxy"), sxx)


def weekly_click_slope(clicks: DataFrame, lo: int = 0, hi: int = LAST_WEEKLY_DAY) -> DataFrame:
    """Least-squares slope of daily clicks on the day's position in the week,
    over the days with clicks; 0 for a week with one such day.

    The daily sums are never materialised: sum(x * y) over days equals the sum
    of x * sum_click over rows, and the distinct days come from the bit mask.
    """
    agg = weekly_click_partials(clicks, None, lo, hi)
    return agg.select(
        *KEY, "week",
        F.bit_count("day_mask").cast("long").alias("active_dates"),
        _slope_from(agg).alias("click_trend_slope"),
    )


def weekly_submissions(subs: DataFrame, assessments: DataFrame) -> DataFrame:
    """Per ``KEY`` and submission week: count and mean lead time (days before
    the deadline, null when no row has a deadline). No day filter."""
    s = attach_assessment(subs, assessments)
    return (
        s.withColumn("week", week_index("date_submitted"))
        .groupBy(*KEY, "week")
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.avg(lead_time("deadline", "date_submitted")).alias("avg_lead_time"),
        )
    )


def finish_weekly_features(partials: DataFrame, subs: DataFrame, assessments: DataFrame) -> DataFrame:
    """The seven weekly features from merged click partials and the
    submissions. The row set is the weeks with clicks; submissions in silent
    weeks are not represented; missing submission features are 0. Both sides
    are keyed by ``KEY, week`` and joined on exactly those columns."""
    clicks_part = partials.select(
        *KEY, "week", "total_clicks",
        F.bit_count("day_mask").cast("long").alias("active_days"),
        kind_count(partials).alias("activity_diversity"),
        _slope_from(partials).alias("click_trend_slope"),
        recency_score("week", "last_active_day").alias("recency_score"),
    )
    sub_part = weekly_submissions(subs, assessments)
    out = clicks_part.join(sub_part, [*KEY, "week"], "left").select(
        *KEY, "week", "total_clicks", "active_days", "activity_diversity",
        "click_trend_slope", "recency_score",
        F.coalesce(F.col("submissions"), F.lit(0)).cast("long").alias("assessment_submissions"),
        F.coalesce(F.col("avg_lead_time"), F.lit(0.0)).alias("avg_submission_lead_time"),
    )
    return out.select(*KEY, "week", *WEEKLY_FEATURE_COLUMNS)


def weekly_features(clicks: DataFrame, vle: DataFrame, subs: DataFrame, assessments: DataFrame,
                    lo: int = 0, hi: int = LAST_WEEKLY_DAY) -> DataFrame:
    """The seven weekly engagement features per enrolment and active week."""
    return finish_weekly_features(weekly_click_partials(clicks, vle, lo, hi), subs, assessments)


# ---------------------------------------------------------------------------
# Early features: the first six weeks, for the early-warning model
# ---------------------------------------------------------------------------

EARLY_ACTIVITY_COLUMNS = [
    "total_clicks_w6", "active_days_w6", "activity_diversity_w6", "num_sessions_w6",
    "last_active_day_w6", "first_active_day_w6", "mean_daily_clicks", "std_daily_clicks",
    "active_span", "recency_from_w6",
]


def early_click_block(clicks: DataFrame, vle: DataFrame, cutoff: int = EARLY_CUTOFF_DAY, weeks: int = 6) -> DataFrame:
    """Click behaviour per enrolment over days ``0..cutoff`` and the clicks of
    each week 1..weeks, from one aggregate over the click log.

    mean and std of sum_click are per click row, not per day;
    num_sessions_w6 counts distinct pages (unknown pages included). Distinct
    days and page kinds are bit masks; the distinct-page set is bounded by
    the site catalog. Day ``cutoff`` (42) is in week 7: it belongs to the
    enrolment's totals but to no week column.
    """
    c = day_window(clicks, "date", 0, cutoff).select(*KEY, "id_site", "date", "sum_click")
    bits = activity_type_bits(vle)
    c = c.join(bits, "id_site", "left") if bits is not None else attach_activity_type(c, vle)
    c = c.withColumn("week", week_index("date"))
    if cutoff <= MASK_BITS:
        days = F.coalesce(F.bit_count(F.bit_or(F.expr("shiftleft(cast(1 as bigint), date)"))), F.lit(0))
    else:
        days = F.size(F.collect_set("date"))
    if bits is not None:
        kinds = F.coalesce(F.bit_count(F.bit_or("type_bit")), F.lit(0))
    else:
        kinds = F.size(F.collect_set("activity_type"))
    weekly = [
        F.sum(F.when(F.col("week") == w, F.col("sum_click").cast("long")).otherwise(F.lit(0).cast("long")))
        .alias(f"clicks_week_{w}")
        for w in range(1, weeks + 1)
    ]
    a = c.groupBy(*KEY).agg(
        F.sum(F.col("sum_click").cast("long")).alias("total_clicks_w6"),
        days.cast("long").alias("active_days_w6"),
        kinds.cast("long").alias("activity_diversity_w6"),
        F.size(F.collect_set("id_site")).cast("long").alias("num_sessions_w6"),
        F.max("date").alias("last_active_day_w6"),
        F.min("date").alias("first_active_day_w6"),
        F.avg("sum_click").alias("mean_daily_clicks"),
        F.coalesce(F.stddev_samp("sum_click"), F.lit(0.0)).alias("std_daily_clicks"),
        *weekly,
    )
    mean_w = (weeks + 1) / 2.0
    ssx = sum((w - mean_w) ** 2 for w in range(1, weeks + 1))
    trend = sum(((w - mean_w) / ssx) * F.col(f"clicks_week_{w}") for w in range(1, weeks + 1))
    return a.select(
        *KEY, "total_clicks_w6", "active_days_w6", "activity_diversity_w6", "num_sessions_w6",
        "last_active_day_w6", "first_active_day_w6", "mean_daily_clicks", "std_daily_clicks",
        (F.col("last_active_day_w6") - F.col("first_active_day_w6")).alias("active_span"),
        (F.lit(cutoff) - F.col("last_active_day_w6")).alias("recency_from_w6"),
        *[f"clicks_week_{w}" for w in range(1, weeks + 1)],
        trend.alias(f"click_trend_w{weeks}"),
    )


def early_click_activity(clicks: DataFrame, vle: DataFrame, cutoff: int = EARLY_CUTOFF_DAY) -> DataFrame:
    """Click behaviour per enrolment over days ``0..cutoff``."""
    return early_click_block(clicks, vle, cutoff).select(*KEY, *EARLY_ACTIVITY_COLUMNS)


def early_weekly_clicks(clicks: DataFrame, cutoff: int = EARLY_CUTOFF_DAY, weeks: int = 6) -> DataFrame:
    """Clicks in each of weeks 1..weeks (zero-filled) and their linear trend
    ``sum((w - mean_w) * clicks_w) / sum((w - mean_w)^2)``; day ``cutoff``
    (42) is in week 7 and in no column."""
    c = day_window(clicks, "date", 0, cutoff).withColumn("week", week_index("date"))
    cols = [
        F.sum(F.when(F.col("week") == w, F.col("sum_click").cast("long")).otherwise(F.lit(0).cast("long")))
        .alias(f"clicks_week_{w}")
        for w in range(1, weeks + 1)
    ]
    a = c.groupBy(*KEY).agg(*cols)
    mean_w = (weeks + 1) / 2.0
    ssx = sum((w - mean_w) ** 2 for w in range(1, weeks + 1))
    trend = sum(((w - mean_w) / ssx) * F.col(f"clicks_week_{w}") for w in range(1, weeks + 1))
    return a.select(*KEY, *[f"clicks_week_{w}" for w in range(1, weeks + 1)], trend.alias(f"click_trend_w{weeks}"))


def group_stats(df: DataFrame, by: list[str], cols: list[str]) -> DataFrame:
    """Mean, sample std, min and max of each column per group, in one pass."""
    aggs = []
    for c in cols:
        aggs += [
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__std"),
            F.min(c).alias(f"{c}__lo"),
            F.max(c).alias(f"{c}__hi"),
        ]
    return df.groupBy(*by).agg(*aggs)


def peer_zscore(df: DataFrame, cols: list[str], by: list[str], suffix: str,
                stats_from: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add ``<col><suffix> = (x - mean) / std`` with statistics per ``by`` group.

    The statistics are aggregated once (partially, before the shuffle) and
    joined back on ``by``. Their size is the number of groups, which is
    bounded by the catalog (modules, or modules times weeks), so the join
    broadcasts them rather than shuffling the rows; a window over ``by`` would
    instead send each group, however large, to one task. A constant group
    divides by 1; a group of one row gives null.
    """
    stats = group_stats(stats_from if stats_from is not None else df, by, cols)
    joined = df.join(F.broadcast(stats), by, "left")
    zs = [
        zscore(c, f"{c}__mean", f"{c}__std", f"{c}__lo", f"{c}__hi").alias(f"{c}{suffix}")
        for c in cols
    ]
    return joined.select(*(keep if keep is not None else df.columns), *zs)


PEER_COLUMNS = ["total_clicks_w6", "active_days_w6", "last_active_day_w6", "mean_daily_clicks"]


def early_peer_zscores(activity: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Early click features as z-scores within the module, pooling terms."""
    return peer_zscore(activity, PEER_COLUMNS, ["code_module"], "_peer_z", keep=keep if keep is not None else KEY)


def early_assessments(subs: DataFrame, assessments: DataFrame, cutoff: int = EARLY_CUTOFF_DAY) -> DataFrame:
    """Submission behaviour per enrolment up to day ``cutoff`` (no lower
    bound), with the mean score as a z-score within the module."""
    s = attach_assessment(day_window(subs, "date_submitted", None, cutoff), assessments)
    s = s.withColumn("lead", lead_time("deadline", "date_submitted"))
    a = s.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("num_submissions_w6"),
        F.avg("score").alias("mean_score_w6"),
        F.coalesce(F.stddev_samp("score"), F.lit(0.0)).alias("std_score_w6"),
        F.avg("lead").alias("mean_lead_time_w6"),
        F.count_if(F.col("lead") < 0).alias("late_submissions_w6"),
        F.count_if(F.col("assessment_type") == "TMA").alias("tma_count"),
        F.count_if(F.col("assessment_type") == "CMA").alias("cma_count"),
    )
    return _with_score_peer(a)


def _with_score_peer(a: DataFrame) -> DataFrame:
    stats = group_stats(a, ["code_module"], ["mean_score_w6"])
    j = a.join(F.broadcast(stats), ["code_module"], "left")
    z = zscore("mean_score_w6", "mean_score_w6__mean", "mean_score_w6__std",
               "mean_score_w6__lo", "mean_score_w6__hi")
    return j.select(*KEY, *[c for c in a.columns if c not in KEY], z.alias("score_peer_z"))


def encode_demographics(info: DataFrame, with_target: bool = False) -> DataFrame:
    """Numeric demographics per enrolment for the risk model; optionally the
    fail-or-withdraw target as well."""
    extra = [risk_flag("final_result").alias("target")] if with_target else []
    return info.select(
        *KEY,
        flag_equals("gender", "M").alias("gender"),
        "num_of_prev_attempts",
        "studied_credits",
        flag_equals("disability", "Y").alias("disability"),
        education_level("highest_education").alias("education_level"),
        age_level("age_band").alias("age_numeric"),
        band_fraction("imd_band").alias("imd_numeric"),
        *extra,
    )


def registration_features(reg: DataFrame, early_before: int = -30) -> DataFrame:
    """Registration timing; the unregistration day is left out because it
    reveals the outcome."""
    d = F.col("date_registration")
    return reg.select(
        *KEY,
        F.when(d < early_before, 1).otherwise(0).alias("registered_early"),
        F.coalesce(F.greatest(-d, F.lit(0)), F.lit(0)).cast("int").alias("days_before_start"),
    )


DEMOGRAPHIC_FEATURES = [
    "gender", "num_of_prev_attempts", "studied_credits", "disability",
    "education_level", "age_numeric", "imd_numeric",
]
CLICK_FEATURES = [
    "total_clicks_w6", "active_days_w6", "activity_diversity_w6", "num_sessions_w6",
    "last_active_day_w6", "first_active_day_w6", "mean_daily_clicks", "std_daily_clicks",
    "active_span", "recency_from_w6",
    "clicks_week_1", "clicks_week_2", "clicks_week_3", "clicks_week_4", "clicks_week_5", "clicks_week_6",
    "click_trend_w6",
    "total_clicks_w6_peer_z", "active_days_w6_peer_z", "last_active_day_w6_peer_z", "mean_daily_clicks_peer_z",
]
ASSESSMENT_FEATURES = [
    "num_submissions_w6", "mean_score_w6", "std_score_w6", "mean_lead_time_w6",
    "late_submissions_w6", "tma_count", "cma_count", "score_peer_z",
]
REGISTRATION_FEATURES = ["registered_early", "days_before_start"]
RISK_FEATURES = DEMOGRAPHIC_FEATURES + CLICK_FEATURES + ASSESSMENT_FEATURES + REGISTRATION_FEATURES


def early_features(info: DataFrame, clicks: DataFrame, vle: DataFrame, subs: DataFrame,
                   assessments: DataFrame, reg: DataFrame, cutoff: int = EARLY_CUTOFF_DAY,
                   stage=None) -> DataFrame:
    """The 38-feature early-warning row per enrolment, and the target.

    The enrolment table is the spine; every other block is reduced to one row
    per ``KEY`` before it is joined, and all joins are on ``KEY``. The click
    block feeds both the rows and the module statistics of the peer
    z-scores; ``stage`` (such as ``session.stage_table``) lets the caller
    compute it once. Non-demographic
    features default to 0 where a block has no row (so an enrolment without
    early clicks gets peer z-scores 0 and recency 0).
    """
    block = early_click_block(clicks, vle, cutoff)
    if stage is not None:
        block = stage(block)
    act = early_peer_zscores(block, keep=block.columns)
    asm = early_assessments(subs, assessments, cutoff)
    regf = registration_features(reg)
    spine = encode_demographics(info, with_target=True)
    out = spine.join(act, KEY, "left").join(asm, KEY, "left").join(regf, KEY, "left")
    fill_long = {"total_clicks_w6", "active_days_w6", "activity_diversity_w6", "num_sessions_w6",
                 "clicks_week_1", "clicks_week_2", "clicks_week_3", "clicks_week_4", "clicks_week_5",
                 "clicks_week_6", "num_submissions_w6", "late_submissions_w6", "tma_count", "cma_count"}
    fill_int = {"last_active_day_w6", "first_active_day_w6", "active_span", "recency_from_w6",
                "registered_early", "days_before_start"}
    cols = [*KEY, *DEMOGRAPHIC_FEATURES]
    for c in CLICK_FEATURES + ASSESSMENT_FEATURES + REGISTRATION_FEATURES:
        if c in fill_long:
            cols.append(F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c))
        elif c in fill_int:
            cols.append(F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c))
        else:
            cols.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
    return out.select(*cols, "target")
