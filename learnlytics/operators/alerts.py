"""The facts behind an alert, in terms that an advisor can check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.operators.features import attach_assessment, day_window
from learnlytics.schema import KEY


def advisor_facts(info: DataFrame, clicks: DataFrame, subs: DataFrame, assessments: DataFrame, day: int = 42) -> DataFrame:
    """One row per row of ``info``, as of the end of ``day``.

    ``days_since_last_login`` is null without a login since day 0. Assessments
    without a date are never due; one handed in twice, or banked, counts once.
    ``activity_vs_module`` is the enrolment's clicks over the mean of the module's
    active enrolments, less 1: -0.72 means 72% below average. Later clicks and
    submissions change nothing.
    """
    run = KEY[:2]
    active = day_window(clicks, "date", 0, day).groupBy(*KEY).agg(F.max("date").alias("last"), F.sum(F.col("sum_click").cast("long")).alias("clicks"))
    module = active.groupBy("code_module").agg(F.avg("clicks").alias("mean"))
    due = day_window(assessments, "date", None, day)
    handed = attach_assessment(day_window(subs, "date_submitted", None, day), due).select(*KEY, "id_assessment").distinct()
    rows = info.select(*KEY).join(active, KEY, "left").join(handed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("submitted")), KEY, "left")
    # one row per module and per run: small beside the enrolments, and broadcast if so
    rows = rows.join(module, "code_module", "left").join(due.groupBy(*run).agg(F.count(F.lit(1)).alias("due")), run, "left")
    none = F.lit(0).cast("long")
    return rows.select(
        *KEY, (F.lit(day) - F.col("last")).alias("days_since_last_login"), F.coalesce("due", none).alias("assessments_due"),
        F.coalesce("submitted", none).alias("assessments_submitted"),
        (F.try_divide(F.coalesce("clicks", none), "mean") - 1).alias("activity_vs_module"))


#: The tiers that advisors are told of, lowest first.
NOTIFIED_TIERS = ["alert", "critical"]


def _level(tier: str) -> Column:
    return F.coalesce(F.array_position(F.array(*map(F.lit, NOTIFIED_TIERS)), F.col(tier)), F.lit(0))


def due_notifications(scored: DataFrame, log: DataFrame) -> DataFrame:
    """The rows of ``scored`` whose tier is notified and higher than in all of the enrolment's
    notifications in ``log``, with the highest of those as ``previous_tier``."""
    told = log.groupBy(*KEY).agg(F.max_by("tier", _level("tier")).alias("previous_tier"))
    return scored.join(told, KEY, "left").where(_level("tier") > _level("previous_tier"))
