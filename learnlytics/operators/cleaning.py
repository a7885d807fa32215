"""Cleaning of the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.schema import KEY

CLICK_RECORD = [*KEY, "id_site", "date", "sum_click"]


def click_log_dedup(clicks: DataFrame) -> DataFrame:
    """One row per distinct click record (the six value columns), keeping the
    earliest load time: copies in one load and re-sends in later loads
    collapse into one. A plain aggregate, combined before the shuffle."""
    return clicks.groupBy(*CLICK_RECORD).agg(F.min("loaded_at").alias("loaded_at"))
