"""How the pages of a course are used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.schema import KEY, SUCCESS_RESULTS

#: Results whose share of enrolments is reported.
GROUPS = {"passed": SUCCESS_RESULTS, "failed": ["Fail"], "withdrawn": ["Withdrawn"]}


def page_use_by_outcome(vle: DataFrame, clicks: DataFrame, info: DataFrame) -> DataFrame:
    """Visitors, clicks and the share of passing, failing and withdrawn enrolments that opened each page of ``vle``.

    A visitor is an enrolment of the page's own run. Pages never opened have zeros; a
    share is null if the run has no enrolment with such a result. The click log is
    summed up per enrolment and page before it is joined, so a page that everybody
    opens is spread over all tasks.
    """
    run, page = KEY[:2], [*KEY[:2], "id_site"]
    results = info.select(*KEY, "final_result")
    counts = [F.count_if(F.col("final_result").isin(v)).alias(g) for g, v in GROUPS.items()]
    visits = clicks.groupBy(*KEY, "id_site").agg(F.sum(F.col("sum_click").cast("long")).alias("clicks"))
    used = visits.join(results, KEY).groupBy(*page).agg(F.count(F.lit(1)).alias("visitors"), F.sum("clicks").alias("clicks"), *counts)
    enrolled = results.groupBy(*run).agg(*counts).withColumnsRenamed({g: f"all_{g}" for g in GROUPS})
    rows = vle.select("id_site", *run, "activity_type").join(used, page, "left").join(enrolled, run, "left")
    none = F.lit(0).cast("long")
    shares = [F.try_divide(F.coalesce(g, none), f"all_{g}").alias(f"{g}_share") for g in GROUPS]
    return rows.select("id_site", *run, "activity_type", F.coalesce("visitors", none).alias("visitors"),
                       F.coalesce("clicks", none).alias("clicks"), *shares)
