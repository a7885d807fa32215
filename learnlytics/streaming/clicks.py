"""Structured Streaming jobs over the click log.

Clicks arrive as files in a landing folder and are read with a declared
schema. Rows may arrive any number of days late and must still count, so no
watermark drops state: aggregates keep every key in the state store of the
checkpoint (a RocksDB provider suits large key counts), and restarts resume
from the checkpoint after the last committed batch.

Results are kept as append-only change logs partitioned by batch id: each
batch appends the new values of the keys it touched, and the current table
is the latest value per key. A batch replayed after a failure appends the
same values again, which the latest-per-key view absorbs, so no output is
ever rewritten or deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.functions.columns import week_index
from learnlytics.operators import engagement as E
from learnlytics.operators import features as FT
from learnlytics.schema import KEY, struct_type
from learnlytics.sources.tables import read_or_empty

BATCH = "_batch"


def click_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The click files of ``landing`` as a stream with the declared schema,
    oldest files first, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(struct_type("student_vle"))
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(landing))


def _run(writer, available_now: bool = True):
    """Start a stream, drain what is available and fail loudly on error."""
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")
    return q


def append_clicks(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append every arriving row to the typed click table, exactly once.

    The file sink commits each batch atomically through its metadata log, and
    the checkpoint records consumed input, so a stop at any point and a
    restart neither lose nor duplicate rows. Nothing is removed: repeated and
    late rows are appended like any other.
    """
    _run(stream.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", table))


def _append_log(batch: DataFrame, batch_id: int, log: str) -> None:
    batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(BATCH).parquet(log)


def latest(log_df: DataFrame, key: Sequence[str], before: int | None = None) -> DataFrame:
    """The latest value of every key in a change log (optionally only from
    batches before ``before``); one aggregate, combined before the shuffle."""
    if before is not None:
        log_df = log_df.where(F.col(BATCH) < before)
    values = [c for c in log_df.columns if c not in key and c != BATCH]
    g = log_df.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return g.select(*key, "_v.*")


# ---------------------------------------------------------------------------
# Streaming aggregates kept in the state store
# ---------------------------------------------------------------------------

def weekly_activity_updates(stream: DataFrame, lo: int = 0, hi: int = FT.LAST_WEEKLY_DAY) -> DataFrame:
    """Per ``KEY, week``: click total, distinct days (a set of at most 7) and
    last active day, maintained over the whole stream."""
    c = stream.where(F.col("date").between(lo, hi)).withColumn("week", week_index("date"))
    g = c.groupBy(*KEY, "week").agg(
        F.sum(F.col("sum_click").cast("long")).alias("total_clicks"),
        F.collect_set("date").alias("_days"),
        F.max("date").alias("last_active_day"),
    )
    return g.select(*KEY, "week", "total_clicks", F.size("_days").cast("long").alias("active_days"),
                    "last_active_day")


def early_activity_updates(stream: DataFrame, vle: DataFrame, cutoff: int = FT.EARLY_CUTOFF_DAY) -> DataFrame:
    """The first-six-week click features per enrolment, maintained over the
    stream. The day, page-kind and page sets are bounded by the window and
    the site catalog; ``vle`` is a static dimension joined to each batch."""
    c = FT.attach_activity_type(stream.where(F.col("date").between(0, cutoff)).select(
        *KEY, "id_site", "date", "sum_click"), vle)
    g = c.groupBy(*KEY).agg(
        F.sum(F.col("sum_click").cast("long")).alias("total_clicks_w6"),
        F.collect_set("date").alias("_days"),
        F.collect_set("activity_type").alias("_types"),
        F.collect_set("id_site").alias("_sites"),
        F.max("date").alias("last_active_day_w6"),
        F.min("date").alias("first_active_day_w6"),
        F.avg("sum_click").alias("mean_daily_clicks"),
        F.stddev_samp("sum_click").alias("_std"),
    )
    return g.select(
        *KEY, "total_clicks_w6",
        F.size("_days").cast("long").alias("active_days_w6"),
        F.size("_types").cast("long").alias("activity_diversity_w6"),
        F.size("_sites").cast("long").alias("num_sessions_w6"),
        "last_active_day_w6", "first_active_day_w6", "mean_daily_clicks",
        F.coalesce(F.col("_std"), F.lit(0.0)).alias("std_daily_clicks"),
        (F.col("last_active_day_w6") - F.col("first_active_day_w6")).alias("active_span"),
        (F.lit(cutoff) - F.col("last_active_day_w6")).alias("recency_from_w6"),
    )


def run_updates(updates: DataFrame, log: str, checkpoint: str) -> None:
    """Drain the stream, appending each batch's changed rows to ``log``."""
    _run(updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, batch_id: _append_log(df, batch_id, log)))


# ---------------------------------------------------------------------------
# Merging batches into stored weekly tables
# ---------------------------------------------------------------------------

PARTIAL_SCHEMA = T.StructType([
    T.StructField("code_module", T.StringType()), T.StructField("code_presentation", T.StringType()),
    T.StructField("id_student", T.LongType()), T.StructField("week", T.IntegerType()),
    T.StructField("total_clicks", T.LongType()), T.StructField("day_mask", T.IntegerType()),
    T.StructField("sxy", T.LongType()), T.StructField("last_active_day", T.IntegerType()),
    T.StructField("activity_types", T.ArrayType(T.StringType())), T.StructField(BATCH, T.LongType()),
])
MERGED_SCHEMA = T.StructType([T.StructField(BATCH, T.LongType())])


class WeeklyClickTable:
    """Weekly click partials per ``KEY, week``, merged batch by batch.

    Each batch is reduced to partials, merged with the stored partials of the
    enrolment-weeks it touches (taken from batches before it only) and
    appended to the change log; then the batch id is recorded as merged. A
    restart skips recorded batches, and a batch interrupted between its
    append and its record recomputes the same values.
    """

    def __init__(self, spark: SparkSession, folder: str, vle: DataFrame):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.vle = vle

    @property
    def log(self) -> str:
        return f"{self.folder}/partials"

    @property
    def merged_log(self) -> str:
        return f"{self.folder}/merged"

    def is_merged(self, batch_id: int) -> bool:
        return not read_or_empty(self.spark, self.merged_log, MERGED_SCHEMA).where(F.col(BATCH) == batch_id).isEmpty()

    def partials(self, before: int | None = None) -> DataFrame:
        return latest(read_or_empty(self.spark, self.log, PARTIAL_SCHEMA), [*KEY, "week"], before)

    def merge(self, batch: DataFrame, batch_id: int) -> bool:
        """Merge one batch of click rows; False if it was merged before."""
        if self.is_merged(batch_id):
            return False
        new = FT.weekly_click_partials(batch, self.vle, kind_sets=True)
        touched = new.select(*KEY, "week")
        old = self.partials(before=batch_id).join(touched, [*KEY, "week"], "left_semi")
        merged = FT.merge_weekly_partials(new.unionByName(old))
        _append_log(merged, batch_id, self.log)
        self.spark.createDataFrame([(batch_id,)], MERGED_SCHEMA).write.mode("append").parquet(self.merged_log)
        return True

    def weekly_features(self, subs: DataFrame, assessments: DataFrame) -> DataFrame:
        """The weekly feature table of everything merged so far."""
        return FT.finish_weekly_features(self.partials(), subs, assessments)


def upsert_weekly_features(stream: DataFrame, folder: str, checkpoint: str, vle: DataFrame,
                           on_batch=None) -> WeeklyClickTable:
    """Merge every arriving click batch into the weekly tables in ``folder``;
    ``on_batch(table, batch_id)`` runs after each merge."""
    table = WeeklyClickTable(stream.sparkSession, folder, vle)

    def handle(df, batch_id):
        table.merge(df, batch_id)
        if on_batch is not None:
            on_batch(table, batch_id)

    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle))
    return table


def stream_weekly_scores(stream: DataFrame, folder: str, checkpoint: str, vle: DataFrame, subs: DataFrame,
                         assessments: DataFrame, weights=None) -> DataFrame:
    """Publish the weekly engagement scores after every click batch.

    Cohort statistics and quantiles cover all enrolments, so each batch
    rescores the whole current weekly table. The scores of batch n have a
    folder of their own under ``scores``, which a replay of the batch replaces.
    Returns the latest scores.
    """
    scores = f"{folder.rstrip('/')}/scores"

    def publish(table: WeeklyClickTable, batch_id: int):
        weekly = table.weekly_features(subs, assessments)
        s = E.engagement_score(E.quantile_scale(E.cohort_zscore(weekly)), weights)
        s.write.mode("overwrite").parquet(f"{scores}/{BATCH}={batch_id}")

    upsert_weekly_features(stream, folder, checkpoint, vle, publish)
    return latest_scores(stream.sparkSession, scores)


def latest_scores(spark: SparkSession, scores: str) -> DataFrame:
    """The scores published by the most recent batch."""
    df = spark.read.parquet(scores)
    last = df.agg(F.max(BATCH)).collect()[0][0]
    return df.where(F.col(BATCH) == last).drop(BATCH)
