"""Ingest raw input tables into typed tables, quarantining bad rows.

Columns are bound by name. A row is bad when a key column is null or a
stored value cannot be cast to its declared type; unknown categories, ids or
days and repeated rows are kept as given. Good rows go to a typed table with
the declared columns alone; bad rows go to a quarantine table beside it, with
the reason and the raw row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.schema import DECLARED, KEY_COLUMNS, TABLES
from learnlytics.sources.tables import read_raw


def flag_rows(raw: DataFrame, name: str) -> DataFrame:
    """Typed columns plus ``reason`` (null for a good row) and ``raw`` (the
    stored values as JSON, only on bad rows)."""
    have = set(raw.columns)
    missing = [c for c, _ in DECLARED[name] if c not in have]
    if missing:
        raise ValueError(f"table {name} lacks declared columns {missing}")
    typed, checks = [], []
    for c, t in DECLARED[name]:
        src = raw.schema[c].dataType
        v = F.col(c) if src == t else F.col(c).try_cast(t)
        typed.append(v.alias(c))
        if c in KEY_COLUMNS[name]:
            checks.append((F.col(c).isNull(), f"null key {c}"))
        if src != t:
            checks.append((F.col(c).isNotNull() & v.isNull(), f"bad {c}"))
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    raw_json = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c, _ in DECLARED[name]]))
    return raw.select(*typed, reason.alias("reason"),
                      F.when(reason.isNotNull(), raw_json).alias("raw"))


def ingest_table(spark: SparkSession, data_dir: str, name: str, out_dir: str, fmt: str = "parquet") -> tuple:
    """Ingest one table into ``out_dir/name`` and ``out_dir/quarantine/name``
    and return its row counts."""
    rows = flag_rows(read_raw(spark, data_dir, name, fmt), name)
    out = out_dir.rstrip("/")
    rows.where("reason is null").drop("reason", "raw").write.parquet(f"{out}/{name}")
    rows.where("reason is not null").select("reason", "raw").write.parquet(f"{out}/quarantine/{name}")
    kept, bad = typed_table(spark, out_dir, name).count(), quarantined(spark, out_dir, name).count()
    return name, kept + bad, kept, bad


def typed_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The good rows of an ingested table, with the declared columns."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{name}")


def quarantined(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The bad rows of an ingested table: ``reason`` and ``raw``."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/quarantine/{name}")


def ingest_tables(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Ingest all seven tables; one row of counts per table."""
    rows = [ingest_table(spark, data_dir, t, out_dir, fmt) for t in TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_kept bigint, rows_quarantined bigint")
