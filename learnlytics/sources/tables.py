"""Typed, lazy scans of the seven input tables.

Columns are bound by name, never by position: a table may carry extra columns
or store them in another order. Each declared column is selected and cast to
its declared type, so downstream operators see one schema whatever the file
format. Parquet and headered CSV are supported.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from learnlytics.schema import DECLARED, TABLES


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of one input table inside a data folder."""
    base = data_dir.rstrip("/")
    return f"{base}/{name}.{fmt}" if fmt in ("parquet", "csv") else f"{base}/{name}"


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The table as stored, without selection or casts."""
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        return spark.read.option("header", "true").csv(path)
    return spark.read.format(fmt).load(path)


def typed(raw: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` by name and cast them.

    A missing declared column is an error; extra columns are dropped.
    """
    have = set(raw.columns)
    missing = [c for c, _ in DECLARED[name] if c not in have]
    if missing:
        raise ValueError(f"table {name} lacks declared columns {missing}")
    cols = []
    for c, t in DECLARED[name]:
        src = raw.schema[c].dataType
        cols.append(F.col(c) if src == t else F.col(c).cast(t).alias(c))
    return raw.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One input table, typed and bound by column name."""
    if name not in DECLARED:
        raise KeyError(f"unknown table {name}")
    return typed(read_raw(spark, data_dir, name, fmt), name)


def load_tables(spark: SparkSession, data_dir: str, names: list[str] | None = None,
                fmt: str | None = None) -> dict[str, DataFrame]:
    """Lazy typed scans of the input tables in ``data_dir``, keyed by name.

    ``fmt`` defaults to Parquet, or to CSV when only ``<name>.csv`` exists.
    """
    out = {}
    for name in names or TABLES:
        f = fmt
        if f is None:
            local = data_dir.startswith("/") or "://" not in data_dir
            f = "csv" if local and not os.path.exists(table_path(data_dir, name)) and os.path.exists(
                table_path(data_dir, name, "csv")) else "parquet"
        out[name] = read_table(spark, data_dir, name, f)
    return out


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty table of ``schema`` if none exists yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
