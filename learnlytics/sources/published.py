"""The public learning-analytics data set as it is published: seven CSV files.

The files have their own names and mark missing numbers with ``?``. Text is
kept as it is, ``?`` included; only an empty field is a missing text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.schema import DECLARED
from learnlytics.session import scratch_path
from learnlytics.sources.sinks import read_csv, write_table

#: File name of each table.
FILES = {
    "courses": "courses",
    "vle": "vle",
    "assessments": "assessments",
    "student_info": "studentInfo",
    "student_registration": "studentRegistration",
    "student_assessment": "studentAssessment",
    "student_vle": "studentVle",
}
#: The two logs hold numbers and codes alone; no field has a line break, so tasks can share a file.
LOGS = ("student_assessment", "student_vle")
MISSING_NUMBERS = ("", "?", "NaN")


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table from its file, typed and bound by header name, with every row. Load times aren't published.

    A number that is neither missing nor a number is an error."""
    raw = read_csv(spark, f"{folder.rstrip('/')}/{FILES[name]}.csv", name not in LOGS)
    columns = []
    for c, kind in DECLARED[name]:
        text = F.col(f"`{c}`")
        if c == "loaded_at":
            continue
        value = F.nullif(text, F.lit("")) if isinstance(kind, T.StringType) else F.when(~F.trim(text).isin(*MISSING_NUMBERS), text).cast(kind)
        columns.append(value.alias(c))
    return raw.select(*columns)


def profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, missing and distinct values, the range of numbers and the characters of texts."""

    def figures(field: T.StructField):
        c, is_text = F.col(field.name), isinstance(field.dataType, T.StringType)
        number = F.lit(None).cast("double") if is_text else c.cast("double")
        characters = F.coalesce(F.sum(F.length(c).cast("long")), F.lit(0)) if is_text else F.lit(None)
        return F.struct(
            F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count_if(c.isNull()).alias("missing"),
            F.count_distinct(c).alias("distinct_values"), F.min(number).alias("lowest"), F.max(number).alias("highest"),
            characters.cast("long").alias("characters"))

    return table.agg(F.array(*map(figures, table.schema.fields)).alias("all")).select(F.lit(name).alias("table_name"), F.inline("all"))


def load_published(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load all seven files into typed Parquet tables under ``out_dir`` (a fresh
    shared folder by default) and describe each column of what was loaded."""
    out = (out_dir or scratch_path(spark, "published")).rstrip("/")
    parts = []
    for name in FILES:
        write_table(read_published(spark, folder, name), f"{out}/{name}.parquet")
        parts.append(profile(spark.read.parquet(f"{out}/{name}.parquet"), name))
    return reduce(DataFrame.unionByName, parts)
