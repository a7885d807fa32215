"""Check that the rows of a delivery refer to runs, enrolments, pages and assessments that exist.

Most rows do, so the log tables aren't shuffled: their distinct keys are, and
the few unmatched ones then pick their rows in a second scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.schema import KEY, TABLES
from learnlytics.session import stage_table
from learnlytics.sources.sinks import write_table
from learnlytics.sources.tables import read_raw

RUN = KEY[:2]

#: Each referring table, the table it refers to, and the columns that must be found there.
RELATIONS = [
    ("vle", "courses", RUN),
    ("assessments", "courses", RUN),
    ("student_info", "courses", RUN),
    ("student_info", "student_registration", KEY),
    ("student_registration", "student_info", KEY),
    ("student_vle", "student_info", KEY),
    ("student_vle", "vle", ["id_site"]),
    ("student_assessment", "assessments", ["id_assessment"]),
]


def missing_keys(rows: DataFrame, refers_to: DataFrame, key: dict[str, str]) -> DataFrame:
    """The distinct keys of ``rows`` that ``refers_to`` lacks, as ``key_0`` and so on, with their number of ``rows``.

    ``key`` maps columns of ``rows`` to those of ``refers_to``. A null in a key matches nothing."""
    names = [f"key_{i}" for i in range(len(key))]
    own = rows.groupBy(*[F.col(c).alias(n) for n, c in zip(names, key)]).agg(F.count(F.lit(1)).alias("rows"))
    return own.join(refers_to.select(*[F.col(c).alias(n) for n, c in zip(names, key.values())]), names, "left_anti")


def rows_with_keys(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """The rows whose ``columns`` are among ``keys``, unchanged; nulls equal nulls."""
    same = F.lit(True)
    for i, c in enumerate(columns):
        same &= rows[c].eqNullSafe(keys[f"key_{i}"])
    return rows.join(keys, same, "left_semi")


def audit_relation(rows: DataFrame, refers_to: DataFrame, key: dict[str, str], path: str) -> tuple[int, int, int]:
    """Write the unmatched rows to ``path``; return the numbers of rows, unmatched rows and unmatched keys."""
    missing = stage_table(missing_keys(rows, refers_to, key), "missing-keys")
    keys = missing.count()
    return rows.count(), write_table(rows_with_keys(rows, missing, list(key)), path), keys


def audit_relations(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """One row of counts per relation; unmatched rows go to ``out_dir/<table>_without_<table referred to>``.

    A submission names its assessment only, so its enrolment is looked up in the run
    of that assessment; those rows are written with ``run_module`` and ``run_presentation``."""
    t = {name: read_raw(spark, data_dir, name) for name in TABLES}
    checks = [(a, b, t[a], dict(zip(key, key))) for a, b, key in RELATIONS]
    runs = t["assessments"].select("id_assessment", *[F.col(c).alias(c.replace("code", "run")) for c in RUN]).distinct()
    checks.append(("student_assessment", "student_info", t["student_assessment"].join(runs, "id_assessment"),
                   {"run_module": "code_module", "run_presentation": "code_presentation", "id_student": "id_student"}))
    counts = [(a, b, *audit_relation(rows, t[b], key, f"{out_dir.rstrip('/')}/{a}_without_{b}")) for a, b, rows, key in checks]
    return spark.createDataFrame(counts, "table_name string, refers_to string, rows long, unmatched_rows long, unmatched_keys long")
