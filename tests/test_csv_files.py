"""CSV files: the published data set in, result tables out."""

import csv

import pytest

from learnlytics.plans import jobs
from learnlytics.schema import DECLARED, TABLES
from learnlytics.sources.published import FILES, load_published, read_published
from learnlytics.sources.sinks import read_csv, write_table
from tests.helpers import data_dir

#: Made-up texts that CSV files often spoil.
TEXTS = ["plain", " blanks around  ", 'a "quoted" word', '"', "comma, here", "two\nlines", "carriage\r\nreturn", "back\\slash", "?", "NaN", "É漢🙂", "#", "'", "\t", "a\\\"b", None]


def test_texts_survive_being_written_and_read(spark, tmp_path):
    rows = [(i, t, x) for i, t in enumerate([*TEXTS, ""]) for x in (0.1 + 0.2, 1e-17, None)]
    df = spark.createDataFrame(rows, "n int, text string, x double")
    assert write_table(df, str(tmp_path / "t.csv"), "csv") == len(rows)
    back = read_csv(spark, str(tmp_path / "t.csv"))
    assert sorted(map(repr, ((int(r.n), r.text, r.x and float(r.x)) for r in back.collect()))) == sorted(map(repr, rows))


def test_published_files_are_loaded(spark, tmp_path):
    """Other column and row orders, an extra column, missing-value marks, repeated rows and odd texts."""
    values = {"string": "T", "int": "4", "bigint": "5", "double": "1.5"}
    for name in TABLES:
        columns = [(c, t.simpleString()) for c, t in reversed(DECLARED[name]) if c != "loaded_at"]
        rows = [[values[t] for _, t in columns]] * 2
        rows += [["" if t == "string" else mark for _, t in columns] for mark in ("?", "", "NaN")]
        if name == "student_info":
            rows += [[x or "" if c == "region" else values[t] for c, t in columns] for x in TEXTS]
        with open(tmp_path / f"{FILES[name]}.csv", "w", newline="") as f:
            out = csv.writer(f, lineterminator="\n")
            out.writerow([*(c for c, _ in columns), "extra"])
            out.writerows([*r, "x"] for r in rows)
    regions = [r.region for r in read_published(spark, str(tmp_path), "student_info").collect()]
    assert sorted(map(str, regions)) == sorted(map(str, ["T", "T", None, None, None, *TEXTS]))
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in load_published(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert set(got) == {(n, c) for n in TABLES for c, _ in DECLARED[n] if c != "loaded_at"}
    assert got["courses", "module_presentation_length"] == (5, 3, 1, 4.0, 4.0, None)
    assert got["vle", "activity_type"] == (5, 3, 1, None, None, 2)
    assert got["student_info", "region"] == (5 + len(TEXTS), 4, len(TEXTS), None, None, 2 + sum(len(t or "") for t in TEXTS))
    kept = spark.read.parquet(f"{tmp_path}/out/student_vle.parquet")
    assert kept.dtypes == [(c, t.simpleString()) for c, t in DECLARED["student_vle"] if c != "loaded_at"]


def test_broken_numbers_are_errors(spark, tmp_path):
    (tmp_path / "courses.csv").write_text("code_module,code_presentation,module_presentation_length\nA,2013J,long\n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_published(spark, str(tmp_path), "courses").collect()


def test_results_are_exported(spark, tmp_path):
    report = {r.file: r for r in jobs.export_result_csvs(spark, data_dir("sf0.001"), str(tmp_path)).collect()}
    assert set(report) == {"task1_weekly_scores", "task1_archetypes", "task2_features", "task3_student_profiles", "task3_course_profiles"}
    assert report["task1_archetypes"]["columns"][3:] == ["final_result", *map(str, range(10)), "cluster", "archetype"]
    for name, r in report.items():
        rows = []
        for part in (tmp_path / f"{name}.csv").glob("*.csv"):
            with open(part, newline="") as f:
                header, *own = csv.reader(f)
            assert header == r["columns"]
            rows += own
        assert len(rows) == r["rows"] > 0
