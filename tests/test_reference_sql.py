"""Every query that has reference SQL gives the same table in Spark and in
DuckDB, on the smallest tables and on the tables with nulls, repeated rows
and repeated keys."""

import pytest

from learnlytics.plans import engagement, engagement_sql, recommend, recommend_sql, risk, risk_sql
from tests.helpers import assert_frames_match, data_dir, duck

KEYS = ["code_module", "code_presentation", "id_student", "cutoff_week", "week", "feature", "final_result", "bin",
        "table_name", "refers_to", "split", "threshold", "label", "module_a", "module_b", "rank", "recommender", "k",
        "cluster", "id_site", "date", "sum_click"]

# Scores are rounded to one decimal; a value within 1e-9 of a midpoint may
# round either way, which moves a score by 0.1.
SCORE_DERIVED = {"engagement_score", "score_summary", "score_by_outcome_week", "score_density_by_result",
                 "weekly_engagement_by_run"}


def _cases():
    for plans, sqls in ((engagement, engagement_sql), (risk, risk_sql), (recommend, recommend_sql)):
        for name in dir(sqls):
            if name.endswith("_SQL") and not name.startswith("_"):
                q = name[:-4].lower()
                if hasattr(plans, q):
                    yield pytest.param(plans, q, getattr(sqls, name), id=q)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("plans,name,sql", list(_cases()))
def test_matches_reference_sql(spark, folder, plans, name, sql):
    path = data_dir(folder)
    got = getattr(plans, name)(spark, path).toPandas()
    want = duck(path).execute(sql).df()
    assert set(got.columns) == set(want.columns)
    want = want[list(got.columns)]
    key = [c for c in KEYS if c in got.columns] or None
    loose = name in SCORE_DERIVED
    assert_frames_match(got, want, key, atol=1e-6, rtol=1e-6, tol={"engagement_score": 0.1 + 1e-9},
                        max_mismatch=3 if loose else 0)
