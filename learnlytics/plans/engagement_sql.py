"""Reference SQL (DuckDB dialect) for the engagement analyses.

Each constant computes the same table as the plan function of the same name
in ``learnlytics.plans.engagement``, written the direct way (distinct counts,
daily sums, window-free statistics), over views named after the input
tables. Tests run both and compare.
"""

# Click rows of days 0..272 with their week and page kind.
_CLICKS = """
clicks AS (
    SELECT v.code_module, v.code_presentation, v.id_student, v.id_site, v.date, v.sum_click,
           CAST(floor(v.date / 7.0) AS INTEGER) + 1 AS week
    FROM student_vle v
    WHERE v.date BETWEEN 0 AND 272
),
typed_clicks AS (
    SELECT c.*, s.activity_type FROM clicks c LEFT JOIN vle s ON c.id_site = s.id_site
)"""

_ACTIVITY = """
activity AS (
    SELECT code_module, code_presentation, id_student, week,
           CAST(SUM(sum_click) AS BIGINT) AS total_clicks,
           CAST(COUNT(DISTINCT date) AS BIGINT) AS active_days,
           CAST(COUNT(DISTINCT activity_type) AS BIGINT) AS activity_diversity,
           MAX(date) AS last_active_day
    FROM typed_clicks GROUP BY code_module, code_presentation, id_student, week
)"""

_SLOPE = """
daily AS (
    SELECT code_module, code_presentation, id_student, week, date,
           CAST(date - 7 * (week - 1) AS BIGINT) AS x, CAST(SUM(sum_click) AS BIGINT) AS y
    FROM clicks GROUP BY code_module, code_presentation, id_student, week, date
),
slope AS (
    SELECT code_module, code_presentation, id_student, week,
           CAST(COUNT(*) AS BIGINT) AS active_dates,
           CASE WHEN COUNT(*) * SUM(x * x) - SUM(x) * SUM(x) = 0 THEN 0.0
                ELSE CAST(COUNT(*) * SUM(x * y) - SUM(x) * SUM(y) AS DOUBLE)
                     / CAST(COUNT(*) * SUM(x * x) - SUM(x) * SUM(x) AS DOUBLE) END AS click_trend_slope
    FROM daily GROUP BY code_module, code_presentation, id_student, week
)"""

_SUBMISSIONS = """
subs AS (
    SELECT a.code_module, a.code_presentation, s.id_student,
           CAST(floor(s.date_submitted / 7.0) AS INTEGER) + 1 AS week,
           CAST(COUNT(*) AS BIGINT) AS submissions,
           AVG(a.date - s.date_submitted) AS avg_lead_time
    FROM student_assessment s JOIN assessments a ON s.id_assessment = a.id_assessment
    GROUP BY a.code_module, a.code_presentation, s.id_student, week
)"""

_WEEKLY = f"""{_CLICKS},{_ACTIVITY},{_SLOPE},{_SUBMISSIONS},
weekly AS (
    SELECT a.code_module, a.code_presentation, a.id_student, a.week,
           a.total_clicks, a.active_days, a.activity_diversity, sl.click_trend_slope,
           1.0 - least(1.0, greatest(0.0, (7 * a.week - a.last_active_day) / 7.0)) AS recency_score,
           CAST(coalesce(sb.submissions, 0) AS BIGINT) AS assessment_submissions,
           coalesce(sb.avg_lead_time, 0.0) AS avg_submission_lead_time
    FROM activity a
    JOIN slope sl USING (code_module, code_presentation, id_student, week)
    LEFT JOIN subs sb USING (code_module, code_presentation, id_student, week)
)"""

_FEATURES = ["total_clicks", "active_days", "activity_diversity", "recency_score",
             "click_trend_slope", "assessment_submissions", "avg_submission_lead_time"]


def _z(c: str) -> str:
    return (f"CASE WHEN st.{c}_s IS NULL THEN NULL WHEN st.{c}_lo = st.{c}_hi THEN (w.{c} - st.{c}_m) / 1.0 "
            f"ELSE (w.{c} - st.{c}_m) / st.{c}_s END AS {c}_adj")


_STATS_COLS = ",\n           ".join(
    f"AVG({c}) AS {c}_m, STDDEV_SAMP({c}) AS {c}_s, MIN({c}) AS {c}_lo, MAX({c}) AS {c}_hi" for c in _FEATURES)
_ADJ_COLS = ",\n           ".join(_z(c) for c in _FEATURES)

_ADJ = f"""{_WEEKLY},
cohort AS (
    SELECT code_module, week,
           {_STATS_COLS}
    FROM weekly GROUP BY code_module, week
),
adj AS (
    SELECT w.code_module, w.code_presentation, w.id_student, w.week,
           {_ADJ_COLS}
    FROM weekly w JOIN cohort st USING (code_module, week)
)"""

_Q_COLS = ",\n           ".join(
    f"quantile_cont({c}_adj, 0.01) AS {c}_lo, quantile_cont({c}_adj, 0.99) AS {c}_hi" for c in _FEATURES)
_S_COLS = ",\n           ".join(
    f"CASE WHEN a.{c}_adj IS NULL OR q.{c}_lo IS NULL OR q.{c}_hi = q.{c}_lo THEN 0.5 "
    f"ELSE least(1.0, greatest(0.0, (a.{c}_adj - q.{c}_lo) / (q.{c}_hi - q.{c}_lo))) END AS {c}_s"
    for c in _FEATURES)

_SCALED = f"""{_ADJ},
wq AS (
    SELECT week,
           {_Q_COLS}
    FROM adj GROUP BY week
),
scaled AS (
    SELECT a.code_module, a.code_presentation, a.id_student, a.week,
           {_S_COLS}
    FROM adj a JOIN wq q USING (week)
)"""

_W = repr(1.0 / 7.0)
_SUM = " + ".join(f"{_W} * {c}_s" for c in _FEATURES)

_SCORES = f"""{_SCALED},
scores AS (
    SELECT code_module, code_presentation, id_student, week,
           round_even(least(100.0, greatest(0.0, (0.0 + {_SUM}) * 100.0)), 1) AS engagement_score
    FROM scaled
)"""

WEEKLY_ACTIVITY_SQL = f"""WITH {_CLICKS},{_ACTIVITY}
SELECT * FROM activity"""

WEEKLY_CLICK_SLOPE_SQL = f"""WITH {_CLICKS},{_SLOPE}
SELECT * FROM slope"""

WEEKLY_SUBMISSIONS_SQL = f"""WITH {_SUBMISSIONS}
SELECT * FROM subs"""

WEEKLY_FEATURES_SQL = f"""WITH {_WEEKLY}
SELECT code_module, code_presentation, id_student, week, total_clicks, active_days, activity_diversity,
       click_trend_slope, recency_score, assessment_submissions, avg_submission_lead_time
FROM weekly"""

COHORT_ZSCORE_SQL = f"""WITH {_ADJ}
SELECT * FROM adj"""

QUANTILE_SCALE_SQL = f"""WITH {_SCALED}
SELECT * FROM scaled"""

ENGAGEMENT_SCORE_SQL = f"""WITH {_SCORES}
SELECT * FROM scores"""

ENROLMENT_MEANS_SQL = f"""WITH {_ADJ}
SELECT code_module, code_presentation, id_student, CAST(COUNT(*) AS BIGINT) AS weeks,
       {", ".join(f"AVG({c}_adj) AS {c}_adj" for c in _FEATURES)}
FROM adj GROUP BY code_module, code_presentation, id_student"""

SCORE_SUMMARY_SQL = f"""WITH {_SCORES}
SELECT CAST(COUNT(*) AS BIGINT) AS rows, MIN(engagement_score) AS min_score, MAX(engagement_score) AS max_score,
       AVG(engagement_score) AS mean_score, CAST(MEDIAN(engagement_score) AS DOUBLE) AS median_score
FROM scores"""

SCORE_BY_OUTCOME_WEEK_SQL = f"""WITH {_SCORES}
SELECT s.week, i.final_result, CAST(COUNT(*) AS BIGINT) AS enrolment_weeks, AVG(s.engagement_score) AS mean_score
FROM scores s JOIN student_info i USING (code_module, code_presentation, id_student)
WHERE s.week BETWEEN 1 AND 30
GROUP BY s.week, i.final_result"""

WEEKLY_ENGAGEMENT_BY_RUN_SQL = f"""WITH {_SCORES}
SELECT code_module, code_presentation, week, CAST(COUNT(*) AS BIGINT) AS active_enrolments,
       AVG(engagement_score) AS mean_score, MIN(engagement_score) AS min_score, MAX(engagement_score) AS max_score
FROM scores GROUP BY code_module, code_presentation, week"""

SCORE_DENSITY_BY_RESULT_SQL = f"""WITH {_SCORES},
j AS (
    SELECT i.final_result, s.engagement_score AS x
    FROM scores s JOIN student_info i USING (code_module, code_presentation, id_student)
),
r AS (
    SELECT final_result, COUNT(*) AS n,
           CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
           CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi
    FROM j GROUP BY final_result
),
b AS (
    SELECT j.final_result, r.n, r.lo, (r.hi - r.lo) / 40.0 AS w,
           least(40, CAST(40 * CAST(round(20 * (j.x - r.lo)) AS BIGINT) // CAST(round(20 * (r.hi - r.lo)) AS BIGINT) AS INTEGER) + 1) AS bin
    FROM j JOIN r USING (final_result)
)
SELECT final_result, bin, lo + (bin - 1) * w AS bin_lo, lo + bin * w AS bin_hi,
       CAST(COUNT(*) AS BIGINT) AS count, COUNT(*) / (n * w) AS density
FROM b GROUP BY final_result, bin, lo, w, n"""

OUTCOME_COUNTS_SQL = """
SELECT final_result, CAST(COUNT(*) AS BIGINT) AS enrolments,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM student_info GROUP BY final_result
ORDER BY enrolments DESC, final_result"""


def _overview(table: str, students: bool, modules: bool) -> str:
    s = "CAST(COUNT(DISTINCT id_student) AS BIGINT)" if students else "CAST(NULL AS BIGINT)"
    m = "CAST(COUNT(DISTINCT code_module) AS BIGINT)" if modules else "CAST(NULL AS BIGINT)"
    return (f"SELECT '{table}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, "
            f"(SELECT CAST(COUNT(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{table}') "
            f"AS columns, {s} AS students, {m} AS modules FROM {table}")


TABLE_OVERVIEW_SQL = "\nUNION ALL\n".join([
    _overview("courses", False, True),
    _overview("vle", False, True),
    _overview("assessments", False, True),
    _overview("student_info", True, True),
    _overview("student_registration", True, True),
    _overview("student_assessment", True, False),
    _overview("student_vle", True, True),
])

CLICK_LOG_DEDUP_SQL = """
SELECT code_module, code_presentation, id_student, id_site, date, sum_click, MIN(loaded_at) AS loaded_at
FROM student_vle GROUP BY code_module, code_presentation, id_student, id_site, date, sum_click"""


def _unmatched(table: str, refers_to: str, *key: str, source: str = "") -> str:
    same = " AND ".join(f"a.{c} = b.{c}" for c in key)
    return f"""
SELECT '{table}' AS table_name, '{refers_to}' AS refers_to, (SELECT COUNT(*) FROM {source or table}) AS rows,
       COUNT(*) AS unmatched_rows, COUNT(DISTINCT ({", ".join(key)}, 0)) AS unmatched_keys
FROM {source or table} a WHERE NOT EXISTS (SELECT * FROM {refers_to} b WHERE {same})"""


_RUN = ("code_module", "code_presentation")
AUDIT_RELATIONS_SQL = "\nUNION ALL".join([
    _unmatched("vle", "courses", *_RUN),
    _unmatched("assessments", "courses", *_RUN),
    _unmatched("student_info", "courses", *_RUN),
    _unmatched("student_info", "student_registration", *_RUN, "id_student"),
    _unmatched("student_registration", "student_info", *_RUN, "id_student"),
    _unmatched("student_vle", "student_info", *_RUN, "id_student"),
    _unmatched("student_vle", "vle", "id_site"),
    _unmatched("student_assessment", "assessments", "id_assessment"),
    _unmatched("student_assessment", "student_info", *_RUN, "id_student",
               source="(SELECT * FROM student_assessment JOIN assessments USING (id_assessment))"),
])

PAGE_USE_BY_OUTCOME_SQL = """
WITH opened AS (
    SELECT code_module, code_presentation, id_student, id_site, SUM(sum_click) AS clicks FROM student_vle GROUP BY ALL
),
pairs AS (
    SELECT v.id_site, v.code_module, v.code_presentation, v.activity_type, i.final_result, o.clicks
    FROM vle v LEFT JOIN student_info i USING (code_module, code_presentation)
    LEFT JOIN opened o ON o.id_site = v.id_site AND o.code_module = v.code_module
        AND o.code_presentation = v.code_presentation AND o.id_student = i.id_student
)
SELECT id_site, code_module, code_presentation, activity_type, COUNT(clicks) AS visitors,
       CAST(coalesce(SUM(clicks), 0) AS BIGINT) AS clicks,
       AVG(CASE WHEN clicks IS NULL THEN 0 ELSE 1 END) FILTER (WHERE final_result IN ('Pass', 'Distinction')) AS passed_share,
       AVG(CASE WHEN clicks IS NULL THEN 0 ELSE 1 END) FILTER (WHERE final_result = 'Fail') AS failed_share,
       AVG(CASE WHEN clicks IS NULL THEN 0 ELSE 1 END) FILTER (WHERE final_result = 'Withdrawn') AS withdrawn_share
FROM pairs GROUP BY ALL"""
