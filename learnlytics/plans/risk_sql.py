"""Reference SQL (DuckDB dialect) for the early-warning analyses in
``learnlytics.plans.risk``, over views named after the input tables."""

_KEY = "code_module, code_presentation, id_student"

_ACT = f"""
act_rows AS (
    SELECT v.code_module, v.code_presentation, v.id_student, v.id_site, v.date, v.sum_click, s.activity_type
    FROM student_vle v LEFT JOIN vle s ON v.id_site = s.id_site
    WHERE v.date BETWEEN 0 AND 42
),
act AS (
    SELECT {_KEY},
           CAST(SUM(sum_click) AS BIGINT) AS total_clicks_w6,
           CAST(COUNT(DISTINCT date) AS BIGINT) AS active_days_w6,
           CAST(COUNT(DISTINCT activity_type) AS BIGINT) AS activity_diversity_w6,
           CAST(COUNT(DISTINCT id_site) AS BIGINT) AS num_sessions_w6,
           MAX(date) AS last_active_day_w6,
           MIN(date) AS first_active_day_w6,
           AVG(sum_click) AS mean_daily_clicks,
           coalesce(STDDEV_SAMP(sum_click), 0.0) AS std_daily_clicks,
           MAX(date) - MIN(date) AS active_span,
           42 - MAX(date) AS recency_from_w6
    FROM act_rows GROUP BY {_KEY}
)"""

_K = [(w - 3.5) / 17.5 for w in range(1, 7)]
_TREND = " + ".join(f"{repr(k)} * clicks_week_{w}" for w, k in zip(range(1, 7), _K))

_WEEKS = f"""
wk_rows AS (
    SELECT {_KEY}, sum_click, CAST(floor(date / 7.0) AS INTEGER) + 1 AS week
    FROM student_vle WHERE date BETWEEN 0 AND 42
),
wk0 AS (
    SELECT {_KEY},
           {", ".join(f"CAST(SUM(CASE WHEN week = {w} THEN sum_click ELSE 0 END) AS BIGINT) AS clicks_week_{w}"
                      for w in range(1, 7))}
    FROM wk_rows GROUP BY {_KEY}
),
wk AS (SELECT *, 0.0 + {_TREND} AS click_trend_w6 FROM wk0)"""


def _peer(c: str, t: str = "m") -> str:
    return (f"CASE WHEN {t}.{c}_s IS NULL THEN NULL WHEN {t}.{c}_lo = {t}.{c}_hi THEN (x.{c} - {t}.{c}_m) / 1.0 "
            f"ELSE (x.{c} - {t}.{c}_m) / {t}.{c}_s END")


def _stats(c: str) -> str:
    return f"AVG({c}) AS {c}_m, STDDEV_SAMP({c}) AS {c}_s, MIN({c}) AS {c}_lo, MAX({c}) AS {c}_hi"


_PEER_COLS = ["total_clicks_w6", "active_days_w6", "last_active_day_w6", "mean_daily_clicks"]

_PEER = f"""
peer_stats AS (SELECT code_module, {", ".join(_stats(c) for c in _PEER_COLS)} FROM act GROUP BY code_module),
peer AS (
    SELECT x.code_module, x.code_presentation, x.id_student,
           {", ".join(f"{_peer(c)} AS {c}_peer_z" for c in _PEER_COLS)}
    FROM act x JOIN peer_stats m USING (code_module)
)"""

_ASM = f"""
asm_rows AS (
    SELECT a.code_module, a.code_presentation, s.id_student, s.score, a.assessment_type,
           a.date - s.date_submitted AS lead
    FROM student_assessment s JOIN assessments a ON s.id_assessment = a.id_assessment
    WHERE s.date_submitted <= 42
),
asm0 AS (
    SELECT {_KEY},
           CAST(COUNT(*) AS BIGINT) AS num_submissions_w6,
           AVG(score) AS mean_score_w6,
           coalesce(STDDEV_SAMP(score), 0.0) AS std_score_w6,
           AVG(lead) AS mean_lead_time_w6,
           CAST(COUNT(*) FILTER (WHERE lead < 0) AS BIGINT) AS late_submissions_w6,
           CAST(COUNT(*) FILTER (WHERE assessment_type = 'TMA') AS BIGINT) AS tma_count,
           CAST(COUNT(*) FILTER (WHERE assessment_type = 'CMA') AS BIGINT) AS cma_count
    FROM asm_rows GROUP BY {_KEY}
),
asm_stats AS (SELECT code_module, {_stats("mean_score_w6")} FROM asm0 GROUP BY code_module),
asm AS (
    SELECT x.*, {_peer("mean_score_w6")} AS score_peer_z
    FROM asm0 x JOIN asm_stats m USING (code_module)
)"""

_DEMO = f"""
demo AS (
    SELECT {_KEY},
           CASE WHEN gender = 'M' THEN 1 ELSE 0 END AS gender,
           num_of_prev_attempts, studied_credits,
           CASE WHEN disability = 'Y' THEN 1 ELSE 0 END AS disability,
           CASE highest_education WHEN 'No Formal quals' THEN 0 WHEN 'Lower Than A Level' THEN 1
                WHEN 'A Level or Equivalent' THEN 2 WHEN 'HE Qualification' THEN 3
                WHEN 'Post Graduate Qualification' THEN 4 ELSE 1 END AS education_level,
           CASE age_band WHEN '0-35' THEN 0 WHEN '35-55' THEN 1 WHEN '55<=' THEN 2 ELSE 0 END AS age_numeric,
           coalesce(TRY_CAST(split_part(imd_band, '-', 1) AS INTEGER) / 100.0, 0.5) AS imd_numeric,
           CASE WHEN final_result IN ('Fail', 'Withdrawn') THEN 1 ELSE 0 END AS target
    FROM student_info
)"""

_REG = f"""
reg AS (
    SELECT {_KEY},
           CASE WHEN date_registration < -30 THEN 1 ELSE 0 END AS registered_early,
           CAST(coalesce(greatest(-date_registration, 0), 0) AS INTEGER) AS days_before_start
    FROM student_registration
)"""

_LONG0 = ["total_clicks_w6", "active_days_w6", "activity_diversity_w6", "num_sessions_w6"]
_INT0 = ["last_active_day_w6", "first_active_day_w6"]
_DBL0 = ["mean_daily_clicks", "std_daily_clicks"]

_EARLY = f"""{_ACT},{_WEEKS},{_PEER},{_ASM},{_DEMO},{_REG},
early AS (
    SELECT d.code_module, d.code_presentation, d.id_student,
           d.gender, d.num_of_prev_attempts, d.studied_credits, d.disability, d.education_level,
           d.age_numeric, d.imd_numeric,
           CAST(coalesce(a.total_clicks_w6, 0) AS BIGINT) AS total_clicks_w6,
           CAST(coalesce(a.active_days_w6, 0) AS BIGINT) AS active_days_w6,
           CAST(coalesce(a.activity_diversity_w6, 0) AS BIGINT) AS activity_diversity_w6,
           CAST(coalesce(a.num_sessions_w6, 0) AS BIGINT) AS num_sessions_w6,
           CAST(coalesce(a.last_active_day_w6, 0) AS INTEGER) AS last_active_day_w6,
           CAST(coalesce(a.first_active_day_w6, 0) AS INTEGER) AS first_active_day_w6,
           coalesce(a.mean_daily_clicks, 0.0) AS mean_daily_clicks,
           coalesce(a.std_daily_clicks, 0.0) AS std_daily_clicks,
           CAST(coalesce(a.active_span, 0) AS INTEGER) AS active_span,
           CAST(coalesce(a.recency_from_w6, 0) AS INTEGER) AS recency_from_w6,
           {", ".join(f"CAST(coalesce(w.clicks_week_{i}, 0) AS BIGINT) AS clicks_week_{i}" for i in range(1, 7))},
           coalesce(w.click_trend_w6, 0.0) AS click_trend_w6,
           {", ".join(f"coalesce(p.{c}_peer_z, 0.0) AS {c}_peer_z" for c in _PEER_COLS)},
           CAST(coalesce(s.num_submissions_w6, 0) AS BIGINT) AS num_submissions_w6,
           coalesce(s.mean_score_w6, 0.0) AS mean_score_w6,
           coalesce(s.std_score_w6, 0.0) AS std_score_w6,
           coalesce(s.mean_lead_time_w6, 0.0) AS mean_lead_time_w6,
           CAST(coalesce(s.late_submissions_w6, 0) AS BIGINT) AS late_submissions_w6,
           CAST(coalesce(s.tma_count, 0) AS BIGINT) AS tma_count,
           CAST(coalesce(s.cma_count, 0) AS BIGINT) AS cma_count,
           coalesce(s.score_peer_z, 0.0) AS score_peer_z,
           CAST(coalesce(r.registered_early, 0) AS INTEGER) AS registered_early,
           CAST(coalesce(r.days_before_start, 0) AS INTEGER) AS days_before_start,
           d.target
    FROM demo d
    LEFT JOIN act a USING (code_module, code_presentation, id_student)
    LEFT JOIN wk w USING (code_module, code_presentation, id_student)
    LEFT JOIN peer p USING (code_module, code_presentation, id_student)
    LEFT JOIN asm s USING (code_module, code_presentation, id_student)
    LEFT JOIN reg r USING (code_module, code_presentation, id_student)
)"""

# Stand-in scores of the test terms: p = (43 - active days in weeks 1-6) / 43.
_STAND = f"""{_ACT},
stand AS (
    SELECT i.code_module, i.code_presentation, i.id_student,
           (43 - coalesce(a.active_days_w6, 0)) / 43.0 AS p,
           CASE WHEN i.final_result IN ('Fail', 'Withdrawn') THEN 1 ELSE 0 END AS target
    FROM student_info i LEFT JOIN act a USING (code_module, code_presentation, id_student)
    WHERE i.code_presentation IN ('2014B', '2014J')
)"""

EARLY_CLICK_ACTIVITY_SQL = f"WITH {_ACT}\nSELECT * FROM act"

EARLY_WEEKLY_CLICKS_SQL = f"WITH {_WEEKS}\nSELECT * FROM wk"

EARLY_ASSESSMENTS_SQL = f"WITH {_ASM}\nSELECT * FROM asm"

EARLY_PEER_ZSCORES_SQL = f"WITH {_ACT},{_PEER}\nSELECT * FROM peer"

ENCODE_DEMOGRAPHICS_SQL = f"""WITH {_DEMO}
SELECT code_module, code_presentation, id_student, gender, num_of_prev_attempts, studied_credits, disability,
       education_level, age_numeric, imd_numeric
FROM demo"""

REGISTRATION_FEATURES_SQL = f"WITH {_REG}\nSELECT * FROM reg"

EARLY_FEATURES_SQL = f"WITH {_EARLY}\nSELECT * FROM early"

OUTCOME_LABELS_SQL = f"""
SELECT {_KEY},
       CASE WHEN final_result IN ('Pass', 'Distinction') THEN 1 ELSE 0 END AS success,
       CASE WHEN final_result IN ('Fail', 'Withdrawn') THEN 1 ELSE 0 END AS target,
       CASE final_result WHEN 'Distinction' THEN 3 WHEN 'Pass' THEN 2 WHEN 'Fail' THEN 1
            WHEN 'Withdrawn' THEN 0 END AS result_num,
       CASE WHEN final_result IN ('Pass', 'Distinction') THEN 'Pass/Distinction'
            WHEN final_result IN ('Fail', 'Withdrawn') THEN 'Fail/Withdrawn' END AS outcome_group
FROM student_info"""

COHORT_SPLIT_SUMMARY_SQL = f"""WITH {_DEMO},
s AS (
    SELECT CASE WHEN code_presentation IN ('2013B', '2013J') THEN 'train'
                WHEN code_presentation IN ('2014B', '2014J') THEN 'test' END AS split,
           code_presentation, target
    FROM demo
)
SELECT split, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(target) AS BIGINT) AS at_risk,
       SUM(target) / COUNT(*) AS at_risk_rate, list_sort(list_distinct(list(code_presentation))) AS terms
FROM s WHERE split IS NOT NULL GROUP BY split"""

CLASS_WEIGHTS_SQL = """
WITH t AS (
    SELECT CAST(COUNT(*) FILTER (WHERE final_result IN ('Fail', 'Withdrawn')) AS BIGINT) AS n_pos,
           CAST(COUNT(*) FILTER (WHERE final_result IS NULL OR final_result NOT IN ('Fail', 'Withdrawn')) AS BIGINT)
               AS n_neg
    FROM student_info WHERE code_presentation IN ('2013B', '2013J')
)
SELECT n_pos, n_neg, CASE WHEN n_pos = 0 THEN NULL ELSE 1.5 * n_neg / n_pos END AS positive_weight,
       1.0 AS negative_weight
FROM t"""

ALERT_TIERS_SQL = f"""WITH {_STAND}
SELECT {_KEY}, p, p >= 0.20 AS watch, p >= 0.50 AS alert,
       CASE WHEN p >= 0.75 THEN 'critical' WHEN p >= 0.50 THEN 'alert' WHEN p >= 0.20 THEN 'watch' ELSE 'none' END
           AS tier
FROM stand"""

_CM = f"""{_STAND},
cm AS (
    SELECT t.threshold,
           CAST(COUNT(*) FILTER (WHERE s.p < t.threshold AND s.target = 0) AS BIGINT) AS tn,
           CAST(COUNT(*) FILTER (WHERE s.p >= t.threshold AND s.target = 0) AS BIGINT) AS fp,
           CAST(COUNT(*) FILTER (WHERE s.p < t.threshold AND s.target = 1) AS BIGINT) AS fn,
           CAST(COUNT(*) FILTER (WHERE s.p >= t.threshold AND s.target = 1) AS BIGINT) AS tp
    FROM (VALUES (0.20), (0.50)) t(threshold) LEFT JOIN stand s ON TRUE
    GROUP BY t.threshold
)"""

CONFUSION_MATRIX_SQL = f"WITH {_CM}\nSELECT CAST(threshold AS DOUBLE) AS threshold, tn, fp, fn, tp FROM cm"

_CURVE = f"""{_STAND},
d AS (SELECT p AS threshold, SUM(target) AS pos, SUM(1 - target) AS neg FROM stand GROUP BY p),
r AS (
    SELECT threshold,
           SUM(pos) OVER (ORDER BY threshold DESC) AS pos_ge,
           SUM(neg) OVER (ORDER BY threshold DESC) AS neg_ge,
           SUM(pos) OVER () AS P, SUM(neg) OVER () AS N
    FROM d
)"""

ROC_CURVE_SQL = f"""WITH {_CURVE}
SELECT threshold, CASE WHEN N = 0 THEN NULL ELSE neg_ge / N END AS fpr,
       CASE WHEN P = 0 THEN NULL ELSE pos_ge / P END AS tpr
FROM r"""

PR_CURVE_SQL = f"""WITH {_CURVE}
SELECT threshold, CASE WHEN pos_ge + neg_ge = 0 THEN NULL ELSE pos_ge / (pos_ge + neg_ge) END AS precision,
       CASE WHEN P = 0 THEN NULL ELSE pos_ge / P END AS recall
FROM r"""

# Brute force over all (positive, negative) pairs.
ROC_AUC_SQL = f"""WITH {_STAND},
pairs AS (
    SELECT CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END AS win
    FROM stand a JOIN stand b ON a.target = 1 AND b.target = 0
)
SELECT CAST(AVG(win) AS DOUBLE) AS auc FROM pairs"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_CM},
m AS (
    SELECT CAST(threshold AS DOUBLE) AS threshold, tn, fp, fn, tp,
           coalesce(CAST(tn AS DOUBLE) / nullif(tn + fn, 0), 0.0) AS p0,
           coalesce(CAST(tn AS DOUBLE) / nullif(tn + fp, 0), 0.0) AS r0,
           coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS p1,
           coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS r1,
           tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS n
    FROM cm
),
f AS (
    SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f0,
              coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1,
              coalesce(CAST(tp + tn AS DOUBLE) / nullif(n, 0), 0.0) AS acc
    FROM m
)
SELECT threshold, 'Pass/Distinction' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support
FROM f
UNION ALL SELECT threshold, 'Fail/Withdrawn', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT threshold, 'accuracy', acc, acc, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT threshold, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT threshold, 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0.0),
       coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0.0), coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0.0),
       CAST(n AS BIGINT) FROM f"""

CALIBRATION_CURVE_SQL = f"""WITH {_STAND},
b AS (SELECT p, target, 1 + {" + ".join(f"CASE WHEN p > {i / 10} THEN 1 ELSE 0 END" for i in range(1, 10))} AS bin
      FROM stand)
SELECT CAST(bin AS INTEGER) AS bin, CAST(COUNT(*) AS BIGINT) AS rows, AVG(p) AS mean_predicted,
       AVG(CAST(target AS DOUBLE)) AS observed_rate
FROM b GROUP BY bin"""

_CUT_PEERS = ["total_clicks", "active_days", "last_active_day", "mean_daily_clicks"]

# Every cutoff week on its own: all clicks and submissions up to its last day.
EARLY_FEATURES_AT_WEEK_SQL = f"""WITH {_DEMO},{_REG},
cuts AS (SELECT CAST(unnest(range(1, 40)) AS INTEGER) AS cutoff_week),
cut_clicks AS (
    SELECT {_KEY}, cutoff_week,
           CAST(SUM(sum_click) AS BIGINT) AS total_clicks, CAST(COUNT(DISTINCT date) AS BIGINT) AS active_days,
           CAST(COUNT(DISTINCT activity_type) AS BIGINT) AS activity_diversity,
           CAST(COUNT(DISTINCT id_site) AS BIGINT) AS num_sessions,
           MAX(date) AS last_active_day, MIN(date) AS first_active_day, AVG(sum_click) AS mean_daily_clicks,
           coalesce(STDDEV_SAMP(sum_click), 0.0) AS std_daily_clicks, list(struct_pack(d := date, n := sum_click)) AS days
    FROM (SELECT v.*, s.activity_type FROM student_vle v LEFT JOIN vle s USING (id_site)), cuts
    WHERE date BETWEEN 0 AND 7 * cutoff_week GROUP BY {_KEY}, cutoff_week
),
cut_weeks AS (
    SELECT c.* EXCLUDE days, list(n ORDER BY week) AS weekly_clicks, coalesce(nullif(regr_slope(n, week), CAST('NaN' AS DOUBLE)), 0.0) AS click_trend
    FROM cut_clicks c, LATERAL (
        SELECT week, CAST(coalesce(list_sum([x.n FOR x IN days IF x.d BETWEEN 7 * week - 7 AND 7 * week - 1]), 0) AS BIGINT) AS n
        FROM (SELECT unnest(range(1, cutoff_week + 1)) AS week))
    GROUP BY ALL
),
cut_peers AS (SELECT code_module, cutoff_week, {", ".join(_stats(c) for c in _CUT_PEERS)} FROM cut_clicks GROUP BY ALL),
cut_subs AS (
    SELECT a.code_module, a.code_presentation, s.id_student, cutoff_week,
           COUNT(*) AS num_submissions, AVG(score) AS mean_score, STDDEV_SAMP(score) AS std_score,
           AVG(a.date - date_submitted) AS mean_lead_time, COUNT(*) FILTER (WHERE a.date < date_submitted) AS late_submissions,
           COUNT(*) FILTER (WHERE assessment_type = 'TMA') AS tma_count, COUNT(*) FILTER (WHERE assessment_type = 'CMA') AS cma_count
    FROM student_assessment s JOIN assessments a USING (id_assessment), cuts
    WHERE date_submitted <= 7 * cutoff_week GROUP BY ALL
),
cut_scores AS (SELECT code_module, cutoff_week, {_stats("mean_score")} FROM cut_subs GROUP BY ALL),
clicked AS (SELECT x.*, {", ".join(f"{_peer(c)} AS {c}_peer_z" for c in _CUT_PEERS)} FROM cut_weeks x JOIN cut_peers m USING (code_module, cutoff_week)),
handed AS (SELECT x.*, {_peer("mean_score")} AS score_peer_z FROM cut_subs x JOIN cut_scores m USING (code_module, cutoff_week))
SELECT {_KEY}, cutoff_week, gender, num_of_prev_attempts, studied_credits, disability, education_level, age_numeric, imd_numeric,
       {", ".join(f"coalesce({c}, 0) AS {c}" for c in ("total_clicks", "active_days", "activity_diversity", "num_sessions",
                                                       "last_active_day", "first_active_day", "mean_daily_clicks", "std_daily_clicks"))},
       coalesce(last_active_day - first_active_day, 0) AS active_span, coalesce(7 * cutoff_week - last_active_day, 0) AS recency_from_cutoff,
       coalesce(weekly_clicks, [CAST(0 AS BIGINT) FOR i IN range(cutoff_week)]) AS weekly_clicks, coalesce(click_trend, 0) AS click_trend,
       {", ".join(f"coalesce({c}_peer_z, 0) AS {c}_peer_z" for c in _CUT_PEERS)},
       {", ".join(f"coalesce({c}, 0) AS {c}" for c in ("num_submissions", "mean_score", "std_score", "mean_lead_time", "late_submissions",
                                                       "tma_count", "cma_count", "score_peer_z", "registered_early", "days_before_start"))},
       target
FROM demo CROSS JOIN cuts
LEFT JOIN clicked USING ({_KEY}, cutoff_week) LEFT JOIN handed USING ({_KEY}, cutoff_week) LEFT JOIN reg USING ({_KEY})"""

ADVISOR_ALERT_FACTS_SQL = f"""
WITH active AS (
    SELECT {_KEY}, MAX(date) AS last_day, SUM(sum_click) AS clicks FROM student_vle WHERE date BETWEEN 0 AND 42 GROUP BY {_KEY}
),
module AS (SELECT code_module, AVG(clicks) AS m FROM active GROUP BY code_module),
due AS (SELECT * FROM assessments WHERE date <= 42)
SELECT {_KEY}, 42 - last_day AS days_since_last_login,
       (SELECT COUNT(*) FROM due d WHERE d.code_module = i.code_module AND d.code_presentation = i.code_presentation) AS assessments_due,
       (SELECT COUNT(DISTINCT d.id_assessment) FROM due d JOIN student_assessment s USING (id_assessment)
        WHERE d.code_module = i.code_module AND d.code_presentation = i.code_presentation
          AND s.id_student = i.id_student AND s.date_submitted <= 42) AS assessments_submitted,
       CASE WHEN m > 0 THEN coalesce(clicks, 0) / m - 1 END AS activity_vs_module
FROM student_info i LEFT JOIN active USING ({_KEY}) LEFT JOIN module USING (code_module)"""

FEATURE_DRIFT_SQL = f"""WITH {_EARLY},
wide AS (
    SELECT CASE WHEN code_presentation IN ('2013B', '2013J') THEN 'training' ELSE code_presentation END AS side,
           CAST(COLUMNS(* EXCLUDE ({_KEY}, target)) AS DOUBLE)
    FROM early
),
long AS (SELECT * FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (side)) INTO NAME feature VALUE x)),
stats AS (SELECT side, feature, COUNT(*) AS n, AVG(x) AS m FROM long GROUP BY ALL),
steps AS (SELECT side, feature, round(x, 9) AS x, COUNT(*) AS k FROM long GROUP BY ALL),
shares AS (
    SELECT side, feature, x, SUM(coalesce(k, 0)) OVER (PARTITION BY side, feature ORDER BY x) / n AS share
    FROM (SELECT DISTINCT feature, x FROM steps) JOIN stats USING (feature) LEFT JOIN steps USING (side, feature, x)
),
gaps AS (
    SELECT t.side, feature, MAX(abs(t.share - l.share)) AS distance
    FROM shares t JOIN shares l USING (feature, x) WHERE l.side = 'training' GROUP BY ALL
)
SELECT t.side AS code_presentation, feature, coalesce(l.n, 0) AS training_rows, t.n AS term_rows,
       l.m AS training_mean, t.m AS term_mean, distance
FROM stats t LEFT JOIN (SELECT * EXCLUDE (side) FROM stats WHERE side = 'training') l USING (feature) LEFT JOIN gaps g USING (side, feature)
WHERE t.side <> 'training'"""
