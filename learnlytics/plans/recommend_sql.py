"""Reference SQL (DuckDB dialect) for the recommendation analyses in
``learnlytics.plans.recommend``. The content lists are computed the brute
way (every student against every module, top 3 by window) to check the
array-based plan."""

_KEY = "code_module, code_presentation, id_student"

_RESULT_NUM = ("CASE final_result WHEN 'Distinction' THEN 3 WHEN 'Pass' THEN 2 WHEN 'Fail' THEN 1 "
               "WHEN 'Withdrawn' THEN 0 END")

_PROFILES = f"""
clicks_per AS (SELECT {_KEY}, CAST(SUM(sum_click) AS BIGINT) AS total_clicks FROM student_vle GROUP BY {_KEY}),
subs_per AS (
    SELECT a.code_module, a.code_presentation, s.id_student, AVG(s.score) AS mean_score,
           CAST(COUNT(*) AS BIGINT) AS num_assessments
    FROM student_assessment s JOIN assessments a ON s.id_assessment = a.id_assessment
    GROUP BY a.code_module, a.code_presentation, s.id_student
),
profiles AS (
    SELECT i.code_module, i.code_presentation, i.id_student,
           CASE i.highest_education WHEN 'No Formal quals' THEN 0 WHEN 'Lower Than A Level' THEN 1
                WHEN 'A Level or Equivalent' THEN 2 WHEN 'HE Qualification' THEN 3
                WHEN 'Post Graduate Qualification' THEN 4 ELSE 1 END AS edu_level,
           CASE i.age_band WHEN '0-35' THEN 0 WHEN '35-55' THEN 1 WHEN '55<=' THEN 2 ELSE 0 END AS age_num,
           CASE WHEN i.gender = 'M' THEN 1 ELSE 0 END AS gender_num,
           CASE WHEN i.disability = 'Y' THEN 1 ELSE 0 END AS disability_num,
           i.num_of_prev_attempts, i.studied_credits,
           CASE i.final_result WHEN 'Distinction' THEN 3 WHEN 'Pass' THEN 2 WHEN 'Fail' THEN 1
                WHEN 'Withdrawn' THEN 0 END AS result_num,
           CAST(coalesce(c.total_clicks, 0) AS BIGINT) AS total_clicks,
           coalesce(s.mean_score, 50.0) AS mean_score,
           CAST(coalesce(s.num_assessments, 0) AS BIGINT) AS num_assessments
    FROM student_info i
    LEFT JOIN clicks_per c USING ({_KEY})
    LEFT JOIN subs_per s USING ({_KEY})
)"""

_COURSE = """
lengths AS (SELECT code_module, AVG(module_presentation_length) AS avg_length FROM courses GROUP BY code_module),
cp AS (
    SELECT i.code_module,
           AVG(CASE WHEN final_result IN ('Pass', 'Distinction') THEN 1.0 ELSE 0.0 END) AS avg_pass_rate,
           AVG(CASE WHEN final_result = 'Distinction' THEN 1.0 ELSE 0.0 END) AS avg_distinction_rate,
           AVG(CASE WHEN final_result = 'Withdrawn' THEN 1.0 ELSE 0.0 END) AS withdrawal_rate,
           CAST(COUNT(*) AS BIGINT) AS total_students,
           AVG(num_of_prev_attempts) AS avg_prev_attempts,
           AVG(studied_credits) AS avg_credits
    FROM student_info i GROUP BY i.code_module
),
course_profiles AS (SELECT cp.*, l.avg_length FROM cp LEFT JOIN lengths l USING (code_module)),
difficulty AS (
    SELECT code_module, avg_pass_rate,
           CASE WHEN avg_pass_rate >= 0.60 THEN 'easy' WHEN avg_pass_rate >= 0.45 THEN 'medium' ELSE 'hard' END
               AS difficulty
    FROM course_profiles
)"""

_VCOLS = ["avg_pass_rate", "avg_distinction_rate", "withdrawal_rate", "total_students", "avg_prev_attempts",
          "avg_credits", "avg_length"]


def _std(c: str, src: str) -> str:
    return (f"CASE WHEN s.{c}_s = 0 OR s.{c}_s IS NULL THEN 0.0 ELSE (CAST(coalesce({src}.{c}, 0) AS DOUBLE) - s.{c}_m)"
            f" / s.{c}_s END")


_VECTORS = f"""{_COURSE},
filled AS (SELECT code_module, {", ".join(f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}" for c in _VCOLS)}
           FROM course_profiles),
vstats AS (SELECT {", ".join(f"AVG({c}) AS {c}_m, STDDEV_POP({c}) AS {c}_s" for c in _VCOLS)} FROM filled),
cv AS (
    SELECT f.code_module, [{", ".join(_std(c, "f") for c in _VCOLS)}] AS vector
    FROM filled f, vstats s
)"""


def _cos(a: str, b: str) -> str:
    return (f"CASE WHEN sqrt(list_dot_product({a}, {a})) * sqrt(list_dot_product({b}, {b})) = 0 THEN 0.0 "
            f"ELSE list_dot_product({a}, {b}) / (sqrt(list_dot_product({a}, {a})) * sqrt(list_dot_product({b}, {b}))) "
            f"END")


_ABILITY = f"""
ability AS (
    SELECT id_student, CAST(COUNT(*) AS BIGINT) AS enrolments, AVG({_RESULT_NUM}) AS mean_result,
           CASE WHEN AVG({_RESULT_NUM}) >= 2.5 THEN 'strong' WHEN AVG({_RESULT_NUM}) >= 1.5 THEN 'average'
                ELSE 'struggling' END AS ability
    FROM student_info GROUP BY id_student
)"""

_TASTE = """
passed AS (SELECT DISTINCT id_student, code_module FROM student_info WHERE final_result IN ('Pass', 'Distinction')),
taste AS (
    SELECT p.id_student, CAST(COUNT(*) AS BIGINT) AS passed,
           [AVG(vector[1]), AVG(vector[2]), AVG(vector[3]), AVG(vector[4]), AVG(vector[5]), AVG(vector[6]),
            AVG(vector[7])] AS taste
    FROM passed p JOIN cv USING (code_module) GROUP BY p.id_student
)"""

STUDENT_PROFILES_SQL = f"WITH {_PROFILES}\nSELECT * FROM profiles"

COURSE_PROFILES_SQL = f"WITH {_COURSE}\nSELECT * FROM course_profiles"

COURSE_DIFFICULTY_SQL = f"WITH {_COURSE}\nSELECT * FROM difficulty"

STUDENT_ABILITY_SQL = f"WITH {_ABILITY}\nSELECT * FROM ability"

INTERACTION_MATRIX_SQL = """
SELECT id_student, code_module,
       CAST(MAX(CASE WHEN final_result IN ('Pass', 'Distinction') THEN 1 ELSE 0 END) AS INTEGER) AS success
FROM student_info GROUP BY id_student, code_module"""

_SV = ["edu_level", "age_num", "total_clicks", "mean_score", "num_of_prev_attempts", "studied_credits"]

STUDENT_VECTORS_SQL = f"""WITH {_PROFILES},
per AS (SELECT id_student, {", ".join(f"AVG(CAST({c} AS DOUBLE)) AS {c}" for c in _SV)} FROM profiles GROUP BY id_student),
s AS (SELECT {", ".join(f"AVG({c}) AS {c}_m, STDDEV_POP({c}) AS {c}_s" for c in _SV)} FROM per)
SELECT p.id_student, {", ".join(f"CASE WHEN s.{c}_s = 0 OR s.{c}_s IS NULL THEN 0.0 ELSE (p.{c} - s.{c}_m) / s.{c}_s END AS {c}" for c in _SV)}
FROM per p, s"""

COURSE_VECTORS_SQL = f"WITH {_VECTORS}\nSELECT * FROM cv"

TASTE_VECTORS_SQL = f"WITH {_VECTORS},{_TASTE}\nSELECT * FROM taste"

MODULE_SIMILARITY_SQL = f"""WITH {_VECTORS}
SELECT a.code_module AS module_a, b.code_module AS module_b, {_cos("a.vector", "b.vector")} AS cosine
FROM cv a, cv b"""

_CONTENT_COLD = f"""
cold AS (
    SELECT code_module, 0.6 * avg_pass_rate - 0.4 * withdrawal_rate AS cold_score,
           row_number() OVER (ORDER BY 0.6 * avg_pass_rate - 0.4 * withdrawal_rate DESC, code_module) AS rk
    FROM course_profiles
)"""

CONTENT_COLD_START_SQL = f"""WITH {_COURSE},{_CONTENT_COLD}
SELECT CAST(rk AS INTEGER) AS rank, code_module, round_even(cold_score, 4) AS score FROM cold WHERE rk <= 3"""

COLLAB_COLD_START_SQL = """
WITH im AS (
    SELECT id_student, code_module, MAX(CASE WHEN final_result IN ('Pass', 'Distinction') THEN 1 ELSE 0 END) AS success
    FROM student_info GROUP BY id_student, code_module
),
n AS (SELECT COUNT(DISTINCT id_student) AS students FROM student_info),
share AS (SELECT code_module, SUM(success) / (SELECT students FROM n) AS share FROM im GROUP BY code_module),
r AS (SELECT *, row_number() OVER (ORDER BY share DESC, code_module) AS rk FROM share)
SELECT CAST(rk AS INTEGER) AS rank, code_module, round_even(share, 4) AS score FROM r WHERE rk <= 3"""

# Every student against every module, top 3 by raw similarity, then the
# diversity penalty against the higher-ranked picks; cold start otherwise.
RECOMMEND_CONTENT_SQL = f"""WITH {_VECTORS},{_TASTE},{_ABILITY},{_CONTENT_COLD},
students AS (SELECT DISTINCT id_student FROM student_info),
cand AS (
    SELECT s.id_student, cv.code_module, cv.vector, {_cos("t.taste", "cv.vector")} AS sim
    FROM students s JOIN taste t USING (id_student) CROSS JOIN cv
    JOIN difficulty d ON d.code_module = cv.code_module
    LEFT JOIN ability a ON a.id_student = s.id_student
    WHERE NOT (coalesce(a.ability, '') = 'struggling' AND d.difficulty = 'hard')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id_student ORDER BY sim DESC, code_module) AS rk FROM cand
),
top AS (SELECT * FROM ranked WHERE rk <= 3),
pen AS (
    SELECT a.id_student, a.rk, a.code_module, a.sim, MAX({_cos("a.vector", "b.vector")}) AS worst
    FROM top a LEFT JOIN top b ON a.id_student = b.id_student AND b.rk < a.rk
    GROUP BY a.id_student, a.rk, a.code_module, a.sim
),
listed AS (
    SELECT id_student, CAST(rk AS INTEGER) AS rank, code_module,
           round_even(CASE WHEN rk = 1 THEN sim ELSE sim * (1 - 0.3 * worst) END, 4) AS score
    FROM pen
)
SELECT * FROM listed
UNION ALL
SELECT s.id_student, CAST(c.rk AS INTEGER), c.code_module, round_even(c.cold_score, 4)
FROM students s CROSS JOIN cold c
WHERE c.rk <= 3 AND s.id_student NOT IN (SELECT id_student FROM listed)"""
