"""Declared columns of the seven input tables and shared column lists."""

from __future__ import annotations

from pyspark.sql import types as T

# One enrolment: a student in one presentation (term) of one module.
KEY = ["code_module", "code_presentation", "id_student"]

TABLES = [
    "courses",
    "vle",
    "assessments",
    "student_info",
    "student_registration",
    "student_assessment",
    "student_vle",
]

_STR = T.StringType()
_INT = T.IntegerType()
_LONG = T.LongType()
_DBL = T.DoubleType()
_TS = T.TimestampType()

# Declared columns and types of each input table, in stored order.
DECLARED: dict[str, list[tuple[str, T.DataType]]] = {
    "courses": [
        ("code_module", _STR),
        ("code_presentation", _STR),
        ("module_presentation_length", _INT),
    ],
    "vle": [
        ("id_site", _LONG),
        ("code_module", _STR),
        ("code_presentation", _STR),
        ("activity_type", _STR),
        ("week_from", _INT),
        ("week_to", _INT),
    ],
    "assessments": [
        ("id_assessment", _LONG),
        ("code_module", _STR),
        ("code_presentation", _STR),
        ("assessment_type", _STR),
        ("date", _INT),
        ("weight", _DBL),
    ],
    "student_info": [
        ("code_module", _STR),
        ("code_presentation", _STR),
        ("id_student", _LONG),
        ("gender", _STR),
        ("region", _STR),
        ("highest_education", _STR),
        ("imd_band", _STR),
        ("age_band", _STR),
        ("num_of_prev_attempts", _INT),
        ("studied_credits", _INT),
        ("disability", _STR),
        ("final_result", _STR),
    ],
    "student_registration": [
        ("code_module", _STR),
        ("code_presentation", _STR),
        ("id_student", _LONG),
        ("date_registration", _INT),
        ("date_unregistration", _INT),
    ],
    "student_assessment": [
        ("id_assessment", _LONG),
        ("id_student", _LONG),
        ("date_submitted", _INT),
        ("is_banked", _INT),
        ("score", _DBL),
    ],
    "student_vle": [
        ("code_module", _STR),
        ("code_presentation", _STR),
        ("id_student", _LONG),
        ("id_site", _LONG),
        ("date", _INT),
        ("sum_click", _INT),
        ("loaded_at", _TS),
    ],
}

# Columns that identify a row; a null in any of them makes a raw row unusable.
KEY_COLUMNS: dict[str, list[str]] = {
    "courses": ["code_module", "code_presentation"],
    "vle": ["id_site"],
    "assessments": ["id_assessment"],
    "student_info": KEY,
    "student_registration": KEY,
    "student_assessment": ["id_assessment", "id_student"],
    "student_vle": KEY + ["id_site"],
}


def struct_type(table: str) -> T.StructType:
    """The declared schema of an input table."""
    return T.StructType([T.StructField(c, t, True) for c, t in DECLARED[table]])


# The seven weekly engagement features, in the order they are scored.
ENGAGEMENT_FEATURES = [
    "total_clicks",
    "active_days",
    "activity_diversity",
    "recency_score",
    "click_trend_slope",
    "assessment_submissions",
    "avg_submission_lead_time",
]

# The same features in the column order of the weekly feature table.
WEEKLY_FEATURE_COLUMNS = [
    "total_clicks",
    "active_days",
    "activity_diversity",
    "click_trend_slope",
    "recency_score",
    "assessment_submissions",
    "avg_submission_lead_time",
]

# Final results and their numeric order.
RESULT_NUM = {"Distinction": 3, "Pass": 2, "Fail": 1, "Withdrawn": 0}
SUCCESS_RESULTS = ["Pass", "Distinction"]
RISK_RESULTS = ["Fail", "Withdrawn"]

# Ordinal codes of the highest education level; any other text is 1.
EDUCATION_LEVEL = {
    "No Formal quals": 0,
    "Lower Than A Level": 1,
    "A Level or Equivalent": 2,
    "HE Qualification": 3,
    "Post Graduate Qualification": 4,
}
EDUCATION_DEFAULT = 1

# Ordinal codes of the age band; any other text is 0.
AGE_LEVEL = {"0-35": 0, "35-55": 1, "55<=": 2}
AGE_DEFAULT = 0

# Terms that train and test the early-risk model.
TRAIN_TERMS = ["2013B", "2013J"]
TEST_TERMS = ["2014B", "2014J"]
