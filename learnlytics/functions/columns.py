"""Scalar column expressions.

All of them are built from ``pyspark.sql.functions`` so they compile into
whole-stage code; none calls back into Python. Divisions use ``try_divide``
so that a zero divisor gives null instead of failing under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from learnlytics.schema import (
    AGE_DEFAULT,
    AGE_LEVEL,
    EDUCATION_DEFAULT,
    EDUCATION_LEVEL,
    RESULT_NUM,
    RISK_RESULTS,
    SUCCESS_RESULTS,
)

__all__ = [
    "col_of",
    "week_index",
    "day_in_week",
    "recency_score",
    "lead_time",
    "ordinal",
    "success_flag",
    "risk_flag",
    "result_num",
    "outcome_group",
    "education_level",
    "age_level",
    "band_fraction",
    "flag_equals",
    "clip01",
    "zscore",
    "cosine",
    "dot",
    "round_even",
    "least_squares_slope",
]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_index(day: str | Column, days: int = 7) -> Column:
    """Week number of a day offset: ``floor(day / days) + 1``.

    Day 0 is in week 1 and day -1 in week 0 (flooring, not truncation).
    """
    return (F.floor(col_of(day) / days) + 1).cast("int")


def day_in_week(day: str | Column, week: str | Column, days: int = 7) -> Column:
    """Position 0..days-1 of a day inside its week."""
    return col_of(day) - days * (col_of(week) - 1)


def recency_score(week: str | Column, last_day: str | Column, days: int = 7) -> Column:
    """``1 - clip((days * week - last_day) / days, 0, 1)``: how late in the
    week the last activity fell. The last day of week ``w`` is
    ``days * w - 1``, so the score ranges over 0..6/7 and never reaches 1."""
    gap = (days * col_of(week) - col_of(last_day)) / days
    return 1.0 - F.least(F.lit(1.0), F.greatest(F.lit(0.0), gap))


def lead_time(deadline: str | Column, submitted: str | Column) -> Column:
    """Days submitted before the deadline; negative when late, null without a deadline."""
    return col_of(deadline) - col_of(submitted)


def ordinal(c: str | Column, mapping: Mapping[str, int], default: int | None) -> Column:
    """Exact, case-sensitive lookup of a category's code, with a default."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    looked = F.try_element_at(m, col_of(c))
    return (looked if default is None else F.coalesce(looked, F.lit(default))).cast("int")


def success_flag(final_result: str | Column = "final_result") -> Column:
    """1 for Pass or Distinction, else 0 (null and other text included)."""
    return F.when(col_of(final_result).isin(*SUCCESS_RESULTS), 1).otherwise(0)


def risk_flag(final_result: str | Column = "final_result") -> Column:
    """1 for Fail or Withdrawn, else 0."""
    return F.when(col_of(final_result).isin(*RISK_RESULTS), 1).otherwise(0)


def result_num(final_result: str | Column = "final_result") -> Column:
    """3, 2, 1, 0 for Distinction, Pass, Fail, Withdrawn; null otherwise."""
    return ordinal(final_result, RESULT_NUM, None)


def outcome_group(final_result: str | Column = "final_result") -> Column:
    c = col_of(final_result)
    return (F.when(c.isin(*SUCCESS_RESULTS), "Pass/Distinction")
            .when(c.isin(*RISK_RESULTS), "Fail/Withdrawn"))


def education_level(c: str | Column = "highest_education") -> Column:
    return ordinal(c, EDUCATION_LEVEL, EDUCATION_DEFAULT)


def age_level(c: str | Column = "age_band") -> Column:
    return ordinal(c, AGE_LEVEL, AGE_DEFAULT)


def band_fraction(c: str | Column = "imd_band", default: float = 0.5) -> Column:
    """Deprivation band as a fraction: the integer before the first ``-``
    divided by 100 (``20-30%`` gives 0.2); ``default`` when null or not an
    integer."""
    head = F.substring_index(col_of(c), "-", 1).try_cast("int")
    return F.coalesce(head / 100.0, F.lit(default))


def flag_equals(c: str | Column, value: str) -> Column:
    """1 when the text equals ``value`` exactly, else 0 (null included)."""
    return F.when(col_of(c) == value, 1).otherwise(0)


def clip01(x: Column) -> Column:
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), x))


def zscore(x: str | Column, mean: str | Column, std: str | Column,
           lo: str | Column, hi: str | Column) -> Column:
    """``(x - mean) / std`` where a constant group (``lo == hi``) divides by 1.

    A group of one row has a null sample deviation and gives null.
    """
    s = (F.when(col_of(std).isNull(), F.lit(None).cast("double"))
         .when(col_of(lo) == col_of(hi), F.lit(1.0))
         .otherwise(col_of(std)))
    return F.try_divide(col_of(x) - col_of(mean), s)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors; 0 when either has zero length."""
    den = F.sqrt(dot(a, a)) * F.sqrt(dot(b, b))
    return F.when(den == 0, F.lit(0.0)).otherwise(dot(a, b) / den)


def round_even(x: Column, digits: int) -> Column:
    """Round half to even (0.25 gives 0.2 at one digit)."""
    return F.bround(x, digits)


def least_squares_slope(n: Column, sx: Column, sy: Column, sxy: Column, sxx: Column) -> Column:
    """Slope ``(n Sxy - Sx Sy) / (n Sxx - Sx^2)`` from long sums; 0 when the
    denominator is 0 (a single x value)."""
    num = n * sxy - sx * sy
    den = n * sxx - sx * sx
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
