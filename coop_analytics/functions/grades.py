"""Numeric harvest grades and their rounded means.

Grades are stored as text. Settlement casts them to decimal(5,2), so a grade is
numeric when, trimmed of spaces, it is an optionally signed decimal number
whose value rounded to 2 places fits decimal(5,2).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from coop_analytics.functions.decimals import dlit

GRADE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
GRADE_TYPE = DecimalType(5, 2)


def grade_value(grade_code: Column) -> Column:
    """The grade as decimal(5,2), rounded half away from zero; NULL when not numeric."""
    trimmed = F.trim(grade_code)
    return F.when(trimmed.rlike(GRADE_PATTERN), trimmed.try_cast(GRADE_TYPE)).cast(GRADE_TYPE)


def is_invalid_grade(grade_code: Column) -> Column:
    """True for a stored grade that is neither NULL nor numeric."""
    return grade_code.isNotNull() & grade_value(grade_code).isNull()


def grade_hundredths(grade_code: Column) -> Column:
    """The numeric grade in hundredths, as a long, for exact sums."""
    return (grade_value(grade_code) * dlit(100)).cast(LongType())


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero, as SQL's ``div``."""
    return F.call_function("div", a, b)


def rounded_mean(sum_hundredths: Column, count: Column) -> Column:
    """Mean of grades given as a sum of hundredths and a count, rounded half away
    from zero to 2 places with integer arithmetic; NULL when the count is 0."""
    n = count.cast(LongType())
    s = sum_hundredths.cast(LongType())
    magnitude = int_div(F.abs(s) * 2 + n, F.when(n > 0, n * 2))
    signed = F.when(s < 0, -magnitude).otherwise(magnitude)
    return (signed.cast(DecimalType(20, 0)) * dlit("0.01")).cast(GRADE_TYPE)
