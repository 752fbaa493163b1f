"""Bushel conversion: the harvest table's generated yield column.

A harvest's quantity is recorded in the unit it was weighed in. Settlement and
reports work in bushels, so every harvest gets ``yield_bushels`` = quantity x
the unit's factor, rounded half away from zero to 2 places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from coop_analytics.functions.decimals import checked_cast, dlit

# Bushels per unit, the same for every crop; any other unit passes through with 1.
STANDARD_FACTORS = (
    ("bushels", "1"),
    ("tonnes", "36.7437"),
    ("hundredweight", "1.667"),
    ("kilograms", "0.0367437"),
)
RECOGNIZED_UNITS = tuple(u for u, _ in STANDARD_FACTORS)

FACTOR_TYPE = DecimalType(9, 7)
YIELD_TYPE = DecimalType(12, 2)


def normalized_unit(unit: Column) -> Column:
    """Unit name compared without trailing U+0020 spaces and case; other white space counts."""
    return F.lower(F.rtrim(unit))


def standard_factor(unit: Column) -> Column:
    """Bushels per unit for a stored unit name; 1 for unknown names and NULL."""
    norm = normalized_unit(unit)
    expr = None
    for name, factor in STANDARD_FACTORS:
        branch = (norm == F.lit(name))
        expr = F.when(branch, dlit(factor)) if expr is None else expr.when(branch, dlit(factor))
    return expr.otherwise(dlit(1)).cast(FACTOR_TYPE)


def unrounded_yield(quantity: Column, unit: Column) -> Column:
    """quantity x factor, exact (decimal(22,9))."""
    return (quantity * standard_factor(unit)).cast(DecimalType(22, 9))


def yield_bushels(quantity: Column, unit: Column) -> Column:
    """The stored yield: quantity x factor rounded half away from zero to 2 places.

    A value that does not fit decimal(12,2) fails the job.
    """
    return checked_cast(quantity * standard_factor(unit), 12, 2, "yield_bushels")
