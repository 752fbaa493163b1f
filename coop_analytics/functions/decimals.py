"""Exact decimal arithmetic on Columns.

Money and yields are never doubles. Spark's decimal multiply and divide round
once a result would need more than 38 digits, which can round a value twice;
these helpers keep every step exact and round or truncate only at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def dlit(value: str | int) -> Column:
    """A decimal literal; a Python float would turn the expression into a double."""
    return F.lit(Decimal(str(value)))


def pow10(n: int) -> Column:
    return dlit(10**n) if n >= 0 else dlit(Decimal(1).scaleb(n))


def checked_cast(x: Column, precision: int, scale: int, what: str) -> Column:
    """Round half away from zero to ``decimal(precision, scale)``, failing on overflow.

    The failure does not depend on the session's ANSI setting.
    """
    target = DecimalType(precision, scale)
    cast = x.try_cast(target)
    return F.when(x.isNotNull() & cast.isNull(),
                  F.raise_error(F.lit(f"{what} does not fit decimal({precision},{scale})"))
                  ).otherwise(cast).cast(target)


def trunc_scale(x: Column, scale: int, precision: int = 38) -> Column:
    """Truncate ``x`` toward zero at ``scale`` places, exactly."""
    shifted = x * pow10(scale)
    whole = shifted - (shifted % dlit(1))
    return (whole.cast(DecimalType(38, 0)) * pow10(-scale)).cast(DecimalType(precision, scale))


def trunc_div(n: Column, d: Column, scale: int, precision: int = 38) -> Column:
    """``n / d`` truncated toward zero at ``scale`` places, exactly; NULL when ``d`` is 0."""
    shifted = n * pow10(scale)
    safe_d = F.when(d != 0, d)
    quotient = (shifted - (shifted % safe_d)) / safe_d
    return (quotient.cast(DecimalType(38, 0)) * pow10(-scale)).cast(DecimalType(precision, scale))


def unscaled(x: Column, scale: int) -> Column:
    """The integer ``x * 10**scale`` as decimal(38,0); exact for a value of that scale."""
    return (x * pow10(scale)).cast(DecimalType(38, 0))


def exact_product(factors: list[tuple[Column, int]], precision: int, scale: int, what: str) -> Column:
    """Product of decimals given as (column, its scale), rounded half away from zero once.

    Each factor is multiplied as an unscaled integer, so no intermediate step is
    rounded however wide the declared types are; the job fails if the exact
    product needs more than 38 digits or the result does not fit.
    """
    prod = None
    total_scale = 0
    for col, s in factors:
        u = unscaled(col, s)
        prod = u if prod is None else (prod * u).cast(DecimalType(38, 0))
        total_scale += s
    shift = total_scale - scale
    if shift <= 0:
        return checked_cast(prod * pow10(shift), precision, scale, what)
    d = pow10(shift).cast(DecimalType(38, 0))
    rem = prod % d
    whole = ((prod - rem) / d).cast(DecimalType(38, 0))
    bump = F.when(F.abs(rem) * dlit(2) >= d, F.signum(prod).cast(DecimalType(38, 0))).otherwise(dlit(0))
    return checked_cast((whole + bump) * pow10(-scale), precision, scale, what)


def round_div(n: Column, d: Column, scale: int, precision: int, what: str) -> Column:
    """``n / d`` rounded half away from zero at ``scale`` places, exactly; NULL when d is 0."""
    safe_d = F.when(d != 0, d)
    shifted = n * pow10(scale)
    rem = shifted % safe_d
    whole = (shifted - rem) / safe_d
    sign = F.signum(n) * F.signum(safe_d)
    bump = F.when(F.abs(rem) * dlit(2) >= F.abs(safe_d), sign).otherwise(F.lit(0))
    value = (whole.cast(DecimalType(38, 0)) + bump.cast(DecimalType(38, 0))) * pow10(-scale)
    return checked_cast(value, precision, scale, what)
