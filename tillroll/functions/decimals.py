"""Exact decimal arithmetic for money, percentages and ratios.

Every ratio the engine reports (order values, margins, shares, growth) is rounded
once, half away from zero, from the exact quotient. Spark's decimal division keeps
a limited number of places and ``avg`` adds its own rounding step, so a plain
``round(a / b, 2)`` can round twice. The helpers here turn both operands into
integers and do the rounding with integer division, which is exact at any size.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Output widths: wide enough that no realistic total overflows under ANSI mode.
MONEY = DecimalType(18, 2)
PERCENT = DecimalType(12, 2)
RATIO = DecimalType(18, 4)
KPI_VALUE = DecimalType(24, 4)

_INT = DecimalType(38, 0)


def dec(value: str | int) -> Column:
    """An exact decimal literal, e.g. ``dec("0.01")``."""
    return F.lit(Decimal(str(value)))


def unscaled(c: Column, scale: int) -> Column:
    """The value counted in units of its last place (cents for money)."""
    return (c * F.lit(10**scale)).cast(_INT)


def _idiv(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def round_ratio(
    num: Column,
    den: Column,
    places: int,
    out: DecimalType | None = None,
    num_scale: int = 2,
    den_scale: int = 2,
) -> Column:
    """``num / den`` rounded to ``places``, half away from zero, exactly.

    ``num_scale`` and ``den_scale`` are the number of decimal places the operands
    carry (0 for counts). A zero or NULL denominator gives NULL; callers decide what
    that means with ``when`` or ``coalesce``.
    """
    n = unscaled(num, num_scale) * F.lit(10 ** (places + den_scale))
    d = unscaled(den, den_scale) * F.lit(10**num_scale)
    q = _idiv(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q)
    value = (signed.cast(_INT) / F.lit(10**places)).cast(out or DecimalType(38 - places, places))
    return F.when(d != 0, value)


def nearest_quotient(num: Column, den: Column) -> Column:
    """``num / den`` of whole numbers, ``den`` above 0, rounded to a whole one, half away from zero, exactly."""
    q = _idiv(F.abs(num) * 2 + den, den * 2)
    return F.when(num < 0, -q).otherwise(q)


def mean_of(total: Column, count: Column, places: int, out: DecimalType, scale: int = 2) -> Column:
    """Exact mean from a sum and a count of non-NULL values; NULL when the count is 0."""
    return round_ratio(total, count, places, out, num_scale=scale, den_scale=0)


def percent_of(part: Column, whole: Column, places: int, out: DecimalType,
               part_scale: int = 2, whole_scale: int = 2) -> Column:
    """``part / whole x 100`` rounded exactly; NULL when ``whole`` is 0 or NULL."""
    return round_ratio(part * F.lit(100), whole, places, out, num_scale=part_scale, den_scale=whole_scale)


def half_up(c: Column, places: int, out: DecimalType) -> Column:
    """Round an exact decimal half away from zero (Spark's decimal ``round``)."""
    return F.round(c, places).cast(out)
