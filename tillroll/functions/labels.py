"""Display labels for score cards, and the discount bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.decimals import dec

# Discount bands, in band order: (label, inclusive upper bound). A discount above
# the last bound, or a NULL discount, falls into the final band.
DISCOUNT_BANDS = (
    ("0%", "0"),
    ("1-5%", "5"),
    ("5-10%", "10"),
    ("10-15%", "15"),
    ("15-20%", "20"),
)
DISCOUNT_TOP_BAND = "20%+"
DISCOUNT_BAND_ORDER = tuple(label for label, _ in DISCOUNT_BANDS) + (DISCOUNT_TOP_BAND,)


def discount_band(d: Column) -> Column:
    """The first band whose upper bound the discount does not exceed."""
    expr = None
    for label, bound in DISCOUNT_BANDS:
        cond = d <= dec(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DISCOUNT_TOP_BAND))


def band_order(label: Column) -> Column:
    """Position of a band label in band order, from 1."""
    return F.array_position(F.array(*[F.lit(b) for b in DISCOUNT_BAND_ORDER]), label).cast("int")


def _fmt(v: Column, places: int) -> Column:
    # format_number rounds half to even, so round half away from zero first.
    return F.format_number(F.round(v, places), places)


def short_number(v: Column, small_places: int) -> Column:
    """1,234,567 -> 1.2M; 12,345 -> 12.3K; smaller and negative values in full."""
    return (
        F.when(v >= dec(1_000_000), F.concat(_fmt(v / dec(1_000_000), 1), F.lit("M")))
        .when(v >= dec(1_000), F.concat(_fmt(v / dec(1_000), 1), F.lit("K")))
        .otherwise(_fmt(v, small_places))
    )


def money_label(v: Column) -> Column:
    """Shortened dollar amount; NULL shows as $0.00."""
    return F.concat(F.lit("$"), short_number(F.coalesce(v.cast("decimal(24,4)"), dec(0)), 2))


def count_label(v: Column) -> Column:
    """Shortened count; NULL shows as 0."""
    return short_number(F.coalesce(v.cast("decimal(24,4)"), dec(0)), 0)


def dollars(v: Column) -> Column:
    """Dollar amount with two places and thousands separators, never shortened."""
    return F.concat(F.lit("$"), _fmt(F.coalesce(v.cast("decimal(24,4)"), dec(0)), 2))


def percent_label(v: Column) -> Column:
    """Percentage to one place, e.g. 41.7%."""
    return F.concat(F.round(F.coalesce(v, dec(0)), 1).cast("decimal(24,1)").cast("string"), F.lit("%"))
