"""Calendar expressions: periods, hour floors and parsing of date bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("daily", "weekly", "monthly")


def month_start(d: Column) -> Column:
    return F.trunc(F.to_date(d), "month")


def period_start(d: Column, grain: str) -> Column:
    """First day of the day, Monday-based week or month holding ``d``."""
    day = F.to_date(d)
    if grain == "daily":
        return day
    if grain == "weekly":
        return F.trunc(day, "week")
    if grain == "monthly":
        return F.trunc(day, "month")
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def hour_floor(ts: Column) -> Column:
    """The whole hour at or before a wall-clock timestamp, without zone conversion."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, in any session time zone.

    The timestamp's fields are read back as a UTC instant, so differences between two
    wall-clock times never gain or lose a daylight-saving hour.
    """
    utc = F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                           F.date_part(F.lit("SECOND"), ts), F.lit("UTC"))
    return F.unix_micros(utc)


def parse_instant(value: str | dt.date | dt.datetime | None, what: str) -> dt.datetime | None:
    """A bound for a timestamp column. A bare date means midnight of that day."""
    if value is None or isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    try:
        return dt.datetime.fromisoformat(str(value))
    except ValueError as err:
        raise ValueError(f"{what} is not a date or datetime: {value!r}") from err


def parse_day(value: str | dt.date | None, what: str) -> dt.date | None:
    if value is None or (isinstance(value, dt.date) and not isinstance(value, dt.datetime)):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    try:
        return dt.date.fromisoformat(str(value))
    except ValueError as err:
        raise ValueError(f"{what} is not a date: {value!r}") from err


def ts_lit(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal, comparable with TIMESTAMP_NTZ columns.

    Built from text, so neither the Python process's nor the session's time zone
    shifts it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
