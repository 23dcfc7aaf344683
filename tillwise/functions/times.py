"""Time parsing and calendar expressions.

All timestamps are zone-less (``timestamp_ntz``); nothing here depends on the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date, optionally followed by a space or T and a time of day.
TIME_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$"

MICROS_PER_DAY = 86_400_000_000


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` with an optional `` HH:MM:SS`` or ``THH:MM:SS``.

    Leading and trailing white space is ignored. Any other text, and impossible
    dates or times, give NULL rather than an error, so the row is kept.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(TIME_TEXT), trimmed.try_cast("timestamp_ntz"))


def as_of_literal(as_of: dt.datetime) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Exact elapsed time from ``start`` to ``end`` in microseconds."""
    return F.timestamp_diff("MICROSECOND", start, end)


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, truncated toward zero."""
    return (micros_between(start, end) / F.lit(MICROS_PER_DAY)).cast("long").cast("int")


def date_key(d: Column) -> Column:
    """``yyyymmdd`` as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_month(d: Column) -> Column:
    """``YYYY-MM`` of a date or timestamp."""
    return F.date_format(d, "yyyy-MM")


def year_month_of_key(key: Column) -> Column:
    """``YYYY-MM`` of a ``yyyymmdd`` integer key."""
    return F.format_string("%04d-%02d", (key / 10000).cast("int"), ((key / 100).cast("int") % 100))


def day_of_week(d: Column) -> Column:
    """Sunday 0 to Saturday 6."""
    return F.dayofweek(d) - 1


def week_of_year(d: Column) -> Column:
    """Monday-first week number: days before the year's first Monday are week 0 (0-53)."""
    monday_based = F.weekday(d)  # Monday 0 .. Sunday 6
    return ((F.dayofyear(d) + 6 - monday_based) / 7).cast("int")
