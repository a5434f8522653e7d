"""Date and TIMESTAMP_NTZ expressions that do not depend on the session time zone.

`timestampdiff`, `date_trunc` and `unix_timestamp` first convert a TIMESTAMP_NTZ to the session time
zone, which shifts values near a daylight-saving transition. Plain subtraction does not.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cubewright.functions.aggregates import as_column


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Return the Sunday on or before `date_col`."""
    return F.date_sub(date_col, F.dayofweek(date_col) - 1)


def date_as_of(date_col: str, as_of: date) -> Column:
    """Return the date if it is on or before `as_of`, otherwise null."""
    return F.when(F.col(date_col) <= as_of, F.col(date_col))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return the wall-clock time as a TIMESTAMP_NTZ literal, truncated to seconds."""
    timestamp_str = timestamp.replace(microsecond=0, tzinfo=None).isoformat(sep=" ")
    return F.lit(timestamp_str).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds with microsecond precision, treating every day as 24 hours."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def hours_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end).cast("double") / 3600
