"""Date expressions that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_SATURDAY = 5


def month_of(date: Column) -> Column:
    """Return the date's month as a yyyy-MM string."""
    return date.cast("string").substr(1, 7)


def week_start_of(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))


def is_weekend(date: Column) -> Column:
    return F.weekday(date) >= _SATURDAY


def utc_date_of(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def trailing_days_window(key: str, date: str, days: int) -> WindowSpec:
    """Build a per-key range window of ``days`` calendar days ending on the current row's date.

    Days with no rows still count toward the window length.
    """
    return Window.partitionBy(key).orderBy(F.unix_date(date)).rangeBetween(1 - days, 0)
