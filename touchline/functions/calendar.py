"""Football calendar expressions. Timestamps are timezone-naive and ignore the session time zone."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

SeasonNaming = Literal["end", "start"]

# A season runs from 1 August to 31 July.
SEASON_START_MONTH = 8

_NAME_OFFSETS = {"end": 0, "start": -1}


def season_of_month(
    year: Column, month: Column, named_by: SeasonNaming = "end"
) -> Column:
    """Return the end or start year of a month's season, wrapping on 32-bit overflow."""
    season = (
        year.cast("bigint")
        + (month >= SEASON_START_MONTH).cast("int")
        + _NAME_OFFSETS[named_by]
    )
    return F.shiftright(F.shiftleft(season, 32), 32).cast("int")


def season_of(timestamp: Column | str, named_by: SeasonNaming = "end") -> Column:
    """Return the season of a date or timestamp."""
    return season_of_month(F.year(timestamp), F.month(timestamp), named_by)


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(F.to_date(timestamp), "week")


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from a string such as ``2024-08-01``."""
    return F.lit(text).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, assuming 24-hour days."""
    return (end - start).cast("decimal(18, 6)")


def period_number(timestamp: Column | str, days: int) -> Column:
    """Return the index of the ``days``-day bucket containing ``timestamp``, from the Unix epoch."""
    return F.floor(F.unix_date(F.to_date(timestamp)) / days)
