"""Date and timestamp helpers. All calculations use UTC."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
TIMESTAMP_PATTERN = (
    rf"\A{DATE_PATTERN}(?: \d{{2}}:\d{{2}}:\d{{2}}(?:[+-]\d{{2}}:\d{{2}})?)?\z"
)
SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, returning null for invalid input."""
    return F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss[+HH:MM]]`` as a timestamp, defaulting to UTC. Invalid input returns null."""
    length = F.octet_length(text)
    with_timezone = (
        F.when(length == len("yyyy-MM-dd"), F.concat(text, F.lit(" 00:00:00Z")))
        .when(length == len("yyyy-MM-dd HH:mm:ss"), F.concat(text, F.lit("Z")))
        .otherwise(text)
    )
    return F.when(text.rlike(TIMESTAMP_PATTERN), with_timezone.try_cast("timestamp"))


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def minute_start(instant: Column) -> Column:
    """Truncate a timestamp to the minute."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 60) * 60)


def format_utc_timestamp(instant: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch).cast("string")


def in_year(date_col: Column, start_year: int, end_year: int | None = None) -> Column:
    """Check whether a date falls in a year or an inclusive range of years.

    Unlike ``year(date_col) = y``, a range filter supports predicate pushdown.
    """
    return date_col.between(
        date(start_year, 1, 1), date(end_year or start_year, 12, 31)
    )


def calendar_features(date_col: Column) -> dict[str, Column]:
    """Build columns for the day of week (Monday is 0), month, year and month-end flag."""
    return {
        "day_of_week": F.weekday(date_col),
        "bar_month": F.month(date_col),
        "bar_year": F.year(date_col),
        "is_month_end": date_col == F.last_day(date_col),
    }


def business_days(start_date: date, end_date: date) -> Column:
    """Return the weekdays (Monday to Friday) in a date range as an ascending array, including holidays."""
    return F.filter(
        F.sequence(F.lit(start_date), F.lit(end_date)), lambda day: F.weekday(day) < 5
    )
