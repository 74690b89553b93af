"""Epoch and calendar arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# The first and last millisecond of the years 1 to 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

# Sets of day-of-week numbers, where Sunday is 0.
TUESDAY_TO_SATURDAY = (2, 3, 4, 5, 6)
MONDAY_TO_FRIDAY = (1, 2, 3, 4, 5)

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def trunc_div(value: Column, divisor: int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Return the integer quotient, rounded down so that time buckets keep the same width before 1970."""
    return trunc_div(value, divisor) - (value % divisor < 0).cast("bigint")


def clamp_epoch_ms(epoch_ms: Column) -> Column:
    """Clamp epoch milliseconds to the years 1 to 9999, so that an invalid timestamp cannot fail a job.

    Out-of-range values are set one week inside the nearest bound, because Python cannot convert the first and
    last hours of the range to local time.
    """
    return (
        F.when(epoch_ms < MIN_EPOCH_MS, MIN_EPOCH_MS + WEEK_MS)
        .when(epoch_ms > MAX_EPOCH_MS, MAX_EPOCH_MS - WEEK_MS)
        .otherwise(epoch_ms)
    )


def millis_to_timestamp(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, preserving millisecond precision."""
    return F.timestamp_millis(clamp_epoch_ms(epoch_ms))


def to_second(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, truncating toward zero to whole seconds."""
    return F.timestamp_seconds(trunc_div(clamp_epoch_ms(epoch_ms), 1000))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, 0 to 23."""
    return trunc_div(F.pmod(F.unix_seconds(timestamp), F.lit(86_400)), 3600).cast(
        "smallint"
    )


def day_of_week(timestamp: Column) -> Column:
    """Return the UTC day of the week, 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(utc_date(timestamp)) - 1).cast("smallint")


def hour_start(timestamp: Column) -> Column:
    """Round a timestamp down to the hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def calendar_parts(
    timestamp: Column, weekdays: Collection[int] = TUESDAY_TO_SATURDAY
) -> dict[str, Column]:
    """Return the calendar dimension attributes, keyed by column name.

    `week` is the ISO week and `week_year` the year it belongs to, while `year` is the calendar year:
    31 December 2018 has week 1, year 2018 and week_year 2019. `weekday` is true on the given days.
    """
    date = utc_date(timestamp)
    day_number = day_of_week(timestamp)
    return {
        "hour": utc_hour(timestamp),
        "day": F.dayofmonth(date).cast("smallint"),
        "week": F.weekofyear(date).cast("smallint"),
        "month": F.month(date).cast("smallint"),
        "year": F.year(date).cast("smallint"),
        "weekday": F.when(day_number.isin(*weekdays), True).otherwise(False),
        "week_year": F.extract(F.lit("yearofweek"), date).cast("smallint"),
        "day_of_week": day_number,
    }


def format_utc(timestamp: Column) -> Column:
    """Format a timestamp as a UTC string in `TIMESTAMP_FORMAT`."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(86_400))
    time_parts = (
        F.lpad((trunc_div(second_of_day, unit) % 60).cast("string"), 2, "0")
        for unit in (3600, 60, 1)
    )
    return F.concat(
        utc_date(timestamp).cast("string"), F.lit(" "), F.concat_ws(":", *time_parts)
    )


def parse_utc(text: Column, pattern: str = TIMESTAMP_FORMAT) -> Column:
    """Parse a string as a UTC timestamp."""
    return F.to_timestamp(F.concat(text, F.lit("Z")), f"{pattern}X")
