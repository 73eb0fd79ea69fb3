"""Timestamp, date and calendar functions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    month,
    pmod,
    quarter,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Sentinels for an unbounded start or end in validity intervals and high-water marks.
MIN_TIMESTAMP = datetime(1900, 1, 1, tzinfo=UTC)
MAX_TIMESTAMP = datetime(9999, 12, 31, tzinfo=UTC)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def from_unix_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def instant(moment: datetime) -> Column:
    """Build a timestamp literal. Reject naive datetimes to avoid assuming the system time zone."""
    if moment.tzinfo is None:
        raise ValueError(f"{moment} has no time zone")
    return timestamp_micros(lit(to_micros(moment - EPOCH)))


def ntz_to_utc(ntz_column: str) -> Column:
    """Interpret a TIMESTAMP_NTZ column as UTC. A cast would use the session time zone."""
    elapsed = (col(ntz_column) - expr(_NTZ_EPOCH)).cast("interval second")
    return timestamp_seconds(elapsed.cast("decimal(18,6)"))


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def floor_time(timestamp: Column | str, width: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned tumbling window of `width`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(width))))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on a date."""
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, truncated to seconds, e.g. `2024-01-05 09:03:07`."""
    return timestamp_add("SECOND", unix_seconds(timestamp), expr(_NTZ_EPOCH)).cast(
        "string"
    )


def local_day(timestamp: Column | str, time_zone: str) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return utc_day(
        timestamp if time_zone == "UTC" else from_utc_timestamp(timestamp, time_zone)
    )


def local_hour(timestamp: Column | str, time_zone: str) -> Column:
    """Return the hour (0 to 23) of a timestamp in the given time zone."""
    second_of_day = pmod(
        unix_seconds(from_utc_timestamp(timestamp, time_zone)), lit(SECONDS_PER_DAY)
    )
    return floor(second_of_day / SECONDS_PER_HOUR).cast("int")


def weekday(date: Column | str) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return (dayofweek(date) - 1).cast("long")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months from `start` to `end`, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def calendar_parts(date: Column | str) -> list[Column]:
    """Return the calendar dimension columns for a date."""
    return [
        year(date).cast("long").alias("year"),
        quarter(date).cast("long").alias("quarter"),
        month(date).cast("long").alias("month"),
        dayofmonth(date).cast("long").alias("day"),
        weekday(date).alias("weekday"),
    ]


def is_valid_at(
    timestamp: Column, start: str = "valid_from", end: str = "valid_to"
) -> Column:
    """Check whether a timestamp falls within `[start, end)`. A null end means unbounded."""
    return (col(start) <= timestamp) & (col(end).isNull() | (timestamp < col(end)))
