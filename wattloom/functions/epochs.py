"""Epoch seconds and UTC calendar days. Nothing here depends on the session's time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_HOUR = 900
HOUR = 3_600
DAY = 86_400

EARLIEST, LATEST = -(2**63), 2**63 - 1

# A timestamp counts microseconds in 64 bits; a broken device clock can state more.
_MAX_TIMESTAMP_SECONDS = LATEST // 1_000_000


def to_epoch_seconds(moment: date | datetime) -> int:
    """Epoch seconds of a moment, or of a day's first second. Moments without a zone are UTC."""
    if not isinstance(moment, datetime):
        moment = datetime(moment.year, moment.month, moment.day)
    return int(moment.replace(tzinfo=moment.tzinfo or UTC).timestamp())


def in_time_range(seconds: Column, start: int, end: int | None) -> Column:
    """Whether the time is at or after `start` and, if there is an `end`, before it."""
    return seconds >= start if end is None else (seconds >= start) & (seconds < end)


def floor_to(seconds: Column, step: int) -> Column:
    """The greatest multiple of `step` at or before the time, also before 1970; null if 64 bits cannot hold it."""
    return F.try_subtract(seconds, F.pmod(seconds, F.lit(step)))


def floor_div(time: Column, step: int) -> Column:
    """The time divided by `step` and rounded down, exactly for every 64-bit time."""
    return F.call_function("div", time, F.lit(step)) - (time % step < 0).cast("int")


def saturating_add(seconds: Column, by: int) -> Column:
    """A non-null time moved by so many seconds, but no further than 64 bits reach."""
    return (
        F.least(seconds, F.lit(LATEST - by)) + by
        if by > 0
        else F.greatest(seconds, F.lit(EARLIEST - by)) + by
    )


def to_epoch_day(seconds: Column) -> Column:
    """Whole UTC days since 1970-01-01."""
    return floor_div(seconds, DAY)


def epoch_day_to_date(number: Column) -> Column:
    """The date of a day number, or null if no date can hold it."""
    return F.date_from_unix_date(number.try_cast("int"))


def to_utc_date(seconds: Column) -> Column:
    return epoch_day_to_date(to_epoch_day(seconds))


def day_start_epoch(day: Column) -> Column:
    """Epoch seconds at which a UTC day begins."""
    return F.unix_date(day).cast("bigint") * DAY


def _null_if_out_of_range(seconds: Column) -> Column:
    return F.when(
        seconds.between(-_MAX_TIMESTAMP_SECONDS, _MAX_TIMESTAMP_SECONDS), seconds
    )


def epoch_to_timestamp(seconds: Column) -> Column:
    """The time as a timestamp, or null if no timestamp can hold it."""
    return F.timestamp_seconds(_null_if_out_of_range(seconds))


def format_utc_time(seconds: Column) -> Column:
    """The time in UTC as `yyyy-MM-dd HH:mm:ss`."""
    origin = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _null_if_out_of_range(seconds), origin).cast(
        "string"
    )
