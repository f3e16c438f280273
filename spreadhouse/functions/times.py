"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as a Spark interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def shift(instant: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to a timestamp."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(duration))


def floor_timestamp(instant: Column | str, duration: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``duration`` since the Unix epoch."""
    epoch_micros = F.unix_micros(instant)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, 0 to 23."""
    return (F.pmod(F.unix_seconds(instant), F.lit(86_400)) / 3_600).cast("int")


def utc_minute(instant: Column | str) -> Column:
    """Return the UTC minute of a timestamp, 0 to 59."""
    return (F.pmod(F.unix_seconds(instant), F.lit(3_600)) / 60).cast("int")


def start_of_day(day: date) -> Column:
    """Return midnight UTC on ``day`` as a literal, which allows predicate pushdown."""
    return F.lit(datetime.combine(day, time.min, timezone.utc))


def parse_instant(
    text: Column, *, allow_space: bool = False, assume_utc: bool = False
) -> Column:
    """Parse an ISO-8601 date and time into a timestamp, or return null if it is invalid.

    ``allow_space`` accepts a space in place of the ``T`` separator. Values without a UTC offset
    return null unless ``assume_utc`` is set.
    """
    separator = "[T ]" if allow_space else "T"
    datetime_pattern = rf"\A\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d(?::\d\d(?:\.\d++)?)?"
    # Seconds are optional in ISO-8601, but Spark only parses an offset when they are present.
    with_seconds = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.overlay(text, F.lit(":00"), 17, 0)
    )
    with_offset = F.when(
        text.rlike(rf"{datetime_pattern}{_UTC_OFFSET_PATTERN}\z"), with_seconds
    )
    if assume_utc:
        with_offset = with_offset.when(
            text.rlike(rf"{datetime_pattern}\z"), F.concat(with_seconds, F.lit("Z"))
        )
    return with_offset.try_cast("timestamp_ltz")
