"""Event-time helpers for parsing device timestamps and deriving UTC calendar fields.

Days and hours are computed from epoch offsets, so results are independent of the session time zone.
"""

import math
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    overlay,
    pmod,
    substring_index,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Morning and evening peak hours, in UTC.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_DATETIME_MINUTE_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d"
_DATETIME_SECOND_PATTERN = _DATETIME_MINUTE_PATTERN + r":\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"[+-]\d\d:\d\d"
_CANONICAL_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d\.\d{6}\+00:00\z"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string into a timestamp, returning null if it is invalid.

    Accepts ``YYYY-MM-DD``, alone or followed by ``T`` or a space, ``hh:mm[:ss[.ffffff]]`` and optionally
    ``Z``, ``+hh:mm`` or ``-hh:mm``. The offset defaults to UTC and the time to midnight.

    Spark's cast alone would also accept a bare year or time of day, so regexes validate the format and missing
    parts are filled in first. The cast then validates the date, time and offset values.
    """
    full_timestamp = (
        when(text.rlike(_DATETIME_SECOND_PATTERN + _UTC_OFFSET_PATTERN + r"\z"), text)
        .when(
            text.rlike(_DATETIME_SECOND_PATTERN + r"Z?\z"),
            concat(substring_index(text, "Z", 1), lit("+00:00")),
        )
        .when(
            text.rlike(_DATETIME_MINUTE_PATTERN + _UTC_OFFSET_PATTERN + r"\z"),
            overlay(text, lit(":00"), 17, 0),
        )
        .when(
            text.rlike(_DATETIME_MINUTE_PATTERN + r"Z?\z"),
            concat(text.substr(1, 16), lit(":00+00:00")),
        )
        .when(text.rlike(_DATE_PATTERN + r"\z"), concat(text, lit("T00:00:00+00:00")))
    )
    return full_timestamp.try_cast("timestamp")


def normalize_timestamp_string(text: Column) -> Column:
    """Normalize a timestamp string to UTC as ``YYYY-MM-DDThh:mm:ss.ffffff+00:00``. Invalid input is unchanged."""
    timestamp = parse_timestamp(text)
    micros_of_day = pmod(unix_micros(timestamp), lit(to_micros(DAY)))
    time_part = format_string(
        "T%02d:%02d:%02d.%06d+00:00",
        floor(micros_of_day / 3_600_000_000),
        floor(micros_of_day / 60_000_000) % 60,
        floor(micros_of_day / 1_000_000) % 60,
        micros_of_day % 1_000_000,
    )
    normalized = concat(utc_day(timestamp).cast("string"), time_part)
    return when(text.rlike(_CANONICAL_TIMESTAMP_PATTERN), text).otherwise(
        coalesce(normalized, text)
    )


def extract_local_date(text: Column) -> Column:
    """Extract the device's local date from a valid timestamp string, without converting to UTC."""
    return text.substr(1, 10).try_cast("date")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=epoch_micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket containing the timestamp. ``width`` must be whole seconds."""
    return floor(unix_seconds(timestamp) / to_whole_seconds(width))


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return timestamp_seconds(bucket_index * to_whole_seconds(width))


def floor_timestamp(timestamp: Column | str, width: timedelta) -> Column:
    """Round a timestamp down to the start of its time bucket."""
    return time_bucket_start(time_bucket_index(timestamp, width), width)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(time_bucket_index(timestamp, HOUR), lit(24)).cast("int")


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether the UTC date is a Saturday or Sunday."""
    return weekday(utc_day(timestamp)) >= 5


def is_rush_hour(timestamp: Column | str) -> Column:
    """Check whether the timestamp falls in 07:00-09:59 or 17:00-19:59 UTC, on any day of the week."""
    return utc_hour(timestamp).isin(*RUSH_HOURS)


def pane_duration(size: timedelta, slide: timedelta) -> timedelta:
    """Return the longest pane that aligns with all sliding window boundaries: the GCD of size and slide."""
    return timedelta(microseconds=math.gcd(to_micros(size), to_micros(slide)))


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def to_whole_seconds(width: timedelta) -> int:
    """Convert a bucket width to seconds, raising ``ValueError`` unless it is a positive whole number."""
    seconds, remainder = divmod(width, timedelta(seconds=1))
    if remainder or seconds < 1:
        raise ValueError(
            f"A slot must last a positive whole number of seconds, not {width}."
        )
    return seconds
