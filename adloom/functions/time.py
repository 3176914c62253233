"""Arithmetic on timezone-naive UTC timestamps (`timestamp_ntz`).

Spark's `date_trunc`, `timestampdiff` and casts to `timestamp` use the session time zone and give
incorrect results around daylight saving transitions. These expressions do not depend on it.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_EXACT_SECONDS = "decimal(18,6)"

_LOCAL_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?"


def time_literal(moment: datetime) -> str:
    return f"TIMESTAMP_NTZ '{moment.isoformat()}'"


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def in_time_range(timestamp: str, start: datetime, end: datetime) -> str:
    """Check that `timestamp` is in [`start`, `end`), in a form that supports predicate pushdown."""
    return (
        f"({timestamp} >= {time_literal(start)} AND {timestamp} < {time_literal(end)})"
    )


def midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def interval(duration: timedelta) -> str:
    return f"INTERVAL '{duration.total_seconds():.6f}' SECOND"


def seconds_between(start: str, end: str) -> str:
    """Return `end` minus `start` in fractional seconds."""
    return f"double(CAST({end} - {start} AS {_EXACT_SECONDS}))"


def time_bucket(timestamp: str, width: timedelta) -> str:
    """Return the bucket index of `timestamp`. `width` must be a whole number of seconds."""
    return f"(bigint({timestamp} - {_ORIGIN}) div {_whole_seconds(width)})"


def time_bucket_start(bucket: str, width: timedelta) -> str:
    """Return the start timestamp for a bucket index from `time_bucket`."""
    return f"({_ORIGIN} + CAST(bigint({bucket}) * {_whole_seconds(width)} AS interval second))"


def day_of(timestamp: str) -> str:
    """Return the date, clamped to years 1 to 9999 because a zone offset can push it out of range."""
    clamped = f"least(greatest(date({timestamp}), {date_literal(date.min)}), {date_literal(date.max)})"
    return f"nvl2({timestamp}, {clamped}, NULL)"


def hour_start(timestamp: str) -> str:
    return time_bucket_start(time_bucket(timestamp, HOUR), HOUR)


def to_instant(timestamp: str) -> str:
    """Convert a UTC `timestamp_ntz` to `timestamp_ltz`, the only type that watermarks accept."""
    return (
        f"CAST(CAST({timestamp} - {_UNIX_EPOCH} AS {_EXACT_SECONDS}) AS timestamp_ltz)"
    )


def from_instant(instant: str) -> str:
    """Convert a `timestamp_ltz` to a UTC `timestamp_ntz`."""
    return f"({_UNIX_EPOCH} + unix_micros({instant}) * {interval(MICROSECOND)})"


def parse_time(text: str) -> str:
    """Parse an ISO 8601 timestamp to UTC. Return null for other formats and invalid timestamps.

    Seconds are required; fractional seconds and a zone (`Z` or an offset) are optional. A plain
    cast is too lenient: it parses '2024' as January 1.
    """
    local_time = rf"regexp_extract({text}, r'\A({_LOCAL_DATETIME_PATTERN}){_ZONE_OFFSET_PATTERN}\z', 1)"
    parsed_offset = f"try_cast(right({text}, 6) AS interval hour to minute)"
    utc_offset = f"if(substr({text}, -6, 1) IN ('+', '-'), {parsed_offset}, INTERVAL '0:0' HOUR TO MINUTE)"
    return f"(try_cast({local_time} AS timestamp_ntz) - {utc_offset})"


def _whole_seconds(width: timedelta) -> int:
    if width.microseconds or width <= timedelta(0):
        raise ValueError(
            f"a slice must be a positive, whole number of seconds, not {width}"
        )
    return int(width.total_seconds())
