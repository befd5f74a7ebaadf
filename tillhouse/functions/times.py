"""ISO-8601 parsing and UTC calendar arithmetic."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_FULL_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d+)?{_UTC_OFFSET_PATTERN}\z"
)
_LENIENT_TIMESTAMP_PATTERN = rf"\A *{_DATE_PATTERN}(?:[T ]\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?{_UTC_OFFSET_PATTERN}?)? *\z"
# Applied in order to fill in a missing time of day, missing seconds and a missing offset.
_TIMESTAMP_PADDING_RULES = (
    (r"\A.{10}\z", "$0T00:00"),
    (r"\A.{16}(?!:)", "$0:00"),
    (r"\A.{19}[.\d]*\z", "$0Z"),
)


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp; return null for other formats and invalid dates or times.

    A missing offset defaults to UTC and a missing time to midnight. A plain cast would interpret such values in
    the session time zone, and would also accept `2024` or `10:15`.
    """
    normalized = F.translate(F.trim(text), ",", ".")
    for pattern, replacement in _TIMESTAMP_PADDING_RULES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return (
        F.when(text.rlike(_FULL_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_LENIENT_TIMESTAMP_PATTERN), normalized)
        .try_cast("timestamp")
    )


def utc_date(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: str | Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: str | Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.floor(
        F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)) / 3600
    ).cast("int")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Return the whole seconds elapsed from `start` to a later `end`."""
    return F.call_function("div", micros_between(start, end), F.lit(1_000_000))


def add_seconds(timestamp: str | Column, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp. Unlike an interval, this is unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)
