"""Timestamp parsing and UTC date part extraction, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    length,
    lit,
    pmod,
    regexp_extract,
    rpad,
    substring,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_STRICT_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"
_LENIENT_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.(\d+))?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
_SECONDS_PER_DAY = 86_400
_SATURDAY = 5


def _as_utc(naive_timestamp: Column) -> Column:
    return concat(naive_timestamp, lit("Z")).try_cast("timestamp")


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss`` followed by ``Z``, ``+hh:mm`` or ``-hh:mm``. Return null for any other input."""
    # Apply the UTC offset manually because Spark's parser only supports offsets up to 18 hours.
    sign = when(substring(text, 20, 1) == "-", -1).otherwise(1)
    offset_minutes = substring(text, 21, 2).try_cast("int") * 60 + substring(
        text, 24, 2
    ).try_cast("int")
    shifted = timestamp_seconds(
        unix_seconds(_as_utc(substring(text, 1, 19))) - sign * offset_minutes * 60
    )
    parsed = when(text.endswith("Z"), text.try_cast("timestamp")).otherwise(shifted)
    return when(text.rlike(_STRICT_TIMESTAMP_PATTERN), parsed)


def parse_timestamp_lenient(text: Column) -> Column:
    """Parse like ``parse_timestamp``, but also accept date-only values, a space separator and fractional seconds.

    Fractional seconds are truncated to microseconds. Values without a time zone are treated as UTC.
    """
    fraction, zone = (
        regexp_extract(text, _LENIENT_TIMESTAMP_PATTERN, group) for group in (1, 2)
    )
    time_part = when(length(text) > 10, substring(text, 12, 8)).otherwise("00:00:00")
    normalized = concat(
        substring(text, 1, 10),
        lit("T"),
        time_part,
        when(zone == "", "Z").otherwise(zone),
    )
    micros = unix_micros(parse_timestamp(normalized)) + rpad(fraction, 6, "0").try_cast(
        "int"
    )
    return when(text.rlike(_LENIENT_TIMESTAMP_PATTERN), timestamp_micros(micros))


def coerce_timestamp(
    value: Column, data_type: DataType, lenient: bool = False
) -> Column:
    """Convert a column of any type to a timestamp. ``TimestampNTZType`` values are treated as UTC."""
    if isinstance(data_type, TimestampType):
        return value
    if isinstance(data_type, TimestampNTZType):
        return _as_utc(value.cast("string"))
    return (parse_timestamp_lenient if lenient else parse_timestamp)(
        value.cast("string")
    )


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def utc_weekday(timestamp: Column) -> Column:
    """Return the day of the week in UTC, from 0 (Monday) to 6 (Sunday)."""
    return weekday(utc_date(timestamp))


def utc_hour(timestamp: Column) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return (pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def is_utc_weekend(timestamp: Column) -> Column:
    """Return true if the timestamp falls on a Saturday or Sunday in UTC."""
    return utc_weekday(timestamp) >= _SATURDAY
