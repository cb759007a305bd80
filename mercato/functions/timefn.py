"""Time expressions on timestamps without zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECONDS_PER_DAY = 86400
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_SECONDS = T.DayTimeIntervalType(T.DayTimeIntervalType.SECOND, T.DayTimeIntervalType.SECOND)


def floor_days(end: Column, start: Column) -> Column:
    """Whole days from ``start`` to ``end``, floored: -1 hour is -1, 23 hours is 0.

    Works on elapsed time of zone-less timestamps, so the session time zone
    never changes the result. Null when either end is null.
    """
    seconds = (end - start).cast(_SECONDS).cast(T.DecimalType(20, 6))
    return F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast(T.LongType())


def month_key(ts: Column) -> Column:
    """Calendar month of a zone-less timestamp as 'yyyy-MM'.

    Built from the year and month fields: formatting would pass the value
    through the session time zone and move times inside a daylight-saving
    gap."""
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def timestamp_text(ts: Column) -> Column:
    """A zone-less timestamp as 'yyyy-MM-dd HH:mm:ss' text, whatever the
    session time zone (fractional seconds follow when present)."""
    return ts.cast(T.StringType())


def timestamp_literal(text: str) -> Column:
    """A zone-less timestamp constant, such as '2017-01-01 00:00:00'."""
    return F.lit(text).cast(T.TimestampNTZType())


def parse_timestamp_text(text: Column, name: str = "value") -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text, with or without fractional seconds,
    into a timestamp without zone.

    Null or empty text gives null. Any other text, such as a year alone or a
    time with an offset, stops the job with an error naming the column, whatever the ANSI setting.
    """
    parsed = F.when(text.rlike(_TIMESTAMP_TEXT), text.try_cast(T.TimestampNTZType()))
    bad = F.raise_error(F.concat(F.lit(f"malformed timestamp in {name}: "), text))
    return (
        F.when(text.isNull() | (text == F.lit("")), F.lit(None).cast(T.TimestampNTZType()))
        .when(parsed.isNull(), bad.cast(T.TimestampNTZType()))
        .otherwise(parsed)
    )
