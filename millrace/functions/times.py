"""Timestamp conversions that are independent of the session time zone.

Tables store UTC wall-clock times (``timestamp_ntz``), while watermarks require instants
(``timestamp``). A plain cast between the two would apply the session time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_ZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def utc_literal(dt: datetime) -> Column:
    """Convert ``dt`` to a UTC ``timestamp_ntz`` literal. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def to_utc(instant: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), utc_literal(datetime(1970, 1, 1))
    )


def to_instant(utc_time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``."""
    return timestamp_seconds(
        seconds_between(utc_literal(datetime(1970, 1, 1)), utc_time)
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a ``timestamp``."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two ``timestamp_ntz`` values, as a decimal."""
    return (end - start).cast("decimal(18,6)")


def parse_instant(text: Column, lenient: bool = False) -> Column:
    """Parse an ISO-8601 string as a ``timestamp``, defaulting to UTC. Return null if invalid.

    With ``lenient``, a space may replace the ``T`` and a date-only value is parsed as midnight.
    """
    datetime_pattern = f"^{_DATE_PATTERN}{'[T ]' if lenient else 'T'}{_TIME_PATTERN}"
    zoned_text = when(text.rlike(rf"{datetime_pattern}{_ZONE_PATTERN}\z"), text).when(
        text.rlike(rf"{datetime_pattern}\z"), concat(text, lit("Z"))
    )
    if lenient:
        zoned_text = zoned_text.when(
            text.rlike(rf"^{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z"))
        )
    return zoned_text.try_cast("timestamp")
