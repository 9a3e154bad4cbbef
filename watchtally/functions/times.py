"""Strict time parsing. Timestamps are timezone-naive UTC, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_add,
    try_add,
    try_multiply,
    when,
)

MINUTE_S = 60
HOUR_S = 60 * MINUTE_S
DAY_S = 24 * HOUR_S

# Casts accept many looser formats, so validate the exact format first. Year 0000 is invalid.
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _epoch() -> Column:
    return lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def strict_date(text: Column) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format, returning null if invalid."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def strict_epoch_seconds(text: Column) -> Column:
    """Parse a timestamp in exactly ``yyyy-MM-dd HH:mm:ss`` format to epoch seconds, returning null if invalid."""
    return epoch_seconds(
        when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to whole seconds since the Unix epoch."""
    return (timestamp - _epoch()).cast("long")


def timestamp_from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ``."""
    return timestamp_add("SECOND", seconds, _epoch())


def format_epoch_seconds(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return timestamp_from_epoch(seconds).cast("string")


def period_index(seconds: Column, length_s: int) -> Column:
    """Bucket epoch seconds into periods of ``length_s`` seconds, such as hours or days, indexed from the epoch."""
    return floor(seconds / length_s)


def date_from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return date_from_unix_date(period_index(seconds, DAY_S).cast("int"))


def end_seconds(start_s: Column, minutes: Column) -> Column:
    """Add ``minutes`` to a start time in epoch seconds, returning null for a null input or on overflow."""
    return try_add(start_s, try_multiply(minutes, lit(MINUTE_S)))
