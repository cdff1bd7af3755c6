"""Timestamp helpers. Timestamps are timezone-naive and interpreted as UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the datetime in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact, signed number of seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(20,6)")


def instant_to_ntz(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_literal(EPOCH) + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * F.unix_micros(instant)
