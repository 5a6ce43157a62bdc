"""Time arithmetic on microseconds since the epoch, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def epoch_micros(col: Column | str) -> Column:
    """A timestamp as microseconds since 1970-01-01 UTC."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def micros_to_ts(col: Column) -> Column:
    """Microseconds since the epoch back to a timestamp."""
    return F.timestamp_micros(col)


def grid_floor(micros: Column, step_micros: int) -> Column:
    """The largest multiple of ``step_micros`` at or below ``micros``."""
    return micros - F.pmod(micros, F.lit(step_micros))


def to_micros(value: str | datetime) -> int:
    """A UTC instant given as ISO text or a datetime, in microseconds since the epoch."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_literal(value: str | datetime) -> Column:
    """A UTC timestamp literal that does not depend on the session time zone."""
    return F.timestamp_micros(F.lit(to_micros(value)))
