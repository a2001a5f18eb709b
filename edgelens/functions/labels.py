"""Time conversions and UTC text labels.

Labels are formatted in the session time zone, which the jobs pin to UTC
(see ``edgelens.runtime.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_LABEL = "yyyyMMddHH"
MINUTE_LABEL = "yyyyMMddHHmm"

# Epoch seconds of 10000-01-01T00:00:00Z: record times at or past it are invalid.
MAX_EPOCH_SECONDS = 253402300800


def time_label(ts: Column, pattern: str = HOUR_LABEL) -> Column:
    """Text of a time by a date pattern, such as one value per hour, day or month."""
    return F.date_format(ts, pattern)


def hour_label(ts: Column) -> Column:
    return F.date_format(ts, HOUR_LABEL)


def minute_label(ts: Column) -> Column:
    return F.date_format(ts, MINUTE_LABEL)


def event_time(epoch_seconds: Column) -> Column:
    """Epoch seconds (double) -> timestamp truncated to the whole second.

    Null for null, negative or out-of-range input, so a dirty record can never
    fail an ANSI-mode cast.
    """
    valid = (epoch_seconds >= 0) & (epoch_seconds < MAX_EPOCH_SECONDS)
    return F.when(valid, F.timestamp_seconds(F.floor(epoch_seconds)))


def epoch_millis(epoch_seconds: Column) -> Column:
    """floor(seconds x 1000) as bigint, for valid record times only."""
    valid = (epoch_seconds >= 0) & (epoch_seconds < MAX_EPOCH_SECONDS)
    return F.when(valid, F.floor(epoch_seconds * 1000))


def floor_hour(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def floor_minute(ts: Column) -> Column:
    return F.date_trunc("minute", ts)
