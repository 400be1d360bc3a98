"""Helpers for timezone-naive timestamps (``TIMESTAMP_NTZ``), interpreted as UTC.

Only interval arithmetic and plain casts are used. ``unix_micros``, ``timestampdiff`` and
``date_format`` convert through the session time zone, which shifts timestamps that fall in a
daylight-saving gap.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, make_dt_interval, when

from buyerscope.functions.numeric import floor_div

SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1)
# Origin for day counts in business reports.
REFERENCE_DATE = datetime(2016, 1, 1, 0, 0, 1)

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def timestamp_literal(value: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in exact decimal seconds, or null if either is null."""
    return (end - start).cast("decimal(18,6)")


def delay_seconds(start: Column, end: Column) -> Column:
    """Return the signed delay in seconds from ``start`` to ``end``, or 0 if either is null."""
    return coalesce(seconds_between(start, end), lit(0))


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to Unix epoch seconds as a double; larger values are more recent."""
    return seconds_between(timestamp_literal(EPOCH), timestamp).cast("double")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp."""
    return timestamp_literal(EPOCH) + make_dt_interval(
        secs=seconds.cast("decimal(18,6)")
    )


def mean_timestamp(seconds: Column, weight: Column | int = 1) -> Column:
    """Aggregate epoch seconds into their weighted mean timestamp, rounded down to the second."""
    total = F.sum(seconds.cast("decimal(18,6)") * weight)
    return from_epoch_seconds(
        floor_div(total, F.sum(when(seconds.isNotNull(), weight)))
    )


def whole_days(seconds: Column) -> Column:
    """Convert seconds to days, rounding down: minus one hour becomes -1."""
    return floor_div(seconds, SECONDS_PER_DAY)


def days_since(timestamp: Column, origin: datetime = REFERENCE_DATE) -> Column:
    """Return the number of days from ``origin`` to the timestamp, rounded down."""
    return whole_days(seconds_between(timestamp_literal(origin), timestamp))


def shift_days(timestamp: Column, days: Column | int) -> Column:
    """Shift a timestamp by a number of 24-hour days, backwards if negative."""
    return timestamp + make_dt_interval(lit(days))


def parse_timestamp(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd``; return null for anything else."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
