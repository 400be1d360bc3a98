"""Report formatting that is independent of locale and time zone. Nulls are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, format_number, lit


def as_number(value: Column, decimals: int = 2) -> Column:
    """Format a number as ``1,234.50``, using half-even rounding.

    Casting to decimal first removes floating-point error, so a mean of exactly 1.015 is a tie.
    """
    return format_number(bround(value.cast("decimal(38,11)"), decimals), decimals)


def as_whole_number(value: Column) -> Column:
    """Format a number without decimals, e.g. ``12,345``."""
    return as_number(value, 0)


def as_percentage(fraction: Column) -> Column:
    """Format a fraction as a percentage, e.g. ``7.50%``."""
    return concat(as_number(fraction * 100), lit("%"))


def as_date(timestamp: Column) -> Column:
    """Format a timestamp as an ISO date, e.g. ``2018-03-09``."""
    return timestamp.cast("date").cast("string")
