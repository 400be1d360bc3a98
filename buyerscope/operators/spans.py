"""Helpers for rows that belong to a range of consecutive groups.

One example is a customer between two purchases. The group column of such a row holds a range
(a span) instead of a single group ID, so group-independent work runs once per row, however many
groups share it.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit, struct
from pyspark.sql.types import StructType


def span(first: Column, last: Column) -> Column:
    """Build a struct column for the group range from ``first`` to ``last``, inclusive."""
    return struct(first.alias("first"), last.alias("last"))


def has_group_ranges(df: DataFrame, group_col: str) -> bool:
    """Return whether ``group_col`` holds group ranges rather than single group IDs."""
    return isinstance(df.schema[group_col].dataType, StructType)


def clip_group_ranges(
    df: DataFrame, group_col: str, group_ids: Collection[int]
) -> DataFrame:
    """Clip each range to the min and max of ``group_ids``, dropping rows with no overlap."""
    first = col(group_col)["first"]
    last = col(group_col)["last"]
    low = min(group_ids)
    high = max(group_ids)
    clipped = span(greatest(first, lit(low)), least(last, lit(high)))
    return df.filter((first <= high) & (last >= low)).withColumn(group_col, clipped)


def explode_group_ranges(df: DataFrame, group_col: str) -> DataFrame:
    """Explode each range into one row per group ID. No-op if the column already holds IDs."""
    if not has_group_ranges(df, group_col):
        return df
    return df.withColumn(
        group_col,
        expr(f"explode(sequence(`{group_col}`.first, `{group_col}`.last, 1))"),
    )
