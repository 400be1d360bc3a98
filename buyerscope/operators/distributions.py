"""Exact quartiles, box plots and histograms for groups of any size.

Inputs are long-format DataFrames with non-null ``by`` columns and a non-null ``value`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
)

from buyerscope.operators.joins import join_lookup, materialize_for_stats
from buyerscope.operators.ordering import add_running_total

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
BINS = 50
# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_FACTOR = 1.5


def _cumulative_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each distinct value with its count (``copies``) and cumulative count (``up_to``)."""
    counts = df.groupBy(*by, "value").agg(count("*").alias("copies"))
    return add_running_total(counts, by, ["value"], col("copies"), "up_to")


def _interpolate_quartiles(
    cumulative: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    mean = expr(
        "if(min(value) = max(value), min(value), sum(value * copies) / sum(copies))"
    )
    group_stats = materialize_for_stats(
        cumulative.groupBy(*by).agg(
            F.sum("copies").alias("nb_values"), mean.alias("mean")
        )
    )

    def interpolate(name: str, quantile: float) -> Column:
        rank = f"{quantile} * (nb_values - 1)"
        lower = f"min(value) filter (where up_to > floor({rank}))"
        upper = f"min(value) filter (where up_to > ceil({rank}))"
        return expr(f"{lower} + ({upper} - {lower}) * ({rank} % 1)").alias(name)

    return (
        join_lookup(cumulative, group_stats, by, ["value"], "inner")
        .groupBy(*by, "nb_values")
        .agg(
            *(interpolate(name, quantile) for name, quantile in QUARTILES.items()),
            *extra_aggs,
        )
    )


def exact_quartiles(df: DataFrame, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Compute ``nb_values`` and linearly interpolated ``q1``, ``median`` and ``q3`` per group.

    Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This
    function instead counts them, sorts them across partitions and looks up the required ranks in
    the cumulative counts. ``extra_aggs`` can reference each distinct ``value``, its count
    (``copies``) and its group's ``mean``.
    """
    return _interpolate_quartiles(_cumulative_counts(df, by), by, *extra_aggs)


def approx_quartiles(
    df: DataFrame, by: Sequence[str], accuracy: int = 2_000
) -> DataFrame:
    """Estimate quartiles from mergeable sketches, with a rank error of at most ``1 / accuracy``."""
    estimate = percentile_approx(
        col("value").cast("double"), [*QUARTILES.values()], accuracy
    )
    return (
        df.groupBy(*by)
        .agg(count("*").alias("nb_values"), estimate.alias("q"))
        .selectExpr(
            *by, "nb_values", *(f"q[{i}] as {name}" for i, name in enumerate(QUARTILES))
        )
    )


def box_stats(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count per group.

    Decimals are cast to double only at the end, so a value exactly on a fence is not an outlier.
    """
    cumulative = _cumulative_counts(df, by)
    quartiles = materialize_for_stats(_interpolate_quartiles(cumulative, by))
    fence_offset = f"{WHISKER_IQR_FACTOR} * (q3 - q1)"
    within_fences = f"value between q1 - {fence_offset} and q3 + {fence_offset}"
    stats = (
        join_lookup(cumulative.drop("up_to"), quartiles, by, ["value"], "inner")
        .groupBy(*quartiles.columns)
        .agg(
            expr(
                f"least(q1, min(value) filter (where {within_fences})) as whisker_low"
            ),
            expr(
                f"greatest(q3, max(value) filter (where {within_fences})) as whisker_high"
            ),
            expr(f"sum(if({within_fences}, 0, copies)) as nb_outliers"),
        )
    )
    stat_columns = [*QUARTILES, "whisker_low", "whisker_high"]
    return stats.withColumns({name: col(name).cast("double") for name in stat_columns})


def value_range(value: Column | str) -> tuple[Column, Column]:
    """Return min and max aggregates for histogram bounds, each padded by 0.5 if they are equal."""
    low = F.min(value).cast("double")
    high = F.max(value).cast("double")
    margin = when(low == high, 0.5).otherwise(0.0)
    return low - margin, high + margin


def group_value_ranges(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``low`` and ``high`` histogram bounds of each group."""
    low, high = value_range("value")
    return df.groupBy(*by).agg(low.alias("low"), high.alias("high"))


def bin_index(value: Column, low: Column, high: Column, bins: int = BINS) -> Column:
    """Return the 0-based equal-width bin, or null if out of range. The last bin includes ``high``."""
    position = floor(bins * (value - low) / (high - low))
    return when(value.between(low, high), least(position, lit(bins - 1)).cast("int"))


def histogram(
    df: DataFrame, by: Sequence[str], bins: int = BINS, ranges: DataFrame | None = None
) -> DataFrame:
    """Compute edges, counts and densities of equal-width bins per group, including empty bins.

    ``ranges`` gives each group's ``low`` and ``high``; values outside them are not counted. By
    default the bounds come from each group's own values, which scans ``df`` twice.
    """
    ranges = materialize_for_stats(
        group_value_ranges(df, by) if ranges is None else ranges
    )
    bin_col = bin_index(col("value"), col("low"), col("high"), bins)
    counts = (
        join_lookup(df, ranges, by, ["value"], "inner")
        .groupBy(*by, bin_col.alias("bin"))
        .count()
        .filter("bin is not null")
        .groupBy(*by)
        .agg(
            expr("map_from_entries(collect_list(struct(bin, count))) as counts"),
            F.sum("count").alias("total"),
        )
    )
    return (
        ranges.join(counts, list(by), "left")
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .withColumn("nb_values", expr("coalesce(try_element_at(counts, bin), 0)"))
        .selectExpr(
            *by,
            "bin",
            f"low + bin * (high - low) / {bins} as bin_low",
            f"low + (bin + 1) * (high - low) / {bins} as bin_high",
            "nb_values",
            f"try_divide(nb_values, total * (high - low) / {bins}) as density",
        )
    )
