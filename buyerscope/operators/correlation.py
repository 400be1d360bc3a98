"""Pearson correlations with pairwise handling of nulls."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from buyerscope.operators.batches import Batches, as_matrix, map_batches
from buyerscope.sources.literals import create_local_df

Moments = dict[str, np.ndarray]


def _compute_moments(values: np.ndarray) -> Moments:
    """Return moment matrices whose entry (a, b) describes column a where b is also non-null."""
    nb_columns = values.shape[1]
    moments = {
        name: np.zeros((nb_columns, nb_columns))
        for name in ("n", "mean", "squares", "products")
    }
    moments |= {
        "low": np.full((nb_columns, nb_columns), np.inf),
        "high": np.full((nb_columns, nb_columns), -np.inf),
    }
    not_null = ~np.isnan(values)
    # Columns from the same source table often share a null mask, so process them together.
    columns_by_mask: dict[bytes, list[int]] = {}
    for column in np.flatnonzero(not_null.any(axis=0)):
        columns_by_mask.setdefault(not_null[:, column].tobytes(), []).append(column)
    for column_group in columns_by_mask.values():
        row_mask = not_null[:, column_group[0]]
        subset = values[row_mask]
        valid = not_null[row_mask]
        count = valid.sum(axis=0)
        mean = np.nansum(subset, axis=0) / np.maximum(count, 1)
        centred = np.where(valid, subset - mean, 0.0)
        moments["n"][:, column_group] = count[:, None]
        moments["mean"][:, column_group] = mean[:, None]
        moments["squares"][:, column_group] = (centred**2).sum(axis=0)[:, None]
        moments["products"][:, column_group] = centred.T @ centred[:, column_group]
        moments["low"][:, column_group] = np.where(valid, subset, np.inf).min(axis=0)[
            :, None
        ]
        moments["high"][:, column_group] = np.where(valid, subset, -np.inf).max(axis=0)[
            :, None
        ]
    return moments


def _merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    count = left["n"] + right["n"]
    weight = right["n"] / np.maximum(count, 1)
    delta = right["mean"] - left["mean"]
    return {
        "n": count,
        "mean": left["mean"] + weight * delta,
        "squares": left["squares"] + right["squares"] + left["n"] * weight * delta**2,
        "products": left["products"]
        + right["products"]
        + left["n"] * weight * delta * delta.T,
        "low": np.minimum(left["low"], right["low"]),
        "high": np.maximum(left["high"], right["high"]),
    }


def _partition_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of moments per partition and unordered pair of columns."""
    column_stats = ("mean", "squares", "low", "high")

    def aggregate_partition(batches: Batches) -> Batches:
        total = _compute_moments(np.empty((0, len(columns))))
        for batch in batches:
            total = _merge_moments(total, _compute_moments(as_matrix(batch, columns)))
        a, b = np.triu_indices(len(columns))
        yield pa.record_batch(
            {"a": a, "b": b, "n": total["n"][a, b], "products": total["products"][a, b]}
            | {f"{name}_a": total[name][a, b] for name in column_stats}
            | {f"{name}_b": total[name][b, a] for name in column_stats}
        )

    numeric_df = df.selectExpr(
        *(f"cast(`{name}` as double) as `{name}`" for name in columns)
    )
    stats_ddl = ", ".join(
        f"{name}_{side} double" for side in "ab" for name in column_stats
    )
    return map_batches(
        numeric_df,
        aggregate_partition,
        f"a long, b long, n double, products double, {stats_ddl}",
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for every ordered pair of columns, over rows where both are non-null.

    The result is null if either column is constant on those rows. A single scan computes centred
    moments per partition, so large offsets do not reduce precision. Hundreds of ``corr``
    aggregates would exceed codegen limits, and MLlib's matrix cannot skip nulls pairwise.
    """
    pair_window = Window.partitionBy("a", "b")

    def mean_shift(mean_col: str):
        return col(mean_col) - F.sum(col("n") * col(mean_col)).over(
            pair_window
        ) / F.sum("n").over(pair_window)

    pearson_sql = """try_divide(
        sum(products + n * shift_a * shift_b),
        sqrt(sum(squares_a + n * shift_a * shift_a) * sum(squares_b + n * shift_b * shift_b)))"""
    both_vary = expr("min(low_a) < max(high_a) and min(low_b) < max(high_b)")
    correlation = when(
        both_vary, expr(f"if(a = b, 1D, greatest(-1D, least(1D, {pearson_sql})))")
    )
    merged = (
        _partition_moments(df, columns)
        .filter("n > 0")
        .withColumns({"shift_a": mean_shift("mean_a"), "shift_b": mean_shift("mean_b")})
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n"), correlation.alias("correlation"))
    )
    column_pairs = create_local_df(
        df.sparkSession,
        [
            (min(i, j), max(i, j), column_a, column_b)
            for i, column_a in enumerate(columns)
            for j, column_b in enumerate(columns)
        ],
        "a long, b long, column_a string, column_b string",
    )
    return column_pairs.join(merged, ["a", "b"], "left").selectExpr(
        "column_a", "column_b", "bigint(coalesce(n, 0)) as nb_pairs", "correlation"
    )
