"""Helpers for processing Arrow batches with NumPy inside Spark tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

import buyerscope

Batches = Iterator[pa.RecordBatch]
# Assigns a label to each row of a matrix.
Labeller = Callable[[np.ndarray], np.ndarray]
# Maps each point (first argument) to the index of a site, or reference point (second argument).
SiteSelector = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Rows a task processes at a time. Large enough to give each of many interleaved groups some rows.
BLOCK_ROWS = 200_000
# Distance matrix entries computed at a time, sized to fit in the CPU cache.
MAX_MATRIX_ENTRIES = 100_000
# Up to this many sites, distances use coordinate differences and match Spark's bit for bit.
FEW_SITES_THRESHOLD = 32
# Above this many sites, ``close_site`` uses a two-level approximate search.
MANY_SITES_THRESHOLD = 512


def register_pickle_by_value() -> None:
    """Pickle this package by value, so that it does not have to be installed on executors.

    Task closures should therefore capture plain arrays rather than the models they came from.
    """
    cloudpickle.register_pickle_by_value(buyerscope)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition with ``mapInArrow``."""
    register_pickle_by_value()
    return df.mapInArrow(func, schema)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], block_rows: int = BLOCK_ROWS
) -> Batches:
    """Concatenate batches into blocks of about ``block_rows`` rows."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= block_rows:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def with_computed_columns(
    df: DataFrame,
    input_cols: Iterable[str],
    compute: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    output_schema: StructType,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the columns in ``output_schema`` by applying ``compute`` to blocks of ``input_cols``.

    A scalar UDF transfers only the input columns, at a third of the per-row cost of ``mapInArrow``.
    """
    input_cols, output_cols = list(dict.fromkeys(input_cols)), output_schema.names

    def compute_columns(udf_args: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        array_lists = (
            list(arrays) if len(input_cols) > 1 else [arrays] for arrays in udf_args
        )
        batches = (pa.record_batch(arrays, input_cols) for arrays in array_lists)
        for block in coalesce_batches(batches, block_rows):
            yield pa.StructArray.from_arrays(list(compute(block)), output_cols)

    register_pickle_by_value()
    computed = arrow_udf(compute_columns, output_schema)(*input_cols)
    return (
        df.withColumn("_computed", computed)
        .selectExpr("*", "_computed.*")
        .drop("_computed")
    )


def as_matrix(batch: pa.RecordBatch | pa.Table, columns: Iterable[str]) -> np.ndarray:
    """Stack double columns into a matrix with one row per record. Nulls become NaN."""
    return np.column_stack([np.asarray(batch[name]) for name in columns])


def group_indices_by_value(
    values: np.ndarray | pa.Array,
) -> Iterator[tuple[int, np.ndarray]]:
    """Return a ``(value, indices)`` pair for each distinct value of an integer array."""
    values = np.asarray(values)
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return zip(unique_values.tolist(), np.split(order, starts[1:]))


def row_slices(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Return row slices that split a matrix into chunks of about ``MAX_MATRIX_ENTRIES`` entries."""
    step = max(1, MAX_MATRIX_ENTRIES // num_columns)
    return (slice(start, start + step) for start in range(0, num_rows, step))


def squared_distances(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point (rows) to each site (columns).

    Rounding errors can produce slightly negative values.
    """
    if len(sites) <= FEW_SITES_THRESHOLD:
        return sum(
            (site[:, None] - x) ** 2 for x, site in zip(points.T.copy(), sites.T)
        ).T
    left = np.column_stack(
        [points, np.einsum("ij,ij->i", points, points), np.ones(len(points))]
    )
    right = np.vstack(
        [-2 * sites.T, np.ones(len(sites)), np.einsum("ij,ij->i", sites, sites)]
    )
    return left @ right


def nearest_site(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest site, breaking ties by lowest index."""
    nearest = np.empty(len(points), dtype=np.int32)
    for rows in row_slices(len(points), len(sites)):
        nearest[rows] = squared_distances(points[rows], sites).argmin(axis=1)
    return nearest


def close_site(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Return the index of each point's approximate nearest site, in O(sqrt(sites)) time per point.

    Points and sites are bucketed by nearest pivot and compared only within a bucket, which nearly
    always finds the exact nearest site. Each result is independent of the other points, and a
    point that equals a site is assigned to that site.
    """
    if len(sites) <= MANY_SITES_THRESHOLD:
        return nearest_site(points, sites)
    pivots = sites[:: math.isqrt(len(sites))]
    used_pivots, site_to_pivot = np.unique(
        nearest_site(sites, pivots), return_inverse=True
    )
    assignments = np.empty(len(points), dtype=np.int32)
    for pivot, rows in group_indices_by_value(
        nearest_site(points, pivots[used_pivots])
    ):
        candidates = np.flatnonzero(site_to_pivot == pivot)
        assignments[rows] = candidates[nearest_site(points[rows], sites[candidates])]
    return assignments


def sum_by_label(labels: np.ndarray, values: np.ndarray, num_labels: int) -> np.ndarray:
    """Sum the rows of ``values``, grouped by label."""
    return np.column_stack(
        [np.bincount(labels, column, num_labels) for column in values.T]
    )
