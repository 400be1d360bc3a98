"""Clustering input and the aggregations shared by all centroid-based algorithms.

Points belong to numbered groups, such as snapshots or feature sets. Groups are independent, but
one Spark job processes them all, so fitting many models takes as many passes as fitting one.
A site is a reference point, such as a candidate centroid, to which points are assigned.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from buyerscope.functions.geometry import squared_distance_to
from buyerscope.operators.batches import (
    BLOCK_ROWS,
    Batches,
    SiteSelector,
    Labeller,
    as_matrix,
    coalesce_batches,
    map_batches,
    nearest_site,
    group_indices_by_value,
    sum_by_label,
    with_computed_columns,
)
from buyerscope.sources.schemas import INT, build_schema

GROUP = "group"
CLUSTER = "cluster"
NOISE = -1

# A group ID and the sites (one per row) to assign the group's points to.
AssignmentRequest = tuple[int, np.ndarray]
# Yields the ID and points (one per row) of each group in a record batch.
BatchUnpacker = Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]]


@dataclass(frozen=True)
class Points:
    """Rows with a ``group`` ID, a key unique within the group, and non-null double coordinates."""

    rows: DataFrame
    key: str
    coordinates: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        coordinates: Sequence[str],
        group_col: str | None = None,
    ) -> Points:
        """Create points from a DataFrame, all in group 0 unless ``group_col`` is given."""
        group_id = col(group_col) if group_col else lit(0)
        return cls(df.withColumn(GROUP, group_id.cast("long")), key, tuple(coordinates))

    @classmethod
    def in_spaces(
        cls,
        df: DataFrame,
        key: str,
        feature_sets: Sequence[Sequence[str]],
        label_cols: Sequence[str] = (),
    ) -> Points:
        """Create one group per feature set, with the matching ``label_cols`` entry as ``cluster``.

        Smaller feature sets are zero-padded, which does not affect distances.
        """
        coordinates = [f"x{i}" for i in range(max(map(len, feature_sets)))]
        select_exprs = []
        for i, coordinate in enumerate(coordinates):
            groups_by_source: dict[str, list[str]] = {}
            for group_id, features in enumerate(feature_sets):
                source = f"double(`{features[i]}`)" if i < len(features) else "0D"
                groups_by_source.setdefault(source, []).append(str(group_id))
            expr, *other_sources = groups_by_source
            for source in other_sources:
                expr = f"if(_number in ({', '.join(groups_by_source[source])}), {source}, {expr})"
            select_exprs.append(f"{expr} as {coordinate}")
        labels_sql = ", ".join(
            [f"`{name}`" for name in label_cols] or ["0"] * len(feature_sets)
        )
        exploded = df.selectExpr(
            "*", f"posexplode(array({labels_sql})) as (_number, _label)"
        )
        select_exprs += [f"bigint(_number) as `{GROUP}`", f"_label as {CLUSTER}"]
        return cls(exploded.selectExpr(key, *select_exprs), key, tuple(coordinates))

    def rows_of(self, groups: Iterable[int]) -> DataFrame:
        """Return the rows that belong to the given groups."""
        return self.rows.filter(f"`{GROUP}` in ({', '.join(map(str, groups))})")

    def packed(self, groups: Collection[int]) -> tuple[DataFrame, BatchUnpacker]:
        """Return the task input for the given groups and a function that unpacks its batches."""
        coordinates = self.coordinates

        def unpack(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            matrix = as_matrix(batch, coordinates)
            return (
                (group, matrix[indices])
                for group, indices in group_indices_by_value(batch[GROUP])
            )

        return self.rows_of(groups).select(GROUP, *dict.fromkeys(coordinates)), unpack

    def regrouped(self, group_id: Column) -> Points:
        """Return the same points with the group column replaced by ``group_id``."""
        return replace(self, rows=self.rows.withColumn(GROUP, group_id.cast("long")))


class Moments(NamedTuple):
    """A group's size, mean, and sum of squared distances to the mean."""

    size: int
    mean: np.ndarray
    squares: float


def compute_group_moments(points: Points) -> dict[int, Moments]:
    """Compute the moments of each non-empty group in one pass."""
    means_sql = ", ".join(f"avg(`{x}`)" for x in points.coordinates)
    variance_sql = " + ".join(f"var_pop(`{x}`)" for x in points.coordinates)
    summary = points.rows.groupBy(GROUP).agg(
        count("*"),
        F.expr(f"array({means_sql})"),
        F.expr(f"count(*) * ({variance_sql})"),
    )
    rows = sorted(summary.collect())
    return {
        group: Moments(size, np.array(mean), sum_squares)
        for group, size, mean, sum_squares in rows
    }


class ClusterStats(NamedTuple):
    """Statistics of the points assigned to each site, with one array row per site."""

    sites: np.ndarray
    weights: np.ndarray
    # The mean of the assigned points, or the site itself if the cluster is empty.
    centres: np.ndarray
    # The sum of squared distances from the assigned points to the site.
    costs: np.ndarray
    # The assigned point farthest from the site, and its squared distance.
    farthest: np.ndarray
    reach: np.ndarray

    @property
    def squares(self) -> np.ndarray:
        """The within-cluster sum of squares, measured from each cluster's mean."""
        squared_offsets = ((self.centres - self.sites) ** 2).sum(axis=1)
        return np.maximum(self.costs - self.weights * squared_offsets, 0.0)

    def occupied(self) -> ClusterStats:
        """Return the statistics of the non-empty clusters only."""
        return ClusterStats(*(values[self.weights > 0] for values in self))


def _aggregate_by_centre(
    vectors: np.ndarray, sites: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Aggregate points by assigned site, skipping sites without points.

    Return the site indices, counts, costs, maximum squared distances, coordinate sums and
    coordinates of the farthest points.
    """
    offsets = vectors - sites.take(labels, axis=0)
    costs = np.einsum("ij,ij->i", offsets, offsets)
    counts = np.bincount(labels)
    max_costs = np.zeros(len(counts))
    farthest_indices = np.zeros(len(counts), dtype=np.intp)
    np.maximum.at(max_costs, labels, costs)
    candidate_indices = np.flatnonzero(costs == max_costs[labels])
    np.maximum.at(farthest_indices, labels[candidate_indices], candidate_indices)
    site_indices = np.flatnonzero(counts)
    sums = sum_by_label(labels, vectors, len(counts))[site_indices]
    scalar_stats = (
        counts[site_indices].astype(float),
        np.bincount(labels, costs)[site_indices],
        max_costs[site_indices],
    )
    return [
        site_indices,
        *scalar_stats,
        *sums.T,
        *vectors[farthest_indices[site_indices]].T,
    ]


def _compute_partial_stats(
    points: Points, requests: Sequence[AssignmentRequest], site_selector: SiteSelector
) -> DataFrame:
    """Compute partial aggregates per batch and ``site``, so tasks emit no per-point rows.

    Sites are numbered consecutively across all requests. The batch size shrinks as the maximum
    number of requests per group grows.
    """
    site_offsets = accumulate((len(sites) for _, sites in requests), initial=0)
    requests_by_group: dict[int, list[tuple[int, np.ndarray]]] = {}
    for offset, (group, sites) in zip(site_offsets, requests):
        requests_by_group.setdefault(group, []).append((offset, sites))
    batch_size = BLOCK_ROWS // max(map(len, requests_by_group.values()))
    dims = range(len(points.coordinates))
    stat_names = [
        "weight",
        "costs",
        "reach",
        *(f"{prefix}{i}" for prefix in ("sum", "far") for i in dims),
    ]
    input_df, unpack = points.packed(list(requests_by_group))

    def aggregate_batches(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, batch_size):
            for group, vectors in unpack(batch):
                for offset, sites in requests_by_group[group]:
                    labels = site_selector(vectors, sites).astype(np.intp)
                    site_indices, *stats = _aggregate_by_centre(vectors, sites, labels)
                    yield pa.record_batch(
                        [offset + site_indices, *stats], ["site", *stat_names]
                    )

    schema = ", ".join(["site long", *(f"{name} double" for name in stat_names)])
    return map_batches(input_df, aggregate_batches, schema)


def compute_cluster_stats(
    points: Points,
    requests: Sequence[AssignmentRequest],
    site_selector: SiteSelector = nearest_site,
) -> list[ClusterStats]:
    """Assign points to their nearest site and compute statistics for all requests in one pass.

    Tasks pre-aggregate per site, so the shuffle and the result scale with the number of sites
    rather than the number of points.
    """
    if not requests:
        return []
    dims = range(len(points.coordinates))
    mean_exprs = {f"mean{i}": f"sum(sum{i}) / sum(weight)" for i in dims}
    farthest_exprs = {f"far{i}": f"max_by(far{i}, reach)" for i in dims}
    scalar_exprs = {
        "weight": "sum(weight)",
        "costs": "sum(costs)",
        "reach": "max(reach)",
    }
    totals_sql = ", ".join(
        f"{expr} as {name}"
        for name, expr in (mean_exprs | farthest_exprs | scalar_exprs).items()
    )
    stats_table = (
        _compute_partial_stats(points, requests, site_selector)
        .groupBy("site")
        .agg(F.expr(f"struct({totals_sql}) as totals"))
        .select("site", "totals.*")
        .toArrow()
    )
    sites = np.concatenate([sites for _, sites in requests])
    site_indices = np.asarray(stats_table["site"])
    weights, costs, max_costs = np.zeros((3, len(sites)))
    weights[site_indices], costs[site_indices], max_costs[site_indices] = as_matrix(
        stats_table, scalar_exprs
    ).T
    centres, farthest = sites.copy(), sites.copy()
    centres[site_indices], farthest[site_indices] = as_matrix(
        stats_table, mean_exprs
    ), as_matrix(stats_table, farthest_exprs)
    # If all assigned points equal the site, use it as the mean to avoid floating-point error.
    centres[max_costs == 0] = sites[max_costs == 0]
    split_indices = np.cumsum([len(sites) for _, sites in requests])[:-1]
    all_stats = ClusterStats(sites, weights, centres, costs, farthest, max_costs)
    return [
        ClusterStats(*fields)
        for fields in zip(*(np.split(values, split_indices) for values in all_stats))
    ]


def label_points(
    df: DataFrame, labellers: Mapping[str, tuple[Sequence[str], Labeller]]
) -> DataFrame:
    """Add one label column per ``labellers`` entry by applying its labeller to its input columns.

    Use this for many sites or many models. ``assign_nearest_centre`` is faster for a single
    small model.
    """
    labeller_specs = list(labellers.values())

    def label_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            labeller(as_matrix(batch, columns)).astype(np.int32)
            for columns, labeller in labeller_specs
        ]

    input_cols = [column for columns, _ in labeller_specs for column in columns]
    return with_computed_columns(
        df, input_cols, label_batch, build_schema(**dict.fromkeys(labellers, INT))
    )


def assign_nearest_centre(
    df: DataFrame, coordinates: Sequence[str], centres: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the nearest centre's index as ``cluster`` (lowest on ties) and ``squared_distance``."""
    distances = array(*(squared_distance_to(coordinates, centre) for centre in centres))
    # Keep this non-nullable, or Spark copies the expression into a null check before every join.
    cluster_sql = (
        "int(coalesce(array_position(_distances, array_min(_distances)), 0)) - 1"
    )
    return (
        df.withColumn(
            "_distances", distances if len(centres) else F.expr("array(double(null))")
        )
        .selectExpr(
            "*",
            f"{cluster_sql} as {CLUSTER}",
            "array_min(_distances) as squared_distance",
        )
        .drop("_distances")
    )
