"""Linear-time approximation of the Euclidean silhouette with a guaranteed error bound.

The exact score compares all pairs of points. MLlib's evaluator avoids that only by using squared
distances, which is a different metric. Here each cluster is summarised as micro-clusters. The
mean distance from a point to the members of a micro-cluster is at least the distance to its centre
and at most the root mean square distance to its members. Those bounds give every estimate its
``error_bound``, and the micro-clusters are refined until it is within tolerance.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from buyerscope.operators.batches import (
    as_matrix,
    row_slices,
    group_indices_by_value,
    squared_distances,
    with_computed_columns,
)
from buyerscope.operators.clusterings import Clusterings
from buyerscope.operators.points import CLUSTER, GROUP, ClusterStats
from buyerscope.sources.schemas import DOUBLE, build_schema
from buyerscope.sources.storage import IterationCheckpoint, materialize

# Interpolation weight between the bounds. Only variance orthogonal to the point-to-centre direction
# adds to the mean distance, which is two of three dimensions in a spherical micro-cluster.
UPPER_BOUND_WEIGHT = 2 / 3
# The lower bound, estimate and upper bound of a point's mean distance to its own cluster, followed
# by the same three for the nearest other cluster.
_DISTANCE_COLUMNS = [
    f"_{to}_{kind}" for to in ("own", "other") for kind in ("low", "mid", "high")
]

# The weights, centres and variances of a cluster's micro-clusters.
MicroClusterArrays = tuple[np.ndarray, np.ndarray, np.ndarray]


class ClusteringSummary(NamedTuple):
    """Statistics for a subset of a clustering's clusters, with fields aligned to ``labels``."""

    labels: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    parts: list[MicroClusterArrays]

    @classmethod
    def of(cls, clusters: Mapping[int, MicroClusterArrays]) -> ClusteringSummary:
        """Build a summary from the micro-clusters of each label."""
        moments = []
        for weights, centres, variances in clusters.values():
            mean = weights @ centres / weights.sum()
            variance = (
                weights
                @ (variances + ((centres - mean) ** 2).sum(axis=1))
                / weights.sum()
            )
            moments.append((weights.sum(), mean, variance))
        return cls(
            np.array(list(clusters)),
            *map(np.array, zip(*moments)),
            list(clusters.values()),
        )


def _estimate_distance_sums(
    points: np.ndarray, cluster: MicroClusterArrays
) -> np.ndarray:
    """Estimate the sum of distances from each point to the members of one cluster.

    Returns three rows: the lower bound, the estimate and the upper bound.
    """
    weights, centres, variances = cluster
    low, high = np.empty((2, len(points)))
    for rows in row_slices(len(points), len(centres)):
        sq_distances = np.abs(squared_distances(points[rows], centres))
        low[rows] = np.sqrt(sq_distances) @ weights
        sq_distances += variances
        high[rows] = np.sqrt(sq_distances, out=sq_distances) @ weights
    return np.array([low, low + UPPER_BOUND_WEIGHT * (high - low), high])


def _estimate_nearest_cluster_distances(
    members: np.ndarray, candidates: np.ndarray, summary: ClusteringSummary
) -> np.ndarray:
    """Estimate and bound each member's mean distance to the nearest candidate cluster.

    A cluster cannot be the nearest if the distance to its mean exceeds the root mean square
    distance to another. This prunes most candidates for all members at once, then more per member.
    """
    centre = members.mean(axis=0)
    radius = np.linalg.norm(members - centre, axis=1).max()
    centre_distances = np.linalg.norm(summary.means[candidates] - centre, axis=1)
    upper_bound = np.sqrt(
        (centre_distances + radius) ** 2 + summary.variances[candidates]
    ).min()
    candidates = candidates[centre_distances - radius <= upper_bound]
    nearest = np.full((3, len(members)), np.inf)
    for chunk in row_slices(len(members), min(len(candidates), 100)):
        sq_distances = squared_distances(members[chunk], summary.means[candidates])
        is_candidate = sq_distances <= (
            sq_distances + summary.variances[candidates]
        ).min(axis=1, keepdims=True)
        for column in np.flatnonzero(is_candidate.any(axis=0)):
            rows = chunk.start + np.flatnonzero(is_candidate[:, column])
            cluster_idx = candidates[column]
            mean_distances = (
                _estimate_distance_sums(members[rows], summary.parts[cluster_idx])
                / summary.sizes[cluster_idx]
            )
            nearest[:, rows] = np.minimum(nearest[:, rows], mean_distances)
    return nearest


def estimate_mean_distances(
    points: np.ndarray, labels: np.ndarray, summary: ClusteringSummary
) -> np.ndarray:
    """Return the six ``_DISTANCE_COLUMNS`` as rows, infinite where there is no point to compare."""
    distances = np.full((len(_DISTANCE_COLUMNS), len(points)), np.inf)
    for label, rows in group_indices_by_value(labels):
        is_own = summary.labels == label
        for own_idx in np.flatnonzero(is_own & (summary.sizes > 1)):
            distance_sums = _estimate_distance_sums(
                points[rows], summary.parts[own_idx]
            )
            distances[:3, rows] = distance_sums / (summary.sizes[own_idx] - 1)
        if not is_own.all():
            distances[3:, rows] = _estimate_nearest_cluster_distances(
                points[rows], np.flatnonzero(~is_own), summary
            )
    return distances


def compute_silhouettes_from_distances(distances: np.ndarray) -> np.ndarray:
    """Return each point's silhouette and error bound as two rows; 0 for singleton clusters."""
    intra, inter = np.split(
        np.where(np.isfinite(distances).all(axis=0), distances, 0), 2
    )
    denominator = np.maximum(np.maximum(intra[::-1], inter), np.finfo(float).tiny)
    low, estimate, high = (inter - intra[::-1]) / denominator
    return np.array([estimate, np.maximum(estimate - low, high - estimate)])


def _update_block_distances(
    block: pa.RecordBatch,
    coordinates: Sequence[str],
    outlines: Mapping[int, ClusteringSummary],
) -> list[np.ndarray]:
    """Return a batch's distances and scores, updated with the cluster summaries in ``outlines``."""
    points = as_matrix(block, coordinates)
    labels = np.asarray(block[CLUSTER])
    distances = np.full((len(_DISTANCE_COLUMNS), len(block)), np.inf)
    for group, rows in group_indices_by_value(block[GROUP]):
        if group in outlines:
            distances[:, rows] = estimate_mean_distances(
                points[rows], labels[rows], outlines[group]
            )
    if previous_cols := block.column_names[2 + len(coordinates) :]:
        distances = np.minimum(distances, as_matrix(block, previous_cols).T)
    return [*distances, *compute_silhouettes_from_distances(distances)]


def _to_micro_cluster_arrays(stats: ClusterStats) -> MicroClusterArrays:
    return stats.weights, stats.centres, stats.squares / stats.weights


def _estimate_silhouettes(
    clusterings: Clusterings, df: DataFrame, groups: Sequence[int], summary_size: int
) -> DataFrame:
    """Add ``silhouette`` and ``error_bound`` to ``df``, whose rows belong to ``groups``."""
    coordinates = clusterings.points.coordinates
    columns = df.columns
    output_schema = build_schema(
        **dict.fromkeys([*_DISTANCE_COLUMNS, "silhouette", "error_bound"], DOUBLE)
    )
    checkpoint = IterationCheckpoint()
    previous_cols = {}
    for i, stats_by_group in enumerate(
        clusterings.micro_clusters(groups, summary_size)
    ):
        if i:
            previous_cols = {name: f"_earlier{name}" for name in _DISTANCE_COLUMNS}
            df = checkpoint.store(
                df.select(*columns, *_DISTANCE_COLUMNS).withColumnsRenamed(
                    previous_cols
                )
            )
        summaries = {
            group: ClusteringSummary.of(
                {
                    label: _to_micro_cluster_arrays(stats)
                    for label, stats in stats_by_label.items()
                }
            )
            for group, stats_by_label in stats_by_group.items()
        }
        update_distances = partial(
            _update_block_distances, coordinates=coordinates, outlines=summaries
        )
        df = with_computed_columns(
            df,
            [GROUP, CLUSTER, *coordinates, *previous_cols.values()],
            update_distances,
            output_schema,
        )
    return df.select(*columns, "silhouette", "error_bound")


def iter_summary_sizes(tolerance: float) -> Iterator[int]:
    """Yield growing micro-cluster counts per cluster; the first usually meets ``tolerance``."""
    if tolerance <= 0:
        raise ValueError("The tolerance must be positive.")
    size = min(round(2 / tolerance), 1_000)
    while True:
        yield size
        size *= 4


def _get_required_columns(clusterings: Clusterings) -> list[str]:
    return [GROUP, clusterings.points.key, CLUSTER, *clusterings.points.coordinates]


def compute_mean_silhouettes(
    clusterings: Clusterings, tolerance: float
) -> dict[int, float]:
    """Return the mean silhouette, within ``tolerance``, of each group with at least two labels."""
    means: dict[int, float] = {}
    sizes = iter_summary_sizes(tolerance)
    while pending := [group for group in clusterings.comparable if group not in means]:
        pending_df = clusterings.points.rows_of(pending).select(
            *_get_required_columns(clusterings)
        )
        scores_df = _estimate_silhouettes(clusterings, pending_df, pending, next(sizes))
        rows = (
            scores_df.groupBy(GROUP)
            .agg(avg("silhouette"), avg("error_bound"))
            .collect()
        )
        means |= {group: mean for group, mean, bound in rows if bound <= tolerance}
    return means


def compute_point_silhouettes(clusterings: Clusterings, tolerance: float) -> DataFrame:
    """Return each point's group, key, cluster, coordinates and ``silhouette`` within ``tolerance``.

    The silhouette is 0 in a singleton cluster and null in a group with a single label. Only points
    whose error bound still exceeds the tolerance are rescored with finer micro-clusters.
    """
    columns = _get_required_columns(clusterings)
    groups = clusterings.comparable
    is_comparable = col(GROUP).isin(groups)
    pending_df = clusterings.points.rows.filter(is_comparable).select(*columns)
    result_df = clusterings.points.rows.filter(~is_comparable)
    result_df = result_df.select(*columns, lit(None).cast("double").alias("silhouette"))
    sizes = iter_summary_sizes(tolerance)
    while groups:
        scores_df = materialize(
            _estimate_silhouettes(clusterings, pending_df, groups, next(sizes))
        )
        within_tolerance = col("error_bound") <= tolerance
        result_df = result_df.union(
            scores_df.filter(within_tolerance).drop("error_bound")
        )
        pending_df = scores_df.filter(~within_tolerance).select(*columns)
        groups = [group for [group] in pending_df.select(GROUP).distinct().collect()]
    return result_df
