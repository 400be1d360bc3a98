"""Summarise any number of points as a fixed number of weighted micro-clusters.

Every point contributes to the size, mean and variance of a micro-cluster with a nearby centre.
Centres are sampled half by density and half by squared distance from the mean (Bachem, Lucic and
Krause, 2018), so dense regions are finely resolved and rare high spenders still get their own
micro-clusters.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from buyerscope.functions.geometry import squared_distance
from buyerscope.functions.numeric import seeded_uniform
from buyerscope.operators.batches import (
    as_matrix,
    close_site,
    nearest_site,
    group_indices_by_value,
    sum_by_label,
)
from buyerscope.operators.points import (
    GROUP,
    Moments,
    Points,
    ClusterStats,
    compute_group_moments,
    compute_cluster_stats,
)
from buyerscope.sources.literals import create_local_df

# Maximum number of micro-clusters, across all groups, to collect and send to the executors.
MAX_SAMPLED_CENTRES = 1_500_000


def add_distances_to_mean(points: Points, moments: Mapping[int, Moments]) -> DataFrame:
    """Return the rows of the groups in ``moments`` with their squared distance to the group mean.

    The distance is in ``_squared``; ``_size`` and ``_squares`` come from the group's moments.
    """
    mean_cols = [f"_mean{i}" for i in range(len(points.coordinates))]
    moment_cols = ["_size", "_squares", *mean_cols]
    rows = [
        (group, float(m.size), m.squares, *m.mean.tolist())
        for group, m in moments.items()
    ]
    if len(rows) == 1:
        with_moments = points.rows_of(moments).withColumns(
            dict(zip(moment_cols, map(lit, rows[0][1:])))
        )
    else:
        schema = ", ".join(
            [f"`{GROUP}` long", *(f"{name} double" for name in moment_cols)]
        )
        moments_df = create_local_df(points.rows.sparkSession, rows, schema)
        with_moments = points.rows.join(broadcast(moments_df), GROUP)
    return with_moments.withColumn(
        "_squared", squared_distance(points.coordinates, mean_cols)
    )


def sample_centres(
    points: Points, moments: Mapping[int, Moments], size: int, seed: int
) -> dict[int, np.ndarray]:
    """Select up to ``size`` distinct points per group by priority sampling on a hash of the key."""
    sampling_weight = expr("1 / _size + coalesce(try_divide(_squared, _squares), 0)")
    top_candidates = F.slice(sort_array(collect_list("site")), 1, size)
    sampled = (
        add_distances_to_mean(points, moments)
        .withColumn(
            "_turn", seeded_uniform(points.key, seed, "sites") / sampling_weight
        )
        # The weights sum to 2, so about twice ``size`` rows pass, regardless of group size.
        .filter(col("_turn") < max(size, 64))
        .select(GROUP, struct("_turn", *points.coordinates).alias("site"))
        .groupBy(GROUP)
        .agg(top_candidates.alias("sites"))
        .select(GROUP, inline("sites"))
        .toArrow()
    )
    coords = as_matrix(sampled, points.coordinates)
    return {
        group: np.unique(coords[rows], axis=0)
        for group, rows in group_indices_by_value(sampled[GROUP])
    }


def micro_clusters(
    points: Points,
    size: int,
    seed: int = 0,
    min_clusters: int = 1,
    moments: Mapping[int, Moments] | None = None,
) -> dict[int, ClusterStats]:
    """Build about ``size`` micro-clusters per group, independently of the partitioning.

    A group gets fewer than ``min_clusters`` only if it has fewer distinct points. With at most
    ``size`` points, each distinct point is its own micro-cluster and the summary is lossless.
    """
    moments = compute_group_moments(points) if moments is None else moments
    if sum(min(size, m.size) for m in moments.values()) > MAX_SAMPLED_CENTRES:
        raise ValueError(
            f"More than {MAX_SAMPLED_CENTRES} micro-clusters; pass fewer groups at a time."
        )
    summaries: dict[int, ClusterStats] = {}
    pending = list(sample_centres(points, moments, size, seed).items())
    while pending:
        results = zip(pending, compute_cluster_stats(points, pending, close_site))
        pending = []
        for (group, _), stats in results:
            summaries[group] = stats.occupied()
            # When nearly all points are duplicates, the sample can miss the few that differ.
            missed_points = stats.farthest[stats.reach > 0]
            if (
                len(missed_points)
                and len(stats.sites) < min_clusters
                and stats.weights.all()
            ):
                pending.append((group, np.concatenate([stats.sites, missed_points])))
    return summaries


def compute_squared_deviations(summary: ClusterStats) -> np.ndarray:
    """Sum the squared distances from each micro-cluster's members to the overall mean."""
    offsets = summary.centres - np.average(
        summary.centres, axis=0, weights=summary.weights
    )
    return summary.squares + summary.weights * (offsets**2).sum(axis=1)


def merge_micro_clusters(
    summary: ClusterStats, size: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge micro-clusters into up to ``size`` larger ones, sampled as in ``sample_centres``.

    Returns the new weights, the new centres and the new label of each original micro-cluster.
    """
    if len(summary.weights) <= size:
        return summary.weights, summary.centres, np.arange(len(summary.weights))
    deviations = compute_squared_deviations(summary)
    sampling_weights = (
        summary.weights / summary.weights.sum() + deviations / deviations.sum()
    )
    sampled = summary.centres[
        np.argsort(rng.random(len(sampling_weights)) / sampling_weights)[:size]
    ]
    _, labels = np.unique(nearest_site(summary.centres, sampled), return_inverse=True)
    weights = np.bincount(labels, summary.weights)
    sums = sum_by_label(
        labels, summary.centres * summary.weights[:, None], len(weights)
    )
    return weights, sums / weights[:, None], labels
