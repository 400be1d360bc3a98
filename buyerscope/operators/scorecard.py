"""Evaluation metrics for comparing clusterings."""

from __future__ import annotations

from typing import NamedTuple

from buyerscope.operators.clusterings import ClusteringCounts, Clusterings
from buyerscope.operators.points import Points
from buyerscope.operators.silhouette import compute_mean_silhouettes
from buyerscope.session import run_concurrently

SILHOUETTE_TOLERANCE = 0.02

SCORECARD_SCHEMA = (
    "nb_customers bigint, nb_clusters int, nb_noise bigint, smallest_cluster bigint,"
    " inertia double, silhouette double, davies_bouldin double"
)


class Scorecard(NamedTuple):
    """Evaluation metrics for one clustering.

    Noise is excluded from ``nb_clusters`` and ``smallest_cluster``, but treated as an extra
    cluster in the inertia, silhouette and Davies-Bouldin scores.
    """

    nb_customers: int
    nb_clusters: int
    nb_noise: int
    smallest_cluster: int | None
    inertia: float
    silhouette: float | None
    davies_bouldin: float | None


def compute_scorecards(
    labelled_points: Points, nb_groups: int, tolerance: float = SILHOUETTE_TOLERANCE
) -> list[Scorecard]:
    """Compute a scorecard for each group from 0 to ``nb_groups`` - 1, using shared passes."""
    clusterings = Clusterings(labelled_points)
    group_counts = [
        clusterings.censuses.get(group, ClusteringCounts())
        for group in range(nb_groups)
    ]
    silhouettes, davies_bouldin_scores = run_concurrently(
        labelled_points.rows.sparkSession,
        lambda: compute_mean_silhouettes(clusterings, tolerance),
        lambda: [clusterings.davies_bouldin(group) for group in range(nb_groups)],
    )
    return [
        Scorecard(
            nb_customers=counts.nb_points,
            nb_clusters=counts.nb_labels - bool(counts.nb_noise),
            nb_noise=counts.nb_noise,
            smallest_cluster=counts.smallest_cluster,
            inertia=counts.inertia,
            silhouette=silhouettes.get(group),
            davies_bouldin=davies_bouldin_scores[group],
        )
        for group, counts in enumerate(group_counts)
    ]
