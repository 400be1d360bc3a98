"""Score many sets of cluster centres on the same points in two passes, without duplicating rows.

All models in a group share one set of sites. Points with the same site and cluster form a
micro-cluster, so a task looks up each point's site once and then only aggregates sums per model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa

from buyerscope.operators.batches import (
    Batches,
    as_matrix,
    close_site,
    coalesce_batches,
    map_batches,
    nearest_site,
    group_indices_by_value,
    sum_by_label,
)
from buyerscope.operators.clusterings import max_davies_bouldin_ratios
from buyerscope.operators.microclusters import sample_centres
from buyerscope.operators.points import (
    GROUP,
    Points,
    AssignmentRequest,
    compute_group_moments,
)
from buyerscope.operators.scorecard import SILHOUETTE_TOLERANCE
from buyerscope.operators.silhouette import (
    ClusteringSummary,
    estimate_mean_distances,
    compute_silhouettes_from_distances,
    iter_summary_sizes,
)

# The number of shared sites is the per-cluster summary size times this many clusters.
TYPICAL_CLUSTERS = 4

# For one group's points: (model ID, cell ID of each point, values to sum per cell) tuples.
Contributions = Iterator[tuple[int, np.ndarray, np.ndarray]]


def _aggregate_cells(
    points: Points,
    contribution_fn: Callable[[int, np.ndarray], Contributions],
    width: int,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return each model's sorted non-empty cell IDs and the ``width`` sums of each cell."""
    coordinates = points.coordinates
    sum_cols = [f"sum{i}" for i in range(width)]

    def compute_partial_sums(batches: Batches) -> Batches:
        for block in coalesce_batches(batches):
            values = as_matrix(block, coordinates)
            for group, rows in group_indices_by_value(block[GROUP]):
                for model_id, cell_ids, stats in contribution_fn(group, values[rows]):
                    cells, inverse = np.unique(
                        cell_ids.astype(np.int64), return_inverse=True
                    )
                    sums = sum_by_label(inverse, stats, len(cells)).T
                    columns = [np.full(len(cells), model_id), cells, *sums]
                    yield pa.record_batch(columns, ["model", "cell", *sum_cols])

    schema = ", ".join(
        ["model long", "cell long", *(f"{name} double" for name in sum_cols)]
    )
    partial_sums = map_batches(
        points.rows.select(GROUP, *coordinates), compute_partial_sums, schema
    )
    totals = (
        partial_sums.groupBy("model", "cell").sum(*sum_cols).toArrow().sort_by("cell")
    )
    cells = np.asarray(totals["cell"])
    sums = as_matrix(totals, totals.column_names[2:])
    return {
        model_id: (cells[rows], sums[rows])
        for model_id, rows in group_indices_by_value(totals["model"])
    }


def _moment_contributions(
    group: int,
    values: np.ndarray,
    models: Mapping[int, AssignmentRequest],
    sites: Mapping[int, np.ndarray],
) -> Contributions:
    site_ids = close_site(values, sites[group]).astype(np.int64)
    moments = np.column_stack([np.ones(len(values)), (values**2).sum(axis=1), values])
    for model_id, (model_group, centres) in models.items():
        if model_group == group:
            yield model_id, site_ids * len(centres) + nearest_site(
                values, centres
            ), moments


def _outline(cells: np.ndarray, sums: np.ndarray, k: int) -> ClusteringSummary:
    weights = sums[:, 0]
    centres = sums[:, 2:] / sums[:, :1]
    variances = np.maximum(sums[:, 1] / weights - (centres**2).sum(axis=1), 0)
    by_label = group_indices_by_value(cells % k)
    return ClusteringSummary.of(
        {
            label: (weights[rows], centres[rows], variances[rows])
            for label, rows in by_label
        }
    )


def _score_contributions(
    group: int,
    values: np.ndarray,
    models: Mapping[int, AssignmentRequest],
    outlines: Mapping[int, ClusteringSummary],
) -> Contributions:
    for model_id, (model_group, centres) in models.items():
        if model_group == group:
            labels = nearest_site(values, centres)
            summary = outlines[model_id]
            centroid_distance = np.linalg.norm(values - summary.means[labels], axis=1)
            silhouette, error_bound = compute_silhouettes_from_distances(
                estimate_mean_distances(values, labels, summary)
            )
            yield model_id, labels, np.column_stack(
                [centroid_distance, silhouette, error_bound]
            )


def score_centres(
    points: Points,
    models: Sequence[AssignmentRequest],
    tolerance: float = SILHOUETTE_TOLERANCE,
) -> list[tuple[float | None, float | None]]:
    """Return each model's mean silhouette (accurate to ``tolerance``) and Davies-Bouldin index.

    Every centre must have at least one point assigned to it. Both scores are None for a model with
    fewer than two centres.
    """
    pending = {
        model_id: model for model_id, model in enumerate(models) if len(model[1]) > 1
    }
    scores = {}
    summary_sizes = iter_summary_sizes(tolerance)
    moments = compute_group_moments(points)
    while pending:
        sites = sample_centres(
            points, moments, TYPICAL_CLUSTERS * next(summary_sizes), seed=0
        )
        width = 2 + len(points.coordinates)
        cell_moments = _aggregate_cells(
            points, partial(_moment_contributions, models=pending, sites=sites), width
        )
        summaries = {
            i: _outline(*cell_moments[i], len(centres))
            for i, (_, centres) in pending.items()
        }
        score_sums = _aggregate_cells(
            points, partial(_score_contributions, models=pending, outlines=summaries), 3
        )
        for model_id, summary in summaries.items():
            distances, silhouettes, error_bounds = score_sums[model_id][1].T
            if error_bounds.sum() <= tolerance * summary.sizes.sum():
                cluster_stats = np.column_stack(
                    [distances / summary.sizes, summary.means]
                )
                silhouette = silhouettes.sum() / summary.sizes.sum()
                scores[model_id] = float(silhouette), float(
                    max_davies_bouldin_ratios(cluster_stats, cluster_stats).mean()
                )
                del pending[model_id]
    return [scores.get(model_id, (None, None)) for model_id in range(len(models))]
