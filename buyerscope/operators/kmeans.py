"""Euclidean k-means for many groups and many values of k at once.

The best of several restarts is selected on micro-clusters, and Lloyd's algorithm then runs over all
points until the centres converge within a tolerance. MLlib's ``KMeans`` is not used because it has
no restarts, so a few high-spending outliers often leave it in a poor local optimum; because its
result depends on the partitioning, which a backtest would mistake for drift; and because it rescans
the data for every model.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from buyerscope.operators.batches import (
    Labeller,
    nearest_site,
    squared_distances,
    sum_by_label,
)
from buyerscope.operators.microclusters import merge_micro_clusters, micro_clusters
from buyerscope.operators.points import Points, ClusterStats, compute_cluster_stats

NUM_MICRO_CLUSTERS = 4_000
# Restarts run on a coarser sketch of the micro-clusters; only the best are refined on the full set.
RESTARTS, SKETCH_SIZE, FINALISTS = 32, 500, 3
MAX_ITERATIONS = 300
# Convergence tolerance: how much closer a point may be to another cluster's mean than to its own
# when a fit ends. The default suits standardised features.
TOLERANCE = 0.05


class KMeansFit(NamedTuple):
    """A fitted model: cluster centres, cluster sizes and within-cluster sum of squares."""

    centres: np.ndarray
    sizes: list[int]
    inertia: float

    def labeller(self) -> Labeller:
        """Return a function assigning points to their nearest centre (lowest index on a tie)."""
        return partial(nearest_site, sites=self.centres)


def _init_kmeans_plus_plus(
    weights: np.ndarray,
    points: np.ndarray,
    k: int,
    restarts: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Pick ``k`` initial centres per restart by greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    num_trials = 2 + int(math.log(k))
    restart_ids = np.arange(restarts)
    centre_ids = [rng.choice(len(points), restarts, p=weights / weights.sum())]
    min_distances = squared_distances(points[centre_ids[0]], points).clip(0)
    for _ in range(1, k):
        cumulative_costs = np.cumsum(min_distances * weights, axis=1)
        draws = rng.random((restarts, num_trials)) * cumulative_costs[:, -1:]
        candidates = np.array(
            [np.searchsorted(*pair) for pair in zip(cumulative_costs, draws)]
        )
        distances = squared_distances(points[candidates.ravel()], points).clip(0)
        trial_distances = np.minimum(
            distances.reshape(restarts, num_trials, -1), min_distances[:, None]
        )
        best_trial = (trial_distances @ weights).argmin(axis=1)
        centre_ids.append(candidates[restart_ids, best_trial])
        min_distances = trial_distances[restart_ids, best_trial]
    return points[np.column_stack(centre_ids)]


def _run_lloyd(
    weights: np.ndarray,
    points: np.ndarray,
    initial_centres: Iterable[np.ndarray],
    tolerance: float,
) -> list[np.ndarray]:
    """Run weighted Lloyd's algorithm from each initialisation; return centres by ascending cost."""
    weighted_points = np.asfortranarray(
        np.column_stack([weights, points * weights[:, None]])
    )
    results = []
    for centres in initial_centres:
        for _ in range(MAX_ITERATIONS):
            labels = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
            sizes, sums = np.hsplit(
                sum_by_label(labels, weighted_points, len(centres)), [1]
            )
            previous, centres = centres, np.divide(
                sums, sizes, out=centres.copy(), where=sizes > 0
            )
            if np.abs(centres - previous).max() <= tolerance:
                break
        # Use single precision so that rounding noise cannot reorder equally good results.
        cost = np.float32(weights @ ((points - centres[labels]) ** 2).sum(axis=1))
        results.append((cost, centres))
    return [centres for _, centres in sorted(results, key=lambda result: result[0])]


def _select_initial_centres(
    summary: ClusterStats, k: int, seed: int, restarts: int
) -> np.ndarray:
    """Return the best restart's centres, sorted so that their order is independent of the restart."""
    centres = summary.centres
    if len(centres) > k:
        rng = np.random.default_rng([seed, k])
        weights, points, _ = merge_micro_clusters(
            summary, max(SKETCH_SIZE, 10 * k), rng
        )
        candidates = _run_lloyd(
            weights,
            points,
            _init_kmeans_plus_plus(weights, points, k, restarts, rng),
            0.01,
        )
        centres = _run_lloyd(
            summary.weights, summary.centres, candidates[:FINALISTS], 0.001
        )[0]
    return centres[np.lexsort(centres.round(6).T[::-1])]


def _has_converged(stats: ClusterStats, tolerance: float) -> bool:
    shifts = np.linalg.norm(stats.centres - stats.sites, axis=1)
    max_pair_shift = np.sort(shifts)[-2:].sum()
    mean_sq_shift = np.average(shifts**2, weights=stats.weights)
    threshold = max(tolerance, 1e-9)
    return (
        stats.weights.all()
        and max_pair_shift < threshold
        and mean_sq_shift < (threshold / 5) ** 2
    )


def _update_centres(stats: ClusterStats) -> np.ndarray:
    """Return the cluster means, reseeding empty clusters with other clusters' farthest points."""
    centres = stats.centres.copy()
    empty_ids = np.flatnonzero(stats.weights == 0)
    centres[empty_ids] = stats.farthest[
        np.argsort(-stats.reach, kind="stable")[: len(empty_ids)]
    ]
    return centres


def fit_kmeans(
    points: Points,
    models: Sequence[tuple[int, int]],
    seed: int = 0,
    restarts: int = RESTARTS,
    summary_size: int = NUM_MICRO_CLUSTERS,
    tolerance: float = TOLERANCE,
) -> dict[tuple[int, int], KMeansFit]:
    """Fit a model for each ``(group, k)`` pair. A fit depends only on its points, k and the seed.

    The centres are always means from a full pass over the points. Iteration stops when the next
    update would shift any two centres by less than ``tolerance`` combined, and the RMS shift,
    weighted by cluster size, is below a fifth of it. With a tolerance of 0, iteration stops when no
    point changes cluster.

    No cluster is empty: a group with fewer than k distinct points gets one centre per distinct
    point, and empty groups are omitted from the result.
    """
    summaries = micro_clusters(
        points, summary_size, seed, max((k for _, k in models), default=1)
    )
    return fit_kmeans_from_summaries(
        points, summaries, models, seed, restarts, tolerance
    )


def fit_kmeans_from_summaries(
    points: Points,
    summaries: Mapping[int, ClusterStats],
    models: Sequence[tuple[int, int]],
    seed: int = 0,
    restarts: int = RESTARTS,
    tolerance: float = TOLERANCE,
) -> dict[tuple[int, int], KMeansFit]:
    """Fit models as in ``fit_kmeans``, using precomputed micro-clusters for each group."""
    if any(k < 1 for _, k in models):
        raise ValueError("k must be at least 1.")
    pending = {
        (group, k): _select_initial_centres(summaries[group], k, seed, restarts)
        for group, k in models
        if group in summaries
    }
    fits = {}
    for iteration in range(MAX_ITERATIONS):
        all_stats = compute_cluster_stats(
            points, [(group, centres) for (group, _), centres in pending.items()]
        )
        for model, stats in zip(list(pending), all_stats):
            if iteration and _has_converged(stats, tolerance):
                sizes = stats.weights.astype(int).tolist()
                fits[model] = KMeansFit(
                    pending.pop(model), sizes, float(stats.costs.sum())
                )
            else:
                pending[model] = _update_centres(stats)
        if not pending:
            return fits
    raise RuntimeError(
        f"k-means did not settle in {MAX_ITERATIONS} passes for {sorted(pending)}."
    )
