"""In-memory reference implementations of the clustering algorithms and metrics."""

from collections import Counter
from math import comb

import numpy as np


def pairwise_distances(left, right):
    return np.sqrt(
        sum((a[:, None] - b) ** 2 for a, b in zip(left.T, np.asarray(right).T))
    )


def find_nearest_centres(points, centres):
    return pairwise_distances(points, centres).argmin(axis=1)


def standardise(values, training_values=None):
    fit_values = values if training_values is None else training_values
    mean = np.nanmean(fit_values, axis=0)
    std = np.where(np.isnan(fit_values), mean, fit_values).std(axis=0)
    return np.nan_to_num((values - mean) / np.where(std > 0, std, 1))


def means(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points, labels):
    _, cluster_indices = np.unique(labels, return_inverse=True)
    return ((points - means(points, labels)[cluster_indices]) ** 2).sum()


def best_kmeans_inertia(points, k, n_init=10):
    rng = np.random.default_rng(1)
    inertias = []
    for _ in range(n_init):
        centres = [rng.choice(points)]
        while len(centres) < k:
            weights = pairwise_distances(points, centres).min(axis=1) ** 2
            centres.append(rng.choice(points, p=weights / weights.sum()))
        prev_labels = None
        labels = find_nearest_centres(points, centres)
        while not np.array_equal(prev_labels, labels):
            prev_labels = labels
            labels = find_nearest_centres(points, means(points, labels))
        inertias.append(inertia(points, labels))
    return min(inertias)


def assert_near_optimal_kmeans(points, labels, k):
    assert set(labels) == set(range(k))
    distances = pairwise_distances(points, means(points, labels))
    assert (
        distances[np.arange(len(points)), labels] - distances.min(axis=1)
    ).max() <= 0.05
    assert inertia(points, labels) <= 1.15 * best_kmeans_inertia(points, k)


def silhouette_samples(distances, labels):
    """Compute each sample's silhouette coefficient from a pairwise distance matrix."""
    _, cluster_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    distance_sums = distances @ np.eye(len(sizes))[cluster_indices]
    own_cluster = np.arange(len(labels)), cluster_indices
    intra_dist = distance_sums[own_cluster] / np.maximum(sizes[cluster_indices] - 1, 1)
    distance_sums[own_cluster] = np.inf
    inter_dist = (distance_sums / sizes).min(axis=1)
    scores = (inter_dist - intra_dist) / np.maximum(
        np.maximum(intra_dist, inter_dist), 1e-300
    )
    return np.where(sizes[cluster_indices] > 1, scores, 0.0)


def davies_bouldin(points, labels):
    centroids = means(points, labels)
    scatters = np.array(
        [
            pairwise_distances(points[labels == c], [m]).mean()
            for c, m in zip(np.unique(labels), centroids)
        ]
    )
    separations = pairwise_distances(centroids, centroids)
    return (
        (
            (scatters[:, None] + scatters)
            / np.where(separations > 0, separations, np.inf)
        )
        .max(axis=1)
        .mean()
    )


def adjusted_rand_index(labels_a, labels_b):
    joint_pairs, pairs_a, pairs_b = (
        sum(comb(n, 2) for n in Counter(labels).values())
        for labels in (zip(labels_a, labels_b), labels_a, labels_b)
    )
    expected = pairs_a * pairs_b / comb(len(labels_a), 2)
    return (
        (joint_pairs - expected) / ((pairs_a + pairs_b) / 2 - expected)
        if (pairs_a + pairs_b) / 2 != expected
        else 1.0
    )


def dbscan(distances, eps, min_samples):
    """Return cluster labels and core-point flags from a pairwise distance matrix in key order."""
    adjacency = distances <= eps
    is_core = adjacency.sum(axis=1) >= min_samples
    labels = np.full(len(distances), -1)
    for start in np.flatnonzero(is_core):
        if labels[start] < 0:
            cluster, frontier = labels.max() + 1, [start]
            while len(frontier):
                reached = adjacency[frontier].any(axis=0) & (labels < 0)
                labels[reached] = cluster
                frontier = np.flatnonzero(reached & is_core)
    return labels, is_core


def ward_heights(points):
    """Return Ward merge heights in ascending order, using the Lance-Williams recurrence."""
    costs = pairwise_distances(points, points) ** 2
    np.fill_diagonal(costs, np.inf)
    sizes = np.ones(len(points))
    nearest = costs.argmin(axis=1)
    active, heights = np.arange(len(points)), []
    while len(active) > 1:
        a = active[costs[active, nearest[active]].argmin()]
        b = nearest[a]
        heights.append(np.sqrt(costs[a, b]))
        merged = (
            (sizes + sizes[a]) * costs[a]
            + (sizes + sizes[b]) * costs[b]
            - sizes * costs[a, b]
        )
        costs[a] = costs[:, a] = merged / (sizes + sizes[a] + sizes[b])
        costs[b] = costs[:, b] = np.inf
        sizes[a] += sizes[b]
        active = active[active != b]
        stale = active[np.isin(nearest[active], [a, b])]
        nearest[stale] = costs[stale].argmin(axis=1)
    return np.array(heights)


def ward_inertia(heights, k):
    """Return the within-cluster sum of squares when the dendrogram is cut at ``k`` clusters."""
    return (heights[: len(heights) + 1 - k] ** 2).sum() / 2
