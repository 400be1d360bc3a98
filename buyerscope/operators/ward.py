"""Agglomerative Ward clustering for any number of points.

Ward's criterion needs only the size and mean of each cluster, so Spark first summarises all points
as micro-clusters, as BIRCH does (Zhang, Ramakrishnan and Livny, 1996), and merging starts from
those. Sizes, centres and heights are exact for the resulting tree; the tree itself is exact when
every distinct point is its own micro-cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from buyerscope.operators.batches import Labeller, close_site
from buyerscope.operators.microclusters import micro_clusters
from buyerscope.operators.points import Points

MICRO_CLUSTERS = 2_000
# Enough distinct leaves for the top levels of a dendrogram.
MIN_LEAVES = 16


@dataclass(frozen=True)
class WardTree:
    """A merge tree with nodes numbered from the leaves up by increasing height, root last."""

    weights: np.ndarray
    centres: np.ndarray
    # The two children and the merge height of each internal node.
    children: dict[int, tuple[int, int]]
    heights: dict[int, float]
    # One site per leaf; points are assigned to leaves with ``close_site``.
    sites: np.ndarray

    def labeller(self, k: int) -> Labeller:
        """Return a function that labels points by cutting the tree into ``k`` clusters."""
        num_nodes = len(self.weights)
        labels = np.zeros(num_nodes, dtype=int)
        for node in sorted(self.children, reverse=True):
            left, right = self.children[node]
            split_rank = num_nodes - node
            labels[left] = labels[node]
            labels[right] = split_rank if split_rank < k else labels[node]
        sites = self.sites
        return lambda points: labels[close_site(points, sites)]

    def top_levels(
        self, depth: int
    ) -> list[tuple[int, int, list[float], float | None]]:
        """Return the position, size, centre and height of nodes up to ``depth`` below the root.

        Positions use binary heap indexing: the root is 1, and the children of n are 2n and 2n + 1.
        """
        rows = []
        queue = [(1, len(self.weights) - 1)] if len(self.weights) else []
        for position, node in queue:
            is_split = node in self.children and position < 2**depth
            height = self.heights[node] if is_split else None
            rows.append(
                (position, int(self.weights[node]), self.centres[node].tolist(), height)
            )
            if is_split:
                queue += zip((2 * position, 2 * position + 1), self.children[node])
        return rows


def _compute_merge_order(
    weights: np.ndarray, centres: np.ndarray
) -> list[tuple[int, int]]:
    """Return the merges by increasing cost, using the nearest-neighbour chain algorithm.

    Each merge is identified by one leaf from each of the two merged clusters.
    """
    weights = weights.copy()
    centres = centres.T.copy()
    inactive_penalty = np.zeros(len(weights))
    merges, chain = [], []
    while len(merges) < len(weights) - 1:
        chain = chain or [int(inactive_penalty.argmin())]
        current = chain[-1]
        costs = ((centres - centres[:, [current]]) ** 2).sum(axis=0)
        costs = (
            costs * (weights * weights[current] / (weights + weights[current]))
            + inactive_penalty
        )
        costs[current] = np.inf
        nearest = int(costs.argmin())
        if len(chain) == 1 or costs[nearest] < costs[chain[-2]]:
            chain.append(nearest)
            continue
        nearest, chain = chain[-2], chain[:-2]
        merges.append((costs[nearest], nearest, current))
        weights[nearest] += weights[current]
        centres[:, nearest] += (
            (centres[:, current] - centres[:, nearest])
            * weights[current]
            / weights[nearest]
        )
        inactive_penalty[current] = np.inf
    return [(a, b) for _, a, b in sorted(merges, key=lambda merge: merge[0])]


def _build_ward_tree(
    weights: np.ndarray, centres: np.ndarray, sites: np.ndarray
) -> WardTree:
    """Build the exact Ward tree over weighted leaves."""
    sizes, means = list(weights), list(centres)
    children, heights, parents = {}, {}, {}

    def find_root(node: int) -> int:
        while node in parents:
            node = parents[node]
        return node

    for leaves in _compute_merge_order(weights, centres):
        a, b = sorted(map(find_root, leaves), key=lambda node: -sizes[node])
        node, size = len(sizes), sizes[a] + sizes[b]
        parents[a] = parents[b] = node
        children[node] = a, b
        heights[node] = math.sqrt(2 * sizes[a] * sizes[b] / size) * math.dist(
            means[a], means[b]
        )
        means.append((sizes[a] * means[a] + sizes[b] * means[b]) / size)
        sizes.append(size)
    return WardTree(np.array(sizes), np.array(means), children, heights, sites)


def fit_ward(
    points: Points, seed: int = 0, summary_size: int = MICRO_CLUSTERS
) -> WardTree:
    """Fit a Ward tree to the points of group 0, with ``summary_size`` micro-clusters as leaves."""
    summary = micro_clusters(points, summary_size, seed, MIN_LEAVES).get(0)
    if summary is None:
        empty_points = np.empty((0, len(points.coordinates)))
        return _build_ward_tree(np.empty(0), empty_points, empty_points)
    return _build_ward_tree(summary.weights, summary.centres, summary.sites)
