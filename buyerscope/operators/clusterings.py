"""Labelled points and centroid-based clustering metrics.

The number of clusters depends on the data, so cluster summaries stay in a DataFrame. When every
row must be compared with every cluster, the clusters are sent to the tasks in bounded blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from buyerscope.functions.geometry import squared_distance
from buyerscope.operators.batches import (
    as_matrix,
    row_slices,
    group_indices_by_value,
    with_computed_columns,
)
from buyerscope.operators.joins import join_lookup
from buyerscope.operators.microclusters import MAX_SAMPLED_CENTRES, micro_clusters
from buyerscope.operators.points import (
    CLUSTER,
    GROUP,
    NOISE,
    Moments,
    Points,
    ClusterStats,
)
from buyerscope.sources.schemas import DOUBLE, build_schema
from buyerscope.sources.storage import IterationCheckpoint, materialize

CLUSTERS_PER_BLOCK = 10_000
_LABELS_PER_GROUP = 2**32


def _pack_group_label(group, label):
    """Pack a group and a label into a single integer key. Accepts integers or columns."""
    return group * _LABELS_PER_GROUP + label - NOISE


class ClusteringCounts(NamedTuple):
    """Counts for one clustering. Noise is included in ``nb_labels`` but not ``smallest_cluster``."""

    nb_points: int = 0
    nb_labels: int = 0
    nb_noise: int = 0
    smallest_cluster: int | None = None
    inertia: float = 0.0


def max_davies_bouldin_ratios(
    clusters: np.ndarray, other_clusters: np.ndarray
) -> np.ndarray:
    """Return each cluster's maximum Davies-Bouldin ratio against ``other_clusters``.

    Each row holds a cluster's scatter followed by its centroid. Equal centroids give a ratio of 0.
    """
    max_ratios = np.empty(len(clusters))
    for rows in row_slices(len(clusters), len(other_clusters)):
        distances = np.sqrt(
            sum(
                (a[:, None] - b) ** 2
                for a, b in zip(clusters[rows].T[1:], other_clusters.T[1:])
            )
        )
        scatter_sums = clusters[rows, :1] + other_clusters[:, 0]
        max_ratios[rows] = np.divide(
            scatter_sums, distances, out=np.zeros_like(distances), where=distances > 0
        ).max(axis=1)
    return max_ratios


def _max_ratios_in_block(
    batch: pa.RecordBatch, columns: list[str], block: dict[int, np.ndarray]
) -> list[np.ndarray]:
    values = as_matrix(batch, columns)
    max_ratios = np.zeros(len(batch))
    for group, rows in group_indices_by_value(batch[GROUP]):
        if group in block:
            max_ratios[rows] = max_davies_bouldin_ratios(values[rows], block[group])
    return [max_ratios]


@dataclass(frozen=True)
class Clusterings:
    """Points with a ``cluster`` column, one clustering per group. Noise is a regular label."""

    points: Points
    block_size: int = CLUSTERS_PER_BLOCK

    @property
    def _means(self) -> list[str]:
        return [f"_mean{i}" for i in range(len(self.points.coordinates))]

    @cached_property
    def clusters(self) -> DataFrame:
        """The ``size``, centroid and sum of squared deviations (``squares``) per group and cluster."""
        coordinates = self.points.coordinates
        variance = " + ".join(f"var_pop(`{x}`)" for x in coordinates)
        return materialize(
            self.points.rows.groupBy(GROUP, CLUSTER).agg(
                count("*").alias("size"),
                expr(f"count(*) * ({variance}) as squares"),
                *(avg(x).alias(mean) for x, mean in zip(coordinates, self._means)),
            )
        )

    @cached_property
    def censuses(self) -> dict[int, ClusteringCounts]:
        """The clustering counts of each non-empty group."""
        counts = self.clusters.groupBy(GROUP).agg(
            F.sum("size"),
            count("*"),
            expr(f"sum(if({CLUSTER} = {NOISE}, size, 0))"),
            expr(f"min(size) filter (where {CLUSTER} != {NOISE})"),
            F.sum("squares"),
        )
        return {group: ClusteringCounts(*values) for group, *values in counts.collect()}

    def _blocks(
        self, df: DataFrame, groups: Sequence[int], sites: int
    ) -> Iterator[DataFrame]:
        """Hash the rows of ``groups`` into blocks sized to allow ``sites`` centres per row."""
        group_counts = [self.censuses[group] for group in groups]
        nb_labels = sum(counts.nb_labels for counts in group_counts)
        nb_centres = sum(
            min(counts.nb_labels * sites, counts.nb_points) for counts in group_counts
        )
        nb_blocks = math.ceil(
            max(nb_labels / self.block_size, 2 * nb_centres / MAX_SAMPLED_CENTRES)
        )
        block_id = pmod(xxhash64(GROUP, CLUSTER), nb_blocks)
        return (
            df.filter(col(GROUP).isin(*groups) & (block_id == n))
            for n in range(nb_blocks)
        )

    def micro_clusters(
        self, groups: Sequence[int], size: int
    ) -> Iterator[dict[int, dict[int, ClusterStats]]]:
        """Yield about ``size`` micro-clusters per group and label, one block of labels at a time."""
        by_cluster = self.points.regrouped(_pack_group_label(col(GROUP), col(CLUSTER)))
        for block in self._blocks(self.clusters, groups, size):
            rows = block.collect()
            moments = {
                _pack_group_label(group, label): Moments(
                    nb_points, np.array(mean), sum_squares
                )
                for group, label, nb_points, sum_squares, *mean in rows
            }
            summaries = micro_clusters(by_cluster, size, moments=moments)
            by_group: dict[int, dict[int, ClusterStats]] = {}
            for group, label, *_ in rows:
                by_group.setdefault(group, {})[label] = summaries[
                    _pack_group_label(group, label)
                ]
            yield by_group

    @cached_property
    def separations(self) -> DataFrame:
        """The ``size``, ``scatter`` and ``worst_ratio`` of each cluster.

        ``scatter`` is the mean distance to the centroid. ``worst_ratio`` is the maximum
        Davies-Bouldin ratio, and is null in a group with only one label.
        """
        cluster_keys = [GROUP, CLUSTER]
        columns = ["scatter", *self._means]
        points = self.points.rows.select(
            *cluster_keys, self.points.key, *self.points.coordinates
        )
        distance = sqrt(squared_distance(self.points.coordinates, self._means))
        scatters = result = materialize(
            join_lookup(points, self.clusters, cluster_keys, [self.points.key])
            .groupBy(*cluster_keys, "size", *self._means)
            .agg(avg(distance).alias("scatter"), expr("double(null) as worst_ratio"))
        )
        checkpoint = IterationCheckpoint()
        max_ratio = greatest("worst_ratio", "ratio")
        for block_index, block in enumerate(self._blocks(scatters, self.comparable, 1)):
            block = block.toArrow()
            values = as_matrix(block, columns)
            by_group = {
                group: values[rows]
                for group, rows in group_indices_by_value(block[GROUP])
            }
            compute_ratios = partial(
                _max_ratios_in_block, columns=columns, block=by_group
            )
            result = checkpoint.store(result) if block_index else result
            result = with_computed_columns(
                result, [GROUP, *columns], compute_ratios, build_schema(ratio=DOUBLE)
            )
            result = result.withColumn("worst_ratio", max_ratio).drop("ratio")
        ratio = when(col(GROUP).isin(self.comparable), col("worst_ratio"))
        return result.withColumn("worst_ratio", ratio).drop(*self._means)

    @property
    def comparable(self) -> list[int]:
        """The groups with at least two labels; scores are undefined for the others."""
        return [
            group for group, counts in self.censuses.items() if counts.nb_labels > 1
        ]

    @cached_property
    def _davies_bouldin(self) -> dict[int, float | None]:
        return dict(self.separations.groupBy(GROUP).avg("worst_ratio").collect())

    def davies_bouldin(self, group: int) -> float | None:
        """Return the group's Davies-Bouldin index (lower is better), or None for a single label."""
        return self._davies_bouldin.get(group)
