"""Landmark-based t-SNE (van der Maaten and Hinton, 2008) for any number of points.

Spark summarises all points as micro-clusters, whose sites are embedded with t-SNE as landmarks.
Every point is then interpolated from its nearest landmarks in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from buyerscope.operators.batches import (
    as_matrix,
    row_slices,
    squared_distances,
    with_computed_columns,
)
from buyerscope.operators.microclusters import micro_clusters
from buyerscope.operators.pca import PrincipalAxes
from buyerscope.operators.points import Points
from buyerscope.sources.schemas import DOUBLE, build_schema

PERPLEXITY, LANDMARKS = 40.0, 1_500
# Early exaggeration boosts attraction in the first steps so that clusters can move past each other.
STEPS, EARLY_STEPS, EXAGGERATION = 400, 100, 12
# Landmarks used to interpolate each point, weighted with a perplexity of a third of this count.
NUM_NEAREST_LANDMARKS = 12


def _compute_affinities(sq_distances: np.ndarray, perplexity: float) -> np.ndarray:
    """Return row-normalised Gaussian affinities, calibrated to ``perplexity`` by bisection."""
    sq_distances = sq_distances - sq_distances.min(axis=1, keepdims=True)
    log_precision = np.zeros((len(sq_distances), 1), sq_distances.dtype)
    for step in 16 * 0.5 ** np.arange(14):
        exponents = np.minimum(sq_distances * np.exp(log_precision), 50)
        weights = np.exp(-exponents)
        total = weights.sum(axis=1, keepdims=True)
        entropy = (
            np.log(total) + (weights * exponents).sum(axis=1, keepdims=True) / total
        )
        log_precision += step * np.sign(entropy - np.log(perplexity))
    return weights / total


def _optimise_embedding(
    sites: np.ndarray, init: np.ndarray, perplexity: float
) -> np.ndarray:
    """Minimise the KL divergence between input and embedding affinities by gradient descent."""
    sq_distances = squared_distances(sites, sites).astype(np.float32)
    np.fill_diagonal(sq_distances, np.inf)
    affinities = _compute_affinities(sq_distances, perplexity)
    affinities = (affinities + affinities.T) / (2 * len(sites))
    embedding = (1e-4 * init / init[:, 0].std()).astype(np.float32)
    velocity = np.zeros_like(embedding)
    for step in range(STEPS):
        exaggeration = EXAGGERATION if step < EARLY_STEPS else 1
        kernel = 1 / sum(((axis[:, None] - axis) ** 2 for axis in embedding.T), start=1)
        np.fill_diagonal(kernel, 0)
        forces = (affinities - kernel / (exaggeration * kernel.sum())) * kernel
        gradient = forces.sum(axis=1, keepdims=True) * embedding - forces @ embedding
        velocity = 0.8 * velocity - len(sites) * gradient
        embedding += velocity
    return embedding.astype(float)


def add_tsne_embedding(
    df: DataFrame,
    key: str,
    coordinates: Sequence[str],
    perplexity: float = PERPLEXITY,
    seed: int = 0,
    landmarks: int = LANDMARKS,
) -> DataFrame:
    """Add a PCA-initialised t-SNE embedding as ``x`` and ``y``; 0 if all points are identical."""
    summary = micro_clusters(Points.of(df, key, coordinates), landmarks, seed).get(0)
    # Round, since gradient descent would amplify floating-point noise into a different embedding.
    sites = np.unique(summary.sites.round(6), axis=0) if summary else []
    if len(sites) < 2:
        return df.selectExpr("*", "0D as x", "0D as y")
    axes = PrincipalAxes.fit(df, coordinates).loadings.round(6)
    landmark_embedding = _optimise_embedding(sites, sites @ axes.T, perplexity)
    num_neighbours = min(NUM_NEAREST_LANDMARKS, len(sites))

    def embed_batch(batch: pa.RecordBatch) -> np.ndarray:
        points = as_matrix(batch, coordinates)
        embedding = np.empty((2, len(batch)))
        for rows in row_slices(len(points), len(sites) // 10 + 1):
            sq_distances = squared_distances(points[rows].round(6), sites)
            neighbours = np.argpartition(sq_distances, num_neighbours - 1, axis=1)[
                :, :num_neighbours
            ]
            weights = _compute_affinities(
                np.take_along_axis(sq_distances, neighbours, axis=1), num_neighbours / 3
            )
            embedding[:, rows] = np.einsum(
                "ij,ijk->ki", weights, landmark_embedding[neighbours]
            )
        return embedding

    return with_computed_columns(
        df, coordinates, embed_batch, build_schema(x=DOUBLE, y=DOUBLE)
    )
