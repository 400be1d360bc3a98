"""Principal component analysis (PCA) from a covariance matrix that Spark computes in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from buyerscope.functions.geometry import dot_product


@dataclass(frozen=True)
class PrincipalAxes:
    """A fitted PCA model.

    The rows of ``loadings`` are unit vectors sorted by descending variance, each signed so that
    its largest-magnitude loading is positive. If all features are constant, all loadings and
    explained variance ratios are 0.
    """

    features: tuple[str, ...]
    mean: np.ndarray
    loadings: np.ndarray
    explained_ratios: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], nb_components: int = 2
    ) -> PrincipalAxes:
        """Fit the model on all rows. The feature columns must not contain nulls."""
        nb_features = len(features)
        if not 1 <= nb_components <= nb_features:
            raise ValueError(f"components must be between 1 and {nb_features}.")
        lower_indices = np.tril_indices(nb_features)
        aggregates = [f"avg(`{name}`)" for name in features]
        aggregates += [
            f"covar_pop(`{features[i]}`, `{features[j]}`)"
            for i, j in zip(*lower_indices)
        ]
        [row] = df.selectExpr(
            *(f"coalesce({expr}, 0D)" for expr in aggregates)
        ).collect()
        mean = np.array(row[:nb_features])
        covariance = np.zeros((nb_features, nb_features))
        covariance[lower_indices] = row[nb_features:]
        if not covariance.any():
            return cls(
                tuple(features),
                mean,
                np.zeros((nb_components, nb_features)),
                np.zeros(nb_components),
            )
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        axes = eigenvectors.T[::-1][:nb_components]
        signs = np.sign(
            axes[np.arange(nb_components), np.abs(axes).round(12).argmax(axis=1)]
        )
        explained_ratios = eigenvalues[::-1][:nb_components].clip(0) / eigenvalues.sum()
        return cls(tuple(features), mean, axes * signs[:, None], explained_ratios)

    def transform(self, df: DataFrame) -> DataFrame:
        """Project the mean-centred features onto the components as ``pc1``, ``pc2`` and so on."""
        return df.withColumns(
            {
                f"pc{i}": dot_product(self.features, axis) - float(self.mean @ axis)
                for i, axis in enumerate(self.loadings, start=1)
            }
        )
