"""Logistic regression on sparse text features, fitted on a sample of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Minimum G-test statistic against the label for a feature to be selected (roughly p < 0.001).
MIN_EVIDENCE = 11.0
NEWTON_STEPS, GRADIENT_STEPS = 12, 25


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``count`` rows."""

    count: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector of per-feature weights."""
        return np.bincount(self.row, weights[self.feature] * self.value, self.count)

    def only(self, mask: np.ndarray) -> SparseRows:
        """Return a matrix with the same row count and only the entries selected by ``mask``."""
        return SparseRows(
            self.count, self.row[mask], self.feature[mask], self.value[mask]
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class LinearModel(NamedTuple):
    """Fitted weights for the selected sparse ``features`` and for the dense inputs."""

    features: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray

    def probabilities(
        self, sparse: SparseRows, dense: np.ndarray, width: int
    ) -> np.ndarray:
        """Predict each row's positive-class probability. Feature ids must be below ``width``."""
        weights = np.zeros(width, np.float32)
        weights[self.features] = self.weights
        active_entries = sparse.only((weights != 0)[sparse.feature])
        return _sigmoid(active_entries.times(weights) + dense @ self.dense_weights)


def _select_features(
    sparse: SparseRows, labels: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select features positively associated with the label, using a G-test.

    Returns the feature ids and their log-count ratios (Wang and Manning, 2012).
    """
    counts = np.array(
        [
            np.bincount(sparse.feature[(labels == y)[sparse.row]], minlength=width)
            for y in (0, 1)
        ]
    )
    candidates = np.flatnonzero(counts[1])
    class_proportions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    counts = counts[:, candidates]
    expected = class_proportions * counts.sum(axis=0)
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    log_neg, log_pos = np.log(counts / class_proportions + 1)
    is_selected = (g_statistic >= MIN_EVIDENCE) & (log_pos > log_neg)
    return candidates[is_selected], (log_pos - log_neg)[is_selected]


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` for a positive definite linear operator."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(GRADIENT_STEPS):
        residual_sq_norm = residual @ residual
        if residual_sq_norm < 1e-10:
            break
        product = matvec(direction)
        step_size = residual_sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_sq_norm * direction
    return solution


def fit_logistic(
    sparse: SparseRows,
    dense: np.ndarray,
    labels: np.ndarray,
    width: int,
    l2_penalty: float,
) -> LinearModel:
    """Fit L2-regularized logistic regression with Newton-CG, ignoring rows with a NaN label."""
    features, log_ratios = _select_features(sparse, labels, width)
    feature_to_column = np.full(width, -1, np.int32)
    feature_to_column[features] = np.arange(len(features))
    is_labelled = ~np.isnan(labels)
    y_true = np.nan_to_num(labels)
    x_train = sparse.only(
        (feature_to_column >= 0)[sparse.feature] & is_labelled[sparse.row]
    )
    columns = feature_to_column[x_train.feature].astype(np.intp)
    x_train = SparseRows(
        x_train.count,
        x_train.row.astype(np.intp),
        columns,
        x_train.value * log_ratios[columns],
    )

    def forward(weights: np.ndarray) -> np.ndarray:
        return x_train.times(weights) + dense @ weights[len(features) :]

    def backward(logit_grads: np.ndarray) -> np.ndarray:
        sparse_grads = np.bincount(
            x_train.feature, logit_grads[x_train.row] * x_train.value, len(features)
        )
        return np.concatenate([sparse_grads, logit_grads @ dense])

    def loss(weights: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * y_true) * forward(weights))
        return log_losses @ is_labelled + l2_penalty / 2 * weights @ weights

    def take_newton_step(weights: np.ndarray) -> np.ndarray:
        y_prob = _sigmoid(forward(weights))
        curvature = is_labelled * y_prob * (1 - y_prob)
        direction = _solve_conjugate_gradient(
            lambda vector: backward(curvature * forward(vector)) + l2_penalty * vector,
            backward(is_labelled * (y_prob - y_true)) + l2_penalty * weights,
        )
        return min(
            (weights - step_size * direction for step_size in (1, 0.5, 0.1, 0.01)),
            key=loss,
        )

    weights = np.zeros(len(features) + dense.shape[1])
    for _ in range(NEWTON_STEPS):
        weights = take_newton_step(weights)
    return LinearModel(
        features, weights[: len(features)] * log_ratios, weights[len(features) :]
    )
