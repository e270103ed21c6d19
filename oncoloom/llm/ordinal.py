"""Cumulative-link ordinal regression on a sparse matrix.

A single weight vector maps each row to a latent score, and ordered thresholds separate the grades:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.3
_MOMENTUM = 0.9
_SCALE_MEMORY = 0.99


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class CumulativeLinkModel:
    """A fitted ordinal regression model for grades 0 to ``len(thresholds)``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseMatrix) -> np.ndarray:
        """Return ``P(grade > k)`` for each row and threshold index ``k``."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def _model_from_parameters(
    parameters: np.ndarray, n_features: int
) -> CumulativeLinkModel:
    """Unpack a parameter vector laid out as [weights, first threshold, log threshold gaps]."""
    weights, first_threshold, log_gaps = np.split(
        parameters, [n_features, n_features + 1]
    )
    return CumulativeLinkModel(
        weights, np.cumsum(np.concatenate([first_threshold, np.exp(log_gaps)]))
    )


def _gradient(
    model: CumulativeLinkModel, features: SparseMatrix, grades: np.ndarray
) -> np.ndarray:
    """Return the gradient of the negative log-likelihood with respect to the parameters."""
    scores = features.times(model.weights)
    cutpoints = np.r_[-np.inf, model.thresholds, np.inf]
    cdf_lower = _sigmoid(cutpoints[grades] - scores)
    cdf_upper = _sigmoid(cutpoints[grades + 1] - scores)
    residuals = 1 - cdf_upper - cdf_lower
    weight_grad = np.bincount(
        features.columns, features.values * residuals[features.rows], len(model.weights)
    )
    odds_ratios = np.exp(-np.diff(cutpoints))
    gap_term = (odds_ratios / (1 - odds_ratios))[grades]
    cutpoint_grad = np.bincount(grades + 1, cdf_upper - 1 - gap_term, len(cutpoints))
    cutpoint_grad += np.bincount(grades, cdf_lower + gap_term, len(cutpoints))
    gap_grad = (
        np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.r_[1, np.diff(model.thresholds)]
    )
    return np.concatenate([weight_grad, gap_grad])


def fit_cumulative_link(
    features: SparseMatrix,
    n_features: int,
    grades: np.ndarray,
    l1_penalty: float = 0.2,
    n_steps: int = 800,
) -> CumulativeLinkModel:
    """Fit by L1-regularized maximum likelihood, using Adam with linear learning rate decay.

    Every grade from 0 to the maximum must be present. A single-grade model has no thresholds.
    """
    parameters = np.zeros(n_features + grades.max(initial=0))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, n_steps + 1 if grades.any() else 0):
        gradient = _gradient(
            _model_from_parameters(parameters, n_features), features, grades
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-8
        step_sizes = _LEARNING_RATE * (1 - step / n_steps) / scale
        parameters -= step_sizes * first_moment / (1 - _MOMENTUM**step)
        weights = parameters[:n_features]
        shrinkage = step_sizes[:n_features] * l1_penalty
        weights -= np.clip(weights, -shrinkage, shrinkage)
    return _model_from_parameters(parameters, n_features)
