"""Cumulative-link (proportional odds) regression on sparse features.

A single weight vector scores each example, and ordered thresholds map the scores to grades:
P(grade >= k) = sigmoid(score - threshold k).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Features that occur in fewer examples are indistinguishable from noise.
MIN_EXAMPLES = 3
STEPS = 250
INITIAL_LEARNING_RATE = 0.25


class SparseRows(NamedTuple):
    """A sparse matrix with `size` rows, in coordinate (COO) format."""

    size: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights.take(self.features), self.size
        )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending `grades`, one threshold per grade except the lowest, and the nonzero weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Return P(grade >= k) for each score and each grade k."""
        return _tail_probabilities(scores, self.thresholds)[:, :-1]


def fit_ordinal(
    examples: SparseRows, grades: np.ndarray, penalty: float
) -> OrdinalModel:
    """Maximize the mean log-likelihood with an L1 `penalty` on the weights, using proximal Adam.

    The thresholds are parameterized as the first threshold followed by log gaps, which keeps them ordered.
    """
    unique_grades, levels = np.unique(grades, return_inverse=True)
    feature_counts = np.bincount(examples.features)
    features = np.flatnonzero(feature_counts >= MIN_EXAMPLES)
    is_frequent = feature_counts[examples.features] >= MIN_EXAMPLES
    columns = (np.cumsum(feature_counts >= MIN_EXAMPLES) - 1)[
        examples.features[is_frequent]
    ]
    matrix = SparseRows(
        examples.size, examples.rows[is_frequent], columns, examples.values[is_frequent]
    )

    n_weights = len(features)
    n_thresholds = len(unique_grades) - 1
    penalties = np.repeat([penalty, 0], [n_weights, n_thresholds])
    parameters, momentum, variance = np.zeros((3, n_weights + n_thresholds))
    for step in range(1, STEPS + 1):
        gradient = _gradient(
            matrix, levels, parameters[:n_weights], parameters[n_weights:]
        )
        momentum += 0.1 * (gradient - momentum)
        variance += 0.1 * (gradient**2 - variance)
        step_sizes = (
            INITIAL_LEARNING_RATE
            * (1 - (step - 1) / STEPS)
            / (np.sqrt(variance) + 1e-6)
        )
        parameters -= step_sizes * momentum
        parameters = np.sign(parameters) * np.maximum(
            np.abs(parameters) - step_sizes * penalties, 0
        )

    weights = parameters[:n_weights]
    gaps = parameters[n_weights:]
    return OrdinalModel(
        unique_grades, _thresholds(gaps), features[weights != 0], weights[weights != 0]
    )


def _thresholds(gaps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))


def _tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(level >= k) for k from 0 (probability 1) to one past the highest level (probability 0)."""
    return 0.5 + 0.5 * np.tanh(
        (scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]])) / 2
    )


def _gradient(
    matrix: SparseRows, levels: np.ndarray, weights: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean negative log-likelihood with respect to the weights and gaps."""
    tail_probs = _tail_probabilities(matrix.times(weights), _thresholds(gaps))
    row_indices = np.arange(matrix.size)
    p_ge = tail_probs[row_indices, levels]
    p_gt = tail_probs[row_indices, levels + 1]
    weight_grad = np.bincount(
        matrix.features,
        matrix.values * (p_ge + p_gt - 1).take(matrix.rows),
        len(weights),
    )

    likelihood = np.maximum(p_ge - p_gt, 1e-12)
    n_bins = len(gaps) + 2
    threshold_grad = np.bincount(levels, p_ge * (1 - p_ge) / likelihood, n_bins)
    threshold_grad -= np.bincount(levels + 1, p_gt * (1 - p_gt) / likelihood, n_bins)
    gap_grad = np.cumsum(threshold_grad[-2:0:-1])[::-1]
    gap_grad[1:] *= np.exp(gaps[1:])
    return np.concatenate([weight_grad, gap_grad]) / matrix.size
