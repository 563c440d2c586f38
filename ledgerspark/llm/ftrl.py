"""Sparse multinomial logistic regression using FTRL-Proximal (McMahan et al., 2013)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TEMPERATURE_BOUNDS = (0.02, 50.0)
_BISECTION_ITERATIONS = 40


class SparseRows(NamedTuple):
    """Examples in compressed sparse row (CSR) format: row i spans ``offsets[i]:offsets[i + 1]``.

    Rows must be non-empty.
    """

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute each example's logits from a weight matrix of shape (classes, features)."""
        starts = self.offsets[:-1]
        logits = [
            np.add.reduceat(row.take(self.features) * self.values, starts)
            for row in weights
        ]
        return np.column_stack(logits)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader with per-coordinate learning rates and an elastic net penalty.

    The state is an array of shape (2, classes, features) holding the adjusted gradient sums ``z``
    and the squared gradient sums ``n``. A weight is exactly zero until ``abs(z)`` exceeds ``l1``.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.005
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized loss."""
        z, n = state
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, examples: SparseRows, labels: np.ndarray
    ) -> None:
        """Update ``state`` in place for only the features present in a mini-batch."""
        active_features, local_indices = np.unique(
            examples.features, return_inverse=True
        )
        z, n = active_state = state[:, :, active_features]
        weights = self.weights(active_state)
        errors = softmax(examples._replace(features=local_indices).times(weights))
        errors[np.arange(len(labels)), labels] -= 1
        entry_gradients = (
            np.repeat(errors, np.diff(examples.offsets), axis=0).T * examples.values
        )
        gradients = np.array(
            [np.bincount(local_indices, row) for row in entry_gradients]
        )
        sigma = (np.sqrt(n + gradients**2) - np.sqrt(n)) / self.alpha
        state[:, :, active_features] = z + gradients - sigma * weights, n + gradients**2


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimizes held-out log loss, or 1 for empty input.

    As in Platt scaling, the targets are smoothed with one pseudo-error to avoid overconfidence on
    a small, perfectly classified sample. The loss is convex in the inverse temperature.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 1)
    targets = (1 - smoothing) * np.eye(logits.shape[1])[
        labels
    ] + smoothing / logits.shape[1]
    low, high = _TEMPERATURE_BOUNDS
    for _ in range(_BISECTION_ITERATIONS):
        temperature = (low * high) ** 0.5
        is_overconfident = (
            (softmax(logits / temperature) - targets) * logits
        ).sum() > 0
        low, high = (temperature, high) if is_overconfident else (low, temperature)
    return temperature
