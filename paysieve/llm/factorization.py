"""A second-order factorization machine (Rendle, 2010) with logistic loss, on sparse (indices, values) rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

SparseRow = tuple[np.ndarray, np.ndarray]


class FactorizationMachine(NamedTuple):
    """A linear weight and a latent vector per feature. Pairwise interaction weights are dot products of the vectors."""

    weights: np.ndarray
    factors: np.ndarray

    def margin(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Return the logit, summing pairwise interactions in linear time as (square of sum - sum of squares) / 2."""
        scaled = self.factors[indices] * values[:, None]
        total = scaled.sum(axis=0)
        return float(
            self.weights[indices] @ values
            + (total @ total - np.vdot(scaled, scaled)) / 2
        )

    def probability(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Return the predicted probability of label 1."""
        return (1 + math.tanh(self.margin(indices, values) / 2)) / 2


def fit_machine(
    rows: Sequence[SparseRow],
    labels: Sequence[float],
    n_slots: int,
    rank: int,
    n_steps: int,
    learning_rate: float = 0.1,
    l2_penalty: float = 0.002,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit by SGD with a learning rate that decays linearly to zero. With no rows, the model always predicts 0.5."""
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(np.zeros(n_slots), np.zeros((n_slots, rank)))
    if not rows:
        return model
    model.factors[:] = rng.normal(0, 0.05, model.factors.shape)
    epochs = [rng.permutation(len(rows)) for _ in range(math.ceil(n_steps / len(rows)))]
    for step, example in enumerate(np.concatenate(epochs)[:n_steps].tolist()):
        (indices, values), rate = rows[example], learning_rate * (1 - step / n_steps)
        update = (
            rate * (labels[example] - model.probability(indices, values))
        ) * values
        factors = model.factors[indices]
        other_factor_sums = values @ factors - factors * values[:, None]
        model.factors[indices] = (
            factors * (1 - rate * l2_penalty) + other_factor_sums * update[:, None]
        )
        model.weights[indices] = (
            model.weights[indices] * (1 - rate * l2_penalty) + update
        )
    return model
