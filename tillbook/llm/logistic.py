"""Sparse logistic regression over named binary features, fitted to a bounded sample."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np

_MAX_SWEEPS = 100
_CONVERGENCE_TOLERANCE = 2e-3
_PRIOR_TARGET = 0.1


@dataclass(frozen=True)
class LinearModel:
    """A bias term and the nonzero feature weights."""

    bias: float
    weights: Mapping[str, float]

    def probability(self, features: Iterable[str]) -> float:
        """Return the probability of label 1 for an example with the given distinct features."""
        logit = self.bias + math.fsum(
            self.weights.get(feature, 0.0) for feature in features
        )
        return float(_sigmoid(logit))


def fit_logistic(
    rows_by_feature: Mapping[str, np.ndarray],
    targets: np.ndarray,
    l1: float,
    l2: float,
    coupling: Mapping[str, Mapping[str, float]] | None = None,
    counts: np.ndarray | None = None,
) -> LinearModel:
    """Minimise the total log loss plus regularisation penalties by coordinate descent.

    ``rows_by_feature`` maps each feature to the indices in ``targets`` of the examples that have
    it. Targets are probabilities. The penalties are ``l1 * |w|``, ``l2 * w**2 / 2`` and, for a
    symmetric matrix ``coupling``, ``w' * coupling * w / 2``. A pseudo-example with no features and
    a low target keeps the bias finite and makes a model with no training data predict label 0.
    ``counts`` holds the sample weights for the loss, which default to one.
    """
    coupling = coupling or {}
    counts = np.append(np.ones(len(targets)) if counts is None else counts, 1.0)
    weights = dict.fromkeys(rows_by_feature, 0.0)
    targets_with_prior = np.append(targets, _PRIOR_TARGET)
    bias = math.log(
        (counts * targets_with_prior).sum() / (counts * (1 - targets_with_prior)).sum()
    )
    logits = np.full(len(targets), bias)
    for _ in range(_MAX_SWEEPS):
        largest_step = 0.0
        for feature, rows in rows_by_feature.items():
            weight, coupling_row = weights[feature], coupling.get(feature, {})
            gradient, hessian = _log_loss_derivatives(
                logits[rows], targets[rows], counts[rows]
            )
            gradient += l2 * weight + sum(
                c * weights[other] for other, c in coupling_row.items()
            )
            hessian += l2 + coupling_row.get(feature, 0.0)
            newton_weight = weight - gradient / hessian
            step = _clip_newton_step(
                math.copysign(
                    max(abs(newton_weight) - l1 / hessian, 0.0), newton_weight
                )
                - weight
            )
            if step:
                weights[feature] += step
                logits[rows] += step
                largest_step = max(largest_step, abs(step))
        gradient, hessian = _log_loss_derivatives(
            np.append(logits, bias), targets_with_prior, counts
        )
        step = _clip_newton_step(-gradient / hessian)
        bias += step
        logits += step
        if max(largest_step, abs(step)) < _CONVERGENCE_TOLERANCE:
            break
    return LinearModel(
        bias, {feature: weight for feature, weight in weights.items() if weight}
    )


def _log_loss_derivatives(
    logits: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    predicted = _sigmoid(logits)
    gradients = counts * (predicted - targets)
    hessians = counts * predicted * (1 - predicted)
    return float(gradients.sum()), float(hessians.sum()) + 1e-9


def _clip_newton_step(step: float) -> float:
    """Clip a Newton step to the range where the log loss is approximately quadratic."""
    return max(-1.0, min(1.0, step))


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
