"""Cumulative-link ordinal regression on sparse binary features.

All grades share one score, the sum of the active features' weights. Ordered thresholds map the
score to grades: ``P(grade > k) = sigmoid(score - threshold[k])``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MAX_SWEEPS, _TOLERANCE = 80, 1e-3

# Zero weights rarely become nonzero, so most sweeps skip those features.
_FULL_SWEEP_EVERY = 8

# Clip Newton steps, since curvature is a poor guide to step size far from the optimum.
_MAX_STEP = 1.0


def fit_ordinal(
    feature_rows: Sequence[np.ndarray],
    grades: np.ndarray,
    n_grades: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with an L1 ``penalty`` on the weights.

    ``feature_rows[j]`` holds the indices of the examples with feature j. Weights are updated by
    coordinate descent with Newton steps. One featureless example per grade is added to keep the
    thresholds finite and distinct even if a grade is missing from the data.
    """
    grades = np.concatenate([grades, np.arange(n_grades)]).astype(np.int64)
    counts = np.bincount(grades)
    cdf = np.cumsum(counts)[:-1] / len(grades)
    # Grade k lies between cutpoints k and k + 1.
    cutpoints = np.concatenate([[-np.inf], np.log(cdf / (1 - cdf)), [np.inf]])
    weights = np.zeros(len(feature_rows))
    scores = np.zeros(len(grades))

    for sweep in range(_MAX_SWEEPS):
        is_full_sweep = sweep % _FULL_SWEEP_EVERY == 0
        max_change = 0.0
        gradients = 1 - sum(_cumulative_probabilities(cutpoints, grades, scores))
        for feature in (
            range(len(weights)) if is_full_sweep else np.flatnonzero(weights)
        ):
            rows = feature_rows[feature]
            if not weights[feature] and abs(gradients[rows].sum()) <= penalty:
                continue
            lower, upper = _cumulative_probabilities(
                cutpoints, grades[rows], scores[rows]
            )
            gradient = (1 - lower - upper).sum()
            hessian = (lower * (1 - lower) + upper * (1 - upper)).sum() + 1e-6
            target = weights[feature] - gradient / hessian
            target = np.sign(target) * max(abs(target) - penalty / hessian, 0.0)
            step = min(max(target - weights[feature], -_MAX_STEP), _MAX_STEP)
            weights[feature] += step
            scores[rows] += step
            max_change = max(max_change, abs(step))
        steps = _threshold_steps(cutpoints, grades, scores, counts)
        cutpoints[1:-1] += steps
        if is_full_sweep and max(max_change, np.abs(steps).max()) < _TOLERANCE:
            break
    return weights, cutpoints[1:-1]


def _cumulative_probabilities(
    cutpoints: np.ndarray, grades: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Return ``P(grade < observed)`` and ``P(grade <= observed)`` for each example."""
    return [
        0.5 + 0.5 * np.tanh((cutpoints[grades + offset] - scores) / 2)
        for offset in (0, 1)
    ]


def _threshold_steps(
    cutpoints: np.ndarray, grades: np.ndarray, scores: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute one Newton step for all thresholds, damped as needed to preserve their order."""
    lower, upper = _cumulative_probabilities(cutpoints, grades, scores)

    def sum_by_grade(values: np.ndarray) -> np.ndarray:
        return np.bincount(grades, values)

    # Each grade adds a barrier term to the loss that grows as the gap between its cutpoints closes.
    ratio = 1 / np.expm1(np.diff(cutpoints))
    gap_grad = counts * ratio
    gap_hess = counts * ratio * (1 + ratio)
    gradient = (sum_by_grade(upper - 1) - gap_grad)[:-1] + (
        sum_by_grade(lower) + gap_grad
    )[1:]
    diagonal = (sum_by_grade(upper * (1 - upper)) + gap_hess)[:-1]
    diagonal += (sum_by_grade(lower * (1 - lower)) + gap_hess)[1:]
    hessian = (
        np.diag(diagonal) - np.diag(gap_hess[1:-1], 1) - np.diag(gap_hess[1:-1], -1)
    )
    steps = -np.linalg.solve(hessian, gradient)
    steps /= max(1.0, np.abs(steps).max() / _MAX_STEP)
    while (np.diff(cutpoints[1:-1] + steps) <= 0).any():
        steps /= 2
    return steps
