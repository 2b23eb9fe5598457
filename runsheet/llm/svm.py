"""Linear support vector machine for sparse features, with Platt scaling for probabilities."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The unique indices of a row's non-zero features, and their values.
SparseRow = tuple[np.ndarray, np.ndarray]

MAX_EPOCHS = 30
GRADIENT_TOLERANCE = 0.1
NEWTON_STEPS = 50


def fit_hinge(
    rows: Sequence[SparseRow], is_positive: np.ndarray, num_features: int, cost: float
) -> np.ndarray:
    """Fit weights that minimize ``|w|**2 / 2`` plus ``cost`` times the sum of the hinge losses.

    Uses dual coordinate descent (Hsieh et al., 2008): each step solves exactly for one row's dual
    variable within ``[0, cost]``. Stops when no projected gradient exceeds the tolerance, or after
    ``MAX_EPOCHS``.
    """
    weights = np.zeros(num_features, np.float32)
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    squared_norms = [float(values @ values) for _, values in rows]
    alphas = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            (indices, values), old_alpha = rows[i], alphas[i]
            row_weights = weights.take(indices)
            gradient = signs[i] * float(row_weights @ values) - 1
            new_alpha = min(max(old_alpha - gradient / squared_norms[i], 0.0), cost)
            if new_alpha != old_alpha:
                max_violation = max(max_violation, abs(gradient))
                alphas[i] = new_alpha
                weights.put(
                    indices, row_weights + (new_alpha - old_alpha) * signs[i] * values
                )
        if max_violation < GRADIENT_TOLERANCE:
            break
    return weights


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return (1 + np.tanh(x / 2)) / 2


def fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to probabilities (Platt, 1999).

    Targets are smoothed as in the paper, so the fit stays finite when the classes are separable.
    """
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probabilities = sigmoid(design_matrix @ coefficients)
        # The diagonal term damps the Newton step when all margins are nearly equal.
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (targets - probabilities)
        )
    return float(coefficients[0]), float(coefficients[1])
