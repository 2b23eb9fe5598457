"""Quantiles of the beta distribution, for exact binomial bounds and posterior bounds."""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BISECTION_STEPS = 36
TOLERANCE = 1e-12


def _continued_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate the denominator ``1 + d1 / (1 + d2 / ...)`` of DLMF 8.17.22 by Lentz's method."""
    value = np.ones_like(x)
    numerators = np.ones_like(x)
    denominators = np.zeros_like(x)
    active_indices = np.arange(len(x))
    for step in count(1):
        m = step // 2
        factor = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = factor * x / ((a + step - 1) * (a + step))
        numerators = 1 + term / numerators
        denominators = 1 / (1 + term * denominators)
        value[active_indices] *= numerators * denominators
        unconverged = np.abs(numerators * denominators - 1) > TOLERANCE
        if not unconverged.any():
            return value
        active_indices = active_indices[unconverged]
        x = x[unconverged]
        a = a[unconverged]
        b = b[unconverged]
        numerators = numerators[unconverged]
        denominators = denominators[unconverged]


def beta_quantiles(probability: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the element-wise inverse CDF of Beta(a, b) at ``probability`` by bisection."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_beta = log_gamma(a) + log_gamma(b) - log_gamma(a + b)
    x = np.full(len(a), 0.5)
    for step in range(2, BISECTION_STEPS + 2):
        # The continued fraction converges quickly below the mean; above it, use the symmetry relation.
        use_symmetry = x > (a + 1) / (a + b + 2)
        y, p, q = np.where(use_symmetry, (1 - x, b, a), (x, a, b))
        prefactor = np.exp(a * np.log(x) + b * np.log1p(-x) - log_beta)
        tail = prefactor / (p * _continued_fraction(y, p, q))
        x += (
            np.where(np.where(use_symmetry, 1 - tail, tail) < probability, 1, -1)
            * 0.5**step
        )
    return x


def beta_quantile(probability: Column, a: Column, b: Column) -> Column:
    """Apply ``beta_quantiles`` to columns without nulls. ``a`` and ``b`` must be positive."""

    def compute_quantiles(probability: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantiles(probability.to_numpy(), a.to_numpy(), b.to_numpy())
        )

    return F.arrow_udf(compute_quantiles, "double")(
        *(column.cast("double") for column in (probability, a, b))
    )
