"""Weighted non-negative least squares (NNLS) for any number of rows and a small number of features.

Spark aggregates the rows into normal equations, whose size depends only on the number of features. These
are solved with the active-set method of Lawson and Hanson, "Solving Least Squares Problems" (1974).
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit

# Convergence tolerance relative to the initial gradient; anything smaller is rounding error.
_TOLERANCE = 1e-13


def normal_equations(
    features: Sequence[Column], target: Column, weight: Column
) -> Column:
    """Aggregate to an augmented matrix: per feature, its weighted products with all features and then the target."""

    def weighted_dot(left: Column, right: Column) -> Column:
        return coalesce(F.sum(left * right * weight), lit(0.0))

    return array(
        *(
            array(*(weighted_dot(feature, other) for other in [*features, target]))
            for feature in features
        )
    )


def solve_non_negative(equations: Sequence[Sequence[float]]) -> list[float]:
    """Return the non-negative coefficients that minimise the squared error for the given :func:`normal_equations`.

    If features are collinear, this is one of several solutions, which all give the same fitted values.
    """
    augmented = np.array(equations, dtype=float)
    scale = np.sqrt(augmented.diagonal())
    scale = np.where(scale > 0, scale, 1)
    gram = augmented[:, :-1] / np.outer(scale, scale)
    moments = augmented[:, -1] / scale

    solution, visited = np.zeros(len(moments)), set()
    # The error decreases on each iteration, so a set of free coefficients can only recur through rounding.
    while (free_mask := solution > 0).tobytes() not in visited:
        visited.add(free_mask.tobytes())
        gradient = np.where(free_mask, 0, moments - gram @ solution)
        if gradient.max() <= _TOLERANCE * np.abs(moments).max():
            break
        free_mask[gradient.argmax()] = True
        solution = _solve_active_set(gram, moments, solution, free_mask)
    return (solution / scale).tolist()


def _solve_active_set(
    gram: np.ndarray, moments: np.ndarray, current: np.ndarray, free_mask: np.ndarray
) -> np.ndarray:
    """Step toward the unconstrained solution for the free coefficients, fixing at 0 any that reach the bound."""
    while True:
        candidate = np.zeros(len(moments))
        candidate[free_mask] = np.linalg.lstsq(
            gram[np.ix_(free_mask, free_mask)], moments[free_mask]
        )[0]
        negative_indices = np.flatnonzero(candidate < 0)
        if not len(negative_indices):
            return candidate
        step_sizes = current[negative_indices] / (
            current[negative_indices] - candidate[negative_indices]
        )
        current = current + step_sizes.min() * (candidate - current)
        free_mask[negative_indices[step_sizes.argmin()]] = False
