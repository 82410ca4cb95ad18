"""Distance matrices for the numpy steps that run inside tasks."""

from __future__ import annotations

import numpy as np


def pairwise_squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The matrix of squared distances, from differences and so accurate even for points that nearly coincide."""
    gaps = np.zeros((len(points), len(others)), dtype=points.dtype)
    for axis in range(points.shape[1]):
        difference = np.subtract.outer(points[:, axis], others[:, axis])
        gaps += np.square(difference, out=difference)
    return gaps


def squared_distance_factors(
    points: np.ndarray, padding: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``left`` and ``right`` such that left[i] . right[j] = |x_i - x_j|^2 + padding[i] + padding[j].

    One matrix product then gives a whole block of distances, several times faster than :func:`squared_gaps`.
    The norms are shaved by their rounding error, so that the product for equal points is never above the padding.
    """
    norms = (
        np.square(points).sum(axis=1) * (1 - 4 * np.finfo(points.dtype).eps) + padding
    )
    ones = np.ones_like(norms)
    return np.column_stack([points, norms, ones]), np.column_stack(
        [-2 * points, ones, norms]
    )
