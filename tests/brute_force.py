"""Simple single-machine reference implementations of the models and metrics, used to verify the Spark versions."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from math import comb

import numpy as np
import pandas as pd

from patronscope.functions.geometry import FEATURES
from patronscope.queries.inputs_sql import CUSTOMERS
from tests.support import run_sql


def table(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def load_current_customers(data_dir: str) -> pd.DataFrame:
    return table(data_dir, f"{CUSTOMERS} ORDER BY customer_id")


def standardise_features(customers_pdf: pd.DataFrame) -> np.ndarray:
    values = customers_pdf[list(FEATURES)].to_numpy(dtype=float)
    has_variance = np.ptp(values, axis=0) > 0
    return (values - values.mean(axis=0)) / np.where(
        has_variance, values.std(axis=0), np.inf
    )


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(
            (points[:, [dim]] - other_points[:, dim]) ** 2
            for dim in range(points.shape[1])
        )
    )


def nearest(points: np.ndarray, centres) -> np.ndarray:
    return pairwise_distances(points, np.array(list(centres))).argmin(axis=1)


def inertia(points: np.ndarray, centres) -> float:
    return float(
        (pairwise_distances(points, np.array(list(centres))).min(axis=1) ** 2).sum()
    )


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def run_lloyd(
    points: np.ndarray, centres: np.ndarray, tolerance: float = 1e-12
) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centres and iteration count. Empty clusters keep their centres."""
    for iteration in range(1, 301):
        labels = nearest(points, centres)
        new_centres = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centres)
            ]
        )
        squared_shift, centres = ((new_centres - centres) ** 2).sum(), new_centres
        if squared_shift <= tolerance:
            break
    return centres, iteration


def find_best_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest inertia across ``n_init`` converged runs with k-means++ initialisation."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            weights = pairwise_distances(points, centres).min(axis=1) ** 2
            centres = np.vstack(
                [centres, rng.choice(points, p=weights / weights.sum())]
            )
        inertias.append(inertia(points, run_lloyd(points, centres, 0.0)[0]))
    return min(inertias)


def assert_good_kmeans(
    points: np.ndarray, labels, k: int = 4, max_inertia_ratio: float = 1.05
) -> None:
    """Assert that the labels form a converged clustering with inertia close to the best found.

    No cluster may be empty, and identical points must share a label.
    """
    labels = np.asarray(labels, dtype=int)
    assert sorted(set(labels)) == list(range(k))
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == len(
        np.unique(points, axis=0)
    )
    means = cluster_means(points, labels)
    assert (nearest(points, means) == labels).mean() >= 0.99
    assert (
        (points - means[labels]) ** 2
    ).sum() <= max_inertia_ratio * find_best_inertia(points, k) + 1e-18


def silhouette_samples(points: np.ndarray, labels) -> np.ndarray:
    """Compute each point's exact silhouette coefficient from all pairwise distances."""
    membership = np.asarray(labels)[:, None] == np.unique(labels)
    cluster_sizes = membership.sum(axis=0)
    chunks = np.array_split(points, 1 + len(points) // 200)
    distance_sums = np.vstack(
        [
            pairwise_distances(chunk, points) @ membership.astype(float)
            for chunk in chunks
        ]
    )
    n_other_members = membership @ cluster_sizes - 1
    a = distance_sums[membership] / np.maximum(n_other_members, 1)
    b = np.where(membership, np.inf, distance_sums / cluster_sizes).min(axis=1)
    return np.where(
        n_other_members > 0, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0.0
    )


def adjusted_rand_index(labels_a, labels_b) -> float | None:
    """Compute the adjusted Rand index with exact arithmetic, rounded to 4 decimal places."""
    if len(labels_a) < 2:
        return 1.0 if len(labels_a) else None
    index, pairs_a, pairs_b = (
        sum(comb(n, 2) for n in Counter(labels).values())
        for labels in (zip(labels_a, labels_b), labels_a, labels_b)
    )
    expected = Fraction(pairs_a * pairs_b, comb(len(labels_a), 2))
    max_index = Fraction(pairs_a + pairs_b, 2)
    return (
        1.0
        if max_index == expected
        else float(round((index - expected) / (max_index - expected), 4))
    )


def compute_mixture_posteriors(
    points: np.ndarray, components: list[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's posterior probabilities and log density, given (weight, mean, covariance) components."""
    log_joint = np.column_stack(
        [
            np.log(weight)
            - np.log(np.linalg.det(2 * np.pi * covariance)) / 2
            - ((points - mean) * np.linalg.solve(covariance, (points - mean).T).T).sum(
                axis=1
            )
            / 2
            for weight, mean, covariance in components
        ]
    )
    log_density = np.logaddexp.reduce(log_joint, axis=1)
    return np.exp(log_joint - log_density[:, None]), log_density


def component(points: np.ndarray, posteriors: np.ndarray) -> tuple:
    """Estimate a mixture component's weight, mean and covariance from its posterior probabilities."""
    mean = np.average(points, axis=0, weights=posteriors)
    covariance = (points - mean).T * posteriors @ (points - mean) / posteriors.sum()
    return posteriors.mean(), mean, covariance + 1e-6 * np.eye(points.shape[1])


def tsne(points: np.ndarray, perplexity: float = 30.0) -> np.ndarray:
    """Compute an exact t-SNE embedding using all pairwise interactions."""
    n_samples = len(points)
    squared_distances = pairwise_distances(points, points) ** 2
    np.fill_diagonal(squared_distances, np.inf)
    squared_distances -= squared_distances.min(axis=1, keepdims=True)
    low = np.full((n_samples, 1), -30.0)
    high = np.full((n_samples, 1), 30.0)
    for _ in range(40):
        mid = (low + high) / 2
        conditional_p = np.exp(-squared_distances * np.exp(mid))
        conditional_p /= conditional_p.sum(axis=1, keepdims=True)
        entropy_too_high = -(conditional_p * np.log(conditional_p + 1e-300)).sum(
            axis=1, keepdims=True
        ) > np.log(perplexity)
        low = np.where(entropy_too_high, mid, low)
        high = np.where(entropy_too_high, high, mid)

    joint_p = (conditional_p + conditional_p.T) / (2 * n_samples)
    embedding = np.random.default_rng(0).normal(0, 1e-4, (n_samples, 2))
    velocity = 0.0
    for exaggeration in [12.0] * 250 + [1.0] * 750:
        kernel = 1 / (1 + pairwise_distances(embedding, embedding) ** 2) - np.eye(
            n_samples
        )
        forces = (exaggeration * joint_p - kernel / kernel.sum()) * kernel
        velocity = 0.8 * velocity + n_samples / exaggeration * (
            forces @ embedding - forces.sum(axis=1)[:, None] * embedding
        )
        embedding += velocity
    return embedding
