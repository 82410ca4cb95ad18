"""Gaussian mixture models with full covariances, fitted by expectation-maximisation (EM).

Spark ML's GaussianMixture supports neither custom initialisation nor covariance regularisation. Both are needed
here because most customers have exactly one or two invoices. Each iteration is a single pass in which every task
sums the responsibility-weighted moments of its points, so only partial sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from patronscope.functions.geometry import (
    SCALED_FEATURE_COLUMNS,
    as_array,
    argmin_label,
    least_of,
)
from patronscope.functions.literals import double_literal
from patronscope.operators.centres import Centres
from patronscope.operators.groups import aggregate

MAX_ITERATIONS = 100

# EM has converged once the mean log density changes by less than this.
TOLERANCE = 1e-3

# Added to every variance so that a component fitted to identical values keeps a finite density.
VARIANCE_FLOOR = 1e-6

# A component whose total responsibility is below this has too little data to update and is left unchanged.
MIN_MASS = 1e-9


@dataclass(frozen=True, eq=False)
class Mixture:
    """Gaussian mixture parameters: a weight, mean and covariance matrix per component, sorted by component number."""

    numbers: tuple[int, ...]
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    axes: tuple[str, ...] = SCALED_FEATURE_COLUMNS

    @classmethod
    def from_rows(
        cls, rows: Iterable[Row], axes: Sequence[str] = SCALED_FEATURE_COLUMNS
    ) -> Mixture:
        """Build a mixture from rows of ``cluster_no``, ``weight``, ``means`` and ``covariance`` (row-major)."""
        sorted_rows = sorted(rows, key=lambda row: row.cluster_no)
        return cls(
            tuple(row.cluster_no for row in sorted_rows),
            np.array([row.weight for row in sorted_rows], dtype=float),
            np.array([row.means for row in sorted_rows], dtype=float),
            np.array([row.covariance for row in sorted_rows], dtype=float).reshape(
                -1, len(axes), len(axes)
            ),
            tuple(axes),
        )

    def whitening(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each component's matrix W and constant c, where log(weight * density(x)) = c - |W(x - mean)|^2 / 2."""
        cholesky_factors = np.linalg.cholesky(self.covariances)
        half_log_dets = np.log(np.diagonal(cholesky_factors, axis1=1, axis2=2)).sum(
            axis=1
        )
        log_constants = (
            np.log(self.weights)
            - half_log_dets
            - len(self.axes) / 2 * np.log(2 * np.pi)
        )
        return np.tril(np.linalg.inv(cholesky_factors)), log_constants

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the most likely component ``cluster_gmm``, all ``probabilities`` and the mixture's ``log_density``.

        Uses the log-sum-exp trick so that results stay finite for extreme outliers.
        """
        cost_cols = [f"_cost_{index}" for index in range(len(self.numbers))]
        cost_exprs = [
            self._cost(mean, matrix, const)
            for mean, matrix, const in zip(self.means, *self.whitening())
        ]
        relative_densities = [f"exp(_least - {cost_col})" for cost_col in cost_cols]
        return (
            points.selectExpr(
                "*",
                *[
                    f"{expr} AS {cost_col}"
                    for expr, cost_col in zip(cost_exprs, cost_cols)
                ],
            )
            .selectExpr("*", f"{least_of(cost_cols)} AS _least")
            .selectExpr("*", f"{' + '.join(relative_densities)} AS _total")
            .selectExpr(
                *points.columns,
                f"{argmin_label(cost_cols, self.numbers)} AS cluster_gmm",
                f"{as_array([f'{density} / _total' for density in relative_densities])} AS probabilities",
                "ln(_total) - _least AS log_density",
            )
        )

    def _cost(self, mean: np.ndarray, matrix: np.ndarray, log_constant: float) -> str:
        centred = [
            f"({axis} - {double_literal(value)})"
            for axis, value in zip(self.axes, mean)
        ]
        whitened = [
            " + ".join(f"{double_literal(w)} * {x}" for w, x in zip(row, centred) if w)
            for row in matrix
        ]
        return f"({' + '.join(f'pow({value}, 2)' for value in whitened)}) / 2 - {double_literal(log_constant)}"


@dataclass(frozen=True)
class MixtureFit:
    """A fitted mixture, the mean log density from its last iteration, and the number of iterations."""

    mixture: Mixture
    mean_log_density: float | None
    iterations: int


def fit_mixture(points: DataFrame, centres: Centres) -> MixtureFit:
    """Fit one component per k-means cluster, initialised from the cluster proportions, means and covariances."""
    axes = centres.axes
    cluster_stats = aggregate(
        centres.assign(points.select(*axes), "cluster_no"),
        ["cluster_no"],
        weight="count(*)",
        means=as_array([f"avg({axis})" for axis in axes]),
        covariance=as_array(
            [f"covar_pop({min(a, b)}, {max(a, b)})" for a in axes for b in axes]
        ),
    )
    raw = Mixture.from_rows(cluster_stats.collect(), axes)
    regularisation = VARIANCE_FLOOR * np.eye(len(axes))
    initial = replace(
        raw,
        weights=raw.weights / raw.weights.sum(),
        covariances=raw.covariances + regularisation,
    )
    return refit_mixture(points, initial)


def refit_mixture(points: DataFrame, mixture: Mixture) -> MixtureFit:
    """Warm-start EM from ``mixture``, keeping its component numbers. Cache ``points``: every iteration scans it."""
    points = points.select(*mixture.axes)
    fit = MixtureFit(mixture, None, 0)
    for iteration in range(1, MAX_ITERATIONS + 1):
        moments, log_density = _compute_weighted_moments(points, fit.mixture)
        num_points = moments[:, 0, 0].sum()
        previous_mean = fit.mean_log_density
        if num_points == 0:
            break
        fit = MixtureFit(
            _reestimate(fit.mixture, moments),
            float(log_density / num_points),
            iteration,
        )
        if (
            previous_mean is not None
            and abs(fit.mean_log_density - previous_mean) < TOLERANCE
        ):
            break
    return fit


def _compute_weighted_moments(
    points: DataFrame, mixture: Mixture
) -> tuple[np.ndarray, float]:
    """Run the E-step: return each component's sum of p * v v' and the total log density.

    Here p is the responsibility and v = (1, x - mean). Centring on the current mean avoids catastrophic
    cancellation in low-variance components.
    """
    means = mixture.means
    whitening_matrices, log_constants = mixture.whitening()
    shape = (len(means), len(mixture.axes) + 1, len(mixture.axes) + 1)

    def sum_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments, log_density = np.zeros(shape), 0.0
        for batch in batches:
            centred = (
                np.stack([column.to_numpy() for column in batch.columns])
                - means[:, :, None]
            )
            log_probs = (
                log_constants[:, None]
                - np.square(whitening_matrices @ centred).sum(axis=1) / 2
            )
            max_log_prob = log_probs.max(axis=0)
            relative_densities = np.exp(log_probs - max_log_prob)
            normaliser = relative_densities.sum(axis=0)
            augmented = np.concatenate([np.ones_like(centred[:, :1]), centred], axis=1)
            moments += (
                augmented * (relative_densities / normaliser)[:, None]
            ) @ augmented.transpose(0, 2, 1)
            log_density += (max_log_prob + np.log(normaliser)).sum()
        sums = np.append(moments, log_density)
        yield pa.record_batch({"entry": np.arange(len(sums)), "value": sums})

    partial_sums = points.mapInArrow(
        sum_partition_moments, "entry bigint, value double"
    )
    totals = np.zeros(np.prod(shape) + 1)
    for index, value in aggregate(
        partial_sums, ["entry"], value="sum(value)"
    ).collect():
        totals[index] = value
    return totals[:-1].reshape(shape), totals[-1]


def _reestimate(mixture: Mixture, moments: np.ndarray) -> Mixture:
    weights = mixture.weights.copy()
    means = mixture.means.copy()
    covariances = mixture.covariances.copy()
    masses = moments[:, 0, 0]
    for index in np.flatnonzero(masses >= MIN_MASS):
        normalised_moments = moments[index] / masses[index]
        mean_delta = normalised_moments[0, 1:]
        covariance = normalised_moments[1:, 1:] - np.outer(mean_delta, mean_delta)
        weights[index] = masses[index] / masses.sum()
        means[index] += mean_delta
        covariances[index] = (covariance + covariance.T) / 2 + VARIANCE_FLOOR * np.eye(
            len(mean_delta)
        )
    return replace(mixture, weights=weights, means=means, covariances=covariances)
