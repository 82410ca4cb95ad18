"""k-means with restarts, where one Spark aggregation runs an iteration for every initialization of every model.

Spark ML fits one initialization at a time and does not accept initial centres, so an elbow curve would need ninety
sequential fits. Here the initial centres are sampled from a grid summary (see :mod:`patronscope.operators.seeding`),
and each point is evaluated against all unconverged fits in the same pass. Per-cluster sums are partially aggregated
before the shuffle, and only those sums leave the executors. The best fit is selected by its inertia on all points.

``points`` contains the scaled features. It is read once per iteration and should be cached or materialized.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from patronscope.functions.geometry import SQUARED_DISTANCE_EPSILON, as_array
from patronscope.operators.agreement import compare_labels
from patronscope.operators.centres import Centres, with_nearest_centre_from_array
from patronscope.operators.groups import aggregate
from patronscope.operators.seeding import (
    DEFAULT_SEEDING,
    SeedingConfig,
    starting_centres,
)
from patronscope.runtime import create_small_df

log = logging.getLogger(__name__)

DEFAULT_NUM_CLUSTERS = 4
ELBOW_RANGE = range(2, 11)
MAX_ITERATIONS = 300

# A fit has converged when the sum of squared centre shifts is at most this fraction of the inertia per point.
TOLERANCE = 1e-4

# Absolute tolerance on the sum of squared centre shifts for a warm start.
WARM_START_TOLERANCE = 1e-4

# Step multiplier for centres that keep moving in the same direction. Any factor below 2 still lowers the inertia.
OVERRELAXATION_FACTOR = 1.9


class TooFewPointsError(ValueError):
    """Raised when there are fewer distinct points than clusters."""


@dataclass(frozen=True, eq=False)
class KMeansInit:
    """Initial centres for a k-means fit."""

    centres: Centres
    start_no: int = 0


@dataclass(frozen=True, eq=False, kw_only=True)
class KMeansFit(KMeansInit):
    """Centres with the size, mean and inertia of each cluster."""

    sizes: np.ndarray
    means: np.ndarray
    inertias: np.ndarray
    iterations: int = 0

    @property
    def inertia(self) -> float:
        """The sum of all points' squared distances to their centre."""
        return float(self.inertias.sum())

    @property
    def customers(self) -> int:
        """The number of points."""
        return int(self.sizes.sum())

    @property
    def pending_move(self) -> float:
        """The sum of squared centre shifts that the next iteration would produce."""
        return float(np.square(self.means - self.centres.coordinates).sum())

    @property
    def converged(self) -> bool:
        """Whether ``pending_move`` is within tolerance, relative to the inertia per point."""
        return (
            self.pending_move
            <= TOLERANCE * self.inertia / self.customers + SQUARED_DISTANCE_EPSILON
        )

    def moved_to(self, coordinates: np.ndarray) -> KMeansInit:
        """Return an initialization with the same ``start_no`` and the given centre coordinates."""
        return KMeansInit(replace(self.centres, coordinates=coordinates), self.start_no)

    def numbered_by_value(self) -> KMeansFit:
        """Renumber clusters by ascending coordinates, last axis first, so equivalent fits get the same labels."""
        order = np.lexsort(self.centres.coordinates.round(9).T)
        centres = replace(self.centres, coordinates=self.centres.coordinates[order])
        return replace(
            self,
            centres=centres,
            sizes=self.sizes[order],
            means=self.means[order],
            inertias=self.inertias[order],
        )


def fit_kmeans(
    points: DataFrame,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    seeding: SeedingConfig = DEFAULT_SEEDING,
) -> KMeansFit:
    """Fit several initializations on all points and return the best fit."""
    return select_best_fit(
        fit_all_inits(points, generate_inits(points, [clusters], seeding))
    )


def generate_inits(
    points: DataFrame,
    cluster_counts: Sequence[int],
    seeding: SeedingConfig = DEFAULT_SEEDING,
) -> list[KMeansInit]:
    """Generate initializations for each k with enough distinct points, ordered by k and ``start_no``."""
    init_rows = (
        starting_centres(points, cluster_counts, seeding)
        .selectExpr("k", "inline(starts)")
        .collect()
    )
    return [
        KMeansInit(Centres.numbered(centres, seeding.axes), start_no)
        for _, start_no, centres in sorted(init_rows)
    ]


def fit_all_inits(points: DataFrame, starts: Sequence[KMeansInit]) -> list[KMeansFit]:
    """Fit each initialization to convergence on all points. Duplicate initializations are fitted only once."""
    keys = [start.centres.coordinates.tobytes() for start in starts]
    first_indices = [keys.index(key) for key in keys]
    unique_starts = [
        KMeansInit(starts[index].centres, index) for index in sorted(set(first_indices))
    ]
    fits = {
        fit.start_no: fit.numbered_by_value()
        for fit in fit_until_converged(points, unique_starts)
    }
    return [
        replace(fits[index], start_no=start.start_no)
        for start, index in zip(starts, first_indices)
        if index in fits
    ]


def select_best_fit(fits: Sequence[KMeansFit]) -> KMeansFit:
    """Return the fit with the lowest inertia, taking the first on a tie."""
    if not fits:
        raise TooFewPointsError("There are fewer distinct customers than clusters.")
    return min(fits, key=lambda fit: fit.inertia)


def fit_elbow_curve(
    points: DataFrame,
    cluster_counts: Sequence[int] = ELBOW_RANGE,
    seeding: SeedingConfig = DEFAULT_SEEDING,
) -> list[KMeansFit]:
    """Return the best fit for each cluster count with enough distinct points."""
    return select_best_fit_per_k(
        points, fit_all_inits(points, generate_inits(points, cluster_counts, seeding))
    )


def select_best_fit_per_k(
    points: DataFrame, fits: Sequence[KMeansFit]
) -> list[KMeansFit]:
    """Return the best fit for each cluster count, in ascending order. Inertia never increases with the count."""
    best_fits: list[KMeansFit] = []
    for k in sorted({len(fit.centres) for fit in fits}):
        fit = select_best_fit([fit for fit in fits if len(fit.centres) == k])
        if best_fits and fit.inertia > best_fits[-1].inertia:
            # Every fit reached a poor local minimum. Adding centres to the smaller model can only lower its inertia.
            padded_coordinates = np.resize(
                best_fits[-1].centres.coordinates, fit.centres.coordinates.shape
            )
            fit = select_best_fit(
                fit_until_converged(points, [fit.moved_to(padded_coordinates)])
            ).numbered_by_value()
        best_fits.append(fit)
    return best_fits


def fit_until_converged(
    points: DataFrame, starts: Sequence[KMeansInit]
) -> list[KMeansFit]:
    """Iterate each initialization until it converges with no empty clusters, preserving order and numbering.

    An empty cluster is reseeded at the farthest point of another cluster. An initialization is dropped if that is
    impossible because there are fewer distinct points than clusters. A fit that has not converged after
    ``MAX_ITERATIONS`` is returned as is, with a warning.
    """
    active = dict(enumerate(starts))
    finished = {}
    previous_shifts = {}
    iteration = 0
    while active:
        iteration += 1
        fits = dict(zip(active, compute_cluster_stats(points, list(active.values()))))
        fits_to_reseed = {
            index: fit for index, fit in fits.items() if not fit.sizes.all()
        }
        active = (
            _reseed_empty_clusters(points, fits_to_reseed) if fits_to_reseed else {}
        )
        for index in fits.keys() - fits_to_reseed.keys():
            fit = fits[index]
            if fit.converged or iteration >= MAX_ITERATIONS:
                finished[index] = replace(fit, iterations=iteration)
            else:
                shift = fit.means - fit.centres.coordinates
                same_direction = (shift * previous_shifts.get(index, 0)).sum() > 0
                active[index] = fit.moved_to(
                    fit.means + same_direction * (OVERRELAXATION_FACTOR - 1) * shift
                )
                previous_shifts[index] = shift
    if num_unconverged := sum(not fit.converged for fit in finished.values()):
        log.warning(
            "%d k-means starts have not converged after %d iterations.",
            num_unconverged,
            MAX_ITERATIONS,
        )
    return [finished[index] for index in sorted(finished)]


def warm_start(points: DataFrame, centres: Centres) -> KMeansFit:
    """Refit from saved centres to keep cluster numbers stable. Centres of empty clusters are left unchanged."""
    (fit,) = compute_cluster_stats(points, [KMeansInit(centres)])
    for iteration in range(1, MAX_ITERATIONS + 1):
        squared_shift = fit.pending_move
        fit = replace(
            compute_cluster_stats(points, [fit.moved_to(fit.means)])[0],
            iterations=iteration,
        )
        if squared_shift <= WARM_START_TOLERANCE:
            break
    return fit


def compute_cluster_stats(
    points: DataFrame, starts: Sequence[KMeansInit]
) -> list[KMeansFit]:
    """Compute each cluster's size, mean and inertia for all initializations in one pass over the points."""
    cluster_stats = aggregate(
        assign_nearest_per_init(points, starts),
        ["fit_no", "nearest"],
        size="count(*)",
        mean=as_array([f"avg({axis})" for axis in starts[0].centres.axes]),
        inertia="sum(squared_distance)",
    )
    fits = [_empty_fit(start) for start in starts]
    for row in cluster_stats.collect():
        fit = fits[row.fit_no]
        fit.sizes[row.nearest], fit.means[row.nearest], fit.inertias[row.nearest] = (
            row.size,
            row.mean,
            row.inertia,
        )
    return fits


def assign_nearest_per_init(
    points: DataFrame, starts: Sequence[KMeansInit]
) -> DataFrame:
    """Return one row per point and initialization (indexed by ``fit_no``), with the ``nearest`` centre's index."""
    # Passing the centres as one literal keeps them out of the generated code, so it compiles once for all passes.
    init_records = [
        {"fit_no": fit_no, "centres": start.centres.coordinates.tolist()}
        for fit_no, start in enumerate(starts)
    ]
    schema = "array<struct<fit_no: int, centres: array<array<double>>>>"
    with_centres = points.selectExpr(
        "*", f"inline(from_json('{json.dumps(init_records)}', '{schema}'))"
    )
    return with_nearest_centre_from_array(
        with_centres,
        max(len(start.centres) for start in starts),
        starts[0].centres.axes,
    )


def restart_agreement(points: DataFrame, fits: Sequence[KMeansFit]) -> DataFrame:
    """Return each fit's centres, inertia, ``best`` flag and adjusted Rand index against the best fit."""
    best_fit = select_best_fit(fits)
    labels = assign_nearest_per_init(best_fit.centres.assign(points), fits)
    agreement = compare_labels(labels, "cluster_kmeans", "nearest", ["fit_no"]).select(
        "fit_no", "ari"
    )
    fit_summaries = create_small_df(
        points.sparkSession,
        [
            (
                fit_no,
                fit.start_no,
                fit.customers,
                fit.centres.coordinates.tolist(),
                fit.inertia,
                fit is best_fit,
            )
            for fit_no, fit in enumerate(fits)
        ],
        "fit_no int, start_no int, customers bigint, centres array<array<double>>, inertia double, best boolean",
    )
    return fit_summaries.join(agreement, "fit_no").select(
        "start_no", "customers", "centres", "inertia", "ari", "best"
    )


def _empty_fit(start: KMeansInit) -> KMeansFit:
    num_clusters = len(start.centres)
    means = start.centres.coordinates.copy()
    sizes = np.zeros(num_clusters, dtype=np.int64)
    inertias = np.zeros(num_clusters)
    return KMeansFit(
        start.centres, start.start_no, sizes=sizes, means=means, inertias=inertias
    )


def _reseed_empty_clusters(
    points: DataFrame, fits_to_reseed: dict[int, KMeansFit]
) -> dict[int, KMeansInit]:
    """Reseed empty clusters at the farthest points of clusters that contain more than one distinct point."""
    fits = list(fits_to_reseed.values())
    point_expr = as_array(fits[0].centres.axes)
    cluster_stats = aggregate(
        assign_nearest_per_init(points, fits),
        ["fit_no", "nearest"],
        divisible=f"min({point_expr}) <> max({point_expr})",
        farthest=f"max(struct(squared_distance, {point_expr} AS point))",
    )
    candidates_by_fit: dict[int, list] = {}
    for row in sorted(
        cluster_stats.filter("divisible").collect(),
        key=lambda row: row.farthest,
        reverse=True,
    ):
        candidates_by_fit.setdefault(row.fit_no, []).append(row.farthest.point)

    reseeded = {}
    for fit_no, (index, fit) in enumerate(fits_to_reseed.items()):
        if fit_no in candidates_by_fit:
            coordinates = fit.means.copy()
            for empty_index, candidate in zip(
                np.flatnonzero(fit.sizes == 0), candidates_by_fit[fit_no]
            ):
                coordinates[empty_index] = candidate
            reseeded[index] = fit.moved_to(coordinates)
    return reseeded
