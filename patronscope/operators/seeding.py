"""Initial k-means centroids, computed from a grid aggregation of the points.

k-means++ needs one pass over the points per centroid per initialization. Instead, Spark aggregates the points into
grid cells once, and each initialization runs k-means++ and Lloyd's algorithm on the weighted cells. Iterations on the
full data then start close to convergence. The number of cells depends on the grid, not on the number of customers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronscope.functions.geometry import (
    SCALED_FEATURE_COLUMNS,
    SQUARED_DISTANCE_EPSILON,
    grid_index,
    total_variance,
)
from patronscope.operators.groups import aggregate, with_group_values
from patronscope.operators.matrices import pairwise_squared_distances
from patronscope.runtime import materialize_with_metrics

# Resolutions are in cells per standard deviation. A finer grid is tried only where the previous one is too coarse.
REFINEMENT_FACTOR = 8
RESOLUTIONS = tuple(32 * REFINEMENT_FACTOR**step for step in range(12))

# One task holds all cells of an initialization in memory, so a grid is not refined if it could exceed this limit.
MAX_CELLS = 1_000_000

# A grid is too coarse if its within-cell sum of squares exceeds this fraction of the best initialization's inertia.
MAX_WITHIN_CELL_VARIANCE_RATIO = 0.05

MAX_LLOYD_ITERATIONS = 300


@dataclass(frozen=True)
class SeedingConfig:
    """The number of independent initializations, the random seed and the scaled feature columns."""

    starts: int = 10
    seed: int = 42
    axes: tuple[str, ...] = SCALED_FEATURE_COLUMNS


DEFAULT_SEEDING = SeedingConfig()


def aggregate_grid_cells(
    points: DataFrame, axes: Sequence[str], resolution: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the point count (``weight``), mean and ``variance`` for each group and non-empty grid ``cell``."""
    index_columns = [f"_cell_{axis}" for axis in axes]
    index_exprs = [
        f"{grid_index(axis, resolution)} AS {column}"
        for axis, column in zip(axes, index_columns)
    ]
    mean_exprs = {axis: f"avg({axis})" for axis in axes}
    cells = aggregate(
        points,
        [*by, *index_exprs],
        weight="count(*)",
        variance=total_variance(axes),
        **mean_exprs,
    )
    return cells.selectExpr(
        *by,
        f"concat_ws(' ', {', '.join(index_columns)}) AS cell",
        "weight",
        "variance",
        *axes,
    )


def starting_centres(
    points: DataFrame,
    cluster_counts: Sequence[int],
    seeding: SeedingConfig = DEFAULT_SEEDING,
    by: Sequence[str] = (),
    resolutions: Sequence[int] = RESOLUTIONS,
) -> DataFrame:
    """Return the initial centroids for each group and cluster count ``k``.

    Each element of ``starts`` has a ``start_no`` and sorted ``centres``. A group with fewer than k distinct points
    has no row for that k.
    """
    cells = aggregate_grid_cells(points, seeding.axes, resolutions[0], by)
    starts, metrics = materialize_with_metrics(
        _generate_initial_centres(cells, cluster_counts, seeding, by),
        unresolved="collect_set(if(too_coarse, k, NULL))",
    )
    resolved = starts.filter("NOT too_coarse AND size(starts) > 0").drop("too_coarse")
    if not metrics["unresolved"] or len(resolutions) == 1:
        return resolved
    if by:
        points = with_group_values(
            points, starts.filter("too_coarse").select(*by).distinct(), by
        )
    return resolved.union(
        starting_centres(
            points, sorted(metrics["unresolved"]), seeding, by, resolutions[1:]
        )
    )


def _generate_initial_centres(
    cells: DataFrame,
    cluster_counts: Sequence[int],
    seeding: SeedingConfig,
    by: Sequence[str],
) -> DataFrame:
    """Run k-means++ and Lloyd's algorithm on the cells, in parallel for each group and ``start_no``."""
    axes = list(seeding.axes)
    seed = seeding.seed
    keys = [*by, "start_no"]

    def initialize_centres(group: pa.Table) -> pa.Table:
        # Sort so that sampling is deterministic regardless of row order after the shuffle.
        group = group.sort_by("cell")
        means = np.column_stack(group.select(axes).columns)
        weights = group["weight"].to_numpy().astype(float)
        within_cell_sse = (
            group["variance"].to_numpy() @ weights
            - SQUARED_DISTANCE_EPSILON * weights.sum()
        )
        can_refine = (
            min(weights.sum(), len(means) * REFINEMENT_FACTOR ** len(axes)) <= MAX_CELLS
        )
        centres_per_k, too_coarse = [], []
        for k in cluster_counts:
            if len(means) < k:
                centres_per_k.append(None)
                too_coarse.append(within_cell_sse > 0)
                continue
            rng = np.random.default_rng([seed, k, group["start_no"][0].as_py()])
            centres = _run_weighted_lloyd(
                means, weights, _kmeans_plus_plus(means, weights, k, rng)
            )
            centres_per_k.append(sorted(centres.tolist()))
            too_coarse.append(
                can_refine
                and within_cell_sse
                > MAX_WITHIN_CELL_VARIANCE_RATIO
                * pairwise_squared_distances(centres, means).min(axis=0)
                @ weights
            )
        result_columns = {
            "k": pa.array(cluster_counts, pa.int32()),
            "too_coarse": too_coarse,
        }
        result_columns["centres"] = pa.array(
            centres_per_k, pa.list_(pa.list_(pa.float64()))
        )
        return pa.table(
            {key: group[key].take([0] * len(cluster_counts)) for key in keys}
            | result_columns
        )

    replicated_cells = cells.selectExpr(
        "*", f"explode(sequence(0, {seeding.starts - 1})) AS start_no"
    )
    if not by:
        # The data is small but the work is CPU-bound, so fix the partition count to prevent AQE from coalescing it.
        replicated_cells = replicated_cells.repartitionById(seeding.starts, "start_no")
    schema = f"{replicated_cells.select(*keys).schema.toDDL()}, k int, too_coarse boolean, centres array<array<double>>"
    return aggregate(
        replicated_cells.groupBy(*keys).applyInArrow(
            initialize_centres, schema.replace(" NOT NULL", "")
        ),
        [*by, "k"],
        too_coarse="any(too_coarse)",
        starts="collect_list(struct(start_no, centres)) FILTER (WHERE centres IS NOT NULL)",
    )


def _kmeans_plus_plus(
    means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select ``k`` centroids from weighted cells using greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    centre_indices = [rng.choice(len(means), p=weights / weights.sum())]
    min_sq_distances = pairwise_squared_distances(means[centre_indices], means)[0]
    while len(centre_indices) < k:
        sampling_weights = weights * min_sq_distances
        candidates = rng.choice(
            len(means),
            size=2 + int(np.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances, pairwise_squared_distances(means[candidates], means)
        )
        best_index = np.argmin(candidate_sq_distances @ weights)
        centre_indices.append(candidates[best_index])
        min_sq_distances = candidate_sq_distances[best_index]
    return means[centre_indices]


def _run_weighted_lloyd(
    means: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on weighted cells until the assignments converge or the iteration limit is reached."""
    labels = None
    for _ in range(MAX_LLOYD_ITERATIONS):
        previous_labels, labels = labels, pairwise_squared_distances(
            centres, means
        ).argmin(axis=0)
        if np.array_equal(previous_labels, labels):
            break
        sizes = np.bincount(labels, weights, len(centres))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, weights * values, len(centres)) for values in means.T]
        )
        centres = np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)
    return centres
