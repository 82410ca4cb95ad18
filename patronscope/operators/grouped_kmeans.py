"""Fit one k-means model per group, for any number of groups, without collecting centres to the driver."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronscope.functions.geometry import (
    SQUARED_DISTANCE_EPSILON,
    as_array,
    array_elements,
    squared_distance,
)
from patronscope.operators.centres import with_nearest_centre_from_array
from patronscope.operators.groups import aggregate, with_group_values
from patronscope.operators.kmeans import DEFAULT_NUM_CLUSTERS, MAX_ITERATIONS, TOLERANCE
from patronscope.operators.seeding import (
    DEFAULT_SEEDING,
    SeedingConfig,
    starting_centres,
)
from patronscope.runtime import materialize_with_metrics

log = logging.getLogger(__name__)


def fit_per_group(
    points: DataFrame,
    by: Sequence[str],
    clusters: int = DEFAULT_NUM_CLUSTERS,
    seeding: SeedingConfig = DEFAULT_SEEDING,
) -> DataFrame:
    """Return the best centres (``by``, ``cluster_no`` and the axes) for each group with enough distinct points.

    Every distinct initialization is fitted on all points of its group, using the convergence criterion of
    :func:`patronscope.operators.kmeans.fit_until_converged`. A group's points stay distributed across all
    partitions, so skewed group sizes do not slow down the fit.
    """
    inits = starting_centres(points, [clusters], seeding, by).selectExpr(
        *by, "inline(starts)"
    )
    fits = aggregate(
        inits,
        [*by, "centres"],
        start_no="min(start_no)",
        inertia="0D",
        converged="false",
    )
    for _ in range(MAX_ITERATIONS):
        updated_fits = _run_lloyd_iteration(
            points, fits.filter("NOT converged"), by, clusters, seeding.axes
        )
        # Rebalance after the union so that the partition count does not grow with every iteration.
        all_fits = fits.filter("converged").unionByName(updated_fits).hint("rebalance")
        fits, metrics = materialize_with_metrics(
            all_fits, columnar=True, running="count_if(NOT converged)"
        )
        if not metrics["running"]:
            break
    else:
        log.warning(
            "%d k-means starts have not converged after %d iterations.",
            metrics["running"],
            MAX_ITERATIONS,
        )
    best_fits = aggregate(
        fits, by, centres="min_by(centres, struct(float(inertia), start_no))"
    )
    sorted_centres_expr = "sort_array(transform(centres, centre -> reverse(centre)))"
    coordinate_exprs = [
        f"reverse(centre)[{index}] AS {axis}" for index, axis in enumerate(seeding.axes)
    ]
    return best_fits.selectExpr(
        *by, f"posexplode({sorted_centres_expr}) AS (cluster_no, centre)"
    ).selectExpr(*by, "cluster_no", *coordinate_exprs)


def _run_lloyd_iteration(
    points: DataFrame,
    fits: DataFrame,
    by: Sequence[str],
    clusters: int,
    axes: Sequence[str],
) -> DataFrame:
    """Run one iteration of all ``fits``, reseeding the first empty cluster at the point farthest from its centre."""
    inits = aggregate(fits, by, starts="collect_list(struct(start_no, centres))")
    with_centres = with_group_values(points, inits, by).selectExpr(
        *by, *axes, "inline(starts)"
    )
    cluster_stats = aggregate(
        with_nearest_centre_from_array(with_centres, clusters, axes),
        [*by, "start_no", "nearest"],
        size="count(*)",
        inertia="sum(squared_distance)",
        centre=as_array(
            [
                f"any_value({value})"
                for value in array_elements("get(centres, nearest)", len(axes))
            ]
        ),
        mean=as_array([f"avg({axis})" for axis in axes]),
        worst="max(squared_distance)",
        farthest=as_array([f"max_by({axis}, squared_distance)" for axis in axes]),
    )
    squared_shift_expr = squared_distance(
        array_elements("centre", len(axes)), array_elements("mean", len(axes))
    )
    fit_stats = aggregate(
        cluster_stats,
        [*by, "start_no"],
        inertia="sum(inertia)",
        converged=f"count(*) = {clusters} AND sum({squared_shift_expr}) <= {TOLERANCE} * sum(inertia) / sum(size) + {SQUARED_DISTANCE_EPSILON}",
        listed="sort_array(collect_list(struct(nearest, centre, mean)))",
        spare="max_by(farthest, worst)",
    )
    updated_centres_expr = (
        f"concat(listed.mean, array_repeat(spare, {clusters} - size(listed)))"
    )
    centres_expr = f"if(converged, listed.centre, {updated_centres_expr}) AS centres"
    return fit_stats.selectExpr(*by, "start_no", "inertia", "converged", centres_expr)
