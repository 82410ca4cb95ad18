"""Centroid shift between k-means runs, with centres matched by cluster number or by distance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from patronscope.functions.geometry import (
    SCALED_FEATURE_COLUMNS,
    FEATURES,
    as_array,
    array_elements,
    squared_distance,
)
from patronscope.functions.status import DEFAULT_THRESHOLDS, Thresholds
from patronscope.operators.centres import collect_centre_arrays
from patronscope.operators.groups import pair_consecutive_runs
from patronscope.operators.pairing import find_min_cost_matching

_DISTANCE = f"sqrt{squared_distance(array_elements('new', len(SCALED_FEATURE_COLUMNS)), array_elements('old', len(SCALED_FEATURE_COLUMNS)))}"


def compute_shift_by_cluster_number(
    centroids: DataFrame,
    run_pairs: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute centroid shift by cluster number for each ``run_period`` and ``reference_period`` pair.

    Returns the ``shifts`` in ascending cluster order, their mean and maximum (all rounded to 4 decimals) and a
    status. Runs with different cluster numbers get nulls and the status MISMATCH. A pair is dropped if either run
    has no centres.
    """
    models = collect_centre_arrays(centroids, ["run_period"])
    reference_models = models.selectExpr(
        "run_period AS reference_period", "struct(numbers, centres) AS reference"
    )
    distances_expr = f"zip_with(centres, reference.centres, (new, old) -> {_DISTANCE})"
    status_expr = thresholds.status("centroid_shift", "centroid_shift_mean")
    return (
        run_pairs.join(models, "run_period")
        .join(reference_models, "reference_period")
        .selectExpr(
            "*", f"if(numbers = reference.numbers, {distances_expr}, NULL) AS distances"
        )
        .selectExpr(
            "run_period",
            "reference_period",
            "transform(distances, d -> bround(d, 4)) AS shifts",
            f"{_rounded_mean('distances')} AS centroid_shift_mean",
            "bround(array_max(distances), 4) AS centroid_shift_max",
        )
        .selectExpr("*", f"coalesce({status_expr}, 'MISMATCH') AS status")
    )


def compute_matched_shift(
    centroids: DataFrame,
    scalers: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Match each run's centres to the previous run's and compute their distances in the previous run's scale.

    Cluster numbers are arbitrary and every run fits its own scaler. Rescaling to a common scale and matching by
    minimum total distance isolates the actual shift.
    """
    models = collect_centre_arrays(centroids, ["run_period"]).join(
        scalers, "run_period"
    )
    reference_models = models.selectExpr(
        "run_period AS reference_period", "struct(*) AS reference"
    )
    rescaled_expr = as_array(
        [
            f"(c[{index}] * {name}_scale + {name}_mean - reference.{name}_mean) / reference.{name}_scale"
            for index, name in enumerate(FEATURES)
        ]
    )
    distance_matrix_expr = f"transform(transform(centres, c -> {rescaled_expr}), new -> transform(reference.centres, old -> {_DISTANCE}))"

    @pandas_udf("array<int>")
    def match_centres(distance_matrices: pd.Series) -> pd.Series:
        return distance_matrices.map(
            lambda rows: find_min_cost_matching(np.vstack(rows))
        )

    return (
        pair_consecutive_runs(models)
        .join(models, "run_period")
        .join(reference_models, "reference_period")
        .selectExpr("*", f"{distance_matrix_expr} AS matrix")
        .withColumn("partners", match_centres("matrix"))
        .selectExpr(
            "*",
            "zip_with(matrix, partners, (distances, partner) -> distances[partner]) AS shifts",
        )
        .selectExpr("*", "posexplode(numbers) AS (index, cluster_no)")
        .selectExpr(
            "run_period",
            "cluster_no",
            "reference_period",
            "reference.numbers[partners[index]] AS reference_cluster",
            "bround(shifts[index], 4) AS shift",
            f"{_rounded_mean('array_compact(shifts)')} AS centroid_shift_mean",
        )
        .selectExpr(
            "*",
            f"{thresholds.status('centroid_shift', 'centroid_shift_mean')} AS status",
        )
    )


def _rounded_mean(array_expr: str) -> str:
    return f"bround(aggregate({array_expr}, 0D, (total, d) -> total + d) / size({array_expr}), 4)"
