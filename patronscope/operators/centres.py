"""The k-means model and nearest-centre cluster assignment."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Row

from patronscope.functions.geometry import (
    SCALED_FEATURE_COLUMNS,
    as_array,
    array_elements,
    argmin_label,
    least_of,
    squared_distance,
)
from patronscope.functions.literals import double_literal
from patronscope.operators.groups import aggregate, with_group_values
from patronscope.operators.scaling import Z_SCORE_EXPRS
from patronscope.runtime import materialize_with_metrics

MODELS_PER_PASS = 1_000


@dataclass(frozen=True, eq=False)
class Centres:
    """Cluster centres in ascending cluster number order. ``coordinates`` has shape (clusters, axes)."""

    numbers: tuple[int, ...]
    coordinates: np.ndarray
    axes: tuple[str, ...] = SCALED_FEATURE_COLUMNS

    @classmethod
    def numbered(
        cls,
        coordinates: Sequence[Sequence[float]],
        axes: Sequence[str] = SCALED_FEATURE_COLUMNS,
    ) -> Centres:
        """Create centres numbered from 0 in the given order."""
        return cls(
            tuple(range(len(coordinates))),
            np.array(coordinates, dtype=float),
            tuple(axes),
        )

    @classmethod
    def from_rows(
        cls, rows: Iterable[Row], axes: Sequence[str] = SCALED_FEATURE_COLUMNS
    ) -> Centres:
        """Create centres from rows containing ``cluster_no`` and the ``axes`` columns."""
        sorted_rows = sorted(rows, key=lambda row: row.cluster_no)
        coordinates = np.array(
            [[row[axis] for axis in axes] for row in sorted_rows], dtype=float
        )
        return cls(
            tuple(row.cluster_no for row in sorted_rows), coordinates, tuple(axes)
        )

    def __len__(self) -> int:
        return len(self.numbers)

    def shifts_from(self, reference: Centres) -> np.ndarray:
        """Return each centre's distance from the ``reference`` centre with the same cluster number."""
        if self.numbers != reference.numbers:
            raise ValueError(
                f"Clusters {self.numbers} cannot be paired with clusters {reference.numbers}."
            )
        return np.sqrt(np.square(self.coordinates - reference.coordinates).sum(axis=1))

    def assign(
        self,
        points: DataFrame,
        label: str = "cluster_kmeans",
        distance: str | None = None,
    ) -> DataFrame:
        """Add the nearest centre's cluster number and, optionally, its distance. Ties go to the lowest number."""
        centre_literals = [
            [double_literal(value) for value in centre] for centre in self.coordinates
        ]
        distance_exprs = [f"sqrt(squared_distance) AS {distance}"] if distance else []
        assigned = with_nearest_centre(points, self.axes, centre_literals, self.numbers)
        return assigned.selectExpr(
            *points.columns, f"nearest AS {label}", *distance_exprs
        )


def with_nearest_centre(
    points: DataFrame,
    axes: Sequence[str],
    centres: Sequence[Sequence[str]],
    labels: Sequence[object],
) -> DataFrame:
    """Add the label of the ``nearest`` centre and the ``squared_distance`` to it. Null centres are skipped."""
    distance_columns = [f"_gap_{index}" for index in range(len(centres))]
    with_distances = points.selectExpr(
        "*",
        *[
            f"{squared_distance(axes, c)} AS {name}"
            for c, name in zip(centres, distance_columns)
        ],
    )
    return with_distances.selectExpr(
        *points.columns,
        f"{argmin_label(distance_columns, labels)} AS nearest",
        f"{least_of(distance_columns)} AS squared_distance",
    )


def with_nearest_centre_from_array(
    points: DataFrame, max_clusters: int, axes: Sequence[str] = SCALED_FEATURE_COLUMNS
) -> DataFrame:
    """Apply :func:`with_nearest_centre` to each row's ``centres`` array, using the array index as the label.

    The comparison is unrolled over ``max_clusters`` entries because higher-order functions do not support codegen.
    """
    centre_exprs = [
        array_elements(f"get(centres, {index})", len(axes))
        for index in range(max_clusters)
    ]
    return with_nearest_centre(points, axes, centre_exprs, range(max_clusters))


def assign_clusters_per_group(
    points: DataFrame, centres: DataFrame, by: Sequence[str], clusters: int
) -> DataFrame:
    """Add a zero-based ``cluster_kmeans`` label from each group's centres, or null if the group has none."""
    with_centres = with_group_values(
        points, collect_centre_arrays(centres, by), by, how="left"
    )
    label_expr = "if(centres IS NULL, NULL, nearest) AS cluster_kmeans"
    return with_nearest_centre_from_array(with_centres, clusters).selectExpr(
        *points.columns, label_expr
    )


def collect_centre_arrays(centres: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per model with its cluster ``numbers`` in ascending order and the matching ``centres``."""
    centre_arrays = aggregate(
        centres,
        by,
        listed=f"sort_array(collect_list(struct(cluster_no, {as_array(SCALED_FEATURE_COLUMNS)} AS centre)))",
    )
    return centre_arrays.selectExpr(
        *by, "listed.cluster_no AS numbers", "listed.centre AS centres"
    )


def inertia_under_saved_models(
    customers: DataFrame, centroids: DataFrame, scalers: DataFrame
) -> DataFrame:
    """Compute the customer count and inertia per saved run and cluster, using that run's scaler.

    Each pass over the customers evaluates about ``MODELS_PER_PASS`` models, which limits the data sent to each task.
    """
    models, metrics = materialize_with_metrics(
        collect_centre_arrays(centroids, ["run_period"]).join(scalers, "run_period"),
        runs="count(*)",
        most="max(size(numbers))",
    )
    num_batches = 1 + metrics["runs"] // MODELS_PER_PASS
    batches = [
        models.filter(f"pmod(hash(run_period), {num_batches}) = {batch_no}")
        for batch_no in range(num_batches)
    ]
    cluster_stats = reduce(
        DataFrame.union,
        [
            _aggregate_cluster_inertia(customers, batch, metrics["most"] or 1)
            for batch in batches
        ],
    )
    keys = ["run_period", "cluster_no"]
    return (
        models.selectExpr("run_period", "posexplode(numbers) AS (nearest, cluster_no)")
        .join(cluster_stats, ["run_period", "nearest"], "left")
        .selectExpr(
            *keys,
            "coalesce(customers, 0) AS customers",
            "coalesce(inertia, 0D) AS inertia",
        )
        .selectExpr("*", "sum(inertia) OVER (PARTITION BY run_period) AS total_inertia")
    )


def _aggregate_cluster_inertia(
    customers: DataFrame, models: DataFrame, max_clusters: int
) -> DataFrame:
    points = (
        customers.withColumn(
            "models", models.selectExpr("collect_list(struct(*))").scalar()
        )
        .selectExpr(*customers.columns, "inline(models)")
        .selectExpr("run_period", "numbers", "centres", *Z_SCORE_EXPRS)
    )
    return aggregate(
        with_nearest_centre_from_array(points, max_clusters),
        ["run_period", "nearest"],
        customers="count(*)",
        inertia="sum(squared_distance)",
    )
