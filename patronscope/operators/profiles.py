"""Per-cluster customer profiles and their drift between runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronscope.functions.geometry import FEATURES
from patronscope.functions.numbers import (
    to_money,
    rounded_mean,
    rounded_money_mean,
    rounded_relative_change,
)
from patronscope.functions.status import DEFAULT_THRESHOLDS, Thresholds
from patronscope.operators.groups import aggregate, pair_consecutive_runs

LABEL_COLUMNS = {"kmeans": "cluster_kmeans", "gmm": "cluster_gmm"}
EXACT_FEATURES = {
    "recency": "recency",
    "frequency": "frequency",
    "monetary": to_money("monetary"),
}
FEATURE_MEANS = {
    "recency_mean": rounded_mean("recency"),
    "frequency_mean": rounded_mean("frequency"),
    "monetary_mean": rounded_money_mean("monetary"),
}
CHANGE_COLUMNS = tuple(f"{feature}_pct_change" for feature in FEATURES)
DRIFT_COLUMNS = (*CHANGE_COLUMNS, "max_drift", "status")


def unpivot_model_labels(customers: DataFrame) -> DataFrame:
    """Unpivot the label columns to one row per customer and ``model``, with the label as ``cluster_no``.

    Null labels and models without a label column are skipped.
    """
    stack_args = [
        f"'{model}', {column}"
        for model, column in LABEL_COLUMNS.items()
        if column in customers.columns
    ]
    unpivoted = customers.selectExpr(
        "*", f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (model, cluster_no)"
    )
    return unpivoted.filter("cluster_no IS NOT NULL").drop(*LABEL_COLUMNS.values())


def build_cluster_profiles(
    customers: DataFrame, label_col: str = "cluster_kmeans", by: Sequence[str] = ()
) -> DataFrame:
    """Return the size and unscaled feature means (computed exactly, then rounded to 2 decimals) per ``cluster_no``."""
    labelled = customers.filter(f"{label_col} IS NOT NULL")
    return aggregate(
        labelled,
        [*by, f"{label_col} AS cluster_no"],
        customers="count(*)",
        **FEATURE_MEANS,
    )


def profile_drift(
    reference: DataFrame,
    current: DataFrame,
    join_keys: Sequence[str] = ("cluster_no",),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add each mean's relative change, ``max_drift`` and ``status`` to the current profiles.

    Profiles with no match in ``reference`` are dropped.
    """
    reference_means_expr = f"struct({', '.join(FEATURE_MEANS)}) AS old"
    reference_means = reference.selectExpr(
        *join_keys, "cluster_no AS reference_cluster", reference_means_expr
    )
    change_exprs = [
        f"{rounded_relative_change(f'old.{mean_col}', mean_col)} AS {change_col}"
        for mean_col, change_col in zip(FEATURE_MEANS, CHANGE_COLUMNS)
    ]
    return (
        current.join(reference_means, list(join_keys))
        .selectExpr(*current.columns, "reference_cluster", *change_exprs)
        .selectExpr(
            "*",
            f"greatest({', '.join(f'abs({change_col})' for change_col in CHANGE_COLUMNS)}) AS max_drift",
        )
        .selectExpr("*", f"{thresholds.status('profile_drift', 'max_drift')} AS status")
    )


def compute_drift_between_runs(
    profiles: DataFrame,
    join_keys: Sequence[str] = ("cluster_no",),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run :func:`profile_drift` for each ``run_period`` against the previous one, matching on ``join_keys``."""
    current = profiles.join(pair_consecutive_runs(profiles), "run_period")
    reference = profiles.withColumnRenamed("run_period", "reference_period")
    return profile_drift(
        reference, current, ["reference_period", *join_keys], thresholds
    )


def with_value_rank(profiles: DataFrame) -> DataFrame:
    """Add each cluster's ``value_rank`` in its run (stable under renumbering) and the cluster count ``clusters``."""
    order_clause = "ORDER BY monetary_mean, frequency_mean, recency_mean, cluster_no"
    return profiles.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY run_period {order_clause}) - 1 AS value_rank",
        "count(*) OVER (PARTITION BY run_period) AS clusters",
    )
