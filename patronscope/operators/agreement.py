"""Measure agreement between two clusterings of the same customers, and customer migration between clusters.

Customers are always aggregated into a contingency table first, so downstream steps process one row per label pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronscope.functions.status import DEFAULT_THRESHOLDS, Thresholds
from patronscope.operators.groups import aggregate, pair_consecutive_runs
from patronscope.operators.profiles import LABEL_COLUMNS
from patronscope.runtime import materialize

# Minimum number of common customers for the adjusted Rand index to be meaningful.
MIN_OVERLAP = 50


def label_agreement(
    contingency: DataFrame, by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute each group's ``compared`` customer count, adjusted Rand index ``ari`` (4 decimals) and ``purity``.

    ``contingency`` has a ``customers`` count per group, ``first_label`` and ``second_label``. Rows with a null label
    are excluded. The ARI (Hubert and Arabie, 1985) is 1 when the clusterings agree trivially and null when there are
    no customers. Pair counts use decimals because a bigint overflows at three billion customers.
    """
    first_label_window, second_label_window = (
        f"PARTITION BY {', '.join([*by, label])}"
        for label in ("first_label", "second_label")
    )
    cells = contingency.selectExpr(
        "*",
        "cast(if(first_label IS NULL OR second_label IS NULL, 0, customers) AS decimal(18, 0)) AS n",
    ).selectExpr(
        "*",
        f"sum(n) OVER ({first_label_window}) AS first_size",
        f"row_number() OVER ({first_label_window} ORDER BY n DESC) = 1 AS most_common",
        f"sum(n) OVER ({second_label_window}) AS second_size",
    )
    pair_counts = aggregate(
        cells,
        by,
        compared="coalesce(bigint(sum(n)), 0)",
        purity="try_divide(cast(sum(n) FILTER (WHERE most_common) AS double), cast(sum(n) AS double))",
        together="cast(sum(n * (n - 1)) AS double)",
        first_only="cast(sum(n * (first_size - n)) AS double)",
        second_only="cast(sum(n * (second_size - n)) AS double)",
        apart="cast(sum(n) * sum(n) - sum(n * (first_size + second_size - n)) AS double)",
        **extra_aggs,
    )
    ari_formula = """
        2 * (together * apart - first_only * second_only)
        / ((together + first_only) * (first_only + apart) + (together + second_only) * (second_only + apart))"""
    ari_expr = f"CASE WHEN compared = 0 THEN NULL WHEN first_only + second_only = 0 THEN 1D ELSE bround({ari_formula}, 4) END"
    return pair_counts.selectExpr(
        *by, "compared", f"{ari_expr} AS ari", "purity", *extra_aggs
    )


def compare_labels(
    labelled: DataFrame,
    first_col: str,
    second_col: str,
    by: Sequence[str],
    /,
    **extra_aggs: str,
) -> DataFrame:
    """Compute :func:`label_agreement` for two label columns. ``extra_aggs`` are evaluated on the contingency table."""
    contingency = aggregate(
        labelled,
        [*by, f"{first_col} AS first_label", f"{second_col} AS second_label"],
        customers="count(*)",
    )
    return label_agreement(
        contingency.repartition(*by) if by else contingency, by, **extra_aggs
    )


def agreement_with_reference(
    reference: DataFrame, current: DataFrame
) -> tuple[int, float | None]:
    """Return the number of customers common to two k-means clusterings, and their adjusted Rand index."""
    reference_labels = reference.selectExpr(
        "customer_id", "cluster_kmeans AS reference_cluster"
    )
    common_customers = current.select("customer_id", "cluster_kmeans").join(
        reference_labels, "customer_id"
    )
    agreement = compare_labels(
        common_customers, "reference_cluster", "cluster_kmeans", []
    ).first()
    return agreement.compared, agreement.ari


def label_transitions(snapshots: DataFrame) -> DataFrame:
    """Count customers by their current run and labels, previous run and labels (``*_before``), and next run.

    A single shuffle by customer covers every pair of runs and both models. Assumes at most one row per customer and run.
    """
    label_cols = list(LABEL_COLUMNS.values())
    customer_window = "OVER (PARTITION BY customer_id ORDER BY run_period)"
    transitions = snapshots.selectExpr(
        "run_period",
        *label_cols,
        *[
            f"lag({column}) {customer_window} AS {column}_before"
            for column in ("run_period", *label_cols)
        ],
        f"lead(run_period) {customer_window} AS run_period_after",
    )
    return materialize(
        aggregate(transitions, transitions.columns, customers="count(*)")
    )


def agreement_between_runs(
    snapshots: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each model's adjusted Rand index between consecutive runs, using the customers labelled in both."""
    transitions = label_transitions(snapshots)
    label_pairs = ", ".join(
        f"'{model}', if(run_period_before = reference_period, {column}_before, NULL), {column}"
        for model, column in LABEL_COLUMNS.items()
    )
    by = ["run_period", "model", "reference_period"]
    unpivoted = transitions.join(
        pair_consecutive_runs(transitions), "run_period"
    ).selectExpr(
        "*",
        f"stack({len(LABEL_COLUMNS)}, {label_pairs}) AS (model, first_label, second_label)",
    )
    contingency = aggregate(
        unpivoted.repartition(*by),
        [*by, "first_label", "second_label"],
        customers="sum(customers)",
    )
    return label_agreement(contingency, by).selectExpr(
        *by,
        "compared AS common_customers",
        f"compared < {MIN_OVERLAP} AS low_overlap",
        "ari",
        f"{thresholds.status('ari', 'ari')} AS status",
    )


def cluster_migration(snapshots: DataFrame) -> DataFrame:
    """Count customers per run by previous and current k-means cluster.

    ``from_cluster`` is null for customers absent from the previous run, and ``to_cluster`` for those who dropped out.
    """
    transitions = label_transitions(snapshots)
    run_pairs = pair_consecutive_runs(transitions)
    current = transitions.join(run_pairs, "run_period").selectExpr(
        *run_pairs.columns,
        "if(run_period_before = reference_period, cluster_kmeans_before, NULL) AS from_cluster",
        "cluster_kmeans AS to_cluster",
        "customers",
    )
    churned = (
        transitions.withColumnRenamed("run_period", "reference_period")
        .join(run_pairs, "reference_period")
        .filter("run_period_after IS DISTINCT FROM run_period")
        .selectExpr(
            *run_pairs.columns,
            "cluster_kmeans AS from_cluster",
            "cast(NULL AS int) AS to_cluster",
            "customers",
        )
    )
    migration_counts = aggregate(
        current.unionByName(churned),
        [*run_pairs.columns, "from_cluster", "to_cluster"],
        customers="sum(customers)",
    )
    return migration_counts.selectExpr(
        "*",
        "customers / sum(customers) OVER (PARTITION BY run_period, from_cluster) AS share",
    )
