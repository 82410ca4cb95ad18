"""Backfill stability checks for archived runs and backtest a fixed model on historical dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from patronscope.functions.dates import date_at
from patronscope.functions.status import DEFAULT_THRESHOLDS, Thresholds
from patronscope.operators.agreement import agreement_between_runs, compare_labels
from patronscope.operators.centroid_shift import compute_shift_by_cluster_number
from patronscope.operators.groups import aggregate, pair_consecutive_runs
from patronscope.operators.profiles import (
    CHANGE_COLUMNS,
    build_cluster_profiles,
    compute_drift_between_runs,
)
from patronscope.operators.reports import evaluate_checks
from patronscope.operators.rfm import compute_features_as_of
from patronscope.operators.scaling import scale_by_group
from patronscope.operators.silhouette import estimate_silhouette
from patronscope.plans.monitoring import DEFAULT_ENVIRONMENT
from patronscope.runtime import run_concurrently, materialize, create_small_df
from patronscope.sources.history_store import HistoryStore
from patronscope.sources.models import Model
from patronscope.sources.report_files import write_reports


def backfill_history(
    snapshots: DataFrame,
    centroids: DataFrame,
    output: str,
    environment: str = DEFAULT_ENVIRONMENT,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run all four checks for each archived run against the previous run, then write and return the reports.

    Each check processes all runs at once, so the number of passes does not grow with the number of runs.
    """
    spark = snapshots.sparkSession

    def check_labels() -> DataFrame:
        agreement = agreement_between_runs(snapshots).filter("model = 'kmeans'")
        return materialize(
            agreement.select(
                "run_period", "reference_period", "common_customers", "ari"
            )
        )

    def check_centres() -> DataFrame:
        shifts = compute_shift_by_cluster_number(
            centroids, pair_consecutive_runs(snapshots)
        )
        return materialize(
            shifts.select("run_period", "centroid_shift_mean", "centroid_shift_max")
        )

    def check_profiles() -> DataFrame:
        drift = compute_drift_between_runs(
            materialize(build_cluster_profiles(snapshots, by=["run_period"]))
        )
        drift_array_expr = (
            f"sort_array(collect_list(struct(cluster_no, {', '.join(CHANGE_COLUMNS)})))"
        )
        return materialize(
            aggregate(drift, ["run_period"], profile_drift=drift_array_expr)
        )

    def check_silhouette() -> DataFrame:
        points = scale_by_group(snapshots, ["run_period"]).withColumnRenamed(
            "cluster_kmeans", "cluster_no"
        )
        return estimate_silhouette(points, ["run_period"]).selectExpr(
            "run_period", "bround(silhouette, 4)"
        )

    agreement, shifts, drift, silhouettes = run_concurrently(
        spark, check_labels, check_centres, check_profiles, check_silhouette
    )
    checks = (
        agreement.join(shifts, "run_period", "left")
        .join(drift, "run_period", "left")
        .join(silhouettes.toDF("run_period", "silhouette_current"), "run_period")
        .join(
            silhouettes.toDF("reference_period", "silhouette_previous"),
            "reference_period",
        )
    )
    checks = checks.withColumn("environment", lit(environment))
    reports = materialize(evaluate_checks(checks, thresholds, fill_previous=False))
    run_concurrently(
        spark,
        lambda: write_reports(reports, f"{output}/reports"),
        lambda: HistoryStore(spark, f"{output}/history").record(reports),
    )
    return reports


def backtest(
    purchases: DataFrame,
    model: Model | None,
    run_dates: Sequence[date],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Label customers as of each run date and compare the labels with those of the previous run date.

    The model is fixed, so any disagreement is due to changes in customer features. Without a model, labels are null.
    """
    features = compute_features_as_of(purchases, run_dates)
    labelled = (
        model.label(features)
        if model
        else features.selectExpr("*", "int(NULL) AS cluster_kmeans")
    )
    transitions = labelled.selectExpr(
        "run_no",
        "cluster_kmeans",
        "lag(cluster_kmeans) OVER (PARTITION BY customer_id ORDER BY run_no) AS earlier",
    )
    agreement = compare_labels(
        transitions,
        "earlier",
        "cluster_kmeans",
        ["run_no"],
        labelled="sum(customers) FILTER (WHERE second_label IS NOT NULL)",
        changed="sum(customers) FILTER (WHERE first_label <> second_label)",
    )
    runs = create_small_df(
        purchases.sparkSession,
        [(run_no,) for run_no in range(1, len(run_dates))],
        "run_no int",
    )
    return runs.join(agreement, "run_no", "left").selectExpr(
        f"{date_at(run_dates, 'run_no')} AS run_date",
        "coalesce(labelled, 0) AS customers",
        "coalesce(compared, 0) AS common_customers",
        "coalesce(changed, 0) AS changed",
        "ari",
        f"{thresholds.status('ari', 'ari')} AS status",
    )
