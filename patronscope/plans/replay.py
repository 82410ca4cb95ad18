"""Replay the monthly training and weekly monitoring schedule over historical purchases.

Running the jobs sequentially would scan the invoice lines once per date. Instead, a single pass computes customer
features for all dates, one grouped fit clusters them, and each check is one aggregation over all monitoring runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame

from patronscope.functions.geometry import SCALED_FEATURE_COLUMNS
from patronscope.functions.literals import string_literal
from patronscope.functions.status import DEFAULT_THRESHOLDS, Thresholds
from patronscope.operators.agreement import compare_labels
from patronscope.operators.alerts import get_degradation_alerts
from patronscope.operators.centres import Centres, assign_clusters_per_group
from patronscope.operators.grouped_kmeans import fit_per_group
from patronscope.operators.groups import aggregate
from patronscope.operators.history import build_trend_data
from patronscope.operators.kmeans import DEFAULT_NUM_CLUSTERS, TooFewPointsError
from patronscope.operators.profiles import (
    CHANGE_COLUMNS,
    build_cluster_profiles,
    profile_drift,
)
from patronscope.operators.reports import REPORT_KEY, evaluate_checks
from patronscope.operators.rfm import FEATURE_COLUMNS, compute_features_as_of
from patronscope.operators.scaling import Scaler, scale_by_group, fit_scalers
from patronscope.operators.silhouette import estimate_silhouette
from patronscope.plans.monitoring import DEFAULT_ENVIRONMENT
from patronscope.plans.segmenting import align_cluster_numbers
from patronscope.runtime import cached, run_concurrently, materialize, create_small_df
from patronscope.sources.history_store import HistoryStore
from patronscope.sources.models import Model
from patronscope.sources.references import ReferenceStore, Segmentation
from patronscope.sources.report_files import write_reports
from patronscope.sources.tables import save_table

TRAINING = "training"
MONITORING = "stability_monitoring"
MONITORING_TIME = time(6)

_MAX_CONCURRENT_PUBLISHES = 4


@dataclass(frozen=True)
class ScheduledRun:
    """A scheduled run. For monitoring runs, ``reference_no`` is the index of the latest preceding training run."""

    moment: datetime
    reference_no: int | None = None

    @property
    def period(self) -> str:
        """The run date in ISO format."""
        return self.moment.date().isoformat()


def list_scheduled_runs(start_date: date, end_date: date) -> list[ScheduledRun]:
    """List training runs (midnight on the first of each month) and subsequent monitoring runs (Monday mornings)."""
    runs, reference_no = [], None
    for day in (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ):
        if day.day == 1:
            reference_no = len(runs)
            runs.append(ScheduledRun(datetime.combine(day, time())))
        if day.weekday() == 0 and reference_no is not None:
            runs.append(
                ScheduledRun(datetime.combine(day, MONITORING_TIME), reference_no)
            )
    if not runs:
        raise ValueError(
            f"No month begins between {start_date} and {end_date}, so there is nothing to replay."
        )
    return runs


def replay_schedule(
    purchases: DataFrame,
    start_date: date,
    end_date: date,
    output: str,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    environment: str = DEFAULT_ENVIRONMENT,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Backfill references, reports, history, trend and alerts to ``output`` for :func:`list_scheduled_runs`.

    Each run uses only purchases before its timestamp. Returns one row per run and cluster, including monitoring
    results. All writes are idempotent, so an interrupted replay can safely be rerun.
    """
    spark = purchases.sparkSession
    runs = list_scheduled_runs(start_date, end_date)
    by = ["run_no"]
    customers = compute_features_as_of(purchases, [run.moment for run in runs]).select(
        *by, *FEATURE_COLUMNS
    )
    scalers = materialize(fit_scalers(customers, by))
    scaled = scale_by_group(customers, by, scalers)
    with cached(scaled.select(*by, *SCALED_FEATURE_COLUMNS)) as points:
        models = _build_models(runs, scalers, fit_per_group(points, by, clusters))
    centre_rows = [
        (
            run_no,
            run.period,
            cluster_no,
            TRAINING if run.reference_no is None else MONITORING,
            *centre,
        )
        for run_no, (run, model) in enumerate(zip(runs, models))
        for cluster_no, centre in enumerate(model.centres.coordinates)
    ]
    schema = (
        "run_no int, run_period string, cluster_no int, stage string, "
        + ", ".join(f"{c} double" for c in SCALED_FEATURE_COLUMNS)
    )
    centres = create_small_df(spark, centre_rows, schema)
    labelled = materialize(
        assign_clusters_per_group(scaled, centres, by, clusters), columnar=True
    )

    store = ReferenceStore(spark, f"{output}/reference")
    publish_tasks = [
        partial(
            store.publish,
            Segmentation(
                models[run_no], labelled.filter(f"run_no = {run_no}").drop(*by)
            ),
        )
        for run_no, run in enumerate(runs)
        if run.reference_no is None
    ]
    for batch in batched(publish_tasks, _MAX_CONCURRENT_PUBLISHES):
        run_concurrently(spark, *batch)

    profiles = materialize(build_cluster_profiles(labelled, by=by))
    reports = materialize(
        evaluate_checks(
            _compute_check_metrics(runs, models, labelled, profiles, environment),
            thresholds,
        )
    )
    _store_monitoring_results(
        reports,
        output,
        f"{output}/replays/{start_date}_{end_date}",
        environment,
        thresholds,
    )
    cluster_sizes = profiles.selectExpr(
        *by,
        "cluster_no",
        "customers",
        "sum(customers) OVER (PARTITION BY run_no) AS total_customers",
    )
    return (
        centres.join(cluster_sizes, [*by, "cluster_no"])
        .join(reports.drop("run_period"), by, "left")
        .selectExpr(
            *centres.columns[1:],
            "customers",
            "total_customers",
            "reference_period",
            "get(filter(flags, f -> f.cluster = string(cluster_no)), 0).max_drift AS max_drift",
            "common_customers",
            "ari",
            "centroid_shift_mean",
            "centroid_shift_max",
            "silhouette_previous",
            "silhouette_current",
            "overall_status",
        )
    )


def _build_models(
    runs: Sequence[ScheduledRun], scalers: DataFrame, centres: DataFrame
) -> list[Model]:
    """Build one model per run, aligning each monitoring run's cluster numbers with its reference model."""
    scaler_rows = {row.run_no: row for row in scalers.collect()}
    centre_rows = centres.collect()
    models = []
    for run_no, run in enumerate(runs):
        run_centres = Centres.from_rows(
            row for row in centre_rows if row.run_no == run_no
        )
        if not run_centres:
            raise TooFewPointsError(
                f"On {run.period} there are fewer distinct customers than clusters."
            )
        if run.reference_no is not None:
            run_centres = align_cluster_numbers(
                run_centres, models[run.reference_no].centres
            )
        models.append(
            Model(run.period, Scaler.from_row(scaler_rows[run_no]), run_centres)
        )
    return models


def _compute_check_metrics(
    runs: Sequence[ScheduledRun],
    models: Sequence[Model],
    labelled: DataFrame,
    profiles: DataFrame,
    environment: str,
) -> DataFrame:
    """Compute centroid shift, ARI, silhouette scores and profile drift for all monitoring runs."""
    run_rows = []
    for run_no, run in enumerate(runs):
        if run.reference_no is not None:
            reference = models[run.reference_no]
            shifts = models[run_no].centres.shifts_from(reference.centres)
            shift_stats = shifts.mean().round(4), shifts.max().round(4)
            run_rows.append(
                (run_no, run.period, run.reference_no, reference.period, *shift_stats)
            )
    monitoring_runs = create_small_df(
        labelled.sparkSession,
        run_rows,
        "run_no int, run_period string, reference_no int, reference_period string, "
        "centroid_shift_mean double, centroid_shift_max double",
    )
    run_pairs = monitoring_runs.select("run_no", "reference_no")
    reference_labels = labelled.selectExpr(
        "run_no AS reference_no", "customer_id", "cluster_kmeans AS reference_cluster"
    )
    common_customers = labelled.join(run_pairs, "run_no").join(
        reference_labels, ["reference_no", "customer_id"]
    )
    agreement = compare_labels(
        common_customers, "reference_cluster", "cluster_kmeans", ["run_no"]
    )
    points = labelled.join(run_pairs, "run_no", "left_semi").withColumnRenamed(
        "cluster_kmeans", "cluster_no"
    )
    silhouettes = estimate_silhouette(points, ["run_no"])
    reference_profiles = profiles.withColumnRenamed("run_no", "reference_no")
    drift = profile_drift(
        reference_profiles,
        profiles.join(run_pairs, "run_no"),
        ["reference_no", "cluster_no"],
    )
    drift_expr = (
        f"sort_array(collect_list(struct(cluster_no, {', '.join(CHANGE_COLUMNS)})))"
    )
    return (
        monitoring_runs.selectExpr("*", f"{string_literal(environment)} AS environment")
        .join(
            agreement.selectExpr("run_no", "compared AS common_customers", "ari"),
            "run_no",
        )
        .join(
            silhouettes.selectExpr(
                "run_no", "bround(silhouette, 4) AS silhouette_current"
            ),
            "run_no",
        )
        .join(aggregate(drift, ["run_no"], profile_drift=drift_expr), "run_no")
        .selectExpr(
            "*",
            "lag(silhouette_current) OVER (PARTITION BY environment ORDER BY run_no) silhouette_previous",
        )
    )


def _store_monitoring_results(
    reports: DataFrame,
    output: str,
    replay_folder: str,
    environment: str,
    thresholds: Thresholds,
) -> None:
    spark = reports.sparkSession

    def update_history_and_trend() -> None:
        history = HistoryStore(spark, f"{output}/history")
        history.record(reports)
        entries = history.read().filter(f"environment = {string_literal(environment)}")
        save_table(build_trend_data(entries, thresholds), f"{replay_folder}/trend")

    run_concurrently(
        spark,
        update_history_and_trend,
        lambda: write_reports(reports, f"{output}/reports"),
        lambda: save_table(
            get_degradation_alerts(reports, REPORT_KEY), f"{replay_folder}/alerts"
        ),
    )
