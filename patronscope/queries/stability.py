"""Stability checks between archived runs, plus per-environment reports, history and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronscope.operators import (
    agreement,
    alerts,
    centroid_shift,
    history,
    profiles,
    reports,
)
from patronscope.operators.groups import aggregate, pair_consecutive_runs
from patronscope.operators.run_records import build_stability_record
from patronscope.plans.backfill import backfill_history
from patronscope.plans.loading import store_reports
from patronscope.queries.inputs import load_snapshots
from patronscope.runtime import materialize, resolve_output_folder
from patronscope.sources.history_store import HistoryStore
from patronscope.sources.keyed_table import KeyedTable
from patronscope.sources.report_files import parse_reports, write_reports
from patronscope.sources.tables import load_table, save_table


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the k-means and GMM labels in each run.

    ``purity`` is the fraction of customers whose GMM label is the most common one in their k-means cluster.
    """
    agreement_df = agreement.compare_labels(
        load_snapshots(spark, data_dir),
        "cluster_kmeans",
        "cluster_gmm",
        ["run_period"],
        customers="sum(customers)",
    )
    return agreement_df.select("run_period", "customers", "compared", "ari", "purity")


def ari_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label stability between consecutive runs for both models.

    The adjusted Rand index is 1 if the common customers are clustered identically and near 0 for chance agreement.
    """
    return agreement.agreement_between_runs(load_snapshots(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cluster transitions between consecutive runs, including new and lost customers.

    ``share`` is the fraction of the source cluster's customers who made the transition.
    """
    return agreement.cluster_migration(load_snapshots(spark, data_dir))


def centroid_shift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute centroid shift between consecutive runs, matching centroids by cluster number.

    Runs with different cluster numbers cannot be compared and get the status MISMATCH.
    """
    centroids = load_table(spark, data_dir, "saved_centroids")
    return centroid_shift.compute_shift_by_cluster_number(
        centroids, pair_consecutive_runs(centroids)
    )


def centroid_shift_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute centroid shift, correcting for arbitrary cluster numbering and refitted scalers."""
    centroids, scalers = (
        load_table(spark, data_dir, name)
        for name in ("saved_centroids", "saved_scalers")
    )
    return centroid_shift.compute_matched_shift(centroids, scalers)


def profile_drift_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the drift in feature means between consecutive runs, matching clusters by number."""
    labelled_df = profiles.unpivot_model_labels(load_snapshots(spark, data_dir))
    profiles_df = materialize(
        profiles.build_cluster_profiles(
            labelled_df, "cluster_no", ["run_period", "model"]
        )
    )
    drift_df = profiles.compute_drift_between_runs(profiles_df, ["model", "cluster_no"])
    output_df = drift_df.select(
        "run_period", "model", "cluster_no", "reference_period", *profiles.DRIFT_COLUMNS
    )
    return save_table(
        output_df, f"{resolve_output_folder(spark, output, 'drift')}/profile_drift"
    )


def profile_drift_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profile drift with clusters matched by value rank, so renumbering alone does not trigger an alert."""
    ranked_profiles = profiles.with_value_rank(
        profiles.build_cluster_profiles(
            load_snapshots(spark, data_dir), by=["run_period"]
        )
    )
    return profiles.compute_drift_between_runs(
        materialize(ranked_profiles), ["clusters", "value_rank"]
    ).select(
        "run_period",
        "value_rank",
        "reference_period",
        "cluster_no",
        "reference_cluster",
        *profiles.DRIFT_COLUMNS,
    )


def stability_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill reports and history by running all four checks on each archived run against the previous run."""
    centroids = load_table(spark, data_dir, "saved_centroids")
    return backfill_history(
        load_snapshots(spark, data_dir),
        centroids,
        resolve_output_folder(spark, output, "history"),
    ).select(
        "run_period",
        "reference_period",
        "common_customers",
        "ari",
        "centroid_shift_mean",
        "max_drift",
        "silhouette_previous",
        "silhouette_current",
        "ari_status",
        "centroid_shift_status",
        "profile_status",
        "silhouette_status",
        "overall_status",
    )


def stability_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate each environment's weekly metrics and write one JSON report per environment and period.

    Only the latest attempt per period is used. The overall status is the worst known status, or UNKNOWN if none is known.
    """
    reports_df = materialize(_evaluate_latest_checks(spark, data_dir), columnar=True)
    write_reports(
        reports_df, f"{resolve_output_folder(spark, output, 'reports')}/reports"
    )
    return reports_df.select(*reports.REPORT_KEY, *reports.REPORT_COLUMNS)


def stability_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value, status and recommended action for each signal of every weekly check, including stable ones."""
    return alerts.build_scorecard(
        _evaluate_latest_checks(spark, data_dir), reports.REPORT_KEY
    )


def tuned_threshold_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate statuses with per-environment thresholds and flag results that differ from the default status."""
    threshold_settings = load_table(spark, data_dir, "threshold_settings")
    reevaluated_df = reports.reevaluate_by_environment(
        _evaluate_latest_checks(spark, data_dir), threshold_settings
    )
    return reevaluated_df.select(
        *reports.REPORT_KEY,
        *reports.STATUSES,
        "overall_status",
        "default_status",
        "changed",
    )


def silhouette_drop_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each history entry's silhouette score with that of the previous entry in append order."""
    return history.compute_silhouette_drops(
        load_table(spark, data_dir, "stability_history")
    )


def stability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for each environment's trend plot."""
    return history.build_trend_data(load_table(spark, data_dir, "stability_history"))


def history_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the history deduplicated by environment and period, then upsert the new reports.

    ``origin`` indicates whether an entry was 'kept', 'replaced' by a report or 'inserted'.
    """
    store = HistoryStore(
        spark, f"{resolve_output_folder(spark, output, 'history')}/history"
    )
    store.adopt(load_table(spark, data_dir, "stability_history", optional=True))
    return store.merge(_evaluate_latest_checks(spark, data_dir))


def load_report_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived JSON reports into a typed table and quarantine malformed files."""
    return store_reports(
        load_table(spark, data_dir, "report_files"),
        resolve_output_folder(spark, output, "reports"),
    )


def stability_run_record(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log each archived report as tags, metrics and parameters. A rerun overwrites each report's entire record."""
    report_files = load_table(spark, data_dir, "report_files")
    records = build_stability_record(
        _parse_readable_reports(report_files), ["report_id", "environment"]
    )
    records = records.select(
        "report_id", "kind", "name", "environment", "text_value", "number_value"
    )
    return _upsert_report_entries(
        report_files,
        records,
        f"{resolve_output_folder(spark, output, 'records')}/report_log",
    )


def degradation_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save an alert with a recommended action for each unstable signal in the archived reports.

    Reruns do not create duplicates, and they remove alerts that no longer apply to a corrected report.
    """
    report_files = load_table(spark, data_dir, "report_files")
    alerts_df = alerts.get_degradation_alerts(
        _parse_readable_reports(report_files), ["report_id", *reports.REPORT_KEY]
    )
    alerts_df = alerts_df.select(
        "report_id",
        "signal",
        *reports.REPORT_KEY,
        "value",
        "status",
        "overall_status",
        "advice",
    )
    return _upsert_report_entries(
        report_files,
        alerts_df,
        f"{resolve_output_folder(spark, output, 'alerts')}/report_alerts",
    )


def _evaluate_latest_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.evaluate_checks(
        reports.get_latest_checks(load_table(spark, data_dir, "check_results"))
    )


def _parse_readable_reports(report_files: DataFrame) -> DataFrame:
    return parse_reports(report_files).filter("readable")


def _upsert_report_entries(
    report_files: DataFrame, entries: DataFrame, path: str
) -> DataFrame:
    """Upsert one row per report with its ``entries`` as an array, even if empty, and return all stored entries."""
    entry_structs = entries.selectExpr(
        "report_id", f"struct({', '.join(entries.columns[1:])}) AS entry"
    )
    all_reports = entry_structs.unionByName(
        report_files.select("report_id"), allowMissingColumns=True
    )
    entries_by_report = aggregate(
        all_reports, ["report_id"], entries="collect_list(entry)"
    )
    table = KeyedTable(
        entries.sparkSession,
        path,
        entries_by_report.schema.toNullable().toDDL(),
        ["report_id"],
    )
    table.upsert(entries_by_report)
    return table.read().selectExpr("report_id", "inline(entries)")
