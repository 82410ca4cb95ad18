"""Weekly monitoring job that reclusters the current customers and compares the result with the reference."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronscope.functions.dates import DATE_FORMATS
from patronscope.functions.geometry import FEATURES
from patronscope.functions.status import DEFAULT_THRESHOLDS, Thresholds
from patronscope.operators.agreement import MIN_OVERLAP, agreement_with_reference
from patronscope.operators.alerts import get_degradation_alerts
from patronscope.operators.history import build_trend_data
from patronscope.operators.kmeans import DEFAULT_NUM_CLUSTERS
from patronscope.operators.profiles import (
    CHANGE_COLUMNS,
    DRIFT_COLUMNS,
    build_cluster_profiles,
    profile_drift,
)
from patronscope.operators.reports import (
    MEASUREMENTS,
    REPORT_COLUMNS,
    REPORT_KEY,
    evaluate_checks,
)
from patronscope.operators.run_records import build_stability_record, with_artifacts
from patronscope.operators.scoring import score_customers
from patronscope.operators.silhouette import model_silhouettes
from patronscope.plans.progress import ProgressTracker
from patronscope.plans.segmenting import (
    fit_model,
    align_cluster_numbers,
    load_customer_features,
)
from patronscope.runtime import run_concurrently, materialize, create_small_df
from patronscope.sources.history_store import HistoryStore
from patronscope.sources.models import Model, centres_to_df
from patronscope.sources.references import ReferenceStore, Segmentation
from patronscope.sources.report_files import write_reports
from patronscope.sources.run_log import log_run
from patronscope.sources.tables import PROFILE_DRIFT_TYPE, save_table
from patronscope.sources.transactions import Source

log = logging.getLogger(__name__)

DEFAULT_ENVIRONMENT = "main"
SHIFT_SCHEMA = "cluster_no int, shift double"

# Input schema for threshold evaluation: run and reference metadata, and the results of the four checks.
CHECK_RESULT_TYPES = {
    "environment": "string",
    "run_period": "string",
    "reference_period": "string",
    "reference_available": "boolean",
    "common_customers": "bigint",
    **dict.fromkeys(MEASUREMENTS, "double"),
    "profile_drift": PROFILE_DRIFT_TYPE,
}


class ReferenceMismatchError(ValueError):
    """Raised when the reference is incompatible with the current run."""


@dataclass
class StabilityJob:
    """Run the four stability checks for ``run_date``, then write the report, history, run log and alerts.

    The job compares against ``reference`` if given, otherwise against the one published under ``output``. If neither
    exists, it publishes its own clustering as the reference. It never modifies an existing reference. Each
    ``environment`` needs a separate output folder.

    ``window_start`` limits the run to recent purchases. ``frozen_scale`` reuses the reference's saved scaler instead
    of fitting a new one, so that a change affecting all customers equally shows up as a centroid shift.
    ``earlier_history`` seeds the history of a new output folder. ``customers`` supplies precomputed features, e.g.
    from :class:`patronscope.plans.incremental.FeatureState`, in which case no invoice lines are read. The job
    clusters on the features that the reference was trained on.
    """

    spark: SparkSession
    sources: Sequence[Source]
    run_date: date
    output: str
    clusters: int = DEFAULT_NUM_CLUSTERS
    environment: str = DEFAULT_ENVIRONMENT
    thresholds: Thresholds = DEFAULT_THRESHOLDS
    window_start: date | None = None
    frozen_scale: bool = False
    reference: Segmentation | None = None
    earlier_history: DataFrame | None = None
    customers: DataFrame | None = None
    date_formats: Sequence[str] = DATE_FORMATS

    def __post_init__(self) -> None:
        if self.customers is not None and (self.sources or self.window_start):
            raise ValueError(
                "Ready customer features cannot be combined with sources or a window."
            )
        self.period = self.run_date.isoformat()
        self.folder = f"{self.output}/stability/{self.period}"
        self.references = ReferenceStore(self.spark, f"{self.output}/reference")
        self.history = HistoryStore(self.spark, f"{self.output}/history")
        self.current: Segmentation | None = None
        self.report: DataFrame | None = None

    def run(self) -> DataFrame:
        """Run the remaining steps and return one row per current cluster, joined with the report."""
        self.reference = self.reference or self.references.current()
        if self.reference:
            self._require_comparable(self.reference.model)

        progress = ProgressTracker(self.spark, self.folder, self._settings())
        progress.steps(self.cluster, self.start_history)
        self.current = Segmentation.load(self.spark, f"{self.folder}/current")
        reference_available = progress.step(self.ensure_reference)
        self.reference = self.reference or self.current
        results = progress.steps(
            self.check_labels,
            self.check_centres,
            self.check_silhouette,
            self.check_profiles,
        )
        self.report = self._judge(results, reference_available)
        progress.steps(
            self.write_report, self.extend_history, self.write_record, self.raise_alerts
        )
        progress.finish()
        return self._clusters_with_report()

    def cluster(self) -> None:
        """Fit the clustering model and save it with the scored and labelled customers."""
        customers = self.customers
        if customers is None:
            customers = load_customer_features(
                self.spark, self.sources, None, self.window_start, self.date_formats
            )
        features = self.reference.model.features if self.reference else FEATURES
        scaler = (
            self.reference.model.scaler
            if self.frozen_scale and self.reference
            else None
        )
        model, scored = run_concurrently(
            self.spark,
            lambda: fit_model(
                customers, self.period, self.clusters, features=features, scaler=scaler
            ),
            lambda: score_customers(customers),
        )
        if self.reference:
            model = replace(
                model,
                centres=align_cluster_numbers(
                    model.centres, self.reference.model.centres
                ),
            )
        Segmentation(model, model.label(scored)).save(f"{self.folder}/current")

    def start_history(self) -> None:
        """Seed the history with this environment's ``earlier_history`` entries, if given and no history exists yet."""
        if self.earlier_history is not None:
            self.history.adopt(self._own(self.earlier_history))

    def ensure_reference(self) -> bool:
        """Publish the current clustering if there is no reference; return whether one already existed."""
        if self.reference is None:
            log.warning(
                "No reference found; the clustering of %s becomes the first one.",
                self.period,
            )
            self.references.publish(self.current)
        return self.reference is not None

    def check_labels(self) -> dict:
        """Compute the adjusted Rand index (ARI) over customers present in both the reference and the current run."""
        common_count, ari = 0, None
        if self._reference_has_labels():
            common_count, ari = agreement_with_reference(
                self.reference.customers, self.current.customers
            )
        if common_count < MIN_OVERLAP:
            log.warning(
                "Just %d customers are also in the reference, too few to trust the label check.",
                common_count,
            )
        return {"common_customers": common_count, "ari": ari}

    def check_centres(self) -> dict:
        """Save each centroid's shift from the reference and return the mean and maximum shift."""
        centres = self.current.model.centres
        shifts = centres.shifts_from(self.reference.model.centres)
        shifts_df = create_small_df(
            self.spark, zip(centres.numbers, shifts.round(4)), SHIFT_SCHEMA
        )
        save_table(shifts_df.coalesce(1), f"{self.folder}/centre_shifts")
        return {
            "centroid_shift_mean": shifts.mean().round(4),
            "centroid_shift_max": shifts.max().round(4),
        }

    def check_silhouette(self) -> dict:
        """Return the silhouette scores of the previous and current runs."""
        return {
            "silhouette_previous": self.history.previous_silhouette(
                self.environment, self.period
            ),
            "silhouette_current": model_silhouettes(self.current.customers)["kmeans"],
        }

    def check_profiles(self) -> dict:
        """Compute each cluster's profile drift from the reference and save the drift table."""
        if not self._reference_has_labels():
            return {"profile_drift": []}
        old = build_cluster_profiles(self.reference.customers)
        new = build_cluster_profiles(self.current.customers)
        drift = profile_drift(old, new, thresholds=self.thresholds).select(
            "cluster_no", *DRIFT_COLUMNS
        )
        changes = save_table(drift, f"{self.folder}/profile_drift").select(
            "cluster_no", *CHANGE_COLUMNS
        )
        return {"profile_drift": [row.asDict() for row in sorted(changes.collect())]}

    def write_report(self) -> None:
        """Write the run date's JSON report."""
        write_reports(self.report, f"{self.output}/reports")

    def extend_history(self) -> None:
        """Record this run in the history, and save the trend table if there are at least two entries to plot."""
        self.history.record(self.report)
        entries = materialize(self._own(self.history.read()))
        if entries.count() > 1:
            save_table(
                build_trend_data(entries, self.thresholds), f"{self.folder}/trend"
            )

    def write_record(self) -> None:
        """Add the report to the run log."""
        artifacts = {"reports": f"{self.output}/reports", "tables": self.folder}
        record = with_artifacts(build_stability_record(self.report), artifacts)
        log_run(record, self.output, "stability_monitoring", self.period)

    def raise_alerts(self) -> None:
        """Save and log an alert with a recommended action for each signal that is not stable."""
        for alert in save_table(
            get_degradation_alerts(self.report, REPORT_KEY), f"{self.folder}/alerts"
        ).collect():
            log.warning(
                "%s: %s is %s at %s. %s",
                self.period,
                alert.signal,
                alert.status,
                alert.value,
                alert.advice,
            )

    def _settings(self) -> dict:
        """Return the settings that must match to resume a run, including any reference from another period."""
        names = (
            "sources",
            "clusters",
            "environment",
            "thresholds",
            "window_start",
            "frozen_scale",
            "date_formats",
        )
        settings = {name: getattr(self, name) for name in names}
        if self.reference and (model := self.reference.model).period != self.period:
            settings["reference"] = [model.period, model.centres.coordinates.tolist()]
        return settings

    def _require_comparable(self, model: Model) -> None:
        if model.centres.numbers != tuple(range(self.clusters)):
            raise ReferenceMismatchError(
                f"The reference of {model.period} has clusters {model.centres.numbers}; this run has {self.clusters}."
            )
        if self.frozen_scale and model.scaler is None:
            raise ReferenceMismatchError(
                f"The reference of {model.period} has no saved scaler to freeze."
            )

    def _own(self, history: DataFrame) -> DataFrame:
        return history.filter(history.environment == self.environment)

    def _reference_has_labels(self) -> bool:
        return "cluster_kmeans" in self.reference.customers.columns

    def _judge(self, results: Sequence[dict], reference_available: bool) -> DataFrame:
        run_metadata = {
            "environment": self.environment,
            "run_period": self.period,
            "reference_period": self.reference.model.period,
            "reference_available": reference_available,
        }
        values = ChainMap(run_metadata, *results)
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in CHECK_RESULT_TYPES.items()
        )
        checks = create_small_df(
            self.spark, [[values[name] for name in CHECK_RESULT_TYPES]], schema
        )
        return materialize(evaluate_checks(checks, self.thresholds))

    def _clusters_with_report(self) -> DataFrame:
        sizes = self.spark.read.schema("cluster_no int, customers bigint").parquet(
            f"{self.folder}/current/profiles"
        )
        shifts = self.spark.read.schema(SHIFT_SCHEMA).parquet(
            f"{self.folder}/centre_shifts"
        )
        centres = self.current.model.centres
        clusters = (
            centres_to_df(self.spark, centres, self.period)
            .join(sizes, "cluster_no")
            .join(shifts, "cluster_no")
        )
        flag_expr = "get(filter(flags, f -> f.cluster = string(cluster_no)), 0)"
        return clusters.join(self.report, "run_period").selectExpr(
            "cluster_no",
            "run_period",
            "reference_period",
            *centres.axes,
            "customers",
            "shift",
            f"{flag_expr}.max_drift AS max_drift",
            f"{flag_expr}.status AS profile_status",
            "common_customers",
            *[
                name
                for name in REPORT_COLUMNS
                if name not in ("max_drift", "profile_status")
            ],
            "reference_available",
        )
