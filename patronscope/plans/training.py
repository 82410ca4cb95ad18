"""Monthly training job: score and cluster customers from invoice lines, then save models, exports and a run record."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from patronscope.functions.dates import DATE_FORMATS
from patronscope.functions.geometry import FEATURES, resolve_features
from patronscope.operators.cleaning import aggregate_purchases
from patronscope.operators.data_quality import data_summary
from patronscope.operators.distributions import compute_diagnostics
from patronscope.operators.kmeans import (
    DEFAULT_NUM_CLUSTERS,
    ELBOW_RANGE,
    select_best_fit,
    select_best_fit_per_k,
    generate_inits,
    fit_all_inits,
)
from patronscope.operators.mixture import fit_mixture
from patronscope.operators.profiles import LABEL_COLUMNS, build_cluster_profiles
from patronscope.operators.projection import (
    PROJECTION_COLUMNS,
    with_principal_components,
)
from patronscope.operators.rfm import compute_customer_features
from patronscope.operators.run_records import build_training_record, with_artifacts
from patronscope.operators.scaling import Scaler
from patronscope.operators.scoring import Quintiles
from patronscope.operators.seeding import SeedingConfig
from patronscope.operators.silhouette import model_silhouettes
from patronscope.plans.loading import store_raw_lines
from patronscope.plans.progress import ProgressTracker
from patronscope.plans.segmenting import (
    build_elbow_table,
    fit_model,
    save_with_silhouettes,
    cache_scaled_points,
)
from patronscope.runtime import run_concurrently, materialize
from patronscope.sources.csv_files import RECORD_SCHEMA, get_valid_records
from patronscope.sources.exports import read_exports, write_exports
from patronscope.sources.models import Model
from patronscope.sources.references import ReferenceStore, Segmentation
from patronscope.sources.run_log import log_run
from patronscope.sources.tables import save_table
from patronscope.sources.transactions import Source, read_sources


@dataclass
class TrainingJob:
    """Train on ``sources`` and publish the result under ``output`` as the new reference for monitoring.

    Each step writes its tables for downstream steps to read, so an interrupted run resumes where it stopped.
    Rerunning a completed date overwrites that date's outputs. The models use only the selected ``features``.
    """

    spark: SparkSession
    sources: Sequence[Source]
    run_date: date
    output: str
    clusters: int = DEFAULT_NUM_CLUSTERS
    features: Sequence[str] = FEATURES
    date_formats: Sequence[str] = DATE_FORMATS

    def __post_init__(self) -> None:
        self.features = resolve_features(self.features)
        self.period = self.run_date.isoformat()
        self.folder = f"{self.output}/training/{self.period}"
        self.references = ReferenceStore(self.spark, f"{self.output}/reference")
        self.version: str | None = None
        self.published: Segmentation | None = None

    def run(self) -> DataFrame:
        """Run the remaining steps and return the exported customers for this run."""
        settings = {
            name: getattr(self, name)
            for name in ("sources", "clusters", "features", "date_formats")
        }
        progress = ProgressTracker(self.spark, self.folder, settings)
        progress.step(self.store_lines)
        progress.step(self.score)
        self.version = progress.step(self.train)
        self.published = self.references.load(self.version)
        progress.steps(self.write_projections, self.write_record, self.export)
        progress.finish()

        exports = read_exports(self.spark, f"{self.output}/exports")
        return exports.filter(exports.run_period == self.period).drop("run_period")

    def store_lines(self) -> None:
        """Save the raw lines and their summary, quarantining bad records, rejected files and unparseable dates."""
        store_raw_lines(
            read_sources(self.spark, self.sources), self.folder, self.date_formats
        )

    def score(self) -> None:
        """Save customer features, RFM scores and diagnostics. Duplicate bin edges fail the run."""
        raw_lines = self.spark.read.schema(f"{RECORD_SCHEMA}, outcome string").parquet(
            f"{self.folder}/lines"
        )
        customers = compute_customer_features(
            aggregate_purchases(
                get_valid_records(raw_lines), date_formats=self.date_formats
            )
        )
        quintiles = Quintiles.fit(customers, strict=True)
        run_concurrently(
            self.spark,
            lambda: self._save(quintiles.score(customers), "scored"),
            lambda: self._save(
                compute_diagnostics(customers, quintiles), "diagnostics"
            ),
        )

    def train(self) -> str:
        """Save the elbow curve, publish both models with the labelled customers, and return the version name.

        The k-means fit is reused in the elbow curve. The curve is informational and never changes the cluster count.
        """
        scored = self._read("scored")
        scaler = Scaler.fit(scored, self.features)
        with cache_scaled_points(scored, scaler) as points:
            inits = generate_inits(
                points,
                sorted({*ELBOW_RANGE, self.clusters}),
                SeedingConfig(axes=scaler.axes),
            )
            target_k_fits = fit_all_inits(
                points, [init for init in inits if len(init.centres) == self.clusters]
            )
            centres = select_best_fit(target_k_fits).centres

            def write_elbow_curve() -> None:
                other_k_fits = fit_all_inits(
                    points,
                    [init for init in inits if len(init.centres) != self.clusters],
                )
                self._save(
                    build_elbow_table(
                        self.spark,
                        select_best_fit_per_k(points, target_k_fits + other_k_fits),
                    ),
                    "elbow_curve",
                )

            mixture, _ = run_concurrently(
                self.spark,
                lambda: fit_mixture(points, centres).mixture,
                write_elbow_curve,
            )
        model = Model(self.period, scaler, centres, mixture)
        return self.references.publish(Segmentation(model, model.label(scored)))

    def write_projections(self) -> None:
        """Save the PCA projection with the k-means and GMM labels."""
        self._save(
            _select_projection(with_principal_components(self.published.customers)),
            "projection",
        )

    def write_record(self) -> None:
        """Write the run record, including both silhouette scores, to the run log."""
        customers = self.published.customers
        record = build_training_record(
            self.period,
            self._read("data_summary"),
            self._read("diagnostics"),
            build_cluster_profiles(customers),
            self.published.model.centres,
            model_silhouettes(customers),
        )
        artifacts = {
            name: f"{self.folder}/{name}" for name in ("elbow_curve", "projection")
        }
        artifacts["model"] = f"{self.references.path}/{self.version}"
        log_run(with_artifacts(record, artifacts), self.output, "training", self.period)

    def export(self) -> None:
        """Write the CSV export for the run date."""
        write_exports(
            self.published.customers.withColumn("run_period", lit(self.period)),
            f"{self.output}/exports",
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _save(self, df: DataFrame, name: str) -> None:
        save_table(df, f"{self.folder}/{name}")


@dataclass(frozen=True)
class TrialResult:
    """A trial's logged ``record`` and its ``customers`` with all model output columns."""

    record: DataFrame
    customers: DataFrame


def run_trial(
    raw_lines: DataFrame,
    run_date: date,
    output: str,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    features: Sequence[str] = FEATURES,
) -> TrialResult:
    """Train both models on the selected ``features``, save them and their projection under ``trials``, and log the run.

    The monitoring reference is left unchanged, so different settings can be tried and compared in the run log.
    """
    spark, period, features = (
        raw_lines.sparkSession,
        run_date.isoformat(),
        resolve_features(features),
    )
    folder = f"{output}/trials/{period}"
    customers, summary = run_concurrently(
        spark,
        lambda: compute_customer_features(aggregate_purchases(raw_lines)),
        lambda: materialize(data_summary(raw_lines)),
    )
    model, quintiles = run_concurrently(
        spark,
        lambda: fit_model(
            customers, period, clusters, features=features, with_mixture=True
        ),
        lambda: Quintiles.fit(customers, strict=True),
    )
    saved, silhouettes = save_with_silhouettes(model, customers, folder)
    diagnostics = compute_diagnostics(customers, quintiles)
    profiles = build_cluster_profiles(saved.customers)
    projected = with_principal_components(
        model.mixture.assign(saved.customers.drop("cluster_gmm"))
    )
    record, _ = run_concurrently(
        spark,
        lambda: log_run(
            build_training_record(
                period, summary, diagnostics, profiles, model.centres, silhouettes
            ),
            output,
            "trial",
            period,
        ),
        lambda: save_table(_select_projection(projected), f"{folder}/projection"),
    )
    silhouette_columns = {
        f"{name}_silhouette": lit(value).cast("double")
        for name, value in silhouettes.items()
    }
    return TrialResult(record, projected.withColumns(silhouette_columns))


def _select_projection(projected: DataFrame) -> DataFrame:
    return projected.select("customer_id", *LABEL_COLUMNS.values(), *PROJECTION_COLUMNS)
