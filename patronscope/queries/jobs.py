"""Scheduled and ad hoc jobs that run on a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronscope.functions.geometry import find_scaled_columns
from patronscope.operators.cleaning import aggregate_purchases_between
from patronscope.operators.groups import with_group_values
from patronscope.operators.kmeans import DEFAULT_NUM_CLUSTERS
from patronscope.operators.projection import PROJECTION_COLUMNS
from patronscope.operators.rfm import FEATURE_COLUMNS, compute_customer_features
from patronscope.operators.scoring import SCORE_COLUMNS
from patronscope.plans.monitoring import StabilityJob
from patronscope.plans.replay import replay_schedule
from patronscope.plans.retraining import retrain_if_degraded
from patronscope.plans.segmenting import (
    fit_model,
    profile_customers,
    load_customer_features,
)
from patronscope.plans.training import TrainingJob, run_trial
from patronscope.queries.inputs import (
    load_customers,
    load_purchases,
    delivery_source,
    load_raw_lines,
    raw_source,
)
from patronscope.runtime import run_concurrently, resolve_output_folder
from patronscope.sources.references import (
    ReferenceStore,
    Segmentation,
    get_archived_reference,
)
from patronscope.sources.tables import load_table

TRAINING_CUTOFF = date(2024, 12, 1)
JANUARY_RUN = date(2025, 1, 1)
WEEKLY_RUN = date(2025, 1, 6)
MARCH_RUN = date(2025, 3, 1)
QUARTER_START = date(2024, 10, 1)
QUARTER_END = date(2024, 12, 31)


def monthly_training_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = MARCH_RUN,
    clusters: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Run the monthly job: score and cluster customers with purchases, publish the models and export the segments.

    Reads both the raw transaction lines and the delivered files, and returns the exported customer rows.
    """
    sources = [raw_source(data_dir), delivery_source(data_dir)]
    export_df = TrainingJob(
        spark,
        sources,
        run_date,
        resolve_output_folder(spark, output, "training"),
        clusters,
    ).run()
    return export_df.select(
        *FEATURE_COLUMNS, *SCORE_COLUMNS, "cluster_kmeans", "cluster_gmm"
    )


def weekly_stability_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = WEEKLY_RUN,
    clusters: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Run the weekly job: refit the clusters and check their stability against the latest archived segmentation.

    Returns one row per current cluster, with the report columns repeated on each row.
    """
    return _check_against_archive(
        spark, data_dir, output, run_date, clusters, frozen_scale=False
    ).drop("shift")


def stability_frozen_scale(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = WEEKLY_RUN,
    clusters: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Run the weekly job with the reference's saved scaler and include each centroid's ``shift``.

    Refitting the scaler hides drift that affects all customers, such as a price increase.
    With a frozen scaler, that drift shows up as centroid shift.
    """
    return _check_against_archive(
        spark, data_dir, output, run_date, clusters, frozen_scale=True
    )


def stability_first_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = WEEKLY_RUN,
    clusters: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Run the weekly job on a new installation, fitting the first reference and initialising the history."""
    output_dir = resolve_output_folder(spark, output, "stability")
    return (
        StabilityJob(spark, [raw_source(data_dir)], run_date, output_dir, clusters)
        .run()
        .drop("shift")
    )


def train_then_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = WEEKLY_RUN,
    cut: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Publish a reference trained on purchases before ``cut``, then run the weekly job against it on all purchases.

    Returns each customer's reference and current cluster, with the stability results repeated on each row.
    """
    output_dir = resolve_output_folder(spark, output, "stability")
    training_df = compute_customer_features(
        aggregate_purchases_between(load_raw_lines(spark, data_dir), end=cut)
    )
    model = fit_model(training_df, cut.isoformat())
    ReferenceStore(spark, f"{output_dir}/reference").publish(
        Segmentation(model, model.label(training_df))
    )

    job = StabilityJob(spark, [raw_source(data_dir)], run_date, output_dir)
    job.run()
    reference_labels = job.reference.customers.selectExpr(
        "customer_id", "cluster_kmeans AS reference_cluster"
    )
    customers = job.current.customers.join(
        reference_labels, "customer_id", "left"
    ).selectExpr(
        *FEATURE_COLUMNS, "reference_cluster", "cluster_kmeans AS current_cluster"
    )
    stability_metrics = job.report.select(
        "ari", "centroid_shift_mean", "max_drift", "overall_status"
    )
    return with_group_values(customers, stability_metrics, [])


def retrain_on_degradation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = WEEKLY_RUN,
    clusters: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Promote a retrained model if it diverges critically from the archived reference; otherwise keep the saved one."""
    archive_tables = [
        load_table(spark, data_dir, name)
        for name in ("segment_snapshots", "saved_centroids", "saved_scalers")
    ]
    reference, customers = run_concurrently(
        spark,
        lambda: get_archived_reference(*archive_tables),
        lambda: load_customers(spark, data_dir),
    )
    return retrain_if_degraded(
        customers,
        run_date,
        resolve_output_folder(spark, output, "retraining"),
        clusters,
        saved=reference,
    )


def segment_csv_files(
    spark: SparkSession,
    data_dir: str,
    reference_time: date = MARCH_RUN,
    clusters: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Cluster customers using only the delivered CSV files, without writing any output."""
    return profile_customers(
        load_customer_features(spark, [delivery_source(data_dir)], reference_time),
        clusters,
    )


def training_run_record(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = JANUARY_RUN,
) -> DataFrame:
    """Train and save both models, and log the run's tags, parameters and metrics for comparison with later runs."""
    return run_trial(
        load_raw_lines(spark, data_dir),
        run_date,
        resolve_output_folder(spark, output, "trial"),
    ).record


def chosen_feature_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: Sequence[str] = ("recency", "monetary"),
    clusters: int = DEFAULT_NUM_CLUSTERS,
    run_date: date = JANUARY_RUN,
) -> DataFrame:
    """Train both models on a feature subset and return customer labels, projections and both silhouette scores."""
    trial = run_trial(
        load_raw_lines(spark, data_dir),
        run_date,
        resolve_output_folder(spark, output, "trial"),
        clusters,
        features,
    )
    result_columns = [
        "cluster_kmeans",
        "cluster_gmm",
        "probabilities",
        "log_density",
        "kmeans_silhouette",
        "gmm_silhouette",
    ]
    return trial.customers.select(
        *FEATURE_COLUMNS,
        *find_scaled_columns(trial.customers.columns),
        *result_columns,
        *PROJECTION_COLUMNS,
    )


def schedule_replay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first: date = QUARTER_START,
    last: date = QUARTER_END,
) -> DataFrame:
    """Replay monthly training and weekly monitoring over a past date range, with results per run and cluster."""
    return replay_schedule(
        load_purchases(spark, data_dir),
        first,
        last,
        resolve_output_folder(spark, output, "replay"),
    )


def _check_against_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    run_date: date,
    clusters: int,
    frozen_scale: bool,
) -> DataFrame:
    table_names = [
        "segment_snapshots",
        "saved_centroids",
        *(["saved_scalers"] if frozen_scale else []),
    ]
    job = StabilityJob(
        spark,
        [raw_source(data_dir)],
        run_date,
        resolve_output_folder(spark, output, "stability"),
        clusters,
        frozen_scale=frozen_scale,
        reference=get_archived_reference(
            *[load_table(spark, data_dir, name) for name in table_names]
        ),
        earlier_history=load_table(spark, data_dir, "stability_history", optional=True),
    )
    return job.run().drop("reference_available")
