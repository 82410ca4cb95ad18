"""Queries on saved models and labelled customers: inference, profiling and exports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from patronscope.functions.geometry import SCALED_FEATURE_COLUMNS, FEATURES
from patronscope.operators import actions, profiles
from patronscope.operators.archive import run_inventory
from patronscope.operators.centres import inertia_under_saved_models
from patronscope.operators.scoring import score_by_group
from patronscope.plans.backfill import backtest
from patronscope.plans.incremental import CurrentSegments
from patronscope.queries.inputs import (
    load_customers,
    load_purchases,
    load_saved_model,
    load_saved_model_and_customers,
    load_snapshots,
)
from patronscope.runtime import resolve_output_folder, create_small_df
from patronscope.sources.exports import read_exports, write_audiences, write_exports
from patronscope.sources.models import Model
from patronscope.sources.tables import load_table, save_table

BACKTEST_MONDAYS = tuple(
    date(2024, 9, 30) + timedelta(weeks=week) for week in range(14)
)


def assign_saved_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each current customer's nearest-centroid assignment, using the latest saved model and its scaler."""
    labelled_df = _label_with_saved_kmeans(spark, data_dir).drop(*FEATURES)
    return save_table(
        labelled_df, f"{resolve_output_folder(spark, output, 'assigned')}/labelled"
    )


def assign_saved_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current customer's component, membership probability and log density under the latest saved GMM."""
    model, scaled_df = _load_model_and_scaled_customers(spark, data_dir, "mixtures")
    if model is None:
        schema = "customer_id string, model_period string, cluster_gmm int, probability double, log_density double"
        return create_small_df(spark, [], schema)
    return model.mixture.assign(scaled_df).selectExpr(
        "customer_id",
        "model_period",
        "cluster_gmm",
        "array_max(probabilities) AS probability",
        "log_density",
    )


def saved_model_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inertia of each saved k-means model on the current customers.

    Returns the assigned customer count and sum of squared distances per run and centroid, using that run's scaler.
    """
    centroids, scalers = (
        load_table(spark, data_dir, name)
        for name in ("saved_centroids", "saved_scalers")
    )
    return inertia_under_saved_models(
        load_customers(spark, data_dir), centroids, scalers
    )


def saved_model_backtest(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = BACKTEST_MONDAYS
) -> DataFrame:
    """Backtest the saved model on past weeks to measure segment changes with the model held fixed."""
    return backtest(
        load_purchases(spark, data_dir),
        load_saved_model(spark, data_dir, "centroids", "scalers"),
        run_dates,
    )


def cluster_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each cluster's size and feature means for every archived run and model."""
    labelled_df = profiles.unpivot_model_labels(load_snapshots(spark, data_dir))
    profiles_df = profiles.build_cluster_profiles(
        labelled_df, "cluster_no", ["run_period", "model"]
    )
    return save_table(
        profiles_df, f"{resolve_output_folder(spark, output, 'profiles')}/profiles"
    )


def segment_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend marketing actions for each k-means cluster in every archived run.

    Actions depend on which of the cluster's feature means exceed the run's, never on the arbitrary cluster number.
    """
    return actions.recommend_cluster_actions(
        load_snapshots(spark, data_dir), ["run_period"]
    )


def campaign_audiences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one CSV list of current customers per marketing action, using the saved model."""
    audiences = actions.build_audiences(_label_with_saved_kmeans(spark, data_dir))
    export_df = audiences.select("action", "customer_id", "cluster_kmeans", *FEATURES)
    write_audiences(
        export_df, f"{resolve_output_folder(spark, output, 'campaigns')}/audiences"
    )
    return export_df


def export_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every archived run and write its dated CSV export, then read back and return the exports."""
    export_dir = f"{resolve_output_folder(spark, output, 'exports')}/exports"
    write_exports(
        score_by_group(load_snapshots(spark, data_dir), ["run_period"]), export_dir
    )
    return read_exports(spark, export_dir)


def current_segment_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the archived runs into a table holding each customer's latest segment."""
    table = CurrentSegments(
        spark, f"{resolve_output_folder(spark, output, 'current')}/current_segments"
    )
    table.catch_up(load_snapshots(spark, data_dir))
    return table.read()


def resolve_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archived run's artifacts and flag the reference run for monitoring.

    The reference is the latest run with both labelled customers and centroids, so incomplete runs are skipped.
    """
    table_names = (
        "segment_snapshots",
        "saved_centroids",
        "saved_scalers",
        "saved_mixtures",
    )
    return run_inventory(*(load_table(spark, data_dir, name) for name in table_names))


def _load_model_and_scaled_customers(
    spark: SparkSession, data_dir: str, part: str
) -> tuple[Model | None, DataFrame | None]:
    model, customers = load_saved_model_and_customers(spark, data_dir, part, "scalers")
    if model is None:
        return None, None
    return model, model.scaler.transform(
        customers.withColumn("model_period", lit(model.period))
    )


def _label_with_saved_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    model, scaled_df = _load_model_and_scaled_customers(spark, data_dir, "centroids")
    if model is None:
        base_schema = "customer_id string, recency bigint, frequency bigint, monetary double, model_period string"
        scaled_schema = ", ".join(
            f"{column} double" for column in SCALED_FEATURE_COLUMNS
        )
        return create_small_df(
            spark,
            [],
            f"{base_schema}, {scaled_schema}, cluster_kmeans int, distance double",
        )
    return model.centres.assign(scaled_df, distance="distance")
