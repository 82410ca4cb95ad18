"""Streaming jobs that process all available input. Rerunning a job with the same output resumes from its last run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronscope.queries.inputs import load_saved_model
from patronscope.runtime import resolve_output_folder, create_small_df
from patronscope.sources.tables import table_path
from patronscope.streaming.alerts import AlertStream
from patronscope.streaming.base import StreamingJob, read_table_stream
from patronscope.streaming.customers import (
    AssignmentStream,
    FeatureStream,
    ReclusteringStream,
)
from patronscope.streaming.ingest import (
    CleaningStream,
    DeliveryStream,
    WeeklySummaryStream,
)

ASSIGNMENT_TIME = date(2025, 1, 1)


def stream_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load CSV deliveries incrementally, replacing earlier versions of corrected files."""
    return _run_stream_job(
        DeliveryStream(spark, resolve_output_folder(spark, output, "deliveries")),
        data_dir,
    )


def stream_clean_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean incoming transactions and route them to the purchases table or to quarantine."""
    return _run_stream_job(
        CleaningStream(spark, resolve_output_folder(spark, output, "cleaning")),
        data_dir,
    )


def stream_weekly_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the weekly data quality metrics, including late-arriving transactions."""
    return _run_stream_job(
        WeeklySummaryStream(spark, resolve_output_folder(spark, output, "weeks")),
        data_dir,
    )


def stream_rfm_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each customer's RFM features as transactions arrive."""
    return _run_stream_job(
        FeatureStream(spark, resolve_output_folder(spark, output, "features")), data_dir
    )


def stream_segment_assignment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reassign customers with new purchases to clusters using the latest saved k-means model."""
    model = load_saved_model(spark, data_dir, "centroids", "scalers")
    if model is None:
        return create_small_df(spark, [], AssignmentStream.SCHEMA)
    return _run_stream_job(
        AssignmentStream(
            spark,
            resolve_output_folder(spark, output, "labels"),
            model,
            ASSIGNMENT_TIME,
        ),
        data_dir,
    )


def stream_recluster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the latest saved centroids to convergence as purchases arrive."""
    model = load_saved_model(spark, data_dir, "centroids")
    if model is None:
        return create_small_df(spark, [], ReclusteringStream.SCHEMA)
    return _run_stream_job(
        ReclusteringStream(
            spark, resolve_output_folder(spark, output, "centres"), model.centres
        ),
        data_dir,
    )


def stream_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the open alerts for all environments, removing those resolved by a retry."""
    return _run_stream_job(
        AlertStream(spark, resolve_output_folder(spark, output, "alerts")), data_dir
    )


def _run_stream_job(job: StreamingJob, data_dir: str) -> DataFrame:
    return job.catch_up(
        read_table_stream(
            job.spark, table_path(data_dir, job.input_table), job.input_table
        )
    )
