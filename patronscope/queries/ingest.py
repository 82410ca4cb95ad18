"""Queries that load, clean and summarise invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronscope.operators import cleaning, data_quality
from patronscope.plans.loading import store_purchases, store_raw_lines
from patronscope.queries.inputs import load_raw_lines
from patronscope.runtime import ScratchSpace, resolve_output_folder
from patronscope.sources import csv_files
from patronscope.sources.tables import load_table, save_table, table_path


def load_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage delivered files in a landing directory, parse them as CSV, and save records, quarantine and summary."""
    table = "transaction_files"
    deliveries = csv_files.with_origin(
        load_table(spark, data_dir, table), table_path(data_dir, table)
    )
    with ScratchSpace(spark) as landing:
        parsed = csv_files.read_csv_folder(
            spark, landing.path, csv_files.land_deliveries(deliveries, landing.path)
        )
        return store_raw_lines(parsed, resolve_output_folder(spark, output, "raw"))


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status and the valid and invalid record counts for each delivered file.

    The status is 'superseded' if a later delivery has the same file name, otherwise 'empty', 'bad_header' or 'loaded'.
    """
    return csv_files.audit_deliveries(load_table(spark, data_dir, "transaction_files"))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bad records and rejected files that senders still need to correct, ignoring superseded deliveries."""
    deliveries = csv_files.get_latest_deliveries(
        load_table(spark, data_dir, "transaction_files")
    )
    return csv_files.get_quarantined_records(csv_files.parse_deliveries(deliveries))


def raw_data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for the invoice lines before cleaning."""
    return data_quality.data_summary(load_raw_lines(spark, data_dir))


def data_summary_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save monthly sketches and derive monthly and overall data quality metrics from them.

    Sketches are mergeable, so incremental loads can be added without double-counting customers or invoices.
    """
    sketches = data_quality.build_monthly_sketches(load_raw_lines(spark, data_dir))
    saved_sketches = save_table(
        sketches, f"{resolve_output_folder(spark, output, 'quality')}/monthly_sketches"
    )
    return data_quality.summarize_sketches(saved_sketches)


def clean_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the typed purchases, quarantining lines with unparseable dates."""
    return store_purchases(
        load_raw_lines(spark, data_dir),
        resolve_output_folder(spark, output, "purchases"),
    )


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped during cleaning, by reason.

    Each line is counted under the first matching reason: missing customer, no positive quantity, or unparseable date.
    """
    return cleaning.cleaning_counts(load_raw_lines(spark, data_dir))
