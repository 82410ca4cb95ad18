"""Input loaders shared by the query modules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patronscope.operators.archive import latest_run
from patronscope.operators.cleaning import aggregate_purchases
from patronscope.operators.rfm import compute_customer_features
from patronscope.operators.scaling import Scaler
from patronscope.runtime import run_concurrently
from patronscope.sources.models import Model, get_latest_model
from patronscope.sources.tables import load_table, table_path
from patronscope.sources.transactions import Source


def raw_source(data_dir: str) -> Source:
    """Return a job source for the raw invoice lines."""
    return Source("parquet", table_path(data_dir, "transactions_raw"))


def delivery_source(data_dir: str) -> Source:
    """Return a job source for the delivered CSV files."""
    return Source("deliveries", table_path(data_dir, "transaction_files"))


def load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw invoice lines without cleaning them."""
    return load_table(spark, data_dir, "transactions_raw")


def load_purchases(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Load the raw invoice lines and aggregate them into purchases."""
    return aggregate_purchases(load_raw_lines(spark, data_dir), extra_columns)


def load_customers(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute features for every customer with a purchase, optionally grouped by the ``by`` columns."""
    return compute_customer_features(load_purchases(spark, data_dir, by), by=by)


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled customers from all archived runs."""
    return load_table(spark, data_dir, "segment_snapshots")


def load_latest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled customers from the latest archived run and scale their features within that run."""
    customers = latest_run(load_snapshots(spark, data_dir))
    return Scaler.fit(customers).transform(customers)


def load_saved_model(
    spark: SparkSession, data_dir: str, *artifacts: str
) -> Model | None:
    """Load the latest archived model that has all the given artifacts: 'scalers', 'centroids' or 'mixtures'."""
    return get_latest_model(
        **{
            artifact: load_table(spark, data_dir, f"saved_{artifact}")
            for artifact in artifacts
        }
    )


def load_saved_model_and_customers(
    spark: SparkSession, data_dir: str, *artifacts: str
) -> tuple[Model | None, DataFrame]:
    """Run :func:`load_saved_model` and :func:`load_customers` concurrently and return both results."""
    model, customers = run_concurrently(
        spark,
        lambda: load_saved_model(spark, data_dir, *artifacts),
        lambda: load_customers(spark, data_dir),
    )
    return model, customers
