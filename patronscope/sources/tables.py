"""Input table schemas and helpers for reading and writing Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patronscope.runtime import create_small_df
from patronscope.sources.files import exists, require_path

PROFILE_DRIFT_TYPE = (
    "array<struct<cluster_no: int, recency_pct_change: double, frequency_pct_change: double, "
    "monetary_pct_change: double>>"
)

# Parquet skips data at page granularity, so small pages make lookups in sorted tables cheap.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

SCHEMAS = {
    "transactions_raw": (
        "invoice_no string, stock_code string, description string, quantity int, invoice_date string, "
        "unit_price double, customer_id double, country string"
    ),
    "transaction_files": "file_id bigint, file_name string, received_at timestamp_ntz, content binary",
    "segment_snapshots": (
        "run_period string, customer_id string, recency bigint, frequency bigint, monetary double, "
        "cluster_kmeans int, cluster_gmm int"
    ),
    "saved_centroids": "run_period string, cluster_no int, z_recency double, z_frequency double, z_monetary double",
    "saved_scalers": (
        "run_period string, recency_mean double, recency_scale double, frequency_mean double, "
        "frequency_scale double, monetary_mean double, monetary_scale double"
    ),
    "saved_mixtures": "run_period string, cluster_no int, weight double, means array<double>, covariance array<double>",
    "stability_history": (
        "entry_id bigint, environment string, run_period string, ari double, silhouette_current double, "
        "centroid_shift_mean double, overall_status string"
    ),
    "check_results": (
        "check_id bigint, environment string, run_period string, ari double, centroid_shift_mean double, "
        "centroid_shift_max double, silhouette_previous double, silhouette_current double, "
        f"profile_drift {PROFILE_DRIFT_TYPE}"
    ),
    "report_files": "report_id bigint, environment string, file_name string, body string",
    "threshold_settings": "environment string, threshold_name string, threshold_value double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double, l_returnflag string",
    "part": "p_partkey bigint, p_retailprice double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table, which may be a Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def load_table(
    spark: SparkSession, data_dir: str, name: str, *, optional: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. A missing ``optional`` table reads as empty."""
    path = table_path(data_dir, name)
    if optional:
        return read_if_present(spark, path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(require_path(spark, path))


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_small_df(spark, [], schema)
    )


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the saved table."""
    return _write(df, path, partition_by, "static")


def save_for_lookups(df: DataFrame, path: str, key: str) -> DataFrame:
    """Like :func:`save_table`, but sort each file by ``key`` and use small Parquet pages."""
    return _write(
        df.sortWithinPartitions(key), path, (), "static", **SMALL_PAGE_OPTIONS
    )


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full saved table."""
    return _write(df, path, partition_by, "dynamic")


def _write(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    overwrite_mode: str,
    **options: str,
) -> DataFrame:
    writer = df.write.options(partitionOverwriteMode=overwrite_mode, **options)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
