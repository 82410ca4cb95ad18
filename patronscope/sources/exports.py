"""CSV exports for marketing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronscope.operators.groups import aggregate
from patronscope.runtime import create_small_df
from patronscope.sources.files import exists

# Exported columns and their types, in output order.
EXPORT_FIELDS = {
    "customer_id": "string",
    "recency": "bigint",
    "frequency": "bigint",
    "monetary": "double",
    "r_score": "int",
    "f_score": "int",
    "m_score": "int",
    "rfm_score": "int",
    "rfm_segment": "string",
    "cluster_kmeans": "int",
    "cluster_gmm": "int",
}

# Spark's defaults would trim whitespace and escape quotes with a backslash.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_exports(customers_df: DataFrame, folder: str) -> None:
    """Write CSV exports partitioned by ``run_period``, overwriting only the partitions present in the input.

    Columns missing from ``customers_df`` are omitted, as is ``cluster_gmm`` for runs where it is entirely null.
    """

    def write_partitions(df: DataFrame) -> None:
        export_df = df.select(
            "run_period", *[name for name in EXPORT_FIELDS if name in df.columns]
        )
        writer = export_df.write.options(
            partitionOverwriteMode="dynamic", **CSV_OPTIONS
        )
        writer.partitionBy("run_period").csv(folder, mode="overwrite")

    if "cluster_gmm" in customers_df.columns:
        unlabelled_runs_df = aggregate(
            customers_df, ["run_period"], labelled="count(cluster_gmm)"
        ).filter("labelled = 0")
        if periods_without_gmm := [
            row.run_period for row in unlabelled_runs_df.collect()
        ]:
            write_partitions(
                customers_df.filter(
                    customers_df.run_period.isin(periods_without_gmm)
                ).drop("cluster_gmm")
            )
            customers_df = customers_df.filter(
                ~customers_df.run_period.isin(periods_without_gmm)
            )
    write_partitions(customers_df)


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all exports of scored and clustered customers. ``cluster_gmm`` is null for runs exported without it."""
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (EXPORT_FIELDS | {"run_period": "string"}).items()
    )
    reader = spark.read.options(multiLine=True, **CSV_OPTIONS).schema(schema)
    exports_df = (
        reader.csv(folder)
        if exists(spark, folder)
        else create_small_df(spark, [], schema)
    )
    # CSV does not distinguish empty strings from nulls, and the two key columns are never null.
    return exports_df.fillna("", ["run_period", "customer_id"]).select(
        "run_period", *EXPORT_FIELDS
    )


def write_audiences(audiences_df: DataFrame, folder: str) -> None:
    """Write audience lists partitioned by ``action``, overwriting all existing partitions."""
    writer = audiences_df.write.options(partitionOverwriteMode="static", **CSV_OPTIONS)
    writer.partitionBy("action").csv(folder, mode="overwrite")
