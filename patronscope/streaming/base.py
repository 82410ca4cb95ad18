"""Shared streaming utilities: the file source, the job lifecycle, and exact running aggregates."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from patronscope.operators.groups import aggregate, join_null_safe
from patronscope.runtime import default_settings, materialize
from patronscope.sources.files import require_path
from patronscope.sources.keyed_table import KeyedTable, KeySet
from patronscope.sources.tables import SCHEMAS

MAX_BYTES_PER_BATCH = 64 << 30

# The streams keep state for every invoice, which is too much for the default on-heap state store.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet file or directory as a stream, using the input table's declared schema."""
    # The file source only accepts a single file as a glob pattern, which also works for a directory.
    parent, separator, name = require_path(spark, path).rstrip("/").rpartition("/")
    glob_pattern = (
        parent + separator + "{" + re.sub(r"([\\{},*?\[\]])", r"\\\1", name) + "}"
    )
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(glob_pattern)
    )


class StreamingJob(ABC):
    """Base class for jobs that maintain tables under ``output`` and resume from the checkpoint stored there.

    No job sets a watermark, because invoices can arrive weeks late and must still be counted.
    """

    input_table: str

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output = spark, output

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the stream and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``, or process all available data and stop if none is given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer(stream_df)
            .option("checkpointLocation", f"{self.output}/_checkpoint")
            .trigger(**trigger)
        )
        # A query copies the session config when it starts.
        with default_settings(self.spark, ROCKSDB_STATE_STORE_CONF):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the stored output."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def aggregate_running_totals(
    stream_df: DataFrame, key: Sequence[str], distinct_col: str, **aggregates: str
) -> DataFrame:
    """Return an update-mode stream of running aggregates and newly seen ``distinct_col`` values for each key.

    Streaming does not support exact distinct counts, and a set per key would grow without bound in one task.
    Instead, one aggregation keeps a state row for each key and for each (key, non-null value) pair. Partial
    aggregation before the shuffle limits skew from both hot keys and hot pairs. Pass each micro-batch to
    :func:`with_distinct_count`.
    """
    exploded_df = stream_df.selectExpr(
        "*",
        "current_timestamp() AS batch_time",
        "explode(array(true, false)) AS is_total",
    )
    aggregated_df = aggregate(
        exploded_df.filter(f"is_total OR {distinct_col} IS NOT NULL"),
        [*key, "is_total", f"if(is_total, NULL, {distinct_col}) AS value"],
        is_new="min(batch_time) = max(batch_time)",
        **{
            name: f"{expr} FILTER (WHERE is_total)" for name, expr in aggregates.items()
        },
    )
    return aggregated_df.filter("is_total OR is_new").drop("value", "is_new")


def with_distinct_count(
    batch_df: DataFrame, batch_id: int, table: KeyedTable, count_col: str
) -> DataFrame:
    """Reduce a micro-batch from :func:`aggregate_running_totals` to one row per updated key.

    ``count_col`` holds the previously stored count plus the number of new distinct values.
    """
    value_cols = batch_df.drop(*table.key, "is_total").columns
    total_exprs = {name: f"max({name}) FILTER (WHERE is_total)" for name in value_cols}
    updates_df = aggregate(
        batch_df, table.key, **total_exprs, **{count_col: "count_if(NOT is_total)"}
    )
    if batch_id == 0:
        return updates_df
    updates_df = materialize(updates_df)
    stored_df = KeySet(updates_df.select(*table.key)).rows_in(
        table.read(before=batch_id)
    )
    joined_df = join_null_safe(
        updates_df,
        stored_df.selectExpr(*table.key, f"{count_col} AS counted"),
        table.key,
        "left",
    )
    return joined_df.selectExpr(
        *table.key, *value_cols, f"{count_col} + coalesce(counted, 0) AS {count_col}"
    )
