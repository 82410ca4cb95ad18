"""Streaming jobs for ingestion, cleaning and data quality monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from patronscope.functions.dates import week_start
from patronscope.functions.numbers import TOTAL_AMOUNT
from patronscope.operators.cleaning import (
    LINE_MONEY,
    select_cleaned_lines,
    filter_valid_purchases,
    with_outcome,
)
from patronscope.operators.data_quality import NORMALIZED_CUSTOMER_ID, ROW_COUNTS
from patronscope.runtime import (
    CONCURRENT_WRITER_SETTINGS,
    default_settings,
    create_small_df,
)
from patronscope.sources.csv_files import (
    RECORD_SCHEMA,
    get_valid_records,
    parse_deliveries,
    get_quarantined_records,
)
from patronscope.sources.delivery_store import DeliveryStore
from patronscope.sources.keyed_table import KeyedTable
from patronscope.sources.tables import read_if_present
from patronscope.streaming.base import (
    StreamingJob,
    aggregate_running_totals,
    with_distinct_count,
)


class DeliveryStream(StreamingJob):
    """Ingests CSV deliveries as they arrive. A corrected file replaces the rows from its previous version."""

    input_table = "transaction_files"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = f"file_id bigint, file_name string, {RECORD_SCHEMA}, line string, outcome string"
        self.store = DeliveryStore(spark, f"{output}/lines", schema)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._load)

    def read(self) -> DataFrame:
        return get_valid_records(self.store.read(), "file_id", "file_name")

    def quarantine(self) -> DataFrame:
        """Return the malformed records and rejected files, excluding superseded deliveries."""
        return get_quarantined_records(self.store.read())

    def _load(self, deliveries_df: DataFrame, batch_id: int) -> None:
        new_deliveries_df = self.store.news(deliveries_df, batch_id)
        self.store.stage(
            parse_deliveries(
                deliveries_df.join(new_deliveries_df, "file_id", "left_semi")
            ),
            batch_id,
        )
        self.store.commit(new_deliveries_df, batch_id)


class CleaningStream(StreamingJob):
    """Appends purchases and rows with unparseable dates to one table, partitioned by outcome.

    The file sink commits each micro-batch exactly once.
    """

    input_table = "transactions_raw"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        cleaned_df = select_cleaned_lines(with_outcome(stream_df))
        return (
            cleaned_df.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", f"{self.output}/cleaned")
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        # On each micro-batch the file sink reads the caller's session config, not the copy made at query start.
        with default_settings(stream_df.sparkSession, CONCURRENT_WRITER_SETTINGS):
            return super().catch_up(stream_df)

    def read(self) -> DataFrame:
        return filter_valid_purchases(self._cleaned())

    def quarantine(self) -> DataFrame:
        """Return the rows rejected only for an invalid date, including the raw date string."""
        return (
            self._cleaned().filter("outcome = 'bad_date'").drop("invoice_ts", "outcome")
        )

    def _cleaned(self) -> DataFrame:
        empty_df = select_cleaned_lines(
            with_outcome(create_small_df(self.spark, [], RECORD_SCHEMA))
        )
        return read_if_present(
            self.spark, f"{self.output}/cleaned", empty_df.schema.toDDL()
        )


class WeeklySummaryStream(StreamingJob):
    """Maintains weekly data quality metrics. Rows are grouped by event time, however late they arrive."""

    input_table = "transactions_raw"
    SCHEMA = (
        "week_start date, total_rows bigint, missing_customer_ids bigint, negative_quantities bigint, "
        "unique_customers bigint, purchases bigint, monetary double"
    )

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.weeks = KeyedTable(spark, f"{output}/weeks", self.SCHEMA, ["week_start"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        transactions_df = with_outcome(stream_df).withColumns(
            {
                "week_start": F.expr(week_start("invoice_ts")),
                "customer": F.expr(NORMALIZED_CUSTOMER_ID),
            }
        )
        totals_df = aggregate_running_totals(
            transactions_df,
            ["week_start"],
            "customer",
            **ROW_COUNTS,
            purchases="count_if(outcome = 'purchase')",
            **{
                name: f"sum(if(outcome = 'purchase', {expr}, NULL))"
                for name, expr in LINE_MONEY.items()
            },
        )
        return totals_df.writeStream.outputMode("update").foreachBatch(self._store)

    def read(self) -> DataFrame:
        return self.weeks.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        weekly_df = with_distinct_count(
            batch_df, batch_id, self.weeks, "unique_customers"
        )
        self.weeks.upsert(
            weekly_df.selectExpr("*", f"{TOTAL_AMOUNT} AS monetary"), batch_id
        )
