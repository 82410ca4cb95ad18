"""Streaming job that maintains open stability alerts for all environments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from patronscope.functions.status import DEFAULT_THRESHOLDS, Thresholds
from patronscope.operators.alerts import alerting_checks
from patronscope.operators.groups import aggregate
from patronscope.operators.reports import REPORT_KEY, evaluate_checks
from patronscope.sources.keyed_table import KeyedTable
from patronscope.streaming.base import StreamingJob


class AlertStream(StreamingJob):
    """Raises alerts from check results, which may arrive out of order.

    The state holds the latest attempt per environment and period. Its alerts are stored in a single row, so a retry
    replaces all alerts from the previous attempt and clears any that no longer apply.
    """

    input_table = "check_results"
    SCHEMA = (
        "environment string, run_period string, check_id bigint, overall_status string, "
        "alerts array<struct<signal: string, value: double, status: string>>"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, output)
        self.thresholds = thresholds
        self.alerts = KeyedTable(spark, f"{output}/alerts", self.SCHEMA, REPORT_KEY)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        latest_df = aggregate(
            stream, REPORT_KEY, attempt="max_by(struct(*), check_id)"
        ).select("attempt.*")
        updates_df = evaluate_checks(latest_df, self.thresholds).selectExpr(
            "*", f"{alerting_checks()} AS alerts"
        )
        return updates_df.writeStream.outputMode("update").foreachBatch(
            self.alerts.upsert
        )

    def read(self) -> DataFrame:
        open_alerts = self.alerts.read().selectExpr("*", "inline(alerts)")
        return open_alerts.select(
            *REPORT_KEY, "signal", "check_id", "value", "status", "overall_status"
        )
