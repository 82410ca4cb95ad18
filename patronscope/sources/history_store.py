"""Persisted stability history with one entry per environment and period, idempotent across retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from patronscope.functions.numbers import nan_to_null
from patronscope.operators.groups import get_latest_per_key
from patronscope.operators.reports import REPORT_KEY
from patronscope.sources.keyed_table import KeyedTable
from patronscope.sources.tables import SCHEMAS

ENTRY_METRICS = ("ari", "silhouette_current", "centroid_shift_mean")
ENTRY_COLUMNS = (*REPORT_KEY, *ENTRY_METRICS, "overall_status")


class HistoryStore:
    """The stability history table at ``path``. A missing table reads as empty."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, SCHEMAS["stability_history"], REPORT_KEY)

    def read(self) -> DataFrame:
        """Return all entries. ``entry_id`` defines their order; entries written together share an ID, with ties broken by period."""
        return self.table.read()

    def adopt(self, entries: DataFrame) -> None:
        """Bootstrap from an append-only history, keeping the latest entry per key. No-op if already initialized."""
        if self.table.next_version() == 0:
            latest_df = get_latest_per_key(entries, REPORT_KEY, "entry_id")
            self.table.replace(
                latest_df.withColumns(
                    {name: expr(nan_to_null(name)) for name in ENTRY_METRICS}
                )
            )

    def record(self, reports: DataFrame) -> None:
        """Upsert one entry per report, keyed by environment and period."""
        next_id = self.read().selectExpr("coalesce(max(entry_id), 0) + 1").scalar()
        self.table.upsert(reports.select(next_id.alias("entry_id"), *ENTRY_COLUMNS))

    def merge(self, reports: DataFrame) -> DataFrame:
        """Upsert ``reports`` and return the full history with each entry's ``origin``: kept, replaced or inserted."""
        previous_df = self.read().selectExpr(*REPORT_KEY, "entry_id AS former_id")
        self.record(reports)
        origin_expr = "CASE WHEN former_id IS NULL THEN 'inserted' WHEN former_id = entry_id THEN 'kept' ELSE 'replaced' END"
        return (
            self.read()
            .join(previous_df, list(REPORT_KEY), "left")
            .selectExpr(*ENTRY_COLUMNS, f"{origin_expr} AS origin")
        )

    def previous_silhouette(self, environment: str, run_period: str) -> float | None:
        """Return the silhouette score of the environment's latest entry, excluding ``run_period``."""
        other_periods_df = self.read().filter(
            (col("environment") == environment) & (col("run_period") != run_period)
        )
        return other_periods_df.selectExpr(
            "max_by(silhouette_current, struct(entry_id, run_period))"
        ).first()[0]
