"""Input sources for invoice lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from patronscope.sources import csv_files
from patronscope.sources.csv_exports import read_export_folder
from patronscope.sources.files import require_path
from patronscope.sources.tables import SCHEMAS

SOURCE_KINDS = ("csv", "exports", "parquet", "deliveries")


class MissingColumnsError(ValueError):
    """Raised when a source table is missing required columns."""


@dataclass(frozen=True)
class Source:
    """A transaction source: CSV files with a fixed header ('csv') or variable headers ('exports'), a table of raw
    invoice lines ('parquet'), or a table of delivered files ('deliveries')."""

    kind: str
    path: str

    def __post_init__(self) -> None:
        if self.kind not in SOURCE_KINDS:
            raise ValueError(
                f"Unknown source kind {self.kind!r}; use one of {', '.join(SOURCE_KINDS)}."
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source's invoice lines using the output schema of the CSV readers."""
        require_path(spark, self.path)
        if self.kind == "csv":
            return csv_files.read_csv_folder(spark, self.path)
        if self.kind == "exports":
            return read_export_folder(spark, self.path)
        if self.kind == "deliveries":
            deliveries = csv_files.with_origin(
                self._read_table(spark, SCHEMAS["transaction_files"]), self.path
            )
            return csv_files.parse_deliveries(
                csv_files.get_latest_deliveries(deliveries)
            ).drop("file_id")
        null_columns = [
            f"string(NULL) AS {name}" for name in ("file_name", "line", "origin")
        ]
        return self._read_table(spark, csv_files.RECORD_SCHEMA).selectExpr(
            "*", *null_columns, "'loaded' AS outcome"
        )

    def _read_table(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the table and fail on missing columns, which would read as nulls and be mistaken for no purchases."""
        df = spark.read.schema(schema).parquet(self.path)
        if missing := set(df.columns) - {
            name.lower() for name in spark.read.parquet(self.path).columns
        }:
            raise MissingColumnsError(
                f"{self.path} lacks the columns {', '.join(sorted(missing))}."
            )
        return df


def read_sources(spark: SparkSession, sources: Sequence[Source]) -> DataFrame:
    """Union the invoice lines from all sources without deduplicating."""
    if not sources:
        raise ValueError("At least one source is needed.")
    return reduce(DataFrame.unionByName, [source.read(spark) for source in sources])
