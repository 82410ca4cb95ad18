"""Upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronscope.functions.literals import string_literal
from patronscope.operators.groups import (
    join_null_safe,
    get_latest_per_key,
    with_group_values,
)
from patronscope.runtime import materialize, create_small_df
from patronscope.sources.files import exists, list_names
from patronscope.sources.tables import SMALL_PAGE_OPTIONS

# Once this many folders are live, the next upsert compacts the table to limit read amplification.
COMPACT_AFTER = 16

# Up to this many keys are pushed down as literal predicates, so Parquet can skip pages without a match.
MAX_LITERAL_KEYS = 200


class KeySet:
    """Distinct keys from a single-column DataFrame, for lookups in tables sorted by that column."""

    def __init__(self, keys: DataFrame) -> None:
        ((self.column, self.kind),) = keys.dtypes
        self.keys = materialize(keys.distinct())
        self.first_keys = [
            row[0]
            for row in self.keys.selectExpr(f"string({self.column})").take(
                MAX_LITERAL_KEYS + 1
            )
        ]

    def rows_in(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows whose key is in this set. Matching is null-safe."""
        if len(self.first_keys) > MAX_LITERAL_KEYS:
            return with_group_values(df, self.keys, [self.column])
        predicates = [
            (
                "IS NULL"
                if key is None
                else f"= cast({string_literal(key)} AS {self.kind})"
            )
            for key in self.first_keys
        ]
        return df.filter(
            " OR ".join(
                ["false", *[f"{self.column} {predicate}" for predicate in predicates]]
            )
        )


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    Each write creates a versioned folder containing a delta or, periodically, a full snapshot. Only committed
    folders are read, so an interrupted write loses no data. Rewriting a version overwrites it, so batch replays
    are idempotent. Reads return the latest row per key. Files are sorted by key, so :class:`KeySet` lookups
    can skip most of the data. Superseded folders are not deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).names

    def next_version(self) -> int:
        """Return the next version number, or 0 if the table has no committed writes."""
        folders = self._live_folders()
        return _version(folders[0]) + 1 if folders else 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        folders = self._live_folders(before)
        base_df = self._scan(folders[-1:]).drop("_version")
        if len(folders) < 2:
            return base_df
        # As long as the delta files are small, Spark broadcasts their keys and avoids shuffling the base.
        changes_df = self._scan(folders[:-1])
        unchanged_df = join_null_safe(
            base_df, changes_df.select(*self.key), self.key, "left_anti"
        )
        return unchanged_df.union(
            get_latest_per_key(changes_df, self.key, "_version").drop("_version")
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, which must have unique keys."""
        version = self.next_version() if version is None else version
        prior_folders = self._live_folders(version)
        if len(prior_folders) < COMPACT_AFTER:
            self._write(df, version, "changes")
        else:
            merged_df = self._scan(prior_folders).unionByName(
                df.selectExpr(*self.columns, f"{version}L AS _version")
            )
            self._write(
                get_latest_per_key(merged_df, self.key, "_version").repartitionByRange(
                    *self.key
                ),
                version,
                "all",
            )

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        self._write(df, self.next_version(), "all")

    def superseded_folders(self) -> list[str]:
        """List folders no longer needed for reads or replays, which a retention job can delete."""
        required = self._live_folders(before=self.next_version() - 1)
        return [
            f"{self.path}/{name}"
            for name in self._folders()
            if required and _version(name) < _version(required[-1])
        ]

    def _folders(self) -> list[str]:
        return list_names(self.spark, self.path, r"\d+-(changes|all)")

    def _write(self, df: DataFrame, version: int, write_type: str) -> None:
        sorted_df = df.selectExpr(*self.columns).sortWithinPartitions(*self.key)
        writer = sorted_df.write.options(**SMALL_PAGE_OPTIONS).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{version:012d}-{write_type}", mode="overwrite")

    def _live_folders(self, before: int | None = None) -> list[str]:
        """List committed folders, newest first, up to and including the latest full snapshot."""
        live = []
        for name in reversed(self._folders()):
            if (before is None or _version(name) < before) and exists(
                self.spark, f"{self.path}/{name}/_SUCCESS"
            ):
                live.append(name)
                if name.endswith("all"):
                    break
        return live

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], f"{self.schema}, _version bigint")
        df = self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{name}" for name in folders]
        )
        return df.selectExpr(
            "*",
            "bigint(left(substring_index(_metadata.file_path, '/', -2), 12)) AS _version",
        )


def _version(folder: str) -> int:
    return int(folder.partition("-")[0])
