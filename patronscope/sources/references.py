"""The monitoring reference: a baseline model and its labelled customers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from patronscope.functions.geometry import SCALED_FEATURE_COLUMNS
from patronscope.operators.profiles import build_cluster_profiles
from patronscope.runtime import run_concurrently
from patronscope.sources.files import exists, list_names, write_marker
from patronscope.sources.models import Model, get_latest_model, load_model, save_model
from patronscope.sources.tables import save_table


@dataclass(frozen=True)
class Segmentation:
    """A model and its labelled customers."""

    model: Model
    customers: DataFrame

    def save(
        self, folder: str, *callbacks: Callable[[DataFrame], object]
    ) -> Segmentation:
        """Write the model, customers and k-means profiles, and return a segmentation backed by the saved customers.

        Profiles and ``callbacks`` read the saved table, so labels are computed only once.
        """
        spark = self.customers.sparkSession
        saved_df, _ = run_concurrently(
            spark,
            lambda: save_table(self.customers, f"{folder}/customers"),
            lambda: save_model(spark, self.model, folder),
        )
        callback_tasks = [partial(callback, saved_df) for callback in callbacks]
        run_concurrently(
            spark,
            lambda: save_table(build_cluster_profiles(saved_df), f"{folder}/profiles"),
            *callback_tasks,
        )
        return Segmentation(self.model, saved_df)

    def fingerprint(self) -> tuple:
        """Fingerprint the customers and their labels, excluding scaled features due to floating-point noise."""
        row_hash = f"cast(xxhash64({', '.join(self.customers.drop(*SCALED_FEATURE_COLUMNS).columns)}) AS decimal(20))"
        return (
            *self.customers.columns,
            *self.customers.selectExpr("count(*)", f"sum({row_hash})").first(),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Segmentation:
        """Load a segmentation written by :meth:`save`."""
        return cls(load_model(spark, folder), spark.read.parquet(f"{folder}/customers"))


def get_archived_reference(
    snapshots: DataFrame, centroids: DataFrame, scalers: DataFrame | None = None
) -> Segmentation | None:
    """Return the segmentation of the latest run present in all given archive tables, skipping incomplete runs."""
    model = get_latest_model(centroids=centroids, scalers=scalers, among=snapshots)
    return (
        None
        if model is None
        else Segmentation(model, snapshots.filter(snapshots.run_period == model.period))
    )


class ReferenceStore:
    """Versioned reference storage. Each version has its own folder and is immutable once marked complete.

    The current reference is the latest complete version of the latest period. Partial writes are ignored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def versions(self) -> list[str]:
        """List the names of complete versions, oldest first."""
        return [
            name
            for name in self._folders()
            if exists(self.spark, f"{self.path}/{name}/_COMPLETE")
        ]

    def current(self, before: str | None = None) -> Segmentation | None:
        """Return the latest reference, optionally limited to periods prior to ``before``, or None if none exists."""
        names = [
            name
            for name in self.versions()
            if before is None or _parse_period(name) < before
        ]
        return self.load(names[-1]) if names else None

    def load(self, version: str) -> Segmentation:
        """Load the given version."""
        return Segmentation.load(self.spark, f"{self.path}/{version}")

    def publish(self, segmentation: Segmentation) -> str:
        """Publish a segmentation as the latest version for its model's period and return the version name.

        Publishing is idempotent: the write is skipped if the latest version has the same fingerprint, and a partially
        written version is completed in place. Retries therefore produce the same folders as an uninterrupted run.
        """
        period = segmentation.model.period
        complete_versions = [
            name for name in self.versions() if _parse_period(name) == period
        ]
        if (
            complete_versions
            and self.load(complete_versions[-1]).fingerprint()
            == segmentation.fingerprint()
        ):
            return complete_versions[-1]
        for version_number in count(
            int(complete_versions[-1][-4:]) + 1 if complete_versions else 1
        ):
            version = f"{period}_v{version_number:04d}"
            # A stale mixture from an interrupted training run would be loaded as part of a model that has none.
            if segmentation.model.mixture or not exists(
                self.spark, f"{self.path}/{version}/mixture"
            ):
                break
        segmentation.save(f"{self.path}/{version}")
        write_marker(self.spark, f"{self.path}/{version}/_COMPLETE")
        return version

    def _folders(self) -> list[str]:
        return list_names(self.spark, self.path, r".+_v\d{4}")


def _parse_period(version: str) -> str:
    return version.rpartition("_v")[0]
