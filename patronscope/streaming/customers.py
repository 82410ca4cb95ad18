"""Streaming jobs that maintain customer features, cluster labels and cluster centres."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from patronscope.functions.geometry import FEATURES
from patronscope.functions.numbers import MONEY_SUMS
from patronscope.operators.centres import Centres
from patronscope.operators.cleaning import extract_purchase_lines
from patronscope.operators.kmeans import (
    KMeansFit,
    KMeansInit,
    fit_until_converged,
    warm_start,
)
from patronscope.operators.rfm import (
    TOTALS_SCHEMA,
    with_string_customer_id,
    features_from_stored_totals,
    with_features,
)
from patronscope.operators.scaling import Scaler
from patronscope.plans.segmenting import (
    CLUSTER_SCHEMA,
    build_cluster_table,
    cache_scaled_points,
)
from patronscope.runtime import cached
from patronscope.sources.keyed_table import KeyedTable
from patronscope.sources.models import Model
from patronscope.streaming.base import (
    StreamingJob,
    aggregate_running_totals,
    with_distinct_count,
)

# Keep the warm-started fit unless restarting from the initial centres lowers the inertia by more than this factor.
RESTART_MIN_INERTIA_RATIO = 1.05

# Try a restart whenever the inertia rises into a higher logarithmic bucket with this base.
RESTART_INERTIA_LOG_BASE = 1.1


def stream_customer_totals(transactions_df: DataFrame) -> DataStreamWriter:
    """Stream the running totals and new invoices of each customer with purchases in a micro-batch."""
    totals_df = aggregate_running_totals(
        extract_purchase_lines(transactions_df),
        ["customer_no"],
        "invoice_no",
        last_purchase="max(invoice_ts)",
        **MONEY_SUMS,
    )
    return with_string_customer_id(totals_df).writeStream.outputMode("update")


class FeatureStream(StreamingJob):
    """Upserts the totals of updated customers. Recency changes for all customers, so it is computed on read."""

    input_table = "transactions_raw"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.customers = KeyedTable(
            spark, f"{output}/customers", TOTALS_SCHEMA, ["customer_id"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_customer_totals(stream_df).foreachBatch(self.store_totals)

    def read(self) -> DataFrame:
        return features_from_stored_totals(self.customers.read()).select(
            "customer_id", "last_purchase", *FEATURES
        )

    def store_totals(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch from :func:`stream_customer_totals`."""
        self.customers.upsert(
            with_distinct_count(batch_df, batch_id, self.customers, "frequency"),
            batch_id,
        )


class AssignmentStream(StreamingJob):
    """Relabels customers with new purchases using a saved k-means model and a fixed reference time for recency."""

    input_table = "transactions_raw"
    SCHEMA = (
        "customer_id string, model_period string, recency bigint, frequency bigint, monetary double, "
        "cluster_kmeans int, distance double"
    )

    def __init__(
        self, spark: SparkSession, output: str, model: Model, reference_time: date
    ) -> None:
        super().__init__(spark, output)
        self.model = model
        self.reference_time = reference_time
        self.labels = KeyedTable(
            spark, f"{output}/labels", self.SCHEMA, ["customer_id"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_customer_totals(stream_df).foreachBatch(self._relabel)

    def read(self) -> DataFrame:
        return self.labels.read()

    def _relabel(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_df = with_distinct_count(batch_df, batch_id, self.labels, "frequency")
        points_df = self.model.scaler.transform(
            with_features(totals_df, self.reference_time)
        )
        labelled_df = self.model.centres.assign(points_df, distance="distance")
        self.labels.upsert(
            labelled_df.withColumn(
                "model_period", lit(self.model.period).cast("string")
            ),
            batch_id,
        )


class ReclusteringStream(StreamingJob):
    """Refits k-means on all customers after each micro-batch, preserving the original cluster IDs.

    A purchase moves an existing point and changes recency and scaling for all customers, so updating running means
    would be incorrect. Each micro-batch instead warm-starts from the saved centres, which takes few iterations. The
    initial centres are retried only after a notable rise in inertia, in case early batches led to a poor optimum.
    """

    input_table = "transactions_raw"
    SCHEMA = f"{CLUSTER_SCHEMA}, total_customers bigint"

    def __init__(
        self, spark: SparkSession, output: str, initial_centres: Centres
    ) -> None:
        super().__init__(spark, output)
        self.first_centres = initial_centres
        self.features = FeatureStream(spark, output)
        self.centres = KeyedTable(
            spark, f"{output}/centres", self.SCHEMA, ["cluster_no"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_customer_totals(stream_df).foreachBatch(self._update)

    def read(self) -> DataFrame:
        return self.centres.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.features.store_totals(batch_df, batch_id)
        with cached(self.features.customers.read()) as totals_df:
            fit = self._refit(
                features_from_stored_totals(totals_df),
                self.centres.read(before=batch_id).collect(),
            )
        clusters_df = build_cluster_table(self.spark, fit).selectExpr(
            "*", f"{fit.customers}L AS total_customers"
        )
        self.centres.upsert(clusters_df.coalesce(1), batch_id)

    def _refit(self, customers_df: DataFrame, saved_clusters: list[Row]) -> KMeansFit:
        with cache_scaled_points(customers_df, Scaler.fit(customers_df)) as points_df:
            warm_fit = _fit_from_centres(
                points_df,
                (
                    Centres.from_rows(saved_clusters)
                    if saved_clusters
                    else self.first_centres
                ),
            )
            if not saved_clusters or _inertia_bucket(
                warm_fit.inertia
            ) <= _inertia_bucket(sum(cluster.inertia for cluster in saved_clusters)):
                return warm_fit
            restart_fit = _fit_from_centres(points_df, self.first_centres)
        return (
            warm_fit
            if warm_fit.inertia <= RESTART_MIN_INERTIA_RATIO * restart_fit.inertia
            else restart_fit
        )


def _fit_from_centres(points_df: DataFrame, centres: Centres) -> KMeansFit:
    """Fit k-means starting from the given centres.

    With fewer customers than clusters no fit converges, so fall back to a warm start that leaves the centres of
    empty clusters unchanged.
    """
    fits = fit_until_converged(points_df, [KMeansInit(centres)])
    return fits[0] if fits else warm_start(points_df, centres)


def _inertia_bucket(inertia: float) -> int:
    return math.floor(math.log(1 + inertia, RESTART_INERTIA_LOG_BASE))
