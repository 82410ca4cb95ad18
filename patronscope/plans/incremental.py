"""Incrementally updated customer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronscope.functions.geometry import FEATURES
from patronscope.functions.numbers import MONEY_FIELDS, MONEY_SUMS
from patronscope.operators.cleaning import aggregate_purchases
from patronscope.operators.groups import aggregate
from patronscope.operators.profiles import LABEL_COLUMNS
from patronscope.operators.rfm import (
    TOTALS_SCHEMA,
    aggregate_invoice_totals,
    features_from_stored_totals,
    aggregate_invoices_by_customer,
)
from patronscope.runtime import create_small_df
from patronscope.sources.csv_files import get_valid_records, parse_deliveries
from patronscope.sources.delivery_store import DeliveryStore
from patronscope.sources.keyed_table import KeyedTable, KeySet
from patronscope.sources.tables import read_if_present, save_for_lookups

INVOICE_SCHEMA = (
    f"customer_id string, invoice_no string, invoice_ts timestamp_ntz, {MONEY_FIELDS}"
)


class FeatureState:
    """Customer features updated incrementally from file deliveries, without rescanning historical invoice lines.

    The state keeps one row per invoice and source, because customer totals alone are not enough to deduplicate
    invoices or retract a superseded file. A batch recomputes only the affected customers. Invoices are sorted by
    customer, so a small batch reads only the data pages that contain its customers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.opening_path = f"{path}/opening_invoices"
        delivered_schema = f"file_id bigint, {INVOICE_SCHEMA}"
        self.delivered = DeliveryStore(
            spark, f"{path}/delivered_invoices", delivered_schema, "customer_id"
        )
        self.customers = KeyedTable(
            spark,
            f"{path}/customers",
            f"{TOTALS_SCHEMA}, origin string",
            ["customer_id"],
        )

    def open(self, lines: DataFrame) -> None:
        """Initialize the state from the invoice lines loaded so far. No-op if the state already exists."""
        if self.customers.next_version() == 0:
            partitioned = aggregate_invoice_totals(
                aggregate_purchases(lines)
            ).repartitionByRange("customer_id", "invoice_no")
            invoices = save_for_lookups(partitioned, self.opening_path, "customer_id")
            self.customers.replace(
                aggregate_invoices_by_customer(invoices, origin="'stored'")
            )

    def merge(self, deliveries: DataFrame) -> None:
        """Merge a batch of deliveries, ignoring any that are already processed or superseded."""
        batch_id = self._next_batch()
        pending = self.delivered.news(deliveries, batch_id)
        records = get_valid_records(
            parse_deliveries(deliveries.join(pending, "file_id", "left_semi")),
            "file_id",
        )
        added = self.delivered.stage(
            aggregate_invoice_totals(
                aggregate_purchases(records, ["file_id"]), ["file_id"]
            ),
            batch_id,
        )
        retracted = self.delivered.rows_of(pending.selectExpr("replaces.*"))
        affected_customers = KeySet(
            added.select("customer_id").union(retracted.select("customer_id"))
        )

        initial_invoices = read_if_present(
            self.spark, self.opening_path, INVOICE_SCHEMA
        )
        invoice_rows = initial_invoices.unionByName(
            self.delivered.read(pending=pending), allowMissingColumns=True
        )
        invoices = aggregate(
            affected_customers.rows_in(invoice_rows),
            ["customer_id", "invoice_no"],
            invoice_ts="max(invoice_ts)",
            **MONEY_SUMS,
            old="any(file_id IS NULL)",
            new="any(file_id IS NOT NULL)",
        )
        totals = aggregate_invoices_by_customer(
            invoices, origin="if(any(new), if(any(old), 'updated', 'new'), 'stored')"
        )
        # The right join yields a tombstone (a row of nulls) for customers whose purchases were all retracted.
        self.customers.upsert(
            totals.join(affected_customers.keys, "customer_id", "right"), batch_id
        )
        self.delivered.commit(pending, batch_id)

    def catch_up(self, deliveries: DataFrame, num_batches: int) -> None:
        """Process a backlog in delivery order, in equal ``file_id`` ranges to limit the work lost on failure."""
        min_id, max_id = deliveries.selectExpr("min(file_id)", "max(file_id)").first()
        if min_id is not None:
            range_size = (max_id - min_id) // num_batches + 1
            for start in range(min_id, max_id + 1, range_size):
                self.merge(
                    deliveries.filter(
                        f"file_id >= {start} AND file_id < {start + range_size}"
                    )
                )

    def features(self) -> DataFrame:
        """Return each customer's features and purchase ``origin`` as of the last committed batch."""
        totals = self.customers.read(before=self._next_batch()).filter(
            "origin IS NOT NULL"
        )
        return features_from_stored_totals(totals).select(
            "customer_id", "last_purchase", *FEATURES, "origin"
        )

    def _next_batch(self) -> int:
        """Return the next batch ID. Batch 0 is reserved for the initial load."""
        return max(self.delivered.register.next_version(), 1)


class CurrentSegments:
    """The latest segment for each customer, merged from training run snapshots.

    Each row stores the set of periods the customer appeared in, one per run date, which makes merges idempotent and
    order-independent. A merge reads and writes only the customers in the incoming snapshots.
    """

    VALUES = (*FEATURES, *LABEL_COLUMNS.values())
    SCHEMA = (
        "customer_id string, periods array<string>, recency bigint, frequency bigint, monetary double, "
        "cluster_kmeans int, cluster_gmm int"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, f"{path}/customers", self.SCHEMA, ["customer_id"]
        )
        self.merged_runs = KeyedTable(
            spark, f"{path}/merged_runs", "run_period string", ["run_period"]
        )

    def merge(self, snapshots: DataFrame) -> None:
        """Upsert the labelled customers from one or more runs."""
        rows = snapshots.selectExpr(
            "customer_id",
            "array(run_period) AS periods",
            *self.VALUES,
            "true AS is_new",
        )
        if self.table.next_version():
            existing = KeySet(snapshots.select("customer_id")).rows_in(
                self.table.read()
            )
            rows = rows.unionByName(existing.selectExpr("*", "false AS is_new"))
        merged = aggregate(
            rows,
            ["customer_id"],
            periods="array_distinct(flatten(collect_list(periods)))",
            latest=f"max_by(struct({', '.join(self.VALUES)}), struct(array_max(periods), is_new))",
        )
        self.table.upsert(merged.selectExpr("customer_id", "periods", "latest.*"))

    def catch_up(self, snapshots: DataFrame) -> None:
        """Merge all runs not yet recorded in ``merged_runs``, in a single aggregation."""
        pending = (
            snapshots.select("run_period").subtract(self.merged_runs.read()).collect()
        )
        if pending:
            self.merge(
                snapshots.filter(
                    snapshots.run_period.isin([run.run_period for run in pending])
                )
            )
            self.merged_runs.upsert(
                create_small_df(
                    snapshots.sparkSession, pending, "run_period string"
                ).coalesce(1)
            )

    def read(self) -> DataFrame:
        """Return one row per customer seen in any run; ``active`` flags those in the latest run."""
        customers = self.table.read().selectExpr(
            "customer_id",
            "array_min(periods) AS first_period",
            "array_max(periods) AS last_period",
            "bigint(size(periods)) AS runs",
            *self.VALUES,
        )
        latest_period = customers.selectExpr("max(last_period)").scalar()
        return customers.withColumn("active", customers.last_period == latest_period)
