"""Storage for rows derived from delivered files, where a later delivery of a file supersedes the earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronscope.operators.groups import aggregate, get_latest_per_key
from patronscope.runtime import broadcast_if_small
from patronscope.sources.keyed_table import KeyedTable, KeySet
from patronscope.sources.tables import read_if_present, save_for_lookups, save_table

REGISTRY_SCHEMA = "file_name string, file_id bigint, batch bigint"


class DeliveryStore:
    """Append-only storage partitioned by batch, with a registry of the active delivery for each file.

    Replacing a file therefore updates one registry row, regardless of table size. To add a batch, call
    :meth:`news`, :meth:`stage` and :meth:`commit`. The batch is not visible to readers until it is committed.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, lookup_key: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.lookup_key = lookup_key
        self.register = KeyedTable(
            spark, f"{path}/register", REGISTRY_SCHEMA, ["file_name"]
        )

    def news(self, deliveries_df: DataFrame, batch_id: int) -> DataFrame:
        """Return registry updates for new or redelivered files, with any superseded id and batch in ``replaces``."""
        registered_df = KeySet(deliveries_df.select("file_name")).rows_in(
            self.register.read(before=batch_id)
        )
        previous_df = registered_df.selectExpr(
            "file_name", "struct(file_id, batch) AS replaces"
        )
        latest_df = aggregate(
            deliveries_df, ["file_name"], file_id="max(file_id)"
        ).join(previous_df, "file_name", "left")
        updates_df = latest_df.filter("replaces IS NULL OR file_id > replaces.file_id")
        return broadcast_if_small(updates_df.selectExpr("*", f"{batch_id}L AS batch"))

    def stage(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows, which must include ``file_id``, overwriting any incomplete earlier attempt."""
        path = f"{self.path}/rows/batch={batch_id}"
        return (
            save_for_lookups(df, path, self.lookup_key)
            if self.lookup_key
            else save_table(df, path)
        )

    def commit(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the updates into the registry, making the staged rows visible to readers."""
        self.register.upsert(updates_df, batch_id)

    def rows_of(self, deliveries_df: DataFrame) -> DataFrame:
        """Return the stored rows for the given ``file_id`` and ``batch`` pairs, even if they are superseded."""
        stored_df = read_if_present(
            self.spark, f"{self.path}/rows", f"{self.schema}, batch bigint"
        )
        keys_df = broadcast_if_small(deliveries_df.select("file_id", "batch"))
        pruned_df = KeySet(keys_df.select("batch")).rows_in(stored_df)
        return pruned_df.join(keys_df, ["file_id", "batch"], "left_semi").drop("batch")

    def read(self, pending: DataFrame | None = None) -> DataFrame:
        """Return the rows of the active deliveries, treating any ``pending`` registry updates as committed."""
        active_df = self.register.read()
        if pending is not None:
            active_df = get_latest_per_key(
                active_df.unionByName(pending.drop("replaces")),
                ["file_name"],
                "file_id",
            )
        return self.rows_of(active_df)
