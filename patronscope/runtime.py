"""Spark session setup and execution helpers shared by the operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from patronscope.sources.files import TemporaryFolder

BROADCAST_ROW_LIMIT = 100_000
BROADCAST_BYTE_LIMIT = 32 * 2**20

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs reuse more generated classes than the default cache size of 100, and recompiling loses JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Valid and quarantined rows go to a few partitions in a single write. Concurrent writers let a task write them
# directly. Otherwise Spark first sorts all rows by partition and spills those that do not fit in memory.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# These only affect performance. Values passed to spark-submit take precedence.
TUNING_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **CONCURRENT_WRITER_SETTINGS,
    # Deliveries are many small files. The default open cost of 4 MB would limit each task to 32 files.
    "spark.sql.files.openCostInBytes": "256k",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the project defaults. Cluster sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("patronscope")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    sc = spark.sparkContext
    tuning_settings = dict(TUNING_SETTINGS)
    if _is_local(spark):
        tuning_settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    for key, value in tuning_settings.items():
        if not sc.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block, without overriding values that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A temporary folder stands in only in local mode and only when the setting is missing.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not _is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="patronscope-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    return output or f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class ScratchSpace(TemporaryFolder):
    """Temporary storage for intermediate tables, under the shared folder.

    The tables are deleted at the end of a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, get_shared_folder(spark))

    def table(self, rows: DataFrame, **options: str) -> DataFrame:
        """Write ``rows`` as Parquet and return the stored table."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.options(**options).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, *, columnar: bool = False) -> DataFrame:
    """Materialize ``rows`` in the shared folder to avoid recomputation on reuse or executor loss.

    The default checkpoint is faster for summaries. Use ``columnar`` for results that scale with the input: it writes
    Parquet, which is much faster to reread and supports column pruning. The table is kept until the application exits.
    """
    if columnar:
        return ScratchSpace(rows.sparkSession).table(rows)
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` and an attached observation that evaluates the SQL aggregates during the first action."""
    observation = Observation()
    return (
        rows.observe(
            observation, *[expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
        ),
        observation,
    )


def materialize_with_metrics(
    rows: DataFrame, *, columnar: bool = False, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`materialize` ``rows`` and evaluate aggregates over them in the same pass."""
    observed_df, observation = observe_metrics(rows, **aggregates)
    return materialize(observed_df, columnar=columnar), observation.get


def materialize_and_check_broadcast(rows: DataFrame) -> tuple[DataFrame, bool]:
    """:func:`materialize` ``rows`` and check whether the row count and estimated size are within broadcast limits."""
    row_bytes_sql = " + ".join(
        _estimate_bytes_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    materialized_df, metrics = materialize_with_metrics(
        rows, row_count="count(*)", byte_count=f"coalesce(sum({row_bytes_sql}), 0)"
    )
    return (
        materialized_df,
        metrics["row_count"] <= BROADCAST_ROW_LIMIT
        and metrics["byte_count"] <= BROADCAST_BYTE_LIMIT,
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is within the broadcast limits."""
    materialized_df, can_broadcast = materialize_and_check_broadcast(rows)
    return broadcast(materialized_df) if can_broadcast else materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block for iterative fitting. Lost partitions are recomputed from the source."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as model parameters or settings, via Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def _estimate_bytes_sql(value: str, kind: DataType) -> str:
    """Build SQL that estimates the number of bytes a value occupies in a row."""
    if isinstance(kind, StringType | BinaryType):
        return f"8L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "8L",
                *[
                    _estimate_bytes_sql(f"{value}.`{field.name}`", field.dataType)
                    for field in kind
                ],
            ]
        )
    if isinstance(kind, ArrayType):
        return f"coalesce(aggregate({value}, 8L, (total, item) -> total + {_estimate_bytes_sql('item', kind.elementType)}), 8L)"
    if isinstance(kind, MapType):
        key_bytes_sql = _estimate_bytes_sql(
            f"map_keys({value})", ArrayType(kind.keyType)
        )
        return f"{key_bytes_sql} + {_estimate_bytes_sql(f'map_values({value})', ArrayType(kind.valueType))}"
    return "8L"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
