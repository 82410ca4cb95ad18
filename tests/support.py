"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from patronscope.runtime import create_small_df
from patronscope.sources.tables import SCHEMAS


def make_transaction_row(
    customer, invoice="A", when="1/1/2024 10:00", quantity=1, price=1.0, country="North"
) -> tuple:
    """Build a ``transactions_raw`` row."""
    return (
        invoice,
        "S1",
        "Teapot",
        quantity,
        when,
        price,
        None if customer is None else float(customer),
        country,
    )


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return create_small_df(spark, rows, SCHEMAS[table_name])


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write one Parquet file with the schema of the given input table. Requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write input tables to a directory and return its path."""
    for table_name, rows in tables.items():
        write_rows(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            if (path := Path(data_dir) / f"{table_name}.parquet").exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(map(_as_tuples, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, allowing for floating-point summation error."""
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the output of the reference SQL."""
    expected = run_sql(data_dir, sql)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(result, expected)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return each file's modification time, for checking that a directory is unchanged."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@contextmanager
def stopping_at(owner: object, name: str) -> Iterator[None]:
    """Simulate a job crash by patching a function to raise, and assert that the block fails with that error."""
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="Stopped by the test"
    ):

        @functools.wraps(getattr(owner, name))
        def raise_injected_error(*_, **__):
            raise RuntimeError("Stopped by the test")

        patch.setattr(owner, name, raise_injected_error)
        yield


def _as_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_as_tuples, value)) if isinstance(value, list | tuple) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return 3, [_sort_key(item) for item in value]
    if value is None or value != value:
        return int(value is None), 0
    return 2, round(value, 6) if isinstance(value, float) else value


def _is_close(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
