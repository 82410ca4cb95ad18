"""Tests that streaming results match batch results regardless of input order, micro-batch boundaries or restarts."""

import random

import numpy as np
import pytest
from patronscope.queries import ingest_sql, streams, streams_sql
from patronscope.runtime import CONCURRENT_WRITER_SETTINGS
from patronscope.sources.keyed_table import KeyedTable
from patronscope.streaming.base import read_table_stream
from patronscope.streaming.customers import FeatureStream
from patronscope.streaming.ingest import (
    CleaningStream,
    DeliveryStream,
    WeeklySummaryStream,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    run_sql,
    stopping_at,
    write_rows,
    write_tables,
)


def make_shuffled_batches(table):
    """Shuffle the edge-case table into three batches. The first has only two rows, too few for any model."""
    input_rows = generate_edge_case_tables()[table]
    random.Random(1).shuffle(input_rows)
    return [
        input_rows[:2],
        input_rows[2 : len(input_rows) // 2],
        input_rows[len(input_rows) // 2 :],
    ]


def run_with_restarts(spark, query, table, base_dir):
    """Restart the stream for each file, and replay one batch by simulating a crash before its checkpoint commit."""
    tables = generate_edge_case_tables()
    data_dir = write_tables(
        base_dir / "in",
        **{name: tables[name] for name in ("saved_centroids", "saved_scalers")},
    )
    for batch_id, batch_rows in enumerate(make_shuffled_batches(table)):
        write_rows(
            base_dir / "in" / f"{table}.parquet" / f"{batch_id}.parquet",
            table,
            batch_rows,
        )
        result_df = query(spark, data_dir, str(base_dir / "out"))
        if batch_id == 1:
            for name in ("1", ".1.crc"):
                (base_dir / "out" / "_checkpoint" / "commits" / name).unlink()
    return result_df


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (streams.stream_weekly_summary, "transactions_raw", streams_sql.WEEKLY_SUMMARY),
        (streams.stream_rfm_features, "transactions_raw", streams_sql.CURRENT_FEATURES),
        (
            streams.stream_segment_assignment,
            "transactions_raw",
            streams_sql.CURRENT_LABELS,
        ),
        (streams.stream_alerts, "check_results", streams_sql.OPEN_ALERTS),
    ],
    ids=["weeks", "features", "labels", "alerts"],
)
def test_stateful_streams_do_not_double_count_on_replay(
    spark, awkward_dir, tmp_path, query, table, sql
):
    assert_matches_sql(
        run_with_restarts(spark, query, table, tmp_path), awkward_dir, sql
    )


def test_cleaning_stream_writes_purchases_and_quarantines_bad_dates(
    spark, awkward_dir, tmp_path
):
    purchases_df = run_with_restarts(
        spark, streams.stream_clean_transactions, "transactions_raw", tmp_path
    )
    assert_matches_sql(purchases_df, awkward_dir, ingest_sql.CLEAN_TRANSACTIONS)
    (counts,) = run_sql(awkward_dir, ingest_sql.CLEANING_COUNTS).to_pylist()
    assert (
        CleaningStream(spark, str(tmp_path / "out")).quarantine().count()
        == counts["bad_date"]
    )


def test_cleaning_stream_uses_no_execution_memory_in_untuned_session(
    untuned, awkward_dir, tmp_path, task_metrics
):
    purchases_df = run_with_restarts(
        untuned, streams.stream_clean_transactions, "transactions_raw", tmp_path
    )
    assert {task["Peak Execution Memory"] for task in task_metrics()} == {0}
    assert not CONCURRENT_WRITER_SETTINGS.keys() & untuned.conf.getAll.keys()
    assert_matches_sql(purchases_df, awkward_dir, ingest_sql.CLEAN_TRANSACTIONS)
    (counts,) = run_sql(awkward_dir, ingest_sql.CLEANING_COUNTS).to_pylist()
    assert (
        CleaningStream(untuned, str(tmp_path / "out")).quarantine().count()
        == counts["bad_date"]
    )


def test_delivery_stream_replaces_corrected_files(spark, awkward_dir, tmp_path):
    records_df = run_with_restarts(
        spark, streams.stream_csv_load, "transaction_files", tmp_path
    )
    assert_matches_sql(records_df, awkward_dir, ingest_sql.DELIVERED_RECORDS)
    assert_matches_sql(
        DeliveryStream(spark, str(tmp_path / "out")).quarantine(),
        awkward_dir,
        ingest_sql.QUARANTINE,
    )


def test_backlog_is_split_into_micro_batches_and_resumes_after_failed_write(
    spark, awkward_dir, tmp_path
):
    for batch_id, batch_rows in enumerate(make_shuffled_batches("transactions_raw")):
        write_rows(
            tmp_path / "in" / f"{batch_id}.parquet", "transactions_raw", batch_rows
        )
    stream_df = read_table_stream(
        spark, str(tmp_path / "in"), "transactions_raw", bytes_per_batch=1
    )
    job = FeatureStream(spark, str(tmp_path / "out"))
    with stopping_at(KeyedTable, "upsert"):
        job.catch_up(stream_df)
    assert_matches_sql(
        job.catch_up(stream_df), awkward_dir, streams_sql.CURRENT_FEATURES
    )
    assert job.customers.next_version() == 3


def test_stream_scans_batch_once_and_uses_rocksdb_state_store(
    spark, sample_dir, tmp_path
):
    path = f"{sample_dir}/transactions_raw.parquet"
    query = WeeklySummaryStream(spark, str(tmp_path)).start(
        read_table_stream(spark, path, "transactions_raw")
    )
    query.awaitTermination()
    assert query.recentProgress[0].numInputRows == spark.read.parquet(path).count()
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "_checkpoint" / "offsets" / "0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
