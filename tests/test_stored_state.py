"""Tests that incrementally updated tables handle interruptions, replays and out-of-order data."""

import pytest

from patronscope.plans.incremental import CurrentSegments, FeatureState
from patronscope.queries import rfm_sql, segments_sql, stability, stability_sql
from patronscope.runtime import create_small_df
from patronscope.sources import keyed_table
from patronscope.sources.delivery_store import DeliveryStore
from patronscope.sources.history_store import HistoryStore
from patronscope.sources.keyed_table import KeyedTable
from patronscope.sources.tables import load_table
from tests.support import (
    assert_matches_sql,
    make_input_df,
    rows,
    stopping_at,
    write_tables,
)

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "a table"), KEY_VALUE_SCHEMA, ["key"])


def test_upsert_replaces_by_key_and_is_idempotent(spark, table):
    assert rows(table.read()) == []
    table.upsert(create_small_df(spark, [("a", 1), (None, 1)], KEY_VALUE_SCHEMA))
    for _ in range(2):
        table.upsert(
            create_small_df(spark, [("b", 2), (None, None)], KEY_VALUE_SCHEMA),
            version=1,
        )
    assert rows(table.read()) == [(None, None), ("a", 1), ("b", 2)]
    assert rows(table.read(before=1)) == [(None, 1), ("a", 1)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.upsert(create_small_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    failing_df = spark.range(4).selectExpr(
        "string(id) AS key", "if(id < 3, 0, raise_error('disk full')) AS value"
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert rows(table.read()) == [("a", 1)]
    table.upsert(create_small_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert rows(table.read()) == [("a", 1), ("b", 2)]


def test_compaction_preserves_rows_and_supersedes_older_folders(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
    for i in range(4):
        assert table.superseded_folders() == []
        table.upsert(
            create_small_df(spark, [(str(i), i), ("last", i)], KEY_VALUE_SCHEMA)
        )
    assert rows(table.read()) == [("0", 0), ("1", 1), ("2", 2), ("3", 3), ("last", 3)]
    assert [folder[-9:] for folder in table.superseded_folders()] == [
        "0-changes",
        "1-changes",
    ]


def test_history_upsert_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    with stopping_at(HistoryStore, "record"):
        stability.history_upsert(spark, awkward_dir, str(tmp_path))
    resumed_df = stability.history_upsert(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(resumed_df, awkward_dir, stability_sql.MERGED_HISTORY)
    rerun_df = stability.history_upsert(spark, awkward_dir, str(tmp_path)).drop(
        "origin"
    )
    assert_matches_sql(
        rerun_df,
        awkward_dir,
        f"SELECT * EXCLUDE (origin) FROM ({stability_sql.MERGED_HISTORY})",
    )


def test_missing_history_is_treated_as_empty(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        check_results=[(1, "main", "2024-10-07", 0.7, 0.1, 0.2, None, 0.4, None)],
    )
    history_df = stability.history_upsert(spark, data_dir)
    assert rows(history_df) == [
        ("main", "2024-10-07", 0.7, 0.4, 0.1, "WARNING", "inserted")
    ]


def test_current_segments_handle_out_of_order_and_duplicate_snapshots(
    spark, awkward_dir, tmp_path
):
    snapshots_df = load_table(spark, awkward_dir, "segment_snapshots")
    for period in ("2023-06-01", "2023-03-01", "2023-06-01"):
        CurrentSegments(spark, str(tmp_path)).merge(
            snapshots_df.filter(snapshots_df.run_period == period)
        )
    resumed_segments = CurrentSegments(spark, str(tmp_path))
    resumed_segments.catch_up(snapshots_df)
    assert_matches_sql(
        resumed_segments.read(), awkward_dir, segments_sql.CURRENT_SEGMENTS
    )


def test_incremental_merge_writes_only_customers_in_new_snapshot(
    spark, sample_dir, tmp_path
):
    snapshots_df = load_table(spark, sample_dir, "segment_snapshots")
    segments = CurrentSegments(spark, str(tmp_path))
    segments.catch_up(snapshots_df)
    new_snapshot_rows = [
        ("2030-01-01", snapshots_df.first().customer_id, 1, 1, 1.0, 0, None)
    ]
    segments.merge(make_input_df(spark, "segment_snapshots", new_snapshot_rows))
    assert spark.read.parquet(str(max(tmp_path.glob("customers/*")))).count() == 1
    assert segments.read().filter("active AND runs > 1").count() == 1


def test_feature_state_handles_out_of_order_deliveries_replays_and_failed_commits(
    spark, awkward_dir, tmp_path
):
    deliveries_df = load_table(spark, awkward_dir, "transaction_files")
    state = FeatureState(spark, str(tmp_path))
    state.open(load_table(spark, awkward_dir, "transactions_raw"))
    state.merge(deliveries_df.filter("file_id < 0 OR file_id > 40"))
    features_before_failure = rows(state.features())
    assert "999" in {row[0] for row in features_before_failure}

    with stopping_at(DeliveryStore, "commit"):
        state.merge(deliveries_df.filter("file_id > 20"))
    resumed_state = FeatureState(spark, str(tmp_path))
    assert rows(resumed_state.features()) == features_before_failure

    resumed_state.merge(deliveries_df)
    resumed_state.merge(deliveries_df)
    assert_matches_sql(resumed_state.features(), awkward_dir, rfm_sql.MERGED_FEATURES)
