"""Tests for RFM customer features."""

from datetime import date, datetime

import pytest

from patronscope.operators import rfm
from patronscope.operators.cleaning import (
    extract_purchase_lines,
    aggregate_purchases,
    aggregate_purchases_between,
)
from patronscope.queries import rfm as rfm_queries
from patronscope.queries import rfm_sql
from tests.support import assert_matches_sql, make_input_df, make_transaction_row, rows


def make_purchases_df(spark, *transactions):
    return aggregate_purchases(make_input_df(spark, "transactions_raw", transactions))


def test_computes_rfm_features_per_customer(spark):
    features_df = rfm.compute_customer_features(
        make_purchases_df(
            spark,
            make_transaction_row(17, "A1", "12/1/2010 13:00", 2, 3.0),
            make_transaction_row(17, "A1", "12/1/2010 13:00", 1, 4.5),
            make_transaction_row(17, "A2", "12/3/2010 9:00", 1, 0.0),
            make_transaction_row(13, "B1", "12/4/2010 12:50", 4, 2.25),
            make_transaction_row(13, "CB2", "12/4/2010 12:55", -4, 2.25),
            make_transaction_row(9, "C1", "12/2/2010 13:00", 1, 10.0),
            make_transaction_row(None, "D1", "12/4/2010 18:00", 9, 1.0),
            make_transaction_row(9, "E1", "12/4/2010 19:00", 0, 1.0),
            make_transaction_row(5, None, "12/4/2010 8:00", 1, None),
        )
    )
    assert rows(features_df) == [
        ("13", 1, 1, 9.0),
        ("17", 2, 2, 10.5),
        ("5", 1, 0, 0.0),
        ("9", 2, 1, 10.0),
    ]


def test_recency_rounds_down_to_whole_wall_clock_days(spark):
    timestamps = ["3/9/2024 2:30", "3/9/2024 3:10", "3/10/2024 2:31", "3/11/2024 14:30"]
    transactions = [make_transaction_row(i, when=ts) for i, ts in enumerate(timestamps)]
    features_df = rfm.compute_customer_features(
        make_purchases_df(spark, *transactions),
        reference_time=datetime(2024, 3, 10, 2, 30),
    )
    assert [row[1] for row in rows(features_df)] == [1, 0, -1, -2]


def test_time_window_includes_start_and_excludes_end(spark):
    timestamps = [
        "9/15/2023 11:59",
        "09/15/2023 12:00",
        "12/1/2023 0:00",
        "2/10/2024 7:59",
        "2/10/2024 8:00",
    ]
    raw_df = make_input_df(
        spark,
        "transactions_raw",
        [make_transaction_row(i, when=ts) for i, ts in enumerate(timestamps)],
    )
    purchases_df = aggregate_purchases_between(
        raw_df, datetime(2023, 9, 15, 12), datetime(2024, 2, 10, 8)
    )
    assert rows(purchases_df.select("customer_id")) == [("1",), ("2",), ("3",)]


def test_as_of_features_use_only_earlier_lines_and_count_distinct_invoices(spark):
    transactions = [
        make_transaction_row(1, "A", "1/31/2024 23:59"),
        make_transaction_row(1, "A", "2/1/2024 0:00"),
        make_transaction_row(2, "B", "4/5/2024 0:00"),
    ]
    features_df = rfm.compute_features_as_of(
        make_purchases_df(spark, *transactions),
        [date(2024, 2, 1), date(2024, 3, 1), None],
    )
    assert rows(features_df.select("run_no", *rfm.FEATURE_COLUMNS)) == [
        (0, "1", 1, 1, 1.0),
        (1, "1", 1, 1, 2.0),
        (2, "1", 65, 1, 2.0),
        (2, "2", 1, 1, 1.0),
    ]


def test_as_of_dates_must_be_ascending(spark):
    with pytest.raises(ValueError, match="ascending"):
        rfm.compute_features_as_of(
            make_purchases_df(spark), [date(2024, 3, 1), date(2024, 2, 1)]
        )


def test_approx_features_are_exact_for_typical_customers(spark, data_dir):
    assert_matches_sql(
        rfm_queries.rfm_features_approx(spark, data_dir), data_dir, rfm_sql.FEATURES
    )


def test_approx_frequency_at_high_cardinality_ignores_duplicates_and_partitioning(
    spark,
):
    def estimate_frequency(num_copies, num_partitions):
        raw_df = spark.range(0, 50_000 * num_copies, 1, num_partitions).selectExpr(
            "string(id % 50000) AS invoice_no",
            "1D AS customer_id",
            "1 AS quantity",
            "1D AS unit_price",
            "'5/5/2024 5:05' AS invoice_date",
        )
        return (
            rfm.estimate_customer_totals(extract_purchase_lines(raw_df))
            .first()
            .frequency
        )

    assert (
        estimate_frequency(1, 1)
        == estimate_frequency(3, 7)
        == pytest.approx(50_000, rel=0.05)
    )
