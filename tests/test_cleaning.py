"""Tests for cleaning, date parsing, monetary amounts and data quality metrics."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronscope.functions.dates import parse_invoice_time
from patronscope.functions.numbers import to_integer_string, rounded_ratio
from patronscope.operators import cleaning, data_quality
from patronscope.queries import ingest, ingest_sql
from patronscope.queries.inputs_sql import LINES
from patronscope.runtime import CONCURRENT_WRITER_SETTINGS, create_small_df
from tests.awkward_tables import INVALID_DATES
from tests.support import (
    assert_matches_sql,
    make_input_df,
    make_transaction_row,
    rows,
    run_sql,
    write_tables,
)

hypothesis_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def evaluate_expression(spark, expression, schema, values):
    return [
        row[0]
        for row in create_small_df(spark, values, schema)
        .selectExpr(expression)
        .collect()
    ]


def test_parses_only_valid_timestamps_in_exact_format(spark):
    date_strings = [
        "12/1/2010 8:26",
        "02/29/2024 00:05",
        "3/10/2024 2:30",
        "1/1/0001 0:00",
        *INVALID_DATES,
    ]
    timestamps = evaluate_expression(
        spark,
        f"string({parse_invoice_time('text')})",
        "text string",
        [(text,) for text in date_strings],
    )
    assert timestamps[:4] == [
        "2010-12-01 08:26:00",
        "2024-02-29 00:05:00",
        "2024-03-10 02:30:00",
        "0001-01-01 00:00:00",
    ]
    assert set(timestamps[4:]) == {None}


def test_converts_customer_ids_to_integer_strings(spark):
    ids = [(4200.0,), (890007564600.0,), (7.9,), (-7.9,), (-0.5,), (1e20,)]
    expected = ["4200", "890007564600", "7", "-7", "0", "1" + "0" * 20]
    assert (
        evaluate_expression(spark, to_integer_string("id"), "id double", ids)
        == expected
    )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 10**9)), min_size=20
    )
)
def test_rounded_ratio_uses_exact_half_even_rounding(spark, pairs):
    pairs = [(1, 8), (3, 8), (-1, 8), (2675, 1000), (125 * 10**9 + 1, 10**12), *pairs]
    actual = evaluate_expression(
        spark, rounded_ratio("a", "b", 2), "a bigint, b bigint", pairs
    )
    assert actual == [float(round(Fraction(a, b), 2)) for a, b in pairs]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.integers(1, 2**31 - 1), st.integers(-(10**12), 10**12), st.integers(0, 7)
        ),
        min_size=20,
    )
)
def test_all_line_amount_calculations_are_exact(spark, samples):
    sales = [
        (3, 1.00005),
        (7, 0.0001),
        (1, 999999.9999),
        *[(q, digits / 10**places) for q, digits, places in samples],
    ]
    lines_df = make_input_df(
        spark,
        "transactions_raw",
        [
            make_transaction_row(i, quantity=q, price=p)
            for i, (q, p) in enumerate(sales)
        ],
    )
    amounts = [
        q * Decimal(repr(price)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for q, price in sales
    ]
    expected = {str(i): amount for i, amount in enumerate(amounts)}

    for amounts_df in (
        cleaning.aggregate_purchases(lines_df),
        cleaning.extract_purchase_lines(lines_df),
    ):
        assert dict(amounts_df.select("customer_id", "amount").collect()) == expected
    totals_df = cleaning.select_cleaned_lines(cleaning.with_outcome(lines_df)).select(
        "customer_id", "total_price"
    )
    assert dict(totals_df.collect()) == {
        customer_id: float(amount) for customer_id, amount in expected.items()
    }


def test_cleaning_writes_quarantine_and_counts_idempotently(spark, tmp_path):
    lines = [
        make_transaction_row(1),
        make_transaction_row(1),
        make_transaction_row(2, when="soon"),
        make_transaction_row(None, when="never"),
        make_transaction_row(3, quantity=0, when="never"),
    ]
    data_dir = write_tables(tmp_path / "in", transactions_raw=lines)
    output_dir = str(tmp_path / "out")
    ingest.clean_transactions(spark, data_dir, output_dir)

    assert ingest.clean_transactions(spark, data_dir, output_dir).count() == 2
    quarantine_df = spark.read.parquet(f"{output_dir}/cleaned/outcome=bad_date")
    assert rows(quarantine_df.select("customer_id", "invoice_date")) == [("2", "soon")]
    assert_matches_sql(
        spark.read.parquet(f"{output_dir}/cleaning_counts"),
        data_dir,
        ingest_sql.CLEANING_COUNTS,
    )


def test_cleaning_does_not_buffer_rows_in_untuned_session(
    untuned, data_dir, task_metrics
):
    purchases_df = ingest.clean_transactions(untuned, data_dir)
    assert {task["Peak Execution Memory"] for task in task_metrics()} == {0}
    assert not CONCURRENT_WRITER_SETTINGS.keys() & untuned.conf.getAll.keys()
    assert_matches_sql(purchases_df, data_dir, ingest_sql.CLEAN_TRANSACTIONS)


@pytest.mark.parametrize("repeats", [0, 3])
def test_partitions_interleaved_outcomes_with_nulls_and_duplicates(
    untuned, tmp_path, repeats
):
    lines = [
        make_transaction_row(1),
        make_transaction_row(1, when=None),
        (None,) * 8,
        make_transaction_row(1, None, price=None),
        make_transaction_row(2, when=""),
    ] * repeats
    data_dir = write_tables(tmp_path / "in", transactions_raw=lines)
    output_dir = str(tmp_path / "out")
    assert_matches_sql(
        ingest.clean_transactions(untuned, data_dir, output_dir),
        data_dir,
        ingest_sql.CLEAN_TRANSACTIONS,
    )
    stored_df = untuned.read.schema(
        "customer_id string, invoice_date string, outcome string"
    ).parquet(f"{output_dir}/cleaned")
    assert rows(stored_df.filter("outcome = 'bad_date'").drop("outcome")) == rows(
        [("1", None), ("2", "")] * repeats
    )


def test_summary_orders_dates_chronologically_not_lexically(spark):
    lines_df = make_input_df(
        spark,
        "transactions_raw",
        [
            make_transaction_row(1, when="10/1/2024 9:00"),
            make_transaction_row(None, when="9/1/2024 9:00"),
        ],
    )
    assert rows(data_quality.data_summary(lines_df)) == [
        (2, 1, 0, 1, datetime(2024, 9, 1, 9), datetime(2024, 10, 1, 9))
    ]


def test_approximate_summary_matches_exact_within_tolerance(spark, data_dir):
    metrics_sql = (
        f"{ingest_sql.QUALITY_FIGURES}, count(DISTINCT invoice_no) FROM ({LINES})"
    )
    period_expr = "coalesce(strftime(invoice_ts, '%Y-%m'), 'invalid')"
    expected = run_sql(
        data_dir,
        f"SELECT {period_expr}, {metrics_sql} GROUP BY 1 UNION SELECT 'all', {metrics_sql}",
    )
    for actual_row, expected_row in zip(
        rows(ingest.data_summary_approx(spark, data_dir)), rows(expected), strict=True
    ):
        assert actual_row[:4] == expected_row[:4]
        assert actual_row[4:] == pytest.approx(expected_row[4:], rel=0.03)


def test_sketches_of_overlapping_loads_merge_without_double_counting(spark):
    def build_sketches(start, end):
        columns = [
            "string(id) AS invoice_no",
            "1 AS quantity",
            "'5/5/2024 5:05' AS invoice_date",
        ]
        return data_quality.build_monthly_sketches(
            spark.range(start, end).selectExpr(*columns, "double(id) AS customer_id")
        )

    overall = (
        data_quality.summarize_sketches(
            build_sketches(0, 80_000).union(build_sketches(40_000, 100_000))
        )
        .filter("period = 'all'")
        .first()
    )
    assert overall.total_rows == 140_000
    assert (overall.unique_customers, overall.unique_invoices) == pytest.approx(
        (100_000, 100_000), rel=0.03
    )
