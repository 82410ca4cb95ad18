"""Tests for ranking, quantiles and quintile scores."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from patronscope.operators import ranking
from patronscope.operators.scoring import (
    Quintiles,
    RepeatedEdgesError,
    score_customers,
    score_customers_approx,
)
from patronscope.queries import (
    rfm,
    rfm_sql,
    segments,
    segments_sql,
    stability,
    stability_sql,
)
from patronscope.runtime import create_small_df
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    make_transaction_row,
    rows,
    write_tables,
)

CUSTOMER_SCHEMA = (
    "customer_id string, recency bigint, frequency bigint, monetary double"
)


@pytest.fixture(params=[10**6, 60, 0], ids=["window", "bands", "slices"])
def any_ranking(request, monkeypatch):
    """Run the test with each ranking strategy, which is normally selected by group size."""
    monkeypatch.setattr(ranking, "WINDOW_ROW_LIMIT", request.param)


def generate_customers(count, id_offset=0):
    rng = np.random.default_rng(count)
    customers_pdf = pd.DataFrame(
        {
            "customer_id": [
                str(id_offset + int(base_id))
                for base_id in rng.choice(10**6, count, replace=False)
            ],
            "recency": rng.integers(1, 40, count),
            "frequency": rng.geometric(0.5, count),
            "monetary": (rng.lognormal(3, 2, count) - 5).round(1),
        }
    )
    return customers_pdf.sort_values("customer_id", ignore_index=True)


def test_scores_match_pandas_qcut(spark, any_ranking):
    customers_pdf = generate_customers(203)
    scored_pdf = (
        score_customers(spark.createDataFrame(customers_pdf))
        .toPandas()
        .sort_values("customer_id")
    )
    assert list(scored_pdf.r_score) == list(
        5 - pd.qcut(customers_pdf.recency, 5, labels=False)
    )
    assert list(scored_pdf.f_score) == list(
        1 + pd.qcut(customers_pdf.frequency.rank(method="first"), 5, labels=False)
    )
    assert list(scored_pdf.m_score) == list(
        1 + pd.qcut(customers_pdf.monetary, 5, labels=False)
    )


def test_bins_differ_from_ntile_and_frequency_ties_break_by_string_id(spark):
    ids = ["10", "100", "2", "20", "3", "30", "it's ${odd}\\"]
    customers_df = create_small_df(
        spark, [(id_, i, 1, float(i)) for i, id_ in enumerate(ids, 1)], CUSTOMER_SCHEMA
    )
    segment_codes = rows(
        score_customers(customers_df, strict=True).select("customer_id", "rfm_segment")
    )
    assert [code for _, code in segment_codes] == [
        "511",
        "511",
        "422",
        "333",
        "244",
        "155",
        "155",
    ]


def test_quantiles_and_positions_handle_skewed_groups_and_values(spark, any_ranking):
    rng = np.random.default_rng(1)
    groups = {
        None: [5.0],
        "few": [-1e300, 0.0, 1e-9, 1e300],
        "hot": [*rng.normal(0, 50, 150), *[7.0] * 50],
    }
    input_rows = [
        (name, value, f"{i:03d}")
        for name, values in groups.items()
        for i, value in enumerate(values)
    ]
    df = create_small_df(spark, input_rows, "name string, value double, id string")
    probabilities = [Fraction(0), Fraction(1, 3), Fraction(1, 2), Fraction(1)]

    quantiles = {
        row.name: row.quantiles
        for row in ranking.quantiles(df, ["name"], "id", probabilities).collect()
    }
    ranked_rows = ranking.with_position(df, ["name"], ["value", "id"]).collect()
    for name, values in groups.items():
        assert [q.value for q in quantiles[name]] == pytest.approx(
            np.quantile(values, list(map(float, probabilities)))
        )
        group_rows = sorted(
            (row.position, row.value, row.group_size)
            for row in ranked_rows
            if row.name == name
        )
        assert group_rows == [
            (position, value, len(values))
            for position, value in enumerate(sorted(values))
        ]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            segments.export_segments, segments_sql.EXPORTED_SEGMENTS, id="export"
        ),
        pytest.param(
            stability.silhouette_drop_check,
            stability_sql.SILHOUETTE_DROPS,
            id="history",
        ),
    ],
)
def test_results_are_unchanged_when_groups_exceed_window_row_limit(
    spark, awkward_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(ranking, "WINDOW_ROW_LIMIT", 0)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_duplicate_edges_fail_strict_scoring_and_are_flagged_in_bin_table(
    spark, tmp_path
):
    transactions = [
        make_transaction_row(i, when=f"1/{i}/2024 9:00", price=1.0 + (i == 6))
        for i in range(1, 7)
    ]
    data_dir = write_tables(tmp_path, transactions_raw=transactions)
    with pytest.raises(RepeatedEdgesError, match="monetary"):
        rfm.rfm_scores(spark, data_dir)
    bins_df = (
        rfm.rfm_score_edges(spark, data_dir)
        .where("feature = 'monetary'")
        .select("bin", "customers", "repeated")
    )
    assert rows(bins_df) == [
        (1, 5, True),
        (2, 0, True),
        (3, 0, True),
        (4, 0, True),
        (5, 1, False),
    ]


def test_fitted_quintiles_score_unseen_customers(spark):
    quintiles = Quintiles.fit(spark.createDataFrame(generate_customers(50)))
    unseen_df = create_small_df(
        spark, [("best", 0, 99, 1e9), ("worst", 999, 0, -1e9)], CUSTOMER_SCHEMA
    )
    assert rows(quintiles.score(unseen_df).select("customer_id", "rfm_score")) == [
        ("best", 15),
        ("worst", 3),
    ]


def assert_rank_error_within_bounds(scored_pdf):
    num_rows = len(scored_pdf)
    scored_pdf["r_bin"] = 6 - scored_pdf.r_score
    scored_pdf["rank"] = scored_pdf.sort_values(
        ["frequency", "customer_id"]
    ).frequency.rank(method="first")
    for value_col, bin_col in (
        ("recency", "r_bin"),
        ("rank", "f_score"),
        ("monetary", "m_score"),
    ):
        sorted_values, tolerance = np.sort(scored_pdf[value_col]), int(
            0.002 * num_rows + 1
        )
        edge_indices = np.arange(1, 5) * (num_rows - 1) // 5
        min_bin, max_bin = (
            1
            + np.searchsorted(
                sorted_values[edge_indices + offset], scored_pdf[value_col]
            )
            for offset in (tolerance, -tolerance)
        )
        assert scored_pdf[bin_col].between(min_bin, max_bin).all()
        assert scored_pdf.sort_values(value_col)[bin_col].is_monotonic_increasing
        assert scored_pdf.groupby(value_col)[bin_col].nunique().max() == 1


@pytest.mark.parametrize(
    "id_offset", [0, 10**30], ids=["short ids", "ids too long for a double"]
)
def test_approx_edges_stay_within_rank_error_without_exact_fallback(
    spark, id_offset, monkeypatch
):
    monkeypatch.delattr(Quintiles, "fit")
    customers_df = spark.createDataFrame(generate_customers(30_000, id_offset))
    assert_rank_error_within_bounds(score_customers_approx(customers_df).toPandas())


def test_approx_scores_have_exact_features_and_bounded_rank_error(spark, data_dir):
    scored_df = rfm.rfm_scores_approx(spark, data_dir)
    assert_matches_sql(
        scored_df.select("customer_id", "recency", "frequency", "monetary"),
        data_dir,
        rfm_sql.FEATURES,
    )
    assert_rank_error_within_bounds(scored_df.toPandas())


def test_scored_table_is_written_with_diagnostics(
    spark, sample_dir, awkward_dir, tmp_path
):
    rfm.rfm_scores(spark, sample_dir, str(tmp_path))
    rfm.rfm_scores(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/scored"), awkward_dir, rfm_sql.SCORES
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/diagnostics"), awkward_dir, rfm_sql.DIAGNOSTICS
    )


def test_backfill_overwrites_only_requested_date_partitions(
    spark, sample_dir, tmp_path
):
    february, march = rfm.MONTHLY_RUNS[:2]
    total_rows = rfm.rfm_monthly_backfill(
        spark, sample_dir, str(tmp_path), (february, march)
    ).count()
    february_mtimes = get_file_mtimes(
        tmp_path / "scored_by_run" / f"run_date={february}"
    )

    assert (
        rows(rfm.rfm_monthly_backfill(spark, sample_dir, str(tmp_path), (march,)))[0][0]
        == march
    )
    assert (
        get_file_mtimes(tmp_path / "scored_by_run" / f"run_date={february}")
        == february_mtimes
        != {}
    )
    assert spark.read.parquet(f"{tmp_path}/scored_by_run").count() == total_rows
