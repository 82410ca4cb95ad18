"""Customer RFM features and scores."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from patronscope.functions.dates import date_at
from patronscope.functions.geometry import FEATURES
from patronscope.operators import distributions, rfm
from patronscope.operators.cleaning import (
    extract_purchase_lines,
    aggregate_purchases_between,
)
from patronscope.operators.scoring import (
    Quintiles,
    score_customers,
    score_customers_approx,
    score_by_group,
)
from patronscope.plans.incremental import FeatureState
from patronscope.queries.inputs import (
    load_customers,
    load_purchases,
    load_raw_lines,
    load_snapshots,
)
from patronscope.runtime import run_concurrently, resolve_output_folder
from patronscope.sources.tables import load_table, replace_partitions, save_table

REFERENCE_TIME = datetime(2024, 10, 1, 12)
MONITORING_WINDOW = (date(2024, 10, 1), date(2025, 1, 1))
MID_YEAR = date(2024, 7, 1)
MONTHLY_RUNS = tuple(
    date(2024 + month // 12, month % 12 + 1, 1) for month in range(1, 13)
)


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segmentation features: days since last purchase, invoice count and total spend."""
    return load_customers(spark, data_dir)


def rfm_features_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM features with an approximate invoice count, keeping per-customer state bounded."""
    totals = rfm.estimate_customer_totals(
        extract_purchase_lines(load_raw_lines(spark, data_dir))
    )
    return rfm.with_features(totals).select(*rfm.FEATURE_COLUMNS)


def rfm_at_reference_date(
    spark: SparkSession, data_dir: str, reference_time: date = REFERENCE_TIME
) -> DataFrame:
    """Compute RFM features with recency measured from ``reference_time``.

    Later purchases are included and produce a negative recency.
    """
    features = rfm.with_features(
        rfm.aggregate_customer_totals(load_purchases(spark, data_dir)), reference_time
    )
    return features.select("customer_id", "last_purchase", *FEATURES)


def rfm_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each customer's quintile scores (1 to 5, higher is better) and the summary diagnostics.

    Fails if ties in recency or spend produce duplicate bin edges.
    """
    output_dir = resolve_output_folder(spark, output, "scores")
    customers = load_customers(spark, data_dir)
    quintiles = Quintiles.fit(customers, strict=True)
    scored_df, _ = run_concurrently(
        spark,
        lambda: save_table(quintiles.score(customers), f"{output_dir}/scored"),
        lambda: save_table(
            distributions.compute_diagnostics(customers, quintiles),
            f"{output_dir}/diagnostics",
        ),
    )
    return scored_df


def rfm_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers using approximate quintile edges, for datasets where a full shuffle is too expensive."""
    return score_customers_approx(load_customers(spark, data_dir))


def rfm_score_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score bin's range and customer count, flagging duplicate edges before they fail a run."""
    customers = load_customers(spark, data_dir)
    return Quintiles.fit(customers).bin_table(customers)


def rfm_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means and medians over the scored customers for the run log."""
    customers = load_customers(spark, data_dir)
    return distributions.compute_diagnostics(
        customers, Quintiles.fit(customers, strict=True)
    )


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and value of each RFM segment for campaign targeting."""
    return distributions.summarize_segments(
        score_customers(load_customers(spark, data_dir), strict=True)
    )


def rfm_monitoring_window(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: tuple[date, date] = MONITORING_WINDOW,
) -> DataFrame:
    """Save scores computed only from purchases in ``window``, so historical spend does not mask recent changes."""
    customers = rfm.compute_customer_features(
        aggregate_purchases_between(load_raw_lines(spark, data_dir), *window)
    )
    return save_table(
        score_customers(customers),
        f"{resolve_output_folder(spark, output, 'window')}/window_scored",
    )


def rfm_monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_dates: tuple[date, ...] = MONTHLY_RUNS,
) -> DataFrame:
    """Backfill scores as of each of ``run_dates`` into a table partitioned by run date."""
    features = rfm.compute_features_as_of(load_purchases(spark, data_dir), run_dates)
    features_by_date = features.selectExpr(
        f"{date_at(run_dates, 'run_no')} AS run_date", *rfm.FEATURE_COLUMNS
    )
    path = f"{resolve_output_folder(spark, output, 'backfill')}/scored_by_run"
    saved_scores = replace_partitions(
        score_by_group(features_by_date, ["run_date"]), path, ["run_date"]
    )
    return saved_scores.filter(saved_scores.run_date.isin(*run_dates))


def rfm_scores_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers within each country, so small markets also have top-scoring customers."""
    return score_by_group(load_customers(spark, data_dir, ["country"]), ["country"])


def rfm_score_migration(
    spark: SparkSession, data_dir: str, since: date = MID_YEAR
) -> DataFrame:
    """Compute customer score migration between ``since`` and the latest data.

    Each snapshot is scored with its own bin edges. Customers with no purchases before ``since`` start at score 0.
    """
    scored_df = score_by_group(
        rfm.compute_features_as_of(load_purchases(spark, data_dir), [since, None]),
        ["run_no"],
    )
    return distributions.compute_score_migration(
        scored_df.filter("run_no = 0"), scored_df.filter("run_no = 1")
    )


def rfm_from_order_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM features and scores from separate order, line item and product tables."""
    invoices = rfm.build_invoices_from_orders(
        *(load_table(spark, data_dir, name) for name in ("orders", "lineitem", "part"))
    )
    return score_customers(
        rfm.with_features(rfm.aggregate_invoices_by_customer(invoices)).select(
            *rfm.FEATURE_COLUMNS
        )
    )


def rfm_incremental_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Bootstrap the stored customer state from the raw lines once, then incrementally merge the delivered files.

    ``origin`` indicates whether a customer has purchases only in the initial load ('stored'),
    only in the delivered files ('new') or in both ('updated').
    """
    state = FeatureState(
        spark, f"{resolve_output_folder(spark, output, 'incremental')}/feature_state"
    )
    state.open(load_raw_lines(spark, data_dir))
    state.catch_up(load_table(spark, data_dir, "transaction_files"), batches)
    return state.features()


def rfm_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's distribution drift between consecutive archived runs."""
    return distributions.compute_distribution_drift(load_snapshots(spark, data_dir))
