"""Data quality metrics for raw invoice lines, computed exactly or estimated from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronscope.functions.dates import month_start
from patronscope.functions.numbers import nan_to_null
from patronscope.operators.cleaning import with_invoice_time
from patronscope.operators.groups import aggregate

# Adding zero normalizes -0.0 to 0.0; a sketch would otherwise count them as distinct customers.
NORMALIZED_CUSTOMER_ID = f"({nan_to_null('customer_id')} + 0D)"

ROW_COUNTS = {
    "total_rows": "count(*)",
    "missing_customer_ids": f"count_if({NORMALIZED_CUSTOMER_ID} IS NULL)",
    "negative_quantities": "count_if(quantity < 0)",
}
SUMMARY_TYPES = dict.fromkeys([*ROW_COUNTS, "unique_customers"], "bigint")
SUMMARY_TYPES |= dict.fromkeys(["date_min", "date_max"], "timestamp_ntz")
_SUMMED_COUNTS = {name: f"coalesce(sum({name}), 0)" for name in ROW_COUNTS}

# A theta sketch of 2^14 entries is exact up to that many values and has a standard error of 0.8% beyond.
SKETCH_LOG_SIZE = 14


def data_summary(lines: DataFrame) -> DataFrame:
    """Return one row with counts of lines, missing customer IDs, returns and distinct customers, and the date range.

    Lines are pre-aggregated by date string so that each is parsed once. The range ignores unparseable dates.
    """
    counts_by_date = with_invoice_time(aggregate(lines, ["invoice_date"], **ROW_COUNTS))
    totals = aggregate(
        counts_by_date,
        [],
        **_SUMMED_COUNTS,
        date_min="min(invoice_ts)",
        date_max="max(invoice_ts)",
    )
    customer_count = lines.selectExpr(
        f"count(DISTINCT {NORMALIZED_CUSTOMER_ID})"
    ).scalar()
    return totals.select(
        *ROW_COUNTS, customer_count.alias("unique_customers"), "date_min", "date_max"
    )


def line_metric_exprs(predicate: str) -> dict[str, str]:
    """Build the :func:`data_summary` aggregates that need no shuffle, over rows matching ``predicate``.

    Requires an ``invoice_ts`` column. Timestamps are returned as strings to avoid time zone conversion.
    """
    return {
        "total_rows": f"count_if({predicate})",
        "missing_customer_ids": f"count_if({predicate} AND {NORMALIZED_CUSTOMER_ID} IS NULL)",
        "negative_quantities": f"count_if({predicate} AND quantity < 0)",
        **{
            f"date_{agg}": f"string({agg}(if({predicate}, invoice_ts, NULL)))"
            for agg in ("min", "max")
        },
    }


def build_monthly_sketches(lines: DataFrame) -> DataFrame:
    """Build row counts and customer and invoice sketches per ``period`` (a month, or 'invalid' if unparseable)."""
    # Sketches ignore empty strings, so prefix the invoice numbers.
    monthly_sketches = aggregate(
        with_invoice_time(lines),
        [f"{month_start('invoice_ts')} AS month"],
        **ROW_COUNTS,
        customers=f"theta_sketch_agg({NORMALIZED_CUSTOMER_ID}, {SKETCH_LOG_SIZE})",
        invoices=f"theta_sketch_agg(concat('#', invoice_no), {SKETCH_LOG_SIZE})",
    )
    period_expr = "coalesce(left(string(month), 7), 'invalid') AS period"
    return monthly_sketches.selectExpr(
        period_expr, *ROW_COUNTS, "customers", "invoices"
    )


def summarize_sketches(sketches: DataFrame) -> DataFrame:
    """Merge any number of :func:`build_monthly_sketches` outputs into per-period metrics and an 'all' total."""
    merge_exprs = _SUMMED_COUNTS | {
        f"unique_{sketch}": f"theta_sketch_estimate(theta_union_agg({sketch}, {SKETCH_LOG_SIZE}))"
        for sketch in ("customers", "invoices")
    }
    overall = aggregate(sketches, [], **merge_exprs).selectExpr("'all' AS period", "*")
    return aggregate(sketches, ["period"], **merge_exprs).unionByName(overall)
