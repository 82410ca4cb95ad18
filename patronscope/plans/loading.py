"""Ingestion jobs. Each parses its input once to produce both the output table and the quarantined records."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from patronscope.functions.dates import DATE_FORMATS
from patronscope.functions.geometry import FEATURES
from patronscope.functions.numbers import is_finite
from patronscope.operators import cleaning
from patronscope.operators.data_quality import (
    NORMALIZED_CUSTOMER_ID,
    SUMMARY_TYPES,
    line_metric_exprs,
)
from patronscope.operators.rfm import (
    aggregate_invoice_totals,
    with_string_customer_id,
    aggregate_invoices_by_customer,
    with_features,
)
from patronscope.operators.scoring import score_customers
from patronscope.runtime import (
    CONCURRENT_WRITER_SETTINGS,
    run_concurrently,
    default_settings,
    observe_metrics,
    create_small_df,
)
from patronscope.sources.csv_exports import read_export_folder
from patronscope.sources.csv_files import RECORD_COLUMNS
from patronscope.sources.report_files import parse_reports
from patronscope.sources.tables import save_table

log = logging.getLogger(__name__)

# The summary counts IDs 7.2, 7.9 and infinity as three customers, but cleaning merges the first two and drops the last.
_IS_NON_INTEGER_ID = (
    f"customer_id != rint(customer_id) OR NOT {is_finite('customer_id')}"
)


def store_raw_lines(
    parsed: DataFrame,
    output: str,
    date_formats: Sequence[str] = DATE_FORMATS,
    group_customers: Callable[[DataFrame], int] | None = None,
) -> DataFrame:
    """Write parsed lines to ``lines``, partitioned by outcome, and return the valid records with all their columns.

    The write also collects the ``data_summary`` metrics, except for the distinct customer count. Sales with
    unparseable dates go to a separate partition and are then copied to ``unreadable_dates``.

    A job that already groups the valid records by customer can pass that step as ``group_customers``. If all customer
    IDs are integers, the group count it returns is used as the distinct count, which avoids an extra scan.
    """
    spark = parsed.sparkSession
    metric_exprs = line_metric_exprs("outcome = 'loaded'") | (
        {"odd_ids": f"count_if({_IS_NON_INTEGER_ID})"} if group_customers else {}
    )
    timestamped, observation = observe_metrics(
        cleaning.with_invoice_time(parsed, date_formats), **metric_exprs
    )
    date_check_expr = f"if({cleaning.IS_CUSTOMER_SALE} AND invoice_ts IS NULL, 'failed', 'passed') AS date_check"
    checked = timestamped.selectExpr("*", date_check_expr).drop("invoice_ts")
    with default_settings(spark, CONCURRENT_WRITER_SETTINGS):
        stored = save_table(checked, f"{output}/lines", ["outcome", "date_check"])
    records = stored.filter("outcome = 'loaded'").drop("line", "origin", "outcome")

    def write_summary() -> None:
        customer_count = (
            group_customers(records.drop("date_check")) if group_customers else None
        )
        if customer_count is None or observation.get["odd_ids"]:
            customer_count = records.selectExpr(
                f"count(DISTINCT {NORMALIZED_CUSTOMER_ID})"
            ).first()[0]
        summary = observation.get | {"unique_customers": customer_count}
        columns = [
            lit(summary[name]).cast(data_type).alias(name)
            for name, data_type in SUMMARY_TYPES.items()
        ]
        save_table(
            spark.range(1, numPartitions=1).select(*columns), f"{output}/data_summary"
        )

    invalid_date_records = records.filter("date_check = 'failed'").drop("date_check")
    run_concurrently(
        spark,
        write_summary,
        lambda: save_table(invalid_date_records, f"{output}/unreadable_dates"),
    )
    return records.drop("date_check")


def score_exports(
    spark: SparkSession,
    folder: str,
    output: str,
    date_formats: Sequence[str] = DATE_FORMATS,
    count_filters: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Load a folder of CSV exports in any column order into one raw table and write customer scores to ``scored``.

    Each customer also gets a ``purchases`` count. Each ``name: (column, value)`` entry in ``count_filters`` adds a
    count of the purchases where that extra export column equals the value.
    """
    buyers = counts = None

    def group_customers(records: DataFrame) -> int:
        nonlocal buyers, counts
        buyers, counts = _aggregate_buyers(records, date_formats, count_filters or {})
        return counts["customers"]

    store_raw_lines(
        read_export_folder(spark, folder, keep_further_columns=True),
        output,
        date_formats,
        group_customers,
    )
    return save_table(
        score_customers(buyers, strict=True, count=counts["buyers"]), f"{output}/scored"
    )


def store_purchases(lines: DataFrame, output: str) -> DataFrame:
    """Write purchases and lines with unparseable dates to ``cleaned``, partitioned by outcome; return the purchases.

    Row counts before and after cleaning are collected in the same pass, logged and written to ``cleaning_counts``.
    """
    count_exprs = {
        name: f"count_if({condition})"
        for name, condition in cleaning.LINE_COUNT_CONDITIONS.items()
    }
    classified, observation = observe_metrics(
        cleaning.with_outcome(lines), **count_exprs
    )
    with default_settings(lines.sparkSession, CONCURRENT_WRITER_SETTINGS):
        stored = save_table(
            cleaning.select_cleaned_lines(classified), f"{output}/cleaned", ["outcome"]
        )

    counts = observation.get
    log.info("Cleaning: %s", counts)
    schema = ", ".join(f"{name} bigint" for name in counts)
    save_table(
        create_small_df(lines.sparkSession, [counts.values()], schema),
        f"{output}/cleaning_counts",
    )
    return cleaning.filter_valid_purchases(stored)


def store_reports(files: DataFrame, output: str) -> DataFrame:
    """Store JSON reports as the typed table ``parsed_reports``, and broken files whole as ``unreadable_reports``."""
    parsed = save_table(
        parse_reports(files.drop("file_name")), f"{output}/parsed_reports"
    )
    save_table(
        files.join(parsed.filter("NOT readable"), "report_id", "left_semi"),
        f"{output}/unreadable_reports",
    )
    return parsed


def _aggregate_buyers(
    records: DataFrame,
    date_formats: Sequence[str],
    count_filters: Mapping[str, tuple[str, str]],
) -> tuple[DataFrame, dict[str, int]]:
    """Compute per-buyer features and purchase counts, plus the ``buyers`` and ``customers`` totals, in one scan."""
    flags = {"purchases": lit(True)} | {
        name: records[column] == value if column in records.columns else lit(False)
        for name, (column, value) in count_filters.items()
    }
    flagged = records.withColumns(flags).select(*RECORD_COLUMNS, *flags)
    lines = cleaning.extract_purchase_lines(
        flagged, list(flags), date_formats, keep_rejected=True
    )
    # Group by the numeric customer ID, which uses less memory than a string key.
    keyed_lines = lines.withColumn("customer_id", lines.customer_no)
    invoices = aggregate_invoice_totals(
        keyed_lines,
        **{name: f"count_if({name} AND invoice_ts IS NOT NULL)" for name in flags},
    )
    totals = aggregate_invoices_by_customer(
        invoices, **{name: f"sum({name})" for name in flags}
    )
    customers, observation = observe_metrics(
        totals, customers="count(*)", buyers="count(last_purchase)"
    )
    buyers = with_string_customer_id(
        customers.filter("last_purchase IS NOT NULL").withColumnRenamed(
            "customer_id", "customer_no"
        )
    )
    return (
        with_features(buyers).select("customer_id", *flags, "last_purchase", *FEATURES),
        observation.get,
    )
