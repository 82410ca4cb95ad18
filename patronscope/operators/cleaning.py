"""Clean raw invoice lines and extract purchases.

A purchase is a line with a customer ID, a positive quantity and a parseable date. Lines are not deduplicated, and
those with a zero, negative or missing price are retained.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from patronscope.functions.dates import (
    DATE_FORMATS,
    extract_invoice_month,
    parse_invoice_time,
)
from patronscope.functions.literals import timestamp_literal
from patronscope.functions.numbers import (
    money_overflow,
    to_integer_string,
    is_finite,
    to_money,
)
from patronscope.operators.groups import aggregate

# Returns are identified only by the sign of the quantity, not by the invoice number prefix or the price.
IS_CUSTOMER_SALE = f"{is_finite('customer_id')} AND quantity > 0"

# Nearly every line amount fits a fixed-point integer (units of 0.0001), and integer arithmetic is much faster than
# decimal. The remaining lines fall back to decimal arithmetic, so both paths give the same amounts.
_FITS_FIXED_POINT = (
    "rint(unit_price * 1e4) / 1e4 = unit_price AND abs(quantity * unit_price) < 1e6"
)
_FIXED_POINT_AMOUNT = "quantity * bigint(rint(unit_price * 1e4))"
_DECIMAL_AMOUNT = f"quantity * {to_money('unit_price')}"

# The line total goes in `amount`, or in `excess` on overflow. Both are null without a finite price.
LINE_MONEY = {
    "amount": f"if({_FITS_FIXED_POINT}, {_FIXED_POINT_AMOUNT} * 0.0001, {_DECIMAL_AMOUNT})",
    "excess": f"quantity * {money_overflow('unit_price')}",
}

_VALIDATION_FLAGS = (
    f"{is_finite('customer_id')} IS TRUE AS has_customer",
    "(quantity > 0) IS TRUE AS is_sale",
    f"{is_finite('unit_price')} IS TRUE AS has_price",
    "invoice_no IS NOT NULL AS has_invoice",
)

# The cleaning outcome of a line: the first matching rejection reason, otherwise 'purchase'.
_OUTCOME = """
    CASE WHEN NOT has_customer THEN 'no_customer'
         WHEN NOT is_sale THEN 'not_positive'
         WHEN invoice_ts IS NULL THEN 'bad_date'
         ELSE 'purchase' END AS outcome"""

# Maps each cleaning report metric to the predicate for the lines it counts.
LINE_COUNT_CONDITIONS = {
    "rows_in": "true",
    "no_customer": "outcome = 'no_customer'",
    "not_positive": "outcome = 'not_positive'",
    "bad_date": "outcome = 'bad_date'",
    "rows_out": "outcome = 'purchase'",
    "no_price": "outcome = 'purchase' AND NOT has_price",
    "no_invoice": "outcome = 'purchase' AND NOT has_invoice",
}

PURCHASE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
    "total_price",
)


def with_invoice_time(
    lines: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Add ``invoice_ts``, which is null where the date cannot be parsed.

    Parsing is the most expensive step of a scan. Wrapping it in a generator stops the optimizer from inlining the
    parse expression into every downstream filter.
    """
    return lines.selectExpr(
        "*",
        f"explode(array({parse_invoice_time('invoice_date', date_formats)})) AS invoice_ts",
    )


def with_outcome(lines: DataFrame) -> DataFrame:
    """Add ``invoice_ts``, the validation flags and the cleaning ``outcome`` to every raw line."""
    return with_invoice_time(lines.selectExpr("*", *_VALIDATION_FLAGS)).selectExpr(
        "*", _OUTCOME
    )


def extract_purchase_lines(
    lines: DataFrame,
    extra_columns: Sequence[str] = (),
    date_formats: Sequence[str] = DATE_FORMATS,
    keep_rejected: bool = False,
) -> DataFrame:
    """Return one row per purchase line.

    The output has ``extra_columns``, the customer, ``invoice_no``, ``invoice_ts``, ``amount`` and ``excess``. The
    customer appears as the string ``customer_id`` and as the numeric ``customer_no``, a cheaper grouping key.
    With ``keep_rejected``, rejected lines that have a customer are retained with a null invoice, timestamp and
    amounts. They do not affect totals, but ensure that customers without purchases appear in aggregations.
    """
    predicate = is_finite("customer_id") if keep_rejected else IS_CUSTOMER_SALE
    return _select_dated_purchases(
        lines.filter(predicate),
        extra_columns,
        date_formats,
        **LINE_MONEY,
        keep_rejected=keep_rejected,
    )


def aggregate_purchases(
    lines: DataFrame,
    extra_columns: Sequence[str] = (),
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Like :func:`extract_purchase_lines`, but pre-aggregate an invoice's lines from the same minute.

    Aggregating before parsing dates avoids most of the parsing cost.
    """
    aggregated = aggregate(
        lines.filter(IS_CUSTOMER_SALE),
        [
            *extra_columns,
            "customer_id",
            "invoice_no",
            "invoice_date",
            f"if({_FITS_FIXED_POINT}, 1e-4, unit_price) AS unit",
        ],
        units=f"sum(if({_FITS_FIXED_POINT}, {_FIXED_POINT_AMOUNT}, quantity))",
    )
    amount = f"units * if(unit = 1e-4, 0.0001, {to_money('unit')})"
    excess = f"units * {money_overflow('unit')}"
    return _select_dated_purchases(
        aggregated, extra_columns, date_formats, amount, excess
    )


def aggregate_purchases_between(
    lines: DataFrame,
    start: date | None = None,
    end: date | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Apply :func:`aggregate_purchases` from ``start`` (inclusive) to ``end`` (exclusive); ``None`` is unbounded.

    With the default date formats, a filter on the raw date string drops other months before shuffling or parsing.
    """
    month_filters = ["true"]
    timestamp_filters = ["true"]
    if start is not None:
        month_filters.append(
            f"{extract_invoice_month('invoice_date')} >= '{start.year:04d}{start.month:02d}'"
        )
        timestamp_filters.append(f"invoice_ts >= {timestamp_literal(start)}")
    if end is not None:
        month_filters.append(
            f"{extract_invoice_month('invoice_date')} <= '{end.year:04d}{end.month:02d}'"
        )
        timestamp_filters.append(f"invoice_ts < {timestamp_literal(end)}")
    if tuple(date_formats) == DATE_FORMATS:
        lines = lines.filter(" AND ".join(month_filters))
    return aggregate_purchases(lines, date_formats=date_formats).filter(
        " AND ".join(timestamp_filters)
    )


def select_cleaned_lines(validated_lines: DataFrame) -> DataFrame:
    """Select the :func:`with_outcome` lines to store: purchases and lines rejected only for an invalid date.

    Both share one schema, so they can be written in a single pass, partitioned by ``outcome``.
    """
    fallback_total_expr = f"coalesce(double({_DECIMAL_AMOUNT}), {LINE_MONEY['excess']})"
    cleaned_columns = {
        "customer_id": expr(to_integer_string("customer_id")),
        "total_price": expr(
            f"if({_FITS_FIXED_POINT}, {_FIXED_POINT_AMOUNT} / 1e4, {fallback_total_expr})"
        ),
        "invoice_date": expr("if(outcome = 'bad_date', invoice_date, NULL)"),
    }
    return (
        validated_lines.filter(IS_CUSTOMER_SALE)
        .withColumns(cleaned_columns)
        .select(*PURCHASE_COLUMNS, "invoice_date", "outcome")
    )


def filter_valid_purchases(cleaned_lines: DataFrame) -> DataFrame:
    """Filter the output of :func:`select_cleaned_lines` to valid purchases."""
    return cleaned_lines.filter("outcome = 'purchase'").select(*PURCHASE_COLUMNS)


def cleaning_counts(lines: DataFrame) -> DataFrame:
    """Return one row with line counts before and after cleaning, and rejected line counts by reason."""
    line_counts = aggregate(
        lines, ["invoice_date", *_VALIDATION_FLAGS], lines="count(*)"
    )
    count_exprs = {
        name: f"coalesce(sum(lines) FILTER (WHERE {condition}), 0)"
        for name, condition in LINE_COUNT_CONDITIONS.items()
    }
    return aggregate(
        with_invoice_time(line_counts).selectExpr("*", _OUTCOME), [], **count_exprs
    )


def _select_dated_purchases(
    lines: DataFrame,
    extra_columns: Sequence[str],
    date_formats: Sequence[str],
    amount: str,
    excess: str,
    keep_rejected: bool = False,
) -> DataFrame:
    parsed = with_invoice_time(lines, date_formats)
    value_exprs = {
        "invoice_no": "invoice_no",
        "invoice_ts": "invoice_ts",
        "amount": amount,
        "excess": excess,
    }
    if keep_rejected:
        value_exprs = {
            name: f"if(quantity > 0 AND invoice_ts IS NOT NULL, {sql}, NULL)"
            for name, sql in value_exprs.items()
        }
    else:
        parsed = parsed.filter("invoice_ts IS NOT NULL")
    customer_exprs = [
        f"{to_integer_string('customer_id')} AS customer_id",
        "customer_id - customer_id % 1 AS customer_no",
    ]
    return parsed.selectExpr(
        *extra_columns,
        *customer_exprs,
        *[f"{sql} AS {name}" for name, sql in value_exprs.items()],
    )
