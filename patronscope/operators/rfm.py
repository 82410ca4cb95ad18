"""Recency, frequency and monetary value (RFM) per customer.

Purchases are aggregated by invoice and then by customer. Both stages use partial aggregation before the shuffle, and
the first distributes a skewed customer by invoice, so no single task has to hold all of a customer's line items.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from patronscope.functions.dates import elapsed_days
from patronscope.functions.geometry import FEATURES
from patronscope.functions.literals import timestamp_literal
from patronscope.functions.numbers import (
    MONEY_FIELDS,
    MONEY_SUMS,
    TOTAL_AMOUNT,
    to_integer_string,
    is_finite,
    to_money,
)
from patronscope.operators.groups import aggregate, with_group_values
from patronscope.runtime import materialize, materialize_with_metrics

FEATURE_COLUMNS = ("customer_id", *FEATURES)
TOTALS_SCHEMA = (
    f"customer_id string, last_purchase timestamp_ntz, frequency bigint, {MONEY_FIELDS}"
)

# By default, recency is measured from one day after the latest purchase across all customers.
DEFAULT_REFERENCE = "max(last_purchase) + INTERVAL 24 HOURS"

# A theta sketch with 2^12 entries is exact up to that many invoices and has a standard error of 1.6% above that.
INVOICE_SKETCH_LG_K = 12


def aggregate_invoice_totals(
    purchases: DataFrame, /, by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Aggregate purchases to one row per customer and invoice. The result is valid wherever purchases are expected."""
    invoice_keys = [*by, "customer_id", "invoice_no"]
    return aggregate(
        purchases,
        invoice_keys,
        invoice_ts="max(invoice_ts)",
        **MONEY_SUMS,
        **extra_aggs,
    )


def aggregate_customer_totals(
    purchases: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each customer's ``last_purchase``, ``frequency`` (distinct invoice count) and total spend."""
    return aggregate_invoices_by_customer(aggregate_invoice_totals(purchases, by), by)


def aggregate_invoices_by_customer(
    invoices: DataFrame, by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Compute :func:`aggregate_customer_totals` for input that already has one row per customer and invoice."""
    return aggregate(
        invoices,
        [*by, "customer_id"],
        last_purchase="max(invoice_ts)",
        frequency="count(invoice_no)",
        **MONEY_SUMS,
        **extra_aggs,
    )


def estimate_customer_totals(purchases: DataFrame) -> DataFrame:
    """Approximate :func:`aggregate_customer_totals` in one shuffle, using a bounded-size sketch for ``frequency``."""
    # Sketches ignore empty strings, so add a prefix to every invoice number.
    sketch_expr = f"theta_sketch_agg(concat('#', invoice_no), {INVOICE_SKETCH_LG_K})"
    totals = aggregate(
        purchases,
        ["customer_no"],
        last_purchase="max(invoice_ts)",
        frequency=f"theta_sketch_estimate({sketch_expr})",
        **MONEY_SUMS,
    )
    return with_string_customer_id(totals)


def with_string_customer_id(totals: DataFrame) -> DataFrame:
    """Replace the numeric ``customer_no`` with a string ``customer_id``."""
    return totals.selectExpr(
        f"{to_integer_string('customer_no')} AS customer_id",
        *totals.drop("customer_no").columns,
    )


def with_features(
    totals: DataFrame, reference_time: date | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``recency`` and ``monetary`` to customer totals.

    The default reference time (one per group) is derived from the totals, which are materialized so that line
    items are scanned only once.
    """
    with_monetary = totals.selectExpr("*", f"{TOTAL_AMOUNT} AS monetary")
    if reference_time is not None:
        with_reference = with_monetary.selectExpr(
            "*", f"{timestamp_literal(reference_time)} AS reference_time"
        )
    elif by:
        materialized = materialize(with_monetary, columnar=True)
        with_reference = with_group_values(
            materialized,
            aggregate(materialized, by, reference_time=DEFAULT_REFERENCE),
            by,
        )
    else:
        materialized, metrics = materialize_with_metrics(
            with_monetary, columnar=True, time=f"string({DEFAULT_REFERENCE})"
        )
        with_reference = materialized.withColumn(
            "reference_time", lit(metrics["time"]).cast("timestamp_ntz")
        )
    return with_reference.selectExpr(
        *with_monetary.columns,
        f"{elapsed_days('last_purchase', 'reference_time')} AS recency",
    )


def features_from_stored_totals(totals: DataFrame) -> DataFrame:
    """Apply :func:`with_features` at the default reference time to already materialized totals, avoiding a copy."""
    return with_features(totals, totals.selectExpr(DEFAULT_REFERENCE).first()[0])


def compute_customer_features(
    purchases: DataFrame, reference_time: date | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute and materialize ``recency``, ``frequency`` and ``monetary``, with one row per group and customer."""
    features = with_features(
        aggregate_customer_totals(purchases, by), reference_time, by
    ).select(*by, *FEATURE_COLUMNS)
    return features if reference_time is None else materialize(features, columnar=True)


def compute_features_as_of(
    purchases: DataFrame, cutoffs: Sequence[date | None]
) -> DataFrame:
    """Compute point-in-time features for several ascending cutoffs in one pass over the purchases.

    ``run_no`` indexes ``cutoffs``; a final ``None`` means no cutoff. Each purchase is assigned only to the first run
    that includes it and carried forward by running totals, so line items are never duplicated across runs.
    """
    if any(
        earlier is None or (later is not None and later <= earlier)
        for earlier, later in pairwise(cutoffs)
    ):
        raise ValueError(f"The run dates must be ascending: {cutoffs}")
    predicates = [
        "true" if cutoff is None else f"invoice_ts < {timestamp_literal(cutoff)}"
        for cutoff in cutoffs
    ]
    when_clauses = " ".join(
        f"WHEN {predicate} THEN {run_no}" for run_no, predicate in enumerate(predicates)
    )
    purchases_with_run = purchases.filter(predicates[-1]).selectExpr(
        "*", f"CASE {when_clauses} END AS run_no"
    )

    # If an invoice's line items span runs, keep its number only in the first run to avoid double counting.
    first_run_expr = "min(run_no) OVER (PARTITION BY customer_id, invoice_no)"
    invoices = aggregate_invoice_totals(purchases_with_run, ["run_no"]).withColumn(
        "invoice_no", expr(f"if(run_no = {first_run_expr}, invoice_no, NULL)")
    )

    window_clause = "OVER (PARTITION BY customer_id ORDER BY run_no)"
    running_totals = aggregate_invoices_by_customer(invoices, ["run_no"]).selectExpr(
        "customer_id",
        f"max(last_purchase) {window_clause} AS last_purchase",
        f"sum(frequency) {window_clause} AS frequency",
        *[
            f"{sum_expr} {window_clause} AS {name}"
            for name, sum_expr in MONEY_SUMS.items()
        ],
        f"sequence(run_no, lead(run_no, 1, {len(cutoffs)}) {window_clause} - 1) AS unchanged_in",
    )
    totals = running_totals.selectExpr("*", "explode(unchanged_in) AS run_no").drop(
        "unchanged_in"
    )
    return with_features(totals, by=["run_no"])


def build_invoices_from_orders(
    orders: DataFrame, line_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one invoice row per order with a purchase, from separate order, line item and product tables.

    Line items are aggregated per order first, so the join to orders is one-to-one. The product table is broadcast
    if it is small; otherwise skewed product keys are split across tasks.
    """
    sold_items = line_items.filter(
        f"{is_finite('l_quantity')} AND l_quantity > 0 AND l_returnflag IS DISTINCT FROM 'R'"
    )
    valid_products = products.filter(
        f"p_partkey IS NOT NULL AND {is_finite('p_retailprice')}"
    )
    prices = valid_products.selectExpr(
        "p_partkey AS l_partkey",
        "p_retailprice",
        f"{to_money('p_retailprice', 15)} AS price",
    )
    exact_amount_expr = f"{to_money('l_quantity', 14)} * price"
    order_totals = aggregate(
        with_group_values(sold_items, prices, ["l_partkey"], "left"),
        ["l_orderkey AS invoice_no"],
        amount=f"sum({exact_amount_expr})",
        excess=f"sum(if({exact_amount_expr} IS NULL, l_quantity * p_retailprice, NULL))",
    )
    valid_orders = orders.filter(
        "o_custkey IS NOT NULL AND o_orderdate IS NOT NULL"
    ).selectExpr(
        "o_orderkey AS invoice_no",
        "cast(o_custkey AS string) AS customer_id",
        "o_orderdate AS invoice_ts",
    )
    return order_totals.join(valid_orders, "invoice_no")
