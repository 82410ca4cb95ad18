"""Descriptive statistics of customer features and scores, and their drift between runs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Row

from patronscope.functions.geometry import FEATURES
from patronscope.functions.literals import double_literal
from patronscope.functions.numbers import (
    MONEY_SUMS,
    TOTAL_AMOUNT,
    money_overflow,
    to_money,
    relative_change,
    rounded_mean,
    rounded_ratio,
)
from patronscope.operators.groups import aggregate
from patronscope.operators.profiles import FEATURE_MEANS
from patronscope.operators.ranking import quantiles
from patronscope.operators.scoring import Quintiles, unpivot_features

DRIFT_QUANTILES = {
    "p20": Fraction(1, 5),
    "median": Fraction(1, 2),
    "p80": Fraction(4, 5),
}


def compute_diagnostics(customers: DataFrame, quintiles: Quintiles) -> DataFrame:
    """Return one row with the customer count, exact feature means and medians, and mean score, to 2 decimals."""
    agg_exprs = {"customers": "count(*)"}
    for feature in FEATURES:
        agg_exprs[f"{feature}_mean"] = FEATURE_MEANS[f"{feature}_mean"]
        agg_exprs[f"{feature}_median"] = _rounded_median(quintiles.medians.get(feature))
    return aggregate(
        quintiles.score(customers),
        [],
        **agg_exprs,
        score_mean=rounded_mean("rfm_score"),
    )


def summarize_segments(scored: DataFrame) -> DataFrame:
    """Compute the size, feature means and total spend of each RFM segment."""
    segments = aggregate(
        scored,
        ["rfm_segment", "rfm_score"],
        customers="count(*)",
        **FEATURE_MEANS,
        monetary_total=f"coalesce(double(sum({to_money('monetary')})), 0) + coalesce(sum({money_overflow('monetary')}), 0)",
    )
    total_customers = scored.selectExpr("count(*)").scalar()
    return segments.withColumn("customer_share", segments.customers / total_customers)


def compute_distribution_drift(snapshots: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, exact quantiles and run-over-run relative change per run and feature."""
    keys = ["run_period", "feature"]
    feature_values = unpivot_features(snapshots, ["run_period"])
    moments = aggregate(
        feature_values,
        keys,
        customers="count(*)",
        mean="avg(value)",
        deviation="stddev_pop(value)",
    )
    feature_quantiles = quantiles(
        feature_values, keys, "customer_id", list(DRIFT_QUANTILES.values())
    ).selectExpr(
        *keys,
        *[
            f"quantiles[{index}].value AS {name}"
            for index, name in enumerate(DRIFT_QUANTILES)
        ],
    )
    window = "OVER (PARTITION BY feature ORDER BY run_period)"
    change_exprs = [
        f"{relative_change(f'lag({name}) {window}', name)} AS {name}_change"
        for name in ("mean", "median")
    ]
    return moments.join(feature_quantiles, keys).selectExpr("*", *change_exprs)


def compute_score_migration(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Count score transitions per RFM dimension, with the change in spend. New customers start from score 0.

    Both inputs must contain each customer's scores, ``amount`` and ``excess``.
    """
    previous_scores = previous.selectExpr(
        "customer_id", "struct(r_score, f_score, m_score, amount, excess) AS before"
    )
    stack_args = ", ".join(
        f"'{dim}', coalesce(before.{dim}_score, 0), {dim}_score" for dim in "rfm"
    )
    transitions = current.join(previous_scores, "customer_id", "left").selectExpr(
        f"stack(3, {stack_args}) AS (dimension, from_score, to_score)",
        *[
            f"coalesce({column}, 0) - coalesce(before.{column}, 0) AS {column}"
            for column in MONEY_SUMS
        ],
    )
    keys = ["dimension", "from_score", "to_score"]
    transition_totals = aggregate(transitions, keys, customers="count(*)", **MONEY_SUMS)
    return transition_totals.selectExpr(
        *keys, "customers", f"{TOTAL_AMOUNT} AS monetary_gain"
    )


def _rounded_median(median: Row | None) -> str:
    """Build SQL that averages the two middle values as decimals, so that half cents round to even."""
    if median is None:
        return double_literal(None)
    lower, upper = (
        to_money(double_literal(middle.value))
        for middle in (median.lower, median.upper)
    )
    return f"coalesce({rounded_ratio(f'{lower} + {upper}', '2', 2)}, {double_literal(median.value)})"
