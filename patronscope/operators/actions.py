"""Recommend marketing actions based on cluster profiles, since cluster IDs are arbitrary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronscope.functions.geometry import FEATURES
from patronscope.functions.numbers import EXACT_DIGITS
from patronscope.operators.groups import aggregate
from patronscope.operators.profiles import EXACT_FEATURES
from patronscope.runtime import broadcast_if_small

# Cluster profile predicate for each action. High recency means that the last purchase was long ago.
ACTION_RULES = {
    "win_back": "high_recency AND NOT high_frequency",
    "loyalty": "NOT high_recency AND high_frequency",
    "vip": "high_monetary AND high_frequency",
    "discount": "NOT high_monetary AND high_recency",
}
NO_ACTION = "none"


def recommend_cluster_actions(
    customers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, k-means cluster and matching action, or a single 'none' row if no rule matches.

    A cluster is high in a feature if its exact mean is strictly above the overall mean of its group. Means are
    compared by cross-multiplying exact sums, so rounding cannot break ties. Monetary totals too large for exact
    arithmetic are compared as doubles.
    """
    agg_exprs = {
        feature: f"try_cast(sum({exact_expr}) AS decimal(24, 4))"
        for feature, exact_expr in EXACT_FEATURES.items()
    }
    agg_exprs |= {
        "customers": "count(*)",
        "spend": "sum(monetary)",
        "turnover": "sum(abs(monetary))",
    }
    group_totals = aggregate(
        aggregate(customers, [*by, "cluster_kmeans AS cluster_no"], **agg_exprs),
        by,
        clusters=f"collect_list(struct(cluster_no, {', '.join(agg_exprs)}))",
        **{f"all_{name}": f"sum({name})" for name in agg_exprs},
    )
    above_group_mean = "{0} * all_customers > all_{0} * customers".format
    flag_exprs = {f"high_{feature}": above_group_mean(feature) for feature in FEATURES}
    flag_exprs["high_monetary"] = (
        f"if(all_turnover < 1e{EXACT_DIGITS}, {above_group_mean('monetary')}, {above_group_mean('spend')})"
    )
    actions_sql = ", ".join(
        f"if({rule}, '{action}', NULL)" for action, rule in ACTION_RULES.items()
    )
    return (
        group_totals.selectExpr("*", "inline(clusters)")
        .selectExpr(
            *by,
            "cluster_no",
            "customers",
            *[f"{expr} AS {name}" for name, expr in flag_exprs.items()],
        )
        .selectExpr(
            "*", f"explode_outer(array_compact(array({actions_sql}))) AS action"
        )
        .selectExpr(
            *by,
            "cluster_no",
            f"coalesce(action, '{NO_ACTION}') AS action",
            "customers",
            *flag_exprs,
        )
    )


def build_audiences(customers: DataFrame) -> DataFrame:
    """Return one row per customer and ``action`` recommended for their k-means cluster."""
    actions = recommend_cluster_actions(customers).filter(f"action <> '{NO_ACTION}'")
    lookup = broadcast_if_small(
        actions.selectExpr("cluster_no AS cluster_kmeans", "action")
    )
    return customers.join(lookup, "cluster_kmeans")
