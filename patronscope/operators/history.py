"""Compute silhouette drops and trends from the stability history, in append order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronscope.functions.literals import double_literal
from patronscope.functions.numbers import nan_to_null
from patronscope.functions.status import DEFAULT_THRESHOLDS, Thresholds
from patronscope.operators.ranking import with_position
from patronscope.operators.reports import SILHOUETTE_DROP

# Reference line on the silhouette plot: scores above it indicate well-separated clusters.
GOOD_SILHOUETTE = 0.5


def compute_silhouette_drops(
    history: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compare each entry's silhouette with the previous one in its environment, or with itself if that is missing."""
    entries = _with_append_position(history)
    previous_entries = entries.selectExpr(
        "environment", "position + 1 AS position", "silhouette_current AS earlier"
    )
    return (
        entries.join(previous_entries, ["environment", "position"], "left")
        .selectExpr(
            "entry_id",
            "environment",
            "run_period",
            "coalesce(earlier, silhouette_current) AS silhouette_previous",
            "silhouette_current",
        )
        .selectExpr(
            "*",
            f"bround({SILHOUETTE_DROP}, 4) AS silhouette_drop",
            f"{thresholds.status('silhouette_drop', SILHOUETTE_DROP)} AS status",
        )
    )


def build_trend_data(
    history: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build ARI and silhouette trend points and reference lines for environments with at least two entries."""
    panels_expr = f"""stack(
        2,
        'ari', ari, {double_literal(thresholds.ari_warning)}, {double_literal(thresholds.ari_critical)},
        'silhouette', silhouette_current, {double_literal(GOOD_SILHOUETTE)}, double(NULL)
    ) AS (panel, value, warning_line, critical_line)"""
    return (
        _with_append_position(history)
        .filter("group_size >= 2")
        .selectExpr(
            "environment",
            "cast(position + 1 AS int) AS position",
            "run_period",
            panels_expr,
        )
        .filter("panel = 'ari' OR value IS NOT NULL")
        .select(
            "environment",
            "panel",
            "position",
            "run_period",
            "value",
            "warning_line",
            "critical_line",
        )
    )


def _with_append_position(history: DataFrame) -> DataFrame:
    metric_exprs = [
        f"{nan_to_null(name)} AS {name}" for name in ("ari", "silhouette_current")
    ]
    entries = history.selectExpr("entry_id", "environment", "run_period", *metric_exprs)
    return with_position(entries, ["environment"], ["entry_id", "run_period"])
