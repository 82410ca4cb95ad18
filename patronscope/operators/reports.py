"""Judging stability measurements: a status for each of the four checks, and the worst of them overall."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from patronscope.functions.literals import double_literal
from patronscope.functions.numbers import nan_to_null
from patronscope.functions.status import (
    DEFAULT_THRESHOLDS,
    THRESHOLD_NAMES,
    Thresholds,
    check_status,
    worst_status,
)
from patronscope.operators.groups import aggregate, get_latest_per_key
from patronscope.operators.profiles import CHANGE_COLUMNS

REPORT_KEY = ("environment", "run_period")
MEASUREMENTS = (
    "ari",
    "centroid_shift_mean",
    "centroid_shift_max",
    "silhouette_previous",
    "silhouette_current",
)
REPORT_COLUMNS = (
    "ari",
    "ari_status",
    "centroid_shift_mean",
    "centroid_shift_max",
    "centroid_shift_status",
    "silhouette_previous",
    "silhouette_current",
    "silhouette_drop",
    "silhouette_status",
    "max_drift",
    "profile_status",
    "overall_status",
)

# The drop is shown to 4 decimals but judged as computed, so 0.55 - 0.50 lies just above 0.05.
SILHOUETTE_DROP = nan_to_null("silhouette_previous - silhouette_current")

# Each status column with its check and the value that the check judges.
STATUSES = {
    "ari_status": ("ari", "ari"),
    "centroid_shift_status": ("centroid_shift", "centroid_shift_mean"),
    "silhouette_status": ("silhouette_drop", SILHOUETTE_DROP),
    "profile_status": ("profile_drift", "max_drift"),
}

_CLUSTER_DRIFT = f"greatest({', '.join(nan_to_null(f'abs(d.{change})') for change in CHANGE_COLUMNS)})"


def get_latest_checks(checks: DataFrame) -> DataFrame:
    """The last attempt of each environment and period."""
    return get_latest_per_key(checks, REPORT_KEY, "check_id")


def evaluate_checks(
    checks: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    *,
    fill_previous: bool = True,
) -> DataFrame:
    """Turn measurements and ``profile_drift`` into reports, with each cluster's drift and status as ``flags``.

    NaN counts as missing. With ``fill_previous``, a missing previous silhouette counts as no change, as befits a
    first run; without, it leaves that check unjudged.
    """
    flag = f"""named_struct(
        'cluster', cast(d.cluster_no AS string),
        'max_drift', {_CLUSTER_DRIFT},
        'status', {thresholds.status("profile_drift", _CLUSTER_DRIFT)})"""
    values = {name: nan_to_null(name) for name in MEASUREMENTS} | {
        "flags": f"transform(profile_drift, d -> {flag})"
    }
    if fill_previous:
        values["silhouette_previous"] = (
            f"coalesce({values['silhouette_previous']}, {values['silhouette_current']})"
        )
    measured = checks.withColumns({name: expr(sql) for name, sql in values.items()})
    return with_statuses(
        measured.selectExpr("*", "array_max(flags.max_drift) AS max_drift"),
        thresholds.status,
    )


def with_statuses(
    measured: DataFrame, status: Callable[[str, str], str] = DEFAULT_THRESHOLDS.status
) -> DataFrame:
    """Add or replace ``silhouette_drop``, the four statuses and ``overall_status``."""
    columns = {name: status(check, value) for name, (check, value) in STATUSES.items()}
    columns["silhouette_drop"] = f"bround({SILHOUETTE_DROP}, 4)"
    judged = measured.withColumns({name: expr(sql) for name, sql in columns.items()})
    return judged.withColumn("overall_status", expr(worst_status(list(STATUSES))))


def reevaluate_by_environment(
    reports: DataFrame, settings: DataFrame, defaults: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Judge reports again by each environment's own thresholds, keeping the first verdict as ``default_status``.

    Unknown names and missing values in ``settings`` are ignored.
    """
    overrides = aggregate(
        settings,
        ["environment"],
        **{
            name: f"max({nan_to_null('threshold_value')}) FILTER (WHERE threshold_name = '{name}')"
            for name in THRESHOLD_NAMES
        },
    )

    def tuned_status(check: str, value: str) -> str:
        names = (f"{check}_warning", f"{check}_critical")
        warning, critical = (
            f"coalesce({name}, {double_literal(getattr(defaults, name))})"
            for name in names
        )
        return check_status(check, value, warning, critical)

    tuned = reports.withColumnRenamed("overall_status", "default_status").join(
        overrides, "environment", "left"
    )
    rejudged = with_statuses(tuned, tuned_status).drop(*THRESHOLD_NAMES)
    return rejudged.selectExpr("*", "overall_status <> default_status AS changed")
