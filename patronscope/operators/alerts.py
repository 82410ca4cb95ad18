"""Build per-signal scorecards with advice from reports, and alerts for signals with WARNING or CRITICAL status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronscope.functions.geometry import as_array

IS_ALERT = "status IN ('WARNING', 'CRITICAL')"

# Maps each signal to its (value, status) columns in the report.
SIGNAL_COLUMNS = {
    "ari": ("ari", "ari_status"),
    "centroid_shift": ("centroid_shift_mean", "centroid_shift_status"),
    "silhouette": ("silhouette_drop", "silhouette_status"),
    "profile_drift": ("max_drift", "profile_status"),
}

ADVICE = {
    "ari": {
        "STABLE": "Customers are staying in their segments.",
        "WARNING": "Customers are changing segments. Look at the feature distributions and the silhouette by k.",
        "CRITICAL": "The segments no longer match the saved ones. Choose k anew from the elbow curve and retrain.",
    },
    "centroid_shift": {
        "STABLE": "The saved centres still describe the customers.",
        "WARNING": "The centres are moving. See whether the next run confirms it before retraining.",
        "CRITICAL": "The saved centres no longer describe the customers. Retrain on current data.",
    },
    "silhouette": {
        "STABLE": "The segments are as well separated as in the last run.",
        "WARNING": "The segments overlap more than in the last run. Compare the silhouettes of other k.",
        "CRITICAL": "The segments have lost much of their separation. Check the elbow curve and retrain.",
    },
    "profile_drift": {
        "STABLE": "The typical customer of this segment is unchanged.",
        "WARNING": "The typical customer of this segment has changed. Check that its campaigns still fit.",
        "CRITICAL": "This segment now holds other customers. Retrain before running its campaigns.",
    },
}


def build_scorecard(reports: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return one row per report and ``signal`` with its value, status and advice.

    Profile drift is reported per cluster, as signals named ``cluster_K``.
    """
    signal_structs = [
        _signal_struct(f"'{name}'", *columns)
        for name, columns in SIGNAL_COLUMNS.items()
        if name != "profile_drift"
    ]
    cluster_struct = _signal_struct(
        "concat('cluster_', f.cluster)", "f.max_drift", "f.status"
    )
    signals_expr = f"concat({as_array(signal_structs)}, coalesce(transform(flags, f -> {cluster_struct}), array()))"
    advice_key_expr = "if(startswith(signal, 'cluster_'), 'profile_drift', signal)"
    advice_cases = " ".join(
        f"WHEN '{name} {status}' THEN '{message}'"
        for name, messages in ADVICE.items()
        for status, message in messages.items()
    )
    exploded = reports.selectExpr(
        *passthrough_cols,
        f"inline({signals_expr})",
        "coalesce(overall_status, 'UNKNOWN') AS overall_status",
    )
    return exploded.selectExpr(
        "*", f"CASE concat({advice_key_expr}, ' ', status) {advice_cases} END AS advice"
    )


def get_degradation_alerts(
    reports: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return the :func:`build_scorecard` rows with WARNING or CRITICAL status."""
    return build_scorecard(reports, passthrough_cols).filter(IS_ALERT)


def alerting_checks() -> str:
    """Return SQL for an array of (signal, value, status) structs, one per report check in an alert state."""
    signals_expr = as_array(
        [
            _signal_struct(f"'{name}'", *columns)
            for name, columns in SIGNAL_COLUMNS.items()
        ]
    )
    return f"filter({signals_expr}, s -> s.{IS_ALERT})"


def _signal_struct(name: str, value: str, status: str) -> str:
    return f"named_struct('signal', {name}, 'value', {value}, 'status', {status})"
