"""Thresholds and rules for mapping stability metrics to statuses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from patronscope.functions.literals import double_literal

STATUSES_BY_SEVERITY = ("CRITICAL", "WARNING", "STABLE")


@dataclass(frozen=True)
class Thresholds:
    """WARNING and CRITICAL thresholds for the four stability checks."""

    ari_warning: float = 0.80
    ari_critical: float = 0.60
    centroid_shift_warning: float = 0.5
    centroid_shift_critical: float = 1.0
    silhouette_drop_warning: float = 0.05
    silhouette_drop_critical: float = 0.10
    profile_drift_warning: float = 0.15
    profile_drift_critical: float = 0.30

    def status(self, check: str, value: str) -> str:
        """Build the status expression for ``value`` using the thresholds for ``check``."""
        warning, critical = (
            double_literal(getattr(self, f"{check}_{level}"))
            for level in ("warning", "critical")
        )
        return check_status(check, value, warning, critical)


DEFAULT_THRESHOLDS = Thresholds()
THRESHOLD_NAMES = tuple(asdict(DEFAULT_THRESHOLDS))

# Comparison a value must satisfy to pass a threshold. Checks differ in direction and in whether the bound is inclusive.
PASS_OPERATORS = {
    "ari": ">=",
    "centroid_shift": "<",
    "silhouette_drop": "<=",
    "profile_drift": "<",
}


def check_status(check: str, value: str, warning: str, critical: str) -> str:
    """Return STABLE if the value passes ``warning``, WARNING if it only passes ``critical``, otherwise CRITICAL.

    A null value gives a null status.
    """
    operator = PASS_OPERATORS[check]
    return (
        f"CASE WHEN ({value}) {operator} {warning} THEN 'STABLE' "
        f"WHEN ({value}) {operator} {critical} THEN 'WARNING' "
        f"WHEN ({value}) IS NOT NULL THEN 'CRITICAL' END"
    )


def worst_status(statuses: Sequence[str]) -> str:
    """Return the most severe non-null status, or UNKNOWN if there is none."""
    statuses_sql = ", ".join(statuses)
    branches = " ".join(
        f"WHEN '{status}' IN ({statuses_sql}) THEN '{status}'"
        for status in STATUSES_BY_SEVERITY
    )
    return f"CASE {branches} ELSE 'UNKNOWN' END"
