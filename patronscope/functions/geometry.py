"""Geometry helpers for points in the scaled customer feature space."""

from __future__ import annotations

from collections.abc import Sequence

FEATURES = ("recency", "frequency", "monetary")
SCALED_FEATURE_COLUMNS = ("z_recency", "z_frequency", "z_monetary")

NO_LABEL = -1

# Squared distances below this are floating-point error from averaging identical points.
SQUARED_DISTANCE_EPSILON = 1e-24


class UnknownFeatureError(ValueError):
    """Raised when a feature list is empty or contains an unknown feature."""


def get_scaled_column_names(features: Sequence[str]) -> tuple[str, ...]:
    """Return the scaled column name for each feature."""
    return tuple(f"z_{feature}" for feature in features)


def find_scaled_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the scaled feature columns in a table: all three, or the subset its model was trained on."""
    return tuple(column for column in SCALED_FEATURE_COLUMNS if column in columns)


def resolve_features(names: Sequence[str]) -> tuple[str, ...]:
    """Validate feature names and return them deduplicated, in canonical order."""
    if not names or set(names) - set(FEATURES):
        raise UnknownFeatureError(
            f"Cannot train on {list(names)}; choose among {', '.join(FEATURES)}."
        )
    return tuple(feature for feature in FEATURES if feature in names)


def array_elements(array: str, size: int) -> list[str]:
    """Return one expression per coordinate of a point stored as an array."""
    return [f"{array}[{index}]" for index in range(size)]


def as_array(values: Sequence[str]) -> str:
    """Combine expressions into an array expression."""
    return f"array({', '.join(values)})"


def squared_distance(point: Sequence[str], other: Sequence[str]) -> str:
    """Return the squared Euclidean distance between two lists of coordinates."""
    return (
        "("
        + " + ".join(f"pow({a} - {b}, 2)" for a, b in zip(point, other, strict=True))
        + ")"
    )


def least_of(values: Sequence[str]) -> str:
    """Return the smallest non-null value of one or more expressions."""
    return values[0] if len(values) == 1 else f"least({', '.join(values)})"


def argmin_label(values: Sequence[str], labels: Sequence[object]) -> str:
    """Return the label of the smallest value (the first on ties), or ``NO_LABEL`` if all values are null.

    A non-nullable result prevents the optimizer from inlining the whole expression into null checks, which would
    make the generated code too large to compile.
    """
    branches = " ".join(
        f"WHEN {value} THEN {label}"
        for value, label in zip(values, labels, strict=True)
    )
    return f"CASE {least_of(values)} {branches} ELSE {NO_LABEL} END"


def total_variance(columns: Sequence[str]) -> str:
    """Build an aggregate expression for the mean squared distance from points to their centroid."""
    return " + ".join(f"var_pop({column})" for column in columns)


def grid_index(coordinate: str, cells_per_unit: float) -> str:
    """Return the cell index on an asinh grid, whose cells are uniform near 0 and widen geometrically beyond 1.

    Spending is long-tailed. On this grid an outlier at 1,000 standard deviations is only 7.6 units from the origin,
    so the number of cells depends on the resolution rather than the number of customers.
    """
    return f"floor(asinh({coordinate}) * {cells_per_unit})"
