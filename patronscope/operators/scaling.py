"""Feature standardisation to zero mean and unit population standard deviation.

Spark ML's StandardScaler divides by the sample standard deviation, which would put saved centres on a different scale.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from patronscope.functions.geometry import FEATURES, get_scaled_column_names
from patronscope.functions.literals import double_literal
from patronscope.operators.groups import aggregate, with_group_values

# Z-score expressions for rows that have the mean and scale columns from :func:`fit_scalers`.
Z_SCORE_EXPRS = tuple(
    f"({name} - {name}_mean) / {name}_scale AS z_{name}" for name in FEATURES
)


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of each feature: scaled = (value - mean) / scale."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, customers: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
        """Compute each feature's mean and scale in a single aggregation."""
        return cls.from_row(fit_scalers(customers, features=features).first(), features)

    @classmethod
    def from_row(
        cls, row: Mapping[str, float], features: Sequence[str] = FEATURES
    ) -> Scaler:
        """Build a scaler from one row of :func:`fit_scalers` output."""
        means, scales = (
            tuple(row[f"{feature}_{stat}"] for feature in features)
            for stat in ("mean", "scale")
        )
        return cls(tuple(features), means, scales)

    @property
    def axes(self) -> tuple[str, ...]:
        """The names of the scaled columns."""
        return get_scaled_column_names(self.features)

    def transform(self, customers: DataFrame) -> DataFrame:
        """Add a ``z_`` column for each feature."""
        z_score_exprs = [
            f"({feature} - {double_literal(mean)}) / {double_literal(scale)} AS {scaled_col}"
            for feature, scaled_col, mean, scale in zip(
                self.features, self.axes, self.means, self.scales
            )
        ]
        return customers.selectExpr("*", *z_score_exprs)


def fit_scalers(
    customers: DataFrame, by: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's ``_mean`` and ``_scale`` per group. A constant feature gets scale 1, so it scales to 0."""
    agg_exprs = {}
    for feature in features:
        # Comparing min and max is exact, whereas rounding error can give a constant a non-zero standard deviation.
        has_variance = f"min({feature}) < max({feature})"
        agg_exprs[f"{feature}_mean"] = (
            f"if({has_variance}, avg({feature}), coalesce(cast(min({feature}) AS double), 0D))"
        )
        agg_exprs[f"{feature}_scale"] = f"if({has_variance}, stddev_pop({feature}), 1D)"
    return aggregate(customers, by, **agg_exprs)


def scale_by_group(
    customers: DataFrame, by: Sequence[str], scalers: DataFrame | None = None
) -> DataFrame:
    """Add the ``z_`` columns, scaling each group by its row in ``scalers``. Fits the scalers if none are given."""
    if scalers is None:
        scalers = fit_scalers(customers, by)
    return with_group_values(customers, scalers, by).selectExpr(
        *customers.columns, *Z_SCORE_EXPRS
    )
