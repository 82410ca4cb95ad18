"""Exact row positions and quantiles within groups of any size.

A window function sorts a whole group in one task, and an exact ``percentile`` collects a group's values in one
buffer. Windows are therefore used only on groups known to be small. Larger groups are range-partitioned and sorted
within partitions, and for quantiles only the few rows near each target position are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from patronscope.functions.geometry import as_array
from patronscope.operators.groups import (
    aggregate,
    get_group_size_stats,
    join_null_safe,
    with_group_values,
)
from patronscope.runtime import broadcast_if_small, materialize

# Maximum number of rows to sort in a single window partition.
WINDOW_ROW_LIMIT = 250_000

# Order-preserving log-scale buckets with a relative width of about 0.4%. 364,000 buckets cover all doubles.
_VALUE_BUCKET = "floor(sign(value) * log1p(abs(value)) * 256)"


def with_position(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], largest: int | None = None
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, sorted ascending by ``order``, and the ``group_size``.

    ``largest`` is the size of the largest group, if known. End ``order`` with a unique column so that a skewed
    value can span several partitions.
    """
    if largest is None:
        _, largest = get_group_size_stats(rows, by)
    return (
        _positions_by_window
        if largest <= WINDOW_ROW_LIMIT
        else _positions_by_range_partition
    )(rows, by, order)


def quantiles(
    df: DataFrame,
    by: Sequence[str],
    tiebreak_col: str,
    probabilities: Sequence[Fraction],
    count: int | None = None,
) -> DataFrame:
    """Return each group's ``group_size`` and an array of ``quantiles`` of the ``value`` column, one per probability.

    The quantile for probability p is at position p(n-1) of the sorted values, with ties broken by ``tiebreak_col``.
    Each is a struct of the linearly interpolated ``value`` and its neighbouring rows ``lower`` and ``upper``.
    ``count`` is the total row count across all groups, if known.
    """
    order = ["value", tiebreak_col]
    if count is None:
        count = df.count()
    if count <= WINDOW_ROW_LIMIT:
        ranked = _positions_by_window(df, by, order)
    else:
        ranked = _positions_near_quantiles(df, by, order, probabilities)
    neighbours = aggregate(
        ranked.filter(
            _contains_quantile_position(probabilities, "position", "position")
        ),
        [*by, "group_size"],
        at_position=f"map_from_entries(collect_list(struct(position, struct({', '.join(order)}))))",
    )
    return neighbours.selectExpr(
        *by,
        "group_size",
        f"{as_array([_quantile(p) for p in probabilities])} AS quantiles",
    )


def _positions_by_window(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    partition_clause = f"PARTITION BY {', '.join(by)}"
    return rows.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY {', '.join(order)}) - 1L AS position",
        f"count(*) OVER ({partition_clause}) AS group_size",
    )


def _positions_by_range_partition(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Compute each position as the group's row count in earlier partitions plus the row's partition-local index."""
    sort_keys = [*by, *order]
    # Range boundaries are sampled, so materialize the partition and row IDs before anything depends on them.
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    id_exprs = [
        "spark_partition_id() AS slice",
        "monotonically_increasing_id() AS row_id",
    ]
    indexed = materialize(sorted_rows.selectExpr("*", *id_exprs), columnar=True)
    partition_offsets = _compute_range_offsets(
        indexed, by, "slice", first_row_id="min(row_id)"
    )
    return with_group_values(indexed, partition_offsets, [*by, "slice"]).selectExpr(
        *rows.columns, "rows_before + row_id - first_row_id AS position", "group_size"
    )


def _positions_near_quantiles(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    probabilities: Sequence[Fraction],
) -> DataFrame:
    """Build a fine-grained histogram of the values and compute positions only in buckets that contain a quantile."""
    bucketed = df.selectExpr("*", f"{_VALUE_BUCKET} AS band")
    target_buckets = _compute_range_offsets(bucketed, by, "band").filter(
        _contains_quantile_position(
            probabilities, "rows_before", "rows_before + size - 1"
        )
    )
    offsets = broadcast_if_small(
        target_buckets.selectExpr(
            *by, "band", "struct(size, rows_before, group_size) AS extent"
        )
    )
    max_bucket_size = offsets.selectExpr("coalesce(max(extent.size), 0)").first()[0]
    ranked = with_position(
        join_null_safe(bucketed, offsets, [*by, "band"]),
        [*by, "band"],
        order,
        max_bucket_size,
    )
    return ranked.selectExpr(
        *df.columns, "extent.rows_before + position AS position", "extent.group_size"
    )


def _compute_range_offsets(
    rows: DataFrame, by: Sequence[str], range_col: str, **extra_aggs: str
) -> DataFrame:
    """Return the ``size``, offset ``rows_before`` and ``group_size`` for each range of a group's sorted rows."""
    partition_clause = f"PARTITION BY {', '.join(by)}"
    return aggregate(rows, [*by, range_col], size="count(*)", **extra_aggs).selectExpr(
        "*",
        f"sum(size) OVER ({partition_clause} ORDER BY {range_col}) - size AS rows_before",
        f"sum(size) OVER ({partition_clause}) AS group_size",
    )


def _quantile_position_bounds(share: Fraction) -> tuple[str, str]:
    """Return SQL expressions for the floor and ceiling of a quantile's position, using integer arithmetic."""
    scaled = f"{share.numerator} * (group_size - 1)"
    return (
        f"({scaled} DIV {share.denominator})",
        f"(({scaled} + {share.denominator - 1}) DIV {share.denominator})",
    )


def _contains_quantile_position(
    probabilities: Sequence[Fraction], first: str, last: str
) -> str:
    """Return a SQL predicate that is true if any quantile needs a row in positions ``first`` to ``last``, inclusive."""
    bounds = map(_quantile_position_bounds, probabilities)
    return " OR ".join(
        f"({first} <= {upper} AND {last} >= {lower})" for lower, upper in bounds
    )


def _quantile(share: Fraction) -> str:
    lower, upper = (
        f"at_position[{position}]" for position in _quantile_position_bounds(share)
    )
    remainder = f"({share.numerator} * (group_size - 1) % {share.denominator})"
    interpolated = f"{lower}.value + ({upper}.value - {lower}.value) * {remainder} / {share.denominator}"
    return f"named_struct('value', {interpolated}, 'lower', {lower}, 'upper', {upper})"
