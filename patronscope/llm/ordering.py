"""Distributed prefix sums over tables and groups that are too large for a single window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from patronscope.operators.groups import aggregate, with_group_values
from patronscope.runtime import materialize


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition and sort ``df``, adding a zero-based partition id (``slice``) and row index in it (``place``).

    Partition boundaries come from sampling and can change on recomputation, so the result is materialized.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_exprs = [
        "spark_partition_id() AS slice",
        f"monotonically_increasing_id() % {2**33} AS place",
    ]
    return materialize(ordered.selectExpr("*", *position_exprs), columnar=True)


def with_exclusive_prefix_sums(
    sorted_df: DataFrame, group_by: Sequence[str] = (), /, **exprs: str
) -> DataFrame:
    """Add one column per keyword argument, summing its integer SQL expression over the group's preceding rows."""
    keys = [*group_by, "slice"]
    partition_sums = aggregate(
        sorted_df, keys, **{name: f"sum({sql})" for name, sql in exprs.items()}
    )
    # This window only processes one row per range partition in each group.
    offset_window = f"OVER ({'PARTITION BY ' + ', '.join(group_by) if group_by else ''} ORDER BY slice)"
    offsets = partition_sums.selectExpr(
        *keys, *[f"sum({name}) {offset_window} - {name} AS {name}" for name in exprs]
    )
    local_window = (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )
    prefix_sums = [
        f"{name} + sum({sql}) {local_window} - ({sql}) AS {name}"
        for name, sql in exprs.items()
    ]
    return with_group_values(sorted_df, offsets, keys).selectExpr(
        *sorted_df.columns, *prefix_sums
    )
