"""Aggregation and join helpers for grouped data with potentially skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from patronscope.runtime import materialize_and_check_broadcast

# Target rows per salt bucket. Join keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 50_000


def aggregate(df: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by columns or aliased expressions and compute the named SQL aggregates."""
    return df.groupBy(*map(expr, by)).agg(
        *[expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    )


def get_group_size_stats(df: DataFrame, by: Sequence[str]) -> tuple[int, int]:
    """Return the number of groups and the row count of the largest group."""
    return tuple(
        aggregate(df, by, size="count(*)")
        .selectExpr("count(*)", "coalesce(max(size), 0)")
        .first()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or anti equi-join in which null join keys match each other."""
    right_aliases = {column: f"_right_{column}" for column in by}
    join_condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(join_condition), how
    ).drop(*right_aliases.values())


def with_group_values(
    df: DataFrame, group_values: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the columns of ``group_values``, which has one row per group, to the matching rows of ``df``.

    This replaces a window function, which would send a whole group to one task. If ``by`` is empty, the single
    row is attached with a scalar subquery. Otherwise it uses a broadcast join if ``group_values`` is small enough,
    or a shuffle join with hot keys salted.
    """
    if by:
        materialized, can_broadcast = materialize_and_check_broadcast(group_values)
        return (
            join_null_safe(df, broadcast(materialized), by, how)
            if can_broadcast
            else join_salted(df, materialized, by, how)
        )
    values_struct = group_values.selectExpr("struct(*)").scalar()
    return df.withColumn("_values", values_struct).selectExpr(*df.columns, "_values.*")


def join_salted(
    df: DataFrame,
    group_values: DataFrame,
    by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Like :func:`join_null_safe`, but salt the join keys that have too many rows in ``df`` for one task.

    Rows are counted per key first. Rows with a hot key are salted by row hash, and the matching ``group_values``
    are replicated for each salt.
    """
    num_salts_expr = f"ceil(count(*) / {rows_per_salt or ROWS_PER_SALT})"
    hot_keys, can_broadcast = materialize_and_check_broadcast(
        aggregate(df, by, _salts=num_salts_expr).filter("_salts > 1")
    )
    if hot_keys.isEmpty():
        return join_null_safe(df, group_values, by, how)
    if not can_broadcast:
        return join_salted(
            df, group_values, by, how, 16 * (rows_per_salt or ROWS_PER_SALT)
        )
    left, right = (
        join_null_safe(side, broadcast(hot_keys), by, "left")
        for side in (df, group_values)
    )
    hashable_columns = ", ".join(
        name for name, dtype in df.dtypes if "map<" not in dtype
    )
    left = left.selectExpr(
        *df.columns,
        f"if(_salts IS NULL, 0, pmod(xxhash64({hashable_columns}), _salts)) AS _salt",
    )
    right = right.selectExpr(
        *group_values.columns, "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return join_null_safe(left, right, [*by, "_salt"], how).drop("_salt")


def get_latest_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key. Spark keeps one row per key before the shuffle."""
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by} DESC) AS _rank",
    )
    return ranked.filter("_rank = 1").drop("_rank")


def pair_consecutive_runs(runs: DataFrame) -> DataFrame:
    """Pair each ``run_period`` except the first with the previous one as its ``reference_period``.

    Periods are run dates, so the collected array grows with elapsed time rather than data volume.
    """
    periods = aggregate(
        runs.select("run_period").distinct(),
        [],
        periods="sort_array(collect_list(run_period))",
    )
    exploded = periods.selectExpr(
        "periods", "posexplode(periods) AS (run_no, run_period)"
    ).filter("run_no > 0")
    return exploded.selectExpr(
        "run_period", "get(periods, run_no - 1) AS reference_period"
    )
