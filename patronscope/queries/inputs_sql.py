"""DuckDB SQL for the inputs and rules that several queries share.

The ``*_sql`` modules use naive implementations, with whole-table windows and pairwise comparisons, and share no
code with the Spark operators. Monetary amounts are fixed-point integers in units of 1/10000.
"""

from __future__ import annotations


def to_fixed_point(expr: str) -> str:
    """Build SQL that rounds a double half-up to 4 decimals as a fixed-point integer, or null if it is not finite."""
    return f"CASE WHEN isfinite({expr}) THEN ({expr}::VARCHAR::DECIMAL(30, 4) * 10000)::HUGEINT END"


def divide_half_even(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that divides an integer by a positive integer, rounding half-even using integer arithmetic."""
    dividend = f"(abs({numerator})::HUGEINT * {10**scale})"
    divisor = f"({denominator})"
    rounds_up = (
        f"2 * ({dividend} % {divisor}) + ({dividend} // {divisor}) % 2 > {divisor}"
    )
    return f"(sign({numerator}) * ({dividend} // {divisor} + ({rounds_up})::INTEGER))::DOUBLE / {10**scale}"


def nan_to_null(expr: str) -> str:
    """Build SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def status(metric: str, comparison_op: str, warning: object, critical: object) -> str:
    """Build SQL for a metric's status. A metric passes a threshold when the ``comparison_op`` comparison is true."""
    return f"""
        CASE WHEN ({metric}) IS NULL THEN NULL
             WHEN ({metric}) {comparison_op} {warning}::DOUBLE THEN 'STABLE'
             WHEN ({metric}) {comparison_op} {critical}::DOUBLE THEN 'WARNING'
             ELSE 'CRITICAL' END"""


def features(
    purchases_sql: str, group: str | None = None, reference_time: str | None = None
) -> str:
    """Build SQL for ``last_purchase``, RFM features and fixed-point spend (``amount``) per group and customer."""
    group_keys = f"{group}, customer_id" if group else "customer_id"
    default_reference = f"max(last_purchase) OVER ({f'PARTITION BY {group}' if group else ''}) + INTERVAL 1 DAY"
    reference_expr = (
        f"TIMESTAMP '{reference_time}'" if reference_time else default_reference
    )
    return f"""
        SELECT *, floor((epoch_us({reference_expr}) - epoch_us(last_purchase)) / 86400e6)::BIGINT AS recency,
               amount::DOUBLE / 10000 AS monetary
        FROM (SELECT {group_keys}, max(invoice_ts) AS last_purchase, count(DISTINCT invoice_no) AS frequency,
                     coalesce(sum(amount), 0) AS amount
              FROM ({purchases_sql}) GROUP BY {group_keys})"""


def with_rfm_scores(customers_sql: str, group: str | None = None) -> str:
    """Add the five RFM score columns. A value is above a bin edge if its 0-based rank exceeds the edge's position."""
    partition_clause = f"PARTITION BY {group}" if group else ""

    def build_quintile_expr(order_by: str) -> str:
        rows_below = f"(rank() OVER ({partition_clause} ORDER BY {order_by}) - 1)"
        row_count = f"count(*) OVER ({partition_clause})"
        return (
            "(1 + "
            + " + ".join(
                f"(5 * {rows_below} > {edge} * ({row_count} - 1))::INTEGER"
                for edge in range(1, 5)
            )
            + ")"
        )

    return f"""
        SELECT *, concat(r_score, f_score, m_score) AS rfm_segment, r_score + f_score + m_score AS rfm_score
        FROM (SELECT *, 6 - {build_quintile_expr("recency")} AS r_score, {build_quintile_expr("frequency, customer_id")} AS f_score,
                     {build_quintile_expr("monetary")} AS m_score
              FROM ({customers_sql}))"""


def with_scaled_features(customers_sql: str, group: str | None = None) -> str:
    """Add the three standardised RFM features."""
    over_clause = f"OVER ({f'PARTITION BY {group}' if group else ''})"
    columns = [
        f"""CASE WHEN min({name}) {over_clause} = max({name}) {over_clause} THEN 0
                 ELSE ({name} - avg({name}) {over_clause}) / stddev_pop({name}) {over_clause} END AS z_{name}"""
        for name in ("recency", "frequency", "monetary")
    ]
    return f"SELECT *, {', '.join(columns)} FROM ({customers_sql})"


def adjusted_rand_index_sql(labels_sql: str, group: str) -> str:
    """Build SQL for each group's row count ``n`` and adjusted Rand index ``ari`` over non-null labels ``a`` and ``b``."""

    def build_pair_count_sql(alias: str, extra_keys: str) -> str:
        counts_sql = f"SELECT {group}, count(*)::HUGEINT AS c FROM labels GROUP BY {group}{extra_keys}"
        return f"(SELECT {group}, sum(c * (c - 1) // 2) AS {alias} FROM ({counts_sql}) GROUP BY {group})"

    numerator = "2 * (both_ * all_ - first_ * second_)"
    denominator = "(first_ + second_) * all_ - 2 * first_ * second_"
    return f"""
        WITH labels AS (SELECT * FROM ({labels_sql}) WHERE a IS NOT NULL AND b IS NOT NULL)
        SELECT {group}, n, CASE WHEN {denominator} = 0 THEN 1 ELSE {divide_half_even(numerator, denominator, 4)} END AS ari
        FROM (SELECT {group}, count(*) AS n FROM labels GROUP BY {group})
        JOIN {build_pair_count_sql("all_", "")} USING ({group})
        JOIN {build_pair_count_sql("both_", ", a, b")} USING ({group})
        JOIN {build_pair_count_sql("first_", ", a")} USING ({group})
        JOIN {build_pair_count_sql("second_", ", b")} USING ({group})"""


FEATURE_MEANS = f"""
    {divide_half_even("sum(recency)", "count(*)", 2)} AS recency_mean,
    {divide_half_even("sum(frequency)", "count(*)", 2)} AS frequency_mean,
    {divide_half_even(f"sum({to_fixed_point('monetary')})", "count(*) * 10000", 2)} AS monetary_mean"""

LINES = rf"""
    SELECT *, isfinite(customer_id) AND quantity > 0 AND invoice_ts IS NOT NULL AS is_purchase
    FROM (SELECT *, quantity * {to_fixed_point("unit_price")} AS amount,
                 CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d\d\d\d \d\d?:\d\d')
                           AND invoice_date NOT LIKE '%/0000 %'
                      THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS invoice_ts
          FROM transactions_raw)"""

PURCHASES = f"SELECT * REPLACE (trunc(customer_id)::HUGEINT::VARCHAR AS customer_id) FROM ({LINES}) WHERE is_purchase"

CUSTOMERS = (
    f"SELECT customer_id, recency, frequency, monetary FROM ({features(PURCHASES)})"
)
