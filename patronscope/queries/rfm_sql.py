"""DuckDB SQL for the customer feature and score queries."""

from patronscope.queries.ingest_sql import LOADED_RECORDS
from patronscope.queries.inputs_sql import (
    CUSTOMERS,
    FEATURE_MEANS,
    PURCHASES,
    features,
    divide_half_even,
    with_rfm_scores,
    to_fixed_point,
)

_FEATURES = "customer_id, recency, frequency, monetary"

FEATURES = CUSTOMERS

FEATURES_AT_REFERENCE_TIME = f"""
    SELECT customer_id, last_purchase, recency, frequency, monetary
    FROM ({features(PURCHASES, reference_time="2024-10-01 12:00:00")})"""

SCORES = with_rfm_scores(CUSTOMERS)

SCORE_EDGES = f"""
    WITH sorted AS (
        SELECT feature, list({to_fixed_point("value")} ORDER BY value) AS v, count(*) AS n
        FROM (UNPIVOT (SELECT recency::DOUBLE AS recency, monetary FROM ({CUSTOMERS}))
              ON recency, monetary INTO NAME feature VALUE value)
        GROUP BY feature),
    fivefold_edges AS (
        SELECT *, [v[j * (n - 1) // 5 + 1] * (5 - j * (n - 1) % 5)
                   + coalesce(v[j * (n - 1) // 5 + 2], 0) * (j * (n - 1) % 5) FOR j IN range(6)] AS e
        FROM sorted)
    SELECT feature, bin, if(feature = 'recency', 6 - bin, bin) AS score,
           e[bin]::DOUBLE / 50000 AS lower_edge, e[bin + 1]::DOUBLE / 50000 AS upper_edge,
           len([x FOR x IN v IF (bin = 1 OR 5 * x > e[bin]) AND 5 * x <= e[bin + 1]]) AS customers,
           e[bin] = e[bin + 1] AS repeated
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS bin FROM fivefold_edges)"""


def _median(feature: str) -> str:
    sorted_values = f"list({to_fixed_point(f'{feature}::DOUBLE')} ORDER BY {feature})"
    return divide_half_even(
        f"{sorted_values}[(count(*) + 1) // 2] + {sorted_values}[count(*) // 2 + 1]",
        "20000",
        2,
    )


DIAGNOSTICS = f"""
    SELECT customers, recency_mean, recency_median, frequency_mean, frequency_median, monetary_mean, monetary_median,
           score_mean
    FROM (SELECT count(*) AS customers, {FEATURE_MEANS}, {divide_half_even("sum(rfm_score)", "count(*)", 2)} AS score_mean,
                 {_median("recency")} AS recency_median, {_median("frequency")} AS frequency_median,
                 {_median("monetary")} AS monetary_median
          FROM ({SCORES}))"""

SEGMENT_SUMMARY = f"""
    SELECT rfm_segment, rfm_score, count(*) AS customers, {FEATURE_MEANS},
           sum({to_fixed_point("monetary")})::DOUBLE / 10000 AS monetary_total,
           count(*) / sum(count(*)) OVER () AS customer_share
    FROM ({SCORES}) GROUP BY rfm_segment, rfm_score"""

_LAST_QUARTER = (
    f"FROM ({PURCHASES}) WHERE invoice_ts >= '2024-10-01' AND invoice_ts < '2025-01-01'"
)
WINDOW_SCORES = with_rfm_scores(f"SELECT {_FEATURES} FROM ({features(_LAST_QUARTER)})")

_PURCHASES_AS_OF_MONTHLY_RUNS = f"""
    SELECT p.*, run_time::DATE AS run_date
    FROM ({PURCHASES}) p
    JOIN generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) runs(run_time)
      ON invoice_ts < run_time"""
_MONTHLY_FEATURES = features(_PURCHASES_AS_OF_MONTHLY_RUNS, "run_date")
MONTHLY_SCORES = with_rfm_scores(
    f"SELECT run_date, {_FEATURES} FROM ({_MONTHLY_FEATURES})", "run_date"
)

SCORES_BY_COUNTRY = with_rfm_scores(
    f"SELECT country, {_FEATURES} FROM ({features(PURCHASES, 'country')})", "country"
)

SCORE_MIGRATION = f"""
    SELECT dimension, from_score, to_score, count(*) AS customers, sum(gain)::DOUBLE / 10000 AS monetary_gain
    FROM (SELECT unnest(['r', 'f', 'm']) AS dimension,
                 coalesce(unnest([earlier.r_score, earlier.f_score, earlier.m_score]), 0) AS from_score,
                 unnest([later.r_score, later.f_score, later.m_score]) AS to_score,
                 later.amount - coalesce(earlier.amount, 0) AS gain
          FROM ({with_rfm_scores(features(PURCHASES))}) later
          LEFT JOIN ({with_rfm_scores(features(f"FROM ({PURCHASES}) WHERE invoice_ts < '2024-07-01'"))}) earlier
          USING (customer_id))
    GROUP BY ALL"""

_ORDER_PURCHASES = f"""
    SELECT o_custkey::VARCHAR AS customer_id, o_orderkey AS invoice_no, o_orderdate AS invoice_ts,
           {to_fixed_point("l_quantity")} * {to_fixed_point("p_retailprice")} AS amount
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey LEFT JOIN part ON l_partkey = p_partkey
    WHERE isfinite(l_quantity) AND l_quantity > 0 AND l_returnflag IS DISTINCT FROM 'R'
          AND o_custkey IS NOT NULL AND o_orderdate IS NOT NULL"""
ORDER_SCORES = with_rfm_scores(
    f"SELECT customer_id, recency, frequency, amount::DOUBLE / 1e8 AS monetary FROM ({features(_ORDER_PURCHASES)})"
)

_DELIVERED_PURCHASES = f"WITH transactions_raw AS (SELECT * EXCLUDE (file_name) FROM ({LOADED_RECORDS})) {PURCHASES}"
MERGED_FEATURES = f"""
    WITH stored AS ({PURCHASES}), delivered AS ({_DELIVERED_PURCHASES})
    SELECT customer_id, last_purchase, recency, frequency, monetary,
           CASE WHEN customer_id NOT IN (SELECT customer_id FROM delivered) THEN 'stored'
                WHEN customer_id NOT IN (SELECT customer_id FROM stored) THEN 'new'
                ELSE 'updated' END AS origin
    FROM ({features("FROM stored UNION ALL FROM delivered")})"""

DISTRIBUTION_DRIFT = """
    SELECT *, (mean - lag(mean) OVER runs) / (abs(lag(mean) OVER runs) + 1e-9) AS mean_change,
           (median - lag(median) OVER runs) / (abs(lag(median) OVER runs) + 1e-9) AS median_change
    FROM (SELECT run_period, feature, count(*) AS customers, avg(value) AS mean, stddev_pop(value) AS deviation,
                 quantile_cont(value, 0.2) AS p20, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.8) AS p80
          FROM (SELECT run_period, unnest(['recency', 'frequency', 'monetary']) AS feature,
                       unnest([recency, frequency, monetary]) AS value
                FROM segment_snapshots)
          GROUP BY ALL)
    WINDOW runs AS (PARTITION BY feature ORDER BY run_period)"""
