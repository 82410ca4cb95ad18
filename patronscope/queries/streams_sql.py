"""DuckDB SQL for the expected streaming output tables after all available input has been processed."""

from patronscope.queries.ingest_sql import QUALITY_FIGURES
from patronscope.queries.inputs_sql import LINES, PURCHASES, features
from patronscope.queries.segments_sql import with_nearest_centre
from patronscope.queries.stability_sql import EVALUATED_CHECKS

WEEKLY_SUMMARY = f"""
    SELECT date_trunc('week', invoice_ts)::DATE AS week_start, {QUALITY_FIGURES},
           count(*) FILTER (WHERE is_purchase) AS purchases,
           coalesce(sum(amount) FILTER (WHERE is_purchase), 0)::DOUBLE / 10000 AS monetary
    FROM ({LINES}) GROUP BY week_start"""

CURRENT_FEATURES = f"SELECT customer_id, last_purchase, recency, frequency, monetary FROM ({features(PURCHASES)})"

CURRENT_LABELS = f"""
    SELECT customer_id, model_period, recency, frequency, monetary, cluster_kmeans, distance
    FROM ({with_nearest_centre(features(PURCHASES, reference_time="2025-01-01 00:00:00"))})"""

OPEN_ALERTS = f"""
    FROM (SELECT environment, run_period, unnest(['ari', 'centroid_shift', 'silhouette', 'profile_drift']) AS signal,
                 check_id, unnest([ari, centroid_shift_mean, silhouette_drop, max_drift]) AS value,
                 unnest([ari_status, centroid_shift_status, silhouette_status, profile_status]) AS status,
                 overall_status
          FROM ({EVALUATED_CHECKS}))
    WHERE status <> 'STABLE'"""
