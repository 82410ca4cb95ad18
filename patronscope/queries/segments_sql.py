"""DuckDB SQL for the queries on saved models and labelled customers."""

from patronscope.queries.inputs_sql import (
    CUSTOMERS,
    FEATURE_MEANS,
    PURCHASES,
    features,
    adjusted_rand_index_sql,
    with_rfm_scores,
    status,
    to_fixed_point,
)

_MODELS = "saved_centroids JOIN saved_scalers USING (run_period)"
_LATEST_MODEL = f"FROM {_MODELS} QUALIFY run_period = max(run_period) OVER ()"


def with_nearest_centre(
    customers_sql: str, key_columns: str = "customer_id", models: str = _LATEST_MODEL
) -> str:
    """Build SQL returning the scaled features, nearest centroid and distance to it for each customer and model."""
    return f"""
        SELECT * EXCLUDE (centre), list_distance([z_recency, z_frequency, z_monetary], centre) AS distance
        FROM (SELECT c.*, run_period AS model_period, cluster_no AS cluster_kmeans,
                     [m.z_recency, m.z_frequency, m.z_monetary] AS centre,
                     (recency - recency_mean) / recency_scale AS z_recency,
                     (frequency - frequency_mean) / frequency_scale AS z_frequency,
                     (monetary - monetary_mean) / monetary_scale AS z_monetary
              FROM ({customers_sql}) c, ({models}) m)
        QUALIFY row_number() OVER (PARTITION BY {key_columns}, model_period ORDER BY distance, cluster_kmeans) = 1"""


def _actions(customers_sql: str) -> str:
    def exceeds_run_mean(sum_expr: str) -> str:
        return (
            f"{sum_expr} * sum(count(*)) OVER run > sum({sum_expr}) OVER run * count(*)"
        )

    return f"""
        SELECT run_period, cluster_no, unnest(if(len(actions) = 0, ['none'], actions)) AS action, customers,
               high_recency, high_frequency, high_monetary
        FROM (SELECT *, list_where(
                            ['win_back', 'loyalty', 'vip', 'discount'],
                            [high_recency AND NOT high_frequency, NOT high_recency AND high_frequency,
                             high_monetary AND high_frequency, NOT high_monetary AND high_recency]) AS actions
              FROM (SELECT run_period, cluster_kmeans AS cluster_no, count(*) AS customers,
                           {exceeds_run_mean("sum(recency)")} AS high_recency, {exceeds_run_mean("sum(frequency)")} AS high_frequency,
                           {exceeds_run_mean(f"sum({to_fixed_point('monetary')})")} AS high_monetary
                    FROM ({customers_sql}) GROUP BY run_period, cluster_kmeans
                    WINDOW run AS (PARTITION BY run_period)))"""


SAVED_KMEANS_LABELS = f"""
    SELECT customer_id, model_period, z_recency, z_frequency, z_monetary, cluster_kmeans, distance
    FROM ({with_nearest_centre(CUSTOMERS)})"""

SAVED_MODEL_INERTIA = f"""
    SELECT *, sum(inertia) OVER (PARTITION BY run_period) AS total_inertia
    FROM (SELECT run_period, cluster_no, count(customer_id) AS customers, coalesce(sum(distance ** 2), 0) AS inertia
          FROM {_MODELS}
          LEFT JOIN ({with_nearest_centre(CUSTOMERS, models=f"FROM {_MODELS}")})
                 ON run_period = model_period AND cluster_no = cluster_kmeans
          GROUP BY ALL)"""

_PURCHASES_AS_OF_MONDAYS = f"FROM ({PURCHASES}) JOIN mondays ON invoice_ts < run_date"
BACKTEST = f"""
    WITH mondays AS (SELECT DATE '2024-09-30' + 7 * week::INTEGER AS run_date FROM range(14) weeks(week)),
    weekly AS ({with_nearest_centre(features(_PURCHASES_AS_OF_MONDAYS, "run_date"), "run_date, customer_id")}),
    steps AS (
        SELECT later.run_date, earlier.cluster_kmeans AS a, later.cluster_kmeans AS b
        FROM weekly later
        LEFT JOIN weekly earlier ON earlier.customer_id = later.customer_id AND earlier.run_date = later.run_date - 7)
    SELECT run_date, count(b) AS customers, count(a) AS common_customers, count(*) FILTER (WHERE a <> b) AS changed,
           ari, {status("ari", ">=", 0.8, 0.6)} AS status
    FROM mondays LEFT JOIN steps USING (run_date) LEFT JOIN ({adjusted_rand_index_sql("FROM steps", "run_date")}) USING (run_date)
    WHERE run_date > DATE '2024-09-30'
    GROUP BY run_date, ari"""

CLUSTER_PROFILES = f"""
    SELECT run_period, model, cluster_no, count(*) AS customers, {FEATURE_MEANS}
    FROM (SELECT *, unnest(['kmeans', 'gmm']) AS model, unnest([cluster_kmeans, cluster_gmm]) AS cluster_no
          FROM segment_snapshots)
    WHERE cluster_no IS NOT NULL
    GROUP BY run_period, model, cluster_no"""

SEGMENT_ACTIONS = _actions("FROM segment_snapshots")

CAMPAIGN_AUDIENCES = f"""
    WITH members AS (SELECT *, model_period AS run_period FROM ({with_nearest_centre(CUSTOMERS)}))
    SELECT action, customer_id, cluster_kmeans, recency, frequency, monetary
    FROM members JOIN ({_actions("FROM members")}) ON cluster_no = cluster_kmeans
    WHERE action <> 'none'"""

EXPORTED_SEGMENTS = f"""
    SELECT run_period, customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score, rfm_segment,
           cluster_kmeans, cluster_gmm
    FROM ({with_rfm_scores("FROM segment_snapshots", "run_period")})"""

CURRENT_SEGMENTS = """
    SELECT customer_id, min(run_period) OVER customer AS first_period, run_period AS last_period,
           count(*) OVER customer AS runs, recency, frequency, monetary, cluster_kmeans, cluster_gmm,
           run_period = max(run_period) OVER () AS active
    FROM segment_snapshots
    WINDOW customer AS (PARTITION BY customer_id)
    QUALIFY run_period = max(run_period) OVER customer"""

RUN_INVENTORY = """
    SELECT *, usable AND run_period = max(run_period) FILTER (WHERE usable) OVER () AS is_reference
    FROM (SELECT *, customers > 0 AND centres > 0 AS usable
          FROM (SELECT run_period,
                       (SELECT count(*) FROM segment_snapshots WHERE run_period = r.run_period) AS customers,
                       (SELECT count(*) FROM saved_centroids WHERE run_period = r.run_period) AS centres,
                       (SELECT count(*) FROM saved_mixtures WHERE run_period = r.run_period) AS components,
                       run_period IN (SELECT run_period FROM saved_scalers) AS has_scaler,
                       (SELECT count(*) FROM segment_snapshots s
                        ANTI JOIN saved_centroids c ON c.run_period = s.run_period AND cluster_no = cluster_kmeans
                        WHERE s.run_period = r.run_period) AS labels_without_centre
                FROM (SELECT run_period FROM segment_snapshots UNION SELECT run_period FROM saved_centroids
                      UNION SELECT run_period FROM saved_scalers UNION SELECT run_period FROM saved_mixtures) r))"""
