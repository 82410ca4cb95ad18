"""DuckDB SQL for the scaling and silhouette queries. The fitted models have no SQL equivalent."""

from patronscope.queries.inputs_sql import CUSTOMERS, with_scaled_features

SCALED_FEATURES = f"SELECT customer_id, z_recency, z_frequency, z_monetary FROM ({with_scaled_features(CUSTOMERS)})"

_LABELLED_POINTS = f"""
    FROM (SELECT *, unnest(['kmeans', 'gmm']) AS model, unnest([cluster_kmeans, cluster_gmm]) AS cluster_no
          FROM ({with_scaled_features("FROM segment_snapshots", "run_period")}))
    WHERE cluster_no IS NOT NULL"""

_SQUARED_DISTANCE = """
    (p.z_recency - q.z_recency) ** 2 + (p.z_frequency - q.z_frequency) ** 2 + (p.z_monetary - q.z_monetary) ** 2"""


def _customer_silhouettes(points_sql: str, distance_expr: str) -> str:
    return f"""
        WITH points AS ({points_sql}),
        to_clusters AS (
            SELECT run_period, model, p.customer_id, p.cluster_no, q.cluster_no AS other,
                   avg({distance_expr}) FILTER (WHERE p.customer_id <> q.customer_id) AS distance
            FROM points p JOIN points q USING (run_period, model) GROUP BY ALL)
        SELECT *, CASE WHEN b IS NULL THEN NULL
                       WHEN a IS NULL OR greatest(a, b) = 0 THEN 0
                       ELSE (b - a) / greatest(a, b) END AS value
        FROM (SELECT run_period, model, customer_id, cluster_no,
                     min(distance) FILTER (WHERE other = cluster_no) AS a,
                     min(distance) FILTER (WHERE other <> cluster_no) AS b
              FROM to_clusters GROUP BY ALL)"""


_LATEST_POINTS = f"""
    {_LABELLED_POINTS} AND model = 'kmeans' AND run_period = (SELECT max(run_period) FROM segment_snapshots)"""

EXACT_SILHOUETTE = f"""
    SELECT cluster_no, run_period, count(*) AS customers, avg(value) AS cluster_silhouette,
           round_even(sum(sum(value)) OVER () / sum(count(*)) OVER (), 4) AS silhouette
    FROM ({_customer_silhouettes(_LATEST_POINTS, f"sqrt({_SQUARED_DISTANCE})")})
    GROUP BY cluster_no, run_period"""

SQUARED_SILHOUETTE = f"""
    SELECT run_period, model, count(*) AS customers, count(DISTINCT cluster_no)::INTEGER AS clusters,
           avg(value) AS silhouette_squared
    FROM ({_customer_silhouettes(_LABELLED_POINTS, _SQUARED_DISTANCE)})
    GROUP BY ALL"""
