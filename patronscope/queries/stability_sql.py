"""DuckDB SQL for the stability checks, reports and history."""

from patronscope.queries.inputs_sql import (
    divide_half_even,
    nan_to_null,
    adjusted_rand_index_sql,
    status,
)
from patronscope.queries.segments_sql import CLUSTER_PROFILES


def _run_pairs(table: str) -> str:
    return f"""
        SELECT run_period, lag(run_period) OVER (ORDER BY run_period) AS reference_period
        FROM (SELECT DISTINCT run_period FROM {table})
        QUALIFY reference_period IS NOT NULL"""


_BOTH_LABELS = (
    "SELECT run_period, cluster_kmeans AS a, cluster_gmm AS b FROM segment_snapshots"
)
MODEL_AGREEMENT = f"""
    SELECT run_period, customers, coalesce(n, 0) AS compared, ari, in_majority / n AS purity
    FROM (SELECT run_period, count(*) AS customers FROM segment_snapshots GROUP BY ALL)
    LEFT JOIN ({adjusted_rand_index_sql(_BOTH_LABELS, "run_period")}) USING (run_period)
    LEFT JOIN (SELECT run_period, sum(majority) AS in_majority
               FROM (SELECT run_period, list_max(map_values(histogram(b))) AS majority
                     FROM ({_BOTH_LABELS}) GROUP BY run_period, a)
               GROUP BY ALL) USING (run_period)"""

_LABEL_TRANSITIONS = f"""
    WITH pairs AS ({_run_pairs("segment_snapshots")})
    FROM (FROM pairs JOIN segment_snapshots USING (run_period))
    FULL JOIN (SELECT p.*, customer_id, cluster_kmeans AS kmeans_before, cluster_gmm AS gmm_before
               FROM pairs p JOIN segment_snapshots s ON s.run_period = p.reference_period)
    USING (run_period, reference_period, customer_id)"""

_TRANSITION_LABEL_PAIRS = f"""
    SELECT run_period, unnest(['kmeans', 'gmm']) AS model, unnest([kmeans_before, gmm_before]) AS a,
           unnest([cluster_kmeans, cluster_gmm]) AS b
    FROM ({_LABEL_TRANSITIONS})"""

AGREEMENT_BETWEEN_RUNS = f"""
    SELECT run_period, model, reference_period, coalesce(n, 0) AS common_customers, coalesce(n, 0) < 50 AS low_overlap,
           ari, {status("ari", ">=", 0.8, 0.6)} AS status
    FROM (SELECT *, unnest(['kmeans', 'gmm']) AS model FROM ({_run_pairs("segment_snapshots")}))
    LEFT JOIN ({adjusted_rand_index_sql(_TRANSITION_LABEL_PAIRS, "run_period, model")}) USING (run_period, model)"""

SEGMENT_MIGRATION = f"""
    SELECT run_period, reference_period, kmeans_before AS from_cluster, cluster_kmeans AS to_cluster,
           count(*) AS customers, count(*) / sum(count(*)) OVER (PARTITION BY run_period, kmeans_before) AS share
    FROM ({_LABEL_TRANSITIONS}) GROUP BY run_period, reference_period, kmeans_before, cluster_kmeans"""

CENTROID_SHIFT = f"""
    WITH models AS (
        SELECT run_period, list(cluster_no ORDER BY cluster_no) AS numbers,
               list([z_recency, z_frequency, z_monetary] ORDER BY cluster_no) AS centres
        FROM saved_centroids GROUP BY run_period)
    SELECT run_period, reference_period, [round_even(d, 4) FOR d IN distances] AS shifts,
           round_even(list_avg(distances), 4) AS centroid_shift_mean,
           round_even(list_max(distances), 4) AS centroid_shift_max,
           coalesce({status("centroid_shift_mean", "<", 0.5, 1.0)}, 'MISMATCH') AS status
    FROM (SELECT p.*, CASE WHEN later.numbers = earlier.numbers THEN
                          [list_distance(c[1], c[2]) FOR c IN list_zip(later.centres, earlier.centres)] END AS distances
          FROM ({_run_pairs("saved_centroids")}) p
          JOIN models later ON later.run_period = p.run_period
          JOIN models earlier ON earlier.run_period = p.reference_period)"""


def _relative_change(feature: str) -> str:
    """The relative change of a mean, with both sides in billionths."""
    old, new = (
        f"round({side}.{feature}_mean * 100)::HUGEINT * 10000000"
        for side in ("earlier", "later")
    )
    return f"{divide_half_even(f'{new} - {old}', f'abs({old}) + 1', 4)} AS {feature}_pct_change"


_DRIFT = f"""
    {_relative_change("recency")}, {_relative_change("frequency")}, {_relative_change("monetary")},
    greatest(abs(recency_pct_change), abs(frequency_pct_change), abs(monetary_pct_change)) AS max_drift,
    {status("max_drift", "<", 0.15, 0.3)} AS status"""

PROFILE_DRIFT = f"""
    WITH profiles AS ({CLUSTER_PROFILES})
    SELECT p.run_period, later.model, later.cluster_no, reference_period, {_DRIFT}
    FROM ({_run_pairs("segment_snapshots")}) p
    JOIN profiles later ON later.run_period = p.run_period
    JOIN profiles earlier ON earlier.run_period = reference_period
    WHERE earlier.model = later.model AND earlier.cluster_no = later.cluster_no"""

PROFILE_DRIFT_BY_VALUE_RANK = f"""
    WITH profiles AS (
        SELECT *, count(*) OVER (PARTITION BY run_period) AS clusters,
               row_number() OVER (PARTITION BY run_period
                                  ORDER BY monetary_mean, frequency_mean, recency_mean, cluster_no) - 1 AS place
        FROM ({CLUSTER_PROFILES}) WHERE model = 'kmeans')
    SELECT p.run_period, later.place::INTEGER AS value_rank, reference_period, later.cluster_no,
           earlier.cluster_no AS reference_cluster, {_DRIFT}
    FROM ({_run_pairs("segment_snapshots")}) p
    JOIN profiles later ON later.run_period = p.run_period
    JOIN profiles earlier
      ON earlier.run_period = reference_period AND earlier.clusters = later.clusters AND earlier.place = later.place"""

_CHECK_METRICS = f"""
    SELECT *, {nan_to_null("silhouette_previous - silhouette_current")} AS raw_drop,
           list_max([f.max_drift FOR f IN flags]) AS max_drift
    FROM (SELECT check_id, environment, run_period, {nan_to_null("ari")} AS ari,
                 {nan_to_null("centroid_shift_mean")} AS centroid_shift_mean,
                 {nan_to_null("centroid_shift_max")} AS centroid_shift_max,
                 coalesce({nan_to_null("silhouette_previous")}, {nan_to_null("silhouette_current")}) AS silhouette_previous,
                 {nan_to_null("silhouette_current")} AS silhouette_current,
                 [{{'cluster': d.cluster_no,
                    'max_drift': list_max([abs(c) FOR c IN [d.recency_pct_change, d.frequency_pct_change,
                                                            d.monetary_pct_change] IF NOT isnan(c)])}}
                  FOR d IN profile_drift] AS flags
          FROM check_results
          QUALIFY check_id = max(check_id) OVER (PARTITION BY environment, run_period))"""

# Each status column with the value it judges, its comparison, its thresholds' name and their defaults.
_STATUS_RULES = {
    "ari_status": ("ari", ">=", "ari", 0.8, 0.6),
    "centroid_shift_status": ("centroid_shift_mean", "<", "centroid_shift", 0.5, 1.0),
    "silhouette_status": ("raw_drop", "<=", "silhouette_drop", 0.05, 0.1),
    "profile_status": ("max_drift", "<", "profile_drift", 0.15, 0.3),
}


def _evaluate_checks_sql(tuned: bool) -> str:
    def threshold(name: str, default: float) -> str:
        setting = f"""
            SELECT {nan_to_null("threshold_value")} FROM threshold_settings s
            WHERE s.environment = m.environment AND threshold_name = '{name}'"""
        return f"coalesce(({setting}), {default}::DOUBLE)" if tuned else str(default)

    statuses = [
        f"{status(value, passes, threshold(f'{name}_warning', warn), threshold(f'{name}_critical', fail))} AS {column}"
        for column, (value, passes, name, warn, fail) in _STATUS_RULES.items()
    ]
    present = f"[s FOR s IN ['CRITICAL', 'WARNING', 'STABLE'] IF list_contains([{', '.join(_STATUS_RULES)}], s)]"
    return f"""
        SELECT *, round(raw_drop, 4) AS silhouette_drop, coalesce({present}[1], 'UNKNOWN') AS overall_status
        FROM (SELECT *, {", ".join(statuses)} FROM ({_CHECK_METRICS}) m)"""


EVALUATED_CHECKS = _evaluate_checks_sql(tuned=False)

STABILITY_REPORTS = f"""
    SELECT environment, run_period, ari, ari_status, centroid_shift_mean, centroid_shift_max, centroid_shift_status,
           silhouette_previous, silhouette_current, silhouette_drop, silhouette_status, max_drift, profile_status,
           overall_status
    FROM ({EVALUATED_CHECKS})"""

TUNED_STATUSES = f"""
    SELECT environment, run_period, {", ".join(_STATUS_RULES)}, overall_status, default_status,
           overall_status <> default_status AS changed
    FROM ({_evaluate_checks_sql(tuned=True)})
    JOIN (SELECT check_id, overall_status AS default_status FROM ({EVALUATED_CHECKS})) USING (check_id)"""

_HISTORY_ENTRIES = f"""
    SELECT entry_id, environment, run_period, {nan_to_null("ari")} AS ari,
           {nan_to_null("silhouette_current")} AS silhouette_current,
           {nan_to_null("centroid_shift_mean")} AS centroid_shift_mean, overall_status
    FROM stability_history"""

SILHOUETTE_DROPS = f"""
    SELECT *, round(silhouette_previous - silhouette_current, 4) AS silhouette_drop,
           {status("silhouette_previous - silhouette_current", "<=", 0.05, 0.1)} AS status
    FROM (SELECT entry_id, environment, run_period,
                 coalesce(lag(silhouette_current) OVER (PARTITION BY environment ORDER BY entry_id),
                          silhouette_current) AS silhouette_previous,
                 silhouette_current
          FROM ({_HISTORY_ENTRIES}))"""

STABILITY_TREND = f"""
    WITH entries AS (
        SELECT *, (row_number() OVER (PARTITION BY environment ORDER BY entry_id))::INTEGER AS position
        FROM ({_HISTORY_ENTRIES}) QUALIFY count(*) OVER (PARTITION BY environment) >= 2)
    SELECT environment, 'ari' AS panel, position, run_period, ari AS value, 0.8::DOUBLE AS warning_line,
           0.6::DOUBLE AS critical_line
    FROM entries
    UNION ALL
    SELECT environment, 'silhouette', position, run_period, silhouette_current, 0.5, NULL
    FROM entries WHERE silhouette_current IS NOT NULL"""

_HISTORY_COLUMNS = "environment, run_period, ari, silhouette_current, centroid_shift_mean, overall_status"
MERGED_HISTORY = f"""
    WITH earlier AS (FROM ({_HISTORY_ENTRIES}) QUALIFY entry_id = max(entry_id) OVER (PARTITION BY environment, run_period)),
    reports AS ({EVALUATED_CHECKS})
    SELECT {_HISTORY_COLUMNS}, 'kept' AS origin FROM earlier ANTI JOIN reports USING (environment, run_period)
    UNION ALL SELECT {_HISTORY_COLUMNS}, 'replaced' FROM reports SEMI JOIN earlier USING (environment, run_period)
    UNION ALL SELECT {_HISTORY_COLUMNS}, 'inserted' FROM reports ANTI JOIN earlier USING (environment, run_period)"""


def _json_member(document: str, key: str) -> str:
    """The JSON value of the last member with that key."""
    return f"json_extract({document}, '$.*')[-list_position(list_reverse(json_keys({document})), {key})]"


def _json_string(document: str, key: str) -> str:
    value = _json_member(document, f"'{key}'")
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def _json_double(document: str, key: str) -> str:
    value = _json_member(document, f"'{key}'")
    return f"CASE WHEN json_type({value}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {value}::DOUBLE END"


_REPORT_FIELDS = {
    "run_period": _json_string,
    "overall_status": _json_string,
    "ari": _json_double,
    "ari_status": _json_string,
    "centroid_shift_mean": _json_double,
    "centroid_shift_max": _json_double,
    "centroid_shift_status": _json_string,
    "silhouette_previous": _json_double,
    "silhouette_current": _json_double,
    "silhouette_drop": _json_double,
    "silhouette_status": _json_string,
}

PARSED_REPORTS = f"""
    SELECT report_id, environment, report IS NOT NULL AS readable,
           {", ".join(f"{read('report', key)} AS {key}" for key, read in _REPORT_FIELDS.items())},
           CASE WHEN report IS NOT NULL THEN
               [{{'cluster': k, 'max_drift': {_json_double(_json_member("section", "k"), "max_drift")},
                  'status': {_json_string(_json_member("section", "k"), "status")}}}
                FOR k IN list_sort(list_distinct(coalesce(json_keys(section), [])))] END AS flags
    FROM (SELECT *, {_json_member("report", "'cluster_profile_flags'")} AS section
          FROM (SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body::JSON END AS report
                FROM report_files))"""

_METRICS = [key for key, read in _REPORT_FIELDS.items() if read is _json_double]
_PARAMETERS = [
    "ari_status",
    "centroid_shift_status",
    "silhouette_status",
    "overall_status",
]

STABILITY_RUN_RECORDS = f"""
    WITH reports AS (FROM ({PARSED_REPORTS}) WHERE readable),
    flags AS (SELECT report_id, environment, unnest(flags, recursive := true) FROM reports)
    FROM (
        SELECT report_id, 'tag' AS kind, unnest(['stage', 'overall_status', 'run_period']) AS name, environment,
               unnest(['stability_monitoring', coalesce(overall_status, 'UNKNOWN'), run_period]) AS text_value,
               NULL::DOUBLE AS number_value
        FROM reports
        UNION ALL SELECT report_id, 'metric', unnest({_METRICS}), environment, NULL, unnest([{", ".join(_METRICS)}])
        FROM reports
        UNION ALL SELECT report_id, 'param', unnest({_PARAMETERS}), environment,
                         coalesce(unnest([{", ".join(_PARAMETERS)}]), ''), NULL
        FROM reports
        UNION ALL SELECT report_id, 'metric', 'cluster_' || cluster || '_profile_max_drift', environment, NULL,
                         coalesce(max_drift, 0)
        FROM flags
        UNION ALL SELECT report_id, 'param', 'cluster_' || cluster || '_profile_status', environment,
                         coalesce(status, ''), NULL
        FROM flags)
    WHERE text_value IS NOT NULL OR number_value IS NOT NULL"""
