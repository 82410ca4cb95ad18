"""Run records: each run's tags, parameters and metrics in one long-format table, for comparing runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from patronscope.functions.geometry import as_array
from patronscope.operators.centres import Centres
from patronscope.operators.profiles import FEATURE_MEANS
from patronscope.operators.reports import MEASUREMENTS
from patronscope.operators.seeding import DEFAULT_SEEDING
from patronscope.runtime import create_small_df

RECORD_SCHEMA = "kind string, name string, text_value string, number_value double"


def build_training_record(
    run_period: str,
    data_summary: DataFrame,
    diagnostics: DataFrame,
    profiles: DataFrame,
    centres: Centres,
    silhouettes: Mapping[str, float | None],
) -> DataFrame:
    """Build a training run's record from its input data summary, parameters and model metrics."""
    base_entries = [
        ("tag", "run_period", run_period, None),
        ("tag", "stage", "training", None),
        ("tag", "model_type", "KMeans+GMM", None),
        ("param", "n_clusters", str(len(centres)), None),
        ("param", "kmeans_random_state", str(DEFAULT_SEEDING.seed), None),
        ("param", "kmeans_n_init", str(DEFAULT_SEEDING.starts), None),
        ("param", "kmeans_centroids_shape", str(centres.coordinates.shape), None),
        *[
            ("metric", f"{model}_silhouette", None, value)
            for model, value in silhouettes.items()
        ],
    ]
    cluster_mean_entries = [
        _metric_entry(f"concat('cluster_', cluster_no, '_{name}')", name)
        for name in FEATURE_MEANS
    ]
    entry_dfs = [
        create_small_df(profiles.sparkSession, base_entries, RECORD_SCHEMA),
        _explode_entries(
            data_summary,
            [
                _text_entry("param", f"'data_{name}'", name)
                for name in data_summary.columns
            ],
        ),
        _explode_entries(
            diagnostics,
            [_metric_entry(f"'rfm_{name}'", name) for name in diagnostics.columns],
        ),
        _explode_entries(profiles, cluster_mean_entries),
    ]
    return reduce(DataFrame.unionByName, entry_dfs)


def build_stability_record(
    reports: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a record for each stability report. Missing metrics are omitted; missing statuses become empty strings."""
    status_cols = (
        "ari_status",
        "centroid_shift_status",
        "silhouette_status",
        "overall_status",
    )
    report_entries = [
        _text_entry("tag", "'stage'", "'stability_monitoring'"),
        _text_entry("tag", "'overall_status'", "coalesce(overall_status, 'UNKNOWN')"),
        _text_entry("tag", "'run_period'", "run_period"),
        *[
            _metric_entry(f"'{name}'", name)
            for name in (*MEASUREMENTS, "silhouette_drop")
        ],
        *[
            _text_entry("param", f"'{name}'", f"coalesce({name}, '')")
            for name in status_cols
        ],
    ]
    cluster_entries = [
        _metric_entry(
            "concat('cluster_', f.cluster, '_profile_max_drift')",
            "coalesce(f.max_drift, 0)",
        ),
        _text_entry(
            "param",
            "concat('cluster_', f.cluster, '_profile_status')",
            "coalesce(f.status, '')",
        ),
    ]
    cluster_array = f"coalesce(flatten(transform(flags, f -> {as_array(cluster_entries)})), array())"
    entries = reports.selectExpr(
        *passthrough_cols,
        f"inline(concat({as_array(report_entries)}, {cluster_array}))",
    )
    return entries.filter("text_value IS NOT NULL OR number_value IS NOT NULL")


def with_artifacts(record: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Append an 'artifact' row for each named table or directory that the run wrote."""
    rows = [("artifact", name, path, None) for name, path in paths.items()]
    return record.unionByName(create_small_df(record.sparkSession, rows, RECORD_SCHEMA))


def _explode_entries(df: DataFrame, entries: Sequence[str]) -> DataFrame:
    return df.selectExpr(f"inline({as_array(entries)})")


def _text_entry(kind: str, name: str, value: str) -> str:
    return f"struct('{kind}' AS kind, {name} AS name, string({value}) AS text_value, double(NULL) AS number_value)"


def _metric_entry(name: str, value: str) -> str:
    return f"struct('metric' AS kind, {name} AS name, string(NULL) AS text_value, double({value}) AS number_value)"
