"""Tests for the four stability checks, their statuses, and the resulting reports and alerts."""

import json
from fractions import Fraction
from itertools import combinations, pairwise, permutations
from math import comb

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from patronscope.functions.geometry import SCALED_FEATURE_COLUMNS, FEATURES
from patronscope.functions.status import DEFAULT_THRESHOLDS, Thresholds, worst_status
from patronscope.operators.agreement import compare_labels, label_agreement
from patronscope.operators.alerts import ADVICE
from patronscope.operators.centres import Centres
from patronscope.operators.pairing import find_min_cost_matching
from patronscope.queries import stability, stability_sql
from patronscope.runtime import create_small_df
from patronscope.sources.history_store import HistoryStore
from patronscope.sources.report_files import REPORT_FIELDS, parse_reports
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    rows,
    run_sql,
    write_tables,
)


def find_optimal_matching(distances):
    """Find the matching with the minimum total distance by brute force, breaking ties lexicographically."""
    num_pairs = min(distances.shape)
    matchings = [
        list(zip(row_indices, col_indices))
        for row_indices in combinations(range(distances.shape[0]), num_pairs)
        for col_indices in permutations(range(distances.shape[1]), num_pairs)
    ]
    return dict(
        min(
            matchings,
            key=lambda pairs: (
                round(sum(distances[pair] for pair in pairs), 10),
                pairs,
            ),
        )
    )


def extract_signals(report):
    """Yield a (check, signal, value, status) tuple for each signal in the report."""
    yield "ari", "ari", report["ari"], report["ari_status"]
    yield "centroid_shift", "centroid_shift", report["centroid_shift_mean"], report[
        "centroid_shift_status"
    ]
    yield "silhouette", "silhouette", report["silhouette_drop"], report[
        "silhouette_status"
    ]
    for flag in report["flags"] or []:
        yield "profile_drift", f"cluster_{flag['cluster']}", flag["max_drift"], flag[
            "status"
        ]


def test_adjusted_rand_index_matches_known_values(spark):
    cases = {
        "renumbered": [1, 1, 0, 0],
        "split": [0, 0, 1, 2],
        "crossed": [0, 1, 0, 1],
        "unlabelled": [None] * 4,
    }
    input_rows = [
        (name, *pair)
        for name, labels in cases.items()
        for pair in zip([0, 0, 1, 1], labels)
    ]
    agreement_df = compare_labels(
        create_small_df(spark, input_rows, "name string, a int, b int"),
        "a",
        "b",
        ["name"],
    )
    expected = {"renumbered": 1.0, "split": 0.5714, "crossed": -0.5, "unlabelled": None}
    assert dict(agreement_df.select("name", "ari").collect()) == expected


def test_adjusted_rand_index_is_accurate_for_very_large_counts(spark):
    counts = np.array([[90, 7], [11, 130]], dtype=object) * 10**9 + 1
    cell_pairs, col_pairs, row_pairs = (
        sum(comb(n, 2) for n in sizes)
        for sizes in (counts.flat, counts.sum(axis=0), counts.sum(axis=1))
    )
    expected_index = Fraction(col_pairs * row_pairs, comb(counts.sum(), 2))
    cells = [
        ("all", first_label, second_label, count)
        for (first_label, second_label), count in np.ndenumerate(counts)
    ]
    contingency_df = create_small_df(
        spark, cells, "name string, first_label int, second_label int, customers bigint"
    )
    exact_ari = (cell_pairs - expected_index) / (
        Fraction(col_pairs + row_pairs, 2) - expected_index
    )
    assert label_agreement(contingency_df, ["name"]).first().ari == float(
        round(exact_ari, 4)
    )


@pytest.mark.parametrize(
    ("check", "values"),
    [
        ("ari", [0.80, 0.7999, 0.60, 0.5999]),
        ("centroid_shift", [0.4999, 0.5, 0.9999, 1.0]),
        ("silhouette_drop", [0.35 - 0.30, 0.55 - 0.50, 0.10, 0.61 - 0.50]),
        ("profile_drift", [0.1499, 0.15, 0.2999, 0.30]),
    ],
)
def test_statuses_at_threshold_boundaries(spark, check, values):
    metrics_df = create_small_df(
        spark, [(value,) for value in [*values, None]], "value double"
    )
    statuses = [
        row[0]
        for row in metrics_df.selectExpr(
            DEFAULT_THRESHOLDS.status(check, "value")
        ).collect()
    ]
    assert statuses == ["STABLE", "WARNING", "WARNING", "CRITICAL", None]


def test_thresholds_are_configurable_and_worst_status_ignores_nulls(spark):
    custom_expr = Thresholds(ari_warning=0.5).status("ari", "0.55D")
    worst_exprs = [
        worst_status(statuses)
        for statuses in (["'STABLE'", "NULL", "'WARNING'"], ["NULL", "NULL"])
    ]
    assert tuple(spark.range(1).selectExpr(custom_expr, *worst_exprs).first()) == (
        "STABLE",
        "WARNING",
        "UNKNOWN",
    )


def test_centroid_shift_pairs_by_cluster_id_and_rejects_mismatched_ids():
    previous = Centres.numbered([[0, 0, 0], [1, 1, 1]])
    current = Centres.numbered([[3, 4, 0], [1, 1, 1.5]])
    assert current.shifts_from(previous).tolist() == [5.0, 0.5]
    with pytest.raises(ValueError, match="cannot be paired"):
        current.shifts_from(Centres.numbered([[0, 0, 0]]))


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    arrays(
        float,
        array_shapes(min_dims=2, max_dims=2, max_side=5),
        elements=st.integers(0, 6),
    )
)
def test_min_cost_matching_equals_brute_force(distances):
    assert find_min_cost_matching(distances) == list(
        map(find_optimal_matching(distances).get, range(len(distances)))
    )


def test_matched_centroid_shift_uses_previous_run_scaler(spark, data_dir):
    models_pdf = brute_force.table(
        data_dir,
        "FROM saved_centroids JOIN saved_scalers USING (run_period) ORDER BY 1, 2",
    )
    mean_cols, scale_cols = (
        [f"{feature}_{suffix}" for feature in FEATURES] for suffix in ("mean", "scale")
    )
    expected = []
    for (previous_period, previous_pdf), (period, current_pdf) in pairwise(
        models_pdf.groupby("run_period")
    ):
        unscaled = (
            current_pdf[list(SCALED_FEATURE_COLUMNS)].to_numpy()
            * current_pdf[scale_cols].to_numpy()
            + current_pdf[mean_cols].to_numpy()
        )
        rescaled = (unscaled - previous_pdf[mean_cols].to_numpy()[0]) / previous_pdf[
            scale_cols
        ].to_numpy()[0]
        distances = brute_force.pairwise_distances(
            rescaled, previous_pdf[list(SCALED_FEATURE_COLUMNS)].to_numpy()
        )
        pairs = find_optimal_matching(distances)
        mean_shift = round(np.mean([distances[pair] for pair in pairs.items()]), 4)
        status = ["STABLE", "WARNING", "CRITICAL"][np.digitize(mean_shift, [0.5, 1.0])]
        matches = {
            i: (previous_pdf.cluster_no.iloc[j], distances[i, j].round(4))
            for i, j in pairs.items()
        }
        for i, cluster_no in enumerate(current_pdf.cluster_no):
            expected.append(
                (
                    period,
                    cluster_no,
                    previous_period,
                    *matches.get(i, (None, None)),
                    mean_shift,
                    status,
                )
            )
    assert_same_rows(stability.centroid_shift_matched(spark, data_dir), expected)


def test_backfill_joins_all_checks_and_is_idempotent(spark, data_dir, tmp_path):
    stability.stability_backfill(spark, data_dir, str(tmp_path))
    backfill_df = stability.stability_backfill(spark, data_dir, str(tmp_path))
    expected_sql = f"""
        SELECT run_period, reference_period, common_customers, ari, centroid_shift_mean, max_drift,
               labels.status AS ari_status, nullif(centres.status, 'MISMATCH') AS centroid_shift_status, profile_status
        FROM ({stability_sql.AGREEMENT_BETWEEN_RUNS}) labels
        LEFT JOIN ({stability_sql.CENTROID_SHIFT}) centres USING (run_period, reference_period)
        LEFT JOIN (SELECT run_period, model, max(max_drift) AS max_drift, max_by(status, max_drift) AS profile_status
                   FROM ({stability_sql.PROFILE_DRIFT}) GROUP BY ALL) USING (run_period, model)
        WHERE model = 'kmeans'"""
    approx_cols = [
        "silhouette_previous",
        "silhouette_current",
        "silhouette_status",
        "overall_status",
    ]
    assert_matches_sql(backfill_df.drop(*approx_cols), data_dir, expected_sql)

    silhouettes = {
        period: brute_force.silhouette_samples(
            brute_force.standardise_features(run_pdf), run_pdf.cluster_kmeans
        ).mean()
        for period, run_pdf in brute_force.table(
            data_dir, "FROM segment_snapshots"
        ).groupby("run_period")
        if run_pdf.cluster_kmeans.nunique() > 1
    }
    reports = backfill_df.collect()
    for report in reports:
        expected_scores = silhouettes.get(report.reference_period), silhouettes.get(
            report.run_period
        )
        assert (report.silhouette_previous, report.silhouette_current) == pytest.approx(
            expected_scores, abs=0.005
        )
        assert (report.silhouette_status is None) == (None in expected_scores)
        statuses_by_severity = [
            status
            for status in ("CRITICAL", "WARNING", "STABLE")
            if status in report[:-1]
        ]
        assert report.overall_status == [*statuses_by_severity, "UNKNOWN"][0]
    assert len(list(tmp_path.glob("reports/*/*.json"))) == len(reports)
    assert HistoryStore(spark, f"{tmp_path}/history").read().count() == len(reports)


def test_reports_round_trip_through_json(spark, data_dir, tmp_path):
    reports_df = stability.stability_reports(spark, data_dir, str(tmp_path))
    files_df = create_small_df(
        spark,
        [(path.read_text(),) for path in tmp_path.glob("reports/*/*")],
        "body string",
    )
    assert_same_rows(
        parse_reports(files_df).select(*REPORT_FIELDS),
        reports_df.select(*REPORT_FIELDS),
    )


def test_retry_overwrites_report_for_same_period(spark, tmp_path):
    for attempt, drift in enumerate([0.5, -0.2]):
        check_result = (
            attempt,
            "main",
            "2024-10-07 manual",
            0.9,
            0.1,
            0.2,
            None,
            0.4,
            [(3, 0.01, None, drift)],
        )
        data_dir = write_tables(tmp_path / str(attempt), check_results=[check_result])
        stability.stability_reports(spark, data_dir, str(tmp_path / "out put"))

    (path,) = tmp_path.glob("out put/reports/environment=main/*")
    assert path.name == "stability_report_2024-10-07_manual.json"
    assert json.loads(path.read_text())["cluster_profile_flags"] == {
        "3": {"max_drift": 0.2, "status": "WARNING"}
    }


def test_malformed_reports_are_quarantined_with_file_names(spark, tmp_path):
    bodies = [
        "{}",
        "{",
        '{"ari": NaN}',
        '{"ari": 0.5,}',
        '{"ari": 01}',
        '{}, {"last": true}]',
    ]
    files = [
        (report_id, "main", f"{report_id}.json", body)
        for report_id, body in enumerate(bodies)
    ]
    stability.load_report_files(
        spark, write_tables(tmp_path, report_files=files), str(tmp_path)
    )
    assert rows(spark.read.parquet(f"{tmp_path}/unreadable_reports")) == files[1:]


def test_alerts_match_stored_statuses_without_duplicates_on_rerun(
    spark, data_dir, tmp_path
):
    expected = [
        (
            report["report_id"],
            signal,
            report["environment"],
            report["run_period"],
            value,
            status,
        )
        + (report["overall_status"] or "UNKNOWN", ADVICE[check][status])
        for report in run_sql(data_dir, stability_sql.PARSED_REPORTS).to_pylist()
        for check, signal, value, status in extract_signals(report)
        if status in ("WARNING", "CRITICAL")
    ]
    stability.degradation_alerts(spark, data_dir, str(tmp_path))
    assert_same_rows(
        stability.degradation_alerts(spark, data_dir, str(tmp_path)), expected
    )


def test_scorecard_lists_every_signal_with_advice(spark, data_dir):
    reports = run_sql(data_dir, stability_sql.EVALUATED_CHECKS).to_pylist()
    for flag in (flag for report in reports for flag in report["flags"] or []):
        drift = flag["max_drift"]
        flag["status"] = (
            None
            if drift is None
            else ["STABLE", "WARNING", "CRITICAL"][np.digitize(drift, [0.15, 0.3])]
        )
    expected = [
        (
            r["environment"],
            r["run_period"],
            signal,
            value,
            status,
            r["overall_status"],
            ADVICE[check].get(status),
        )
        for r in reports
        for check, signal, value, status in extract_signals(r)
    ]
    assert_same_rows(stability.stability_scorecard(spark, data_dir), expected)


def test_run_record_logging_is_idempotent(spark, awkward_dir, tmp_path):
    stability.stability_run_record(spark, awkward_dir, str(tmp_path))
    rerun_df = stability.stability_run_record(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_df, awkward_dir, stability_sql.STABILITY_RUN_RECORDS)


def test_corrected_report_removes_stale_alerts_and_metrics(spark, tmp_path):
    critical_body = json.dumps({"ari": 0.1, "ari_status": "CRITICAL"})
    batches = [
        [(1, critical_body), (2, critical_body), (3, critical_body)],
        [(1, json.dumps({"ari_status": "STABLE"})), (2, "{")],
    ]
    for batch_id, reports in enumerate(batches):
        files = [
            (report_id, "main", f"{report_id}.json", body)
            for report_id, body in reports
        ]
        data_dir = write_tables(tmp_path / str(batch_id), report_files=files)
        alerts_df = stability.degradation_alerts(spark, data_dir, str(tmp_path))
        records_df = stability.stability_run_record(spark, data_dir, str(tmp_path))
    assert (
        rows(alerts_df.select("report_id"))
        == rows(records_df.filter("kind = 'metric'").select("report_id"))
        == [(3,)]
    )


def test_report_paths_do_not_collide_for_similar_or_long_keys(spark, tmp_path):
    keys = [
        ("main", "2024-10-07 manual"),
        ("main", "2024-10-07_manual"),
        *[("店" * n, "p" * 300) for n in (28, 29)],
    ]
    check_results = [
        (i, *key, 0.7, 0.1, 0.2, None, 0.4, None) for i, key in enumerate(keys)
    ]
    stability.stability_reports(
        spark, write_tables(tmp_path, check_results=check_results), str(tmp_path)
    )
    written_periods = [
        json.loads(path.read_text())["run_period"]
        for path in tmp_path.glob("reports/*/*.json")
    ]
    assert sorted(written_periods) == [period for _, period in keys]
    assert (
        tmp_path / "reports/environment=main/stability_report_2024-10-07_manual.json"
    ).exists()
