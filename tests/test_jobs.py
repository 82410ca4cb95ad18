"""End-to-end tests for the training, monitoring and retraining jobs."""

import json
from datetime import date
from itertools import permutations

import numpy as np
import pytest

from patronscope.functions.geometry import (
    SCALED_FEATURE_COLUMNS,
    FEATURES,
    UnknownFeatureError,
)
from patronscope.operators.centres import Centres
from patronscope.plans.incremental import FeatureState
from patronscope.plans.monitoring import ReferenceMismatchError, StabilityJob
from patronscope.plans.retraining import retrain_if_degraded
from patronscope.plans.segmenting import fit_model
from patronscope.plans.training import TrainingJob
from patronscope.queries import ingest_sql, inputs_sql, jobs, rfm_sql, segments_sql
from patronscope.queries.inputs import load_customers, load_raw_lines, raw_source
from patronscope.sources import references
from patronscope.sources.history_store import HistoryStore
from patronscope.sources.models import Model
from patronscope.sources.references import ReferenceStore, Segmentation
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    rows,
    run_sql,
    stopping_at,
)

MONDAY = date(2025, 1, 6)
NEXT_MONDAY = date(2025, 1, 13)


def read_parquet(spark, path):
    return spark.read.parquet(str(path))


def load_latest_archived_run(data_dir, *tables):
    """Return the customers and centroids of the latest run present in ``segment_snapshots`` and all given tables."""
    periods_sql = " INTERSECT ".join(
        f"SELECT run_period FROM {table}" for table in ("segment_snapshots", *tables)
    )
    latest_filter = (
        f"WHERE run_period = (SELECT max(run_period) FROM ({periods_sql})) ORDER BY 2"
    )
    return [
        brute_force.table(data_dir, f"FROM {table} {latest_filter}")
        for table in ("segment_snapshots", "saved_centroids")
    ]


def compute_label_agreement(reference, current):
    joined = reference.merge(current, on="customer_id")
    return len(joined), brute_force.adjusted_rand_index(
        joined.cluster_kmeans_x, joined.cluster_kmeans_y
    )


def compute_max_relative_drifts(reference, current):
    reference_means, current_means = (
        pdf.groupby("cluster_kmeans")[list(FEATURES)].mean().round(2)
        for pdf in (reference, current)
    )
    return (
        ((current_means - reference_means) / (reference_means.abs() + 1e-9))
        .abs()
        .max(axis=1)
    )


def assign_and_validate_clusters(clusters, customers):
    """Return the customers labelled by nearest centroid, after checking clustering quality and cluster sizes."""
    points = brute_force.standardise_features(customers)
    labels = brute_force.nearest(
        points, clusters[list(SCALED_FEATURE_COLUMNS)].to_numpy()
    )
    brute_force.assert_good_kmeans(points, labels)
    assert list(clusters.customers) == list(np.bincount(labels))
    return customers.assign(cluster_kmeans=labels)


def test_training_rerun_overwrites_outputs_for_same_date(spark, awkward_dir, tmp_path):
    for num_clusters in (4, 3):
        export_df = TrainingJob(
            spark, [raw_source(awkward_dir)], MONDAY, str(tmp_path), num_clusters
        ).run()
    assert export_df.count() == len(brute_force.load_current_customers(awkward_dir))
    assert rows(export_df.select("cluster_kmeans").distinct()) == [(0,), (1,), (2,)]
    assert rows(
        read_parquet(spark, tmp_path / "run_log")
        .where("name = 'n_clusters'")
        .select("text_value")
    ) == [("3",)]
    assert (
        len(ReferenceStore(spark, f"{tmp_path}/reference").current().model.centres) == 3
    )


def test_weekly_run_compares_to_archive_and_resumes_after_interruption(
    spark, data_dir, tmp_path, caplog
):
    run_dir = tmp_path / "stability" / "2025-01-06"
    with stopping_at(StabilityJob, "raise_alerts"):
        jobs.weekly_stability_run(spark, data_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(run_dir / "current") | get_file_mtimes(
        tmp_path / "history"
    )
    clusters = (
        jobs.weekly_stability_run(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("cluster_no")
    )
    assert (
        get_file_mtimes(run_dir / "current") | get_file_mtimes(tmp_path / "history")
        == mtimes_before
    )

    report = clusters.iloc[0]
    current = assign_and_validate_clusters(
        clusters, brute_force.load_current_customers(data_dir)
    )
    reference, centres = load_latest_archived_run(data_dir, "saved_centroids")
    shifts = np.linalg.norm(
        clusters[list(SCALED_FEATURE_COLUMNS)].to_numpy()
        - centres[list(SCALED_FEATURE_COLUMNS)].to_numpy(),
        axis=1,
    )
    exact_silhouette = brute_force.silhouette_samples(
        brute_force.standardise_features(current), current.cluster_kmeans
    ).mean()
    history_sql = "FROM stability_history WHERE environment = 'main' AND run_period <> '2025-01-06' ORDER BY entry_id"
    history = brute_force.table(data_dir, history_sql)
    assert report.reference_period == centres.run_period[0]
    assert (report.common_customers, report.ari) == compute_label_agreement(
        reference, current
    )
    assert ("too few to trust" in caplog.text) == (report.common_customers < 50)
    assert (report.centroid_shift_mean, report.centroid_shift_max) == (
        shifts.mean().round(4),
        shifts.max().round(4),
    )
    assert list(clusters.max_drift) == pytest.approx(
        list(compute_max_relative_drifts(reference, current)), rel=1e-3, abs=1e-4
    )
    assert report.silhouette_current == pytest.approx(exact_silhouette, abs=0.005)
    assert (
        report.silhouette_previous
        == history.silhouette_current.fillna(report.silhouette_current).iloc[-1]
    )

    saved_report = json.loads(
        (
            tmp_path / "reports/environment=main/stability_report_2025-01-06.json"
        ).read_text()
    )
    statuses = [
        report.ari_status,
        report.centroid_shift_status,
        report.silhouette_status,
        *clusters.profile_status,
    ]
    num_entries = HistoryStore(spark, f"{tmp_path}/history").read().count()
    assert (saved_report["ari"], saved_report["overall_status"]) == (
        report.ari,
        report.overall_status,
    )
    assert (
        num_entries
        == history.run_period.nunique() + 1
        == read_parquet(spark, run_dir / "trend").where("panel = 'ari'").count()
    )
    assert read_parquet(spark, run_dir / "alerts").count() == len(
        statuses
    ) - statuses.count("STABLE")
    assert read_parquet(spark, run_dir / "profile_drift").count() == 4
    assert (
        read_parquet(spark, tmp_path / "run_log")
        .where("name = 'ari'")
        .first()
        .number_value
        == report.ari
    )
    assert not (tmp_path / "reference").exists()


def test_first_run_ignores_incomplete_reference_and_rerun_does_not_republish(
    spark, data_dir, tmp_path
):
    (tmp_path / "reference" / "2025-02-01_v0001" / "centres").mkdir(parents=True)
    first_run = (
        jobs.stability_first_run(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("cluster_no")
    )
    customers = assign_and_validate_clusters(
        first_run, brute_force.load_current_customers(data_dir)
    )
    assert not first_run.reference_available.any() and set(
        first_run.reference_period
    ) == {"2025-01-06"}
    assert set(first_run.common_customers) == {len(customers)} and set(
        first_run.ari
    ) == {1.0}
    assert not first_run[
        ["centroid_shift_mean", "centroid_shift_max", "max_drift", "silhouette_drop"]
    ].any(axis=None)
    assert (first_run.filter(like="status") == "STABLE").all(axis=None)
    assert not (tmp_path / "stability" / "2025-01-06" / "trend").exists()

    reference_mtimes = get_file_mtimes(tmp_path / "reference")
    rerun_df = jobs.stability_first_run(spark, data_dir, str(tmp_path))
    assert_same_rows(
        rerun_df, first_run.assign(reference_available=True).itertuples(index=False)
    )
    assert get_file_mtimes(tmp_path / "reference") == reference_mtimes
    assert HistoryStore(spark, f"{tmp_path}/history").read().count() == 1


def test_uniform_spend_increase_shifts_centroids_only_with_frozen_scale(
    spark, sample_dir, tmp_path
):
    customers_df = load_customers(spark, sample_dir)
    low_spend_df = customers_df.withColumn("monetary", customers_df.monetary / 8)
    model = fit_model(low_spend_df, "2024-12-01")
    ReferenceStore(spark, f"{tmp_path}/reference").publish(
        Segmentation(model, model.label(low_spend_df))
    )

    sources = [raw_source(sample_dir)]
    refitted = StabilityJob(spark, sources, MONDAY, str(tmp_path)).run().first()
    frozen = (
        StabilityJob(spark, sources, NEXT_MONDAY, str(tmp_path), frozen_scale=True)
        .run()
        .first()
    )
    assert (refitted.centroid_shift_mean, refitted.ari, refitted.profile_status) == (
        0.0,
        1.0,
        "CRITICAL",
    )
    assert (frozen.centroid_shift_status, frozen.silhouette_previous) == (
        "CRITICAL",
        refitted.silhouette_current,
    )


def test_window_filters_customers_and_unlabelled_reference_skips_ari_and_drift(
    spark, sample_dir, tmp_path
):
    reference = Segmentation(
        Model("2024-12-01", centres=Centres.numbered(np.eye(4, 3))), spark.range(0)
    )
    job = StabilityJob(
        spark,
        [raw_source(sample_dir)],
        MONDAY,
        str(tmp_path),
        window_start=date(2024, 10, 1),
        reference=reference,
    )
    clusters = job.run().toPandas()
    assert clusters.customers.sum() == len(run_sql(sample_dir, rfm_sql.WINDOW_SCORES))
    assert (
        clusters[["ari", "ari_status", "max_drift", "profile_status"]]
        .isna()
        .all(axis=None)
    )


def test_interrupted_run_restarts_after_new_reference_is_published(
    spark, sample_dir, tmp_path
):
    def publish_reference(df, period):
        model = fit_model(df, period)
        ReferenceStore(spark, f"{tmp_path}/reference").publish(
            Segmentation(model, model.label(df))
        )

    customers_df = load_customers(spark, sample_dir)
    publish_reference(customers_df.where("recency > 30"), "2024-12-01")
    with stopping_at(StabilityJob, "check_silhouette"):
        StabilityJob(spark, [raw_source(sample_dir)], MONDAY, str(tmp_path)).run()
    publish_reference(customers_df, "2025-01-01")
    report = (
        StabilityJob(spark, [raw_source(sample_dir)], MONDAY, str(tmp_path))
        .run()
        .first()
    )
    assert (report.reference_period, report.ari, report.centroid_shift_max) == (
        "2025-01-01",
        1.0,
        0.0,
    )


def test_reference_cluster_count_mismatch_raises(spark, sample_dir):
    with pytest.raises(ReferenceMismatchError, match="this run has 3"):
        jobs.weekly_stability_run(spark, sample_dir, clusters=3)


def test_monitoring_metrics_after_training_match_returned_labels(
    spark, data_dir, tmp_path
):
    result_df = jobs.train_then_monitor(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        result_df.select("customer_id", *FEATURES), data_dir, rfm_sql.FEATURES
    )
    actual = result_df.toPandas().sort_values("customer_id")
    pre_cutoff_sql = inputs_sql.features(
        f"FROM ({inputs_sql.PURCHASES}) WHERE invoice_ts < '2024-12-01'"
    )
    reference = brute_force.table(data_dir, f"{pre_cutoff_sql} ORDER BY customer_id")
    assert list(reference.customer_id) == list(
        actual.dropna(subset="reference_cluster").customer_id
    )

    reference["cluster_kmeans"] = (
        actual.reference_cluster.dropna().astype(int).to_numpy()
    )
    current = actual.rename(columns={"current_cluster": "cluster_kmeans"})
    means = []
    for pdf in (reference, current):
        brute_force.assert_good_kmeans(
            brute_force.standardise_features(pdf), pdf.cluster_kmeans
        )
        means.append(
            brute_force.cluster_means(
                brute_force.standardise_features(pdf), pdf.cluster_kmeans.to_numpy()
            )
        )
    report = actual.iloc[0]
    assert report.ari == compute_label_agreement(reference, current)[1]
    assert report.centroid_shift_mean == pytest.approx(
        np.linalg.norm(means[1] - means[0], axis=1).mean(), abs=0.01
    )
    assert report.max_drift == pytest.approx(
        compute_max_relative_drifts(reference, current).max(), rel=1e-3, abs=1e-4
    )
    assert (
        HistoryStore(spark, f"{tmp_path}/history").read().first().overall_status
        == report.overall_status
    )


def test_retrains_only_when_ari_is_below_threshold(spark, data_dir, tmp_path):
    result_df = jobs.retrain_on_degradation(spark, data_dir, str(tmp_path))
    actual = result_df.toPandas().sort_values("customer_id")
    customers = brute_force.load_current_customers(data_dir)
    brute_force.assert_good_kmeans(
        brute_force.standardise_features(customers), actual.fresh_cluster
    )

    reference, _ = load_latest_archived_run(
        data_dir, "saved_centroids", "saved_scalers"
    )
    saved_model_sql = f"FROM saved_centroids JOIN saved_scalers USING (run_period) WHERE run_period = '{reference.run_period[0]}'"
    labels_sql = segments_sql.with_nearest_centre(
        inputs_sql.CUSTOMERS, models=saved_model_sql
    )
    sql = f"SELECT customer_id, cluster_kmeans AS saved_cluster FROM ({labels_sql})"
    assert_matches_sql(result_df.select("customer_id", "saved_cluster"), data_dir, sql)

    _, ari = compute_label_agreement(
        reference, actual.rename(columns={"fresh_cluster": "cluster_kmeans"})
    )
    expected_period = "2025-01-06" if ari < 0.6 else reference.run_period[0]
    assert rows(result_df.select("ari", "retrained", "model_period").distinct()) == [
        (ari, ari < 0.6, expected_period)
    ]
    assert actual.cluster_no.equals(
        actual.fresh_cluster if ari < 0.6 else actual.saved_cluster
    )
    assert len(ReferenceStore(spark, f"{tmp_path}/reference").versions()) == (ari < 0.6)


def test_retraining_keeps_stable_model_and_prior_versions_and_recovers_from_interruption(
    spark, sample_dir, tmp_path
):
    customers_df = load_customers(spark, sample_dir)
    store = ReferenceStore(spark, f"{tmp_path}/reference")
    first_run = retrain_if_degraded(customers_df, MONDAY, str(tmp_path)).first()
    second_run = retrain_if_degraded(customers_df, NEXT_MONDAY, str(tmp_path)).first()
    assert (first_run.ari, first_run.saved_cluster, first_run.retrained) == (
        None,
        None,
        True,
    )
    assert (second_run.ari, second_run.retrained, second_run.model_period) == (
        1.0,
        False,
        "2025-01-06",
    )

    drifted_df = customers_df.selectExpr(
        "customer_id", *[f"hash(customer_id, '{name}') AS {name}" for name in FEATURES]
    )
    with stopping_at(references, "write_marker"):
        retrain_if_degraded(drifted_df, NEXT_MONDAY, str(tmp_path))
    assert store.current().model.period == "2025-01-06"
    for _ in range(2):
        retrain_if_degraded(drifted_df, NEXT_MONDAY, str(tmp_path))
    assert store.versions() == sorted(
        path.name for path in tmp_path.glob("reference/*")
    )
    assert [store.load(version).model.period for version in store.versions()] == [
        "2025-01-06",
        "2025-01-13",
    ]


def test_builds_cluster_profiles_directly_from_csv_files(spark, data_dir):
    purchases_sql = (
        f"WITH transactions_raw AS ({ingest_sql.LOADED_RECORDS}) {inputs_sql.PURCHASES}"
    )
    customers = brute_force.table(
        data_dir,
        inputs_sql.features(purchases_sql, reference_time="2025-03-01 00:00:00"),
    )
    clusters = (
        jobs.segment_csv_files(spark, data_dir).toPandas().sort_values("cluster_no")
    )
    means = (
        assign_and_validate_clusters(clusters, customers)
        .groupby("cluster_kmeans")[list(FEATURES)]
        .mean()
    )
    assert clusters.filter(like="_mean").to_numpy() == pytest.approx(
        means.to_numpy(), abs=0.005001
    )
    assert set(clusters.total_customers) == {len(customers)}


def test_training_run_record_matches_data_and_saved_models(spark, data_dir, tmp_path):
    record_df = jobs.training_run_record(spark, data_dir, str(tmp_path))
    customers = Segmentation.load(
        spark, f"{tmp_path}/trials/2025-01-01"
    ).customers.toPandas()
    (summary,) = run_sql(data_dir, ingest_sql.DATA_SUMMARY).to_pylist()
    (statistics,) = run_sql(data_dir, rfm_sql.DIAGNOSTICS).to_pylist()

    tags = {"run_period": "2025-01-01", "stage": "training", "model_type": "KMeans+GMM"}
    parameters = {
        "n_clusters": 4,
        "kmeans_random_state": 42,
        "kmeans_n_init": 10,
        "kmeans_centroids_shape": (4, 3),
    }
    parameters |= {f"data_{name}": value for name, value in summary.items()}
    metrics = {f"rfm_{name}": value for name, value in statistics.items()}
    for (cluster, feature), mean in (
        customers.groupby("cluster_kmeans")[list(FEATURES)].mean().stack().items()
    ):
        metrics[f"cluster_{cluster}_{feature}_mean"] = pytest.approx(mean, abs=0.005001)
    for model in ("kmeans", "gmm"):
        exact_silhouette = brute_force.silhouette_samples(
            brute_force.standardise_features(customers), customers[f"cluster_{model}"]
        ).mean()
        metrics[f"{model}_silhouette"] = pytest.approx(exact_silhouette, abs=0.005)

    assert rows(record_df) == [
        *[("metric", name, None, metrics[name]) for name in sorted(metrics)],
        *[("param", name, str(parameters[name]), None) for name in sorted(parameters)],
        *[("tag", name, tags[name], None) for name in sorted(tags)],
    ]


def test_frozen_scale_uses_saved_scaler_and_writes_centroid_shifts(
    spark, data_dir, tmp_path
):
    clusters = (
        jobs.stability_frozen_scale(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("cluster_no")
    )
    _, saved_centres = load_latest_archived_run(
        data_dir, "saved_centroids", "saved_scalers"
    )
    scaler = brute_force.table(
        data_dir,
        f"FROM saved_scalers WHERE run_period = '{saved_centres.run_period[0]}'",
    )
    features = brute_force.load_current_customers(data_dir)[list(FEATURES)].to_numpy()
    points = (features - scaler.filter(like="_mean").to_numpy()) / scaler.filter(
        like="_scale"
    ).to_numpy()
    labels = brute_force.nearest(
        points, clusters[list(SCALED_FEATURE_COLUMNS)].to_numpy()
    )
    brute_force.assert_good_kmeans(points, labels)
    assert list(clusters.customers) == list(np.bincount(labels))
    assert clusters.silhouette_current[0] == pytest.approx(
        brute_force.silhouette_samples(points, labels).mean(), abs=0.005
    )

    distances = brute_force.pairwise_distances(
        clusters[list(SCALED_FEATURE_COLUMNS)].to_numpy(),
        saved_centres[list(SCALED_FEATURE_COLUMNS)].to_numpy(),
    )
    assert distances.trace() == pytest.approx(
        min(distances[range(4), order].sum() for order in permutations(range(4)))
    )
    assert list(clusters["shift"]) == list(distances.diagonal().round(4))
    assert rows(
        read_parquet(spark, tmp_path / "stability/2025-01-06/centre_shifts")
    ) == list(enumerate(clusters["shift"]))


def test_weekly_job_accepts_precomputed_features(spark, sample_dir, tmp_path):
    state = FeatureState(spark, f"{tmp_path}/state")
    state.open(load_raw_lines(spark, sample_dir))
    clusters_df = StabilityJob(
        spark, [], MONDAY, str(tmp_path), customers=state.features()
    ).run()
    assign_and_validate_clusters(
        clusters_df.toPandas().sort_values("cluster_no"),
        brute_force.load_current_customers(sample_dir),
    )


def test_training_uses_only_selected_features(spark, data_dir, tmp_path):
    result_df = jobs.chosen_feature_training(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        result_df.select("customer_id", *FEATURES), data_dir, rfm_sql.FEATURES
    )
    actual = result_df.toPandas()
    points = brute_force.standardise_features(actual)[:, [0, 2]]
    assert actual.filter(like="z_").to_numpy() == pytest.approx(points)
    brute_force.assert_good_kmeans(points, actual.cluster_kmeans)
    assert list(actual.cluster_gmm) == list(
        np.stack(actual.probabilities).argmax(axis=1)
    )
    for model in ("kmeans", "gmm"):
        exact_silhouette = brute_force.silhouette_samples(
            points, actual[f"cluster_{model}"]
        ).mean()
        assert actual[f"{model}_silhouette"][0] == pytest.approx(
            exact_silhouette, abs=0.005
        )
    assert np.hypot(actual.pc1, actual.pc2).to_numpy() == pytest.approx(
        np.linalg.norm(points, axis=1)
    )
    assert [actual.pc1_share[0], actual.pc2_share[0]] == pytest.approx(
        list(actual[["pc1", "pc2"]].var(ddof=0) / 2)
    )

    saved_model = Segmentation.load(spark, f"{tmp_path}/trials/2025-01-01").model
    relabelled_df = saved_model.label(
        result_df.select("customer_id", "recency", "monetary")
    )
    assert_same_rows(relabelled_df, result_df.select(*relabelled_df.columns))
    assert (
        read_parquet(spark, tmp_path / "run_log")
        .where("name = 'kmeans_centroids_shape'")
        .first()
        .text_value
        == "(4, 2)"
    )
    with pytest.raises(UnknownFeatureError, match="colour"):
        jobs.chosen_feature_training(spark, data_dir, features=["recency", "colour"])


def test_quarter_replay_compares_each_weekly_run_to_latest_training_run(
    spark, data_dir, tmp_path
):
    with stopping_at(HistoryStore, "record"):
        jobs.schedule_replay(spark, data_dir, str(tmp_path))
    actual = (
        jobs.schedule_replay(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values(["run_period", "cluster_no"])
    )
    assert len(actual) == 64

    previous_silhouette = None
    for period, clusters in actual.groupby("run_period"):
        run = clusters.iloc[0]
        cutoff = f"{period} {'00' if run.stage == 'training' else '06'}:00:00"
        pre_cutoff_sql = inputs_sql.features(
            f"FROM ({inputs_sql.PURCHASES}) WHERE invoice_ts < '{cutoff}'"
        )
        customers = assign_and_validate_clusters(
            clusters, brute_force.table(data_dir, pre_cutoff_sql)
        )
        assert run.total_customers == len(customers) and (
            run.stage == "training"
        ) == period.endswith("-01")
        if run.stage == "training":
            assert clusters.loc[:, "reference_period":].isna().all(axis=None)
            reference_period = period
            reference = customers
            centres = clusters[list(SCALED_FEATURE_COLUMNS)].to_numpy()
            continue
        shifts = np.linalg.norm(
            clusters[list(SCALED_FEATURE_COLUMNS)].to_numpy() - centres, axis=1
        )
        exact_silhouette = brute_force.silhouette_samples(
            brute_force.standardise_features(customers), customers.cluster_kmeans
        ).mean()
        assert run.reference_period == reference_period
        assert (run.common_customers, run.ari) == compute_label_agreement(
            reference, customers
        )
        assert (run.centroid_shift_mean, run.centroid_shift_max) == (
            shifts.mean().round(4),
            shifts.max().round(4),
        )
        drifts = compute_max_relative_drifts(reference, customers)
        assert list(clusters.max_drift) == pytest.approx(
            list(drifts), rel=1e-3, abs=1e-4
        )
        assert run.silhouette_current == pytest.approx(exact_silhouette, abs=0.005)
        assert run.silhouette_previous == (
            previous_silhouette or run.silhouette_current
        )
        previous_silhouette = run.silhouette_current

    assert sorted(path.name for path in tmp_path.glob("reference/*")) == [
        f"2024-{m}-01_v0001" for m in (10, 11, 12)
    ]
    assert HistoryStore(spark, f"{tmp_path}/history").read().count() == 13
    assert len(list(tmp_path.glob("reports/*/*.json"))) == 13
