"""Tests for feature scaling and k-means clustering."""

import os

import numpy as np
import pandas as pd
import pytest

from patronscope.functions.geometry import SCALED_FEATURE_COLUMNS, FEATURES
from patronscope.operators import grouped_kmeans, kmeans
from patronscope.operators.centres import Centres
from patronscope.operators.scaling import Scaler
from patronscope.operators.seeding import SeedingConfig
from patronscope.queries import segments_sql
from patronscope.queries.segments import saved_model_inertia
from patronscope.runtime import create_small_df
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, rows


def make_points_df(spark, coordinates):
    return create_small_df(
        spark,
        np.asarray(coordinates, dtype=float).tolist(),
        ", ".join(f"{c} double" for c in SCALED_FEATURE_COLUMNS),
    )


def load_current_points(data_dir):
    return brute_force.standardise_features(
        brute_force.load_current_customers(data_dir)
    )


def test_scaler_uses_population_stddev_and_maps_constant_column_to_zero(spark):
    customers_df = create_small_df(
        spark, [(value, 0.1) for value in (2, 4, 4, 6)], "visits int, rate double"
    )
    scaled_df = (
        Scaler.fit(customers_df, ["visits", "rate"])
        .transform(customers_df)
        .select("z_visits", "z_rate")
    )
    assert_same_rows(
        scaled_df, [(-(2**0.5), 0.0), (0.0, 0.0), (0.0, 0.0), (2**0.5, 0.0)]
    )


def test_fit_logs_non_convergence_at_max_iterations(spark, monkeypatch, caplog):
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    kmeans.fit_until_converged(
        make_points_df(spark, [[0, 0, 0], [1, 0, 0]]),
        [kmeans.KMeansInit(Centres.numbered([[9, 0, 0]]))],
    )
    assert "have not converged" in caplog.text


def test_fit_does_not_depend_on_row_order_or_partitioning(spark):
    points = np.random.default_rng(2).normal(size=(600, 3))
    first_fit, second_fit = (
        kmeans.fit_kmeans(make_points_df(spark, p).repartition(n))
        for p, n in ((points, 1), (points[::-1], 5))
    )
    assert first_fit.centres.coordinates == pytest.approx(
        second_fit.centres.coordinates
    )


def test_fit_finds_clusters_much_smaller_than_grid_cell(spark):
    rng = np.random.default_rng(3)
    blobs = [
        rng.normal(centre, 1, (100, 3)) * 1e-6 + 0.01
        for centre in ([0, 0, 0], [9, 0, 0], [0, 30, 0])
    ]
    points = np.vstack([*blobs, [[17, 17, 17]]])
    fit = kmeans.fit_kmeans(make_points_df(spark, points))
    assert sorted(fit.sizes) == [1, 100, 100, 100]


def test_too_few_distinct_points_fail_fit_and_truncate_elbow_curve(spark):
    points_df = make_points_df(
        spark, [[0.1, 0.1, 0.1]] * 50 + [[0.1, 0.1, 0.1001], [1, 1, 1]]
    )
    with pytest.raises(kmeans.TooFewPointsError):
        kmeans.fit_kmeans(points_df)
    assert [len(fit.centres) for fit in kmeans.fit_elbow_curve(points_df)] == [2, 3]


def test_fit_uses_only_selected_features(spark):
    points_df = make_points_df(spark, [[0, 9, 0], [1, -9, 0], [0, 9, 10], [1, -9, 12]])
    fit = kmeans.fit_kmeans(
        points_df, 2, SeedingConfig(starts=3, seed=1, axes=("z_monetary",))
    )
    assert fit.centres.coordinates.tolist() == [[0.0], [11.0]]


def test_empty_cluster_is_relocated_by_fit_but_not_by_warm_start(spark):
    points_df = make_points_df(spark, [[0, 0, 0], [1, 0, 0], [5, 0, 0]])
    centres = Centres.numbered([[0, 0, 0], [99, 0, 0]])
    assert kmeans.fit_until_converged(points_df, [kmeans.KMeansInit(centres)])[
        0
    ].centres.coordinates[:, 0].tolist() == [0.5, 5.0]
    assert kmeans.warm_start(points_df, centres).centres.coordinates[:, 0].tolist() == [
        2.0,
        99.0,
    ]


def test_grouped_fit_returns_all_clusters_when_initial_cluster_is_empty(
    spark, monkeypatch
):
    points_df = make_points_df(spark, [[0, 0, 0], [1, 0, 0], [5, 0, 0]]).selectExpr(
        "'a' AS shop", "*"
    )
    init_expr = (
        "struct(0 AS start_no, array(array(0D, 0D, 0D), array(99D, 0D, 0D)) AS centres)"
    )
    seeds_df = spark.sql(f"SELECT 'a' AS shop, array({init_expr}) AS starts")
    monkeypatch.setattr(grouped_kmeans, "starting_centres", lambda *_: seeds_df)
    assert rows(grouped_kmeans.fit_per_group(points_df, ["shop"], 2)) == [
        ("a", 0, 0.5, 0, 0),
        ("a", 1, 5, 0, 0),
    ]


def test_saved_model_inertia_is_unchanged_by_batching(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("patronscope.operators.centres.MODELS_PER_PASS", 3)
    assert_matches_sql(
        saved_model_inertia(spark, awkward_dir),
        awkward_dir,
        segments_sql.SAVED_MODEL_INERTIA,
    )
