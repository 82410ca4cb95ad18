"""Tests for Gaussian mixture models."""

import numpy as np
import pytest

from patronscope.functions.geometry import FEATURES
from patronscope.operators.mixture import Mixture
from patronscope.queries import segments
from patronscope.runtime import create_small_df
from tests import brute_force
from tests.support import assert_same_rows


def load_saved_mixture(data_dir):
    """Return the latest saved mixture's rows and components, plus current customers and their features in its scale."""
    latest_filter = "QUALIFY run_period = max(run_period) OVER () ORDER BY cluster_no"
    saved_model = brute_force.table(
        data_dir,
        f"FROM saved_mixtures JOIN saved_scalers USING (run_period) {latest_filter}",
    )
    components = [
        (row.weight, row.means, row.covariance.reshape(3, 3))
        for row in saved_model.itertuples()
    ]
    customers = brute_force.load_current_customers(data_dir)
    scaled_features = [
        (customers[name] - saved_model[f"{name}_mean"][0])
        / saved_model[f"{name}_scale"][0]
        for name in FEATURES
    ]
    return saved_model, components, customers, np.column_stack(scaled_features)


def test_saved_mixture_labels_every_customer(spark, data_dir):
    saved_model, components, customers, points = load_saved_mixture(data_dir)
    expected = [
        (
            customer_id,
            saved_model.run_period[0],
            saved_model.cluster_no[posteriors.argmax()],
            posteriors.max(),
            log_density,
        )
        for customer_id, posteriors, log_density in zip(
            customers.customer_id,
            *brute_force.compute_mixture_posteriors(points, components),
        )
    ]
    assert_same_rows(segments.assign_saved_mixture(spark, data_dir), expected)


def test_extreme_outlier_does_not_underflow_and_ties_resolve_to_lowest_cluster_id(
    spark,
):
    mixture = Mixture(
        (3, 7), np.array([0.5, 0.5]), np.zeros((2, 1)), np.ones((2, 1, 1)), ("x",)
    )
    (row,) = mixture.assign(create_small_df(spark, [(1000.0,)], "x double")).collect()
    assert (row.cluster_gmm, row.probabilities) == (3, [0.5, 0.5])
    assert row.log_density == pytest.approx(-500_000 - np.log(2 * np.pi) / 2, abs=1e-6)
