"""Segment customers by their features, and build ad hoc cluster profiles directly from source files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import replace
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from patronscope.functions.dates import DATE_FORMATS
from patronscope.functions.geometry import (
    SCALED_FEATURE_COLUMNS,
    FEATURES,
    SQUARED_DISTANCE_EPSILON,
    resolve_features,
)
from patronscope.operators.centres import Centres
from patronscope.operators.cleaning import aggregate_purchases_between
from patronscope.operators.kmeans import (
    DEFAULT_NUM_CLUSTERS,
    ELBOW_RANGE,
    KMeansFit,
    fit_elbow_curve,
    fit_kmeans,
    assign_nearest_per_init,
)
from patronscope.operators.matrices import pairwise_squared_distances
from patronscope.operators.mixture import MixtureFit, fit_mixture
from patronscope.operators.pairing import find_min_cost_matching
from patronscope.operators.profiles import build_cluster_profiles
from patronscope.operators.rfm import compute_customer_features
from patronscope.operators.scaling import Scaler
from patronscope.operators.seeding import SeedingConfig
from patronscope.operators.silhouette import estimate_silhouette, model_silhouettes
from patronscope.runtime import cached, create_small_df
from patronscope.sources.csv_files import get_valid_records
from patronscope.sources.models import Model, centres_to_df
from patronscope.sources.references import Segmentation
from patronscope.sources.tables import save_table
from patronscope.sources.transactions import Source, read_sources

log = logging.getLogger(__name__)

_AXIS_FIELDS = ", ".join(f"{axis} double" for axis in SCALED_FEATURE_COLUMNS)
CLUSTER_SCHEMA = f"cluster_no int, {_AXIS_FIELDS}, customers bigint, inertia double"
COMPONENT_SCHEMA = (
    f"cluster_no int, weight double, {_AXIS_FIELDS}, {', '.join(f'var_{name} double' for name in FEATURES)}, "
    "mean_log_density double, rounds int"
)


def load_customer_features(
    spark: SparkSession,
    sources: Sequence[Source],
    reference_time: date | None = None,
    since: date | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Read the sources and compute customer features, optionally using only purchases ``since`` a date."""
    purchases = aggregate_purchases_between(
        get_valid_records(read_sources(spark, sources)),
        since,
        date_formats=date_formats,
    )
    return compute_customer_features(purchases, reference_time)


def cache_scaled_points(
    customers: DataFrame, scaler: Scaler
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that caches only the scaled feature columns for iterative fitting."""
    return cached(scaler.transform(customers).select(*scaler.axes))


def fit_model(
    customers: DataFrame,
    period: str | None = None,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    *,
    features: Sequence[str] = FEATURES,
    scaler: Scaler | None = None,
    with_mixture: bool = False,
) -> Model:
    """Fit a scaler on ``features`` unless given, then k-means and optionally a GMM initialised from its centres."""
    scaler = scaler or Scaler.fit(customers, resolve_features(features))
    with cache_scaled_points(customers, scaler) as points:
        centres = fit_kmeans(points, clusters, SeedingConfig(axes=scaler.axes)).centres
        return Model(
            period,
            scaler,
            centres,
            fit_mixture(points, centres).mixture if with_mixture else None,
        )


def save_with_silhouettes(
    model: Model, customers: DataFrame, folder: str
) -> tuple[Segmentation, dict]:
    """Label the customers and save the model, labels, profiles and mean silhouette score of each clustering."""
    spark, silhouettes = customers.sparkSession, {}
    segmentation = Segmentation(model, model.label(customers))
    saved = segmentation.save(
        folder, lambda saved_df: silhouettes.update(model_silhouettes(saved_df))
    )
    log.info("Mean silhouettes: %s", silhouettes)
    save_table(
        create_small_df(spark, silhouettes.items(), "model string, silhouette double"),
        f"{folder}/silhouettes",
    )
    return saved, silhouettes


def align_cluster_numbers(centres: Centres, reference: Centres) -> Centres:
    """Renumber the centres by minimum-cost matching against an equal number of reference centres.

    Centroid shift and profile drift compare clusters by number, so label switching would otherwise cause false alerts.
    """
    matched_indices = find_min_cost_matching(
        np.sqrt(pairwise_squared_distances(reference.coordinates, centres.coordinates))
    )
    return replace(reference, coordinates=centres.coordinates[matched_indices])


def build_cluster_table(
    spark: SparkSession, fit: KMeansFit, **extra_columns: Sequence[float]
) -> DataFrame:
    """Return one row per cluster with its centre, size, inertia and any ``extra_columns``."""
    columns = [
        fit.centres.numbers,
        *fit.centres.coordinates.T,
        fit.sizes,
        fit.inertias,
        *extra_columns.values(),
    ]
    return create_small_df(
        spark,
        zip(*columns),
        CLUSTER_SCHEMA + "".join(f", {name} double" for name in extra_columns),
    )


def build_component_table(spark: SparkSession, fit: MixtureFit) -> DataFrame:
    """Return each component's weight, mean and variances, plus the fit's mean log density and iteration count."""
    components = zip(
        fit.mixture.numbers,
        fit.mixture.weights,
        fit.mixture.means,
        fit.mixture.covariances,
    )
    rows = [
        (
            cluster_no,
            weight,
            *mean,
            *covariance.diagonal(),
            fit.mean_log_density,
            fit.iterations,
        )
        for cluster_no, weight, mean, covariance in components
    ]
    return create_small_df(spark, rows, COMPONENT_SCHEMA)


def build_elbow_table(spark: SparkSession, fits: Sequence[KMeansFit]) -> DataFrame:
    """Return one row per fit with its cluster count, customer count, inertia and centres."""
    rows = [
        (len(fit.centres), fit.customers, fit.inertia, fit.centres.coordinates.tolist())
        for fit in fits
    ]
    return create_small_df(
        spark,
        rows,
        "k int, customers bigint, inertia double, centres array<array<double>>",
    ).coalesce(1)


def compute_silhouette_curve(
    customers: DataFrame, cluster_counts: Sequence[int] = ELBOW_RANGE
) -> DataFrame:
    """Compute the silhouette score of the best k-means fit for each k below the number of distinct points."""
    with cache_scaled_points(customers, Scaler.fit(customers)) as points:
        # Skip fits with zero inertia: they have one cluster per distinct point.
        fits = [
            fit
            for fit in fit_elbow_curve(points, cluster_counts)
            if fit.inertia > SQUARED_DISTANCE_EPSILON * fit.customers
        ]
        scores = {}
        if fits:
            labelled = assign_nearest_per_init(points, fits).withColumnRenamed(
                "nearest", "cluster_no"
            )
            scores = dict(
                estimate_silhouette(labelled, ["fit_no"])
                .select("fit_no", "silhouette")
                .collect()
            )
    best_fit_no = max(sorted(scores), key=scores.get, default=None)
    rows = [
        (
            len(fit.centres),
            fit.customers,
            fit.centres.coordinates.tolist(),
            fit.sizes.min(),
            scores[fit_no],
            fit_no == best_fit_no,
        )
        for fit_no, fit in enumerate(fits)
    ]
    schema = (
        "k int, customers bigint, centres array<array<double>>, smallest_cluster bigint, silhouette double, "
        "best boolean"
    )
    return create_small_df(customers.sparkSession, rows, schema)


def profile_customers(
    customers: DataFrame,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Cluster the customers and return each cluster's centre, size and mean features. Nothing is saved."""
    model = fit_model(customers, clusters=clusters, features=features)
    centres = centres_to_df(customers.sparkSession, model.centres, None).drop(
        "run_period"
    )
    profiles = centres.join(
        build_cluster_profiles(model.label(customers)), "cluster_no"
    )
    return profiles.withColumn(
        "total_customers", customers.selectExpr("count(*)").scalar()
    )
