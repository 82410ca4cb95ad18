"""Save and load scalers, centres and mixtures.

Models are stored as small Parquet tables with a ``run_period`` column. They use the archive table schemas,
so any archive reader can also read the models saved by the jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession

from patronscope.functions.geometry import FEATURES, get_scaled_column_names
from patronscope.operators.centres import Centres
from patronscope.operators.groups import aggregate
from patronscope.operators.mixture import Mixture
from patronscope.operators.scaling import Scaler
from patronscope.runtime import run_concurrently, create_small_df
from patronscope.sources.files import exists
from patronscope.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Model:
    """The fitted components of one run. Components that were not fitted or saved are None."""

    period: str | None
    scaler: Scaler | None = None
    centres: Centres | None = None
    mixture: Mixture | None = None

    @property
    def features(self) -> tuple[str, ...]:
        """The names of the model's input features."""
        return tuple(
            axis.removeprefix("z_")
            for axis in (self.scaler or self.centres or self.mixture).axes
        )

    def label(self, customers: DataFrame) -> DataFrame:
        """Apply the fitted scaler to customers and add a label column for each clustering model."""
        labelled_df = self.scaler.transform(customers)
        if self.centres is not None:
            labelled_df = self.centres.assign(labelled_df)
        if self.mixture is not None:
            labelled_df = self.mixture.assign(labelled_df).drop(
                "probabilities", "log_density"
            )
        return labelled_df


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Write the model's components to the ``scaler``, ``centres`` and ``mixture`` tables."""
    tables = {}
    if model.scaler is not None:
        tables["scaler"] = _scaler_to_df(spark, model.scaler, model.period)
    if model.centres is not None:
        tables["centres"] = centres_to_df(spark, model.centres, model.period)
    if model.mixture is not None:
        tables["mixture"] = _mixture_to_df(spark, model.mixture, model.period)

    def make_writer(name: str):
        return (
            lambda: tables[name]
            .coalesce(1)
            .write.parquet(f"{folder}/{name}", mode="overwrite")
        )

    run_concurrently(spark, *map(make_writer, tables))


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a model written by :func:`save_model`, inferring its features from the non-null columns."""

    def make_reader(name: str, schema: str):
        path = f"{folder}/{name}"
        return lambda: (
            spark.read.schema(schema).parquet(path).collect()
            if exists(spark, path)
            else []
        )

    scaler, centres, mixture = run_concurrently(
        spark,
        make_reader("scaler", SCHEMAS["saved_scalers"]),
        make_reader("centres", SCHEMAS["saved_centroids"]),
        make_reader("mixture", SCHEMAS["saved_mixtures"]),
    )
    if not (scaler or centres or mixture):
        raise FileNotFoundError(f"No model at {folder!r}")
    features = [
        feature
        for feature in FEATURES
        if None
        not in [
            *(row[f"{feature}_mean"] for row in scaler),
            *(row[f"z_{feature}"] for row in centres),
        ]
    ]
    return _model_from_rows(
        (scaler or centres or mixture)[0].run_period, scaler, centres, mixture, features
    )


def get_latest_model(
    *,
    scalers: DataFrame | None = None,
    centroids: DataFrame | None = None,
    mixtures: DataFrame | None = None,
    among: DataFrame | None = None,
) -> Model | None:
    """Return the model for the latest ``run_period`` present in all given archive tables and in ``among``."""
    components = {"scalers": scalers, "centroids": centroids, "mixtures": mixtures}
    tables = {name: table for name, table in components.items() if table is not None}
    if among is not None:
        tables["among"] = among.select("run_period").distinct()
    struct_dfs = [
        table.selectExpr("run_period", f"struct(*) AS {name}")
        for name, table in tables.items()
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        struct_dfs,
    )
    runs_df = aggregate(
        combined_df,
        ["run_period"],
        **{name: f"collect_list({name})" for name in tables},
    )
    complete_runs_df = runs_df.filter(
        " AND ".join(f"size({name}) > 0" for name in tables)
    )
    latest = complete_runs_df.orderBy("run_period", ascending=False).first()
    return (
        None
        if latest is None
        else _model_from_rows(latest.run_period, *map(latest.asDict().get, components))
    )


def centres_to_df(
    spark: SparkSession, centres: Centres, period: str | None
) -> DataFrame:
    """Return a DataFrame with one row per cluster centre."""
    rows = [
        (period, cluster_no, *centre)
        for cluster_no, centre in zip(centres.numbers, centres.coordinates)
    ]
    return create_small_df(spark, rows, _centres_schema(centres.axes))


def _centres_schema(axes: Sequence[str]) -> str:
    return "run_period string, cluster_no int, " + ", ".join(
        f"{axis} double" for axis in axes
    )


def _scaler_schema(features: Sequence[str]) -> str:
    return "run_period string, " + ", ".join(
        f"{feature}_mean double, {feature}_scale double" for feature in features
    )


def _scaler_to_df(spark: SparkSession, scaler: Scaler, period: str | None) -> DataFrame:
    values = [value for pair in zip(scaler.means, scaler.scales) for value in pair]
    return create_small_df(spark, [(period, *values)], _scaler_schema(scaler.features))


def _mixture_to_df(
    spark: SparkSession, mixture: Mixture, period: str | None
) -> DataFrame:
    components = zip(
        mixture.numbers, mixture.weights, mixture.means, mixture.covariances
    )
    rows = [
        (period, cluster_no, weight, mean.tolist(), cov.ravel().tolist())
        for cluster_no, weight, mean, cov in components
    ]
    return create_small_df(spark, rows, SCHEMAS["saved_mixtures"])


def _model_from_rows(
    period: str | None,
    scaler_rows: Sequence[Row] | None,
    centre_rows: Sequence[Row] | None,
    mixture_rows: Sequence[Row] | None,
    features: Sequence[str] = FEATURES,
) -> Model:
    return Model(
        period,
        Scaler.from_row(scaler_rows[0], features) if scaler_rows else None,
        (
            Centres.from_rows(centre_rows, get_scaled_column_names(features))
            if centre_rows
            else None
        ),
        (
            Mixture.from_rows(mixture_rows, get_scaled_column_names(features))
            if mixture_rows
            else None
        ),
    )
