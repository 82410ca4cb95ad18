"""Segment customers by their purchases, and check that the segments stay stable."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from patronscope.functions.dates import (
    DATE_FORMATS,
    DEFAULT_DATE_FORMAT,
    DateFormatError,
)
from patronscope.functions.geometry import FEATURES
from patronscope.functions.status import (
    THRESHOLD_NAMES,
    STATUSES_BY_SEVERITY,
    Thresholds,
)
from patronscope.operators.cleaning import aggregate_purchases
from patronscope.operators.kmeans import DEFAULT_NUM_CLUSTERS, TooFewPointsError
from patronscope.operators.scoring import RepeatedEdgesError
from patronscope.plans.monitoring import (
    DEFAULT_ENVIRONMENT,
    ReferenceMismatchError,
    StabilityJob,
)
from patronscope.plans.replay import replay_schedule
from patronscope.plans.retraining import retrain_if_degraded
from patronscope.plans.segmenting import profile_customers, load_customer_features
from patronscope.plans.training import TrainingJob
from patronscope.queries.catalogue import get_all_queries
from patronscope.runtime import build_session
from patronscope.sources.csv_files import get_valid_records
from patronscope.sources.models import load_model
from patronscope.sources.transactions import (
    SOURCE_KINDS,
    MissingColumnsError,
    Source,
    read_sources,
)
from patronscope.streaming.alerts import AlertStream
from patronscope.streaming.base import StreamingJob, read_table_stream
from patronscope.streaming.customers import (
    AssignmentStream,
    FeatureStream,
    ReclusteringStream,
)
from patronscope.streaming.ingest import (
    CleaningStream,
    DeliveryStream,
    WeeklySummaryStream,
)

# Exit statuses. Wrong arguments give 2.
EXIT_BAD_INPUT = 1
EXIT_UNSTABLE = 3

INPUT_ERRORS = (
    DateFormatError,
    FileNotFoundError,
    MissingColumnsError,
    ReferenceMismatchError,
    RepeatedEdgesError,
    TooFewPointsError,
)

SIMPLE_STREAMING_JOBS = {
    "deliveries": DeliveryStream,
    "cleaning": CleaningStream,
    "weeks": WeeklySummaryStream,
    "features": FeatureStream,
    "alerts": AlertStream,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("patronscope").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except argparse.ArgumentError as error:
        parser.error(str(error))
    except INPUT_ERRORS as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT


def train(options: argparse.Namespace) -> None:
    """The monthly job: score and cluster all customers, publish the models and export the segments."""
    settings = options.clusters, options.features, options.date_formats
    TrainingJob(
        _get_spark_session(),
        options.source,
        options.run_date,
        options.output,
        *settings,
    ).run()


def monitor(options: argparse.Namespace) -> int:
    """The weekly job: cluster afresh, compare with the published segments, report and alert."""
    job = StabilityJob(
        _get_spark_session(),
        options.source,
        options.run_date,
        options.output,
        options.clusters,
        environment=options.environment,
        thresholds=Thresholds(**dict(options.threshold)),
        window_start=options.window_start,
        frozen_scale=options.frozen_scale,
        date_formats=options.date_formats,
    )
    status = job.run().first().overall_status
    print(status)
    return (
        EXIT_UNSTABLE
        if options.fail_on
        and STATUSES_BY_SEVERITY.index(status)
        <= STATUSES_BY_SEVERITY.index(options.fail_on)
        else 0
    )


def retrain(options: argparse.Namespace) -> None:
    """Publish a fresh k-means model if it disagrees critically with the published one."""
    customers = _load_customers(options)
    thresholds = Thresholds(**dict(options.threshold))
    decision = retrain_if_degraded(
        customers, options.run_date, options.output, options.clusters, thresholds
    ).first()
    print(
        f"The model of {decision.model_period} holds; label agreement was {decision.ari}."
    )


def replay(options: argparse.Namespace) -> None:
    """Catch up on a past period: train on each first of a month and monitor on each Monday."""
    bought = aggregate_purchases(
        get_valid_records(read_sources(_get_spark_session(), options.source)),
        date_formats=options.date_formats,
    )
    settings = (
        options.clusters,
        options.environment,
        Thresholds(**dict(options.threshold)),
    )
    runs = replay_schedule(
        bought, options.first, options.last, options.output, *settings
    )
    for period, status in sorted(
        runs.select("run_period", "overall_status").dropna().distinct().collect()
    ):
        print(period, status)


def profile(options: argparse.Namespace) -> None:
    """Print the clusters of some invoice lines without storing anything."""
    clusters = profile_customers(
        _load_customers(options, options.reference_time),
        options.clusters,
        options.features,
    )
    clusters.orderBy("cluster_no").show(options.clusters, truncate=False)


def stream(options: argparse.Namespace) -> None:
    """Keep a table current while Parquet files arrive in a folder."""
    job = _build_streaming_job(options)
    job.start(
        read_table_stream(job.spark, options.input, job.input_table), options.interval
    ).awaitTermination()


def query(options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of the input tables."""
    function = get_all_queries()[options.name]
    stores_tables = "output" in inspect.signature(function).parameters
    result = function(
        _get_spark_session(),
        options.data_dir,
        **({"output": options.output} if stores_tables else {}),
    )
    if options.save_as:
        result.write.parquet(options.save_as)
    else:
        result.show(truncate=False)


def queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, function in get_all_queries().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _load_customers(
    options: argparse.Namespace, reference_time: date | None = None
) -> DataFrame:
    return load_customer_features(
        _get_spark_session(),
        options.source,
        reference_time,
        date_formats=options.date_formats,
    )


def _build_streaming_job(options: argparse.Namespace) -> StreamingJob:
    if options.name in SIMPLE_STREAMING_JOBS:
        return SIMPLE_STREAMING_JOBS[options.name](_get_spark_session(), options.output)
    if options.model is None or (
        options.name == "labels" and options.reference_time is None
    ):
        raise argparse.ArgumentError(
            None,
            "'centres' needs --model, and 'labels' needs --model and --reference-time",
        )
    model = load_model(_get_spark_session(), options.model)
    if options.name == "labels":
        return AssignmentStream(
            _get_spark_session(), options.output, model, options.reference_time
        )
    return ReclusteringStream(_get_spark_session(), options.output, model.centres)


def _source(text: str) -> Source:
    kind, _, path = text.partition(":")
    try:
        return Source(kind, path)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _cluster_count(text: str) -> int:
    if not text.isdecimal() or int(text) < 2:
        raise argparse.ArgumentTypeError("Give a whole number of at least 2.")
    return int(text)


def _threshold(text: str) -> tuple[str, float]:
    name, _, value = text.partition("=")
    if name not in THRESHOLD_NAMES:
        raise argparse.ArgumentTypeError(
            f"Unknown threshold {name!r}; use one of {', '.join(THRESHOLD_NAMES)}."
        )
    return name, float(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="patronscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    for command in (train, monitor, retrain, replay, profile, stream, query, queries):
        parsers[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        parsers[command].set_defaults(command=command)

    def option(commands: Sequence, name: str, purpose: str, **settings) -> None:
        for command in commands:
            parsers[command].add_argument(name, help=purpose, **settings)

    jobs = [train, monitor, retrain, replay]
    source = f"invoice lines as KIND:PATH, where KIND is one of {', '.join(SOURCE_KINDS)}; may be repeated"
    option(
        [*jobs, profile],
        "--source",
        source,
        type=_source,
        action="append",
        required=True,
    )
    clusters = "the number of segments (default %(default)s)"
    option(
        [*jobs, profile],
        "--clusters",
        clusters,
        type=_cluster_count,
        default=DEFAULT_NUM_CLUSTERS,
    )
    formats = f"the accepted invoice date formats, such as 'yyyy-MM-dd HH:mm:ss' (default '{DEFAULT_DATE_FORMAT}')"
    option([*jobs, profile], "--date-formats", formats, nargs="+", default=DATE_FORMATS)
    option(
        [train, profile],
        "--features",
        "what to cluster on",
        nargs="+",
        choices=FEATURES,
        default=FEATURES,
    )
    day = {"type": date.fromisoformat, "required": True}
    option(
        [train, monitor, retrain],
        "--run-date",
        "the date that names this run's outputs",
        **day,
    )
    option([replay], "--first", "the first day to replay", **day)
    option([replay], "--last", "the last day to replay", **day)
    option(
        [*jobs, stream],
        "--output",
        "the folder for the tables and for the state of earlier runs",
        required=True,
    )
    threshold = "NAME=VALUE, such as ari_warning=0.7; may be repeated"
    option(
        [monitor, retrain, replay],
        "--threshold",
        threshold,
        type=_threshold,
        action="append",
        default=[],
    )
    option(
        [profile, stream],
        "--reference-time",
        "the time to measure recency from",
        type=datetime.fromisoformat,
    )

    option(
        [monitor, replay],
        "--environment",
        "the deployment's name in the reports",
        default=DEFAULT_ENVIRONMENT,
    )
    option(
        [monitor],
        "--window-start",
        "use only purchases from this date on",
        type=date.fromisoformat,
    )
    option(
        [monitor],
        "--frozen-scale",
        "cluster in the published scaler's units",
        action="store_true",
    )
    option(
        [monitor],
        "--fail-on",
        f"exit with {EXIT_UNSTABLE} at this overall status or worse",
        choices=STATUSES_BY_SEVERITY[:2],
    )

    option(
        [stream],
        "name",
        "the table to keep current",
        choices=[*SIMPLE_STREAMING_JOBS, "labels", "centres"],
    )
    option([stream], "--input", "the folder in which files arrive", required=True)
    option(
        [stream],
        "--interval",
        "such as '5 minutes'; without it the stream catches up and stops",
    )
    option(
        [stream], "--model", "the folder of a saved model, for 'labels' and 'centres'"
    )

    option(
        [query],
        "name",
        "a name that the command 'queries' lists",
        choices=get_all_queries(),
        metavar="name",
    )
    option([query], "--data-dir", "the folder of the input tables", required=True)
    option(
        [query],
        "--output",
        "the folder for the tables that the query stores, if it stores any",
    )
    option(
        [query],
        "--save-as",
        "write the result to this new Parquet folder instead of showing its first rows",
    )
    return parser
