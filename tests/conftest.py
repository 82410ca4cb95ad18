"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from patronscope.runtime import TUNING_SETTINGS, build_session
from patronscope.sources.tables import SCHEMAS
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables

DEFAULT_TABLES = ["sf0.001", "awkward"]


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        action="append",
        help="a folder under TEST_DATA_DIR, or 'awkward'; may be repeated",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("tables", None) or DEFAULT_TABLES,
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with daylight saving time, to expose any time zone dependence."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.buffer.pageSize": "1m",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        }
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return the data directory, parametrized over the ``--tables`` values."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a session config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def untuned(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the session with the library's tuning unset for one test, to simulate a caller-provided session."""
    original_conf = {key: spark.conf.get(key) for key in TUNING_SETTINGS}
    for key in original_conf:
        spark.conf.unset(key)
    yield spark
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def task_metrics(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[Callable[[], list[dict]]]:
    """Record an event log for one test and yield a function that returns the metrics of tasks finished so far."""
    log_dir = tmp_path_factory.mktemp("tasks")
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, log_conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)

    def read_metrics() -> list[dict]:
        sc.listenerBus().waitUntilEmpty()
        events = map(
            json.loads, (log_dir / "events.inprogress").read_bytes().splitlines()
        )
        return [
            event["Task Metrics"]
            for event in events
            if event["Event"] == "SparkListenerTaskEnd"
        ]

    yield read_metrics
    sc.removeSparkListener(listener)
    listener.stop()
