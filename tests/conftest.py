"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from martkit.session import build_session
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session that retries failed tasks once and uses a DST time zone, which must not affect results."""
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    settings = {
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={derby_log}",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for the duration of a test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    """Simulate large-table query plans by disabling automatic broadcast joins and AQE partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def unreliable(
    configure: Callable[[str, object], None],
) -> Callable[[DataFrame], DataFrame]:
    """Return a fault-injecting transform: each task fails once after emitting its rows, then reorders them on retry."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)

    def fail_once(batches):
        if TaskContext.get().attemptNumber() > 0:
            yield from reversed(list(batches))
        else:
            yield from batches
            raise OSError("executor lost")

    return lambda df: df.mapInArrow(fail_once, df.schema)


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def either_ansi_mode(
    request: pytest.FixtureRequest, configure: Callable[[str, object], None]
) -> None:
    configure("spark.sql.ansi.enabled", request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
