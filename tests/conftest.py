"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from rillway.operators.lookup import BROADCAST_LIMIT_BYTES
from rillway.operators.skew import MIN_SHARE_ROWS
from rillway.session import settings
from rillway.streaming.runner import CheckpointConfig
from tests.awkward import generate_edge_case_tables, write_tables

# Force the code paths for large inputs: split even tiny hot keys and disable broadcast joins.
LARGE_INPUT_CONF = {
    MIN_SHARE_ROWS: "4",
    BROADCAST_LIMIT_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # A time zone with a 45-minute offset exposes any result that depends on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_scale(request: pytest.FixtureRequest) -> None:
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture
def progress(tmp_path: Path) -> CheckpointConfig:
    return CheckpointConfig(f"{tmp_path}/progress", state_partitions=2)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data_dir(request: pytest.FixtureRequest, data: str) -> str:
    return request.getfixturevalue(f"{data}_dir")


@pytest.fixture
def result(
    started_queries: Mapping[tuple, Future], query: Callable, data: str
) -> DataFrame:
    """Return the result for the query and dataset set by ``tests.compare.parametrize_queries``."""
    return started_queries[query, data].result()


@pytest.fixture(scope="module")
def started_queries(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Run the queries for a module's selected tests concurrently, each in its own Spark session."""

    def run_query(query: Callable, data: str, input_dir: str) -> DataFrame:
        session = spark.newSession()
        for key, value in LARGE_INPUT_CONF.items() if data == "awkward" else ():
            session.conf.set(key, value)
        return query(session, input_dir)

    selected_cases = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (query, data): pool.submit(
            run_query, query, data, request.getfixturevalue(f"{data}_dir")
        )
        for query, data in selected_cases
    }
    pool.shutdown(cancel_futures=True)
