"""Shared fixtures for the Spark session, data directories and query results."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from meterworks.operators.segments import SEGMENT_ROWS_CONF_KEY
from meterworks.session import build_session
from tests import awkward_data
from tests.asking import Answer, Query
from tests.building import SCHEMAS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        # The JVM's optimising JIT compiler costs more than it saves on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.shuffle.partitions": "8",
        # Prevent Spark from evicting stages while a test is still collecting their metrics.
        "spark.ui.retainedStages": "100000",
        # Split even tiny inputs into multiple segments and tasks, as with a large table.
        SEGMENT_ROWS_CONF_KEY: "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        # A time zone with DST exposes any step that treats a wall-clock time as an instant.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory in which every table is empty except ``scoring_versions``."""
    tables = dict.fromkeys(SCHEMAS, ()) | {"scoring_versions": awkward_data.versions()}
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="module")
def answers(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[dict[tuple, Future]]:
    """Submit the queries for the module's selected tests, each in its own Spark session."""

    def run_query(query: Query, data_dir: str) -> Answer:
        return Answer(query, data_dir, query(spark.newSession(), data_dir).toArrow())

    cases = dict.fromkeys(
        test.callspec.params["answer"]
        for test in request.session.items
        if test.module is request.module and "answer" in test.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (query, dir_fixture): pool.submit(
            run_query, query, request.getfixturevalue(dir_fixture)
        )
        for query, dir_fixture in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def answer(answers: dict[tuple, Future], request: pytest.FixtureRequest) -> Answer:
    return answers[request.param].result()
