"""Shared fixtures: the suite-wide Spark session and the test input and output directories."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pytest

from skylag.models.groves import SubforestEnsemble
from skylag.queries.catalog import discover_queries
from skylag.session import build_session
from tests.builders import make_data_folder
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark():
    # PySpark interprets naive datetimes in the process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The test jobs are too short for the JVM's optimizing compiler to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    return make_data_folder(
        spark, tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator(seed=7).build()
    ).folder


@pytest.fixture(scope="module")
def small_forests():
    """Train forests with 20 trees, which is faster and no more accurate. Production sizes are tested separately."""
    original_grow = SubforestEnsemble.grow
    with mock.patch.object(
        SubforestEnsemble,
        "grow",
        lambda rows, trees, seed, **settings: original_grow(rows, 20, seed, **settings),
    ):
        yield


@pytest.fixture(scope="module")
def running_queries(request, spark, small_data, medium_data, odd_data, small_forests):
    """Submit the queries named by the markers on the module's selected tests. Running them concurrently is much faster."""
    data_dirs = {
        "small_data": small_data,
        "medium_data": medium_data,
        "odd_data": odd_data,
    }
    selected_tests = [
        test for test in request.session.items if test.path == request.path
    ]
    query_args = dict.fromkeys(
        mark.args for test in selected_tests for mark in test.iter_markers("query")
    )

    def run_query(name, dataset):
        return discover_queries()[name](spark, data_dirs[dataset]).toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {args: pool.submit(run_query, *args) for args in query_args}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def folder(request):
    """Return the data directory named by the test's ``query`` marker."""
    return request.getfixturevalue(request.node.get_closest_marker("query").args[1])


@pytest.fixture
def result(request, spark, running_queries):
    """Return the result of the query named by the test's ``query`` marker, as a DataFrame."""
    return spark.createDataFrame(
        running_queries[request.node.get_closest_marker("query").args].result()
    )


@pytest.fixture
def make_inputs(spark, tmp_path):
    """Return a factory that builds a data directory from rows keyed by table name."""
    return lambda **tables: make_data_folder(spark, tmp_path / "data", **tables)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span all partitions, as large ones would."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
