"""Shared fixtures for the Spark session and the test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pandas as pd
import pytest

from ratecast.plans import inputs_sql
from ratecast.session import create_session
from ratecast.settings import SERIES
from tests import made_up_tables
from tests.results import ConcurrentQueryRunner
from tests.support import computed_frames, connect_duckdb

TABLE_BUILDERS = {
    "awkward": made_up_tables.awkward,
    "sparse": made_up_tables.sparse,
    "empty": dict,
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="a folder of TEST_DATA_DIR, or a made-up set of tables",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables", None) or [
            "sf0.01",
            *TABLE_BUILDERS,
        ]
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving time, to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -XX:ReservedCodeCacheSize=512m",
        # The same queries run on several datasets, so cache their generated code to compile it only once.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def given_tables() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    """Return a directory of all input tables, parametrized over provided and synthetic datasets."""
    if request.param not in TABLE_BUILDERS:
        return str(request.getfixturevalue("given_tables") / request.param)
    return made_up_tables.write_tables(
        tmp_path_factory.mktemp(request.param), TABLE_BUILDERS[request.param]()
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    """Yield an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture(scope="session")
def rows(duck) -> pd.DataFrame:
    """Return the cleaned rows from ``data_dir``."""
    return duck.sql(f"WITH {inputs_sql.clean()} FROM clean").df()


@pytest.fixture(scope="session")
def points(rows) -> pd.DataFrame:
    """Return the yearly mean rate for each county series."""
    return rows.groupby([*SERIES, "year"], as_index=False).agg(
        rate=("data_value", "mean")
    )


@pytest.fixture(scope="session")
def results(request, spark, data_dir, tmp_path_factory):
    """Run the queries from the selected tests' ``queries`` markers on ``data_dir`` and yield the runner."""
    markers = [
        marker
        for test in request.session.items
        for marker in test.iter_markers("queries")
    ]
    with ThreadPoolExecutor(6) as pool, computed_frames() as intermediate_dfs:
        query_runner = ConcurrentQueryRunner(
            spark, data_dir, tmp_path_factory.mktemp("outputs"), pool, intermediate_dfs
        )
        for marker in markers:
            query_runner.start(*marker.args, **marker.kwargs)
        yield query_runner
        pool.shutdown(cancel_futures=True)
