"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.support import configured


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.001", help="folder under TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory) -> str:
    """Return a directory of the test tables with edge-case rows added."""
    return write_edge_case_tables(data_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def workspace(tmp_path) -> str:
    return str(tmp_path / "workspace")


@pytest.fixture
def remote(spark, tmp_path):
    """Mount ``tmp_path`` at a ViewFs URI that only the Hadoop FileSystem API can open."""
    mount_table = uuid.uuid4().hex
    with configured(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./in": tmp_path.as_uri()}
    ):
        yield f"viewfs://{mount_table}/in"


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small shuffles span many partitions, as large ones would."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def background(spark):
    """Provide a thread pool for independent jobs. On tiny tables, serial jobs leave most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        yield pool
        pool.shutdown(cancel_futures=True)
