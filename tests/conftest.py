"""Fixtures for the shared Spark session and the input table directories."""

import os

import pytest

from demandkit.session import build_session
from tests.awkward_tables import make_edge_case_tables, make_boundary_value_tables
from tests.support import write_tables

# These options speed up the thousands of small queries that the suite plans.
JVM_OPTIONS = [
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:ReservedCodeCacheSize=512m",
    "-Xms2g",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": 8,
        "spark.default.parallelism": 3,
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Directory of realistic tables with about 20 SKUs over six years."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(data_root):
    """Like `sample_dir`, but with about 200 SKUs, for accuracy tests."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables with nulls, duplicates, conflicts and degenerate series."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory):
    """Directory of small tables with boundary values for their data types."""
    return write_tables(
        tmp_path_factory.mktemp("extreme"), **make_boundary_value_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
