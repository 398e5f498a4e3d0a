"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from blotterlake.config import JobConfig
from blotterlake.session import session_builder
from blotterlake.sources.tables import Namespace
from tests.odd_tables import write_edge_case_tables
from tests.running import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder("blotterlake-tests")
        # Retry failed tasks, as a cluster would.
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # This zone has had DST transitions that skip midnight, which exposes time-zone-dependent results.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.driver.memory", "4g")
        # Test jobs are too short to benefit from the JVM's optimizing compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory with the smallest sample tables, doubled in size with edge-case, duplicate and skewed rows."""
    return write_edge_case_tables(
        data_root / "sf0.001", tmp_path_factory.mktemp("odd"), seed=1
    )


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    """Return the directory of the largest sample tables, which have enough rows to evaluate a model."""
    return str(data_root / "sf0.1")


@pytest.fixture
def namespace(spark: SparkSession) -> Namespace:
    """Return an empty namespace."""
    return Namespace.open(spark)


@pytest.fixture
def config(namespace: Namespace) -> JobConfig:
    """Return the default job configuration, using the test's namespace."""
    return JobConfig(namespace.name)


@pytest.fixture
def large_data_methods(spark: SparkSession) -> Iterator[None]:
    """Force the operators to use their large-data code paths."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=[{}, LARGE_DATA_SETTINGS], ids=["small", "large"])
def either_method(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    """Run a test twice: with the default thresholds and with the large-data code paths."""
    with settings(spark, request.param):
        yield
