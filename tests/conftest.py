"""Shared fixtures for the Spark session, data directories and configuration."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from terrace.plans.warehouse import Warehouse
from terrace.session import session_builder
from tests.building import LARGE_INPUT_CONF, configured
from tests.odd_tables import write_edge_case_tables, write_tables

_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder("terrace tests")
        # Retry a failed task once, to mimic task retries on a cluster.
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The suite runs thousands of tiny jobs, which do not benefit from the optimising JIT.
        .config("spark.driver.extraJavaOptions", _FAST_JIT_OPTIONS)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.retainedStages", "50")
        # Use a zone with DST to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def delivered_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def at(tmp_path: Path) -> Warehouse:
    return Warehouse(str(tmp_path))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with configured(spark, LARGE_INPUT_CONF):
        yield
