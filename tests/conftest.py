"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from burbuja.session import build_session
from burbuja.sources.warehouse import Output
from tests import awkward

# Test queries are too short to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def base_session(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def spark(base_session: SparkSession) -> SparkSession:
    """Return a session with isolated SQL configuration and temporary views."""
    return base_session.newSession()


@pytest.fixture
def no_broadcast(spark: SparkSession) -> None:
    """Disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def small_partitions(spark: SparkSession) -> None:
    """Lower the AQE skew join thresholds so that Spark splits kilobyte-sized partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def medium() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with nulls, duplicates, boundary values and hot keys."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.make_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every input table has its schema but no rows."""
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def output(spark: SparkSession, out_dir: str) -> Output:
    return Output(spark, out_dir)
