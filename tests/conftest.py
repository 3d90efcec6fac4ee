"""Shared fixtures for the local Spark session and the test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from strandloom import settings
from tests import made_up

pytest.register_assert_rewrite("tests.compare", "tests.plan_checks")

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # The tests run many tiny jobs, so startup overhead dominates their runtime.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # This time zone exposes code that assumes UTC or a whole-hour offset.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_tables(test_data):
    return os.path.join(test_data, "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session configs until the end of the test."""
    original_values = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-data code paths by disabling broadcasts and small-input repartitioning."""
    configure(
        {
            settings.BROADCAST_BYTES.name: 0,
            settings.SMALL_INPUT_BYTES.name: 0,
            settings.HOT_KEY_ROWS.name: 8,
            settings.PREVIEW_FRACTION.name: 0.5,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
