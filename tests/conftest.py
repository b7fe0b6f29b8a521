import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.messy import make_messy_tables, make_tables_with_signal
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with daylight saving time; results must not depend on it.
        .config("spark.sql.session.timeZone", "America/New_York")
        # Reduce query planning and JVM warm-up time, which dominate on tiny inputs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small() -> str:
    """Realistic tables of about 2,000 members."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def medium() -> str:
    """Realistic tables with enough churners to evaluate a model on a holdout set."""
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Small tables with many ties, duplicates and invalid values, skewed so one member has a third of the rows."""
    return write_tables(tmp_path_factory.mktemp("messy"), **make_messy_tables())


@pytest.fixture(scope="session")
def planted(tmp_path_factory) -> str:
    """Messy tables of 1,500 members whose churn is predictable from their last transaction."""
    return write_tables(tmp_path_factory.mktemp("planted"), **make_tables_with_signal())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """All input tables, with no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))
