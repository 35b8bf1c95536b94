import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from basketworks.operators.skew import SLICE_ROWS_SETTING
from basketworks.session import build_session
from tests.builders import make_edge_case_tables, write_market_data

# Limit JIT compilation: on inputs this small, its overhead outweighs the speedup.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    # Results must not depend on the session time zone, so use one with a fractional-hour UTC offset.
    "spark.sql.session.timeZone": "America/St_Johns",
}
# Treat any key with more than three rows as a hot key, and disable AQE partition coalescing.
TINY_SLICE_SETTINGS = {
    SLICE_ROWS_SETTING: "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session("local[*]", TEST_SETTINGS)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a sample dataset with enough stocks and themes to evaluate model accuracy."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_market_data(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    for name, value in TINY_SLICE_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in TINY_SLICE_SETTINGS:
        spark.conf.unset(name)
