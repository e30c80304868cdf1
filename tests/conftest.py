import os
from pathlib import Path

import pytest

from shelfward.session import session_builder
from tests.messy_inputs import write_messy_inputs

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder()
        # Retry failed tasks once to mimic a cluster.
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Tests run many small plans once each, so the optimising JIT compiler only adds overhead.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_inputs() -> Path:
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_inputs(tmp_path_factory) -> str:
    """Write a small set of input tables in which almost any value may be invalid."""
    return write_messy_inputs(tmp_path_factory.mktemp("messy"), seed=7)


@pytest.fixture
def spark_settings(spark):
    """Override Spark SQL settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
