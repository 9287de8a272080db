import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from signalyard.scaling.sizes import GROUP_ROWS_SETTING
from signalyard.session import build_session
from signalyard.store import Store
from tests.support import session_settings

# Test jobs are too short to benefit from the optimizing JIT, and spawn a chmod per local file.
JAVA_OPTIONS = ["-XX:TieredStopAtLevel=1", "-XX:ReservedCodeCacheSize=512m"]
if sys.platform == "linux":
    JAVA_OPTIONS.append("-Djdk.lang.Process.launchMechanism=VFORK")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use an unusual UTC offset to expose results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def crowded(spark) -> Iterator[None]:
    """Lower the group size threshold so that small groups trigger skew handling."""
    with session_settings(spark, {GROUP_ROWS_SETTING: "12"}):
        yield


@pytest.fixture(params=["ordinary", "crowded"])
def either_plan(request) -> None:
    """Run a test with both the default and the skew-handling query plans."""
    if request.param == "crowded":
        request.getfixturevalue("crowded")
