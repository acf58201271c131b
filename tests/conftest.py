"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.datasets import write_edge_case_dataset, write_dataset
from tripmart.session import BROADCAST_BYTES, create_session, local_settings

pytest.register_assert_rewrite("tests.comparing")

# Test jobs are too short to benefit from full JIT optimization or concurrent garbage collection.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Collected timestamps are converted to this process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        **local_settings(8),
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[8,2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_session("tripmart tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the datasets sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def city(data_root: Path) -> str:
    """Return the path to a realistic dataset of about 30,000 trips."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def town(data_root: Path) -> str:
    """Return the path to a realistic dataset of about 3,000 trips."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["city", "awkward"])
def dataset(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings: dict[str, str | None] = {}

    def apply_overrides(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_overrides
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, object]], None]) -> None:
    """Disable broadcasts and partition coalescing to exercise the large-data code paths."""
    configure(
        {
            BROADCAST_BYTES.setting: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(params=["small", "large"])
def either_scale(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")
