"""Spark session configuration, size thresholds and the shared directory for intermediate data."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
PARALLEL_JOBS = 8

# Use UTC and case-insensitive column resolution. Microsecond timestamps have Parquet
# statistics, unlike Spark's default encoding. Adaptive query execution is needed to split
# skewed partitions on write.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.caseSensitive": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
}

# Defaults apply only to settings that are not already set on the session.
DEFAULTS = {
    # The JVM does not JIT-compile methods over 8,000 bytes, so a stage that would generate one runs
    # faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # With one open writer per partition, a task streams rows instead of buffering them for a sort.
    # It falls back to sorting the remaining rows only once it reaches this many partitions.
    OPEN_FILES_SETTING: "64",
    # By default, Spark launches one task per input path (up to 10,000) just to get file sizes.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
}

# In local mode, tasks and file opens are cheap, and driver-side listing is faster than a Spark job.
LOCAL_DEFAULTS = {
    **DEFAULTS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A session dedicated to one job can plan faster and reuse more of its generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@dataclass(frozen=True)
class SizeThreshold:
    """A size threshold at which an operator switches strategy. Affects performance, not results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the threshold configured on the session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


BROADCAST_BYTES = SizeThreshold("spark.tripmart.broadcastBytes", 32 * 1024 * 1024)
TASK_BYTES = SizeThreshold("spark.tripmart.taskBytes", 16 * 1024 * 1024)


def create_session(
    app_name: str = "tripmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session. Master, memory and shuffle partitions are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return configure_session(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def local_settings(cores: int) -> dict[str, str]:
    """Return local-mode settings with one shuffle partition per core."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings and defaults to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in (LOCAL_DEFAULTS if _is_local(spark) else DEFAULTS).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors and ensure a checkpoint directory is set.

    Only a local session may leave ``spark.checkpoint.dir`` unset; it falls back to a temporary
    directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tripmart-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for one query's output tables."""
    return f"{ensure_shared_dir(spark)}/tripmart/{prefix}-{uuid.uuid4().hex}"


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=PARALLEL_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
