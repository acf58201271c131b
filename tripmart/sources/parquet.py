"""Shared Parquet writer, so every table uses the same format and options."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.schemas import TIME_COLUMNS
from tripmart.session import OPEN_FILES_SETTING, SizeThreshold, run_in_parallel
from tripmart.sources.dataset import create_empty_df
from tripmart.sources.folders import Folder, escape_glob

# Spark's placeholder for null values in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Skip dictionary encoding for these columns: Parquet would build and discard one for every file.
HIGH_CARDINALITY_COLUMNS = (
    *TIME_COLUMNS,
    "pickup_datetime",
    "dropoff_datetime",
    "time_id",
    "trip_id",
)

WRITE_OPTIONS = {
    "compression": "snappy",
    **{
        f"parquet.enable.dictionary#{column}": "false"
        for column in HIGH_CARDINALITY_COLUMNS
    },
    # Parquet pages have their own checksums, so ``file:`` paths do not need .crc sidecar files.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Limit memory use: a task keeps one writer open per partition, each buffering a row group and page.
PARTITIONED_OPTIONS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size": 256 * 1024,
}

WRITE_SORT_ROWS = SizeThreshold("spark.tripmart.writeSortRows", 500_000)


class UnexpectedFilesError(FileExistsError):
    """Raised when the directory to overwrite contains files that do not belong to the table."""


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    max_rows_per_file: int = 0,
    keep_other_partitions: bool = False,
    metrics: Mapping[str, Column] | None = None,
) -> dict[str, Any]:
    """Overwrite the table at ``path`` and return the ``rows`` count plus any custom metrics.

    Metrics are collected by the write tasks, so they require no extra scan and are not
    inflated by task retries.
    """
    _require_only_table_files(Folder(rows.sparkSession, path), partition_by)
    observation = Observation()
    metric_exprs = {"rows": F.count("*"), **(metrics or {})}
    observed_df = rows.observe(
        observation, *[expr.alias(name) for name, expr in metric_exprs.items()]
    )
    observed_df.write.options(
        **WRITE_OPTIONS,
        **(PARTITIONED_OPTIONS if partition_by else {}),
        maxRecordsPerFile=max_rows_per_file,
        partitionOverwriteMode="dynamic" if keep_other_partitions else "static",
    ).parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return observation.get


def repartition_for_write(rows: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance by the partition column to avoid small files while splitting skewed partitions."""
    return rows.hint("rebalance", partition_column)


def open_files(spark: SparkSession) -> int:
    """Return the number of open writers at which a task falls back to a sort-based write."""
    return int(spark.conf.get(OPEN_FILES_SETTING))


def needs_repartition(rows: DataFrame, partition_column: str) -> bool:
    """Return whether writing without repartitioning would trigger a large sort in any task.

    This scans the partition column once and shuffles only the counts.
    """
    spark = rows.sparkSession
    task_partitions_df = rows.select(
        F.spark_partition_id().alias("_task"), partition_column
    )
    counts_df = task_partitions_df.groupBy(*task_partitions_df.columns).agg(
        F.count("*").alias("_rows")
    )
    needs_large_sort = (F.count("*") >= open_files(spark)) & (
        F.sum("_rows") > WRITE_SORT_ROWS.of(spark)
    )
    return (
        not counts_df.groupBy("_task")
        .agg(needs_large_sort.alias("crowded"))
        .filter("crowded")
        .isEmpty()
    )


def partition_text(column: str) -> Column:
    """Format a partition column's value as it appears in the partition directory name."""
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION))


def clear_partitions(
    table_dir: Folder, partitions: Sequence[str], schema: StructType
) -> None:
    """Truncate the given partitions by overwriting each with an empty DataFrame."""
    empty_df = create_empty_df(table_dir.spark, schema)
    run_in_parallel(
        table_dir.spark,
        *(partial(write_table, empty_df, f"{table_dir.path}/{p}") for p in partitions),
    )


def write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame over the new files."""
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def _require_only_table_files(folder: Folder, partition_by: Sequence[str]) -> None:
    """Raise on non-table files, so a mistyped or swapped path cannot overwrite source data."""
    table_glob = f"{partition_by[0]}=*" if partition_by else "part-*.parquet"
    if folder.count("[^_.]*") > folder.count(table_glob):
        raise UnexpectedFilesError(
            f"Will not overwrite {folder.path}, which holds more than {table_glob}"
        )
