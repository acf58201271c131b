"""Processed table maintenance: append late-arriving data and compact small files."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.totals import sum_columns
from tripmart.operators.checkpoints import checkpoint, checkpoint_with_size
from tripmart.operators.joins import lookup
from tripmart.operators.ordering import number_rows
from tripmart.processing.cleaning import clean_trips
from tripmart.processing.job import ProcessedTable
from tripmart.session import new_work_folder
from tripmart.sources.dataset import split_ingested_and_new_trips, raw_trips
from tripmart.sources.parquet import write_table
from tripmart.sources.partitioned_table import FILE_GROUP, PartitionedTable

logger = logging.getLogger(__name__)

ROWS_PER_TASK = 5_000_000


def add_delivery(table: ProcessedTable, raw: DataFrame, delivery_id: str) -> None:
    """Append a delivery's cleaned trips to their date partitions, idempotently per ``delivery_id``.

    The trips are written as new files, so late arrivals never trigger a partition rewrite.
    """
    table.append(clean_trips(raw), delivery_id)


def list_data_files(
    table: PartitionedTable, partitions: Iterable[str] | None = None
) -> DataFrame:
    """List each file's partition, path, modification time and row count, reading only footers."""
    metadata_columns = ("_metadata.file_path", "_metadata.file_modification_time")
    df = table.read(partitions).select(table.partition_column, *metadata_columns)
    return df.groupBy(*df.columns).agg(F.count("*").alias("rows"))


def changes_by_date(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two ``list_data_files`` snapshots: row counts per date and whether its files changed."""
    old_count, new_count = F.col("old"), F.col("new")
    return (
        before.withColumnRenamed("rows", "old")
        .unionByName(after.withColumnRenamed("rows", "new"), allowMissingColumns=True)
        .fillna(0, ["old", "new"])
        .groupBy("pickup_date", "file_path", "file_modification_time")
        .agg(*sum_columns("old", "new"))
        .groupBy("pickup_date")
        .agg(
            F.sum(old_count).alias("rows_before"),
            F.sum(new_count - old_count).alias("rows_added"),
            F.sum(new_count).alias("rows_after"),
            F.bool_or(old_count != new_count).alias("touched"),
        )
    )


def compact(table: PartitionedTable, partitions: Iterable[str] | None = None) -> int:
    """Rewrite partitions into the fewest files allowed by the table's per-file row limit.

    Partitions that are already compact are skipped. The unit of work is one output file, so even a
    heavily skewed partition is distributed across the cluster. Returns the number of files
    replaced.
    """
    max_rows = table.max_rows_per_file
    partition_column = table.partition_column
    if max_rows <= 0:
        raise ValueError("Compaction needs a table with a limit of rows per file")
    table.recover()
    row_count = F.col("rows")
    window = Window.partitionBy(partition_column)
    too_many_files = F.count("*").over(window) > F.ceil(
        F.sum(row_count).over(window) / max_rows
    )
    files, partitions_to_compact = table.pin(
        list_data_files(table, partitions)
        .withColumn(
            "_rows_before",
            F.sum(row_count).over(window.orderBy("file_path")) - row_count,
        )
        .withColumn(
            "_untidy", too_many_files | (F.max(row_count).over(window) > max_rows)
        )
        .filter("_untidy")
    )
    if not partitions_to_compact:
        return 0
    offsets = checkpoint_with_size(files.select("file_path", "_rows_before"))
    df = table.read(partitions_to_compact).select(
        "*", "_metadata.file_path", "_metadata.row_index"
    )
    file_index = F.floor((F.col("_rows_before") + F.col("row_index")) / max_rows)
    with_offsets = lookup(df, offsets, ["file_path"], from_scan=True)
    table.swap_partitions(
        with_offsets.select(*table.schema.names, file_index.alias(FILE_GROUP))
    )
    logger.info(
        "Compacted %d files in %d partitions", offsets.rows, len(partitions_to_compact)
    )
    return offsets.rows


def store_by_source_file(table: PartitionedTable, df: DataFrame) -> None:
    """Write a new table in one job, laid out as if each ``source_file`` were appended separately.

    Output files never mix source files, because each source file gets a dedicated write task, or
    several if it is large.
    """
    if table.folder.exists():
        raise FileExistsError(table.folder.path)
    splits = F.explode(
        F.sequence(F.lit(1), F.ceil(F.col("count") / ROWS_PER_TASK))
    ).alias("share")
    file_splits = df.groupBy("source_file").count().select("source_file", splits)
    tasks = number_rows(file_splits, ["source_file", "share"], "task", start=0)
    task_ranges = tasks.frame.groupBy("source_file").agg(
        F.min("task").alias("_first_task"), F.count("*").alias("_tasks")
    )
    task_id = F.col("_first_task") + F.pmod(F.xxhash64(*table.schema.names), "_tasks")
    joined = lookup(
        df, checkpoint_with_size(task_ranges), ["source_file"], match_nulls=True
    )
    write_table(
        joined.repartitionById(max(tasks.rows, 1), task_id.cast("int")).select(
            *table.schema.names
        ),
        table.folder.path,
        [table.partition_column],
        max_rows_per_file=table.max_rows_per_file,
    )


def refresh_late_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly delivered trips to the table and report which date partitions changed.

    Returns row counts per date before and after. ``touched`` is derived by comparing the two file
    listings, so it confirms that partitions without new trips were not modified.
    """
    ingested_trips, new_trips = split_ingested_and_new_trips(spark, data_dir)
    table = ProcessedTable(spark, new_work_folder(spark, "processed"))
    table.overwrite(clean_trips(ingested_trips))
    files_before = checkpoint(list_data_files(table))
    add_delivery(table, new_trips, "files not in the manifest")
    return changes_by_date(files_before, list_data_files(table))


def compact_processed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips in separate files per delivery, compact the table, and report file statistics.

    Returns one row per pickup date with its trip count, file count and largest file's row count.
    """
    table = ProcessedTable(spark, new_work_folder(spark, "processed"))
    store_by_source_file(
        table, clean_trips(raw_trips(spark, data_dir), carry=["source_file"])
    )
    compact(table)
    return (
        list_data_files(table)
        .groupBy("pickup_date")
        .agg(
            F.sum("rows").alias("trips"),
            F.count("*").alias("data_files"),
            F.max("rows").alias("largest_file_rows"),
        )
    )
