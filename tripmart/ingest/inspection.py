"""Source file reports: validation, schema drift and duplicate detection.

An ``archive`` is a table of small files with ``file_path``, ``modified_at`` and ``file_bytes``.
Each file is inspected in the task that scans it, so file contents are never shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import asdict
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tripmart.operators.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_with_size,
)
from tripmart.operators.joins import lookup
from tripmart.operators.records import map_records
from tripmart.schemas import build_schema
from tripmart.session import new_work_folder
from tripmart.sources.dataset import read_table
from tripmart.sources.files import FileStore, parallelize_folder_files
from tripmart.sources.folders import Folder
from tripmart.sources.parquet import write_table
from tripmart.sources.parquet_files import (
    DECODING_ERRORS,
    validate_file,
    open_parquet,
    sql_type,
)

logger = logging.getLogger(__name__)

VALIDATION_SCHEMA = build_schema(
    file_path=StringType(),
    row_count=LongType(),
    missing_columns=StringType(),
    error=StringType(),
)
FOOTER_SCHEMA = build_schema(
    column_name=StringType(),
    column_type=StringType(),
    rows=LongType(),
    arrival=LongType(),
)


def validate_archive(archive: DataFrame) -> DataFrame:
    """Fully decode each file and report whether it is valid, along with any ``error``."""

    def validate(file_path: str, file_bytes: bytes) -> Iterator[dict[str, Any]]:
        yield {
            "file_path": file_path,
            **asdict(validate_file(pa.BufferReader(file_bytes))),
        }

    return _build_validation_report(
        map_records(
            archive.select("file_path", "file_bytes"), validate, VALIDATION_SCHEMA
        )
    )


def validate_folder(spark: SparkSession, path: str) -> DataFrame:
    """Validate a folder's top-level files like ``validate_archive``. Files may be of any size."""
    store = FileStore(Folder(spark, path))

    def validate(file_name: str) -> Iterator[dict[str, Any]]:
        with store.open(file_name) as stream:
            yield {"file_path": file_name, **asdict(validate_file(stream))}

    return _build_validation_report(
        map_records(parallelize_folder_files(spark, store), validate, VALIDATION_SCHEMA)
    )


def report_unreadable(results: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``results`` and write out the ``file_path`` and ``error`` of any failed rows.

    Logs the output path. Returns the checkpointed results and the number of rows without an error.
    """
    has_error = F.col("error").isNotNull()
    results, metrics = checkpoint_with_metrics(
        results, bad=F.count_if(has_error), good=F.count_if(~has_error)
    )
    if metrics["bad"]:
        path = new_work_folder(results.sparkSession, "unreadable-files")
        write_table(results.filter(has_error).select("file_path", "error"), path)
        logger.warning(
            "%d files cannot be read; each one's reason is in %s", metrics["bad"], path
        )
    return results, metrics["good"]


def detect_schema_drift(archive: DataFrame) -> DataFrame:
    """List each distinct column name and type in the Parquet footers and flag type conflicts."""

    def read_footer_columns(
        file_bytes: bytes, arrival: int
    ) -> Iterator[dict[str, Any]]:
        try:
            parquet_file = open_parquet(pa.BufferReader(file_bytes))
            columns = {
                (field.name, sql_type(field.type))
                for field in parquet_file.schema_arrow
            }
        except DECODING_ERRORS:
            return
        file_metadata = {"rows": parquet_file.metadata.num_rows, "arrival": arrival}
        for name, column_type in columns:
            yield {"column_name": name, "column_type": column_type, **file_metadata}

    files = archive.select("file_bytes", F.unix_micros("modified_at").alias("arrival"))
    name_window = Window.partitionBy(F.lower("column_name"))
    has_conflict = F.min("column_type").over(name_window) != F.max("column_type").over(
        name_window
    )
    return (
        map_records(files, read_footer_columns, FOOTER_SCHEMA)
        .groupBy("column_name", "column_type")
        .agg(
            F.count("*").alias("files"),
            F.sum("rows").alias("declared_rows"),
            F.timestamp_micros(F.min("arrival")).alias("first_seen"),
            F.timestamp_micros(F.max("arrival")).alias("last_seen"),
        )
        .withColumn("type_conflict", has_conflict)
    )


def find_duplicate_files(archive: DataFrame) -> DataFrame:
    """Find non-empty duplicate files by content hash and pair each with the earliest copy."""
    digests = checkpoint(
        archive.select(
            "file_path",
            "modified_at",
            F.octet_length("file_bytes").cast("bigint").alias("size_bytes"),
            F.sha2("file_bytes", 256).alias("digest"),
        ).filter(F.col("size_bytes") > 0)
    )
    earliest_path = F.min(F.struct("modified_at", "file_path"))["file_path"]
    originals = (
        digests.groupBy("digest")
        .agg(earliest_path.alias("original_path"), F.count("*").alias("files"))
        .filter(F.col("files") > 1)
    )
    return (
        lookup(digests, checkpoint_with_size(originals), ["digest"], "inner")
        .filter(F.col("file_path") != F.col("original_path"))
        .select("file_path", "original_path", "size_bytes")
    )


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload is readable and has the required columns.

    Returns one row per file. Read errors are written to a separate table, whose path is logged.
    """
    results, _ = report_unreadable(
        validate_archive(read_table(spark, data_dir, "upload_files"))
    )
    return results.drop("error")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column names and types found across uploads and when they appeared.

    Returns one row per name and type, with file and row counts and first and last arrival times.
    ``type_conflict`` flags columns that would make a plain ``mergeSchema`` read of the folder fail.
    """
    return detect_schema_drift(read_table(spark, data_dir, "upload_files"))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were uploaded again under a different name.

    The manifest tracks only names, so these would be ingested twice. Returns one row per
    duplicate, with the earliest copy as ``original_path``.
    """
    return find_duplicate_files(read_table(spark, data_dir, "upload_files"))


def _build_validation_report(results: DataFrame) -> DataFrame:
    return results.select(
        "file_path",
        F.col("error").isNull().alias("readable"),
        "row_count",
        "missing_columns",
        F.col("missing_columns").eqNullSafe("").alias("is_valid"),
        "error",
    )
