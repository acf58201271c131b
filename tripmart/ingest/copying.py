"""Copy new files byte for byte to the landing folder using parallel Spark tasks.

Each file gets its final name only once fully written, and the manifest is updated only after all
files in the run have landed. An interrupted run is therefore safe to retry.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tripmart.ingest.manifest import IngestRun, Manifest, is_trip_file
from tripmart.operators.checkpoints import checkpoint_with_metrics
from tripmart.operators.records import map_records
from tripmart.schemas import FILE_NAMES_SCHEMA, build_schema
from tripmart.session import run_in_parallel, new_work_folder
from tripmart.sources.dataset import read_table
from tripmart.sources.files import (
    FileStore,
    compute_checksums,
    list_files,
    unpack_files,
)
from tripmart.sources.folders import Folder
from tripmart.sources.load_table import LOAD_NO, LoadTable
from tripmart.sources.parquet_files import validate_file

logger = logging.getLogger(__name__)

RETIRED = "_retired"
OUTCOME_SCHEMA = build_schema(
    file_name=StringType(),
    outcome=StringType(),
    landed_rows=LongType(),
    reason=StringType(),
)


def ingest_folder(
    spark: SparkSession, source_dir: str, landing_dir: str, metadata_dir: str
) -> IngestRun:
    """Copy all trip files not yet in the manifest, without validation, and record the run."""
    manifest = Manifest(spark, metadata_dir)
    pending = manifest.pending(list_files(spark, source_dir))
    source = FileStore(Folder(spark, source_dir))
    landing = FileStore(Folder(spark, landing_dir).make())

    def copy_file(file_name: str) -> Iterator[dict[str, Any]]:
        landing.copy_from(source, file_name)
        yield {"file_name": file_name}

    run = manifest.record_run(
        map_records(pending.as_tasks(), copy_file, FILE_NAMES_SCHEMA), pending.found
    )
    logger.info("Ingested %s: %s", source_dir, run)
    return run


def ingest_folder_validated(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str | None,
    metadata_dir: str,
    quarantine_dir: str,
) -> tuple[IngestRun, DataFrame]:
    """Validate new files, ingesting the valid ones and quarantining the rest.

    Returns the run and each new file's outcome. Failures are written to the quarantine's
    ``reasons`` table. Quarantined files are not added to the manifest, so a later run can ingest a
    corrected file and archive the invalid copy in a subfolder. Without a ``landing_dir``, valid
    files are recorded but not copied, for callers that read them in place.
    """
    manifest = Manifest(spark, metadata_dir)
    pending = manifest.pending(list_files(spark, source_dir))
    source = FileStore(Folder(spark, source_dir))
    landing = FileStore(Folder(spark, landing_dir).make()) if landing_dir else None
    archive_dir = f"{RETIRED}/{uuid.uuid4().hex}"
    quarantine = FileStore(Folder(spark, quarantine_dir).make())

    def validate_and_route(file_name: str) -> Iterator[dict[str, Any]]:
        with source.open(file_name) as stream:
            validation = validate_file(stream)
        if validation.error:
            target = quarantine
            outcome = "unreadable"
            row_count = 0
        elif validation.missing_columns:
            target = quarantine
            outcome = "missing_columns"
            row_count = 0
        else:
            target = landing
            outcome = "landed"
            row_count = validation.row_count
        if target:
            target.copy_from(source, file_name)
        if outcome == "landed" and quarantine.has(file_name):
            quarantine.move(file_name, f"{archive_dir}/{file_name}")
        reason = validation.error or validation.missing_columns or None
        yield {
            "file_name": file_name,
            "outcome": outcome,
            "landed_rows": row_count,
            "reason": reason,
        }

    is_landed = F.col("outcome") == "landed"
    outcomes, metrics = checkpoint_with_metrics(
        map_records(pending.as_tasks(), validate_and_route, OUTCOME_SCHEMA),
        rows=F.sum("landed_rows"),
        held=F.count_if(~is_landed),
    )
    if metrics["held"]:
        reasons = outcomes.filter(~is_landed).select("file_name", "outcome", "reason")
        get_quarantine_reasons_table(spark, quarantine_dir).write(reasons)
        logger.warning("Quarantined %d files in %s", metrics["held"], quarantine_dir)
    run = manifest.record_run(
        outcomes.filter(is_landed), pending.found, metrics["rows"] or 0
    )
    logger.info("Ingested %s: %s", source_dir, run)
    return run, outcomes


def get_quarantine_reasons_table(spark: SparkSession, quarantine_dir: str) -> LoadTable:
    """Return the table that records why files were quarantined in each run."""
    return LoadTable(spark, f"{quarantine_dir}/reasons")


def list_quarantined_files(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """List the currently quarantined files with their latest ``outcome`` and ``reason``."""
    history = get_quarantine_reasons_table(spark, quarantine_dir).read()
    quarantined_df = history.join(
        list_files(spark, quarantine_dir), "file_name", "semi"
    )
    latest_values = [
        F.max_by(name, LOAD_NO).alias(name) for name in ("outcome", "reason")
    ]
    return quarantined_df.groupBy("file_name").agg(*latest_values)


def restore_uploads(spark: SparkSession, data_dir: str, source_dir: str) -> None:
    """Extract the trip files from the ``upload_files`` table into ``source_dir``."""
    uploads = read_table(spark, data_dir, "upload_files")
    unpack_files(uploads.filter(is_trip_file(F.col("file_path"))), source_dir)


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads not yet in the manifest and return their sizes and MD5 checksums.

    Returns one row per landed file. Checksums are computed from the landed copies, so they can be
    used to verify integrity.
    """
    source_dir, landing_dir, metadata_dir, _ = _prepare_ingest_folders(spark, data_dir)
    ingest_folder(spark, source_dir, landing_dir, metadata_dir)
    return compute_checksums(spark, landing_dir)


def ingest_validated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest or quarantine uploads not yet in the manifest and return each file's outcome.

    The ``outcome`` is ``landed``, ``unreadable`` or ``missing_columns``. ``landed_rows`` is zero
    for quarantined files.
    """
    _, outcomes = ingest_folder_validated(
        spark, *_prepare_ingest_folders(spark, data_dir)
    )
    return outcomes.drop("reason")


def _prepare_ingest_folders(
    spark: SparkSession, data_dir: str
) -> tuple[str, str, str, str]:
    """Restore a source folder and a manifest from a dataset's upload tables.

    Returns the source, landing, metadata and quarantine folders for an ingest run.
    """
    work_dir = new_work_folder(spark, "uploads")
    source_dir = f"{work_dir}/source"
    metadata_dir = f"{work_dir}/metadata"
    run_in_parallel(
        spark,
        lambda: restore_uploads(spark, data_dir, source_dir),
        lambda: Manifest(spark, metadata_dir).adopt(
            read_table(spark, data_dir, "upload_manifest")
        ),
    )
    return source_dir, f"{work_dir}/landing", metadata_dir, f"{work_dir}/quarantine"
