"""Validate incoming files so that none can block a stream or be silently skipped.

A stream has a fixed schema and retries a failed batch indefinitely, so it reads from an inbox that
contains only conforming rows. Invalid files are quarantined, and valid files are converted to the
schema regardless of their names and column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.ingest.copying import ingest_folder_validated
from tripmart.ingest.manifest import Manifest
from tripmart.schemas import RAW_TRIPS_SCHEMA
from tripmart.sources.conform import conform_to_schema
from tripmart.sources.folders import Folder, StagingFolder
from tripmart.sources.ledger import CommitLog
from tripmart.sources.parquet import write_table
from tripmart.sources.trip_folder import read_trip_files
from tripmart.streaming.running import read_trip_stream


class FileIngestor:
    """Ingests files from ``source_dir``, with its inbox, manifest and quarantine in ``work_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, work_dir: str) -> None:
        self.spark, self.source_dir = spark, source_dir
        self.quarantine_dir = f"{work_dir}/quarantine"
        self._metadata_dir = f"{work_dir}/metadata"
        self._folder = Folder(spark, work_dir)
        self._inbox = (self._folder / "inbox").make()
        self._admitted = CommitLog(self._folder / "admitted")

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of the existing and future raw trips in the inbox."""
        return read_trip_stream(
            self.spark, self._inbox.path, max_files_per_batch=max_files_per_batch
        )

    def admit(self) -> None:
        """Ingest new files into the inbox atomically and exactly once, even after a restart."""
        folders = self.source_dir, None, self._metadata_dir, self.quarantine_dir
        ingest_folder_validated(self.spark, *folders)
        last_run = (self._admitted.last() or {}).get("run", 0)
        for run, file_names in Manifest(self.spark, self._metadata_dir).landed_after(
            last_run
        ):
            if not self._inbox.has(run_dir := f"run-{run:010d}"):
                staging = StagingFolder(self._folder)
                trips = read_trip_files(self.spark, self.source_dir, file_names)
                write_table(conform_to_schema(trips, RAW_TRIPS_SCHEMA), staging.path)
                self._folder.move(staging.name, self._inbox, run_dir)
            self._admitted.append({"run": run})
