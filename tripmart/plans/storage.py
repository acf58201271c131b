"""The directory layout of a trip store and its two ingestion strategies."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tripmart.ingest.copying import ingest_folder, ingest_folder_validated
from tripmart.ingest.landing import LandingTable
from tripmart.ingest.manifest import TRIP_FILE_SUFFIX, IngestRun
from tripmart.ingest.rows import TripSource, ingest_rows
from tripmart.sources.folders import Folder
from tripmart.sources.trip_folder import read_trip_files, read_trip_folder


class Storage:
    """All pipeline output paths under one ``root``. The star schema is stored directly in the root.

    The ``raw`` directory holds either copies of the source files or a landing table of their rows.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.raw = f"{self.root}/raw"
        self.processed = f"{self.root}/processed"
        self.metadata = f"{self.root}/metadata"
        self.quarantine = f"{self.root}/quarantine"
        self.run_log = f"{self.metadata}/run_log"

    def create(self) -> None:
        """Create any missing directories, leaving existing ones unchanged."""
        for path in (self.raw, self.processed, self.metadata):
            Folder(self.spark, path).make()

    def landed_trips(self, file_names: Sequence[str] | None = None) -> DataFrame:
        """Read trips from all landed files, or scan only ``file_names`` if given."""
        raw_folder = Folder(self.spark, self.raw)
        pattern = f"*{TRIP_FILE_SUFFIX}"
        if not raw_folder.count(pattern):
            return LandingTable(self.spark, self.raw).read(file_names)
        if file_names is None:
            return read_trip_folder(self.spark, self.raw, drifting=True)
        return read_trip_files(self.spark, self.raw, file_names, drifting=True)

    def corrections(self) -> int:
        """Return the number of times landed rows were replaced with rows from corrected files."""
        return LandingTable(self.spark, self.raw).corrections()


class Ingestion(Protocol):
    """A strategy for ingesting trips. A store must always use the same strategy."""

    def ingest(self, storage: Storage) -> IngestRun:
        """Ingest any new source data."""


@dataclass(frozen=True)
class FileIngestion:
    """Copy a directory's files unchanged; with ``validate``, copy only those that pass validation."""

    source_dir: str
    validate: bool = False

    def ingest(self, storage: Storage) -> IngestRun:
        paths = (self.source_dir, storage.raw, storage.metadata)
        if self.validate:
            return ingest_folder_validated(storage.spark, *paths, storage.quarantine)[0]
        return ingest_folder(storage.spark, *paths)


@dataclass(frozen=True)
class RowIngestion:
    """Load rows from source files into a landing table that also accepts corrected files."""

    delivery: TripSource

    def ingest(self, storage: Storage) -> IngestRun:
        return ingest_rows(storage.spark, self.delivery, storage.raw, storage.metadata)
