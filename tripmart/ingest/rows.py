"""Ingest new files into the landing table, tagging each row with its source file."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.ingest.landing import LandingTable
from tripmart.ingest.manifest import IngestRun, Manifest
from tripmart.operators.checkpoints import SizedTable
from tripmart.operators.joins import lookup
from tripmart.schemas import PICKUP
from tripmart.session import new_work_folder
from tripmart.sources.dataset import raw_trips, read_table
from tripmart.sources.files import list_files
from tripmart.sources.trip_folder import read_trip_files

logger = logging.getLogger(__name__)


class TripSource(Protocol):
    """Interface for a source of trip files."""

    def listing(self) -> DataFrame:
        """Return the ``file_name`` and ``size_bytes`` of every file in the source."""

    def rows_of(self, names: SizedTable) -> DataFrame:
        """Read the rows of the named files, with ``source_file`` set."""


@dataclass(frozen=True)
class FolderSource:
    """A source backed by a directory of Parquet files. Only the requested files are read."""

    spark: SparkSession
    path: str

    def listing(self) -> DataFrame:
        return list_files(self.spark, self.path)

    def rows_of(self, names: SizedTable) -> DataFrame:
        requested_files = names.frame.toArrow()["file_name"].to_pylist()
        return read_trip_files(self.spark, self.path, requested_files)


@dataclass(frozen=True)
class TableSource:
    """A source backed by two tables: a ``files`` listing and the ``trips`` in those files."""

    files: DataFrame
    trips: DataFrame

    @classmethod
    def of_dataset(cls, spark: SparkSession, data_dir: str) -> TableSource:
        """Create a source from a dataset's daily files."""
        return cls(
            read_table(spark, data_dir, "trip_files"), raw_trips(spark, data_dir)
        )

    def before(self, cutoff: str) -> TableSource:
        """Return a source that lists only the files modified before ``cutoff``."""
        return TableSource(self.files.filter(F.col("modified_at") < cutoff), self.trips)

    def listing(self) -> DataFrame:
        unknown_size = F.lit(None).cast("bigint").alias("size_bytes")
        return self.files.select(F.col("file_path").alias("file_name"), unknown_size)

    def rows_of(self, names: SizedTable) -> DataFrame:
        requested_files = names.select(F.col("file_name").alias("source_file"))
        return lookup(self.trips, requested_files, ["source_file"], "semi")


def ingest_rows(
    spark: SparkSession, source: TripSource, landing_dir: str, metadata_dir: str
) -> IngestRun:
    """Land the rows of all trip files not yet in the manifest, then record the run.

    If a run fails between the two steps, the next one reloads the same files and overwrites them.
    """
    manifest = Manifest(spark, metadata_dir)
    pending = manifest.pending(source.listing())
    landed_rows = 0
    if pending.names.rows:
        landed_rows = LandingTable(spark, landing_dir).land(
            source.rows_of(pending.names)
        )
    run = manifest.record_run(pending.names.frame, pending.found, landed_rows)
    logger.info("Landed %d rows in %s: %s", landed_rows, landing_dir, run)
    return run


def summarise_landed(landed_df: DataFrame) -> DataFrame:
    """Return the row count and pickup time range of each landed file."""
    return landed_df.groupBy("source_file").agg(
        F.count("*").alias("landed_rows"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )


def ingest_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the daily files not yet in the manifest and summarise each, including empty files.

    Each file's ``landed_rows`` and its first and last pickup are read back from the landing table.
    """
    work_dir = new_work_folder(spark, "ingest")
    landing_dir = f"{work_dir}/landing"
    metadata_dir = f"{work_dir}/metadata"
    ingested_df = read_table(spark, data_dir, "ingest_manifest")
    manifest = Manifest(spark, metadata_dir)
    manifest.adopt(ingested_df)
    ingest_rows(
        spark, TableSource.of_dataset(spark, data_dir), landing_dir, metadata_dir
    )
    new_files_df = (
        manifest.names().join(ingested_df, "file_name", "anti").toDF("source_file")
    )
    summary_df = summarise_landed(LandingTable(spark, landing_dir).read())
    return new_files_df.join(summary_df, "source_file", "left").fillna(
        {"landed_rows": 0}
    )


def ingest_successive_runs(
    spark: SparkSession,
    data_dir: str,
    run_times: tuple[str | None, ...] = ("2024-01-01", "2024-02-01", None, None),
) -> DataFrame:
    """Ingest once at each of the ``run_times`` (``None`` means now) and return the summary log.

    Each run lists the files that arrived before its run time, and runs share state only through the
    stored manifest. The result has one row per run, including runs with no new files.
    """
    work_dir = new_work_folder(spark, "ingest")
    source = TableSource.of_dataset(spark, data_dir)
    for run_time in run_times:
        snapshot = source if run_time is None else source.before(run_time)
        ingest_rows(spark, snapshot, f"{work_dir}/landing", f"{work_dir}/metadata")
    return Manifest(spark, f"{work_dir}/metadata").summary().drop("run_time")
