"""Track ingested files and the history of ingest runs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from tripmart.operators.checkpoints import SizedTable, checkpoint_with_metrics
from tripmart.schemas import FILE_NAMES_SCHEMA, build_schema
from tripmart.session import configure_session
from tripmart.sources.dataset import create_empty_df, read_table
from tripmart.sources.files import repartition_files
from tripmart.sources.folders import Folder
from tripmart.sources.ledger import CommitLog
from tripmart.sources.load_table import LOAD_NO, LoadTable

TRIP_FILE_SUFFIX = ".parquet"

# Maps each run summary field to its name and type in the commit log record.
_SUMMARY_FIELDS = {
    "run_no": (LOAD_NO, IntegerType()),
    "run_time": ("recorded_at", StringType()),
    "files_found": ("files_found", LongType()),
    "new_files": ("rows", LongType()),
    "total_files": ("total_rows", LongType()),
    "total_rows": ("trips_landed", LongType()),
}


@dataclass(frozen=True)
class IngestRun:
    """Summary of one run. ``total_rows`` is ``None`` when files are copied without being parsed."""

    run_no: int
    run_time: str
    files_found: int
    new_files: int
    total_files: int
    total_rows: int | None


@dataclass(frozen=True)
class PendingFiles:
    """Trip files awaiting ingestion. ``found`` counts all trip files in the listing."""

    names: SizedTable
    size_bytes: int
    found: int

    def as_tasks(self) -> DataFrame:
        """Return the pending ``file_name`` values, repartitioned across tasks."""
        return repartition_files(self.names.frame, self.names.rows, self.size_bytes)


def is_trip_file(path: Column) -> Column:
    """Check that a path is a top-level file with the trip file suffix (case-sensitive)."""
    return path.endswith(TRIP_FILE_SUFFIX) & ~path.contains("/")


class Manifest:
    """Stores ingested file names in ``manifest`` and one record per run in ``summary``.

    Both are under ``metadata_dir``. The summary record commits a run's file names, which keeps the
    two consistent.
    """

    def __init__(self, spark: SparkSession, metadata_dir: str) -> None:
        self.spark = configure_session(spark)
        folder = Folder(spark, metadata_dir)
        self._runs = CommitLog(folder / "summary")
        self._names = LoadTable(spark, f"{folder.path}/manifest", ledger=self._runs)

    def names(self) -> DataFrame:
        """Return every ingested ``file_name``, or an empty DataFrame if there is no manifest."""
        if self._runs.last() is None:
            return create_empty_df(self.spark, FILE_NAMES_SCHEMA)
        return self._names.read().select("file_name")

    def run_count(self) -> int:
        """Return the number of recorded runs."""
        return self._runs.size()

    def landed_after(self, run_no: int) -> Iterator[tuple[int, list[str]]]:
        """Yield (run number, file names) for each later run that landed files, oldest first."""
        later_runs = takewhile(
            lambda record: record[LOAD_NO] > run_no, self._runs.newest_first()
        )
        for load_no in sorted(
            record[LOAD_NO] for record in later_runs if record["rows"]
        ):
            names_df = (
                self._names.read().filter(F.col(LOAD_NO) == load_no).select("file_name")
            )
            yield load_no, names_df.toArrow()["file_name"].to_pylist()

    def adopt(self, names_df: DataFrame) -> IngestRun:
        """Register externally ingested files from a single-column DataFrame of file names."""
        new_names_df = (
            names_df.toDF("file_name")
            .distinct()
            .join(self.names(), "file_name", "anti")
        )
        return self.record_run(new_names_df, files_found=0, landed_rows=0)

    def pending(self, listing_df: DataFrame) -> PendingFiles:
        """Select the new trip files from a listing of ``file_name`` and ``size_bytes``."""
        ingested_df = self.names().withColumn("_known", F.lit(True))
        is_new = F.col("_known").isNull()
        files_df, metrics = checkpoint_with_metrics(
            listing_df.filter(is_trip_file(F.col("file_name"))).join(
                ingested_df, "file_name", "left"
            ),
            count=F.count_if(is_new),
            name_bytes=F.sum(F.when(is_new, F.octet_length("file_name"))),
            size_bytes=F.sum(F.when(is_new, F.col("size_bytes"))),
            found=F.count("*"),
        )
        new_files_df = files_df.filter(is_new).select("file_name")
        names = SizedTable(new_files_df, metrics["count"], metrics["name_bytes"] or 0)
        return PendingFiles(names, metrics["size_bytes"] or 0, metrics["found"])

    def record_run(
        self,
        landed_files_df: DataFrame,
        files_found: int,
        landed_rows: int | None = None,
    ) -> IngestRun:
        """Commit a run's landed ``file_name`` values and its summary atomically."""
        total_rows = None
        if landed_rows is not None:
            total_rows = landed_rows + (
                (self._runs.last() or {}).get("trips_landed") or 0
            )
        record = self._names.write(
            landed_files_df.select("file_name").hint("rebalance"),
            notes={"files_found": files_found, "trips_landed": total_rows},
        )
        return IngestRun(
            **{name: record[field] for name, (field, _) in _SUMMARY_FIELDS.items()}
        )

    def summary(self) -> DataFrame:
        """Return one row per run, with the fields of ``IngestRun``."""
        runs_df = self._runs.to_frame(build_schema(**dict(_SUMMARY_FIELDS.values())))
        return runs_df.toDF(*_SUMMARY_FIELDS)


def reconcile(listing_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Classify each file in the listing or manifest as ingested, gone, pending or ignored."""
    entry_counts_df = manifest_df.groupBy("file_name").agg(
        F.count("*").alias("manifest_lines")
    )
    status = (
        F.when(F.col("size_bytes").isNull(), "gone")
        .when(F.col("manifest_lines").isNotNull(), "ingested")
        .when(is_trip_file(F.col("file_name")), "pending")
        .otherwise("ignored")
    )
    return listing_df.join(entry_counts_df, "file_name", "full").select(
        "file_name",
        status.alias("status"),
        F.coalesce("manifest_lines", F.lit(0)).alias("manifest_lines"),
        "size_bytes",
    )


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the upload directory with its manifest, without ingesting anything.

    The result has one row per file name on either side, with its ``status``, its number of manifest
    entries, and its size if the file still exists.
    """
    listing_df = read_table(spark, data_dir, "upload_files").select(
        F.col("file_path").alias("file_name"),
        F.octet_length("file_bytes").cast("bigint").alias("size_bytes"),
    )
    return reconcile(listing_df, read_table(spark, data_dir, "upload_manifest"))
