"""Helpers for reading trip files as a stream and running checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmart.schemas import RAW_TRIPS_SCHEMA
from tripmart.session import SizeThreshold, configure_session
from tripmart.sources.files import list_files
from tripmart.sources.folders import Folder, escape_glob
from tripmart.sources.parquet import WRITE_OPTIONS
from tripmart.sources.trip_folder import UNSCANNABLE_FILES_GLOB, scanned_file_name

# Split a backlog into micro-batches of this size, so that a failure reprocesses at most one batch.
MAX_BATCH_BYTES = SizeThreshold("spark.tripmart.streamBatchBytes", 64 * 1024**3)


def read_trip_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream raw trips from the ``.parquet`` files in ``folder`` using an explicit schema.

    A null ``source_file`` defaults to the input file name. Raises if Spark would skip a file because
    of its name. Use ``admission.FileIngestor`` for such files and for those with schema drift.
    """
    require_streamable_names(spark, folder)
    reader = (
        configure_session(spark)
        .readStream.schema(RAW_TRIPS_SCHEMA)
        .option("pathGlobFilter", "*.parquet")
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES.of(spark))
    # By default, Spark ignores files modified over a week before the newest file it has seen.
    trips = reader.option("maxFileAge", "36500d").parquet(
        f"{escape_glob(str(folder))}/{pattern}"
    )
    return trips.withColumn(
        "source_file", F.coalesce("source_file", scanned_file_name())
    )


def require_streamable_names(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` contains a trip file that a stream would silently skip."""
    if skipped := Folder(spark, folder).names(UNSCANNABLE_FILES_GLOB):
        raise ValueError(
            f"A stream cannot read {skipped[0]} in {folder}; admit it through a gate"
        )


def read_dataset_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's raw trips directly from ``data_dir``."""
    return read_trip_stream(spark, data_dir, "{raw_trips.parquet}")


def arrival_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_path`` and ``modified_at`` for each file in ``folder`` without opening it."""
    return list_files(spark, folder).selectExpr("file_name AS file_path", "modified_at")


def for_each_batch(
    stream: DataFrame, write_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call ``write_batch`` with each micro-batch and a batch name that is stable across replays.

    Tables use the name as an idempotency key, turning at-least-once replay into exactly-once writes.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch, f"stream {query_id} batch {batch_id}")

    return stream.writeStream.foreachBatch(process_batch)


def run_available_now(job: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all available files not yet recorded in the checkpoint, then stop."""
    query = (
        job.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def start_polling_query(
    job: DataStreamWriter, checkpoint_dir: str, interval: str = "1 minute"
) -> StreamingQuery:
    """Start a query that polls for new files at the given interval until it is stopped."""
    return (
        job.option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=interval)
        .start()
    )


def backfill(
    trips: DataFrame, build_job: Callable[[DataFrame], DataStreamWriter], work_dir: str
) -> None:
    """Replay stored trips through a streaming job in two batches, with a restart in between.

    All rows from the same source file go into the same batch.
    """
    inbox = f"{work_dir}/inbox"
    in_first_batch = F.xxhash64("source_file") < 0
    for batch in (trips.filter(in_first_batch), trips.filter(~in_first_batch)):
        batch.write.options(**WRITE_OPTIONS).parquet(inbox, mode="append")
        run_available_now(
            build_job(read_trip_stream(trips.sparkSession, inbox)),
            f"{work_dir}/progress",
        )
