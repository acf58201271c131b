"""Streaming jobs that incrementally update trip tables without dropping late-arriving rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tripmart.functions.labels import first_match
from tripmart.functions.times import HOUR, MICROS_PER_SECOND, micros_between
from tripmart.functions.trips import pickup_date
from tripmart.ingest.rows import summarise_landed
from tripmart.operators.checkpoints import checkpoint_with_size
from tripmart.operators.joins import join_on, lookup, prefilter_by_keys
from tripmart.processing.cleaning import clean_trips
from tripmart.processing.job import ProcessedTable
from tripmart.schemas import PICKUP, RAW_TRIPS_SCHEMA, REQUIRED_COLUMNS, TRIP_KEY
from tripmart.session import new_work_folder
from tripmart.sources.dataset import raw_trips, read_table
from tripmart.sources.parquet import repartition_for_write, needs_repartition
from tripmart.sources.partitioned_table import PartitionedTable
from tripmart.star.schema import StarSchema
from tripmart.streaming.running import (
    backfill,
    read_dataset_stream,
    run_available_now,
    for_each_batch,
)

DISTINCT_TRIPS_SCHEMA = StructType(
    [
        *(RAW_TRIPS_SCHEMA[name] for name in TRIP_KEY),
        StructField("pickup_date", DateType()),
    ]
)
LANE_TRIPS_SCHEMA = StructType([*RAW_TRIPS_SCHEMA, StructField("lane", StringType())])

LATE_AFTER_HOURS = 48


def landing_job(stream: DataFrame, landing_dir: str) -> DataStreamWriter:
    """Append all rows unchanged. The file sink's commit log guarantees exactly-once writes."""
    return stream.writeStream.format("parquet").options(
        path=landing_dir, compression="snappy"
    )


def processing_job(stream: DataFrame, table: ProcessedTable) -> DataStreamWriter:
    """Append cleaned trips to a processed table in the format that batch jobs build and compact."""

    def write_batch(batch: DataFrame, name: str) -> None:
        # A micro-batch does not expose its input files, so the table would skip this check.
        if table.clustered and needs_repartition(batch, table.partition_column):
            batch = repartition_for_write(batch, table.partition_column)
        table.append(batch, name)

    return for_each_batch(clean_trips(stream), write_batch)


def star_job(stream: DataFrame, star: StarSchema) -> DataStreamWriter:
    """Load each micro-batch into the star schema, adding new dimension members as they appear."""
    return for_each_batch(clean_trips(stream), star.load)


def distinct_trips_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the target table for ``dedupe_job``."""
    return PartitionedTable(spark, path, DISTINCT_TRIPS_SCHEMA, "pickup_date")


def dedupe_job(stream: DataFrame, table: PartitionedTable) -> DataStreamWriter:
    """Deduplicate the stream, appending only the first occurrence of each trip.

    Anti-joining against the target table avoids unbounded streaming state. Duplicates share a
    pickup date, so each micro-batch is compared only with the partitions for its own dates.
    """

    def write_batch(batch: DataFrame, name: str) -> None:
        if table.has_applied(name):
            return
        new_trips = batch.distinct()
        if dates := table.stored_partitions_of(batch.select(pickup_date())):
            checkpointed = checkpoint_with_size(new_trips)
            existing_trips = prefilter_by_keys(table.read(dates), checkpointed)
            new_trips = join_on(checkpointed.frame, existing_trips, TRIP_KEY, "anti")
        table.append(new_trips.select("*", pickup_date()), name)

    return for_each_batch(stream.select(*TRIP_KEY), write_batch)


def lanes_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the target table for ``routing_job``, partitioned by arrival status (``lane``)."""
    return PartitionedTable(spark, path, LANE_TRIPS_SCHEMA, "lane", clustered=True)


def with_lanes(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Add a ``lane`` column that classifies each row by the delay from pickup to file arrival."""
    arrivals = checkpoint_with_size(
        files.select("file_path", "modified_at").toDF("source_file", "_arrival")
    )
    delay = micros_between(F.col(PICKUP), F.col("_arrival"))
    status = first_match(
        [
            ("unknown", delay.isNull()),
            ("future", delay < 0),
            ("late", delay > LATE_AFTER_HOURS * HOUR * MICROS_PER_SECOND),
        ],
        "on_time",
    )
    return lookup(trips, arrivals, ["source_file"]).select(
        *trips.columns, status.alias("lane")
    )


def routing_job(
    stream: DataFrame, table: PartitionedTable, list_files: Callable[[], DataFrame]
) -> DataStreamWriter:
    """Route rows to ``lane`` partitions, refreshing the listing per batch to include new files."""
    return for_each_batch(
        stream, lambda batch, name: table.append(with_lanes(batch, list_files()), name)
    )


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trip files into a landing directory and return a summary per source file.

    Trips arrive in two batches, and the query restarts from its checkpoint for the second.
    """
    root = new_work_folder(spark, "stream")
    landing_dir = f"{root}/landing"
    backfill(
        raw_trips(spark, data_dir),
        lambda stream: landing_job(stream, landing_dir),
        root,
    )
    return summarise_landed(spark.read.schema(RAW_TRIPS_SCHEMA).parquet(landing_dir))


def stream_process_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich the trip stream into a processed table, and return that table.

    The rows and layout match the output of the ``process_trips`` batch job.
    """
    root = new_work_folder(spark, "stream")
    table = ProcessedTable(spark, f"{root}/processed")
    run_available_now(
        processing_job(read_dataset_stream(spark, data_dir), table), f"{root}/progress"
    )
    return table.read()


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema incrementally from a stream and return facts with dimension attributes.

    Surrogate keys are assigned as values first appear, so they depend on batching but never change.
    """
    root = new_work_folder(spark, "stream")
    star = StarSchema(spark, f"{root}/star")
    trips = raw_trips(spark, data_dir).select("source_file", *REQUIRED_COLUMNS)
    backfill(trips, lambda stream: star_job(stream, star), root)
    return star.described_facts("pickup_datetime", "distance_category").select(
        "time_id",
        "distance_id",
        "trip_id",
        "pickup_datetime",
        "trip_distance",
        "distance_category",
        "fare_amount",
    )


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip stream and return the distinct trips.

    Duplicates are dropped and first occurrences are kept, regardless of how late they arrive.
    """
    root = new_work_folder(spark, "stream")
    table = distinct_trips_table(spark, f"{root}/distinct")
    run_available_now(
        dedupe_job(read_dataset_stream(spark, data_dir), table), f"{root}/progress"
    )
    return table.read().select(*TRIP_KEY)


def stream_route_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream into on-time, late and future-dated rows, and count them per source file.

    The table is partitioned by ``lane``, so corrections can read just the ``late`` partition.
    Rows with no pickup time or no match in the file listing go to the ``unknown`` partition.
    """
    root = new_work_folder(spark, "stream")
    table = lanes_table(spark, f"{root}/lanes")
    stream = read_dataset_stream(spark, data_dir)
    job = routing_job(stream, table, lambda: read_table(spark, data_dir, "trip_files"))
    run_available_now(job, f"{root}/progress")
    return (
        table.read()
        .groupBy("source_file", "lane")
        .agg(F.count("*").alias("trips"), F.min(PICKUP).alias("first_pickup"))
    )
