"""Streaming jobs that maintain time-windowed aggregates.

These jobs do not use watermarks. Trips arrive weeks late and some meter clocks run decades ahead,
so a watermark would drop valid rows. Instead, state holds one row per group and time bucket, so it
grows with the time range rather than the number of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, TimestampType

from tripmart.functions.labels import distance_category
from tripmart.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    month_start,
    time_bucket_start,
)
from tripmart.functions.totals import sum_columns, trip_totals
from tripmart.functions.trips import has_pickup_time, has_valid_amounts
from tripmart.schemas import DISTANCE, PICKUP, PICKUP_ZONE, build_schema
from tripmart.session import new_work_folder
from tripmart.sources.dataset import read_table
from tripmart.sources.partitioned_table import PartitionedTable
from tripmart.streaming.running import (
    read_dataset_stream,
    run_available_now,
    for_each_batch,
)

QUARTER_HOUR = HOUR // 4

HOURLY_TOTALS_SCHEMA = build_schema(
    hour_start=TimestampType(),
    distance_category=StringType(),
    trips=LongType(),
    total_fare=DoubleType(),
    total_miles=DoubleType(),
    month=DateType(),
)
ZONE_ACTIVITY_SCHEMA = build_schema(
    pu_location_id=LongType(),
    quarter_start=TimestampType(),
    first_pickup=TimestampType(),
    last_pickup=TimestampType(),
    pickups=LongType(),
    month=DateType(),
)


def hourly_totals_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the target table for ``hourly_totals_job``."""
    return PartitionedTable(spark, path, HOURLY_TOTALS_SCHEMA, "month")


def hourly_totals_job(stream: DataFrame, table: PartitionedTable) -> DataStreamWriter:
    """Aggregate by hour and distance category in the state store, and upsert changed totals.

    Each micro-batch contains cumulative totals, so replaying it after a restart is idempotent.
    """
    merge_keys = ["hour_start", "distance_category"]

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(updates, merge_keys, "anti").unionByName(updates)

    totals = (
        stream.filter(has_pickup_time() & has_valid_amounts())
        .groupBy(
            time_bucket_start(F.col(PICKUP), HOUR).alias("hour_start"),
            distance_category(F.col(DISTANCE)).alias("distance_category"),
        )
        .agg(*trip_totals())
        .withColumn("month", month_start(F.col("hour_start")))
    )
    return for_each_batch(
        totals, lambda batch, _: table.merge(batch, upsert)
    ).outputMode("update")


def zone_activity_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the target table for ``zone_activity_job``."""
    return PartitionedTable(spark, path, ZONE_ACTIVITY_SCHEMA, "month")


def zone_activity_job(stream: DataFrame, table: PartitionedTable) -> DataStreamWriter:
    """Maintain the pickup count and first and last pickup times per zone and 15-minute bucket.

    There are too many groups for a state store, so each micro-batch is merged into the table.
    """
    group_keys = [PICKUP_ZONE, "quarter_start"]

    def combine(existing: DataFrame, delta: DataFrame) -> DataFrame:
        return (
            existing.unionByName(delta)
            .groupBy(*group_keys, "month")
            .agg(*_pickup_aggregations())
        )

    def write_batch(batch: DataFrame, name: str) -> None:
        delta = batch.groupBy(*group_keys).agg(*_pickup_aggregations())
        table.merge(
            delta.withColumn("month", month_start(F.col("quarter_start"))),
            combine,
            name,
        )

    pickups = stream.dropna(subset=[PICKUP, PICKUP_ZONE]).select(
        PICKUP_ZONE,
        time_bucket_start(F.col(PICKUP), QUARTER_HOUR).alias("quarter_start"),
        F.col(PICKUP).alias("first_pickup"),
        F.col(PICKUP).alias("last_pickup"),
        F.lit(1).alias("pickups"),
    )
    return for_each_batch(pickups, write_batch)


def compute_sliding_demand(activity: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum zone activity into pickups per zone over one-hour windows that slide every 15 minutes."""
    offsets = F.explode(F.lit(list(range(0, HOUR, QUARTER_HOUR)))).alias("offset")
    window_start = F.timestamp_seconds(
        F.unix_seconds("quarter_start") - F.col("offset")
    )
    zone_names = zones.select(F.col("location_id").alias(PICKUP_ZONE), "zone_name")
    return (
        activity.select("*", offsets)
        .groupBy(PICKUP_ZONE, window_start.alias("span_start"))
        .agg(*sum_columns("pickups"))
        .join(zone_names, PICKUP_ZONE, "left")
        .select(PICKUP_ZONE, "span_start", "zone_name", "pickups")
    )


def sessionize_demand(activity: DataFrame) -> DataFrame:
    """Group each zone's activity into sessions with at most 15 minutes between pickups.

    Pickups in the same 15-minute bucket always share a session, so only the buckets need sorting.
    """
    zone_window = Window.partitionBy(PICKUP_ZONE).orderBy("quarter_start")
    gap_micros = micros_between(
        F.lag("last_pickup").over(zone_window), F.col("first_pickup")
    )
    return (
        activity.withColumn(
            "after_pause", gap_micros > QUARTER_HOUR * MICROS_PER_SECOND
        )
        .withColumn("spell", F.count_if("after_pause").over(zone_window))
        .groupBy(PICKUP_ZONE, "spell")
        .agg(*_pickup_aggregations())
        .drop("spell")
    )


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly trip, fare and mileage totals per distance category, including late trips.

    Returns the target table after all files are processed, including the most recent hour.
    """
    root = new_work_folder(spark, "stream")
    table = hourly_totals_table(spark, f"{root}/hourly_totals")
    run_available_now(
        hourly_totals_job(read_dataset_stream(spark, data_dir), table),
        f"{root}/progress",
    )
    return table.read().drop("month")


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed pickups per zone over one-hour windows that slide every 15 minutes.

    Returns one row per zone and ``span_start`` with pickups. Each pickup falls in four windows.
    """
    zones = read_table(spark, data_dir, "taxi_zones")
    return compute_sliding_demand(_read_streamed_activity(spark, data_dir), zones)


def stream_pickup_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each zone's pickups from the trip stream.

    A session ends after more than 15 minutes without a pickup. Sessions are computed from the
    stored activity at query time, so a late-arriving trip can still merge two of them.
    """
    return sessionize_demand(_read_streamed_activity(spark, data_dir))


def _read_streamed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_folder(spark, "stream")
    table = zone_activity_table(spark, f"{root}/zone_activity")
    run_available_now(
        zone_activity_job(read_dataset_stream(spark, data_dir), table),
        f"{root}/progress",
    )
    return table.read()


def _pickup_aggregations() -> list[Column]:
    return [
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        *sum_columns("pickups"),
    ]
