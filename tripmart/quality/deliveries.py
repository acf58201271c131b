"""Source file checks: detect duplicate deliveries and infer each file's date from its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.trips import has_pickup_time, pickup_date
from tripmart.operators.checkpoints import checkpoint_with_size
from tripmart.operators.joins import lookup
from tripmart.schemas import DROPOFF, PICKUP, REQUIRED_COLUMNS, TRIP_KEY_BY_TIME
from tripmart.sources.dataset import raw_trips, read_table


def trace_duplicates(
    raw: DataFrame, files: DataFrame, resend_threshold: float = 0.9
) -> DataFrame:
    """Count each file's distinct trips and duplicates of earlier files, and find their main origin.

    A trip's origin is the earliest-arriving file that contains it; unlisted files sort last, and
    ties are broken by name. This links each file to one origin per trip, rather than to every other
    file containing the trip. Trips are deduplicated within each file before the window sort.
    """
    arrivals = checkpoint_with_size(
        files.select("file_path", "modified_at").toDF("source_file", "arrival")
    )
    arrival_window = Window.partitionBy(*TRIP_KEY_BY_TIME).orderBy(
        F.asc_nulls_last("arrival"), "source_file"
    )
    origin, count = F.col("origin"), F.col("count")
    is_duplicate = origin != F.col("source_file")
    duplicate_count = F.when(is_duplicate, count).otherwise(0)
    main_origin = F.min(F.when(is_duplicate, F.struct(-count, origin)))["origin"]
    trip_file_pairs = raw.select(*TRIP_KEY_BY_TIME, "source_file").distinct()
    return (
        lookup(trip_file_pairs, arrivals, ["source_file"], skewed_like=raw)
        .withColumn("origin", F.first("source_file").over(arrival_window))
        .groupBy("source_file", origin)
        .count()
        .groupBy("source_file")
        .agg(
            F.sum(count).alias("trips"),
            F.sum(duplicate_count).alias("repeated_trips"),
            main_origin.alias("main_origin"),
            F.max(duplicate_count).alias("origin_trips"),
            (F.max(duplicate_count) / F.sum(count) >= resend_threshold).alias(
                "is_resend"
            ),
        )
    )


def infer_file_dates(raw: DataFrame) -> DataFrame:
    """Infer each file's ``file_date`` as its most common pickup date, using the earliest on ties."""
    most_common_date = F.min(F.struct(-F.col("count"), "pickup_date"))["pickup_date"]
    daily_counts = (
        raw.filter(has_pickup_time()).groupBy("source_file", pickup_date()).count()
    )
    return daily_counts.groupBy("source_file").agg(most_common_date.alias("file_date"))


def correct_trip_dates(raw: DataFrame, max_days: int = 365) -> DataFrame:
    """Return trips picked up over ``max_days`` from their file's date, with suggested timestamps.

    Both timestamps shift by the same number of whole days, preserving time of day and duration. A
    dropoff over ``max_days`` from the pickup is assumed to use a different clock and is unchanged.
    """
    offset_days = F.col("days_off")

    def shift_timestamp(column: str) -> Column:
        return F.col(column) - F.make_dt_interval(offset_days)

    same_clock = F.abs(F.datediff(DROPOFF, PICKUP)) <= max_days
    return (
        lookup(
            raw, checkpoint_with_size(infer_file_dates(raw)), ["source_file"], "inner"
        )
        .withColumn("days_off", F.datediff(PICKUP, "file_date"))
        .filter(F.abs(offset_days) > max_days)
        .withColumn("likely_pickup", shift_timestamp(PICKUP))
        .withColumn(
            "likely_dropoff",
            F.when(same_clock, shift_timestamp(DROPOFF)).otherwise(F.col(DROPOFF)),
        )
        .drop("file_date")
    )


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily files that fully or partially duplicate the trips of an earlier file.

    A byte comparison would miss rewritten or truncated files. Returns one row per file, with
    ``is_resend`` set if at least 90% of its trips first arrived in its ``main_origin``.
    """
    return trace_duplicates(
        raw_trips(spark, data_dir), read_table(spark, data_dir, "trip_files")
    )


def misdated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose meter clock was years off, and suggest timestamps on their file's date.

    Cleaning keeps these trips, so they are missing from their month and create spurious partitions.
    """
    return correct_trip_dates(raw_trips(spark, data_dir)).select(
        "source_file",
        "vendor_id",
        *REQUIRED_COLUMNS,
        "days_off",
        "likely_pickup",
        "likely_dropoff",
    )
