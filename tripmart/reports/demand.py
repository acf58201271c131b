"""Reports on trip demand over time and the fleet capacity needed to serve it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.labels import (
    DISTANCE_CATEGORIES,
    distance_category,
    time_of_day,
)
from tripmart.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    HOURS_PER_WEEK,
    hour_of_week,
    time_bucket_index,
)
from tripmart.functions.totals import sum_columns
from tripmart.functions.trips import has_pickup_time, has_valid_amounts
from tripmart.schemas import DISTANCE, DROPOFF, FARE, PICKUP
from tripmart.sources.dataset import raw_trips

MINUTES_PER_DAY = DAY // MINUTE


def demand_by_week_hour(raw_df: DataFrame) -> DataFrame:
    """Return trip count, share of daily trips, mean fare and rank for all 168 hours of the week."""
    trips_df = raw_df.filter(has_pickup_time() & has_valid_amounts()).select(
        hour_of_week(F.col(PICKUP)).alias("id"), FARE
    )
    all_hours_df = raw_df.sparkSession.range(HOURS_PER_WEEK, numPartitions=1)
    hourly_df = (
        trips_df.unionByName(all_hours_df, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.count(FARE).alias("trips"), F.avg(FARE).alias("avg_fare"))
        .coalesce(1)
        .withColumn("day_of_week", (F.col("id") / 24).cast("int") + 1)
    )
    daily_trips = F.sum("trips").over(Window.partitionBy("day_of_week"))
    return hourly_df.select(
        "day_of_week",
        (F.col("id") % 24).cast("int").alias("hour_of_day"),
        "trips",
        F.try_divide("trips", daily_trips).alias("share_of_day"),
        "avg_fare",
        F.rank().over(Window.orderBy(F.desc("trips"))).alias("busy_rank"),
    )


def find_peak_windows(raw_df: DataFrame, minutes: int = 60) -> DataFrame:
    """Find each day's sliding window of ``minutes`` with the most pickups, earliest first on ties.

    A window belongs to the day it starts on. The peak window either starts at midnight or ends in
    a minute with pickups, so only those candidates are evaluated. The first minutes of each day are
    replicated to the previous day's partition to cover windows that cross midnight.
    """
    if not 0 < minutes <= MINUTES_PER_DAY:
        raise ValueError(
            f"A span lasts from one minute to one day, not {minutes} minutes"
        )
    minute, day = F.col("minute"), F.col("day")
    first_minute = minute - (minutes - 1)
    pickup_day = F.floor(minute / MINUTES_PER_DAY)
    partition_days = F.array_distinct(
        F.array(pickup_day, F.floor(first_minute / MINUTES_PER_DAY))
    )
    trailing_window = (
        Window.partitionBy(day).orderBy(minute).rangeBetween(1 - minutes, 0)
    )
    start = F.greatest(first_minute, day * MINUTES_PER_DAY)
    peak = F.min(F.struct((-F.col("span_trips")).alias("fewer"), start.alias("start")))
    return (
        raw_df.filter(has_pickup_time() & has_valid_amounts())
        .groupBy(time_bucket_index(F.col(PICKUP), MINUTE).alias("minute"))
        .count()
        .withColumn("day", F.explode(partition_days))
        .withColumn("span_trips", F.sum("count").over(trailing_window))
        .groupBy(day)
        .agg(
            F.date_from_unix_date(day.cast("int")).alias("pickup_date"),
            F.timestamp_seconds(peak["start"] * MINUTE).alias("span_start"),
            F.max("span_trips").alias("span_trips"),
            F.sum(F.when(pickup_day == day, F.col("count"))).alias("day_trips"),
        )
        .dropna(subset="day_trips")
        .drop("day")
    )


def hourly_concurrency(raw_df: DataFrame, max_hours: int = 24) -> DataFrame:
    """Compute active trips, peak concurrent trips and occupied minutes for each clock hour.

    The running count is computed in two stages: within each second, then across the seconds of each
    hour. This limits each sort to a million timestamps or 3,600 seconds, regardless of trip volume.
    """
    change = F.col("change")
    per_timestamp_df = (
        _build_concurrency_events(raw_df, max_hours)
        .groupBy("hour", "instant")
        .agg(F.sum(change).alias("change"), F.count_if(change > 0).alias("entries"))
        .withColumn("second", F.floor(F.col("instant") / MICROS_PER_SECOND))
    )
    per_second_window = Window.partitionBy("hour", "second").orderBy("instant")
    per_second_df = (
        per_timestamp_df.withColumn("rise", F.sum(change).over(per_second_window))
        .groupBy("hour", "second")
        .agg(
            *sum_columns("change", "entries"),
            F.max("rise").alias("rise"),
            F.sum(-change * F.col("instant").cast("double")).alias("micros"),
        )
    )
    prior_concurrency = (
        F.sum(change).over(Window.partitionBy("hour").orderBy("second")) - change
    )
    return (
        per_second_df.withColumn("peak", prior_concurrency + F.col("rise"))
        .groupBy("hour")
        .agg(
            F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
            F.sum("entries").alias("active_trips"),
            F.max("peak").alias("peak_trips"),
            (F.sum("micros") / (MINUTE * MICROS_PER_SECOND)).alias("occupied_minutes"),
        )
        .drop("hour")
    )


def distance_mix(raw_df: DataFrame) -> DataFrame:
    """Count trips by month and time of day, pivoted on distance category."""
    pickup = F.col(PICKUP)
    category = distance_category(F.col(DISTANCE))
    category_counts = [
        F.count_if(category == name).alias(f"{name.lower().replace(' ', '_')}_trips")
        for name in DISTANCE_CATEGORIES
    ]
    return (
        raw_df.filter(has_pickup_time() & has_valid_amounts())
        .groupBy(
            F.year(pickup).alias("year"),
            F.month(pickup).alias("month"),
            time_of_day(pickup).alias("time_of_day"),
        )
        .agg(*category_counts, F.count("*").alias("trips"))
    )


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand and mean fare for each hour of the week.

    Returns all 168 hours, including those without trips. ``busy_rank`` is 1 for the busiest hour.
    """
    return demand_by_week_hour(raw_trips(spark, data_dir))


def busiest_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's busiest 60-minute window, starting at any minute.

    Returns one row per date. A window that crosses midnight includes pickups from the next day.
    """
    return find_peak_windows(raw_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent trips and occupied time per hour for fleet sizing.

    A trip occupies a vehicle from pickup (inclusive) to dropoff (exclusive). Trips longer than a
    day are excluded as meter faults.
    """
    return hourly_concurrency(raw_trips(spark, data_dir))


def distance_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate trips by month and time of day against the distance categories.

    Each category is a column of counts, and ``trips`` is their sum.
    """
    return distance_mix(raw_trips(spark, data_dir))


def _build_concurrency_events(raw_df: DataFrame, max_hours: int) -> DataFrame:
    """Split trips at hour boundaries and emit a start and an end event for each segment.

    Splitting keeps each hour's running count independent. ``change`` is 1 for a start and -1 for an
    end, and ``instant`` is the offset in microseconds from the start of the hour.
    """
    start = F.unix_micros(PICKUP)
    end = F.unix_micros(DROPOFF)
    hour_micros = HOUR * MICROS_PER_SECOND
    last_hour = time_bucket_index(F.timestamp_micros(end - 1), HOUR)
    hour_start = F.col("hour") * hour_micros
    offsets_by_change = {
        1: F.greatest(start - hour_start, F.lit(0)),
        -1: F.least(end - hour_start, F.lit(hour_micros)),
    }
    events = [
        F.struct(offset.alias("instant"), F.lit(change).alias("change"))
        for change, offset in offsets_by_change.items()
    ]
    return (
        raw_df.filter(
            has_valid_amounts() & (end - start).between(1, max_hours * hour_micros)
        )
        .withColumn(
            "hour",
            F.explode(F.sequence(time_bucket_index(F.col(PICKUP), HOUR), last_hour)),
        )
        .select("hour", F.inline(F.array(*events)))
    )
