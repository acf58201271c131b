"""Completeness checks: late arrivals, vendor reporting gaps and daily volume anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.labels import first_match
from tripmart.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    DAYS_PER_WEEK,
    micros_between,
    time_bucket_index,
)
from tripmart.functions.trips import pickup_date
from tripmart.schemas import PICKUP
from tripmart.sources.dataset import raw_trips, read_table

# A day's baseline is the same weekday in preceding weeks, provided most of those days had trips.
BASELINE_WEEKS = 4
MIN_BASELINE_WEEKS = 3

# A count's standard deviation is about its square root; smaller z-scores are treated as noise.
Z_SCORE_THRESHOLD = 4


def arrival_delays(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Return trip counts and the cumulative share delivered, by vendor and days since pickup."""
    arrivals = files.select(
        F.col("file_path").alias("source_file"),
        F.to_date("modified_at").alias("arrival_date"),
    )
    delays = (
        raw.groupBy("source_file", "vendor_id", pickup_date())
        .count()
        .join(arrivals, "source_file", "left")
        .groupBy(
            "vendor_id", F.datediff("arrival_date", "pickup_date").alias("delay_days")
        )
        .agg(F.sum("count").alias("trips"))
    )
    window = Window.partitionBy("vendor_id")
    known_delay_trips = F.sum(F.when(F.col("delay_days").isNotNull(), F.col("trips")))
    share = known_delay_trips.over(
        window.orderBy("delay_days")
    ) / known_delay_trips.over(window)
    return delays.withColumn("arrived_share", share)


def find_gaps(raw: DataFrame, threshold_minutes: int = 60) -> DataFrame:
    """Find gaps longer than ``threshold_minutes`` between a vendor's consecutive pickups.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last
    pickup are sorted. The per-vendor sort scales with the time range, not the number of trips.
    """
    buckets = (
        raw.dropna(subset=["vendor_id", PICKUP])
        .groupBy(
            "vendor_id", time_bucket_index(F.col(PICKUP), threshold_minutes * MINUTE)
        )
        .agg(F.min(PICKUP).alias("gap_end"), F.max(PICKUP).alias("last_pickup"))
    )
    previous_pickup = F.lag("last_pickup").over(
        Window.partitionBy("vendor_id").orderBy("gap_end")
    )
    gap_minutes = micros_between(F.col("gap_start"), F.col("gap_end")) / (
        MINUTE * MICROS_PER_SECOND
    )
    return (
        buckets.select("vendor_id", previous_pickup.alias("gap_start"), "gap_end")
        .withColumn("gap_minutes", gap_minutes)
        .filter(F.col("gap_minutes") > threshold_minutes)
    )


def classify_daily_volumes(
    raw: DataFrame, files: DataFrame, tolerance: float = 0.25
) -> DataFrame:
    """Classify daily counts as ``low``, ``usual`` or ``high`` against the weekday's recent median.

    Each day's count is exploded into the baselines of the following weeks, so days with no rows are
    classified too, up to the day before the latest arrival in ``files``.
    """
    trips = F.col("trips")
    baseline = F.col("usual_trips")
    week_offset = F.col("weeks")
    history = F.when(week_offset > 0, F.col("count"))
    margin = F.greatest(baseline * tolerance, F.sqrt(baseline) * Z_SCORE_THRESHOLD)
    cases = [("low", trips < baseline - margin), ("high", trips > baseline + margin)]
    last_arrival = files.agg(F.to_date(F.max("modified_at"))).scalar()
    return (
        raw.dropna(subset=PICKUP)
        .groupBy(pickup_date())
        .count()
        .withColumn("weeks", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS))))
        .groupBy(
            F.date_add("pickup_date", week_offset * DAYS_PER_WEEK).alias("pickup_date")
        )
        .agg(
            F.sum(F.when(week_offset == 0, F.col("count")).otherwise(0)).alias("trips"),
            F.when(F.count(history) >= MIN_BASELINE_WEEKS, F.median(history)).alias(
                "usual_trips"
            ),
        )
        .filter(baseline.isNotNull() & (F.col("pickup_date") < last_arrival))
        .withColumn("volume", first_match(cases, "usual"))
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each vendor's delay from pickup to delivery, to estimate when a date is complete.

    Returns one row per vendor and ``delay_days``. The delay is null if the pickup time or the
    file's arrival time is unknown.
    """
    return arrival_delays(
        raw_trips(spark, data_dir), read_table(spark, data_dir, "trip_files")
    )


def pickup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with no pickups from a vendor, a sign of outages or missing deliveries.

    Returns one row per gap longer than an hour, bounded by the pickups before and after it.
    """
    return find_gaps(raw_trips(spark, data_dir))


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with unusually low or high row counts, such as from a missing or duplicate file.

    Returns one row per day with enough history, with ``trips``, ``usual_trips`` and ``volume``.
    """
    return classify_daily_volumes(
        raw_trips(spark, data_dir), read_table(spark, data_dir, "trip_files")
    )
