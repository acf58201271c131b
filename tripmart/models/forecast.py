"""Forecast a week of hourly pickups per zone.

Most zones have too few trips for a reliable hour-of-week estimate. The forecast therefore uses a
Poisson model with a gamma prior: the prior mean is the zone's volume times the citywide weekly
seasonality, and the zone's own history gains weight as its sample size grows.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.numbers import literal_array
from tripmart.functions.times import HOUR, HOURS_PER_WEEK, time_bucket_index
from tripmart.functions.trips import has_valid_amounts
from tripmart.operators.checkpoints import checkpoint
from tripmart.schemas import PICKUP, PICKUP_ZONE
from tripmart.sources.dataset import raw_trips, read_table


def forecast_week(
    raw_trips: DataFrame, zones: DataFrame, start: date, weeks: int = 12
) -> DataFrame:
    """Return predicted and actual trip counts per zone and hour for the week from ``start``.

    Only the ``weeks`` weeks before ``start`` are used for training.
    """
    start_hour = time_bucket_index(F.lit(start.isoformat()).cast("timestamp"), HOUR)
    pickup = F.col(PICKUP)
    past_trips = F.col("past_trips")
    is_past = pickup < start.isoformat()
    counts = (
        raw_trips.filter(has_valid_amounts())
        .filter(pickup >= (start - timedelta(weeks=weeks)).isoformat())
        .filter(pickup < (start + timedelta(weeks=1)).isoformat())
        .groupBy(
            F.col(PICKUP_ZONE).alias("location_id"),
            F.pmod(time_bucket_index(pickup, HOUR) - start_hour, HOURS_PER_WEEK)
            .cast("int")
            .alias("hour"),
        )
        .agg(
            F.count_if(is_past).alias("past_trips"),
            F.count_if(~is_past).alias("actual_trips"),
        )
    )
    hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("hour")
    zone_hours = checkpoint(
        zones.select("location_id", hours)
        .join(counts, ["location_id", "hour"], "left")
        .fillna(0, ["past_trips", "actual_trips"])
        .withColumn(
            "zone_trips", F.sum(past_trips).over(Window.partitionBy("location_id"))
        )
    )
    seasonality, dispersion = _estimate_seasonality_and_dispersion(zone_hours)
    expected = F.col("zone_trips") * literal_array(seasonality)[F.col("hour")]
    predicted = (
        expected * (1 + dispersion * past_trips) / (1 + dispersion * expected) / weeks
    )
    return zone_hours.select(
        "location_id",
        F.timestamp_seconds((start_hour + F.col("hour")) * HOUR).alias("hour_start"),
        "actual_trips",
        predicted.alias("predicted_trips"),
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 2, 23)
) -> DataFrame:
    """Forecast a week of hourly pickups for every zone from the previous twelve weeks.

    Returns one row per hour for each zone in ``taxi_zones``, with ``actual_trips`` for evaluation.
    """
    zones = read_table(spark, data_dir, "taxi_zones")
    return forecast_week(raw_trips(spark, data_dir), zones, start)


def _estimate_seasonality_and_dispersion(
    zone_hours: DataFrame,
) -> tuple[list[float], float]:
    """Return each hour's share of weekly trips and the overdispersion of zone counts around it.

    Dispersion is the sum of squared differences between historical and expected counts, minus the
    Poisson variance, divided by the sum of squared expected counts. Only 168 rows are collected.
    """
    past = F.col("past_trips").cast("double")
    zone = F.col("zone_trips").cast("double")
    sums = zone_hours.groupBy("hour").agg(
        *map(F.sum, (past, past * past, past * zone, zone * zone))
    )
    hourly_sums = sums.collect()
    total_trips = sum(trips for _, trips, *_ in hourly_sums)
    seasonality = [0.0] * HOURS_PER_WEEK
    if not total_trips:
        return seasonality, 0.0
    excess_variance = expected_squares = 0.0
    for hour, trips, past_squares, cross_products, zone_squares in hourly_sums:
        share = seasonality[hour] = trips / total_trips
        excess_variance += (
            past_squares - 2 * share * cross_products + share**2 * zone_squares - trips
        )
        expected_squares += share**2 * zone_squares
    return seasonality, max(excess_variance / expected_squares, 0.0)
