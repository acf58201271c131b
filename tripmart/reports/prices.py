"""Reports on the distribution of fares, costs, speeds and tips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.labels import (
    DISTANCE_CATEGORIES,
    day_type,
    distance_category,
    time_of_day,
)
from tripmart.functions.numbers import is_amount
from tripmart.functions.times import HOUR
from tripmart.functions.trips import (
    cost_per_mile,
    has_cost_per_mile,
    has_plausible_distance,
    has_plausible_duration,
    has_pickup_time,
    has_valid_amounts,
    mile_cost,
    pickup_date,
    trip_seconds,
)
from tripmart.operators.clipping import clip_groups
from tripmart.operators.quantiles import MEDIAN, Interpolated, group_quantiles
from tripmart.schemas import (
    DISTANCE,
    DROPOFF,
    FARE,
    PICKUP,
    PICKUP_ZONE,
    REQUIRED_COLUMNS,
)
from tripmart.sources.dataset import create_small_df, raw_trips

CARD_PAYMENT_TYPE = 1


def cost_percentiles(
    raw_df: DataFrame, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of cost per mile by time of day and distance category."""
    trips_df = raw_df.filter(has_pickup_time() & has_cost_per_mile()).select(
        time_of_day(F.col(PICKUP)).alias("time_of_day"),
        distance_category(F.col(DISTANCE)).alias("distance_category"),
        cost_per_mile().alias("cost"),
    )
    percentiles = {f"p{percent}": Interpolated(percent / 100) for percent in percents}
    return group_quantiles(
        trips_df, ["time_of_day", "distance_category"], "cost", percentiles
    )


def clipped_cost_stats(raw_df: DataFrame, max_stddevs: float = 3.0) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of cost per mile for each category."""
    category_ids = range(len(DISTANCE_CATEGORIES))
    category_id = distance_category(F.col(DISTANCE), category_ids)
    trips_df = raw_df.filter(has_cost_per_mile())
    results = clip_groups(
        trips_df, category_id, mile_cost(), len(category_ids), max_stddevs
    )
    return create_small_df(
        raw_df.sparkSession,
        [
            (
                category,
                stats.values,
                stats.remaining,
                stats.cuts,
                stats.mean,
                stats.deviation,
            )
            for category, stats in zip(DISTANCE_CATEGORIES, results, strict=True)
            if stats.values
        ],
        "distance_category string, trips bigint, remaining_trips bigint, rounds int, "
        "mean_cost double, std_cost double",
    )


def highest_fares(raw_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's highest-fare trips. Each task shuffles only its local ``top_n`` per day."""
    rank_window = Window.partitionBy("pickup_date").orderBy(
        F.desc(FARE), F.desc(DISTANCE), PICKUP, F.asc_nulls_last(DROPOFF)
    )
    return (
        raw_df.filter(has_pickup_time() & has_valid_amounts())
        .select(pickup_date(), *REQUIRED_COLUMNS)
        .select(
            "pickup_date",
            F.row_number().over(rank_window).alias("place"),
            *REQUIRED_COLUMNS,
        )
        .filter(F.col("place") <= top_n)
    )


def travel_speeds(raw_df: DataFrame) -> DataFrame:
    """Compute overall and median miles per hour by day type, hour and distance category."""
    dimensions = {
        "day_type": day_type(F.col(PICKUP)),
        "hour_of_day": F.hour(PICKUP),
        "distance_category": distance_category(F.col(DISTANCE)),
    }
    mph = F.try_divide(F.col(DISTANCE) * HOUR, "seconds")
    trips_df = (
        raw_df.filter(
            has_valid_amounts() & has_plausible_distance() & has_plausible_duration()
        )
        .withColumns({**dimensions, "seconds": trip_seconds()})
        .withColumn("mph", mph)
    )
    speeds_df = group_quantiles(
        trips_df,
        list(dimensions),
        "mph",
        {"median_mph": MEDIAN},
        sums=[DISTANCE, "seconds"],
    )
    return speeds_df.select(
        *dimensions, "trips", mph.alias("overall_mph"), "median_mph"
    )


def tip_stats_by_zone(raw_df: DataFrame) -> DataFrame:
    """Compute tip frequency and rates per pickup zone. Tips are recorded only for card payments."""
    tip, fare = F.col("tip_amount"), F.col(FARE)
    tip_rate = F.try_divide(tip, fare)
    trips_df = raw_df.filter(
        (F.col("payment_type") == CARD_PAYMENT_TYPE)
        & has_valid_amounts()
        & (fare > 0)
        & is_amount(tip)
    ).withColumns({"rate": tip_rate, "tipped": (tip > 0).cast("int")})
    columns_to_sum = ["tipped", "tip_amount", FARE]
    stats_df = group_quantiles(
        trips_df,
        [PICKUP_ZONE],
        "rate",
        {"median_tip_rate": MEDIAN},
        sums=columns_to_sum,
    )
    share = (F.col("tipped") / F.col("trips")).alias("tipped_share")
    return stats_df.select(
        PICKUP_ZONE, "trips", share, tip_rate.alias("tip_rate"), "median_tip_rate"
    )


def cost_per_mile_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles of cost per mile by time of day and distance category.

    Percentiles are interpolated between adjacent values. Zero-distance trips are excluded because
    their cost per mile is undefined.
    """
    return cost_percentiles(raw_trips(spark, data_dir))


def clipped_cost_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distance category's typical cost per mile using iterative sigma clipping.

    Each iteration drops costs more than three standard deviations from the mean. Returns one row
    per category with statistics for the remaining costs and the number of iterations that removed
    outliers.
    """
    return clipped_cost_stats(raw_trips(spark, data_dir))


def top_fares_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's ten most expensive trips.

    Ties are broken by longest distance, then by earliest pickup and dropoff times.
    """
    return highest_fares(raw_trips(spark, data_dir))


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report travel speed by day type, hour and distance category as a measure of congestion.

    ``overall_mph`` is total miles divided by total hours; ``median_mph`` is the median trip speed.
    """
    return travel_speeds(raw_trips(spark, data_dir))


def tips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often and how much card payers tip in each pickup zone.

    ``tip_rate`` is total tips divided by total fares; ``median_tip_rate`` is the median per-trip
    rate.
    """
    return tip_stats_by_zone(raw_trips(spark, data_dir))
