"""Detect outliers and implausible trips that pass the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.labels import (
    DISTANCE_CATEGORIES,
    distance_category,
    first_match,
)
from tripmart.functions.numbers import is_finite
from tripmart.functions.times import HOUR
from tripmart.functions.trips import (
    has_cost_per_mile,
    is_accepted,
    mile_cost,
    trip_seconds,
)
from tripmart.operators.checkpoints import SizedTable, checkpoint_with_size
from tripmart.operators.joins import lookup
from tripmart.operators.quantiles import LOWER_MEDIAN, NearestRank, group_quantiles
from tripmart.schemas import (
    DISTANCE,
    DROPOFF_ZONE,
    FARE,
    PICKUP,
    PICKUP_ZONE,
    REQUIRED_COLUMNS,
    ROUTE,
)
from tripmart.sources.dataset import raw_trips

QUARTILES = {"q1": NearestRank(0.25), "q3": NearestRank(0.75)}


def flag_implausible_trips(
    raw: DataFrame, max_hours: float = 12, max_mph: float = 100
) -> DataFrame:
    """Return accepted but implausible trips, with the first failed check in ``problem``."""
    distance = F.col(DISTANCE)
    duration_seconds = trip_seconds()
    problem = first_match(
        [
            ("not_finite", ~(is_finite(distance) & is_finite(F.col(FARE)))),
            ("missing_time", duration_seconds.isNull()),
            ("no_duration", duration_seconds <= 0),
            ("overlong", duration_seconds > max_hours * HOUR),
            ("zero_distance", distance == 0),
            ("too_fast", distance * (HOUR / max_mph) > duration_seconds),
        ]
    )
    return (
        raw.filter(is_accepted())
        .withColumn("problem", problem)
        .dropna(subset="problem")
    )


def find_cost_outliers(raw: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return trips whose ``mile_cost`` is outside the IQR fences for their distance category."""
    trips = raw.filter(has_cost_per_mile()).withColumns(
        {
            "distance_category": distance_category(F.col(DISTANCE)),
            "mile_cost": mile_cost(),
        }
    )
    quartiles = group_quantiles(
        trips, ["distance_category"], "mile_cost", QUARTILES
    ).drop("trips")
    cost = F.col("mile_cost")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = iqr_multiplier * (q3 - q1)
    joined = lookup(
        trips, SizedTable(quartiles, len(DISTANCE_CATEGORIES)), ["distance_category"]
    )
    return joined.filter((cost < q1 - margin) | (cost > q3 + margin))


def find_detours(raw: DataFrame, factor: float = 2.0, min_trips: int = 5) -> DataFrame:
    """Return trips whose distance exceeds ``factor`` times the median for their route."""
    trips = raw.filter(
        has_cost_per_mile() & (F.col(PICKUP_ZONE) != F.col(DROPOFF_ZONE))
    )
    route_medians = group_quantiles(
        trips, ROUTE, DISTANCE, {"usual_miles": LOWER_MEDIAN}, count_as="route_trips"
    ).filter(F.col("route_trips") >= min_trips)
    joined = lookup(trips, checkpoint_with_size(route_medians), ROUTE, "inner")
    return joined.filter(F.col(DISTANCE) > factor * F.col("usual_miles"))


def suspect_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag implausible trips that pass cleaning and reach the fact table.

    Returns one row per trip with its ``problem``, such as a missing timestamp or impossible speed.
    """
    flagged = flag_implausible_trips(raw_trips(spark, data_dir))
    return flagged.select("source_file", *REQUIRED_COLUMNS, "problem")


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trips whose cost per mile is an outlier for their distance category.

    Each row includes its category's quartiles, ``q1`` and ``q3``. Outliers lie more than three
    times the interquartile range (IQR) below ``q1`` or above ``q3``.
    """
    return find_cost_outliers(raw_trips(spark, data_dir)).select(
        "source_file",
        PICKUP,
        DISTANCE,
        FARE,
        "distance_category",
        "mile_cost",
        *QUARTILES,
    )


def route_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips over twice the median distance between their pickup and dropoff zones.

    Each row includes its route's lower median as ``usual_miles``. Routes with fewer than five trips
    are excluded.
    """
    detours = find_detours(raw_trips(spark, data_dir))
    return detours.select(*ROUTE, PICKUP, DISTANCE, FARE, "route_trips", "usual_miles")
