"""Training data preparation and the time-based train/test split."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.trips import is_plausible_trip, trip_minutes
from tripmart.schemas import PICKUP

TRAIN_CUTOFF_DATE = date(2024, 2, 1)


def with_minutes(trips: DataFrame) -> DataFrame:
    """Add the unrounded trip duration as ``minutes``."""
    return trips.withColumn("minutes", trip_minutes())


def get_plausible_trips(raw_trips: DataFrame) -> DataFrame:
    """Filter to trips with plausible meter readings and add ``minutes``."""
    return with_minutes(raw_trips.filter(is_plausible_trip()))


def split_by_pickup_date(
    raw_trips: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split plausible trips into those picked up before ``cutoff`` and those on or after it."""
    trips = get_plausible_trips(raw_trips)
    is_before_cutoff = F.col(PICKUP) < cutoff.isoformat()
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)
