"""Predict trip duration from features known at pickup.

Pace (minutes per mile) is modelled as the product of three factors: distance, since long trips use
faster roads; hour of week, to capture traffic; and route. They are fitted as additive effects in
log space, with effects based on few trips shrunk towards zero.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import literal_array, clamp
from tripmart.functions.times import HOURS_PER_WEEK, hour_of_week
from tripmart.functions.trips import MAX_MILES, MAX_MINUTES, MIN_MINUTES
from tripmart.models.tariffs import MIN_MILES
from tripmart.models.training import TRAIN_CUTOFF_DATE, split_by_pickup_date
from tripmart.operators.checkpoints import SizedTable, checkpoint_with_size
from tripmart.operators.joins import lookup
from tripmart.schemas import DISTANCE, PICKUP, ROUTE
from tripmart.sources.dataset import raw_trips

# Distance bins have equal width on a log scale, about 13% each.
BINS_PER_LOG_UNIT = 8
NUM_BINS = math.floor(math.log(MAX_MILES / MIN_MILES) * BINS_PER_LOG_UNIT) + 1

# Prior strengths: an effect estimated from this many trips is shrunk by half.
DAY_HOUR_PRIOR_TRIPS = 2
WEEK_HOUR_PRIOR_TRIPS = 10
ROUTE_PRIOR_TRIPS = 50

BACKFITTING_SWEEPS = 10


@dataclass(frozen=True)
class DurationModel:
    """Additive model of log minutes per mile, with distance bin, hour and route effects."""

    band_effects: list[float]
    hour_effects: list[float]
    route_effects: SizedTable

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``. An unknown pickup time or route contributes a zero effect."""
        log_pace = _baseline_log_pace(
            self.band_effects, self.hour_effects
        ) + F.zeroifnull("_route_effect")
        minutes = clamp(_clamped_miles() * F.exp(log_pace), MIN_MINUTES, MAX_MINUTES)
        joined = lookup(trips, self.route_effects, ROUTE)
        return joined.select(*trips.columns, minutes.alias("predicted_minutes"))


def fit_durations(trips: DataFrame) -> DurationModel:
    """Fit the model on plausible trips with a ``minutes`` column, in two aggregation passes."""
    log_pace = F.log(F.col("minutes") / _clamped_miles())
    # Collects at most NUM_BINS * 168 rows to the driver, regardless of the trip count.
    cells = (
        trips.groupBy(
            _distance_bin().alias("band"), hour_of_week(F.col(PICKUP)).alias("hour")
        )
        .agg(F.count("*").alias("trips"), F.avg(log_pace).alias("pace"))
        .toArrow()
    )
    bin_effects, hour_effects = _backfit(
        *(column.to_numpy() for column in cells.columns)
    )
    residual = log_pace - _baseline_log_pace(bin_effects, hour_effects)
    effect = F.sum(residual) / (F.count("*") + ROUTE_PRIOR_TRIPS)
    route_effects = (
        trips.dropna(subset=ROUTE).groupBy(*ROUTE).agg(effect.alias("_route_effect"))
    )
    return DurationModel(bin_effects, hour_effects, checkpoint_with_size(route_effects))


def duration_prediction(
    spark: SparkSession, data_dir: str, learn_before: date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Train on trips before ``learn_before`` and predict durations for the held-out trips.

    Each plausible test trip gets ``predicted_minutes`` from only its distance, zones and pickup time.
    """
    train_df, test_df = split_by_pickup_date(raw_trips(spark, data_dir), learn_before)
    actual = F.col("minutes").alias("actual_minutes")
    predictions = fit_durations(train_df).predict(test_df)
    return predictions.select(PICKUP, *ROUTE, DISTANCE, actual, "predicted_minutes")


def _backfit(
    bins: np.ndarray, hours: np.ndarray, counts: np.ndarray, log_pace: np.ndarray
) -> tuple[list[float], list[float]]:
    """Alternately fit the distance bin and hour effects, each on the other's residuals."""

    def fit_effects(
        level: np.ndarray, n_levels: int, resid: np.ndarray, prior: float
    ) -> np.ndarray:
        weight = np.bincount(level, counts, n_levels) + prior
        return np.bincount(level, counts * resid, n_levels) / np.maximum(weight, 1)

    by_bin = np.zeros(NUM_BINS)
    by_hour = np.zeros(HOURS_PER_WEEK)
    for _ in range(BACKFITTING_SWEEPS):
        by_bin = fit_effects(bins, NUM_BINS, log_pace - by_hour[hours], 0)
        resid = log_pace - by_bin[bins]
        by_hour = np.tile(fit_effects(hours % 24, 24, resid, DAY_HOUR_PRIOR_TRIPS), 7)
        by_hour += fit_effects(
            hours, HOURS_PER_WEEK, resid - by_hour[hours], WEEK_HOUR_PRIOR_TRIPS
        )
    if len(observed_bins := np.unique(bins)):
        by_bin = np.interp(np.arange(NUM_BINS), observed_bins, by_bin[observed_bins])
    return by_bin.tolist(), by_hour.tolist()


def _baseline_log_pace(bin_effects: list[float], hour_effects: list[float]) -> Column:
    hour_effect = literal_array(hour_effects)[hour_of_week(F.col(PICKUP))]
    return literal_array(bin_effects)[_distance_bin()] + F.zeroifnull(hour_effect)


def _distance_bin() -> Column:
    return (F.log(_clamped_miles() / MIN_MILES) * BINS_PER_LOG_UNIT).cast("int")


def _clamped_miles() -> Column:
    return clamp(F.col(DISTANCE), MIN_MILES, MAX_MILES)
