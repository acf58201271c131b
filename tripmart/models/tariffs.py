"""Recover each rate code's tariff, and use it to check fares and to fill in distances.

A meter charges a base fare, a price per mile and a price per minute. The Huber loss finds these
although some readings are far off.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import clamp
from tripmart.functions.trips import (
    MAX_FARE,
    MAX_MILES,
    has_plausible_distance,
    has_plausible_duration,
    has_plausible_fare,
)
from tripmart.models.training import (
    TRAIN_CUTOFF_DATE,
    split_by_pickup_date,
    get_plausible_trips,
    with_minutes,
)
from tripmart.operators.huber import HuberFits, fit_huber
from tripmart.schemas import DISTANCE, FARE, PICKUP, REQUIRED_COLUMNS
from tripmart.sources.dataset import raw_trips

COEFFICIENT_NAMES = ("base_fare", "per_mile", "per_minute")

# Trips that a rate code needs for its tariff to be reported, and to be used for predictions.
MIN_TRIPS_TO_REPORT = 30
MIN_TRIPS_TO_PREDICT = 10

# Errors beyond these count as outliers.
FARE_HUBER_THRESHOLD = 1.0
MILES_HUBER_THRESHOLD = 0.5

MIN_MILES = 0.01


def fit_tariffs(trips: DataFrame) -> HuberFits:
    """Learn fare from distance and ``minutes``, for each rate code of the sound ``trips``."""
    return fit_huber(
        trips, "rate_code", [DISTANCE, "minutes"], FARE, FARE_HUBER_THRESHOLD
    )


def predict_fares(tariffs: HuberFits, trips: DataFrame) -> DataFrame:
    """Add ``predicted_fare``. Rare and unseen rate codes are priced like the most common one."""
    fitted = tariffs.predict(trips, "predicted_fare", min_rows=MIN_TRIPS_TO_PREDICT)
    return fitted.withColumn(
        "predicted_fare", clamp(F.col("predicted_fare"), 0.0, MAX_FARE)
    )


def fit_distances(trips: DataFrame) -> HuberFits:
    """Learn the tariffs in reverse: distance from fare and ``minutes``."""
    return fit_huber(
        trips, "rate_code", [FARE, "minutes"], DISTANCE, MILES_HUBER_THRESHOLD
    )


def predict_distances(model: HuberFits, trips: DataFrame) -> DataFrame:
    """Add ``predicted_miles``, without looking at the distance that the meter gave."""
    fitted = model.predict(trips, "predicted_miles", min_rows=MIN_TRIPS_TO_PREDICT)
    miles = clamp(F.col("predicted_miles"), MIN_MILES, MAX_MILES)
    return fitted.withColumn("predicted_miles", miles)


def robust_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each rate code's base fare, price per mile and price per minute.

    Codes with too few sound trips are left out. ``mean_loss`` tells how well the prices fit.
    """
    tariffs = fit_tariffs(get_plausible_trips(raw_trips(spark, data_dir))).table.frame
    prices = [
        F.col("coefficients")[i].alias(name) for i, name in enumerate(COEFFICIENT_NAMES)
    ]
    return tariffs.filter(F.col("rows") >= MIN_TRIPS_TO_REPORT).select(
        "rate_code", F.col("rows").alias("trips"), *prices, "mean_loss"
    )


def fare_prediction(
    spark: SparkSession, data_dir: str, learn_before: date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Learn what a trip should cost from earlier trips, and price the later ones.

    Each later sound trip gets a ``predicted_fare``, against which the charged one can be checked.
    """
    earlier, later = split_by_pickup_date(raw_trips(spark, data_dir), learn_before)
    priced = predict_fares(fit_tariffs(earlier), later)
    return priced.select(*REQUIRED_COLUMNS, "rate_code", "predicted_fare")


def distance_imputation(
    spark: SparkSession, data_dir: str, learn_before: date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Estimate the distance of trips that lack a sound one, which are marked as ``imputed``.

    The later sound trips get an estimate too, by which its accuracy can be judged.
    """
    raw = raw_trips(spark, data_dir)
    model = fit_distances(split_by_pickup_date(raw, learn_before)[0])
    wanted = (
        with_minutes(raw.filter(has_plausible_fare() & has_plausible_duration()))
        .withColumn("imputed", ~has_plausible_distance())
        .filter(F.col("imputed") | (F.col(PICKUP) >= learn_before.isoformat()))
    )
    return predict_distances(model, wanted).select(
        *REQUIRED_COLUMNS, "imputed", "predicted_miles"
    )
