"""Derived measures and validation predicates for raw trips, listed from least to most strict.

=================  ===========================================  ==============================
predicate          requires                                     used by
=================  ===========================================  ==============================
is_accepted        non-null, non-negative distance and fare     processed table, star schema
has_valid_amounts  both also finite                             sums and means
has_cost_per_mile  distance also greater than zero              per-mile metrics
is_plausible_trip  plausible distance, fare and duration        models
=================  ===========================================  ==============================
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.labels import first_match
from tripmart.functions.numbers import is_amount, is_not_negative, round_hundredths
from tripmart.functions.times import MINUTE, whole_seconds_between
from tripmart.schemas import DISTANCE, DROPOFF, FARE, PICKUP

# Plausibility thresholds for meter readings.
MAX_MILES = 100.0
MAX_FARE = 500.0
MIN_MINUTES = 1.0
MAX_MINUTES = 180.0


def pickup_date() -> Column:
    """Return the date of the pickup timestamp."""
    return F.to_date(PICKUP).alias("pickup_date")


def trip_seconds() -> Column:
    """Return the trip duration in whole seconds; negative if dropoff precedes pickup."""
    return whole_seconds_between(F.col(PICKUP), F.col(DROPOFF))


def trip_minutes() -> Column:
    """Return the unrounded trip duration in minutes."""
    return trip_seconds() / MINUTE


def duration_minutes() -> Column:
    """Return the duration in minutes, rounded to two decimals as in the processed table."""
    return round_hundredths(trip_minutes())


def mile_cost() -> Column:
    """Return the unrounded fare per mile, or null if the distance is zero."""
    return F.try_divide(FARE, DISTANCE)


def cost_per_mile() -> Column:
    """Return the fare per mile rounded to two decimals, or zero if the distance is zero."""
    return F.coalesce(round_hundredths(mile_cost()), F.lit(0.0))


def is_accepted() -> Column:
    """Return the cleaning filter. Never null, so its negation selects exactly the rejected rows."""
    return is_not_negative(F.col(DISTANCE)) & is_not_negative(F.col(FARE))


def rejection_reason() -> Column:
    """Return the reason a row fails the cleaning filter, or null if it passes."""
    distance, fare = F.col(DISTANCE), F.col(FARE)
    return first_match(
        [
            ("null_distance", distance.isNull()),
            ("negative_distance", distance < 0),
            ("null_fare", fare.isNull()),
            ("negative_fare", fare < 0),
        ]
    )


def has_valid_amounts() -> Column:
    """Check that distance and fare are finite and non-negative, so they are safe to sum."""
    return is_amount(F.col(DISTANCE)) & is_amount(F.col(FARE))


def has_pickup_time() -> Column:
    """Check that the pickup timestamp is not null."""
    return F.col(PICKUP).isNotNull()


def has_cost_per_mile() -> Column:
    """Check that amounts are valid and distance is positive, so cost per mile is defined."""
    return has_valid_amounts() & (F.col(DISTANCE) > 0)


def has_plausible_distance() -> Column:
    """Check that the distance is in the plausible range. Never null, so safe to negate.

    The explicit NaN check stops Parquet row group pruning from dropping NaN rows when negated.
    """
    distance = F.col(DISTANCE)
    return (
        distance.isNotNull()
        & ~F.isnan(distance)
        & (distance > 0)
        & (distance <= MAX_MILES)
    )


def has_plausible_fare() -> Column:
    """Check that the fare is in the plausible range."""
    fare = F.col(FARE)
    return (fare > 0) & (fare <= MAX_FARE)


def has_plausible_duration() -> Column:
    """Check that the trip duration is in the plausible range."""
    return trip_minutes().between(MIN_MINUTES, MAX_MINUTES)


def is_plausible_trip() -> Column:
    """Check that distance, fare and duration are all plausible, as required for model training."""
    return has_plausible_distance() & has_plausible_fare() & has_plausible_duration()
