"""Detect month-over-month distribution drift in each vendor's trip measures.

A tariff or unit change leaves individual rows plausible and is only visible in aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.times import month_start
from tripmart.functions.trips import is_plausible_trip, trip_minutes
from tripmart.schemas import DISTANCE, FARE, PICKUP
from tripmart.sources.dataset import raw_trips

# Log-scale bins are about 5% wide, so plausible values span fewer than 130 bins.
BINS_PER_LOG_UNIT = 20

# Two-sample Kolmogorov-Smirnov coefficient for a significance level of 0.001.
KS_CRITICAL_VALUE = 1.95


def monthly_histograms(raw: DataFrame) -> DataFrame:
    """Count plausible trips per vendor, pickup month, ``measure`` and histogram bin (``band``)."""
    measures = {
        DISTANCE: F.col(DISTANCE),
        FARE: F.col(FARE),
        "trip_minutes": trip_minutes(),
    }
    bins = F.array(
        *[F.floor(F.log1p(value) * BINS_PER_LOG_UNIT) for value in measures.values()]
    )
    return (
        raw.filter(is_plausible_trip())
        .withColumn("pickup_month", month_start(F.col(PICKUP)))
        .select(
            "vendor_id", "pickup_month", F.posexplode(bins).alias("measure", "band")
        )
        .groupBy("vendor_id", "pickup_month", "measure", "band")
        .count()
        .withColumn("measure", F.lit(list(measures))[F.col("measure")])
    )


def compare_months(histograms: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Compare each histogram with the previous month's, where both months have trips.

    ``shift`` is the Kolmogorov-Smirnov statistic: the maximum distance between the two CDFs, from 0
    to 1. A month has ``drifted`` if it exceeds both ``tolerance`` and the significance threshold.
    """
    is_previous = F.col("months_later") == 1
    count = F.col("count")
    current_sum = F.sum("now")
    previous_sum = F.sum("before")
    trips = F.col("trips")
    previous_trips = F.col("previous_trips")
    ks_statistic = F.col("shift")
    keys = ("vendor_id", "pickup_month", "measure")
    window = Window.partitionBy(*keys)
    current_cdf, previous_cdf = (
        F.try_divide(total.over(window.orderBy("band")), total.over(window))
        for total in (current_sum, previous_sum)
    )
    ks_threshold = KS_CRITICAL_VALUE * F.sqrt(1 / trips + 1 / previous_trips)
    return (
        histograms.withColumn("months_later", F.explode(F.lit([0, 1])))
        .withColumn("pickup_month", F.add_months("pickup_month", F.col("months_later")))
        .groupBy(*keys, "band")
        .agg(
            F.sum(F.when(is_previous, 0).otherwise(count)).alias("now"),
            F.sum(F.when(is_previous, count).otherwise(0)).alias("before"),
        )
        .withColumn("gap", F.abs(current_cdf - previous_cdf))
        .groupBy(*keys)
        .agg(
            current_sum.alias("trips"),
            previous_sum.alias("previous_trips"),
            F.max("gap").alias("shift"),
        )
        .filter(ks_statistic.isNotNull())
        .withColumn(
            "drifted", ks_statistic > F.greatest(F.lit(tolerance), ks_threshold)
        )
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month drift in each vendor's distances, fares and durations.

    Returns one row per vendor, month and measure. If ``drifted`` is set, inspect the vendor's files
    and retrain the models.
    """
    return compare_months(monthly_histograms(raw_trips(spark, data_dir)))
