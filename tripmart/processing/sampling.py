"""Random and deterministic trip sampling, and population estimates from a sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.labels import DISTANCE_CATEGORIES, distance_category
from tripmart.functions.trips import has_valid_amounts
from tripmart.schemas import DISTANCE, FARE, REQUIRED_COLUMNS, TIME_COLUMNS
from tripmart.sources.dataset import raw_trips

SAMPLE_ONE_IN = 10
SAMPLE_FRACTION = 1 / SAMPLE_ONE_IN


def random_sample(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Sample each row independently. Without a ``seed``, each call returns a different sample."""
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}")
    return df if fraction == 1 else df.sample(fraction=fraction, seed=seed)


def deterministic_sample(trips: DataFrame, one_in: int = SAMPLE_ONE_IN) -> DataFrame:
    """Sample trips by a hash of their timestamps, reproducible in any tool that supports MD5.

    The hash input is the pickup and dropoff times in epoch microseconds, joined by ``|``, with
    nulls as empty strings. A trip is selected if ``one_in`` divides the first eight hex digits.
    """
    times = [
        F.coalesce(F.unix_micros(name).cast("string"), F.lit(""))
        for name in TIME_COLUMNS
    ]
    hash_prefix = F.substring(F.md5(F.concat_ws("|", *times)), 1, 8)
    return trips.filter(F.conv(hash_prefix, 16, 10).cast("bigint") % one_in == 0)


def estimate_totals(
    trips: DataFrame, one_in: int = SAMPLE_ONE_IN, seed: int | None = None
) -> DataFrame:
    """Estimate trip counts and fare totals per distance category from one random sample.

    Each sampled trip is weighted by ``one_in`` (the Horvitz-Thompson estimator). Every category
    gets a row, even if none of its trips were sampled.
    """
    sample = random_sample(trips.filter(has_valid_amounts()), 1 / one_in, seed).select(
        distance_category(F.col(DISTANCE)).alias("distance_category"), FARE
    )
    categories = trips.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(DISTANCE_CATEGORIES))).alias("distance_category")
    )
    fare = F.coalesce(FARE, F.lit(0.0))
    return (
        sample.unionByName(categories, allowMissingColumns=True)
        .groupBy("distance_category")
        .agg(
            F.count(FARE).alias("sample_trips"),
            (F.count(FARE) * one_in).alias("est_trips"),
            (F.sum(fare) * one_in).alias("est_fare"),
            F.sqrt(F.sum(fare * fare) * (one_in * (one_in - 1))).alias(
                "fare_std_error"
            ),
        )
    )


def sample_trips_repeatable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the raw trips.

    Selection depends only on pickup and dropoff times, so duplicates are sampled together.
    """
    return deterministic_sample(raw_trips(spark, data_dir)).select(
        "source_file", *REQUIRED_COLUMNS
    )


def sample_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total trips and fares from a 10% random sample, with a standard error for fares.

    Returns one row for each of the five distance categories, all from the same sample.
    """
    return estimate_totals(raw_trips(spark, data_dir))
