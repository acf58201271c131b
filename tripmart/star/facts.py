"""Fact tables: one row per processed trip, with its dimension keys and measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.joins import lookup
from tripmart.processing.cleaning import clean_trips
from tripmart.session import run_in_parallel, new_work_folder
from tripmart.sources.dataset import raw_trips
from tripmart.sources.partitioned_table import PartitionedTable
from tripmart.star.dimensions import (
    DATE_DIMENSION,
    DISTANCE_DIMENSION,
    TIME_DIMENSION,
    DimensionRows,
    StoredDimension,
)

MEASURES = ("trip_distance", "trip_duration_minutes", "fare_amount", "cost_per_mile")
FACT_COLUMNS = ("time_id", "distance_id", *MEASURES, "trip_id")


def build_dimensions(trips: DataFrame) -> tuple[DimensionRows, DimensionRows]:
    """Build the time and distance dimensions from processed trips in parallel."""
    time_dim, distance_dim = run_in_parallel(
        trips.sparkSession,
        lambda: TIME_DIMENSION.members(trips),
        lambda: DISTANCE_DIMENSION.members(trips),
    )
    return time_dim, distance_dim


def with_dimension_keys(
    trips: DataFrame,
    time_dim: DimensionRows,
    distance_dim: DimensionRows,
    *,
    from_scan: bool = False,
) -> DataFrame:
    """Add ``time_id`` and ``distance_id``. A trip without a pickup time gets a null ``time_id``."""
    keyed_trips = trips
    for dimension, members in (
        (TIME_DIMENSION, time_dim),
        (DISTANCE_DIMENSION, distance_dim),
    ):
        key_lookup = dimension.keys(members)
        join_keys = [dimension.value_column]
        keyed_trips = lookup(
            keyed_trips,
            key_lookup,
            join_keys,
            unique=True,
            key_counts=members.usage,
            skewed_like=trips,
            from_scan=from_scan,
        )
    return keyed_trips


def with_trip_ids(facts: DataFrame, id_offset: int = 0) -> DataFrame:
    """Add a unique ``trip_id``, which is neither dense nor stable across builds.

    Call this after the last shuffle; otherwise a retried task could generate duplicate IDs.
    """
    return facts.withColumn("trip_id", F.monotonically_increasing_id() + id_offset)


def build_facts(trips: DataFrame, *, from_scan: bool = False) -> DataFrame:
    """Build the fact table from processed trips, using dimensions derived from the same trips."""
    keyed_trips = with_dimension_keys(
        trips, *build_dimensions(trips), from_scan=from_scan
    )
    return with_trip_ids(keyed_trips).select(*FACT_COLUMNS)


def write_by_date_key(trips: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite and return the date dimension and the fact table partitioned by ``date_id``."""
    spark = trips.sparkSession
    date_dim = StoredDimension(spark, root, DATE_DIMENSION)
    date_dim.rebuild(trips.dropna(subset="pickup_date"))
    facts = lookup(
        trips, DATE_DIMENSION.keys(date_dim.members()), ["pickup_date"]
    ).select("pickup_datetime", "dropoff_datetime", *MEASURES, "date_id")
    path = f"{root}/facts_by_date"
    table = PartitionedTable(spark, path, facts.schema, "date_id", clustered=True)
    table.overwrite(facts)
    return date_dim.read(), table.read()


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per processed trip with its time key, distance key, measures and unique ID.

    The keys match those of ``time_dimension`` and ``distance_dimension`` for the same dataset.
    """
    return build_facts(clean_trips(raw_trips(spark, data_dir)), from_scan=True)


def fact_by_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts partitioned by a surrogate date key and return per-partition statistics.

    A daily key keeps the partition count low. Trips without a pickup time get a null ``date_id``.
    """
    trips = clean_trips(raw_trips(spark, data_dir))
    date_dim, facts = write_by_date_key(trips, new_work_folder(spark, "star"))
    partition_stats = facts.groupBy("date_id").agg(
        F.count("*").alias("trips"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
    return partition_stats.join(date_dim, "date_id", "left").select(
        "date_id", "pickup_date", "trips", "first_pickup", "last_pickup"
    )
