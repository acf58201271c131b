"""Compact persisted aggregates and sketches that can be queried without rescanning the trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from tripmart.functions.labels import distance_category, first_match
from tripmart.functions.numbers import normalize_negative_zero
from tripmart.functions.times import month_start
from tripmart.functions.totals import TOTAL_COLUMNS, sum_columns, trip_totals
from tripmart.functions.trips import (
    is_accepted,
    has_pickup_time,
    has_valid_amounts,
    pickup_date,
)
from tripmart.schemas import DISTANCE, FARE, PICKUP, build_schema
from tripmart.session import new_work_folder
from tripmart.sources.dataset import split_ingested_and_new_trips, raw_trips
from tripmart.sources.parquet import write_and_read_back
from tripmart.sources.partitioned_table import PartitionedTable

# 2**14 HyperLogLog registers use at most 16 kB and give a standard error of 0.8%.
SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

DAILY_SUMMARY_SCHEMA = build_schema(
    pickup_month=DateType(),
    pickup_date=DateType(),
    distance_category=StringType(),
    trips=LongType(),
    total_fare=DoubleType(),
    total_miles=DoubleType(),
    max_fare=DoubleType(),
    deliveries=LongType(),
    last_delivery=StringType(),
)


class DailySummary:
    """Totals per pickup date and distance category, updated incrementally with each batch."""

    KEY = ("pickup_month", "pickup_date", "distance_category")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionedTable(
            spark, path, DAILY_SUMMARY_SCHEMA, "pickup_month"
        )

    def read(self) -> DataFrame:
        """Return the totals with each row's batch count (``deliveries``) and latest batch ID."""
        return self._table.read().drop("pickup_month")

    def merge(self, raw_df: DataFrame, batch_id: str) -> None:
        """Upsert a batch's totals, rewriting only the affected month partitions.

        The merge is idempotent: each ``batch_id`` is applied only once.
        """
        totals_df = (
            raw_df.filter(has_valid_amounts())
            .groupBy(
                pickup_date(),
                distance_category(F.col(DISTANCE)).alias("distance_category"),
            )
            .agg(*trip_totals(), F.max(FARE).alias("max_fare"))
            .withColumns(
                {
                    "deliveries": F.lit(1).cast("bigint"),
                    "last_delivery": F.lit(batch_id),
                    "pickup_month": month_start(F.col("pickup_date")),
                }
            )
        )
        self._table.merge(totals_df, self._added, batch_id)

    def _added(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            existing_df.withColumn("is_new", F.lit(False))
            .unionByName(new_df.withColumn("is_new", F.lit(True)))
            .groupBy(*self.KEY)
            .agg(
                *sum_columns(*TOTAL_COLUMNS),
                F.max("max_fare").alias("max_fare"),
                *sum_columns("deliveries"),
                F.max_by("last_delivery", "is_new").alias("last_delivery"),
            )
        )


def daily_sketches(raw_df: DataFrame) -> DataFrame:
    """Build daily trip counts and mergeable HyperLogLog sketches of pickup times and distances."""
    distance_hash = F.xxhash64(normalize_negative_zero(F.col(DISTANCE)))
    return (
        raw_df.filter(is_accepted() & has_pickup_time())
        .groupBy(pickup_date())
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(F.unix_micros(PICKUP), SKETCH_BITS).alias("pickups"),
            F.hll_sketch_agg(distance_hash, SKETCH_BITS).alias("distances"),
        )
    )


def estimate_dimension_cardinalities(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches into monthly and overall (``all``) cardinality estimates."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("pickups", "distances")
    ]
    return (
        sketches_df.withColumn("period", F.date_format("pickup_date", "yyyy-MM"))
        .rollup("period")
        .agg(*sum_columns("trips"), *estimates)
        .fillna({"period": "all"})
    )


def fare_quantiles(
    raw_df: DataFrame, percents: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate fare percentiles per distance category and overall (``all``) in a single pass."""
    fractions = [percent / 100 for percent in percents]
    return (
        raw_df.filter(has_valid_amounts())
        .select(distance_category(F.col(DISTANCE)).alias("distance_category"), FARE)
        .rollup("distance_category")
        .agg(
            F.count("*").alias("trips"),
            F.lit(list(percents)).alias("pct"),
            F.percentile_approx(FARE, fractions, QUANTILE_ACCURACY).alias(
                "approx_fare"
            ),
        )
        .fillna({"distance_category": "all"})
        .select(
            "distance_category", "trips", F.inline(F.arrays_zip("pct", "approx_fare"))
        )
        .select("distance_category", "pct", "trips", "approx_fare")
    )


def daily_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the ingested trips, merge in the new trips and report each row's merge action.

    Returns one row per date and distance category, with a ``merge_action`` of ``inserted``,
    ``updated`` or ``unchanged``.
    """
    ingested_df, new_df = split_ingested_and_new_trips(spark, data_dir)
    summary = DailySummary(spark, new_work_folder(spark, "daily-summary"))
    summary.merge(ingested_df, "ingested")
    summary.merge(new_df, "new")
    action = first_match(
        [
            ("updated", F.col("deliveries") > 1),
            ("inserted", F.col("last_delivery") == "new"),
        ],
        "unchanged",
    )
    return (
        summary.read()
        .withColumn("merge_action", action)
        .drop("deliveries", "last_delivery")
    )


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of both dimensions using only the persisted daily sketches.

    Returns one row per month and one for ``all``. Use it for early warning that keys will need
    ``bigint``.
    """
    sketches_df = daily_sketches(raw_trips(spark, data_dir))
    return estimate_dimension_cardinalities(
        write_and_read_back(sketches_df, new_work_folder(spark, "daily-sketches"))
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of fares for each distance category.

    Returns one row per category (including ``all``) and percentile. Each estimate is an observed
    fare.
    """
    return fare_quantiles(raw_trips(spark, data_dir))
