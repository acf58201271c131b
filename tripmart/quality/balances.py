"""Reconciliation checks: row counts across stages, charge totals and referential integrity."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import is_finite
from tripmart.functions.times import month_start
from tripmart.functions.trips import is_accepted
from tripmart.schemas import (
    CHARGE_COLUMNS,
    DISTANCE,
    DROPOFF_ZONE,
    FARE,
    PICKUP,
    PICKUP_ZONE,
)
from tripmart.sources.dataset import raw_trips, read_table

# Keep trip fingerprints small so that trillions of them can be summed without overflow.
FINGERPRINT_BUCKETS = 2**20

HALF_A_CENT = 0.005


def control_totals(
    landed: DataFrame, processed: DataFrame, facts: DataFrame
) -> DataFrame:
    """Reconcile row counts and checksums across pipeline stages for each pickup month.

    A month is ``balanced`` if the accepted landed rows, processed rows and facts match on row count
    and fingerprint sum, which detects altered values and wrong keys as well as missing rows.
    ``facts`` must include ``pickup_datetime``. Each table is scanned once, and only partial
    aggregates are shuffled.
    """

    def fingerprint_rows(df: DataFrame, pickup_column: str, stage: Column) -> DataFrame:
        fingerprint = F.pmod(
            F.xxhash64(pickup_column, DISTANCE, FARE), FINGERPRINT_BUCKETS
        )
        columns = (month_start(F.col(pickup_column)), stage, fingerprint)
        return df.select(*columns).toDF("pickup_month", "stage", "fingerprint")

    def count_rows(*stages: str) -> Column:
        return F.count_if(F.col("stage").isin(*stages))

    def summarize_stage(stage: str) -> Column:
        checksum = F.sum(
            F.when(F.col("stage") == stage, F.col("fingerprint")).otherwise(0)
        )
        return F.array(count_rows(stage), checksum)

    expected = summarize_stage("accepted")
    balanced = (expected == summarize_stage("processed")) & (
        expected == summarize_stage("fact")
    )
    return (
        fingerprint_rows(
            landed, PICKUP, F.when(is_accepted(), "accepted").otherwise("rejected")
        )
        .union(fingerprint_rows(processed, "pickup_datetime", F.lit("processed")))
        .union(fingerprint_rows(facts, "pickup_datetime", F.lit("fact")))
        .groupBy("pickup_month")
        .agg(
            count_rows("accepted", "rejected").alias("landed_rows"),
            count_rows("rejected").alias("rejected_rows"),
            count_rows("processed").alias("processed_rows"),
            count_rows("fact").alias("fact_rows"),
            balanced.alias("balanced"),
        )
    )


def reconcile_totals(raw: DataFrame) -> DataFrame:
    """Summarize mismatches between totals and summed charges per vendor and payment type.

    Null charges are treated as zero. A trip is checked only if all its amounts are finite.
    """
    discrepancy = F.col("gap")
    is_overstated = discrepancy > HALF_A_CENT
    is_understated = discrepancy < -HALF_A_CENT
    difference = F.col("total_amount") - reduce(
        operator.add, map(F.zeroifnull, CHARGE_COLUMNS)
    )
    return (
        raw.withColumn("gap", F.when(is_finite(difference), difference))
        .groupBy("vendor_id", "payment_type")
        .agg(
            F.count("*").alias("trips"),
            F.count(discrepancy).alias("checked_trips"),
            F.count_if(is_overstated).alias("overstated_trips"),
            F.count_if(is_understated).alias("understated_trips"),
            F.sum(F.when(is_overstated, discrepancy).otherwise(0.0)).alias(
                "overstated_amount"
            ),
            F.sum(F.when(is_understated, -discrepancy).otherwise(0.0)).alias(
                "understated_amount"
            ),
        )
    )


def find_orphan_keys(raw: DataFrame, zones: DataFrame, files: DataFrame) -> DataFrame:
    """Return zone and file keys missing from reference tables, with trip counts and pickup ranges.

    Trips are aggregated by key before the anti join, so a hot key contributes only one row.
    """
    references = {
        PICKUP_ZONE: zones.select("location_id"),
        DROPOFF_ZONE: zones.select("location_id"),
        "source_file": files.select("file_path"),
    }
    orphans = [
        raw.dropna(subset=column)
        .groupBy(F.col(column).alias("value"))
        .agg(
            F.count("*").alias("trips"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
        .join(valid_keys.toDF("value"), "value", "anti")
        .withColumn("value", F.col("value").cast("string"))
        .select(F.lit(column).alias("column_name"), "*")
        for column, valid_keys in references.items()
    ]
    return reduce(lambda acc, df: acc.union(df), orphans)


def charge_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vendors and payment types whose totals do not match the sum of the charges.

    Returns one row per pair, with overstated and understated trip counts and amounts.
    """
    return reconcile_totals(raw_trips(spark, data_dir))


def unlisted_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones and files that are referenced by trips but missing from the reference tables.

    These trips have no zone name or arrival time in reports. Returns one row per column and value.
    """
    zones, files = (
        read_table(spark, data_dir, name) for name in ("taxi_zones", "trip_files")
    )
    return find_orphan_keys(raw_trips(spark, data_dir), zones, files)
