"""Check referential integrity between the fact table and its dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.checkpoints import checkpoint
from tripmart.processing.cleaning import clean_trips
from tripmart.session import run_in_parallel
from tripmart.sources.dataset import split_ingested_and_new_trips, raw_trips
from tripmart.star.facts import build_dimensions, with_dimension_keys

AUDIT_METRICS = (
    "fact_rows",
    "null_time_keys",
    "orphan_time_keys",
    "orphan_distance_keys",
    "wrong_distances",
    "unused_time_rows",
)


def audit_star(
    facts: DataFrame, time_dim: DataFrame, distance_dim: DataFrame
) -> DataFrame:
    """Return one row counting the facts with null keys, orphan keys or mismatched distances.

    Fact and dimension rows are counted per key in one aggregation instead of being joined, so the
    audit is unaffected by key skew or by duplicate keys in a corrupt dimension.
    """
    fact_count = F.col("uses")
    dim_count = F.col("members")
    has_time = F.col("time_id").isNotNull()
    has_distance = F.col("distance_id").isNotNull()
    time_metrics = _count_rows_per_key(facts, time_dim, "time_id").select(
        fact_count.alias("fact_rows"),
        F.when(~has_time, fact_count).alias("null_time_keys"),
        F.when(has_time & (dim_count == 0), fact_count).alias("orphan_time_keys"),
        F.when(~has_time | (fact_count == 0), dim_count).alias("unused_time_rows"),
    )
    distance_metrics = (
        _count_rows_per_key(facts, distance_dim, "distance_id", "trip_distance")
        .filter(has_distance)
        .groupBy("distance_id")
        .agg(
            F.sum(F.when(dim_count == 0, fact_count)).alias("uses"),
            F.sum(dim_count).alias("members"),
        )
        .select(
            F.when(dim_count == 0, fact_count).alias("orphan_distance_keys"),
            F.when(dim_count > 0, fact_count).alias("wrong_distances"),
        )
    )
    metrics = time_metrics.unionByName(distance_metrics, allowMissingColumns=True)
    return metrics.agg(*[_sum_or_zero(name) for name in AUDIT_METRICS])


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the facts against the current dimensions and those of the previous ingest.

    The ``current`` row should report no orphan keys or mismatched distances. The ``stale`` row
    shows the impact of serving new facts without rebuilding the dimensions.
    """
    trips = clean_trips(raw_trips(spark, data_dir))
    ingested_trips = clean_trips(split_ingested_and_new_trips(spark, data_dir)[0])
    current_dims, stale_dims = run_in_parallel(
        spark, lambda: build_dimensions(trips), lambda: build_dimensions(ingested_trips)
    )
    facts = checkpoint(
        with_dimension_keys(trips, *current_dims).select(
            "time_id", "distance_id", "trip_distance"
        )
    )
    current_audit, stale_audit = (
        audit_star(facts, time_dim.frame, distance_dim.frame).select(
            F.lit(name).alias("dimension_set"), *AUDIT_METRICS
        )
        for name, (time_dim, distance_dim) in {
            "current": current_dims,
            "stale": stale_dims,
        }.items()
    )
    return current_audit.union(stale_audit)


def _count_rows_per_key(
    facts: DataFrame, dimension: DataFrame, *keys: str
) -> DataFrame:
    """Count fact rows (``uses``) and dimension rows (``members``) for each value of ``keys``."""
    is_fact = F.col("is_fact")
    return (
        facts.select(*keys, F.lit(True).alias("is_fact"))
        .union(dimension.select(*keys, F.lit(False)))
        .groupBy(*keys)
        .agg(F.count_if(is_fact).alias("uses"), F.count_if(~is_fact).alias("members"))
    )


def _sum_or_zero(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)
