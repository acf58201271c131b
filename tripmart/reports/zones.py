"""Origin-destination reports. Trips are aggregated by route before any join or ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.labels import time_of_day
from tripmart.functions.totals import TOTAL_COLUMNS, sum_columns, trip_totals
from tripmart.functions.trips import (
    has_pickup_time,
    has_valid_amounts,
    is_plausible_trip,
    trip_seconds,
)
from tripmart.operators.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_with_size,
)
from tripmart.operators.graphs import pagerank, shortest_paths, weighted_degrees
from tripmart.operators.quantiles import LOWER_MEDIAN, group_quantiles
from tripmart.schemas import DROPOFF_ZONE, PICKUP, PICKUP_ZONE, ROUTE
from tripmart.sources.dataset import raw_trips, read_table


def route_counts(raw_df: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count ``trips`` with valid amounts and non-null zones by route and any ``extra_keys``."""
    valid_df = raw_df.filter(has_valid_amounts()).dropna(subset=ROUTE)
    return valid_df.groupBy(*ROUTE, *extra_keys).agg(F.count("*").alias("trips"))


def flows_between_districts(raw_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compute totals by pickup and dropoff district. Unknown zones map to a null district."""
    flows_df = raw_df.filter(has_valid_amounts()).groupBy(*ROUTE).agg(*trip_totals())
    district_cols = {PICKUP_ZONE: "pickup_district", DROPOFF_ZONE: "dropoff_district"}
    for zone_col, district_col in district_cols.items():
        flows_df = flows_df.join(
            zones_df.select("location_id", "district").toDF(zone_col, district_col),
            zone_col,
            "left",
        )
    trips = F.col("trips")
    departures = F.sum(trips).over(Window.partitionBy("pickup_district"))
    return (
        flows_df.groupBy(*district_cols.values())
        .agg(*sum_columns(*TOTAL_COLUMNS))
        .select(
            *district_cols.values(),
            trips,
            "total_fare",
            (F.col("total_miles") / trips).alias("avg_miles"),
            (trips / departures).alias("origin_share"),
        )
    )


def top_destinations(
    raw_df: DataFrame, zones_df: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each pickup zone's ``top_n`` destinations with their share of its departures."""
    routes_df = checkpoint(route_counts(raw_df))
    departures_df = routes_df.groupBy(PICKUP_ZONE).agg(
        F.sum("trips").alias("departures")
    )
    names_df = zones_df.select("location_id", "zone_name").toDF(
        DROPOFF_ZONE, "destination_name"
    )
    rank_window = Window.partitionBy(PICKUP_ZONE).orderBy(F.desc("trips"), DROPOFF_ZONE)
    share = (F.col("trips") / F.col("departures")).alias("origin_share")
    return (
        routes_df.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(departures_df, PICKUP_ZONE)
        .join(names_df, DROPOFF_ZONE, "left")
        .select(PICKUP_ZONE, "place", DROPOFF_ZONE, "destination_name", "trips", share)
    )


def busy_routes(raw_df: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return route and time-of-day groups with at least ``1 / share_denominator`` of all trips.

    Counts are exact. Route cardinality is low enough that each task's partial counts are no larger
    than a frequent-items sketch of this accuracy would be.
    """
    time_of_day_col = time_of_day(F.col(PICKUP)).alias("time_of_day")
    counts_df, metrics = checkpoint_with_metrics(
        route_counts(raw_df.filter(has_pickup_time()), time_of_day_col),
        trips=F.sum("trips"),
    )
    return counts_df.filter(
        F.col("trips") * share_denominator >= (metrics["trips"] or 0)
    )


def rank_zones(raw_df: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's departures, arrivals and PageRank ``score`` from the observed trips."""
    edges = checkpoint_with_size(
        route_counts(raw_df).toDF("source", "target", "weight")
    )
    return (
        weighted_degrees(edges.frame)
        .join(pagerank(edges, damping), "node")
        .toDF("location_id", "departures", "arrivals", "score")
    )


def fastest_connections(raw_df: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest-path and direct travel times for all pairs of connected zones.

    Each edge is a route with at least ``min_trips`` plausible trips, weighted by median duration.
    """
    trips_df = raw_df.filter(
        is_plausible_trip() & (F.col(PICKUP_ZONE) != F.col(DROPOFF_ZONE))
    ).select(
        F.col(PICKUP_ZONE).alias("source"),
        F.col(DROPOFF_ZONE).alias("target"),
        trip_seconds().alias("seconds"),
    )
    routes_df = group_quantiles(
        trips_df, ["source", "target"], "seconds", {"weight": LOWER_MEDIAN}
    )
    edges = checkpoint_with_size(
        routes_df.filter(F.col("trips") >= min_trips).drop("trips")
    )
    return (
        shortest_paths(edges)
        .join(edges.frame, ["source", "target"], "left")
        .toDF("from_location_id", "to_location_id", "best_seconds", "direct_seconds")
    )


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and fares between every pair of districts.

    ``origin_share`` is the fraction of the pickup district's trips ending in the dropoff district.
    """
    zones_df = read_table(spark, data_dir, "taxi_zones")
    return flows_between_districts(raw_trips(spark, data_dir), zones_df)


def top_destinations_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most common destinations of each pickup zone.

    Ties are broken by lowest zone ID. ``origin_share`` is relative to all trips from the zone.
    """
    return top_destinations(
        raw_trips(spark, data_dir), read_table(spark, data_dir, "taxi_zones")
    )


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the route and time-of-day groups that account for at least 0.1% of all trips.

    Routes are directional. ``approx_trips`` is currently exact, but is only guaranteed to be a
    close approximation.
    """
    return busy_routes(raw_trips(spark, data_dir)).withColumnRenamed(
        "trips", "approx_trips"
    )


def zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by the long-run distribution of vehicles following the observed trips.

    Returns one row per zone with its departures, arrivals and PageRank score. The scores sum to 1.
    """
    return rank_zones(raw_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the travel time matrix from shortest paths over routes with enough observed trips.

    Returns one row per pair of connected zones. ``direct_seconds`` is null for pairs with too few
    direct trips.
    """
    return fastest_connections(raw_trips(spark, data_dir))
