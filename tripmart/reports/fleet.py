"""Reports on vehicle shortages and idle time by zone, and on potential ride pooling savings.

Both depend on event order at microsecond precision. Events are sorted within short time slots and
the per-slot results are then combined, so no single task sorts all trips of a busy zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    time_bucket_index,
)
from tripmart.functions.totals import sum_columns
from tripmart.functions.trips import has_pickup_time, has_valid_amounts
from tripmart.operators.skew import build_skew_filter
from tripmart.schemas import DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE, ROUTE, TRIP_KEY
from tripmart.sources.dataset import raw_trips

BALANCE_SLOT_SECONDS = 15 * MINUTE
POOLING_WAIT_SECONDS = 5 * MINUTE

# Longer slots replicate fewer trips across boundaries, but put more of a busy route in one task.
WAITS_PER_POOLING_SLOT = 12


def vehicle_balance(raw_df: DataFrame) -> DataFrame:
    """Compute the required starting vehicles and total idle time per zone and day.

    The requirement is the peak running deficit (pickups minus dropoffs). Idle time is the time
    until midnight summed over starting vehicles and dropoffs, minus the same sum over pickups.
    """
    duration = micros_between(F.col(PICKUP), F.col(DROPOFF))
    trips_df = raw_df.filter(
        has_valid_amounts() & duration.between(1, DAY * MICROS_PER_SECOND)
    ).dropna(subset=ROUTE)
    unpivot_expr = (
        f"stack(2, {PICKUP_ZONE}, {PICKUP}, 1, {DROPOFF_ZONE}, {DROPOFF}, -1)"
    )
    events_df = _preaggregate_hot_events(
        trips_df.selectExpr(f"{unpivot_expr} AS (location_id, time, taken)")
    )

    zone_day_keys = ["location_id", "service_date"]
    count_aggs = sum_columns("pickups", "dropoffs")
    micros_of_day = F.pmod(F.unix_micros("time"), F.lit(DAY * MICROS_PER_SECOND))
    slot = time_bucket_index(F.col("time"), BALANCE_SLOT_SECONDS)
    change = F.col("taken")
    slot_window = Window.partitionBy("slot", "location_id").orderBy("time")
    # Slot and date are derived from the timestamp, so add them only after the shuffle.
    slots_df = (
        events_df.repartition(slot, "location_id")
        .withColumn("slot", slot)
        .withColumn("short", F.sum(change).over(slot_window))
        .withColumn("service_date", F.to_date("time"))
        .groupBy(*zone_day_keys, "slot")
        .agg(
            F.sum(F.greatest(change, F.lit(0))).alias("pickups"),
            F.sum(F.greatest(-change, F.lit(0))).alias("dropoffs"),
            F.max("short").alias("short"),
            F.sum(
                change.cast("decimal(20)") * (DAY * MICROS_PER_SECOND - micros_of_day)
            ).alias("micros_away"),
        )
    )
    net_outflow = F.col("pickups") - F.col("dropoffs")
    prior_deficit = (
        F.sum(net_outflow).over(Window.partitionBy(*zone_day_keys).orderBy("slot"))
        - net_outflow
    )
    vehicles_needed = F.greatest(F.max("short"), F.lit(0))
    idle_micros = vehicles_needed.cast("decimal(20)") * (
        DAY * MICROS_PER_SECOND
    ) - F.sum("micros_away")
    return (
        slots_df.withColumn("short", F.col("short") + prior_deficit)
        .groupBy(*zone_day_keys)
        .agg(
            *count_aggs,
            vehicles_needed.alias("vehicles_needed"),
            (idle_micros.cast("double") / (MINUTE * MICROS_PER_SECOND)).alias(
                "idle_minutes"
            ),
        )
    )


def pooling_potential(
    raw_df: DataFrame, wait_seconds: int = POOLING_WAIT_SECONDS
) -> DataFrame:
    """Count distinct trips and pooling partners per route without materialising the pairs.

    Partners are trips on the same route with pickups at most ``wait_seconds`` apart. Consecutive
    partners form a chain, as in gap-based sessionization. Pairing adjacent trips in a chain leaves
    at most one unmatched, which is optimal. Deduplication and chain detection run within time
    slots, and only chains that may cross a slot boundary are kept as individual rows.
    """
    trips_df = (
        raw_df.filter(has_pickup_time() & has_valid_amounts())
        .dropna(subset=ROUTE)
        .select(*TRIP_KEY)
    )
    deduplicated_df = _drop_adjacent_duplicates(
        _partition_by_slot(trips_df, wait_seconds)
    )

    # At this point each route has at most two rows per time slot, plus one per chain length.
    route_window = Window.partitionBy(*ROUTE).orderBy("open_slot", "starts_chain")
    cumulative_window = route_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _build_chain_segments(deduplicated_df, wait_seconds)
        .withColumn("chain", F.count_if("starts_chain").over(cumulative_window))
        .groupBy(*ROUTE, "chain", "alike")
        .agg(*sum_columns("trips", "partner_pairs"))
        .groupBy(*ROUTE)
        .agg(
            F.expr("sum(alike * trips)").alias("trips"),
            F.expr("sum(alike * if(trips > 1, trips, 0))").alias("shareable_trips"),
            F.sum("partner_pairs").alias("partner_pairs"),
            F.expr("sum(alike * (trips div 2))").alias("rides_saved"),
        )
    )


def zone_vehicle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily vehicle shortages and surpluses by zone to support fleet rebalancing.

    Each trip of up to a day moves a vehicle from its pickup zone to its dropoff zone. A dropoff can
    serve a pickup with the same timestamp, and balances reset daily.
    """
    return vehicle_balance(raw_trips(spark, data_dir))


def ride_pooling_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips per route that could share a vehicle and the rides saved by pairing them.

    Partners take the same route within five minutes of each other. Duplicate trips count once.
    """
    return pooling_potential(raw_trips(spark, data_dir))


def _preaggregate_hot_events(events_df: DataFrame) -> DataFrame:
    """Pre-aggregate identical events map-side for hot keys that would overload a single task.

    This costs an extra shuffle, so other events, which have few duplicates, pass through unchanged.
    """
    is_skewed = build_skew_filter(events_df, ["location_id", "time"])
    if is_skewed is None:
        return events_df
    counts_df = (
        events_df.filter(is_skewed).groupBy("location_id", "time", "taken").count()
    )
    aggregated_df = counts_df.selectExpr(
        "location_id", "time", "taken * count AS taken"
    )
    return events_df.filter(~is_skewed).unionByName(aggregated_df)


def _partition_by_slot(trips_df: DataFrame, wait_seconds: int) -> DataFrame:
    """Repartition trips by route and ``slot``, replacing pickup time with an in-slot ``offset``.

    Trips in the last ``wait_seconds`` of a slot are replicated to the next slot with a negative
    offset.
    """
    slot_seconds = WAITS_PER_POOLING_SLOT * wait_seconds
    slotted_df = (
        trips_df.withColumn(
            "offset",
            F.pmod(F.unix_micros(PICKUP), F.lit(slot_seconds * MICROS_PER_SECOND)),
        )
        .withColumn("slot", time_bucket_index(F.col(PICKUP), slot_seconds))
        .drop(PICKUP)
    )
    is_near_end = F.col("offset") >= (slot_seconds - wait_seconds) * MICROS_PER_SECOND
    slot_shift = F.col("lent").cast("long")
    return (
        _preaggregate_skewed_slots(slotted_df, slot_seconds)
        .withColumn(
            "lent", F.explode(F.when(is_near_end, F.lit([0, 1])).otherwise(F.lit([0])))
        )
        .withColumn(
            "offset", F.col("offset") - slot_shift * slot_seconds * MICROS_PER_SECOND
        )
        .withColumn("slot", F.col("slot") + slot_shift)
        .drop("lent")
        .repartition("slot", *ROUTE)
    )


def _preaggregate_skewed_slots(slotted_df: DataFrame, slot_seconds: int) -> DataFrame:
    """Pre-aggregate skewed slots and add a ``trips`` column with each row's trip count.

    A slot that would overload a task is reduced to one row per timestamp with a distinct trip
    count. This costs two shuffles, so all other slots keep their rows, including duplicates.
    """
    unaggregated_df = slotted_df.withColumn("trips", F.lit(1))
    # Meters mostly record whole seconds, so a slot with fewer rows than seconds barely shrinks.
    is_skewed = build_skew_filter(slotted_df, ["slot", *ROUTE], min_rows=slot_seconds)
    if is_skewed is None:
        return unaggregated_df
    grouped_by_offset = (
        slotted_df.filter(is_skewed).distinct().groupBy("slot", *ROUTE, "offset")
    )
    counts_df = grouped_by_offset.agg(F.count("*").alias("trips"))
    return unaggregated_df.filter(~is_skewed).unionByName(
        counts_df, allowMissingColumns=True
    )


def _drop_adjacent_duplicates(slotted_df: DataFrame) -> DataFrame:
    """Deduplicate rows. Unlike ``distinct``, this shares its sort with chain detection."""
    other_keys = [name for name in TRIP_KEY if name not in (*ROUTE, PICKUP)]
    slot_window = Window.partitionBy("slot", *ROUTE).orderBy("offset", *other_keys)
    is_first = F.row_number().over(slot_window) == F.rank().over(slot_window)
    return (
        slotted_df.withColumn("is_first", is_first).filter("is_first").drop("is_first")
    )


def _build_chain_segments(slotted_df: DataFrame, wait_seconds: int) -> DataFrame:
    """Count ``trips`` and their pairs with earlier trips for each chain segment within a slot.

    ``open_slot`` is set for segments that continue from the previous slot or may extend into the
    next. All other segments are complete chains and are aggregated by route and length, with the
    number of chains in ``alike`` and their total pair count in ``partner_pairs``.
    """
    wait_micros = wait_seconds * MICROS_PER_SECOND
    slot_window = Window.partitionBy("slot", *ROUTE).orderBy("offset")
    cumulative_trips = F.sum("trips").over(
        slot_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    expired_trips = F.sum("trips").over(
        slot_window.rangeBetween(Window.unboundedPreceding, -wait_micros - 1)
    )
    earlier_partners = (
        cumulative_trips - F.col("trips") - F.coalesce(expired_trips, F.lit(0))
    )
    chain_start = F.max(F.when(F.col("earlier_partners") == 0, F.col("offset"))).over(
        slot_window
    )
    pair_count = F.expr("sum(trips * earlier_partners + trips * (trips - 1) div 2)")
    segments_df = (
        slotted_df.withColumn("earlier_partners", earlier_partners)
        .withColumn("start", chain_start)
        .filter(F.col("offset") >= 0)
        .groupBy("slot", *ROUTE, "start")
        .agg(
            *sum_columns("trips"),
            pair_count.alias("partner_pairs"),
            F.max("offset").alias("end"),
        )
    )
    starts_chain = F.col("start") >= 0
    is_open = ~starts_chain | (
        F.col("end") >= (WAITS_PER_POOLING_SLOT - 1) * wait_micros
    )
    return (
        segments_df.withColumn("starts_chain", starts_chain)
        .withColumn("open_slot", F.when(is_open, F.col("slot")))
        .groupBy(*ROUTE, "open_slot", "starts_chain", "trips")
        .agg(F.count("*").alias("alike"), *sum_columns("partner_pairs"))
    )
