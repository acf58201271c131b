"""Tests for fleet report shuffle volume and results on synthetic trips at time bucket boundaries."""

import random
import re
from datetime import datetime, timedelta

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.datasets import FRIDAY_NOON, INF, NAN, frame, trip, write_dataset
from tripmart.reports.fleet import (
    pooling_potential,
    ride_pooling_potential,
    zone_vehicle_balance,
)
from tripmart.sql import load_statement

MICROSECOND = timedelta(microseconds=1)

# Trips spread evenly over eleven hours on one route, and as many duplicates of a single trip.
UNIFORM_TRIPS = [trip(FRIDAY_NOON + timedelta(seconds=10 * n)) for n in range(4_000)]
SKEWED_TRIPS = [trip(datetime(1969, 12, 31, 23, 55))] * 4_000

with_and_without_skew = pytest.mark.parametrize(
    "flood", [[], SKEWED_TRIPS], ids=["even", "flooded"]
)


@pytest.fixture
def shuffled_rows(spark, tmp_path, capsys):
    def count_shuffled_rows(query, trips):
        result_df = query(spark, write_dataset(tmp_path, raw_trips=trips))
        result_df.collect()
        result_df.explain("formatted")
        row_counts = re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
        )
        assert row_counts
        return sum(map(float, row_counts))

    return count_shuffled_rows


def make_edge_case_trips():
    """Generate trips at five-minute boundaries around the epoch, with nulls, invalid values and duplicates."""
    rng = random.Random(0)
    trips = [
        trip(
            datetime(1970, 1, 1)
            + rng.randrange(-300, 300) * timedelta(minutes=5)
            + rng.choice([-1, 0, 0, 1]) * MICROSECOND,
            miles=rng.choice([0.0, -0.0, 0.0, -0.0, 2.0, NAN, None]),
            fare=rng.choice([0.0, -0.0, 0.0, -0.0, 10.0, INF, -1.0]),
            minutes=rng.choice([10, 10, 15, 0, 1440, 1441, None]),
            vendor_id=rng.choice([1, None]),
            pu_location_id=rng.choice([1, 1, 1, -(2**40), None]),
            do_location_id=rng.choice([1, 2, 2, 2, None]),
        )
        for _ in range(6_000)
    ]
    return [*trips, *rng.sample(trips, 1_000), trip(None), {"source_file": "a.parquet"}]


@with_and_without_skew
@pytest.mark.parametrize("query", [ride_pooling_potential, zone_vehicle_balance])
def test_reports_match_sql_at_bucket_boundaries(
    spark, tmp_path, as_if_large, query, flood
):
    data_dir = write_dataset(tmp_path, raw_trips=make_edge_case_trips() + flood)
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, load_statement(query)))


@pytest.mark.parametrize("query", [ride_pooling_potential, zone_vehicle_balance])
def test_duplicate_trips_are_not_shuffled(shuffled_rows, query):
    assert shuffled_rows(query, UNIFORM_TRIPS[:50] + SKEWED_TRIPS) < 500


def test_pooling_shuffles_each_trip_about_once(shuffled_rows):
    unpoolable_trips = [
        {**row, "do_location_id": 3 + n % 40} for n, row in enumerate(UNIFORM_TRIPS)
    ]
    assert shuffled_rows(
        ride_pooling_potential, UNIFORM_TRIPS + unpoolable_trips
    ) < 1.4 * len(UNIFORM_TRIPS + unpoolable_trips)


@pytest.mark.parametrize("wait_seconds", [1, 300, 7_000])
def test_pooling_chain_spans_buckets_until_gap_exceeds_wait(spark, wait_seconds):
    pickup_times = [
        FRIDAY_NOON + timedelta(seconds=wait_seconds * n) for n in range(103)
    ]
    pickup_times = pickup_times[:51] + [ts + MICROSECOND for ts in pickup_times[51:]]
    pickup_times[-1] += MICROSECOND
    pooled_df = pooling_potential(frame(spark, map(trip, pickup_times)), wait_seconds)
    assert pooled_df.collect() == [(1, 2, 103, 51 + 51, 50 + 50, 25 + 25)]


@with_and_without_skew
def test_pooling_deduplicates_trips_with_nulls_and_signed_zeros(spark, flood):
    signed_zeros = [{"miles": 0.0, "fare": -0.0}, {"miles": -0.0, "fare": 0.0}]
    variants = [
        {},
        {"vendor_id": None},
        {"minutes": None},
        {"miles": 1.0},
        {"fare": 1.0},
    ]
    trips = [
        trip(pu_location_id=9, **zeros | variant)
        for zeros in signed_zeros
        for variant in variants
    ]
    pooled_rows = pooling_potential(
        frame(spark, UNIFORM_TRIPS + trips + flood)
    ).collect()
    assert (9, 2, 5, 5, 10, 2) in pooled_rows


def test_pooling_aggregates_simultaneous_trips_before_sorting(spark, shuffled_rows):
    pickup_times = [FRIDAY_NOON - MICROSECOND, FRIDAY_NOON]
    trips = [trip(pickup_times[n % 2], fare=float(n)) for n in range(8_001)]
    assert shuffled_rows(ride_pooling_potential, trips) < 1.1 * len(trips)
    pooled_df = pooling_potential(frame(spark, trips * 2))
    assert pooled_df.collect() == [(1, 2, 8_001, 8_001, 8_001 * 4_000, 4_000)]


@with_and_without_skew
def test_vehicle_balance_shuffles_each_event_about_once(shuffled_rows, flood):
    event_count = 2 * len(UNIFORM_TRIPS)
    assert (
        shuffled_rows(zone_vehicle_balance, UNIFORM_TRIPS + flood) < 1.4 * event_count
    )


def test_vehicle_balance_applies_dropoffs_before_simultaneous_pickups(spark, tmp_path):
    return_trip = trip(
        FRIDAY_NOON + timedelta(minutes=10), pu_location_id=2, do_location_id=1
    )
    data_dir = write_dataset(
        tmp_path, raw_trips=[return_trip] * 1_001 + [trip()] * 1_000
    )
    assert sorted(zone_vehicle_balance(spark, data_dir).collect()) == [
        (1, FRIDAY_NOON.date(), 1_000, 1_001, 1_000, 1_000 * 720 + 1_001 * 700),
        (2, FRIDAY_NOON.date(), 1_001, 1_000, 1, 730),
    ]
