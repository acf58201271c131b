"""Check queries against hand-computed results on small synthetic datasets."""

from datetime import date, datetime, timedelta

import pytest

from tests.comparing import assert_same_rows
from tests.datasets import FRIDAY_NOON, INF, NAN, trip, write_dataset
from tripmart.catalog import QUERIES
from tripmart.schemas import DROPOFF, PICKUP
from tripmart.sources.dataset import create_small_df

MICROSECOND = timedelta(microseconds=1)
TEN_PAST = FRIDAY_NOON + timedelta(minutes=10)
INVALID_AMOUNT_TRIPS = [
    trip(miles=NAN),
    trip(fare=INF),
    trip(fare=-1.0),
    trip(miles=None),
]
ZONES = [
    {"location_id": 1, "district": "Harbour", "zone_name": "Quay"},
    {"location_id": 2, "district": "Unknown", "zone_name": "Quay"},
    {"location_id": 3, "district": None, "zone_name": None},
]


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, expected, *columns, **tables):
        result = QUERIES[query_name](spark, write_dataset(tmp_path, **tables)).select(
            *columns or "*"
        )
        assert_same_rows(
            result, create_small_df(spark, expected, result.schema.toDDL())
        )

    return assert_query_result


def friday_at(hour, minute=0, second=0):
    return datetime(2024, 1, 5, hour, minute, second)


def make_route_trip(origin, destination, **overrides):
    return trip(pu_location_id=origin, do_location_id=destination, **overrides)


def test_fare_cube(check):
    trips = [
        trip(friday_at(6), 1.0, 1.005),
        trip(friday_at(11, 59), 0.0, 4.0),
        trip(None),
        *INVALID_AMOUNT_TRIPS,
    ]
    totals = [
        ("Short", 1, 1.005, 1, 1.01),
        ("Very Short", 1, 4, 0, 0),
        ("all", 2, 5.005, 1, 0.505),
    ]
    labels = [
        ("morning", "weekend"),
        ("morning", "all"),
        ("all", "weekend"),
        ("all", "all"),
    ]
    check(
        "fare_cube",
        [(*label, *total) for label in labels for total in totals],
        raw_trips=trips,
    )


def test_calendar_rollup(check):
    year_end = datetime(2024, 1, 1) - MICROSECOND
    trips = [trip(minutes=minutes) for minutes in (0, 1440, 1441, -1, None)]
    expected = [
        ("day", 2024, 1, date(2024, 1, 5), 5, 50, 10, 720),
        ("month", 2024, 1, None, 5, 50, 10, 720),
        ("year", 2024, None, None, 5, 50, 10, 720),
        ("day", 2023, 12, date(2023, 12, 31), 1, 10, 2, None),
        ("month", 2023, 12, None, 1, 10, 2, None),
        ("year", 2023, None, None, 1, 10, 2, None),
        ("total", None, None, None, 6, 60, 12, 720),
    ]
    trips += [trip(year_end, minutes=None), trip(None), *INVALID_AMOUNT_TRIPS]
    check("calendar_rollup", expected, raw_trips=trips)


def test_weekly_demand_profile(check):
    trips = [
        trip(fare=6.0),
        trip(),
        trip(friday_at(23)),
        trip(datetime(2024, 1, 7)),
        trip(None),
    ]
    hourly_stats = {
        (6, 12): (2, 2 / 3, 8, 1),
        (6, 23): (1, 1 / 3, 10, 2),
        (1, 0): (1, 1, 10, 2),
    }
    expected = [
        (
            day,
            hour,
            *hourly_stats.get((day, hour), (0, 0 if day in (1, 6) else None, None, 4)),
        )
        for day in range(1, 8)
        for hour in range(24)
    ]
    check("weekly_demand_profile", expected, raw_trips=trips + INVALID_AMOUNT_TRIPS)


def test_distance_mix_by_month(check):
    trips = [
        trip(friday_at(21, 59), miles)
        for miles in (-0.0, 0.99, 1.0, 2.99, 3.0, 5.0, 9.99, 10.0)
    ]
    trips += [
        trip(friday_at(22)),
        trip(friday_at(5, 59)),
        trip(None),
        *INVALID_AMOUNT_TRIPS,
    ]
    expected = [
        (2024, 1, "evening", 2, 2, 1, 2, 1, 8),
        (2024, 1, "night", 0, 2, 0, 0, 0, 2),
    ]
    check("distance_mix_by_month", expected, raw_trips=trips)


def test_district_flows(check):
    trips = [
        make_route_trip(1, 2),
        make_route_trip(1, 3, miles=5.0),
        make_route_trip(1, 9),
        make_route_trip(1, None),
        make_route_trip(None, 1),
    ]
    expected = [
        ("Harbour", "Unknown", 1, 10, 2, 0.25),
        ("Harbour", None, 3, 30, 3, 0.75),
        (None, "Harbour", 1, 10, 2, 1),
    ]
    check(
        "district_flows",
        expected,
        raw_trips=trips + INVALID_AMOUNT_TRIPS,
        taxi_zones=ZONES,
    )


def test_top_destinations_per_zone(check):
    trips = [make_route_trip(1, dest) for dest in (9, 9, 9, 5, 4, 3, 2, 1, None)] + [
        make_route_trip(None, 1)
    ]
    expected = [
        (1, 1, 9, None, 3, 3 / 8),
        (1, 2, 1, "Quay", 1, 1 / 8),
        (1, 3, 2, "Quay", 1, 1 / 8),
        (1, 4, 3, None, 1, 1 / 8),
        (1, 5, 4, None, 1, 1 / 8),
    ]
    check(
        "top_destinations_per_zone",
        expected,
        raw_trips=trips + INVALID_AMOUNT_TRIPS,
        taxi_zones=ZONES,
    )


def test_top_fares_per_day(check):
    trips = [
        trip(fare=1e9),
        trip(miles=3.0),
        trip(friday_at(1)),
        trip(),
        trip(minutes=None),
    ]
    expected = [
        (1, TEN_PAST, 2, 1e9),
        (2, TEN_PAST, 3, 10),
        (3, friday_at(1, 10), 2, 10),
        (4, TEN_PAST, 2, 10),
        (5, None, 2, 10),
        *((rank, TEN_PAST, 2, 5) for rank in range(6, 11)),
    ]
    trips += [trip(fare=5.0)] * 7 + [trip(None, fare=99.0), *INVALID_AMOUNT_TRIPS]
    columns = "place", DROPOFF, "trip_distance", "fare_amount"
    check("top_fares_per_day", expected, *columns, raw_trips=trips[::-1])


def test_tips_by_zone(check):
    trips = [
        trip(fare=fare, tip_amount=tip)
        for fare, tip in ((10, 0), (10, 1), (20, 6), (10, 5))
    ]
    trips += [
        make_route_trip(None, 2, tip_amount=2.0),
        trip(tip_amount=1.0, payment_type=2),
    ]
    trips += [trip(tip_amount=tip) for tip in (None, -1.0, NAN)] + [
        trip(fare=0.0, tip_amount=1.0)
    ]
    check(
        "tips_by_zone",
        [(1, 4, 0.75, 0.24, 0.2), (None, 1, 1, 0.2, 0.2)],
        raw_trips=trips,
    )


def test_speed_by_hour(check):
    cases = [
        (1.0, 1),
        (2.0, 4),
        (100.0, 180),
        (100.1, 60),
        (0.0, 5),
        (2.0, 0.99),
        (2.0, 180.1),
    ]
    expected = [
        ("weekend", 12, "Short", 2, 36, 45),
        ("weekend", 12, "Very Long", 1, 100 / 3, 100 / 3),
    ]
    trips = [trip(miles=miles, minutes=minutes) for miles, minutes in cases]
    check("speed_by_hour", expected, raw_trips=trips + INVALID_AMOUNT_TRIPS)


def test_frequent_routes(check):
    trips = (
        [trip()] * 2996
        + [make_route_trip(2, 1)] * 3
        + [trip(friday_at(3))]
        + [make_route_trip(None, 1)] * 50
    )
    check(
        "frequent_routes",
        [(1, 2, "afternoon", 2996), (2, 1, "afternoon", 3)],
        raw_trips=trips,
    )


def test_cost_per_mile_percentiles(check):
    trips = [trip(miles=1.0, fare=fare) for fare in (1.0, 2.0, 2.0, 12.0)]
    trips += [
        trip(friday_at(18), 1.0, 1.005),
        trip(miles=0.0),
        trip(None),
        *INVALID_AMOUNT_TRIPS,
    ]
    expected = [
        ("afternoon", "Short", 4, 1.75, 2, 4.5, 9, 11.7),
        ("evening", "Short", 1, *[1.01] * 5),
    ]
    check("cost_per_mile_percentiles", expected, raw_trips=trips)


def test_suspect_trips(check):
    cases = [
        (trip(None, NAN), "not_finite"),
        (trip(miles=0.0, minutes=None), "missing_time"),
        (trip(miles=0.0, minutes=0.01), "no_duration"),
        (trip(miles=0.0, minutes=720.1), "overlong"),
        (trip(miles=-0.0, minutes=720), "zero_distance"),
        (trip(miles=10.1, minutes=6), "too_fast"),
        (trip(miles=10.0, minutes=6), None),
        (trip(None, fare=-1.0), None),
    ]
    trips = [case | {"source_file": str(problem)} for case, problem in cases]
    expected = [(problem, problem) for _, problem in cases if problem]
    check("suspect_trips", expected, "source_file", "problem", raw_trips=trips)


def test_cost_outliers(check):
    fares = (6.9, 7, 10, 10, 10, 11, 11, 11, 14, 14.1)
    trips = [trip(miles=1.0, fare=fare) for fare in fares] + [
        trip(miles=0.0),
        *INVALID_AMOUNT_TRIPS,
    ]
    columns = "distance_category", "mile_cost", "q1", "q3"
    check(
        "cost_outliers",
        [("Short", 6.9, 10, 11), ("Short", 14.1, 10, 11)],
        *columns,
        raw_trips=trips,
    )


def test_route_detours(check):
    distances = (1.0, 2.0, 2.0, 3.0, 4.0, 4.1, 0.0)
    trips = [
        make_route_trip(1, dest, miles=miles)
        for dest in (2, 1, None)
        for miles in distances
    ]
    trips += [make_route_trip(2, 1, miles=miles) for miles in (1.0, 1.0, 1.0, 50.0)]
    check(
        "route_detours",
        [(1, 2, FRIDAY_NOON, 4.1, 10, 6, 2)],
        raw_trips=trips + INVALID_AMOUNT_TRIPS,
    )


def test_late_arrival_report(check):
    files = [{"file_path": "a.parquet", "modified_at": datetime(2024, 1, 6)}]
    trips = [
        trip(friday_at(23, 59), fare=-1.0),
        trip(),
        trip(datetime(2024, 1, 6, 9)),
        trip(None),
    ]
    trips += [
        trip(datetime(2024, 1, 8)),
        trip(source_file="A.parquet"),
        trip(vendor_id=None),
    ]
    expected = [
        (1, -2, 1, 0.25),
        (1, 0, 1, 0.5),
        (1, 1, 2, 1),
        (1, None, 2, None),
        (None, 1, 1, 1),
    ]
    check("late_arrival_report", expected, raw_trips=trips, trip_files=files)


def test_sample_trips_repeatable(check):
    epoch = datetime(1970, 1, 1)
    trips = [
        trip(epoch + n * MICROSECOND, fare=float(n), minutes=None)
        for n in range(-10, 20)
    ]
    sampled_fares = [(fare,) for fare in (-9, -1, 1, 7, 15, 19)]
    check(
        "sample_trips_repeatable", sampled_fares * 2, "fare_amount", raw_trips=trips * 2
    )


def test_duplicate_files(check):
    uploads = [("b", 1, b"xy"), ("Z", 1, b"xy"), ("A", 2, b"xy"), ("c", 1, b"x")]
    files = [
        {"file_path": name, "modified_at": friday_at(hour), "file_bytes": content}
        for name, hour, content in [*uploads, ("d", 1, b""), ("e", 2, b"")]
    ]
    check("duplicate_files", [("b", "Z", 2), ("A", "Z", 2)], upload_files=files)


def test_reissue_diff(check):
    original = [
        trip(),
        trip(),
        trip(None, NAN),
        trip(miles=-0.0),
        trip(source_file="untouched"),
    ]
    latest_revision = [trip(), trip(fare=11.0), trip(None, NAN), trip(miles=0.0)]
    reissued = [row | {"revision": 2} for row in latest_revision] + [
        trip(fare=99.0, revision=1)
    ]
    reissued.append(trip(source_file="new", revision=1))
    expected = [("a.parquet", 10, 2, 1), ("a.parquet", 11, 0, 1), ("new", 10, 0, 1)]
    columns = "source_file", "fare_amount", "old_copies", "new_copies"
    check(
        "reissue_diff", expected, *columns, raw_trips=original, reissued_trips=reissued
    )


def test_unify_trip_layouts(check):
    parsed_timestamps = {
        " 2023-11-05T01:02:03.5 ": datetime(2023, 11, 5, 1, 2, 3, 500_000),
        "2023-11-05": datetime(2023, 11, 5),
        "2023-02-30 00:00:00": None,
        "11/05/2023 01:02": None,
    }
    legacy = [
        {"source_file": "w", PICKUP: text, "tolls_amount": 3, "meter_note": " é\n"}
        for text in parsed_timestamps
    ]
    expected = [(pickup, 3, None, " é\n") for pickup in parsed_timestamps.values()]
    expected += [(FRIDAY_NOON, None, 1.5, None)] * 2
    columns = PICKUP, "tolls_amount", "airport_fee", "meter_note"
    tables = {"raw_trips": [trip(airport_fee=1.5)] * 2, "legacy_trips": legacy}
    check("unify_trip_layouts", expected, *columns, **tables)


def test_zone_vehicle_balance(check):
    trips = [
        make_route_trip(1, 2),
        make_route_trip(2, 1, pickup=TEN_PAST),
        make_route_trip(1, 2, pickup=friday_at(23), minutes=120),
    ]
    trips += [
        trip(minutes=0),
        trip(minutes=1441),
        make_route_trip(1, None),
        *INVALID_AMOUNT_TRIPS,
    ]
    expected = [
        (1, date(2024, 1, 5), 2, 1, 1, 720 + 640),
        (2, date(2024, 1, 5), 1, 1, 0, 0),
        (2, date(2024, 1, 6), 0, 1, 0, 1380),
    ]
    check("zone_vehicle_balance", expected, raw_trips=trips)


def test_ride_pooling_potential(check):
    midnight = datetime(2024, 1, 6)
    max_wait = timedelta(minutes=5)
    pickups = [
        midnight - max_wait,
        midnight,
        midnight + max_wait,
        midnight + 2 * max_wait + MICROSECOND,
    ]
    trips = [trip(pickup) for pickup in pickups * 2] + [
        trip(midnight, fare=11.0),
        make_route_trip(2, 1),
        trip(None),
    ]
    check(
        "ride_pooling_potential",
        [(1, 2, 5, 4, 5, 2), (2, 1, 1, 0, 0, 0)],
        raw_trips=trips,
    )
