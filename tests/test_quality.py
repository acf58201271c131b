"""Tests that data quality checks detect injected errors. All errors are synthetic."""

import random
from datetime import date, datetime, timedelta

import pytest

from tests.datasets import FRIDAY_NOON, NAN, frame, trip
from tripmart.processing.cleaning import clean_trips
from tripmart.quality.balances import reconcile_totals, control_totals, find_orphan_keys
from tripmart.quality.completeness import classify_daily_volumes
from tripmart.quality.deliveries import correct_trip_dates, trace_duplicates
from tripmart.quality.drift import compare_months, monthly_histograms
from tripmart.schemas import DISTANCE, DROPOFF

DECEMBER = datetime(2023, 12, 1)


@pytest.mark.parametrize(
    "january",
    [
        [],
        [trip(), trip()],
        [trip(fare=10.5)],
        [trip(FRIDAY_NOON + timedelta(seconds=1))],
    ],
    ids=["lost", "doubled", "altered", "wrongly keyed"],
)
def test_control_totals_flag_mismatched_month(spark, january):
    other_trips = [trip(DECEMBER, NAN), trip(DECEMBER, fare=-1.0), trip(None, -0.0)]
    landed_df = frame(spark, [*other_trips, trip()])
    valid_df = clean_trips(landed_df)
    invalid_df = clean_trips(frame(spark, [*other_trips, *january]))
    for processed_df, facts_df in ((valid_df, invalid_df), (invalid_df, valid_df)):
        totals_by_month = {
            row[0]: row[1:]
            for row in control_totals(landed_df, processed_df, facts_df).collect()
        }
        assert totals_by_month.pop(date(2024, 1, 1))[-1] is False
        assert totals_by_month == {
            DECEMBER.date(): (2, 1, 1, 1, True),
            None: (1, 0, 1, 1, True),
        }


def test_totals_are_reconciled_to_the_cent(spark):
    totals = [10.3, 10.304, 12.8, 10.0, NAN, None]
    rows = [trip(extra=0.1, tip_amount=0.2, total_amount=total) for total in totals]
    assert reconcile_totals(frame(spark, rows)).first()[2:] == pytest.approx(
        (6, 4, 1, 1, 2.5, 0.3)
    )


def test_null_foreign_keys_are_not_orphans(spark):
    trips_df = frame(
        spark, [trip(), trip(pu_location_id=None, source_file="A.parquet")]
    )
    zones_df = frame(spark, [{"location_id": 1}], "taxi_zones")
    files_df = frame(spark, [{"file_path": "a.parquet"}], "trip_files")
    assert sorted(
        row[:3] for row in find_orphan_keys(trips_df, zones_df, files_df).collect()
    ) == [
        ("do_location_id", "2", 2),
        ("source_file", "A.parquet", 1),
    ]


def test_volume_check_flags_missing_and_duplicated_days(spark):
    fridays = [FRIDAY_NOON + timedelta(weeks=week) for week in range(7)]
    counts = [100, 90, 110, 0, 200, 95, 0]
    rows = [
        trip(day)
        for day, count in zip(fridays, counts, strict=True)
        for _ in range(count)
    ]
    files_df = frame(spark, [{"modified_at": fridays[-1]}], "trip_files")
    daily_volumes = sorted(
        classify_daily_volumes(frame(spark, rows), files_df).collect()
    )
    assert [day[1:] for day in daily_volumes] == [
        (0, 100, "low"),
        (200, 100, "high"),
        (95, 110, "usual"),
    ]


def test_partial_redelivery_is_traced_to_original_file(spark):
    fares = {
        "z first": range(20),
        "b cut short": [*range(9), 8, 50],
        "a unlisted": [0, 50, 60],
    }
    rows = [
        trip(fare=float(fare), source_file=name)
        for name in fares
        for fare in fares[name]
    ]
    arrival_times = {"z first": DECEMBER, "b cut short": FRIDAY_NOON}
    files = [
        {"file_path": name, "modified_at": time} for name, time in arrival_times.items()
    ]
    duplicates_df = trace_duplicates(
        frame(spark, rows), frame(spark, files, "trip_files")
    )
    assert sorted(duplicates_df.collect()) == [
        ("a unlisted", 3, 2, "b cut short", 1, False),
        ("b cut short", 10, 9, "z first", 9, True),
        ("z first", 20, 0, None, 0, False),
    ]


def test_corrects_misdated_trips_to_file_date_and_ignores_late_trips(spark):
    dropoff = FRIDAY_NOON + timedelta(minutes=10)
    misdated_trips = [
        trip(datetime(2071, 6, 15, 12)),
        trip(datetime(1969, 12, 31, 12)) | {DROPOFF: dropoff},
    ]
    corrected_df = correct_trip_dates(
        frame(spark, [trip(), trip(), trip(DECEMBER), trip(None), *misdated_trips])
    )
    assert (
        corrected_df.select("likely_pickup", "likely_dropoff").collect()
        == [(FRIDAY_NOON, dropoff)] * 2
    )


def test_drift_check_flags_unit_change_but_not_sampling_noise(spark):
    rng = random.Random(1)
    rows = [
        trip(month, unit_factor * rng.lognormvariate(0.5, 0.7), vendor_id=vendor)
        for vendor, unit_factors in {1: (1, 1), None: (1, 1.609)}.items()
        for month, unit_factor in zip(
            (DECEMBER, FRIDAY_NOON), unit_factors, strict=True
        )
        for _ in range(500)
    ]
    comparisons = compare_months(monthly_histograms(frame(spark, rows))).collect()
    assert len(comparisons) == 6
    assert [row[:3] for row in comparisons if row.drifted] == [
        (None, date(2024, 1, 1), DISTANCE)
    ]
