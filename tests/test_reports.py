"""Tests for reports with no SQL equivalent, and edge cases with hand-computed results."""

import statistics
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.comparing import run_sql_with_ctes
from tests.datasets import FRIDAY_NOON, frame, trip
from tests.solvers import all_shortest_paths, exact_pagerank
from tripmart import reports
from tripmart.quality.completeness import find_gaps
from tripmart.quality.profile import profile_columns
from tripmart.reports.demand import find_peak_windows, hourly_concurrency
from tripmart.reports.revenue import revenue_after_refunds, revenue_trend
from tripmart.reports.summaries import DailySummary


def to_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


def test_zone_rank_matches_exact_pagerank(spark, dataset):
    routes_sql = (
        "SELECT pu_location_id, do_location_id, count(*) FROM routed GROUP BY ALL"
    )
    edges = to_tuples(run_sql_with_ctes(dataset, routes_sql))
    zones = reports.zone_rank(spark, dataset).collect()
    scores = {zone.location_id: zone.score for zone in zones}
    assert scores == pytest.approx(exact_pagerank(edges), abs=1e-11)
    for zone in zones:
        assert zone.departures == sum(
            n for source, _, n in edges if source == zone.location_id
        )
        assert zone.arrivals == sum(
            n for _, target, n in edges if target == zone.location_id
        )


def test_travel_times_match_shortest_paths_over_median_durations(spark, dataset):
    edges = to_tuples(
        run_sql_with_ctes(
            dataset,
            """SELECT pu_location_id, do_location_id, list_sort(list(seconds))[(count(*) + 1) // 2]
               FROM sound WHERE pu_location_id <> do_location_id
               GROUP BY ALL HAVING count(*) >= 3""",
        )
    )
    direct_seconds = {(source, target): seconds for source, target, seconds in edges}
    expected = [
        (*path, direct_seconds.get(path[:2])) for path in all_shortest_paths(edges)
    ]
    assert sorted(reports.zone_travel_times(spark, dataset).collect()) == expected


def test_sketches_estimate_dimension_cardinality_within_five_percent(spark, dataset):
    exact_counts = run_sql_with_ctes(
        dataset,
        """SELECT coalesce(period, 'all'), count(*), count(DISTINCT pickup_datetime),
                  count(DISTINCT trip_distance)
           FROM (SELECT *, strftime(pickup_date, '%Y-%m') AS period FROM accepted)
           WHERE period IS NOT NULL GROUP BY ROLLUP (period) ORDER BY 1""",
    )
    estimates = sorted(reports.approx_dimension_sizes(spark, dataset).collect())
    for estimate, expected in zip(estimates, to_tuples(exact_counts), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_approximate_quantiles_are_observed_fares_within_rank_error(spark, dataset):
    fares_by_category = dict(
        to_tuples(
            run_sql_with_ctes(
                dataset,
                """SELECT coalesce(distance_category, 'all'), list_sort(list(fare_amount))
                   FROM measurable GROUP BY ROLLUP (distance_category)""",
            )
        )
    )
    quantiles = reports.approx_fare_quantiles(spark, dataset).collect()
    assert len(quantiles) == 6 * len(fares_by_category)
    for category, percentile, trip_count, fare in quantiles:
        ranks = np.flatnonzero(np.array(fares_by_category[category]) == fare) + 1
        assert trip_count == len(fares_by_category[category])
        assert (
            np.abs(ranks - trip_count * percentile / 100).min() <= trip_count / 1000 + 1
        )


def test_peak_window_can_start_before_first_pickup_and_cross_midnight(spark):
    pickups = [
        datetime(2024, 1, 5, 9),
        datetime(2024, 1, 6, 0, 10),
        datetime(2024, 1, 6, 0, 20, 59),
    ]
    windows = sorted(find_peak_windows(frame(spark, map(trip, pickups))).collect())
    assert [window[1:] for window in windows] == [
        (datetime(2024, 1, 5, 23, 21), 2, 1),
        (datetime(2024, 1, 6), 2, 2),
    ]


def test_back_to_back_trips_do_not_overlap(spark):
    second_pickup = FRIDAY_NOON + timedelta(minutes=30)
    hourly_df = hourly_concurrency(
        frame(spark, [trip(minutes=30), trip(second_pickup, minutes=150)])
    )
    assert [row[1:] for row in sorted(hourly_df.collect())] == [
        (2, 1, 60),
        (1, 1, 60),
        (1, 1, 60),
    ]


def test_gap_must_exceed_one_hour(spark):
    pickups = [
        FRIDAY_NOON + timedelta(hours=hours, microseconds=hours // 2)
        for hours in range(3)
    ]
    assert [
        gap[1:3] for gap in find_gaps(frame(spark, map(trip, pickups))).collect()
    ] == [(pickups[1], pickups[2])]


def test_refunds_cancel_charges_one_to_one(spark):
    fares = (8.0, 8.0, 8.0, -8.0, 5.0, -5.0, -5.0, -1.0)
    rows = [trip(fare=fare, vendor_id=None) for fare in fares]
    assert revenue_after_refunds(frame(spark, rows)).first()[1:] == (
        4,
        4,
        2,
        29.0,
        16.0,
    )


def test_revenue_trend_window_crosses_month_boundary(spark):
    fares = {
        datetime(2024, 1, 25): 5.0,
        datetime(2024, 1, 31): 4.0,
        datetime(2024, 2, 1): 10.0,
    }
    trend_df = revenue_trend(
        frame(spark, [trip(day, fare=fare) for day, fare in fares.items()])
    )
    assert max(trend_df.collect())[1:] == (1, 10.0, 2.0, 10.0, 2.0)


def test_profile_counts_distinct_integers_beyond_double_precision(spark):
    trips_df = frame(
        spark, [trip(passenger_count=2**60 + offset) for offset in (0, 1, 1)]
    )
    assert profile_columns(trips_df, ["passenger_count"]).first().distinct_values == 2


def test_summary_merge_is_idempotent(spark, tmp_path):
    summary = DailySummary(spark, str(tmp_path))
    summary.merge(frame(spark, [trip(), trip(None)]), "first")
    january_files = set(tmp_path.glob("pickup_month=2024-01-01/*"))
    for _ in range(2):
        summary.merge(frame(spark, [trip(None, fare=30.0)]), "second")
    null_date_rows = summary.read().filter("pickup_date IS NULL").collect()
    assert null_date_rows == [(None, "Short", 2, 40.0, 4.0, 30.0, 2, "second")]
    assert january_files and january_files == set(
        tmp_path.glob("pickup_month=2024-01-01/*")
    )


@pytest.mark.parametrize(
    "fares",
    [[10.0] * 50 + [1e200], [1.7e308] * 3 + [-1.7e308], [1e-300, 3e-300], [0.0, -0.0]],
)
def test_profile_handles_extreme_finite_doubles(spark, fares):
    profile_df = profile_columns(
        frame(spark, [trip(fare=fare) for fare in fares]), ["fare_amount"]
    )
    expected = statistics.mean(fares), statistics.pstdev(fares)
    assert profile_df.select("mean_value", "std_value").first() == pytest.approx(
        expected, 1e-12, 0
    )


def test_rollup_returns_grand_total_for_empty_input(spark, empty):
    total_row = ("total", None, None, None, 0, None, None, None)
    assert reports.calendar_rollup(spark, empty).collect() == [total_row]
