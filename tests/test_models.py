"""Tests that evaluate models on held-out trips or against brute-force reference implementations."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.comparing import run_sql_with_ctes, assert_same_rows
from tests.datasets import FRIDAY_NOON, NAN, frame, trip, write_dataset
from tests.solvers import huber_loss, minimize_huber_loss, lloyd_kmeans
from tripmart import models
from tripmart.models.anomalies import score_trips
from tripmart.models.forecast import forecast_week
from tripmart.schemas import DISTANCE, DROPOFF, FARE, PICKUP

TRAIN_SPLIT_SQL = "FROM sound WHERE pickup_datetime < '2024-02-01'"
TEST_SPLIT_SQL = "FROM sound WHERE pickup_datetime >= '2024-02-01'"
FEBRUARY = datetime(2024, 2, 2, 12)


@pytest.fixture(params=["town", "city"])
def realistic(request):
    return request.getfixturevalue(request.param)


def mae_relative_to_baseline(data_dir, target_col, actual, predicted):
    """Return the ratio of the model's MAE to that of a baseline predicting the training median."""
    median = run_sql_with_ctes(
        data_dir, f"SELECT median({target_col}) {TRAIN_SPLIT_SQL}"
    )[0][0].as_py()
    actual = np.array(actual)
    predicted = np.array(predicted)
    assert np.isfinite(predicted).all() and (predicted > 0).all()
    return np.abs(actual - predicted).mean() / np.abs(actual - median).mean()


def make_metered_trip(rng, pickup=FRIDAY_NOON, **overrides):
    """Generate a trip at about four minutes per mile, priced at 3 plus 2 per mile plus 0.5 per minute."""
    miles = rng.uniform(2, 4)
    minutes = round(4 * miles + rng.uniform(-1, 1))
    fare = 3 + 2 * miles + 0.5 * minutes
    return trip(
        pickup,
        miles,
        fare,
        minutes,
        **{"tip_amount": 0.0, "total_amount": fare} | overrides,
    )


def test_fare_prediction_beats_baseline(spark, realistic):
    predictions = models.fare_prediction(spark, realistic).toArrow()
    expected = run_sql_with_ctes(
        realistic, f"SELECT {', '.join(predictions.column_names[:-1])} {TEST_SPLIT_SQL}"
    )
    assert_same_rows(predictions, expected, ignore=["predicted_fare"])
    assert (
        mae_relative_to_baseline(
            realistic, FARE, predictions[FARE], predictions["predicted_fare"]
        )
        < 0.1
    )


def test_duration_prediction_beats_baseline(spark, realistic):
    predictions = models.duration_prediction(spark, realistic).toArrow()
    columns = ", ".join(predictions.column_names[:-2])
    expected = run_sql_with_ctes(
        realistic, f"SELECT {columns}, minutes AS actual_minutes {TEST_SPLIT_SQL}"
    )
    assert_same_rows(predictions, expected, ignore=["predicted_minutes"])
    assert (
        mae_relative_to_baseline(realistic, "minutes", *predictions.columns[-2:]) < 0.4
    )


def test_distance_imputation_beats_baseline(spark, realistic):
    observed_trips = (
        models.distance_imputation(spark, realistic).filter("NOT imputed").toArrow()
    )
    assert (
        observed_trips.num_rows == run_sql_with_ctes(realistic, TEST_SPLIT_SQL).num_rows
    )
    actual = observed_trips[DISTANCE]
    predicted = observed_trips["predicted_miles"]
    assert mae_relative_to_baseline(realistic, DISTANCE, actual, predicted) < 0.2


def test_missing_and_invalid_distances_are_imputed(spark, awkward):
    imputed_trips = (
        models.distance_imputation(spark, awkward).filter("imputed").toArrow()
    )
    expected = run_sql_with_ctes(
        awkward,
        f"""SELECT {PICKUP}, {DROPOFF}, {DISTANCE}, {FARE} FROM described
            WHERE fare_amount > 0 AND fare_amount <= 500 AND minutes BETWEEN 1 AND 180
              AND NOT coalesce(trip_distance > 0 AND trip_distance <= 100, false)""",
    )
    assert_same_rows(imputed_trips, expected, ignore=["imputed", "predicted_miles"])
    assert all(
        0 < miles <= 100 for miles in imputed_trips["predicted_miles"].to_pylist()
    )


def test_predictions_avoid_leakage_and_handle_unseen_categories(spark, tmp_path):
    rng = random.Random(1)
    unseen_locations = {"pu_location_id": None, "do_location_id": 404}
    holdout_trips = [
        trip(FEBRUARY, 3.0, 400.0, 12, rate_code=code, **unseen_locations)
        for code in (1, 8, None)
    ]
    nan_distance_trip = trip(FEBRUARY, NAN, 15.0, 12, rate_code=8)
    rows = [
        *(make_metered_trip(rng) for _ in range(200)),
        *holdout_trips * 100,
        nan_distance_trip,
    ]
    data_dir = write_dataset(tmp_path, raw_trips=rows)
    fares = models.fare_prediction(spark, data_dir).toArrow()["predicted_fare"]
    minutes = models.duration_prediction(spark, data_dir).toArrow()["predicted_minutes"]
    miles = (
        models.distance_imputation(spark, data_dir)
        .filter("imputed")
        .first()
        .predicted_miles
    )
    assert fares.to_pylist() == pytest.approx([15.0] * 300)
    assert minutes.to_pylist() == pytest.approx([12.0] * 300, rel=0.05)
    assert miles == pytest.approx(3.0)


def test_predictions_are_finite_with_empty_training_set(spark, tmp_path):
    data_dir = write_dataset(tmp_path, raw_trips=[trip(FEBRUARY)])
    for query in (
        models.fare_prediction,
        models.duration_prediction,
        models.distance_imputation,
    ):
        assert math.isfinite(query(spark, data_dir).first()[-1])


def test_tariff_fit_minimizes_huber_loss(spark, dataset, either_scale):
    grouped_trips = run_sql_with_ctes(
        dataset,
        """SELECT rate_code, list([trip_distance, minutes, fare_amount]) AS trips
           FROM sound GROUP BY ALL HAVING count(*) >= 30""",
    )
    trips_by_code = {
        row["rate_code"]: np.array(row["trips"]) for row in grouped_trips.to_pylist()
    }
    tariffs = models.robust_tariff_fit(spark, dataset).collect()
    assert {row.rate_code: row.trips for row in tariffs} == {
        c: len(t) for c, t in trips_by_code.items()
    }
    for code, _, *coefficients, mean_loss in tariffs:
        features = trips_by_code[code][:, :2]
        fares = trips_by_code[code][:, 2]
        assert mean_loss == pytest.approx(
            huber_loss(features, fares, coefficients), abs=1e-12
        )
        assert mean_loss <= minimize_huber_loss(features, fares) * 1.00001 + 1e-9


def test_clusters_match_ten_lloyd_iterations(spark, dataset, either_scale):
    valid_trips = run_sql_with_ctes(
        dataset, "SELECT trip_distance, minutes, fare_amount FROM sound"
    )
    features = np.column_stack(valid_trips.columns)
    expected = lloyd_kmeans(
        np.log(features), np.digitize(features[:, 0], [1, 3, 5, 10]) + 1, 10
    )
    clusters = models.trip_clusters(spark, dataset).collect()
    assert [cluster.cluster_no for cluster in clusters] == list(expected)
    for cluster_no, size, *centroid in clusters:
        assert [size, *np.log(centroid)] == pytest.approx(
            expected[cluster_no], rel=1e-9
        )


def test_forecast_beats_per_zone_hour_of_week_mean(spark, realistic):
    forecast = (
        models.demand_forecast(spark, realistic)
        .sort("location_id", "hour_start")
        .toArrow()
    )
    baseline = run_sql_with_ctes(
        realistic,
        """SELECT location_id, hour_start,
                  count(pickup_datetime) FILTER (weeks_back = 0) AS actual_trips,
                  count(pickup_datetime) FILTER (weeks_back > 0) / 12 AS predicted_trips
           FROM (SELECT location_id, step // 168 AS weeks_back,
                        TIMESTAMP '2024-02-23' + to_hours(step % 168) AS hour_start
                 FROM (SELECT location_id, unnest(range(13 * 168)) AS step FROM taxi_zones))
           LEFT JOIN dated
             ON pu_location_id = location_id
            AND date_trunc('hour', pickup_datetime) = hour_start - to_weeks(weeks_back)
           GROUP BY ALL ORDER BY ALL""",
    )
    assert_same_rows(forecast, baseline, ignore=["predicted_trips"])
    forecast_errors, baseline_errors = (
        np.array(t["predicted_trips"]) - t["actual_trips"] for t in (forecast, baseline)
    )
    assert np.min(forecast["predicted_trips"]) >= 0
    assert np.mean(forecast_errors**2) < np.mean(baseline_errors**2)


def test_forecast_captures_zone_seasonality_without_leakage(spark):
    start = datetime(2024, 2, 23)
    rows = [
        trip(start + timedelta(weeks=-weeks_back, hours=zone), pu_location_id=zone)
        for zone in (1, 2)
        for weeks_back in range(1, 13)
    ]
    trips_df = frame(spark, rows * 20 + [trip(start)] * 500)
    zones_df = frame(spark, [{"location_id": zone} for zone in (1, 2, 3)], "taxi_zones")
    forecast = forecast_week(trips_df, zones_df, date(2024, 2, 23)).collect()
    assert len(forecast) == 3 * 168
    for zone, hour, _, predicted in forecast:
        expected = 20 if zone < 3 and hour == start + timedelta(hours=zone) else 0
        assert predicted == pytest.approx(expected, abs=0.2)


def test_injected_anomalies_get_the_highest_scores(spark, either_scale):
    rng = random.Random(2)
    long_trips = [trip(miles=20.0, fare=70.0, minutes=50, do_location_id=9)] * 500
    normal_trips = [make_metered_trip(rng) for _ in range(3000)]
    normal_trips += [
        row | {"tip_amount": 0.0, "total_amount": 70.0} for row in long_trips
    ]
    # Synthetic anomalies. The first three are contextual: their values are normal on other trips.
    anomalies = {
        "fare_for_trip": make_metered_trip(rng) | {FARE: 70.0, "total_amount": 70.0},
        "duration_for_distance": make_metered_trip(rng)
        | {DROPOFF: FRIDAY_NOON + timedelta(minutes=50)},
        "distance_for_route": normal_trips[-1] | {"do_location_id": 2},
        "pickup_month": make_metered_trip(rng, datetime(2071, 6, 15, 12)),
        "total_for_charges": make_metered_trip(rng, total_amount=1.0),
    }
    rows = normal_trips + [
        row | {"source_file": signal} for signal, row in anomalies.items()
    ]
    scored = sorted(
        score_trips(frame(spark, rows)).collect(), key=lambda row: -row.anomaly_score
    )
    assert len(scored) == len(rows)
    assert {row.source_file: row.main_signal for row in scored[:5]} == {
        s: s for s in anomalies
    }
    assert (scored[-1].anomaly_score, scored[-1].main_signal) == (0, None)


def test_every_trip_gets_a_finite_score(spark, dataset):
    scores = np.array(
        models.trip_anomaly_scores(spark, dataset).toArrow()["anomaly_score"]
    )
    assert len(scores) == run_sql_with_ctes(dataset, "FROM raw_trips").num_rows
    assert np.isfinite(scores).all() and (scores >= 0).all()
