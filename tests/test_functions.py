"""Boundary tests for the column functions that implement the trip rules."""

import math
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.datasets import (
    FRIDAY_NOON,
    INF,
    NAN,
    frame,
    trip,
    trip_file_bytes,
    write_files,
)
from tripmart.functions.labels import (
    CALENDAR_WEEKEND,
    day_type,
    distance_category,
    time_of_day,
)
from tripmart.functions.numbers import literal_array, round_hundredths
from tripmart.functions.times import parse_time, time_bucket_start
from tripmart.functions.trips import (
    cost_per_mile,
    duration_minutes,
    is_accepted,
    has_valid_amounts,
)
from tripmart.schemas import RAW_TRIPS_SCHEMA


def apply_column_function(spark, column_func, values):
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return [result for (result,) in df.select(column_func(F.col("value"))).collect()]


def test_time_of_day_boundaries(spark):
    expected = {
        5: "night",
        6: "morning",
        11: "morning",
        12: "afternoon",
        17: "afternoon",
    }
    expected |= {18: "evening", 21: "evening", 22: "night"}
    timestamps = [FRIDAY_NOON.replace(hour=hour, minute=59) for hour in expected]
    assert apply_column_function(spark, time_of_day, [*timestamps, None]) == [
        *expected.values(),
        "night",
    ]


def test_weekend_is_configurable_and_defaults_to_friday_and_saturday(spark):
    days = [*(FRIDAY_NOON + timedelta(offset) for offset in (-1, 0, 1, 2)), None]
    assert apply_column_function(spark, day_type, days) == [
        "weekday",
        "weekend",
        "weekend",
        "weekday",
        "weekday",
    ]
    calendar_labels = apply_column_function(
        spark, lambda ts: day_type(ts, CALENDAR_WEEKEND), days
    )
    assert calendar_labels == ["weekday", "weekday", "weekend", "weekend", "weekday"]


def test_distance_category_lower_bounds_are_inclusive(spark):
    expected = {
        -0.0: "Very Short",
        0.99: "Very Short",
        1.0: "Short",
        2.99: "Short",
        3.0: "Medium",
    }
    expected |= {
        5.0: "Long",
        9.99: "Long",
        10.0: "Very Long",
        INF: "Very Long",
        NAN: "Very Long",
    }
    assert apply_column_function(spark, distance_category, expected) == list(
        expected.values()
    )


def test_parse_time_accepts_only_iso_strings(spark):
    expected = {
        "2023-11-05": datetime(2023, 11, 5),
        "  2023-11-05 08:30:07 ": datetime(2023, 11, 5, 8, 30, 7),
        "2023-11-05T08:30:07.1234567": datetime(2023, 11, 5, 8, 30, 7, 123456),
        "2023-11-05T08:30:07+02:00": datetime(2023, 11, 5, 6, 30, 7),
    }
    invalid = ["2023-11-31", "2023-11-05 24:00:00", "11/05/2023 08:30"]
    invalid += ["08:30:07", "2023", "now", ""]
    assert apply_column_function(spark, parse_time, [*expected, *invalid]) == [
        *expected.values(),
        *[None] * len(invalid),
    ]


def test_time_bucket_start_floors_pre_epoch_timestamps(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 999_999), datetime(1970, 1, 1)]
    bucket_starts = apply_column_function(
        spark, lambda ts: time_bucket_start(ts, 900), timestamps
    )
    assert bucket_starts == [datetime(1969, 12, 31, 23, 45), datetime(1970, 1, 1)]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.floats() | st.integers(-(10**13), 10**13).map(lambda n: n / 1000),
        min_size=50,
    )
)
def test_round_hundredths_matches_spark_round_on_any_double(spark, values):
    actual = apply_column_function(spark, round_hundredths, values)
    assert list(map(repr, actual)) == list(
        map(repr, apply_column_function(spark, lambda v: F.round(v, 2), values))
    )


def test_round_hundredths_matches_spark_round_on_typical_quotients(spark):
    quotient = (F.floor(F.col("id") / 1000) / 100) / ((F.col("id") % 1000 + 1) / 100)
    mismatches_df = spark.range(4_000_000).filter(
        round_hundredths(quotient) != F.round(quotient, 2)
    )
    assert mismatches_df.isEmpty()


@pytest.mark.parametrize(
    ("miles", "fare", "cost"),
    [
        (1.0, 1.005, 1.01),
        (3.0, 1.005, 0.33),
        (-0.0, 2.0, 0.0),
        (0.0, NAN, 0.0),
        (INF, 1.0, 0.0),
    ]
    + [(1.0, INF, INF), (NAN, 1.0, NAN), (INF, INF, NAN)],
)
def test_cost_per_mile(spark, miles, fare, cost):
    (result,) = (
        frame(spark, [trip(miles=miles, fare=fare)]).select(cost_per_mile()).first()
    )
    assert repr(result) == repr(cost)


def test_durations_ignore_fractional_seconds_and_may_be_negative(spark):
    almost_next_second = FRIDAY_NOON.replace(microsecond=900_000)
    rows = [
        trip(minutes=10.9 / 60),
        trip(almost_next_second, minutes=0.2 / 60),
        trip(minutes=-1),
    ]
    durations = (
        frame(spark, [*rows, trip(minutes=None)]).select(duration_minutes()).collect()
    )
    assert [minutes for (minutes,) in durations] == [0.17, 0.02, -1.0, None]


def test_parquet_predicate_pushdown_preserves_nan_and_negative_zero(spark, tmp_path):
    files = {
        "nan.parquet": trip_file_bytes([trip(miles=-1.0), trip(miles=NAN)]),
        "zero.parquet": trip_file_bytes([trip(miles=-1.0), trip(miles=-0.0)] * 20),
    }
    trips_df = spark.read.schema(RAW_TRIPS_SCHEMA).parquet(write_files(tmp_path, files))
    assert trips_df.filter(is_accepted()).count() == 21
    assert trips_df.filter(has_valid_amounts()).count() == 20


def test_literal_array_preserves_precision(spark):
    doubles = [0.1 + 0.2, -math.inf, 5e-324, 1.7e308]
    longs = [-(2**63), 2**53 + 1]
    assert spark.range(1).select(
        literal_array(doubles), literal_array(longs)
    ).first() == (doubles, longs)
