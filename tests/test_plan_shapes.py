"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from tripmart.catalog import QUERIES
from tripmart.processing.cleaning import clean_trips
from tripmart.schemas import REQUIRED_COLUMNS
from tripmart.sources.dataset import table_path
from tripmart.sources.trip_folder import read_trip_folder

AGGREGATE_REPORTS = [
    "busiest_hour_per_day",
    "calendar_rollup",
    "daily_revenue_trend",
    "distance_mix_by_month",
    "distribution_drift",
    "fare_cube",
    "peak_concurrent_trips",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operator_names(plan):
    """Return the operator names in a formatted plan, starting from the scan."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_cleaning_scans_only_required_columns_without_shuffle(spark, town, plan_of):
    plan = plan_of(clean_trips(read_trip_folder(spark, table_path(town, "raw_trips"))))
    assert set(get_operator_names(plan)) == {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
    }
    scanned_cols = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    spark_internal_cols = {"_tmp_metadata_row_index"}
    assert set(scanned_cols) - spark_internal_cols == set(REQUIRED_COLUMNS)


@pytest.mark.parametrize("name", AGGREGATE_REPORTS)
def test_report_scans_once_with_predicate_pushdown_and_partial_aggregation(
    spark, town, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, town))
    operators = get_operator_names(plan)
    assert operators.count("Scan") == 1
    assert re.search(r"PushedFilters: .*GreaterThan(OrEqual)?\(fare_amount", plan)
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_top_fares_applies_window_group_limit_before_shuffle(spark, town, plan_of):
    operators = get_operator_names(plan_of(QUERIES["top_fares_per_day"](spark, town)))
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"


def test_fact_table_broadcasts_small_dimensions_without_shuffle(spark, town, plan_of):
    operators = get_operator_names(plan_of(QUERIES["fact_table"](spark, town)))
    assert operators.count("BroadcastHashJoin") == 2
    assert not {"Exchange", "Window"}.intersection(operators)
