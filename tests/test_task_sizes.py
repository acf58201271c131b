"""Check that key assignment and joins use more tasks, not larger ones, as a dimension grows."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.datasets import INF, NAN, frame, trip
from tests.stopping import stopped_at
from tripmart.ingest.rows import TableSource
from tripmart.operators.checkpoints import checkpoint_with_size
from tripmart.operators.joins import join_on, lookup
from tripmart.plans.storage import RowIngestion, Storage
from tripmart.plans.whole_run import PipelineRun
from tripmart.processing.cleaning import clean_trips
from tripmart.schemas import DISTANCE, PICKUP
from tripmart.session import BROADCAST_BYTES
from tripmart.sources.dataset import create_small_df
from tripmart.star.dimensions import TIME_DIMENSION
from tripmart.star.facts import build_facts

TASK_BYTES_CONF = "spark.tripmart.taskBytes"

# 12,000 bytes fit 500 keyed dimension rows. Allow for slight skew from hash and range partitioning.
MAX_ROWS_PER_TASK = 650


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure(
        {
            BROADCAST_BYTES.setting: 0,
            TASK_BYTES_CONF: 12_000,
            "spark.sql.shuffle.partitions": 2,
        }
    )


def make_distinct_trips(spark, count):
    """Build trips where trip ``n`` starts at epoch second ``n`` and covers ``n`` miles.

    Both of its surrogate keys therefore equal ``n``.
    """
    trips = spark.range(1, count + 1).crossJoin(F.broadcast(frame(spark, [trip()])))
    overrides = {
        PICKUP: F.timestamp_seconds("id"),
        DISTANCE: F.col("id").cast("double"),
    }
    return trips.withColumns(overrides).drop("id")


def max_group_size(df, group_col):
    return max(
        size
        for _, size in df.select(group_col.alias("by")).groupBy("by").count().collect()
    )


@pytest.mark.parametrize("count", [2_000, 8_000])
def test_sort_task_size_stays_bounded_as_dimension_grows(spark, count):
    members = TIME_DIMENSION.members(
        clean_trips(make_distinct_trips(spark, count))
    ).frame
    assert (
        members.filter(F.col("time_id") == F.unix_seconds("pickup_datetime")).count()
        == count
    )
    assert max_group_size(members, F.spark_partition_id()) < MAX_ROWS_PER_TASK


def test_key_lookup_shuffles_trips_once_per_dimension_without_sorting(spark, capsys):
    facts = build_facts(clean_trips(make_distinct_trips(spark, 4_000)))
    facts.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan
    assert plan.count("Exchange hashpartitioning") == 4
    assert (
        facts.filter("time_id = trip_distance AND distance_id = trip_distance").count()
        == 4_000
    )


def test_resumed_run_keeps_join_partitions_small(spark, tmp_path):
    files = frame(spark, [{"file_path": "a.parquet"}], "trip_files")
    ingestion = RowIngestion(TableSource(files, make_distinct_trips(spark, 4_000)))
    storage = Storage(spark, str(tmp_path))
    with stopped_at(PipelineRun, "build_facts"):
        PipelineRun(storage, ingestion).execute()
    star = PipelineRun(storage, ingestion).execute()
    expected = spark.range(1, 4_001).selectExpr(
        "int(id) AS time_id", "double(id) AS trip_distance"
    )
    assert_same_rows(star.facts().select(expected.columns), expected)
    assert max_group_size(star.facts(), F.input_file_name()) < MAX_ROWS_PER_TASK
    enriched_df = star.described_facts("pickup_datetime")
    assert (
        enriched_df.filter(
            F.col("time_id") == F.unix_seconds("pickup_datetime")
        ).count()
        == 4_000
    )
    assert max_group_size(enriched_df, F.spark_partition_id()) < MAX_ROWS_PER_TASK


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    ("kind", "match_nulls"), [("double", False), ("double", True), ("float", False)]
)
def test_lookup_matches_plain_join_on_edge_case_keys(
    spark, configure, how, kind, match_nulls
):
    configure({TASK_BYTES_CONF: 50})
    keys = [
        None,
        NAN,
        -NAN,
        INF,
        -INF,
        0.0,
        -0.0,
        0.3,
        0.1 + 0.2,
        5e-324,
        9.0,
        *[7.0] * 20,
    ]
    df = create_small_df(spark, list(enumerate(keys)), "no int, key double")
    lookup_rows = list(enumerate([None, NAN, INF, -0.0, 0.3, 7.0]))
    lookup_df = create_small_df(spark, lookup_rows, f"tag int, key {kind}")
    joined_df = lookup(
        df,
        checkpoint_with_size(lookup_df),
        ["key"],
        how,
        match_nulls=match_nulls,
        unique=True,
    )
    assert_same_rows(
        joined_df, join_on(df, lookup_df, ["key"], how, match_nulls=match_nulls)
    )


def test_hot_key_is_spread_across_partitions(spark):
    skewed_key = (
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 8_000).alias("key")
    )
    df = spark.range(120_000, numPartitions=24).select(skewed_key)
    lookup_table = checkpoint_with_size(
        spark.range(8_000).selectExpr("id AS key", "-id AS tag")
    )
    joined_df = lookup(df, lookup_table, ["key"], unique=True)
    assert_same_rows(joined_df, df.withColumn("tag", -F.col("key")))
    assert max_group_size(joined_df, F.spark_partition_id()) < 40_000
