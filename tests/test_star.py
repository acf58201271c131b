"""Tests for the stored star schema: layout, key stability across loads and incomplete builds."""

import logging
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.datasets import FRIDAY_NOON, INF, NAN, frame, trip
from tests.stopping import stopped_at
from tripmart.functions.labels import CALENDAR_WEEKEND
from tripmart.operators.joins import SkewAwareJoiner
from tripmart.processing.cleaning import clean_trips
from tripmart.processing.job import ProcessedTable
from tripmart.session import BROADCAST_BYTES
from tripmart.sources.dataset import create_small_df
from tripmart.sources.ledger import CommitLog
from tripmart.sources.load_table import IncompleteTableError
from tripmart.star.audit import audit_star
from tripmart.star.dimensions import DISTANCE_DIMENSION, TIME_DIMENSION, StoredDimension
from tripmart.star.facts import build_facts, write_by_date_key
from tripmart.star.publishing import TemporaryCatalogError, require_persistent_catalog
from tripmart.star.schema import StarOptions, StarSchema, build_star

THURSDAY = FRIDAY_NOON - timedelta(days=1)
SUNDAY = FRIDAY_NOON + timedelta(days=2)


@pytest.fixture
def first(spark):
    return clean_trips(
        frame(spark, [trip(), trip(), trip(SUNDAY, NAN), trip(None, 0.0)])
    )


@pytest.fixture
def second(spark):
    return clean_trips(
        frame(spark, [trip(THURSDAY, 1.0), trip(miles=NAN), trip(None, -0.0)])
    )


def keys(star):
    facts = star.facts().fillna({"time_id": 0}).collect()
    assert len({fact.trip_id for fact in facts}) == len(facts)
    return sorted((fact.load_no, fact.time_id, fact.distance_id) for fact in facts)


def test_distance_dimension_deduplicates_signed_zeros_and_sorts_nan_last(spark):
    trips = frame(
        spark, [trip(miles=miles) for miles in (-0.0, NAN, INF, 0.0, -NAN, 3.0)]
    )
    members = DISTANCE_DIMENSION.members(trips).frame.orderBy("distance_id").collect()
    assert [repr(member.trip_distance) for member in members] == [
        "0.0",
        "3.0",
        "inf",
        "nan",
    ]


def test_rebuild_detects_hot_keys_without_sampling(
    spark, first, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.delattr(SkewAwareJoiner, "_sampled_counts")
    star = StarSchema(spark, str(tmp_path))
    star.rebuild(first)
    assert keys(star) == [(1, 0, 1), (1, 2, 2), (1, 2, 2), (1, 3, 3)]
    assert star.described_facts("day_type", "distance_category").dropna().count() == 2


def test_skewed_facts_are_spread_across_partitions(spark, as_if_large):
    distinct_trips = [
        trip(FRIDAY_NOON + timedelta(seconds=n), 10.0 + n) for n in range(1, 200)
    ]
    trips = clean_trips(
        frame(spark, [*[trip()] * 600, *distinct_trips]).repartition(16)
    )
    partition_sizes = (
        build_facts(trips).groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(size for _, size in partition_sizes) == 799
    assert max(size for _, size in partition_sizes) < 300


def test_surrogate_key_overflow_raises(spark, first):
    with pytest.raises(OverflowError, match="bigint"):
        TIME_DIMENSION.number(TIME_DIMENSION.values(first), after=2**31 - 3)


@pytest.mark.parametrize(
    ("partition", "folders"), [("pickup_month", 2), ("pickup_date", 3), ("time_id", 3)]
)
def test_writes_partitioned_snappy_parquet(
    spark, first, tmp_path, caplog, partition, folders
):
    ProcessedTable(spark, str(tmp_path / "processed")).overwrite(first)
    options = StarOptions(partition_facts_by=partition)
    with caplog.at_level(logging.INFO, "tripmart"):
        star = build_star(spark, str(tmp_path / "processed"), str(tmp_path), options)
    assert "cost_per_mile: double" in caplog.text
    assert keys(star) == [(1, 0, 1), (1, 2, 2), (1, 2, 2), (1, 3, 3)]
    assert len(list(tmp_path.glob(f"fact_table/*/{partition}=*"))) == folders
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {
        "SNAPPY"
    }


def test_missing_or_incomplete_processed_table_raises(spark, first, tmp_path):
    with pytest.raises(IncompleteTableError):
        build_star(spark, str(tmp_path / "processed"), str(tmp_path))
    ProcessedTable(spark, str(tmp_path / "processed")).overwrite(first)
    (tmp_path / "processed/_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError):
        build_star(spark, str(tmp_path / "processed"), str(tmp_path))


@pytest.mark.parametrize("records_written", [0, 1, 2])
def test_retried_load_is_idempotent_and_preserves_existing_keys(
    spark, first, second, tmp_path, records_written
):
    star = StarSchema(spark, str(tmp_path))
    star.rebuild(first)
    initial_facts = star.facts().toArrow()
    with stopped_at(CommitLog, "append", call=records_written + 1):
        star.load(second, "second")
    assert_same_rows(star.facts(), initial_facts)
    star.load(second, "second")
    star.load(second, "second")
    assert keys(star)[4:] == [(2, 0, 1), (2, 2, 3), (2, 4, 4)]
    assert_same_rows(star.facts().filter("load_no = 1"), initial_facts)
    assert (star.times.read().count(), star.distances.read().count()) == (4, 4)


def test_extending_dimension_with_existing_pickups_adds_no_members(
    spark, first, tmp_path
):
    time_dim = StoredDimension(spark, str(tmp_path), TIME_DIMENSION)
    for trips in (first, first, first.limit(0)):
        time_dim.extend(trips)
    assert (time_dim.table.last_load()["load_no"], time_dim.read().count()) == (1, 3)


def test_extending_large_dimension_returns_only_batch_members(
    spark, tmp_path, configure
):
    pickups = [
        None,
        *(FRIDAY_NOON + timedelta(seconds=offset) for offset in range(200)),
    ]
    time_dim = StoredDimension(spark, str(tmp_path), TIME_DIMENSION)
    time_dim.rebuild(clean_trips(frame(spark, map(trip, pickups))))
    configure({BROADCAST_BYTES.setting: 1000})
    members = time_dim.extend(
        clean_trips(frame(spark, [trip(), trip(), trip(None), trip(THURSDAY)]))
    )
    assert dict(members.frame.collect()) == {None: 1, FRIDAY_NOON: 2, THURSDAY: 202}
    assert (members.rows, time_dim.read().count()) == (3, 202)


def test_incremental_load_reuses_build_options(spark, first, second, tmp_path):
    options = StarOptions(CALENDAR_WEEKEND, "pickup_date", "bigint")
    StarSchema(spark, str(tmp_path), options).rebuild(second)
    reopened = StarSchema(spark, str(tmp_path))
    reopened.load(first, "with a Sunday")
    weekend_members = reopened.times.read().filter("day_type = 'weekend'").collect()
    assert [member.pickup_datetime for member in weekend_members] == [SUNDAY]
    assert dict(reopened.facts().dtypes)["time_id"] == "bigint"


def test_interrupted_rebuild_does_not_expose_stale_facts(
    spark, first, second, tmp_path
):
    star = StarSchema(spark, str(tmp_path))
    star.rebuild(first)
    star.publish()
    with stopped_at(StarSchema, "_write_facts"):
        star.rebuild(second)
    for operation in (star.facts, star.publish, lambda: star.load(first, "more")):
        with pytest.raises(IncompleteTableError):
            operation()
    star.rebuild(second)
    star.publish()
    join_sql = "SELECT day_of_week FROM fact_table JOIN time_dimension USING (time_id) ORDER BY 1"
    assert spark.sql(join_sql).collect() == [(5,), (6,)]


def test_views_expose_only_committed_loads_to_other_sessions(
    spark, first, second, tmp_path
):
    star = StarSchema(spark, str(tmp_path / "odd `name` [1] 5%"))
    other_session = spark.newSession()
    star.rebuild(first)
    with stopped_at(CommitLog, "append", call=3):
        star.load(second, "second")
    star.create_views("trips")
    assert_same_rows(other_session.table("trips.fact_table"), star.facts())
    star.load(second, "second")
    star.create_views("trips")
    assert other_session.table("trips.fact_table").count() == 7
    assert_same_rows(
        other_session.table("trips.time_dimension"), star.times.table.read()
    )
    assert_same_rows(
        other_session.table("trips.distance_dimension"), star.distances.table.read()
    )


def test_publishing_requires_persistent_catalog(spark, first, tmp_path, configure):
    star = StarSchema(spark, str(tmp_path))
    star.rebuild(first)
    with pytest.raises(TemporaryCatalogError, match="spark.sql.catalogImplementation"):
        star.publish_to("vanishing")
    assert not spark.catalog.databaseExists("vanishing")
    configure({"spark.sql.catalog.lake": "made.up.LakeCatalog"})
    require_persistent_catalog(spark, "lake.trips")


def test_write_by_date_key_removes_stale_partitions(spark, first, tmp_path):
    write_by_date_key(first, str(tmp_path))
    write_by_date_key(
        first.filter(F.col("pickup_date") == SUNDAY.date()), str(tmp_path)
    )
    assert [path.name for path in tmp_path.glob("facts_by_date/date_id=*")] == [
        "date_id=1"
    ]


def test_audit_counts_each_violation_type(spark):
    facts = [
        (1, 1, NAN),
        (1, 1, NAN),
        (None, 2, 5.0),
        (9, 2, -0.0),
        (9, 7, 1.0),
        (1, None, 1.0),
    ]
    findings = audit_star(
        create_small_df(
            spark, facts, "time_id int, distance_id int, trip_distance double"
        ),
        create_small_df(spark, [(1,), (1,), (2,), (3,), (4,)], "time_id int"),
        create_small_df(
            spark,
            [(1, NAN), (2, 0.0), (2, 0.0)],
            "distance_id int, trip_distance double",
        ),
    )
    assert findings.collect() == [(6, 1, 2, 1, 1, 3)]
