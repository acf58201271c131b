"""Tests that expired trips are archived exactly once and retained trips keep their files and keys."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.datasets import frame, trip
from tests.stopping import stopped_at
from tripmart.plans.retention import expire_trips
from tripmart.plans.storage import Storage
from tripmart.processing.cleaning import clean_trips
from tripmart.processing.job import ProcessedTable
from tripmart.sources import load_table, partitioned_table
from tripmart.star.schema import StarOptions, StarSchema, build_star

EXPIRED_TRIPS = [
    trip(datetime(1969, 7, 20)),
    trip(datetime(2024, 1, 2)),
    trip(datetime(2024, 1, 2)),
]
RETAINED_TRIPS = [trip(None), trip(datetime(2024, 1, 3)), trip(datetime(2024, 2, 1))]
CUTOFF_DATE = date(2024, 1, 3)


def build(spark, folder, partition="pickup_month"):
    storage = Storage(spark, str(folder / "store"))
    ProcessedTable(spark, storage.processed).overwrite(
        clean_trips(frame(spark, EXPIRED_TRIPS + RETAINED_TRIPS))
    )
    build_star(
        spark,
        storage.processed,
        storage.root,
        StarOptions(partition_facts_by=partition),
    )
    return storage, str(folder / "archive")


def assert_expired(storage, archive_dir):
    spark = storage.spark
    star = StarSchema(storage.spark, storage.root)
    for path, trips in (
        (archive_dir, EXPIRED_TRIPS),
        (storage.processed, RETAINED_TRIPS),
    ):
        assert_same_rows(
            ProcessedTable(spark, path).read(), clean_trips(frame(spark, trips))
        )
    assert sorted(row.time_id for row in star.times.read().collect()) == [1, 4, 5]
    assert sorted(row.time_id or 0 for row in star.facts().collect()) == [0, 4, 5]


@pytest.mark.parametrize("partition", ["pickup_month", "pickup_date", "time_id"])
def test_expiry_is_idempotent_and_preserves_retained_files_and_keys(
    spark, tmp_path, partition
):
    storage, archive_dir = build(spark, tmp_path, partition)
    retained_mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("store/processed/*01-03/*")
    }
    for _ in range(2):
        expire_trips(storage, archive_dir, CUTOFF_DATE)
    assert_expired(storage, archive_dir)
    assert retained_mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in retained_mtimes.items()
    )


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [
        (ProcessedTable, "rewrite_partitions", 1),
        (partitioned_table, "clear_partitions", 1),
        (ProcessedTable, "append_staged", 1),
        (load_table, "clear_partitions", 1),
        (load_table, "clear_partitions", 2),
    ],
)
def test_expiry_recovers_from_crash_without_data_loss_or_duplicates(
    spark, tmp_path, owner, step, call
):
    storage, archive_dir = build(spark, tmp_path)
    with stopped_at(owner, step, call=call):
        expire_trips(storage, archive_dir, CUTOFF_DATE)
    expire_trips(storage, archive_dir, CUTOFF_DATE)
    assert_expired(storage, archive_dir)


def test_later_cutoff_appends_to_archive_and_keys_are_not_reused(spark, tmp_path):
    storage, archive_dir = build(spark, tmp_path)
    processed = ProcessedTable(spark, storage.processed)
    star = StarSchema(spark, storage.root)
    processed.swap_partitions(processed.read())
    for cutoff in (date(2000, 1, 1), date(2030, 1, 1)):
        expire_trips(storage, archive_dir, cutoff)
    assert ProcessedTable(spark, archive_dir).read().count() == 5
    files = (tmp_path / "store/processed").rglob("*.parquet")
    pickups_per_file = [
        pq.ParquetFile(path).read()["pickup_datetime"].to_pylist() for path in files
    ]
    assert {pickup for pickups in pickups_per_file for pickup in pickups} == {None}
    star.load(clean_trips(frame(spark, [trip(datetime(2031, 1, 1))])), "new")
    assert sorted(row.time_id for row in star.times.read().collect()) == [1, 6]
