"""Tests that partitioned writes stream rows instead of buffering a task's entire input."""

import time

import pyarrow.parquet as pq
import pytest

from tests.datasets import frame, trip
from tests.stopping import stopped_at
from tripmart.ingest.landing import LandingTable
from tripmart.ingest.rows import TableSource
from tripmart.plans.storage import RowIngestion, Storage
from tripmart.plans.whole_run import PipelineRun
from tripmart.processing.cleaning import clean_trips
from tripmart.processing.job import ProcessedTable
from tripmart.star.schema import StarSchema

# Enough rows for several Arrow batches, so a task emits the first before producing the last.
NUM_COPIES = 15_000


@pytest.fixture
def raw(spark):
    return frame(spark, [trip(), trip(None, source_file="b.parquet")] * NUM_COPIES)


def block_until_write_starts(df, output_dir):
    """Coalesce to one partition whose input ends only once ``output_dir`` has a part file."""

    def wait_for_part_file(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while not any(output_dir.rglob("part-*")):
            if time.monotonic() > deadline:
                raise TimeoutError("The task holds all its rows before it writes any")
            time.sleep(0.05)

    return df.coalesce(1).mapInArrow(wait_for_part_file, df.schema)


def test_landing_write_does_not_buffer_rows(spark, raw, tmp_path):
    landing = LandingTable(spark, str(tmp_path))
    assert landing.land(block_until_write_starts(raw, tmp_path)) == 2 * NUM_COPIES
    landing.apply_revisions(frame(spark, [trip(revision=1)], "reissued_trips"))
    row_counts = landing.read().groupBy("source_file", "revision").count()
    assert sorted(row_counts.collect()) == [
        ("a.parquet", 1, 1),
        ("b.parquet", 0, NUM_COPIES),
    ]


@pytest.mark.parametrize(
    "write", [ProcessedTable.overwrite, ProcessedTable.swap_partitions]
)
def test_processed_table_writes_do_not_buffer_rows(spark, raw, tmp_path, write):
    write(
        ProcessedTable(spark, str(tmp_path)),
        clean_trips(block_until_write_starts(raw, tmp_path)),
    )
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("pickup_date=*/part-*")
    ]
    assert sorted(row_counts) == [5_000, 5_000, 10_000, 10_000]


@pytest.fixture
def intake(spark, raw, tmp_path):
    files = frame(
        spark, [{"file_path": "a.parquet"}, {"file_path": "b.parquet"}], "trip_files"
    )
    return RowIngestion(
        TableSource(files, block_until_write_starts(raw, tmp_path / "raw"))
    )


def test_resumed_run_does_not_buffer_rows(spark, intake, tmp_path):
    storage = Storage(spark, str(tmp_path))
    with stopped_at(LandingTable, "land"):
        PipelineRun(storage, intake).execute()
    assert PipelineRun(storage, intake).execute().facts().count() == 2 * NUM_COPIES


def test_fact_table_write_does_not_buffer_rows(spark, raw, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    trips = clean_trips(raw)
    star.rebuild_dimensions(trips)
    star.rebuild_facts(block_until_write_starts(trips, tmp_path / "fact_table"))
    assert dict(star.facts().groupBy("time_id").count().collect()) == {
        None: NUM_COPIES,
        2: NUM_COPIES,
    }
