"""Tests that rows are repartitioned before writes that would otherwise need a large per-task sort."""

from collections import Counter
from datetime import timedelta

import pytest

from tests.comparing import assert_same_rows
from tests.datasets import (
    FRIDAY_NOON,
    arrow_table,
    frame,
    parquet_bytes,
    trip,
    write_files,
)
from tests.stopping import stopped_at
from tripmart.ingest.landing import LandingTable
from tripmart.ingest.rows import TableSource
from tripmart.plans.storage import RowIngestion, Storage
from tripmart.plans.whole_run import PipelineRun
from tripmart.processing.cleaning import clean_trips
from tripmart.processing.corrections import apply_corrections
from tripmart.processing.job import ProcessedTable, ProcessReport, process_into
from tripmart.sources.dataset import raw_trips
from tripmart.star.schema import StarSchema
from tripmart.streaming.running import read_dataset_stream, run_available_now
from tripmart.streaming.tables import processing_job

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
SORT_ROWS_CONF = "spark.tripmart.writeSortRows"

NUM_TASKS = 3
PICKUPS = [None, *(FRIDAY_NOON + timedelta(days=31 * months) for months in range(3))]
TRIPS = [trip(pickup, source_file=f"{n}.parquet") for n, pickup in enumerate(PICKUPS)]


@pytest.fixture
def scattered(tmp_path, configure):
    """Create a dataset where each task reads rows for every source file, date and month."""
    configure({MAX_WRITERS_CONF: len(TRIPS), SORT_ROWS_CONF: 0})
    part_bytes = parquet_bytes(
        arrow_table([*TRIPS, trip(fare=-1.0, source_file="0.parquet")])
    )
    write_files(
        tmp_path / "data/raw_trips.parquet",
        {f"{n}.parquet": part_bytes for n in range(NUM_TASKS)},
    )
    return str(tmp_path / "data")


def count_files_per_partition(table_dir):
    """Return the file count of each partition. A task writes one file per partition it has rows for."""
    return list(Counter(path.parent for path in table_dir.glob("*=*/part-*")).values())


@pytest.mark.parametrize(
    ("open_files", "sort_rows", "files"),
    [(4, 3, 1), (5, 3, NUM_TASKS), (4, 4, NUM_TASKS)],
)
def test_shuffles_only_when_task_has_many_dates_and_many_rows(
    spark, scattered, configure, tmp_path, open_files, sort_rows, files
):
    configure({MAX_WRITERS_CONF: open_files, SORT_ROWS_CONF: sort_rows})
    raw_df = raw_trips(spark, scattered)
    output_dir = tmp_path / "processed"
    assert process_into(raw_df, str(output_dir)) == ProcessReport(
        loaded_rows=15, processed_rows=12
    )
    assert count_files_per_partition(output_dir) == [files] * 4
    assert_same_rows(ProcessedTable(spark, str(output_dir)).read(), clean_trips(raw_df))


def test_unclustered_trips_are_repartitioned_and_can_be_corrected(
    spark, scattered, tmp_path
):
    landing = LandingTable(spark, str(tmp_path / "landing"))
    table = ProcessedTable(spark, str(tmp_path / "processed"))
    landing.land(raw_trips(spark, scattered))
    table.overwrite(clean_trips(raw_trips(spark, scattered)))
    assert count_files_per_partition(tmp_path / "landing") == [1] * 4
    assert count_files_per_partition(tmp_path / "processed") == [1] * 4

    corrected = [trip(fare=12.0, source_file="1.parquet", revision=1)]
    apply_corrections(landing, table, frame(spark, corrected, "reissued_trips"))
    assert sorted(row.fare_amount for row in table.read().collect()) == [10.0] * 9 + [
        12.0
    ]


def test_unclustered_micro_batch_is_repartitioned(spark, scattered, tmp_path):
    table = ProcessedTable(spark, str(tmp_path / "processed"))
    run_available_now(
        processing_job(read_dataset_stream(spark, scattered), table),
        str(tmp_path / "progress"),
    )
    assert count_files_per_partition(tmp_path / "processed") == [1] * 4
    assert_same_rows(table.read(), clean_trips(raw_trips(spark, scattered)))


def test_resumed_run_does_not_rewrite_repartitioned_late_trips(
    spark, configure, tmp_path
):
    configure({MAX_WRITERS_CONF: len(PICKUPS), SORT_ROWS_CONF: 0})
    names = [f"{n}.parquet" for n in range(NUM_TASKS)]
    files_df = frame(spark, [{"file_path": name} for name in names], "trip_files")
    trips_df = frame(
        spark, [trip(pickup, source_file=name) for name in names for pickup in PICKUPS]
    )
    storage = Storage(spark, str(tmp_path))
    ingestion = RowIngestion(TableSource(files_df, trips_df.coalesce(1)))
    with stopped_at(PipelineRun, "build_facts"):
        PipelineRun(storage, ingestion).execute()
    files_before = set(tmp_path.glob("processed/*/part-*"))
    resumed_run = PipelineRun(storage, ingestion)
    resumed_run.execute()
    assert count_files_per_partition(tmp_path / "processed") == [1] * 4
    assert set(tmp_path.glob("processed/*/part-*")) == files_before
    assert dict(resumed_run.table_sizes().collect()) == {
        "manifest": 3,
        "raw": 12,
        "processed": 12,
        "time_dimension": 4,
        "distance_dimension": 1,
        "fact_table": 12,
    }


@pytest.mark.parametrize(("open_files", "files"), [(4, 1), (5, NUM_TASKS)])
def test_facts_are_repartitioned_only_when_spanning_many_months(
    spark, scattered, configure, tmp_path, open_files, files
):
    configure({MAX_WRITERS_CONF: open_files})
    star = StarSchema(spark, str(tmp_path))
    trips_df = clean_trips(raw_trips(spark, scattered))
    star.rebuild(trips_df)
    star.load(trips_df, "the same trips again")
    for load_no in (1, 2):
        assert (
            count_files_per_partition(tmp_path / f"fact_table/load_no={load_no}")
            == [files] * 4
        )
    assert dict(star.facts().groupBy("time_id").count().collect()) == {
        None: 6,
        2: 6,
        3: 6,
        4: 6,
    }
    assert star.facts().select("trip_id").distinct().count() == 24
