"""Tests for per-file overhead when a pipeline run ingests many small uploads."""

import uuid

import pytest

from tests.datasets import (
    FRIDAY_NOON,
    make_schema_drift_uploads,
    trip,
    trip_file_bytes,
    write_dataset,
    write_files,
)
from tripmart.plans import whole_run
from tripmart.plans.storage import FileIngestion, Storage
from tripmart.plans.whole_run import PipelineRun
from tripmart.sources.trip_folder import read_trip_files, read_trip_folder


@pytest.fixture
def jobs(spark):
    """Yield a function that lists the Spark jobs the test has started so far."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    yield lambda: [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(group_id)
    ]
    sc.setLocalProperty("spark.jobGroup.id", None)


def select_uploads(*names):
    return {
        f"{name}.parquet": make_schema_drift_uploads()[f"{name}.parquet"]
        for name in names
    }


def test_uploads_for_same_date_are_written_to_one_file(spark, tmp_path, monkeypatch):
    upload = {"modified_at": FRIDAY_NOON, "file_bytes": trip_file_bytes([trip()])}
    files = [{"file_path": f"{file_no}.parquet", **upload} for file_no in range(12)]
    dataset = write_dataset(tmp_path / "data", upload_files=files)
    monkeypatch.setattr(whole_run, "new_work_folder", lambda *_: str(tmp_path))
    (month_totals,) = whole_run.run_on_uploaded_files(spark, dataset).collect()
    assert month_totals[1:] == (12, 0, 12, 12, True)
    assert len(list(tmp_path.glob("store/processed/pickup_date=*/*.parquet"))) == 1


def test_landed_files_are_listed_once_per_ingest(spark, tmp_path):
    storage = Storage(spark, str(tmp_path / "store"))
    ingestion = FileIngestion(str(tmp_path / "in"))
    run = PipelineRun(storage, ingestion)
    for name, expected_count in (("usual", 3), ("upper", 6)):
        write_files(tmp_path / "in", select_uploads(name))
        ingestion.ingest(storage)
        assert run.landed_trips() is run.landed_trips()
        assert run.landed_trips().count() == expected_count


def test_conflicting_types_cause_no_failed_spark_jobs(spark, tmp_path, jobs):
    schema_variants = list(select_uploads("usual", "whole fares", "text").values())
    raw_dir = write_files(
        tmp_path / "raw", {f"{n:02}.parquet": schema_variants[n % 3] for n in range(24)}
    )
    landed_df = Storage(spark, str(tmp_path)).landed_trips()
    assert landed_df.count() == 72
    assert "FAILED" not in {job.status for job in jobs()}
    assert landed_df.schema == read_trip_folder(spark, raw_dir).schema


def test_error_message_names_corrupt_landed_file(spark, tmp_path):
    write_files(tmp_path / "raw", select_uploads("usual", "cut off"))
    with pytest.raises(Exception, match="off.parquet"):
        Storage(spark, str(tmp_path)).landed_trips()


def test_file_listing_batches_multiple_paths_per_task(spark, tmp_path, configure, jobs):
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": 32})
    files = dict.fromkeys(
        (f"{file_no}.parquet" for file_no in range(300)), trip_file_bytes([trip()])
    )
    assert (
        read_trip_files(spark, write_files(tmp_path, files), list(files)).count() == 300
    )
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in jobs() for stage in job.stageIds]
    assert max(stage.numTasks for stage in stages if stage) <= len(files) / 2
