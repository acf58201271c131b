"""End-to-end pipeline tests: run logging, stage failures and resuming."""

from collections import defaultdict

import pytest

from tests.datasets import make_schema_drift_uploads, trip, trip_file_bytes, write_files
from tests.stopping import stopped_at
from tripmart import ingest
from tripmart.ingest.rows import FolderSource
from tripmart.plans.run_log import StageFailedError
from tripmart.plans.storage import FileIngestion, RowIngestion, Storage
from tripmart.plans.whole_run import PipelineRun, run_on_uploaded_files
from tripmart.processing.job import ProcessedTable, ProcessOptions
from tripmart.schemas import PICKUP
from tripmart.star.schema import StarSchema

STAGES = ["storage", "ingest", "process", "dimensions", "facts"]
EXPECTED_ROW_COUNTS = {"manifest": 1, "raw": 4, "processed": 3, "fact_table": 3}
EXPECTED_ROW_COUNTS |= {"time_dimension": 2, "distance_dimension": 1}


@pytest.fixture
def storage(spark, tmp_path):
    return Storage(spark, str(tmp_path / "store"))


@pytest.fixture
def intake(tmp_path):
    rows = [trip(), trip(), trip(None), trip(fare=-1.0)]
    return FileIngestion(
        write_files(tmp_path / "in", {"a.parquet": trip_file_bytes(rows)})
    )


def get_stage_outcomes(run):
    events = run.log.read().filter(
        f"run_id = '{run.log.run_id}' AND outcome != 'started'"
    )
    return dict(events.select("stage", "outcome").collect())


@pytest.mark.parametrize(
    ("step", "kept"),
    [
        ("process", []),
        ("build_dimensions", ["process"]),
        ("build_facts", ["process", "dimensions"]),
    ],
)
def test_interrupted_run_resumes_from_failed_stage(storage, intake, step, kept):
    failed_run = PipelineRun(storage, intake)
    resumed_run = PipelineRun(storage, intake)
    with stopped_at(PipelineRun, step, afterwards=True):
        failed_run.execute()
    *completed_stages, failed_stage = STAGES[: len(kept) + 3]
    failures = {failed_stage: "failed", "run": "failed"}
    assert (
        get_stage_outcomes(failed_run)
        == dict.fromkeys(completed_stages, "succeeded") | failures
    )
    resumed_run.execute()
    successes = dict.fromkeys([*STAGES, "run"], "succeeded")
    assert get_stage_outcomes(resumed_run) == successes | dict.fromkeys(kept, "kept")
    assert dict(resumed_run.table_sizes().collect()) == EXPECTED_ROW_COUNTS


@pytest.mark.parametrize("change", ["file", "option", "lost marker"])
def test_change_between_runs_invalidates_completed_stages(
    storage, intake, tmp_path, change
):
    with stopped_at(PipelineRun, "build_facts"):
        PipelineRun(storage, intake).execute()
    if change == "file":
        write_files(tmp_path / "in", {"b.parquet": trip_file_bytes([trip(miles=9.0)])})
    if change == "lost marker":
        (tmp_path / "store/processed/_SUCCESS").unlink()
    run = PipelineRun(storage, intake, ProcessOptions(regroup=change == "option"))
    assert run.execute().facts().count() == 3 + (change == "file")
    assert set(get_stage_outcomes(run).values()) == {"succeeded"}


def test_error_identifies_failed_stage(storage, tmp_path):
    with pytest.raises(StageFailedError, match="'ingest'") as exc_info:
        PipelineRun(storage, FileIngestion(str(tmp_path / "nowhere"))).execute()
    assert isinstance(exc_info.value.__cause__, FileNotFoundError)
    assert {path.name for path in tmp_path.glob("store/*")} == {
        "raw",
        "processed",
        "metadata",
    }


def test_run_with_validation_quarantines_corrupt_files(storage, intake, tmp_path):
    write_files(
        tmp_path / "in", {"bad.parquet": make_schema_drift_uploads()["ruined.parquet"]}
    )
    run = PipelineRun(storage, FileIngestion(intake.source_dir, validate=True))
    run.execute()
    assert dict(run.table_sizes().collect()) == EXPECTED_ROW_COUNTS
    assert (tmp_path / "store/quarantine/bad.parquet").exists()


def test_control_totals_reconcile_with_valid_uploads(spark, dataset):
    valid_files = ingest.validate_files(spark, dataset).filter("is_valid")
    uploaded_trips = ingest.load_merged_files(spark, dataset).join(
        valid_files, "file_path", "semi"
    )
    valid_flags_by_month = defaultdict(list)
    for row in uploaded_trips.collect():
        measures = (row.trip_distance, row.fare_amount)
        month = row[PICKUP] and row[PICKUP].date().replace(day=1)
        valid_flags_by_month[month].append(
            not any(value is None or value < 0 for value in measures)
        )
    assert set(run_on_uploaded_files(spark, dataset).collect()) == {
        (month, len(flags), flags.count(False), sum(flags), sum(flags), True)
        for month, flags in valid_flags_by_month.items()
    }


def write_source_file(tmp_path, name, *distances):
    write_files(
        tmp_path / "in",
        {name: trip_file_bytes([trip(miles=miles) for miles in distances])},
    )


def get_distances_by_load(run):
    """Assert that control totals balance, then return the distinct (load, distance) pairs."""
    assert all(month.balanced for month in run.control_totals().collect())
    return sorted(
        run.star.facts().select("load_no", "trip_distance").distinct().collect()
    )


@pytest.mark.parametrize("by_rows", [False, True])
def test_incremental_run_does_not_rewrite_existing_files(
    spark, storage, intake, tmp_path, by_rows
):
    intake = RowIngestion(FolderSource(spark, intake.source_dir)) if by_rows else intake
    PipelineRun(storage, intake, incremental=True).execute()
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in (tmp_path / "store").rglob("*.parquet")
    }
    write_source_file(tmp_path, "b.parquet", 0.5, -1.0)
    run = PipelineRun(storage, intake, incremental=True)
    run.execute()
    assert set(get_stage_outcomes(run)) == {"storage", "ingest", "add", "run"}
    assert get_distances_by_load(run) == [(1, 2.0), (2, 0.5)]
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}


@pytest.mark.parametrize(
    ("table", "step"), [(StarSchema, "load"), (ProcessedTable, "_move_in")]
)
def test_next_run_completes_interrupted_incremental_load(
    storage, intake, tmp_path, table, step
):
    PipelineRun(storage, intake).execute()
    write_source_file(tmp_path, "b.parquet", 0.5)
    with stopped_at(table, step):
        PipelineRun(storage, intake, incremental=True).execute()
    write_source_file(tmp_path, "c.parquet", 7.0)
    run = PipelineRun(storage, intake, incremental=True)
    run.execute()
    assert get_distances_by_load(run) == [(1, 2.0), (2, 0.5), (3, 7.0)]


@pytest.mark.parametrize(
    "cause", ["stopped rebuild", "processed by hand", "star built by hand"]
)
def test_tables_rebuilt_since_last_run_force_full_refresh(
    storage, intake, tmp_path, cause
):
    PipelineRun(storage, intake).execute()
    write_source_file(tmp_path, "b.parquet", 0.5)
    rebuild_run = PipelineRun(storage, intake)
    if cause == "stopped rebuild":
        with stopped_at(PipelineRun, "build_dimensions"):
            rebuild_run.execute()
    elif cause == "processed by hand":
        intake.ingest(storage)
        rebuild_run.process()
    else:
        rebuild_run.star.rebuild(rebuild_run.processed_trips.limit(1))
    run = PipelineRun(storage, intake, incremental=True)
    run.execute()
    assert get_distances_by_load(run) == [(1, 0.5), (1, 2.0)]
