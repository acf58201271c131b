"""End-to-end tests for the CLI commands, from argument parsing to output."""

import os
import subprocess
import sys
from datetime import UTC, timedelta
from pathlib import Path

import pytest

import tripmart
from tests.datasets import FRIDAY_NOON, trip, trip_file_bytes, write_files
from tests.stopping import stopped_at
from tripmart.cli import build_parser, execute
from tripmart.star.publishing import TemporaryCatalogError
from tripmart.streaming.admission import FileIngestor


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        execute(spark, build_parser().parse_args(map(str, args)))
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def source(tmp_path):
    return write_files(
        tmp_path / "in", {"a.parquet": trip_file_bytes([trip(), trip(miles=7.0)])}
    )


def test_runs_stages_individually(run, source, tmp_path):
    root = tmp_path / "store"
    run("init", root)
    run("ingest", source, root / "raw", root / "metadata")
    run("process", root / "raw", root / "processed", "--max-rows-per-file", 1)
    run("compact", root / "processed")
    assert len(list(root.glob("processed/pickup_date=*/*.parquet"))) == 2
    run("compact", root / "processed", "--max-rows-per-file", 10)
    run("star", root / "processed", root, "--calendar-weekend")
    assert len(list(root.glob("processed/pickup_date=*/*.parquet"))) == 1
    assert "weekday" in run("sql", root, "SELECT day_type FROM time_dimension")


def test_full_run_followed_by_incremental_runs(run, source, tmp_path):
    root = tmp_path / "store"
    run("run", source, root)
    write_files(tmp_path / "in", {"b.parquet": trip_file_bytes([trip(fare=3.5)])})
    run("run", source, root, "--incremental")
    run("run", source, root, "--incremental")
    assert "23.5" in run("sql", root, "SELECT sum(fare_amount) FROM fact_table")
    assert "|2024-01-01|3|0|3|3|true|" in run("balance", root).replace(" ", "")
    assert "|3|0|0|0|0|0|" in run("audit", root).replace(" ", "")
    assert run("log", root).count("incremental") == 2


def test_processes_data_ingested_in_row_mode(spark, run, source, tmp_path):
    run("ingest", source, tmp_path / "landing", tmp_path / "metadata", "--rows")
    run("process", tmp_path / "landing", tmp_path / "processed")
    assert spark.read.parquet(str(tmp_path / "processed")).count() == 2


def test_ingest_skips_files_in_imported_manifest(run, source, tmp_path):
    write_files(
        tmp_path, {"done.txt": b"a.parquet\nlost.parquet\n", "in/b.parquet": b"new"}
    )
    run("adopt", tmp_path / "done.txt", tmp_path / "metadata")
    status = run("status", source, tmp_path / "metadata").replace(" ", "")
    for line in ("a.parquet|ingested", "b.parquet|pending", "lost.parquet|gone"):
        assert line in status
    run("ingest", source, tmp_path / "landing", tmp_path / "metadata")
    assert [path.name for path in (tmp_path / "landing").iterdir()] == ["b.parquet"]


def test_corrected_file_updates_star_schema_on_next_run(spark, run, source, tmp_path):
    root = tmp_path / "store"
    run("run", source, root, "--rows")
    corrected_source = write_files(
        tmp_path / "again", {"a.parquet": trip_file_bytes([trip(fare=12.25)])}
    )
    run("reissue", corrected_source, root / "raw", "--revision", 1)
    assert "false" in run("balance", root)
    run("run", source, root, "--rows", "--incremental")
    assert "|[12.25]|" in run(
        "sql", root, "SELECT collect_list(fare_amount) f FROM fact_table"
    )
    with pytest.raises(TemporaryCatalogError):
        run("publish", root, "corrected")


def test_hidden_files_are_processed_in_full_staged_and_streaming_runs(
    spark, run, source, tmp_path
):
    write_files(tmp_path / "in", {"_b.parquet": trip_file_bytes([trip(fare=3.5)])})
    run("run", source, tmp_path / "whole")
    run("ingest", source, tmp_path / "raw", tmp_path / "metadata")
    run("process", tmp_path / "raw", tmp_path / "staged")
    run(
        "stream",
        source,
        tmp_path / "streamed",
        tmp_path / "progress",
        "--job",
        "process",
    )
    for table in ("whole/processed", "staged", "streamed"):
        fares = (
            spark.read.parquet(str(tmp_path / table)).select("fare_amount").collect()
        )
        assert sorted(fares) == [(3.5,), (10.0,), (10.0,)]
    with pytest.raises(ValueError, match="_b.parquet"):
        run(
            "stream",
            source,
            tmp_path / "x",
            tmp_path / "y",
            "--job",
            "process",
            "--trusted",
        )


def test_running_stream_keeps_polling_for_files(spark, run, source, tmp_path):
    with stopped_at(FileIngestor, "admit", call=3):
        run(
            "stream",
            source,
            tmp_path / "t",
            tmp_path / "p",
            "--job",
            "land",
            "--every",
            "1 second",
        )
    assert not spark.streams.active


def test_validate_stream_and_query(spark, run, source, town, tmp_path):
    assert "a.parquet|true" in run("validate", source)
    run("stream", source, tmp_path / "totals", tmp_path / "progress", "--job", "hourly")
    assert spark.read.parquet(str(tmp_path / "totals")).count() == 2
    run("query", town, "weekly_demand_profile", "--output", tmp_path / "week")
    assert spark.read.parquet(str(tmp_path / "week")).count() == 168


def test_stream_routes_rows_by_file_arrival_time(spark, run, source, tmp_path):
    arrival_time = (FRIDAY_NOON + timedelta(hours=1)).replace(tzinfo=UTC).timestamp()
    os.utime(tmp_path / "in/a.parquet", (arrival_time, arrival_time))
    write_files(tmp_path / "in", {"sent today.parquet": trip_file_bytes([trip()])})
    run("stream", source, tmp_path / "lanes", tmp_path / "progress", "--job", "route")
    lane_counts_df = spark.read.parquet(str(tmp_path / "lanes")).groupBy("lane").count()
    assert dict(lane_counts_df.collect()) == {"on_time": 2, "late": 1}


def test_sample_option_without_value_defaults_to_ten_percent():
    assert build_parser().parse_args(["process", "in", "out", "--sample"]).sample == 0.1


def test_failed_run_exits_with_error_and_reports_stage(tmp_path):
    command = [
        sys.executable,
        "-m",
        "tripmart",
        "--cores",
        "1",
        "run",
        tmp_path / "no",
        tmp_path,
    ]
    project_root = Path(tripmart.__file__).parents[1]
    result = subprocess.run(
        command, cwd=project_root, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 1 and "failed at stage 'ingest'" in result.stderr


def test_builds_mart_and_archives_expired_rows(spark, run, source, town, tmp_path):
    root = tmp_path / "store"
    run("run", source, root)
    run("mart", root, f"{town}/taxi_zones.parquet")
    run("expire", root, tmp_path / "archive", "--before", "2025-01-01")
    tables = (
        root / "revenue_facts",
        tmp_path / "archive",
        root / "processed",
        root / "fact_table",
    )
    assert [spark.read.parquet(str(table)).count() for table in tables] == [2, 2, 0, 0]
