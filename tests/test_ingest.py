"""Tests for exactly-once ingestion of files and rows, and for file validation."""

import os
import re
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.comparing import run_sql_with_ctes, assert_same_rows
from tests.datasets import (
    FRIDAY_NOON,
    make_schema_drift_uploads,
    frame,
    parquet_bytes,
    trip,
    trip_file_bytes,
    write_files,
)
from tests.stopping import stopped_at
from tripmart import ingest
from tripmart.ingest import copying
from tripmart.ingest.copying import (
    ingest_folder,
    ingest_folder_validated,
    get_quarantine_reasons_table,
    list_quarantined_files,
)
from tripmart.ingest.inspection import detect_schema_drift, validate_folder
from tripmart.ingest.landing import LandingTable
from tripmart.ingest.manifest import Manifest
from tripmart.ingest.rows import FolderSource, ingest_rows
from tripmart.schemas import FARE, PICKUP, REQUIRED_COLUMNS
from tripmart.sources.files import FileStore, unpack_files
from tripmart.sources.folders import Folder

CORRUPT_FILES = {
    f"{name}.parquet"
    for name in ("empty", "empty too", "cut off", "ruined", "comma separated")
}


@pytest.fixture
def targets(tmp_path):
    return str(tmp_path / "store/landing"), str(tmp_path / "store/metadata")


def read_folder_files(folder):
    return {path.name: path.read_bytes() for path in folder.iterdir() if path.is_file()}


def trip_files(files):
    return {
        name: data
        for name, data in files.items()
        if re.fullmatch(r"[^/]*\.parquet", name)
    }


def read_uploads(data_dir):
    uploads = run_sql_with_ctes(
        data_dir, "SELECT file_path, file_bytes FROM upload_files"
    ).to_pydict()
    return dict(zip(*uploads.values(), strict=True))


def decoded(content):
    try:
        return pq.read_table(pa.BufferReader(content))
    except (pa.ArrowException, OSError):
        return None


def test_new_files_are_copied_unchanged_regardless_of_content(spark, tmp_path, targets):
    files = make_schema_drift_uploads()
    run = ingest_folder(spark, write_files(tmp_path / "in 100% ü", files), *targets)
    assert read_folder_files(tmp_path / "store/landing") == trip_files(files)
    assert run.files_found == run.new_files == run.total_files == len(trip_files(files))


def test_incremental_runs_track_and_skip_ingested_files(spark, tmp_path, targets):
    first_file = tmp_path / "store/landing/1.parquet"
    ingest_folder(spark, write_files(tmp_path / "in", {"1.parquet": b"one"}), *targets)
    original_mtime = first_file.stat().st_mtime_ns
    for files in (
        {"2.parquet": b"two", "1.parquet": b"changed"},
        {"3.parquet": b"three"},
        {},
    ):
        ingest_folder(spark, write_files(tmp_path / "in", files), *targets)
    assert (first_file.read_bytes(), first_file.stat().st_mtime_ns) == (
        b"one",
        original_mtime,
    )
    runs = Manifest(spark, targets[1]).summary().orderBy("run_no").collect()
    assert [(run.new_files, run.total_files) for run in runs] == [
        (1, 1),
        (1, 2),
        (1, 3),
        (0, 3),
    ]
    assert all(datetime.strptime(run.run_time, "%Y-%m-%d %H:%M:%S") for run in runs)


def test_restart_completes_run_interrupted_before_manifest_write(
    spark, tmp_path, targets
):
    files = {"1.parquet": b"one", "2.parquet": b"two"}
    source_dir = write_files(tmp_path / "in", files)
    landing_dir = tmp_path / "store/landing"
    with stopped_at(Folder, "write_text"):
        ingest_folder(spark, source_dir, *targets)
    (landing_dir / "2.parquet").unlink()
    assert ingest_folder(spark, source_dir, *targets).total_files == 2
    assert read_folder_files(landing_dir) == files
    assert Manifest(spark, targets[1]).names().count() == 2


def test_failed_write_leaves_no_partial_file(spark, tmp_path):
    with pytest.raises(KeyError), FileStore(Folder(spark, str(tmp_path))).create(
        "a"
    ) as stream:
        stream.write(b"half")
        raise KeyError
    assert not os.listdir(tmp_path)


def test_missing_source_folder_raises(spark, tmp_path, targets):
    with pytest.raises(FileNotFoundError):
        ingest_folder(spark, str(tmp_path / "nowhere"), *targets)
    assert not os.listdir(tmp_path)


def test_unpack_files_rejects_path_traversal(spark, tmp_path):
    archive_df = frame(
        spark, [{"file_path": "../outside", "file_bytes": b"x"}], "upload_files"
    )
    with pytest.raises(Exception, match="not a path below"):
        unpack_files(archive_df, str(tmp_path / "inside"))
    assert not (tmp_path / "outside").exists()


def test_invalid_files_are_quarantined_until_repaired(spark, tmp_path, targets):
    files = trip_files(make_schema_drift_uploads())
    quarantine_dir = tmp_path / "quarantine"
    source_dir = write_files(tmp_path / "in", files)
    invalid_names = CORRUPT_FILES | {"incomplete.parquet"}
    ingest_folder_validated(spark, source_dir, *targets, str(quarantine_dir))
    assert read_folder_files(quarantine_dir) == {
        name: files[name] for name in invalid_names
    }
    assert read_folder_files(tmp_path / "store/landing") == {
        name: files[name] for name in set(files) - invalid_names
    }
    assert {name for (name,) in Manifest(spark, targets[1]).names().collect()} == set(
        files
    ) - invalid_names
    reasons_df = get_quarantine_reasons_table(spark, str(quarantine_dir)).read()
    reasons = dict(reasons_df.select("file_name", "reason").collect())
    assert set(reasons) == invalid_names and all(reasons.values())
    assert reasons["incomplete.parquet"] == "fare_amount,trip_distance"

    write_files(tmp_path / "in", {"ruined.parquet": files["usual.parquet"]})
    run, _ = ingest_folder_validated(spark, source_dir, *targets, str(quarantine_dir))
    assert run.new_files == 1
    assert set(read_folder_files(quarantine_dir)) == invalid_names - {"ruined.parquet"}
    assert (
        read_folder_files(tmp_path / "store/landing")["ruined.parquet"]
        == files["usual.parquet"]
    )
    still_quarantined = (
        list_quarantined_files(spark, str(quarantine_dir))
        .select("file_name", "reason")
        .collect()
    )
    assert dict(still_quarantined) == {
        name: reasons[name] for name in invalid_names - {"ruined.parquet"}
    }


def test_transient_read_failure_is_retried_and_file_is_ingested(
    spark, tmp_path, targets, monkeypatch
):
    class TimeoutReader(pa.BufferReader):
        def read_at(self, size, offset):
            raise OSError("timeout made up for the test")

    class FlakyFileStore(FileStore):
        def open(self, name):
            stream = super().open(name)
            return (
                stream
                if TaskContext.get().attemptNumber()
                else TimeoutReader(stream.read())
            )

    monkeypatch.setattr(copying, "FileStore", FlakyFileStore)
    source_dir = write_files(tmp_path / "in", {"a.parquet": trip_file_bytes([trip()])})
    _, outcomes_df = ingest_folder_validated(
        spark, source_dir, *targets, str(tmp_path / "quarantine")
    )
    assert outcomes_df.first().outcome == "landed"
    assert not read_folder_files(tmp_path / "quarantine")


def test_validation_matches_pyarrow_read_of_each_file(spark, dataset):
    expected = {}
    for name, content in read_uploads(dataset).items():
        expected[name] = (False, None, None, False)
        if (table := decoded(content)) is not None:
            missing_cols = sorted(
                set(REQUIRED_COLUMNS) - {name.lower() for name in table.column_names}
            )
            expected[name] = (
                True,
                table.num_rows,
                ",".join(missing_cols),
                not missing_cols,
            )
    assert {
        row[0]: row[1:] for row in ingest.validate_files(spark, dataset).collect()
    } == expected

    manifest_files = run_sql_with_ctes(dataset, "FROM upload_manifest")[
        "file_name"
    ].to_pylist()
    expected_outcomes = [
        (
            (name, "landed", row_count)
            if valid
            else (name, "missing_columns" if readable else "unreadable", 0)
        )
        for name, (readable, row_count, _, valid) in trip_files(expected).items()
        if name not in manifest_files
    ]
    assert sorted(ingest.ingest_validated_files(spark, dataset).collect()) == sorted(
        expected_outcomes
    )


def test_validation_reports_reason_for_each_unreadable_file(spark, awkward, caplog):
    ingest.validate_files(spark, awkward)
    reasons = dict(spark.read.parquet(caplog.records[-1].args[-1]).collect())
    assert set(reasons) == CORRUPT_FILES and "0 bytes" in reasons["empty.parquet"]


def test_validation_detects_corrupt_data_despite_valid_footer(spark, tmp_path):
    folder = write_files(
        tmp_path, {"ruined.parquet": make_schema_drift_uploads()["ruined.parquet"]}
    )
    assert spark.read.parquet(folder).count() == 3
    assert [row.readable for row in validate_folder(spark, folder).collect()] == [False]


def test_merge_preserves_numeric_values_from_all_readable_files(spark, dataset):
    numeric_cols = [
        "passenger_count",
        "trip_distance",
        FARE,
        "tip_amount",
        "airport_fee",
    ]
    expected = []
    for name, content in trip_files(read_uploads(dataset)).items():
        for row in table.to_pylist() if (table := decoded(content)) else []:
            values = {
                column.lower(): value
                for column, value in row.items()
                if value is not None
            }
            doubles = {
                column: float(values[column])
                for column in numeric_cols
                if column in values
            }
            expected.append({"file_path": name, **doubles})
    merged = (
        ingest.load_merged_files(spark, dataset)
        .select("file_path", *numeric_cols)
        .toArrow()
    )
    assert_same_rows(merged, pa.Table.from_pylist(expected, merged.schema))


def test_merge_normalizes_timestamps_across_storage_types(spark, awkward):
    pickups_by_file = {}
    for row in ingest.load_merged_files(spark, awkward).collect():
        pickups_by_file.setdefault(row.file_path, []).append(row[PICKUP])
    assert pickups_by_file.pop("text.parquet") == [
        datetime(2024, 1, 5, 1, 2, 3, 500_000),
        None,
        None,
    ]
    assert {"nanos.parquet", "int96.parquet", "upper.parquet"} < set(pickups_by_file)
    assert all(
        pickups == [FRIDAY_NOON, FRIDAY_NOON, None]
        for pickups in pickups_by_file.values()
    )


def test_schema_drift_is_reported_by_case_sensitive_name_and_type(spark, awkward):
    report = {
        row[:2]: row for row in ingest.schema_drift_report(spark, awkward).collect()
    }
    jan_3 = datetime(2024, 1, 3)
    jan_4 = datetime(2024, 1, 4)
    assert report[FARE, "bigint"][2:] == (1, 3, jan_3, jan_3, True)
    assert report["passenger_count", "int"][2:] == (1, 3, jan_4, jan_4, False)
    assert report["FARE_AMOUNT", "double"].type_conflict
    assert report[PICKUP, "timestamp"][2:4] == (14, 39)
    assert not report["TRIP_DISTANCE", "double"].type_conflict


def test_schema_drift_uses_sql_names_for_uncommon_types(spark):
    types = {
        "bigint": pa.uint32(),
        "array<float>": pa.list_(pa.float32()),
        "date": pa.date32(),
    }
    content = parquet_bytes(pa.schema(types).empty_table())
    archive_df = frame(
        spark, [{"modified_at": FRIDAY_NOON, "file_bytes": content}], "upload_files"
    )
    assert {row[:2] for row in detect_schema_drift(archive_df).collect()} == {
        (name, name) for name in types
    }


def test_rows_are_ingested_once_after_failure_before_manifest_write(
    spark, tmp_path, targets
):
    files = {
        "a+b [1] 5%.parquet": trip_file_bytes([trip(), trip()]),
        "none.parquet": trip_file_bytes([]),
    }
    source = FolderSource(spark, write_files(tmp_path / "in", files))
    with stopped_at(Manifest, "record_run"):
        ingest_rows(spark, source, *targets)
    write_files(
        tmp_path / "in", {"text.parquet": make_schema_drift_uploads()["text.parquet"]}
    )
    runs = [ingest_rows(spark, source, *targets) for _ in range(2)]
    assert [(run.new_files, run.total_rows) for run in runs] == [(3, 5), (0, 5)]
    row_counts_df = (
        LandingTable(spark, targets[0]).read().groupBy("source_file").count()
    )
    assert dict(row_counts_df.collect()) == {"a+b [1] 5%.parquet": 2, "text.parquet": 3}


def test_rows_are_ingested_from_files_spark_would_skip(spark, tmp_path, targets):
    names = [".hidden.parquet", "12:30.parquet", "_late.parquet", "usual.parquet"]
    source_dir = write_files(
        tmp_path / "in", dict.fromkeys(names, trip_file_bytes([trip()]))
    )
    assert ingest_rows(spark, FolderSource(spark, source_dir), *targets).total_rows == 4
    landed_rows = LandingTable(spark, targets[0]).read().collect()
    assert sorted(row.source_file for row in landed_rows) == names


@pytest.mark.parametrize("order", [(0, 1, 2, 2), (2, 1, 0)])
def test_latest_revision_is_kept_regardless_of_arrival_order(spark, tmp_path, order):
    table = LandingTable(spark, str(tmp_path / "landing"))
    table.land(frame(spark, [trip(source_file="other")]))
    for revision in order:
        rows = [trip(fare=float(revision), revision=revision)] * (3 - revision // 2)
        if revision:
            table.apply_revisions(frame(spark, rows, "reissued_trips"))
        else:
            table.land(frame(spark, rows))
    landed_rows = sorted(table.read().select("source_file", "revision", FARE).collect())
    assert landed_rows == [
        ("a.parquet", 2, 2.0),
        ("a.parquet", 2, 2.0),
        ("other", 0, 10.0),
    ]
