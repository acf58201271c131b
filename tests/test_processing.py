"""Tests for the processing job, sampling, and processed table maintenance."""

import math
from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.comparing import run_sql_with_ctes, assert_same_rows
from tests.datasets import (
    FRIDAY_NOON,
    NAN,
    make_schema_drift_uploads,
    frame,
    trip,
    trip_file_bytes,
    write_files,
)
from tests.stopping import stopped_at
from tripmart import processing
from tripmart.ingest.landing import LandingTable
from tripmart.processing.cleaning import clean_trips, split_rejected
from tripmart.processing.corrections import apply_corrections
from tripmart.processing.identity import number_trips_by_file
from tripmart.processing.job import (
    ProcessedTable,
    ProcessOptions,
    ProcessReport,
    process_folder,
)
from tripmart.processing.maintenance import add_delivery, compact, store_by_source_file
from tripmart.processing.sampling import estimate_totals, random_sample
from tripmart.schemas import FARE, PROCESSED_TRIPS_SCHEMA
from tripmart.sources.conform import MissingColumnsError
from tripmart.sources.dataset import raw_trips
from tripmart.sources.files import plain_name
from tripmart.sources.load_table import IncompleteTableError
from tripmart.sources.parquet import UnexpectedFilesError
from tripmart.sources.partitioned_table import PartitionedTable
from tripmart.sources.trip_folder import read_trip_folder

SATURDAY_NOON = FRIDAY_NOON + timedelta(days=1)


def get_file_row_counts(folder):
    row_counts = {}
    for path in folder.glob("pickup_date=*/*.parquet"):
        day = path.parent.name.partition("=")[2]
        row_counts.setdefault(day, []).append(pq.read_metadata(path).num_rows)
    return {day: sorted(counts) for day, counts in row_counts.items()}


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.glob("pickup_date=*/*.parquet")
    }


@pytest.mark.parametrize("regroup", [True, False])
def test_writes_date_partitioned_snappy_files_within_row_limit(
    spark, tmp_path, regroup, either_scale
):
    rows = [trip()] * 10_001 + [trip(None), trip(fare=-1.0)]
    raw_dir = write_files(tmp_path / "raw", {"a.parquet": trip_file_bytes(rows)})
    output_dir = tmp_path / "out"
    write_files(
        output_dir, {"pickup_date=1999-01-01/stale.parquet": trip_file_bytes([trip()])}
    )
    report = process_folder(
        spark, raw_dir, str(output_dir), ProcessOptions(regroup=regroup)
    )
    assert report == ProcessReport(loaded_rows=10_003, processed_rows=10_002)
    assert get_file_row_counts(output_dir) == {
        "2024-01-05": [1, 10_000],
        "__HIVE_DEFAULT_PARTITION__": [1],
    }
    footers = [pq.read_metadata(path) for path in get_file_mtimes(output_dir)]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {
        "SNAPPY"
    }


@pytest.mark.parametrize(("regroup", "sizes"), [(True, [6]), (False, [1, 5])])
def test_late_row_file_layout_depends_only_on_regroup_option(
    spark, tmp_path, either_scale, regroup, sizes
):
    rows_by_file = {
        "fri.parquet": [trip()] * 5,
        "sat.parquet": [trip(SATURDAY_NOON)] * 5 + [trip()],
    }
    raw_dir = write_files(
        tmp_path / "raw",
        {name: trip_file_bytes(rows) for name, rows in rows_by_file.items()},
    )
    process_folder(
        spark, raw_dir, str(tmp_path / "out"), ProcessOptions(regroup=regroup)
    )
    assert get_file_row_counts(tmp_path / "out") == {
        "2024-01-05": sizes,
        "2024-01-06": [5],
    }


@pytest.mark.parametrize(
    ("names", "loaded", "kept", "dated"),
    [
        (["usual", "upper", "riders", "incomplete", "no rows"], 12, 9, 6),
        (["usual", "upper", "whole fares", "text", "int96"], 15, 14, 8),
        (["nanos"], 3, 3, 2),
    ],
)
def test_handles_schema_drift_in_columns_case_and_types(
    spark, tmp_path, names, loaded, kept, dated
):
    files = {
        f"{name}.parquet": make_schema_drift_uploads()[f"{name}.parquet"]
        for name in names
    }
    output_dir = str(tmp_path / "out")
    report = process_folder(
        spark, write_files(tmp_path / "raw [1] ü", files), output_dir
    )
    assert report == ProcessReport(loaded, kept)
    pickup_dates = [
        row.pickup_date for row in ProcessedTable(spark, output_dir).read().collect()
    ]
    assert Counter(pickup_dates) == {date(2024, 1, 5): dated, None: kept - dated}


def test_files_share_a_scan_unless_types_conflict(spark, tmp_path, capsys):
    names = ["usual", "upper", "riders", "incomplete", "int96", "whole fares"]
    files = {
        f"{name}.parquet": make_schema_drift_uploads()[f"{name}.parquet"]
        for name in names
    }
    trips_df = read_trip_folder(spark, write_files(tmp_path, files))
    trips_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 2
    counts_df = trips_df.selectExpr(
        "count(*)", f"count({FARE})", "count(passenger_count)"
    )
    assert counts_df.first() == (18, 14, 2)


def test_invalid_input_raises_and_preserves_existing_table(spark, tmp_path):
    output_dir = write_files(tmp_path / "out", {"kept": b""})
    with pytest.raises(FileNotFoundError):
        process_folder(spark, str(tmp_path / "nowhere"), output_dir)
    raw_dir = write_files(
        tmp_path / "raw",
        {"a.parquet": make_schema_drift_uploads()["incomplete.parquet"]},
    )
    with pytest.raises(MissingColumnsError, match="fare_amount, trip_distance"):
        process_folder(spark, raw_dir, output_dir)
    write_files(
        tmp_path / "raw", {"a.parquet": make_schema_drift_uploads()["cut off.parquet"]}
    )
    with pytest.raises(Exception, match="a.parquet"):
        process_folder(spark, raw_dir, output_dir)
    assert (tmp_path / "out/kept").exists()


def test_rejects_output_folder_containing_source_files(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", {"a.parquet": trip_file_bytes([trip()])})
    with pytest.raises(UnexpectedFilesError):
        process_folder(spark, raw_dir, str(tmp_path))
    assert (tmp_path / "raw/a.parquet").exists()


def test_dates_are_utc_regardless_of_session_time_zone(spark, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    raw_dir = write_files(tmp_path / "raw", {"a.parquet": trip_file_bytes([trip()])})
    process_folder(spark, raw_dir, str(tmp_path / "out"))
    stored_row = ProcessedTable(spark, str(tmp_path / "out")).read().first()
    assert (stored_row.pickup_datetime, stored_row.pickup_date) == (
        FRIDAY_NOON,
        FRIDAY_NOON.date(),
    )


def test_sampled_run_writes_ten_percent_of_processed_trips(spark, dataset):
    sample_df = processing.process_trips_sampled(spark, dataset)
    full_df = clean_trips(raw_trips(spark, dataset))
    assert (
        sample_df.schema == PROCESSED_TRIPS_SCHEMA
        and sample_df.exceptAll(full_df).isEmpty()
    )
    sample_counts = Counter(dict(sample_df.groupBy("pickup_date").count().collect()))
    count_pairs = [
        (sample_counts[day], n)
        for day, n in full_df.groupBy("pickup_date").count().collect()
    ]
    for sample_count, n in [*count_pairs, (sample_counts.total(), full_df.count())]:
        assert abs(sample_count - n / 10) <= 1.5 * math.sqrt(n) + 5


def test_reported_row_count_matches_written_sample(spark, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw", {"a.parquet": trip_file_bytes([trip()] * 5000)}
    )
    report = process_folder(
        spark, raw_dir, str(tmp_path / "out"), ProcessOptions(fraction=0.1)
    )
    assert report == ProcessReport(
        5000, sum(get_file_row_counts(tmp_path / "out")["2024-01-05"])
    )


def test_seeded_sample_is_reproducible(spark):
    first, second = (
        random_sample(spark.range(1000), 0.1, seed=1).collect() for _ in range(2)
    )
    assert first == second
    with pytest.raises(ValueError):
        random_sample(spark.range(1), 10)


def test_estimates_are_within_tolerance_of_exact_totals(spark, city):
    estimates = {
        row[0]: row for row in processing.sample_estimates(spark, city).collect()
    }
    totals_sql = (
        "SELECT distance_category, count(*), sum(fare_amount), sum(fare_amount ** 2)"
    )
    for row in run_sql_with_ctes(
        city, f"{totals_sql} FROM measurable GROUP BY ALL"
    ).to_pylist():
        category, trip_count, total_fare, sum_of_squares = row.values()
        assert (
            abs(estimates[category].est_trips - trip_count)
            <= 15 * math.sqrt(trip_count) + 50
        )
        assert abs(estimates[category].est_fare - total_fare) <= 18 * math.sqrt(
            sum_of_squares
        )


def test_estimates_scale_sample_and_include_empty_categories(spark):
    trips_df = frame(spark, [trip(fare=4.0)] * 500 + [trip(miles=7.0, fare=NAN)] * 100)
    estimates = {row[0]: row[1:] for row in estimate_totals(trips_df, seed=1).collect()}
    sample_count, *scaled = estimates.pop("Short")
    assert scaled == pytest.approx(
        [10 * sample_count, 40 * sample_count, math.sqrt(90 * 16 * sample_count)]
    )
    assert list(estimates.values()) == [(0, 0, 0, 0)] * 4


def test_union_of_accepted_and_rejected_rows_equals_input(spark, awkward, tmp_path):
    raw_df = raw_trips(spark, awkward)
    accepted_df, rejected_df = split_rejected(
        raw_df, str(tmp_path / "yes"), str(tmp_path / "no")
    )
    assert_same_rows(accepted_df.union(rejected_df.drop("reason")), raw_df)


def test_trip_numbers_ignore_row_order_and_other_files(spark):
    rows = [
        trip(FRIDAY_NOON + timedelta(minutes=m % 7), miles=float(m % 3))
        for m in range(40)
    ]
    mixed_df = frame(spark, [trip(None, source_file="0.parquet"), *reversed(rows)])
    renumbered_df = number_trips_by_file(mixed_df).filter("source_file = 'a.parquet'")
    assert_same_rows(renumbered_df, number_trips_by_file(frame(spark, rows)))


def test_date_range_read_prunes_partitions(spark, tmp_path):
    table = ProcessedTable(spark, str(tmp_path / "table"))
    table.overwrite(
        clean_trips(frame(spark, [trip(), trip(SATURDAY_NOON), trip(None)]))
    )
    filtered_df = table.between(date(2024, 1, 6), date(2024, 1, 31))
    assert [row.pickup_date for row in filtered_df.collect()] == [date(2024, 1, 6)]
    assert len(filtered_df.inputFiles()) == 1
    assert table.between(date(2020, 1, 1), date(2020, 1, 2)).isEmpty()


def test_add_delivery_is_idempotent_and_append_only(spark, tmp_path):
    table = ProcessedTable(spark, str(tmp_path))
    table.overwrite(clean_trips(frame(spark, [trip(), trip(SATURDAY_NOON)])))
    mtimes_before = get_file_mtimes(tmp_path)
    add_delivery(table, frame(spark, [trip(), trip(None)]), "late")
    mtimes_after = get_file_mtimes(tmp_path)
    assert mtimes_before.items() < mtimes_after.items() and len(mtimes_after) == 4
    compact(table)
    add_delivery(table, frame(spark, [trip(), trip(None)]), "late")
    assert table.read().count() == 4


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (ProcessedTable, "_write"),
        (ProcessedTable, "_swap_in"),
        (LandingTable, "apply_revisions"),
    ],
)
def test_corrections_rewrite_only_changed_partitions_and_recover_from_crash(
    spark, tmp_path, owner, step
):
    late_trip = trip(fare=1.0, source_file="late.parquet")
    raw_df = frame(spark, [trip(), trip(SATURDAY_NOON), trip(None), late_trip])
    corrected = [trip(fare=12.0, revision=1), trip(SATURDAY_NOON, revision=1)]
    landing = LandingTable(spark, str(tmp_path / "landing"))
    table = ProcessedTable(spark, str(tmp_path / "table"))
    landing.land(raw_df)
    table.overwrite(clean_trips(raw_df))
    saturday_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path / "table").items()
        if "01-06" in str(path)
    }
    with stopped_at(owner, step, afterwards=True):
        apply_corrections(landing, table, frame(spark, corrected, "reissued_trips"))
    apply_corrections(landing, table, frame(spark, corrected, "reissued_trips"))
    assert_same_rows(table.read(), clean_trips(frame(spark, [*corrected, late_trip])))
    assert_same_rows(table.read(), clean_trips(landing.read()))
    assert (
        saturday_mtimes
        and saturday_mtimes.items() < get_file_mtimes(tmp_path / "table").items()
    )


def setup_processed_table(spark, folder, rows, options=None):
    landing = LandingTable(spark, str(folder / "landing"))
    raw_df = frame(spark, rows)
    landing.land(raw_df)
    ProcessedTable(spark, str(folder / "table"), options).overwrite(clean_trips(raw_df))
    return landing, ProcessedTable(spark, str(folder / "table"))


def test_corrections_skip_unrelated_files_and_preserve_file_layout(spark, tmp_path):
    other_trips = [
        trip(source_file="b.parquet"),
        trip(SATURDAY_NOON, source_file="b.parquet"),
    ]
    options = ProcessOptions(max_rows_per_file=2, regroup=True)
    landing, table = setup_processed_table(
        spark, tmp_path, [trip()] * 3 + other_trips, options
    )
    unrelated_files = tmp_path.glob(f"landing/*={plain_name('b.parquet')}/*.parquet")
    for path in [*unrelated_files, *tmp_path.glob("table/*=2024-01-06/*.parquet")]:
        path.write_bytes(b"ruined for the test, so that reading it would fail")
    corrected = [trip(revision=1), trip(fare=12.0, revision=1)]
    apply_corrections(landing, table, frame(spark, corrected, "reissued_trips"))
    assert sorted(row[FARE] for row in table.read(["2024-01-05"]).collect()) == [
        10.0,
        10.0,
        12.0,
    ]
    files = tmp_path.glob("table/*=2024-01-05/*.parquet")
    assert sorted(pq.read_metadata(path).num_rows for path in files) == [1, 2]


def test_rejects_corrections_that_could_corrupt_table(spark, tmp_path):
    revision1_df, revision2_df = (
        frame(spark, [trip(fare=1.0, revision=n)], "reissued_trips") for n in (1, 2)
    )
    sampled_tables = setup_processed_table(
        spark, tmp_path / "sampled", [trip()], ProcessOptions(fraction=0.1)
    )
    with pytest.raises(ValueError, match="sample"):
        apply_corrections(*sampled_tables, revision1_df)

    landing, table = setup_processed_table(spark, tmp_path, [trip()])
    with stopped_at(LandingTable, "apply_revisions"):
        apply_corrections(landing, table, revision1_df)
    with pytest.raises(IncompleteTableError):
        apply_corrections(landing, table, revision2_df)

    table.overwrite(clean_trips(frame(spark, [trip(miles=9.0)])))
    with pytest.raises(ValueError, match="lacks trips"):
        apply_corrections(landing, table, revision2_df)


@pytest.fixture
def fragmented(spark, tmp_path):
    """Return a table capped at ten rows per file and its trips; each fare identifies a source file."""
    sources = [
        (FRIDAY_NOON, file_no, row_count)
        for file_no, row_count in enumerate((23, 7, 7, 6, 1, 9))
    ]
    sources += [(None, 0, 1), (None, 1, 2), (SATURDAY_NOON, 0, 4)]
    rows = [
        trip(
            pickup,
            miles=float(row_no),
            fare=float(file_no),
            source_file=f"{file_no}.parquet",
        )
        for pickup, file_no, row_count in sources
        for row_no in range(row_count)
    ]
    trips_df = clean_trips(frame(spark, rows), carry=["source_file"]).coalesce(1)
    table = ProcessedTable(
        spark, str(tmp_path / "table"), ProcessOptions(max_rows_per_file=10)
    )
    store_by_source_file(table, trips_df)
    files = [
        pq.ParquetFile(path).read() for path in get_file_mtimes(tmp_path / "table")
    ]
    assert all(len(file[FARE].unique()) == 1 for file in files)
    return table, trips_df.drop("source_file")


def test_compaction_minimizes_file_count_and_skips_compact_partitions(
    fragmented, tmp_path, either_scale
):
    table, trips_df = fragmented
    mtimes_before = get_file_mtimes(tmp_path / "table")
    saturday_mtimes = {
        path: mtime
        for path, mtime in mtimes_before.items()
        if "01-06" in path.parent.name
    }
    assert compact(table) == 10
    assert get_file_row_counts(tmp_path / "table") == {
        "2024-01-05": [3, 10, 10, 10, 10, 10],
        "2024-01-06": [4],
        "__HIVE_DEFAULT_PARTITION__": [3],
    }
    assert (
        len(saturday_mtimes) == 1
        and saturday_mtimes.items() < get_file_mtimes(tmp_path / "table").items()
    )
    assert_same_rows(table.read(), trips_df)
    assert compact(table) == 0


@pytest.mark.parametrize("afterwards", [False, True])
def test_compaction_recovers_from_crash(fragmented, afterwards):
    table, trips_df = fragmented
    with stopped_at(PartitionedTable, "_swap_in", afterwards=afterwards):
        compact(table, ["2024-01-05"])
    assert compact(table) == 2
    assert_same_rows(table.read(), trips_df)
