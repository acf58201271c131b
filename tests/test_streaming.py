"""Check that streaming jobs match batch results regardless of batching, restarts and replays."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from tests.datasets import make_schema_drift_uploads, trip, trip_file_bytes, write_files
from tests.stopping import stopped_at
from tripmart import streaming
from tripmart.processing.job import ProcessedTable
from tripmart.schemas import PICKUP, RAW_TRIPS_SCHEMA
from tripmart.sources.dataset import raw_trips, read_table
from tripmart.sources.ledger import CommitLog
from tripmart.sql import load_statement
from tripmart.star.schema import StarSchema
from tripmart.streaming import activity, tables
from tripmart.streaming.admission import FileIngestor
from tripmart.streaming.running import (
    MAX_BATCH_BYTES,
    run_available_now,
    start_polling_query,
    read_trip_stream,
)


@pytest.fixture
def stream_roughly(spark, awkward, tmp_path):
    """Stream the edge-case trips in three files, restarting the job and replaying a batch."""
    trips = pq.read_table(Path(awkward, "raw_trips.parquet"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_with_restarts(job):
        for file_index, offset in enumerate((2000, 1000, 0)):
            path = input_dir / f"{file_index}.parquet"
            pq.write_table(trips.slice(offset, 1000), path)
            if file_index == 2:
                # Drop the last batch's checkpoint commit but keep its output; backdate the new file.
                for commit in (tmp_path / "progress/commits").glob("*1*"):
                    commit.unlink()
                os.utime(path, (1e9, 1e9))
            run_available_now(
                job(read_trip_stream(spark, str(input_dir))), str(tmp_path / "progress")
            )
        (input_dir / "3.parquet.tmp").write_bytes(b"still being uploaded")
        run_available_now(
            job(read_trip_stream(spark, str(input_dir))), str(tmp_path / "progress")
        )

    return run_with_restarts


@pytest.fixture
def expected(awkward):
    return lambda query: run_sql(awkward, load_statement(query))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def test_landing_matches_batch(spark, awkward, stream_roughly, target):
    stream_roughly(lambda stream: tables.landing_job(stream, target))
    assert_same_rows(
        spark.read.schema(RAW_TRIPS_SCHEMA).parquet(target), raw_trips(spark, awkward)
    )


def test_missing_source_file_defaults_to_input_file_name(spark, tmp_path, target):
    input_dir = write_files(
        tmp_path / "inbox", {"a+b 5%.parquet": trip_file_bytes([trip()])}
    )
    run_available_now(
        tables.landing_job(read_trip_stream(spark, input_dir), target),
        str(tmp_path / "progress"),
    )
    assert spark.read.parquet(target).first().source_file == "a+b 5%.parquet"


def test_deduplication_matches_batch(
    spark, stream_roughly, expected, target, either_scale
):
    table = tables.distinct_trips_table(spark, target)
    stream_roughly(lambda stream: tables.dedupe_job(stream, table))
    assert_same_rows(
        table.read(), expected(streaming.stream_dedupe_trips), ["pickup_date"]
    )


def test_late_trip_routing_matches_batch(
    spark, awkward, stream_roughly, expected, target
):
    table = tables.lanes_table(spark, target)
    files = read_table(spark, awkward, "trip_files")
    stream_roughly(lambda stream: tables.routing_job(stream, table, lambda: files))
    assert table.partitions() == ["future", "late", "on_time", "unknown"]
    assert_same_rows(table.read().drop("lane"), raw_trips(spark, awkward))
    grouped = table.read().groupBy("source_file", "lane")
    lane_counts = grouped.agg(
        F.count("*").alias("trips"), F.min(PICKUP).alias("first_pickup")
    )
    assert_same_rows(lane_counts, expected(streaming.stream_route_late_trips))


def test_star_load_matches_batch(spark, stream_roughly, expected, target):
    stream_roughly(lambda stream: tables.star_job(stream, StarSchema(spark, target)))
    expected_facts = expected(streaming.stream_star_load)
    facts = StarSchema(spark, target).described_facts(
        "pickup_datetime", "distance_category"
    )
    assert_same_rows(facts.select(expected_facts.column_names), expected_facts)
    assert facts.select("trip_id").distinct().count() == expected_facts.num_rows
    assert facts.agg(F.max("load_no")).first() == (3,)
    for key, value in (
        ("time_id", "pickup_datetime"),
        ("distance_id", "trip_distance"),
    ):
        counts = {
            facts.select(cols).distinct().count()
            for cols in ([key], [value], [key, value])
        }
        assert len(counts) == 1


def test_zone_demand_and_sessions_match_batch(
    spark, awkward, stream_roughly, expected, target
):
    table = activity.zone_activity_table(spark, target)
    stream_roughly(lambda stream: activity.zone_activity_job(stream, table))
    demand = activity.compute_sliding_demand(
        table.read(), read_table(spark, awkward, "taxi_zones")
    )
    assert_same_rows(demand, expected(streaming.stream_zone_demand))
    assert_same_rows(
        activity.sessionize_demand(table.read()),
        expected(streaming.stream_pickup_spells),
    )


def test_batch_ids_do_not_collide_across_streams_sharing_a_table(
    spark, awkward, tmp_path
):
    table = ProcessedTable(spark, str(tmp_path / "target"))
    stream = read_trip_stream(spark, awkward, "raw*")
    run_available_now(tables.processing_job(stream, table), str(tmp_path / "first"))
    initial_count = table.read().count()
    query = start_polling_query(
        tables.processing_job(stream, table), str(tmp_path / "second"), "1 second"
    )
    query.processAllAvailable()
    query.stop()
    assert table.read().count() == 2 * initial_count > 0


@pytest.mark.parametrize("stop", [2, 3])
def test_ingestor_quarantines_corrupt_files_and_loads_valid_ones_once(
    spark, tmp_path, target, stop
):
    file_names = [
        f"{name}.parquet" for name in ("usual", "whole fares", "_underscore", "ruined")
    ]
    input_dir = write_files(
        tmp_path / "in",
        {name: make_schema_drift_uploads()[name] for name in file_names},
    )
    ingestor = FileIngestor(spark, input_dir, str(tmp_path / "gate"))
    with stopped_at(CommitLog, "append", call=stop):
        ingestor.admit()
    run_available_now(
        tables.landing_job(ingestor.stream(), target), str(tmp_path / "progress")
    )
    write_files(tmp_path / "in", {"later.parquet": trip_file_bytes([trip()])})
    ingestor.admit()
    run_available_now(
        tables.landing_job(ingestor.stream(), target), str(tmp_path / "progress")
    )
    rows_per_file = dict(
        spark.read.parquet(target).groupBy("source_file").count().collect()
    )
    assert rows_per_file == dict.fromkeys(file_names[:3], 3) | {"later.parquet": 1}
    assert Path(ingestor.quarantine_dir, "ruined.parquet").exists()


def test_backlog_is_split_into_multiple_batches(spark, tmp_path, target, configure):
    configure({MAX_BATCH_BYTES.setting: 1})
    input_dir = write_files(
        tmp_path / "in", {f"{n}.parquet": trip_file_bytes([trip()]) for n in range(3)}
    )
    run_available_now(
        tables.landing_job(read_trip_stream(spark, input_dir), target),
        str(tmp_path / "progress"),
    )
    assert len(list(tmp_path.glob("progress/commits/[0-9]"))) == 3
    assert spark.read.parquet(target).count() == 3
