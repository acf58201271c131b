"""Builders for small trip tables and files. All values and corrupt files are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart.schemas import (
    DATASET_TABLES,
    DISTANCE,
    DROPOFF,
    FARE,
    PICKUP,
    RAW_TRIPS_SCHEMA,
    REQUIRED_COLUMNS,
)

NAN, INF = math.nan, math.inf
FRIDAY_NOON = datetime(2024, 1, 5, 12)

Trip = dict[str, Any]


def trip(
    pickup: datetime | None = FRIDAY_NOON,
    miles: float | None = 2.0,
    fare: float | None = 10.0,
    minutes: float | None = 10,
    **others: Any,
) -> Trip:
    """Build a raw trip record from typical defaults and the given overrides."""
    dropoff = (
        None
        if pickup is None or minutes is None
        else pickup + timedelta(minutes=minutes)
    )
    defaults = {
        "source_file": "a.parquet",
        "vendor_id": 1,
        "rate_code": 1,
        "payment_type": 1,
    }
    meter_fields = {PICKUP: pickup, DROPOFF: dropoff, DISTANCE: miles, FARE: fare}
    return {
        **defaults,
        "pu_location_id": 1,
        "do_location_id": 2,
        **meter_fields,
        **others,
    }


def frame(
    spark: SparkSession, rows: Iterable[Trip], table: str = "raw_trips"
) -> DataFrame:
    """Create a DataFrame with the given table's schema, filling missing columns with nulls."""
    return spark.createDataFrame(arrow_table(rows, table), DATASET_TABLES[table])


def arrow_table(rows: Iterable[Trip], table: str = "raw_trips") -> pa.Table:
    """Build an Arrow table with timezone-naive timestamps, as in the source files."""
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in to_arrow_schema(DATASET_TABLES[table])
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def parquet_bytes(table: pa.Table, **options: Any) -> bytes:
    """Serialize an Arrow table to Parquet bytes."""
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, **options)
    return sink.getvalue().to_pybytes()


def trip_file_bytes(rows: Iterable[Trip]) -> bytes:
    """Serialize trips as a source Parquet file, which has no ``source_file`` column."""
    return parquet_bytes(arrow_table(rows).drop_columns("source_file"))


def corrupt_first_page(content: bytes) -> bytes:
    """Corrupt the first data page of a Parquet file, leaving its footer intact."""
    return content[:4] + b"\xff" * 40 + content[44:]


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    """Write files to a directory and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def write_dataset(folder: Path, **tables: list[Trip]) -> str:
    """Write a complete dataset; omitted tables are written empty."""
    arrow_tables = {
        name: arrow_table(tables.get(name, []), name) for name in DATASET_TABLES
    }
    return write_files(
        folder, {f"{n}.parquet": parquet_bytes(t) for n, t in arrow_tables.items()}
    )


def make_schema_drift_uploads() -> dict[str, bytes]:
    """Build upload files covering schema drift, corruption and unusual file names."""
    base_table = arrow_table([trip(), trip(miles=NAN), trip(None, -0.0, INF)]).select(
        REQUIRED_COLUMNS
    )
    valid_bytes = parquet_bytes(base_table)

    def with_column(name: str, values: pa.Array) -> bytes:
        other_columns = base_table.select(
            [column for column in base_table.column_names if column != name]
        )
        return parquet_bytes(other_columns.append_column(name, values))

    return {
        "usual.parquet": valid_bytes,
        "usual (copy) [2] 100%+ü:1.parquet": valid_bytes,
        "_underscore.parquet": valid_bytes,
        "listed.parquet": valid_bytes,
        "x" * 245 + ".parquet": valid_bytes,
        "held/in subfolder.parquet": valid_bytes,
        "other ending.PARQUET": valid_bytes,
        "upper.parquet": parquet_bytes(
            base_table.rename_columns([c.upper() for c in REQUIRED_COLUMNS])
        ),
        "whole fares.parquet": with_column(FARE, pa.array([7, None, 2**53 + 1])),
        "riders.parquet": with_column(
            "passenger_count", pa.array([1, 2, None], pa.int32())
        ),
        "text.parquet": with_column(
            PICKUP, pa.array([" 2024-01-05T01:02:03.5 ", "N/A", None])
        ),
        "nanos.parquet": with_column(
            PICKUP, base_table[PICKUP].cast(pa.timestamp("ns", "UTC"))
        ),
        "int96.parquet": parquet_bytes(
            base_table, use_deprecated_int96_timestamps=True
        ),
        "no rows.parquet": parquet_bytes(base_table.slice(0, 0)),
        "incomplete.parquet": parquet_bytes(base_table.drop_columns([DISTANCE, FARE])),
        "empty.parquet": b"",
        "empty too.parquet": b"",
        "cut off.parquet": valid_bytes[:-20],
        "ruined.parquet": corrupt_first_page(valid_bytes),
        "comma separated.parquet": b"trip_distance,fare_amount\n1.0,5.0\n",
    }


def write_edge_case_dataset(folder: Path) -> str:
    """Write a dataset of boundary values, nulls and unusual names; 1/3 of trips are identical."""
    rng = random.Random(7)
    arrival_times = {
        "december.parquet": datetime(2023, 12, 31, 23, 59, 59),
        "new year.parquet": datetime(2024, 1, 1),
        "a=b%20:c [1]+ü.parquet": FRIDAY_NOON + timedelta(hours=48),
        "_underscore.parquet": datetime(2024, 2, 1),
        "y" * 247 + ".parquet": datetime(2024, 3, 1),
        "archive/old.parquet": datetime(2024, 1, 6),
        "shouting.PARQUET": datetime(2024, 1, 6),
    }
    file_names = [*arrival_times, "unlisted.parquet", ""]
    trips = [_make_edge_case_trip(rng, rng.choice(file_names)) for _ in range(1500)]
    refunds = [
        {**row, FARE: -row[FARE]} for row in trips[:150] if row[FARE] is not None
    ]
    duplicates = [
        {**row, "source_file": rng.choice(file_names)} for row in trips[100:300]
    ]
    identical_trips = [trip(source_file="december.parquet", tip_amount=2.0)] * 900
    raw_rows = [*trips, *refunds, *refunds[:20], *duplicates, *identical_trips]
    rng.shuffle(raw_rows)
    reissued_rows = [
        row for row in raw_rows if row["source_file"] == "new year.parquet"
    ]
    uploads = make_schema_drift_uploads()
    return write_dataset(
        folder,
        raw_trips=raw_rows,
        reissued_trips=[
            *(
                {**row, "revision": 2}
                for row in [*reissued_rows[5:], *reissued_rows[5:9]]
            ),
            *({**row, "revision": 1, FARE: 1.0} for row in reissued_rows),
            trip(source_file="never landed.parquet", revision=1),
        ],
        legacy_trips=[_make_legacy_trip(rng, row) for row in trips[:300]],
        trip_files=[
            {"file_path": name, "modified_at": modified_at}
            for name, modified_at in {
                **arrival_times,
                "no rows.parquet": datetime(2024, 1, 9),
            }.items()
        ],
        ingest_manifest=[
            {"file_name": name}
            for name in (
                "december.parquet",
                "december.parquet",
                "",
                "new year.parquet ",
                "gone",
            )
        ],
        upload_files=[
            {
                "file_path": name,
                "modified_at": datetime(2024, 1, 1 + i // 3),
                "file_bytes": data,
            }
            for i, (name, data) in enumerate(uploads.items())
        ],
        upload_manifest=[
            {"file_name": name}
            for name in (
                "listed.parquet",
                "listed.parquet",
                "",
                "USUAL.PARQUET",
                "text.parquet ",
            )
        ],
        taxi_zones=[
            {"location_id": 1, "district": "North", "zone_name": "Quay, upper"},
            {"location_id": 2, "district": "North", "zone_name": "Quay, upper"},
            {"location_id": 3, "district": "Unknown", "zone_name": None},
            {"location_id": 4, "district": None, "zone_name": "Mühle"},
            {"location_id": 77, "district": "Unvisited", "zone_name": "Moor"},
        ],
    )


def _make_edge_case_trip(rng: random.Random, source_file: str) -> Trip:
    def sample_value(default: Any, *edge_cases: Any) -> Any:
        return default if rng.random() < 0.65 else rng.choice(edge_cases)

    day = rng.choice(
        [
            *(
                "1500-03-01",
                "1969-12-31",
                "2023-12-28",
                "2023-12-29",
                "2023-12-31",
                "2024-01-04",
            ),
            *(
                "2024-01-05",
                "2024-01-06",
                "2024-01-11",
                "2024-01-25",
                "2024-02-01",
                "2024-02-29",
            ),
            "2071-06-15",
        ]
    )
    boundary_offset = timedelta(
        hours=rng.choice([0, 6, 12, 18, 22, 23]),
        minutes=rng.choice([0, 15, 30, 59]),
        microseconds=rng.choice([0, 0, 1, 900_000]),
    )
    random_offset = timedelta(seconds=rng.randrange(86_400))
    pickup = datetime.fromisoformat(day) + rng.choice([boundary_offset, random_offset])
    miles = round(rng.lognormvariate(1, 1), 2)
    minutes = rng.uniform(2, 50)
    fare = round(3 + 2.5 * miles + 0.4 * minutes + rng.gauss(0, 0.3), 2)
    boundary_distances = (1e-9, 0.99, 1.0, 3.0, 5.0, 10.0, 100.0)
    zone_ids = [None, 1, 1, 1, 2, 2, 3, 4, -5, 2**62 + 1]
    return trip(
        pickup if rng.random() < 0.95 else None,
        sample_value(miles, None, NAN, INF, -INF, -0.0, 0.0, -1.0, *boundary_distances),
        sample_value(
            fare, None, NAN, INF, -0.0, 0.0, -4.0, 0.42, 1.005, 2.675, 500.0, 1e7
        ),
        sample_value(
            minutes, None, 0, -1, 1, 10.9 / 60, 60, 180, 720, 721, 1440, 1441, 30_000
        ),
        source_file=source_file,
        vendor_id=sample_value(1, 2, None),
        rate_code=sample_value(1, 2, None, None),
        payment_type=sample_value(1, 2, None),
        passenger_count=sample_value(1, 0, 6, -1, None),
        pu_location_id=rng.choice(zone_ids),
        do_location_id=rng.choice([*zone_ids, 99]),
        tip_amount=sample_value(round(fare / 5, 2), 0.0, -0.0, -1.0, NAN, INF, None),
        store_and_fwd_flag=sample_value("N", "y", " Y ", "", None),
        extra=NAN,
    )


def _make_legacy_trip(rng: random.Random, row: Trip) -> Trip:
    timestamp_strings = [
        *(
            "2023-11-05 08:30:00",
            "2023-11-05T08:41:10.9",
            "  2023-11-05 09:00:00 ",
            "2023-11-05",
        ),
        *(
            "11/05/2023 08:30",
            "2023-11-31 10:00:00",
            "2023-11-05 25:61:00",
            "0000-00-00 00:00:00",
        ),
        *("2023-02-29", "08:30:00", "2023", "now", "N/A", "", None),
    ]
    base_fields = {name: row.get(name) for name in RAW_TRIPS_SCHEMA.names}
    timestamp_fields = {
        PICKUP: rng.choice(timestamp_strings),
        DROPOFF: rng.choice(timestamp_strings),
    }
    note = rng.choice([None, 'Tür "2"\nklemmt'])
    return {**base_fields, **timestamp_fields, "tolls_amount": 6, "meter_note": note}
