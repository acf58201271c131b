"""Column names and schemas for the raw and processed trip tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DISTANCE = "trip_distance"
FARE = "fare_amount"
PICKUP_ZONE = "pu_location_id"
DROPOFF_ZONE = "do_location_id"

TIME_COLUMNS = (PICKUP, DROPOFF)
ROUTE = (PICKUP_ZONE, DROPOFF_ZONE)

# Columns a file must contain to be processed.
REQUIRED_COLUMNS = (PICKUP, DROPOFF, DISTANCE, FARE)

# Natural key: rows that match on these columns represent the same trip.
TRIP_KEY = ("vendor_id", PICKUP, DROPOFF, PICKUP_ZONE, DROPOFF_ZONE, DISTANCE, FARE)

# The same key reordered for sorting, which is fastest with a high-cardinality leading column.
TRIP_KEY_BY_TIME = (PICKUP, *(name for name in TRIP_KEY if name != PICKUP))

# The charges that should add up to ``total_amount``.
CHARGE_COLUMNS = (
    FARE,
    "extra",
    "transit_tax",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "airport_fee",
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TRIP_COLUMNS = {
    "source_file": StringType(),
    "vendor_id": LongType(),
    PICKUP: TimestampType(),
    DROPOFF: TimestampType(),
    "passenger_count": LongType(),
    DISTANCE: DoubleType(),
    "rate_code": LongType(),
    "store_and_fwd_flag": StringType(),
    PICKUP_ZONE: LongType(),
    DROPOFF_ZONE: LongType(),
    "payment_type": LongType(),
    **dict.fromkeys(CHARGE_COLUMNS, DoubleType()),
    "total_amount": DoubleType(),
}

_LEGACY_COLUMNS = {
    name: data_type
    for name, data_type in _TRIP_COLUMNS.items()
    if name not in ("congestion_surcharge", "airport_fee")
} | {
    PICKUP: StringType(),
    DROPOFF: StringType(),
    "passenger_count": IntegerType(),
    "tolls_amount": IntegerType(),
    "meter_note": StringType(),
}

RAW_TRIPS_SCHEMA = build_schema(**_TRIP_COLUMNS)
REVISED_TRIPS_SCHEMA = build_schema(**_TRIP_COLUMNS, revision=IntegerType())
LEGACY_TRIPS_SCHEMA = build_schema(**_LEGACY_COLUMNS)
TRIP_HISTORY_SCHEMA = build_schema(**_TRIP_COLUMNS, meter_note=StringType())

PROCESSED_TRIPS_SCHEMA = build_schema(
    **{name: _TRIP_COLUMNS[name] for name in REQUIRED_COLUMNS},
    pickup_datetime=TimestampType(),
    dropoff_datetime=TimestampType(),
    pickup_date=DateType(),
    trip_duration_minutes=DoubleType(),
    cost_per_mile=DoubleType(),
)

FILE_NAMES_SCHEMA = build_schema(file_name=StringType())

DATASET_TABLES = {
    "raw_trips": RAW_TRIPS_SCHEMA,
    "reissued_trips": REVISED_TRIPS_SCHEMA,
    "legacy_trips": LEGACY_TRIPS_SCHEMA,
    "trip_files": build_schema(file_path=StringType(), modified_at=TimestampType()),
    "ingest_manifest": FILE_NAMES_SCHEMA,
    "upload_files": build_schema(
        file_path=StringType(), modified_at=TimestampType(), file_bytes=BinaryType()
    ),
    "upload_manifest": FILE_NAMES_SCHEMA,
    "taxi_zones": build_schema(
        location_id=LongType(),
        district=StringType(),
        zone_name=StringType(),
        service_zone=StringType(),
    ),
}
