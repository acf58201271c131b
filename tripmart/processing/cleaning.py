"""Transform raw meter records into processed trips and track rejected records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.trips import (
    cost_per_mile,
    duration_minutes,
    is_accepted,
    has_pickup_time,
    pickup_date,
    rejection_reason,
)
from tripmart.schemas import (
    DISTANCE,
    DROPOFF,
    FARE,
    PICKUP,
    RAW_TRIPS_SCHEMA,
    REQUIRED_COLUMNS,
)
from tripmart.session import run_in_parallel, new_work_folder
from tripmart.sources.conform import conform_to_schema, require_trip_columns
from tripmart.sources.dataset import raw_trips, read_table
from tripmart.sources.parquet import write_and_read_back

METER_READINGS_SCHEMA = StructType(
    [RAW_TRIPS_SCHEMA[name] for name in REQUIRED_COLUMNS]
)


def clean_trips(
    raw_df: DataFrame, *, keep_delivered_times: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Filter to accepted rows and add pickup date, duration and cost per mile.

    Works on batch and streaming DataFrames without a shuffle. Timestamps may be strings;
    unparseable values become null and the row is kept. With ``keep_delivered_times``, the two source
    timestamp columns are returned unchanged alongside the parsed ones. Raw columns listed in
    ``carry`` are passed through.
    """
    require_trip_columns(raw_df)
    source_time_cols = {
        "_delivered_pickup": F.col(PICKUP),
        "_delivered_dropoff": F.col(DROPOFF),
    }
    conformed_df = conform_to_schema(
        raw_df.withColumns(source_time_cols), METER_READINGS_SCHEMA, keep_others=True
    )
    pickup_col, dropoff_col = (
        source_time_cols if keep_delivered_times else (PICKUP, DROPOFF)
    )
    return conformed_df.filter(is_accepted()).select(
        F.col(pickup_col).alias(PICKUP),
        F.col(dropoff_col).alias(DROPOFF),
        DISTANCE,
        FARE,
        F.col(PICKUP).alias("pickup_datetime"),
        F.col(DROPOFF).alias("dropoff_datetime"),
        pickup_date(),
        duration_minutes().alias("trip_duration_minutes"),
        cost_per_mile().alias("cost_per_mile"),
        *carry,
    )


def split_rejected(
    raw_df: DataFrame, accepted_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write accepted rows, quarantine rejected rows with a ``reason``, and return both tables."""
    rejected_df = raw_df.filter(~is_accepted()).withColumn("reason", rejection_reason())
    accepted_df, quarantine_df = run_in_parallel(
        raw_df.sparkSession,
        lambda: write_and_read_back(raw_df.filter(is_accepted()), accepted_path),
        lambda: write_and_read_back(rejected_df, quarantine_path),
    )
    return accepted_df, quarantine_df


def reconcile_row_counts(raw_df: DataFrame) -> DataFrame:
    """Count loaded, accepted and rejected rows per file. The total row has a null ``source_file``."""
    accepted = is_accepted()
    count_exprs = {
        "loaded_rows": F.count("*"),
        "processed_rows": F.count_if(accepted),
        "rejected_rows": F.count_if(~accepted),
        "undated_rows": F.count_if(accepted & ~has_pickup_time()),
    }
    file_counts_df = raw_df.groupBy("source_file").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    total_df = file_counts_df.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_exprs]
    )
    return file_counts_df.unionByName(total_df, allowMissingColumns=True)


def process_text_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich legacy trips, whose timestamps are strings.

    The source strings are kept alongside the parsed timestamps so parse failures can be traced.
    """
    return clean_trips(
        read_table(spark, data_dir, "legacy_trips"), keep_delivered_times=True
    )


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows rejected by cleaning, each with its rejection reason.

    Every input row is written to either the accepted or the rejected table. The rejected rows are
    returned.
    """
    work_dir = new_work_folder(spark, "quarantine")
    _, rejected_df = split_rejected(
        raw_trips(spark, data_dir), f"{work_dir}/accepted", f"{work_dir}/rejected"
    )
    return rejected_df.select("source_file", *REQUIRED_COLUMNS, "reason")


def row_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded, processed and rejected row counts for each source file.

    The row with a null ``source_file`` is the grand total. ``undated_rows`` counts accepted rows
    with no pickup time.
    """
    return reconcile_row_counts(raw_trips(spark, data_dir))
