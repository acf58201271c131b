"""Trip deduplication and trip IDs that are stable across rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.trips import is_accepted
from tripmart.operators.ordering import number_rows_within_groups
from tripmart.schemas import REQUIRED_COLUMNS, TRIP_KEY, TRIP_KEY_BY_TIME
from tripmart.sources.dataset import raw_trips


def deduplicate_trips(raw: DataFrame) -> DataFrame:
    """Return one row per distinct trip, with its copy count, file count and first file by name.

    Partial aggregation means each task shuffles one row per trip, holding its set of source files,
    regardless of the number of duplicates.
    """
    file_count = F.size(F.collect_set("source_file")).cast("bigint")
    aggregates = {
        "copies": F.count("*"),
        "files": file_count,
        "first_file": F.min("source_file"),
    }
    return (
        raw.groupBy(*TRIP_KEY_BY_TIME)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .select(*TRIP_KEY, *aggregates)
    )


def number_trips_by_file(raw: DataFrame, *, from_scan: bool = False) -> DataFrame:
    """Assign each accepted trip a ``trip_no`` that depends only on its source file's contents."""
    trips = raw.filter(is_accepted()).select("source_file", *REQUIRED_COLUMNS)
    numbered = number_rows_within_groups(
        trips, ["source_file"], REQUIRED_COLUMNS, "trip_no", from_scan=from_scan
    )
    return numbered.select("source_file", "trip_no", *REQUIRED_COLUMNS)


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips within and across source files.

    Rows are duplicates if they match on ``TRIP_KEY``. Returns one row per trip, with its number of
    ``copies`` and the number of ``files`` it appears in.
    """
    return deduplicate_trips(raw_trips(spark, data_dir))


def stable_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip a per-file number that is stable across rebuilds and later deliveries.

    Unlike the fact table's ``trip_id``, the composite key (``source_file``, ``trip_no``) is safe to
    use as a foreign key in other tables.
    """
    return number_trips_by_file(raw_trips(spark, data_dir), from_scan=True)
