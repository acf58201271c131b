"""Landing table for raw trips, partitioned by source file so each file can be replaced in full."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripmart.operators.checkpoints import checkpoint_with_size
from tripmart.operators.joins import lookup
from tripmart.schemas import RAW_TRIPS_SCHEMA, REQUIRED_COLUMNS, REVISED_TRIPS_SCHEMA
from tripmart.session import new_work_folder, configure_session
from tripmart.sources.conform import conform_to_schema
from tripmart.sources.dataset import raw_trips, read_table
from tripmart.sources.files import plain_name
from tripmart.sources.partitioned_table import PartitionedTable

INITIAL_REVISION = 0

# Partition by a hash of the file name, which may itself be too long or unsafe as a directory name.
FILE_KEY = "file_key"

LANDED_TRIPS_SCHEMA = StructType(
    [*REVISED_TRIPS_SCHEMA, StructField(FILE_KEY, StringType())]
)


class LandingTable:
    """Stores the latest known revision of every source file.

    Writes are idempotent: each overwrites the file's partition, so retries create no duplicates.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionedTable(
            configure_session(spark),
            path,
            LANDED_TRIPS_SCHEMA,
            FILE_KEY,
            clustered=True,
        )

    def read(self, files: Iterable[str] | None = None) -> DataFrame:
        """Read trips from ``files`` (default: all), with ``source_file`` and ``revision``."""
        return self._table.read(None if files is None else map(plain_name, files)).drop(
            FILE_KEY
        )

    def land(self, trips: DataFrame) -> int:
        """Write complete files as their initial revision and return the number of rows written."""
        df = conform_to_schema(trips, RAW_TRIPS_SCHEMA, keep_others=True)
        df = df.withColumn("revision", F.lit(INITIAL_REVISION))
        return self._store(self.current_rows(df) if self.corrections() else df)

    def apply_revisions(self, revised_df: DataFrame) -> int:
        """Upsert the latest ``revision`` of each input file, unless a newer one is stored."""
        self._table.mark("corrected files")
        return self._store(self.current_rows(revised_df))

    def corrections(self) -> int:
        """Return how many times revisions were applied. An increase makes derived tables stale."""
        return self._table.notes()

    def current_rows(self, revised_df: DataFrame) -> DataFrame:
        """Return the rows of each file's latest ``revision``, unless a newer one is stored."""
        revised_df = conform_to_schema(
            revised_df, REVISED_TRIPS_SCHEMA, keep_others=True
        )
        latest_df, existing_partitions = self._table.pin(
            _add_file_key(get_latest_revisions(revised_df))
        )
        if existing_partitions:
            landed_df = get_latest_revisions(
                self._table.read(existing_partitions)
            ).toDF("file", "landed")
            is_superseded = (
                (F.col("source_file") == F.col("file"))
                & (F.col("landed") != INITIAL_REVISION)
                & (F.col("landed") > F.col("revision"))
            )
            latest_df = latest_df.join(landed_df, is_superseded, "anti")
        join_keys = ["source_file", "revision"]
        return lookup(
            revised_df,
            checkpoint_with_size(latest_df.select(join_keys)),
            join_keys,
            "inner",
        )

    def _store(self, df: DataFrame) -> int:
        return self._table.overwrite_partitions(_add_file_key(df))


def get_latest_revisions(revised_df: DataFrame) -> DataFrame:
    """Return the maximum ``revision`` for each ``source_file``."""
    return revised_df.groupBy("source_file").agg(F.max("revision").alias("revision"))


def diff_revisions(original_df: DataFrame, revised_df: DataFrame) -> DataFrame:
    """Return trips whose row count differs between a file's original and latest revisions.

    Both sides are counted in one aggregation, which treats null and NaN as equal to themselves.
    """
    trip_cols = ["source_file", *REQUIRED_COLUMNS]
    latest = checkpoint_with_size(
        get_latest_revisions(revised_df).withColumnRenamed("revision", "_newest")
    )
    combined_df = original_df.select(*trip_cols).unionByName(
        revised_df.select(*trip_cols, "revision"), allowMissingColumns=True
    )
    is_old = F.col("revision").isNull()
    is_new = F.col("revision") == F.col("_newest")
    return (
        lookup(combined_df, latest, ["source_file"], "inner")
        .filter(is_old | is_new)
        .groupBy(*trip_cols)
        .agg(
            F.count_if(is_old).alias("old_copies"),
            F.count_if(is_new).alias("new_copies"),
        )
        .filter(F.col("old_copies") != F.col("new_copies"))
    )


def apply_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw trips, upsert the corrected files, and return the resulting table.

    Ingestion based on file names would skip the corrected files. The result has one row per landed
    trip with its file's ``revision``, which is 0 if the file was never corrected.
    """
    landing = LandingTable(spark, new_work_folder(spark, "landing"))
    landing.land(raw_trips(spark, data_dir))
    landing.apply_revisions(read_table(spark, data_dir, "reissued_trips"))
    return landing.read().select("source_file", "revision", *REQUIRED_COLUMNS)


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that each corrected file adds or removes.

    The result has one row per file and trip where ``old_copies`` and ``new_copies`` differ, so an
    updated trip appears twice: once with its old values and once with its new values.
    """
    return diff_revisions(
        raw_trips(spark, data_dir), read_table(spark, data_dir, "reissued_trips")
    )


def _add_file_key(df: DataFrame) -> DataFrame:
    return df.withColumn(FILE_KEY, F.md5("source_file"))
