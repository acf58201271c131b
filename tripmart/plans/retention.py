"""Data retention: archive expired trips while preserving the keys of the remaining rows."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.storage import Storage
from tripmart.processing.cleaning import clean_trips
from tripmart.processing.job import ProcessedTable
from tripmart.session import run_in_parallel, new_work_folder
from tripmart.sources.dataset import create_empty_df, raw_trips
from tripmart.sources.ledger import CommitLog
from tripmart.star.schema import StarSchema, build_star

logger = logging.getLogger(__name__)


def expire_trips(storage: Storage, archive_dir: str, before: date) -> None:
    """Archive trips picked up before a date and delete them from the processed table and star schema.

    Trips without a pickup time never expire, and other partitions of the processed table are not
    touched. An interrupted call is safe to retry. Landed files are kept, so a rebuild restores the
    expired trips.
    """
    processed = ProcessedTable(storage.spark, storage.processed)
    run_in_parallel(
        storage.spark,
        partial(
            _move_to_archive,
            processed,
            ProcessedTable(storage.spark, archive_dir),
            before,
        ),
        partial(StarSchema(storage.spark, storage.root).expire, before),
    )


def expire_old_trips(
    spark: SparkSession, data_dir: str, before: date = date(2024, 1, 1)
) -> DataFrame:
    """Build a store, apply a retention cutoff, and return each table's row count per pickup date.

    ``first_time_id`` shows that the remaining dimension members keep their surrogate keys.
    """
    work_dir = new_work_folder(spark, "retention")
    storage = Storage(spark, f"{work_dir}/store")
    archive_dir = f"{work_dir}/archive"
    processed = ProcessedTable(spark, storage.processed)
    processed.overwrite(clean_trips(raw_trips(spark, data_dir)))
    star = build_star(spark, storage.processed, storage.root)
    expire_trips(storage, archive_dir, before)

    tables = {
        "archived_rows": ProcessedTable(spark, archive_dir)
        .read()
        .select("pickup_date"),
        "processed_rows": processed.read().select("pickup_date"),
        "fact_rows": star.described_facts("pickup_date").select("pickup_date"),
        "time_rows": star.times.read().select("pickup_date", "time_id"),
    }
    tagged_dfs = [df.withColumn("table", F.lit(name)) for name, df in tables.items()]
    count_exprs = [F.count_if(F.col("table") == name).alias(name) for name in tables]
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
    )
    return combined_df.groupBy("pickup_date").agg(
        *count_exprs, F.min("time_id").alias("first_time_id")
    )


def _move_to_archive(
    processed: ProcessedTable, archive: ProcessedTable, before: date
) -> None:
    """Stage expired trips in the archive, truncate their source partitions, then publish them.

    Truncating the partitions is the commit point. After an interruption, staged trips are appended
    to the archive if the truncation was committed, and are staged again otherwise.
    """

    def is_expired(partition_date: str) -> bool:
        return partition_date < before.isoformat() and not partition_date.startswith(
            "+"
        )

    expiry_log = CommitLog(processed.folder / "_expiries")
    processed.recover()
    if (last_entry := expiry_log.last()) and processed.has_applied(
        last_entry["staged"]
    ):
        ProcessedTable(processed.spark, last_entry["archive"]).append_staged(
            last_entry["staged"]
        )

    expired_df = processed.read(filter(is_expired, processed.partitions()))
    if expired_dates := processed.partitions_of(expired_df):
        staged = archive.stage(expired_df)
        expiry_log.append({"staged": staged.name, "archive": archive.folder.path})
        empty_df = create_empty_df(processed.spark, processed.schema)
        processed.rewrite_partitions(empty_df, staged.name, including=expired_dates)
        archive.append_staged(staged.name)
        staged.discard()
    processed.clear_replaced(is_expired)
    logger.info(
        "Archived %d dates before %s in %s",
        len(expired_dates),
        before,
        archive.folder.path,
    )
