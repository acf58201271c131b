"""Apply corrected source files to the processed table without a full rebuild."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.ingest.landing import LandingTable
from tripmart.operators.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_with_size,
)
from tripmart.operators.joins import SkewAwareJoiner
from tripmart.processing.cleaning import clean_trips
from tripmart.processing.job import ProcessedTable
from tripmart.processing.maintenance import changes_by_date, list_data_files
from tripmart.schemas import REQUIRED_COLUMNS
from tripmart.session import run_in_parallel, new_work_folder
from tripmart.sources.dataset import raw_trips, read_table
from tripmart.sources.ledger import CommitLog
from tripmart.sources.load_table import IncompleteTableError

logger = logging.getLogger(__name__)


def apply_corrections(
    landing: LandingTable, table: ProcessedTable, revisions: DataFrame
) -> None:
    """Land corrected files and rewrite the date partitions whose accepted trips changed.

    Reads only the replaced files and the affected partitions. Trips removed from a file are deleted
    by multiset difference, and new trips are inserted. An interrupted call must be retried before
    any other correction. Sampled tables are rejected, as they hold an unknown subset of each file.
    """
    if table.options.fraction != 1:
        raise ValueError(f"{table.folder.path} is a sample; process it anew instead")
    digest = F.sum(
        F.xxhash64("source_file", "revision", *REQUIRED_COLUMNS).cast("decimal(38)")
    )
    revisions, metrics = checkpoint_with_metrics(
        revisions, digest=digest.cast("string")
    )
    commit_log = CommitLog(table.folder / "_corrections")
    start_record = commit_log.last()
    if start_record is None or start_record["finished"]:
        start_record = commit_log.append({"finished": False, **metrics})
    elif start_record["digest"] != metrics["digest"]:
        raise IncompleteTableError(
            f"Repeat the stopped correction of {table.folder.path} first"
        )

    change_id = f"correction {start_record['record_no']}"
    if not table.has_applied(change_id):
        corrected = landing.current_rows(revisions)
        files = (
            corrected.select("source_file")
            .distinct()
            .toArrow()["source_file"]
            .to_pylist()
        )
        _replace_trips(
            table, clean_trips(landing.read(files)), clean_trips(corrected), change_id
        )
    landing.apply_revisions(revisions)
    commit_log.append({"finished": True})


def _replace_trips(
    table: ProcessedTable, old: DataFrame, new: DataFrame, change_id: str
) -> None:
    """Replace ``old`` trips with ``new`` ones, rewriting only the partitions where they differ."""
    removed = old.exceptAll(new)
    added = new.exceptAll(old)
    diff, metrics = checkpoint_with_metrics(
        removed.withColumn("_lost", F.lit(True)).union(
            added.withColumn("_lost", F.lit(False))
        ),
        dates=F.collect_set(table.partition_text()),
    )
    if not metrics["dates"]:
        return
    removed, added = (
        diff.filter(F.col("_lost") == flag).drop("_lost") for flag in (True, False)
    )
    joiner = SkewAwareJoiner(
        table.read(metrics["dates"]), REQUIRED_COLUMNS, from_scan=True
    )
    removed_keys = checkpoint_with_size(removed.select(*REQUIRED_COLUMNS).distinct())
    matched = checkpoint(joiner.match(removed_keys, "semi", match_nulls=True))
    if not removed.exceptAll(matched).isEmpty():
        raise ValueError(
            f"{table.folder.path} lacks trips of the replaced files; process it anew"
        )
    unmatched = joiner.match(removed_keys, "anti", match_nulls=True)
    trips = unmatched.union(
        matched.exceptAll(removed).union(added).hint("rebalance", "pickup_date")
    )
    table.swap_partitions(trips, change_id, including=metrics["dates"])
    logger.info(
        "Corrected files changed %d dates of %s",
        len(metrics["dates"]),
        table.folder.path,
    )


def reprocess_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrected files to the processed table, rewriting only the affected partitions.

    Returns row counts per date before and after. ``rows_added`` is the net change, so it can be
    negative, or zero for a date that was ``touched`` because a fare changed.
    """
    work_dir = new_work_folder(spark, "corrections")
    raw = raw_trips(spark, data_dir)
    landing = LandingTable(spark, f"{work_dir}/landing")
    table = ProcessedTable(spark, f"{work_dir}/processed")
    run_in_parallel(
        spark, lambda: landing.land(raw), lambda: table.overwrite(clean_trips(raw))
    )
    files_before = checkpoint(list_data_files(table))
    apply_corrections(landing, table, read_table(spark, data_dir, "reissued_trips"))
    return changes_by_date(files_before, list_data_files(table))
