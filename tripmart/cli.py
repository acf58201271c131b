"""Command-line interface: ``python -m tripmart COMMAND ...``. A failed job exits non-zero."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.catalog import QUERIES
from tripmart.functions.labels import CALENDAR_WEEKEND, BUSINESS_WEEKEND
from tripmart.ingest.copying import ingest_folder, ingest_folder_validated
from tripmart.ingest.inspection import validate_folder
from tripmart.ingest.landing import LandingTable
from tripmart.ingest.manifest import Manifest, reconcile
from tripmart.ingest.rows import FolderSource, ingest_rows
from tripmart.plans.retention import expire_trips
from tripmart.plans.run_log import RunLog
from tripmart.plans.storage import FileIngestion, Ingestion, RowIngestion, Storage
from tripmart.plans.whole_run import PipelineRun
from tripmart.processing.corrections import apply_corrections
from tripmart.processing.job import (
    MAX_ROWS_PER_FILE,
    ProcessedTable,
    ProcessOptions,
    process_folder,
)
from tripmart.processing.maintenance import compact
from tripmart.processing.sampling import SAMPLE_FRACTION
from tripmart.quality.balances import control_totals
from tripmart.session import create_session, local_settings
from tripmart.sources.files import list_files
from tripmart.sources.trip_folder import read_trip_folder
from tripmart.star.audit import audit_star
from tripmart.star.dimensions import MAX_KEY_BY_TYPE
from tripmart.star.revenue_mart import RevenueMart
from tripmart.star.schema import (
    FACT_PARTITIONS,
    DEFAULT_STAR_OPTIONS,
    StarOptions,
    StarSchema,
    build_star,
)
from tripmart.streaming import activity, tables
from tripmart.streaming.admission import FileIngestor
from tripmart.streaming.running import (
    arrival_times,
    run_available_now,
    start_polling_query,
    require_streamable_names,
    read_trip_stream,
)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

# Maps each streaming job name to its job function and a factory for its target table.
STREAM_JOBS = {
    "land": (tables.landing_job, lambda spark, path: path),
    "process": (tables.processing_job, ProcessedTable),
    "star": (tables.star_job, StarSchema),
    "dedupe": (tables.dedupe_job, tables.distinct_trips_table),
    "route": (tables.routing_job, tables.lanes_table),
    "hourly": (activity.hourly_totals_job, activity.hourly_totals_table),
    "zones": (activity.zone_activity_job, activity.zone_activity_table),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own Spark session."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    settings = local_settings(arguments.cores) if arguments.cores else {}
    with create_session(f"tripmart {arguments.name}", settings) as spark:
        execute(spark, arguments)


def execute(spark: SparkSession, arguments: Arguments) -> None:
    """Run a parsed command and write or print its result, if any."""
    result = arguments.command(spark, arguments)
    if result is None:
        return
    if arguments.output:
        result.write.parquet(
            arguments.output, mode="errorifexists", compression="snappy"
        )
    else:
        result.show(arguments.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "tripmart", description="Taxi trip analytics on Spark."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this many cores of this machine"
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    run_parser = add_command("run", _run, "source", "root")
    run_mode = run_parser.add_mutually_exclusive_group()
    run_mode.add_argument(
        "--validate", action="store_true", help="quarantine unusable files"
    )
    run_mode.add_argument(
        "--rows", action="store_true", help="land rows in a table, not files"
    )
    run_parser.add_argument(
        "--incremental", action="store_true", help="add new files without a rebuild"
    )
    _add_process_options(run_parser)
    _add_star_options(run_parser)

    add_command("init", _init, "root")

    ingest_mode = add_command(
        "ingest", _ingest, "source", "landing", "metadata"
    ).add_mutually_exclusive_group()
    ingest_mode.add_argument(
        "--quarantine", help="validate the files and put unusable ones here"
    )
    ingest_mode.add_argument(
        "--rows", action="store_true", help="land rows in a table, not files"
    )

    add_command("adopt", _adopt, "names", "metadata")
    reissue_parser = add_command("reissue", _reissue, "source", "landing")
    reissue_parser.add_argument(
        "--revision", type=int, required=True, help="greater is newer"
    )
    reissue_parser.add_argument(
        "--processed", help="also rewrite the changed dates of this table"
    )

    _add_process_options(add_command("process", _process, "raw", "processed"))
    _add_star_options(add_command("star", _star, "processed", "root"))
    add_command("publish", _publish, "root", "database")
    mart_parser = add_command("mart", _mart, "root", "zones")
    mart_parser.add_argument(
        "--database", help="also publish the tables in this lasting database"
    )
    expire_parser = add_command("expire", _expire, "root", "archive")
    expire_parser.add_argument(
        "--before", type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
    )

    compact_parser = add_command("compact", _compact, "processed")
    compact_parser.add_argument(
        "--dates", nargs="+", metavar="YYYY-MM-DD", help="only these dates"
    )
    compact_parser.add_argument(
        "--max-rows-per-file", type=int, help="instead of the table's own limit"
    )

    stream_parser = add_command("stream", _stream, "source", "target", "progress")
    stream_parser.add_argument("--job", choices=STREAM_JOBS, required=True)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_parser.add_argument("--max-files-per-batch", type=int)
    stream_parser.add_argument(
        "--trusted",
        action="store_true",
        help="read the files where they are, unchecked; they must have the usual column types",
    )

    _add_result_options(add_command("validate", _validate, "folder"))
    _add_result_options(add_command("status", _status, "source", "metadata"))
    _add_result_options(add_command("balance", _balance, "root"))
    _add_result_options(add_command("audit", _audit, "root"))
    _add_result_options(add_command("log", _log, "root"))
    _add_result_options(add_command("sql", _sql, "root", "statement"))
    query_parser = add_command("query", _query, "dataset")
    query_parser.add_argument(
        "query", choices=QUERIES, metavar="query", help=", ".join(sorted(QUERIES))
    )
    _add_result_options(query_parser)
    return parser


def _run(spark: SparkSession, arguments: Arguments) -> None:
    """Set up storage, ingest new files, process the trips and build the star schema."""
    if arguments.rows:
        ingestion: Ingestion = RowIngestion(FolderSource(spark, arguments.source))
    else:
        ingestion = FileIngestion(arguments.source, arguments.validate)
    storage = Storage(spark, arguments.root)
    options = _process_options(arguments), _star_options(arguments)
    PipelineRun(
        storage, ingestion, *options, incremental=arguments.incremental
    ).execute()


def _init(spark: SparkSession, arguments: Arguments) -> None:
    """Create the storage folders."""
    Storage(spark, arguments.root).create()


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest Parquet files that are not yet in the manifest."""
    target_dirs = (arguments.landing, arguments.metadata)
    if arguments.rows:
        ingest_rows(spark, FolderSource(spark, arguments.source), *target_dirs)
    elif arguments.quarantine:
        ingest_folder_validated(
            spark, arguments.source, *target_dirs, arguments.quarantine
        )
    else:
        ingest_folder(spark, arguments.source, *target_dirs)


def _adopt(spark: SparkSession, arguments: Arguments) -> None:
    """Add file names from a text file (one per line) to the manifest so ingestion skips them."""
    Manifest(spark, arguments.metadata).adopt(spark.read.text(arguments.names))


def _reissue(spark: SparkSession, arguments: Arguments) -> None:
    """Replace landed rows with the rows from corrected files of the same name."""
    corrected_df = read_trip_folder(spark, arguments.source)
    revisions_df = corrected_df.withColumn("revision", F.lit(arguments.revision))
    landing = LandingTable(spark, arguments.landing)
    if arguments.processed:
        apply_corrections(
            landing, ProcessedTable(spark, arguments.processed), revisions_df
        )
    else:
        landing.apply_revisions(revisions_df)


def _process(spark: SparkSession, arguments: Arguments) -> None:
    """Clean and enrich raw trips, and write them partitioned by date."""
    process_folder(
        spark, arguments.raw, arguments.processed, _process_options(arguments)
    )


def _star(spark: SparkSession, arguments: Arguments) -> None:
    """Build the two dimensions and the fact table from processed trips."""
    build_star(spark, arguments.processed, arguments.root, _star_options(arguments))


def _publish(spark: SparkSession, arguments: Arguments) -> None:
    """Register the star schema tables in a persistent catalog, such as a Hive metastore."""
    StarSchema(spark, arguments.root).publish_to(arguments.database)


def _mart(spark: SparkSession, arguments: Arguments) -> None:
    """Build the revenue mart from landed trips and a Parquet zone lookup table."""
    mart = RevenueMart(spark, arguments.root)
    trips = Storage(spark, arguments.root).landed_trips()
    mart.rebuild(trips, spark.read.parquet(arguments.zones))
    if arguments.database:
        mart.publish_to(arguments.database)


def _expire(spark: SparkSession, arguments: Arguments) -> None:
    """Move trips picked up before a date from the processed table and star schema to an archive."""
    expire_trips(Storage(spark, arguments.root), arguments.archive, arguments.before)


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact the small files in a processed table."""
    table = ProcessedTable(spark, arguments.processed)
    table.max_rows_per_file = arguments.max_rows_per_file or table.max_rows_per_file
    compact(table, arguments.dates)


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Stream new files from a source folder into a target table."""
    job, target_factory = STREAM_JOBS[arguments.job]
    if job is tables.routing_job:
        job = partial(job, list_files=partial(arrival_times, spark, arguments.source))
    max_files = arguments.max_files_per_batch
    if arguments.trusted:
        prepare_source = partial(require_streamable_names, spark, arguments.source)
        trips = read_trip_stream(spark, arguments.source, max_files_per_batch=max_files)
    else:
        ingestor = FileIngestor(spark, arguments.source, f"{arguments.progress}/gate")
        prepare_source = ingestor.admit
        trips = ingestor.stream(max_files)
    prepare_source()
    writer = job(trips, target_factory(spark, arguments.target))
    if not arguments.every:
        run_available_now(writer, arguments.progress)
        return
    interval_sql = (
        "SELECT unix_millis(timestamp_seconds(0) + CAST(? AS INTERVAL)) / 1000"
    )
    (interval_seconds,) = spark.sql(interval_sql, [arguments.every]).first()
    query = start_polling_query(writer, arguments.progress, arguments.every)
    try:
        while not query.awaitTermination(interval_seconds):
            prepare_source()
    finally:
        query.stop()


def _validate(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Report whether each file in a folder can be processed."""
    return validate_folder(spark, arguments.folder)


def _status(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Report which files are ingested, pending, ignored or missing, without ingesting any."""
    ingested_files = Manifest(spark, arguments.metadata).names()
    return reconcile(list_files(spark, arguments.source), ingested_files)


def _balance(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Reconcile monthly control totals across the landing, processed and star schema layers."""
    storage = Storage(spark, arguments.root)
    return control_totals(
        storage.landed_trips(),
        ProcessedTable(spark, storage.processed).read(),
        StarSchema(spark, storage.root).described_facts("pickup_datetime"),
    )


def _audit(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Check the fact table's foreign keys against the dimensions."""
    star = StarSchema(spark, arguments.root)
    return audit_star(star.facts(), star.times.read(), star.distances.read())


def _log(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Show the pipeline run log, newest first."""
    return (
        RunLog(Storage(spark, arguments.root))
        .read()
        .orderBy("record_no", ascending=False)
    )


def _sql(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run SQL over time_dimension, distance_dimension and fact_table."""
    StarSchema(spark, arguments.root).publish()
    return spark.sql(arguments.statement)


def _query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a built-in query on a dataset folder."""
    return QUERIES[arguments.query](spark, arguments.dataset)


def _add_process_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--sample",
        type=float,
        nargs="?",
        const=SAMPLE_FRACTION,
        default=1.0,
        metavar="FRACTION",
        help="process a random share of the rows, a tenth unless given",
    )
    parser.add_argument("--seed", type=int, help="makes the sample repeatable")
    parser.add_argument("--max-rows-per-file", type=int, default=MAX_ROWS_PER_FILE)
    parser.add_argument(
        "--regroup",
        action="store_true",
        help="shuffle by date before writing, for input files that each hold many dates",
    )


def _process_options(arguments: Arguments) -> ProcessOptions:
    return ProcessOptions(
        arguments.sample, arguments.seed, arguments.max_rows_per_file, arguments.regroup
    )


def _add_star_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--calendar-weekend",
        action="store_true",
        help="label Saturday and Sunday as the weekend, not Friday and Saturday",
    )
    parser.add_argument(
        "--partition-facts-by",
        choices=FACT_PARTITIONS,
        default=DEFAULT_STAR_OPTIONS.partition_facts_by,
    )
    parser.add_argument(
        "--key-type", choices=MAX_KEY_BY_TYPE, default=DEFAULT_STAR_OPTIONS.key_type
    )


def _star_options(arguments: Arguments) -> StarOptions:
    weekend_days = CALENDAR_WEEKEND if arguments.calendar_weekend else BUSINESS_WEEKEND
    return StarOptions(weekend_days, arguments.partition_facts_by, arguments.key_type)


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="store the result as Parquet in this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )
