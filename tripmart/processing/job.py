"""Process raw trip files into a single table partitioned by pickup date."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.processing.cleaning import clean_trips
from tripmart.processing.sampling import SAMPLE_FRACTION, random_sample
from tripmart.schemas import PROCESSED_TRIPS_SCHEMA, REQUIRED_COLUMNS
from tripmart.session import run_in_parallel, new_work_folder, configure_session
from tripmart.sources.dataset import raw_trips, table_path
from tripmart.sources.folders import Folder
from tripmart.sources.partitioned_table import PartitionedTable
from tripmart.sources.trip_folder import read_trip_folder

logger = logging.getLogger(__name__)

MAX_ROWS_PER_FILE = 10_000
OPTIONS_FILE = "_options.json"


@dataclass(frozen=True)
class ProcessOptions:
    """Sampling and file layout options for the processed table.

    Daily files are written without a shuffle, unless a task would hold many trips spanning too many
    dates. Set ``regroup`` when each input file spans many dates.
    """

    fraction: float = 1.0
    seed: int | None = None
    max_rows_per_file: int = MAX_ROWS_PER_FILE
    regroup: bool = False

    def trips_of(self, raw: DataFrame) -> DataFrame:
        """Sample ``raw`` and return the cleaned trips."""
        return clean_trips(random_sample(raw, self.fraction, self.seed))


DEFAULT_OPTIONS = ProcessOptions()


class ProcessedTable(PartitionedTable):
    """Cleaned trips stored as Snappy-compressed Parquet, partitioned by ``pickup_date``.

    If ``options`` is omitted, the options saved with the existing table are used.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: ProcessOptions | None = None
    ) -> None:
        folder = Folder(configure_session(spark), path)
        if options is None and folder.has(OPTIONS_FILE):
            options = ProcessOptions(**json.loads(folder.read_text(OPTIONS_FILE)))
        self.options = options or DEFAULT_OPTIONS
        super().__init__(
            spark,
            path,
            PROCESSED_TRIPS_SCHEMA,
            "pickup_date",
            max_rows_per_file=self.options.max_rows_per_file,
            clustered=not self.options.regroup,
        )

    def overwrite(self, df: DataFrame, *, regroup: bool | None = None) -> int:
        """Overwrite the whole table and save its options alongside the data."""
        rows_written = super().overwrite(df, regroup=regroup)
        self.folder.write_text(OPTIONS_FILE, json.dumps(asdict(self.options)))
        return rows_written

    def between(self, start: date, end: date) -> DataFrame:
        """Read trips in an inclusive date range, without listing files in other partitions."""
        days = (start + timedelta(offset) for offset in range((end - start).days + 1))
        return self.read(map(date.isoformat, days)).filter(
            F.col("pickup_date").between(start, end)
        )


@dataclass(frozen=True)
class ProcessReport:
    """Input and output row counts for a processing run."""

    loaded_rows: int
    processed_rows: int


def process_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: ProcessOptions = DEFAULT_OPTIONS,
) -> ProcessReport:
    """Overwrite the processed table with cleaned trips from a folder of Parquet files."""
    return process_into(read_trip_folder(spark, input_dir), output_dir, options)


def process_into(
    raw: DataFrame, output_dir: str, options: ProcessOptions = DEFAULT_OPTIONS
) -> ProcessReport:
    """Clean the ``raw`` trips and overwrite the processed table with the result.

    Input rows are counted by an observation in the write tasks. Upstream of a shuffle, a retried
    task would double-count its rows, so regrouped writes take the count from the Parquet footers.
    """
    spark = raw.sparkSession
    table = ProcessedTable(spark, output_dir, options)
    trips = options.trips_of(raw)
    if table.regroups(trips):
        write = partial(table.overwrite, trips, regroup=True)
        report = ProcessReport(*run_in_parallel(spark, raw.count, write))
    else:
        observation = Observation()
        observed_raw = raw.observe(observation, F.count("*").alias("rows"))
        rows_written = table.overwrite(options.trips_of(observed_raw), regroup=False)
        report = ProcessReport(
            observation.get["rows"] if rows_written else raw.count(), rows_written
        )
    logger.info("Processed trips into %s: %s", output_dir, report)
    return report


def process_trips(
    spark: SparkSession, data_dir: str, options: ProcessOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Clean and enrich the raw trips, write them partitioned by date, and return the table.

    The table follows ``PROCESSED_TRIPS_SCHEMA``, with a row per accepted trip, duplicates included.
    """
    output_dir = new_work_folder(spark, "processed")
    process_folder(spark, table_path(data_dir, "raw_trips"), output_dir, options)
    return ProcessedTable(spark, output_dir).read()


def process_trips_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a 10% random sample of the raw trips and return the stored table.

    Produces a small table with the same schema for experimentation. Each call takes a new sample.
    """
    return process_trips(spark, data_dir, ProcessOptions(fraction=SAMPLE_FRACTION))


def read_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 12, 29),
    end: date = date(2024, 1, 4),
) -> DataFrame:
    """Write all trips partitioned by date, then read only the partitions in a date range.

    Both ``start`` and ``end`` are inclusive. Trips are partitioned by pickup date, regardless of
    when they were delivered.
    """
    table = ProcessedTable(spark, new_work_folder(spark, "processed"))
    table.overwrite(clean_trips(raw_trips(spark, data_dir)))
    return table.between(start, end).select("pickup_date", *REQUIRED_COLUMNS)
