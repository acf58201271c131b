"""The end-to-end pipeline: set up storage, ingest, process, and build the star schema."""

from __future__ import annotations

from functools import cached_property, partial, reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.ingest.copying import restore_uploads
from tripmart.ingest.manifest import Manifest
from tripmart.ingest.rows import TableSource
from tripmart.plans.run_log import PIPELINE_STAGE, RunLog
from tripmart.plans.storage import FileIngestion, Ingestion, RowIngestion, Storage
from tripmart.processing.cleaning import METER_READINGS_SCHEMA, clean_trips
from tripmart.processing.job import (
    DEFAULT_OPTIONS,
    ProcessedTable,
    ProcessOptions,
    ProcessReport,
    process_into,
)
from tripmart.quality.balances import control_totals
from tripmart.session import run_in_parallel, new_work_folder
from tripmart.sources.conform import conform_to_schema
from tripmart.sources.ledger import Record
from tripmart.star.facts import FACT_COLUMNS
from tripmart.star.schema import (
    DEFAULT_STAR_OPTIONS,
    StarOptions,
    StarSchema,
    read_processed,
)


class PipelineRun:
    """A single run of all pipeline stages, which exchange data only through persisted tables.

    By default, a run rebuilds the processed table and the star schema from all landed files. If the
    previous run was interrupted, its completed tables are reused unless files or options changed.

    An ``incremental`` run loads only the files landed since the last successful run, so its cost
    scales with the new data and existing keys never change. It falls back to a full rebuild when
    there is no valid baseline: the store is new or sampled, the options changed, a landed file was
    corrected, or a table was overwritten.
    """

    def __init__(
        self,
        storage: Storage,
        ingestion: Ingestion,
        processing: ProcessOptions = DEFAULT_OPTIONS,
        star: StarOptions = DEFAULT_STAR_OPTIONS,
        *,
        incremental: bool = False,
    ) -> None:
        self.storage = storage
        self.intake = ingestion
        self.processing = processing
        self.incremental = incremental
        self.manifest = Manifest(storage.spark, storage.metadata)
        self.processed = ProcessedTable(storage.spark, storage.processed, processing)
        self.star = StarSchema(storage.spark, storage.root, star)
        self.log = RunLog(storage)
        self._basis = f"{processing}, {star}, {storage.corrections()} corrections"
        self._landed: tuple[tuple[int, int], DataFrame] | None = None

    def execute(self) -> StarSchema:
        """Run the stages in order; raise ``StageFailedError`` at the first one that fails."""
        last_success, events_since_success = self.log.history()
        is_incremental = self.incremental and self._can_add_to(last_success)
        self.log.note(
            PIPELINE_STAGE, "started", "incremental" if is_incremental else "rebuild"
        )
        self.log.run_stage("storage", self.storage.create)
        ingest_result = self.log.run_stage(
            "ingest", partial(self.intake.ingest, self.storage)
        )
        if is_incremental:
            self.log.run_stage(
                "add", partial(self.add_files, last_success["ingest_run"])
            )
        else:
            self._rebuild(
                f"{ingest_result.total_files} files, {self._basis}",
                events_since_success,
            )
        self.processed.mark(self._seal(ingest_result.run_no))
        self.log.note(PIPELINE_STAGE, "succeeded", ingest_run=ingest_result.run_no)
        return self.star

    def landed_trips(self) -> DataFrame:
        """Return all landed rows, refreshing the file listing only after an ingest or correction."""
        version = self.manifest.run_count(), self.storage.corrections()
        if self._landed is None or self._landed[0] != version:
            self._landed = version, self.storage.landed_trips()
        return self._landed[1]

    def process(self) -> ProcessReport:
        """Overwrite the processed table with the cleaned trips from all landed files."""
        return process_into(
            self.landed_trips(), self.storage.processed, self.processing
        )

    @cached_property
    def processed_trips(self) -> DataFrame:
        """The completed processed table. The dimension and fact stages share its file listing."""
        return read_processed(self.storage.spark, self.storage.processed)

    def build_dimensions(self) -> None:
        """Rebuild both dimension tables."""
        self.star.rebuild_dimensions(self.processed_trips)

    def build_facts(self) -> None:
        """Rebuild the fact table using keys from the persisted dimensions."""
        self.star.rebuild_facts(self.processed_trips, from_scan=True)

    def add_files(self, after_run: int) -> None:
        """Idempotently load ingest runs after ``after_run`` into the processed table and star schema."""
        for run_no, file_names in self.manifest.landed_after(after_run):
            raw_df = self.storage.landed_trips(file_names)
            trips_df = clean_trips(conform_to_schema(raw_df, METER_READINGS_SCHEMA))
            batch_id = f"ingest run {run_no}"
            run_in_parallel(
                self.storage.spark,
                partial(self.processed.append, trips_df, batch_id),
                partial(self.star.load, trips_df, batch_id),
            )

    def table_sizes(self) -> DataFrame:
        """Return the ``row_count`` of each persisted table, computed from its files."""
        tables = {
            "manifest": self.manifest.names(),
            "raw": self.landed_trips(),
            "processed": self.processed.read(),
            "time_dimension": self.star.times.read(),
            "distance_dimension": self.star.distances.read(),
            "fact_table": self.star.facts(),
        }
        count_dfs = [
            df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
            for name, df in tables.items()
        ]
        return reduce(lambda a, b: a.union(b), count_dfs)

    def control_totals(self) -> DataFrame:
        """Reconcile the landed trips, the processed table and the fact table by month."""
        facts_df = self.star.described_facts("pickup_datetime")
        return control_totals(self.landed_trips(), self.processed.read(), facts_df)

    def _seal(self, ingest_run: int) -> str:
        """Return the completion marker that a successful run writes to the processed table.

        Overwriting the processed table or the star schema invalidates the marker.
        """
        return f"through ingest run {ingest_run}, {self._basis}, star {self.star.build_ids()}"

    def _can_add_to(self, last_success: Record | None) -> bool:
        return (
            last_success is not None
            and self.processing.fraction == 1
            and self.star.is_complete()
            and self.processed.has_applied(self._seal(last_success["ingest_run"]))
        )

    def _rebuild(self, inputs: str, events_since_success: list[Record]) -> None:
        """Rebuild, resuming from the first stage the previous run did not complete for ``inputs``."""
        last_run_events = takewhile(
            lambda event: event["outcome"] != "started", events_since_success
        )
        completed_stages = {
            event["stage"] for event in last_run_events if event.get("inputs") == inputs
        }
        can_skip = True
        for stage, func, output_exists in (
            ("process", self.process, self.processed.is_finished),
            ("dimensions", self.build_dimensions, self.star.has_dimensions),
            ("facts", self.build_facts, self.star.is_complete),
        ):
            can_skip = can_skip and stage in completed_stages and output_exists()
            if can_skip:
                self.log.note(stage, "kept", inputs=inputs)
            else:
                self.log.run_stage(stage, func, inputs=inputs)


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star schema in a new store from a dataset's daily files and return the fact table.

    All stages run as one ``PipelineRun``, without sampling, and write a manifest and a run log.
    """
    storage = Storage(spark, new_work_folder(spark, "store"))
    star = PipelineRun(
        storage, RowIngestion(TableSource.of_dataset(spark, data_dir))
    ).execute()
    return star.facts().select(*FACT_COLUMNS)


def run_incrementally(
    spark: SparkSession, data_dir: str, built_on: str = "2024-02-01"
) -> DataFrame:
    """Build a store from files received before ``built_on``, then load the rest incrementally.

    Return control totals per pickup month: the row count at each stage and whether they reconcile.
    """
    storage = Storage(spark, new_work_folder(spark, "store"))
    source = TableSource.of_dataset(spark, data_dir)
    PipelineRun(storage, RowIngestion(source.before(built_on))).execute()
    incremental_run = PipelineRun(storage, RowIngestion(source), incremental=True)
    incremental_run.execute()
    return incremental_run.control_totals()


def run_on_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and reconcile a star schema from uploads that may be corrupt or have schema drift.

    Files are validated and copied, and the landed files are read as one table. Each task reads
    small uploads spanning many dates, so trips are repartitioned by date to write fewer files.
    Return control totals per pickup month: the row count at each stage and whether they reconcile.
    """
    work_dir = new_work_folder(spark, "store")
    restore_uploads(spark, data_dir, f"{work_dir}/source")
    ingestion = FileIngestion(f"{work_dir}/source", validate=True)
    run = PipelineRun(
        Storage(spark, f"{work_dir}/store"), ingestion, ProcessOptions(regroup=True)
    )
    run.execute()
    return run.control_totals()
