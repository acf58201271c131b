"""Persisted star schema with full rebuilds, incremental loads and SQL access."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.labels import BUSINESS_WEEKEND
from tripmart.functions.times import month_start
from tripmart.operators.checkpoints import checkpoint_with_metrics, checkpoint_with_size
from tripmart.operators.joins import lookup
from tripmart.processing.cleaning import clean_trips
from tripmart.processing.job import ProcessedTable
from tripmart.session import run_in_parallel, new_work_folder, configure_session
from tripmart.sources.dataset import split_ingested_and_new_trips, raw_trips
from tripmart.sources.load_table import LOAD_NO, LoadTable, IncompleteTableError
from tripmart.sources.parquet import repartition_for_write, open_files
from tripmart.star.dimensions import (
    DISTANCE_DIMENSION,
    TIME_DIMENSION,
    StoredDimension,
    time_attributes,
)
from tripmart.star.facts import (
    FACT_COLUMNS,
    MEASURES,
    with_dimension_keys,
    with_trip_ids,
)
from tripmart.star.publishing import require_persistent_catalog

logger = logging.getLogger(__name__)

# ``time_id`` creates one partition per distinct pickup time, so use it only for small tables.
FACT_PARTITIONS = ("pickup_month", "pickup_date", "time_id")

# Pre-aggregate facts before each join to avoid skew from frequent time or distance keys.
MONTHLY_REVENUE_SQL = """
    WITH by_keys AS (
        SELECT time_id, distance_id,
               count(*) AS trips, sum(fare_amount) AS fare, sum(trip_distance) AS miles
        FROM fact_table
        WHERE trip_distance < double('infinity') AND fare_amount < double('infinity')
        GROUP BY ALL
    ),
    by_month AS (
        SELECT year, month, day_type, distance_id,
               sum(trips) AS trips, sum(fare) AS fare, sum(miles) AS miles
        FROM by_keys JOIN time_dimension USING (time_id)
        GROUP BY ALL
    )
    SELECT year, month, day_type, distance_category,
           sum(trips) AS trips, sum(fare) AS total_fare, sum(miles) AS total_miles
    FROM by_month JOIN distance_dimension USING (distance_id)
    GROUP BY ALL
"""


@dataclass(frozen=True)
class StarOptions:
    """Star schema settings that stay fixed between full rebuilds."""

    weekend_days: Sequence[int] = BUSINESS_WEEKEND
    partition_facts_by: str = "pickup_month"
    key_type: str = "int"

    def __post_init__(self) -> None:
        if self.partition_facts_by not in FACT_PARTITIONS:
            raise ValueError(
                f"Facts can be partitioned by one of {', '.join(FACT_PARTITIONS)}"
            )


DEFAULT_STAR_OPTIONS = StarOptions()


class StarSchema:
    """``time_dimension``, ``distance_dimension`` and ``fact_table`` below one folder.

    Facts remember which build of the dimensions gave them their keys. A star whose rebuild stopped
    halfway is therefore refused, rather than served with keys that mean something else.

    Without ``options``, those that the stored star was built with apply.
    """

    def __init__(
        self, spark: SparkSession, root: str, options: StarOptions | None = None
    ) -> None:
        self.spark = configure_session(spark)
        self._facts = LoadTable(spark, f"{root}/fact_table")
        if options is None:
            options = StarOptions(
                **(self._facts.ledger.last() or {}).get("options", {})
            )
        self.options = options
        attributes = partial(time_attributes, weekend_days=options.weekend_days)
        time_dim = replace(
            TIME_DIMENSION, attributes=attributes, key_type=options.key_type
        )
        distance_dim = replace(DISTANCE_DIMENSION, key_type=options.key_type)
        self.times = StoredDimension(spark, root, time_dim)
        self.distances = StoredDimension(spark, root, distance_dim)

    def rebuild(self, trips: DataFrame, *, from_scan: bool = False) -> None:
        """Rebuild all three tables from the processed ``trips``."""
        self.rebuild_dimensions(trips)
        self.rebuild_facts(trips, from_scan=from_scan)

    def rebuild_dimensions(self, trips: DataFrame) -> None:
        """Rebuild both dimensions. The schema is incomplete until the facts are also rebuilt."""
        run_in_parallel(
            self.spark,
            lambda: self.times.rebuild(trips),
            lambda: self.distances.rebuild(trips),
        )

    def rebuild_facts(self, trips: DataFrame, *, from_scan: bool = False) -> None:
        """Rebuild the fact table using surrogate keys from the stored dimensions.

        Set ``from_scan`` when ``trips`` comes directly from a table scan, so that rows can be
        distributed more evenly.
        """
        members = self.times.members(), self.distances.members()
        keyed_trips = with_dimension_keys(trips, *members, from_scan=from_scan)
        self._write_facts(keyed_trips, members[0].frame, first_id=0, delivery=None)

    def load(self, trips: DataFrame, delivery: str) -> None:
        """Incrementally load processed trips, adding new dimension members and appending facts.

        Idempotent per ``delivery``. Retrying an interrupted load reuses any members already added.
        """
        if self._facts.ledger.find(delivery):
            return
        last_commit = self._facts.ledger.last()
        if last_commit or any(self.build_ids()):
            self._require_complete()
        trips, metrics = checkpoint_with_metrics(
            trips.select("pickup_datetime", "pickup_date", *MEASURES),
            days=F.collect_set(F.unix_date("pickup_date")),
        )
        times, distances = run_in_parallel(
            self.spark,
            lambda: self.times.extend(trips, _build_date_filter(metrics["days"])),
            lambda: self.distances.extend(trips),
        )
        first_id = last_commit["next_trip_id"] if last_commit else 0
        self._write_facts(
            with_dimension_keys(trips, times, distances), trips, first_id, delivery
        )

    def expire(self, cutoff: date) -> None:
        """Delete facts and time dimension members with a pickup date before ``cutoff``.

        Keys are never changed or reused. Members are deleted last so a retry finds the same keys.
        """
        self._require_complete()
        for table in (self._facts, self.times.table):
            table.recover()
        partition_col = self.options.partition_facts_by
        is_expired = F.col("pickup_date") < cutoff
        expired_keys = checkpoint_with_size(
            self.times.read().filter(is_expired).select("time_id")
        )
        predicate = (
            F.lit(True) if partition_col == "time_id" else F.col(partition_col) < cutoff
        )
        self._facts.remove(expired_keys, predicate, [partition_col])
        self.times.table.remove(expired_keys, F.lit(True))

    def has_dimensions(self) -> bool:
        """Return whether both dimensions are fully written."""
        return self.times.is_stored() and self.distances.is_stored()

    def build_ids(self) -> list[str | None]:
        """Return the ID of the build that generated each dimension's keys."""
        return [self.times.build_id(), self.distances.build_id()]

    def is_complete(self) -> bool:
        """Return whether all three tables are fully written and their build IDs match."""
        commit = self._facts.ledger.last()
        return (
            bool(commit)
            and self.has_dimensions()
            and commit["build_ids"] == self.build_ids()
        )

    def facts(self) -> DataFrame:
        """Return all facts, including the partition column and ``load_no``."""
        self._require_complete()
        return self._facts.read().select(*self._fact_columns(), LOAD_NO)

    def described_facts(self, *attributes: str) -> DataFrame:
        """Return all facts enriched with the requested dimension attributes."""
        enriched = facts = self.facts()
        for dim in (self.times, self.distances):
            members, join_key = dim.members(), dim.dimension.key_column
            if attribute_cols := [
                name for name in attributes if name in members.frame.columns
            ]:
                enriched = lookup(
                    enriched,
                    members.select(join_key, *attribute_cols),
                    [join_key],
                    unique=True,
                    key_counts=members.usage,
                    skewed_like=facts,
                    from_scan=True,
                )
        return enriched

    def publish(self) -> None:
        """Register all three tables as temporary views, replacing any existing ones."""
        self.facts().createOrReplaceTempView("fact_table")
        for dim in (self.times, self.distances):
            dim.read().createOrReplaceTempView(dim.dimension.name)

    def publish_to(self, database: str) -> None:
        """Register all three tables as persistent views. Raise if the catalog is in-memory."""
        require_persistent_catalog(self.spark, database)
        self.create_views(database)

    def create_views(self, database: str) -> None:
        """Create views of all three tables, visible to every user of the session's catalog.

        The views reference the stored files, so no data is copied and dropping a view deletes none.
        They reflect the current snapshot, so republish after each load.
        """
        self._require_complete()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        self._facts.create_view(f"{database}.fact_table")
        for dim in (self.times, self.distances):
            dim.table.create_view(f"{database}.{dim.dimension.name}")

    def _write_facts(
        self,
        keyed_trips: DataFrame,
        dates: DataFrame,
        first_id: int,
        delivery: str | None,
    ) -> None:
        """Write facts. ``dates`` is a cheap-to-read source of the same ``pickup_date`` values."""
        partition = self.options.partition_facts_by
        month = month_start(F.col("pickup_date"))
        df = keyed_trips.withColumn("pickup_month", month)
        months = dates.select(month).distinct()
        # Monthly partitions need no shuffle as long as each task can keep a writer open per month.
        if partition != "pickup_month" or months.count() >= open_files(self.spark):
            df = repartition_for_write(df, partition)
        facts = with_trip_ids(df, first_id)
        commit = self._facts.write(
            facts.select(*self._fact_columns()),
            partition_by=[partition],
            replace=delivery is None,
            name=delivery,
            notes={"build_ids": self.build_ids(), "options": asdict(self.options)},
            metrics={"next_trip_id": F.coalesce(F.max("trip_id") + 1, F.lit(first_id))},
        )
        logger.info("Stored %d facts in %s", commit["rows"], self._facts.folder.path)

    def _fact_columns(self) -> list[str]:
        return list(dict.fromkeys([*FACT_COLUMNS, self.options.partition_facts_by]))

    def _require_complete(self) -> None:
        if not self.is_complete():
            raise IncompleteTableError(
                f"{self._facts.folder.path} is unfinished or out of date"
            )


def build_star(
    spark: SparkSession,
    processed_dir: str,
    root: str,
    options: StarOptions = DEFAULT_STAR_OPTIONS,
) -> StarSchema:
    """Rebuild the star schema under ``root`` from the table at ``processed_dir``."""
    star = StarSchema(spark, root, options)
    star.rebuild(read_processed(spark, processed_dir), from_scan=True)
    return star


def read_processed(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Read the processed table and log its schema. Raise if the table is incomplete."""
    table = ProcessedTable(spark, processed_dir)
    if not table.is_finished():
        raise IncompleteTableError(
            f"There is no finished processed table at {processed_dir}"
        )
    trips = table.read()
    logger.info("Schema of %s:\n%s", processed_dir, trips.schema.treeString())
    return trips


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write processed trips, build the star schema and return facts with dimension attributes.

    The result is read back from the three stored tables and joined on their surrogate keys.
    """
    root = new_work_folder(spark, "star")
    ProcessedTable(spark, f"{root}/processed").overwrite(
        clean_trips(raw_trips(spark, data_dir))
    )
    attributes = ("pickup_datetime", "time_of_day", "day_type", "distance_category")
    facts = build_star(spark, f"{root}/processed", root).described_facts(*attributes)
    return facts.select(*FACT_COLUMNS, *attributes)


def star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from ingested trips, incrementally load new trips and return the facts.

    ``load_no`` identifies the load that added each fact. Existing facts and keys are unchanged.
    """
    ingested_trips, new_trips = split_ingested_and_new_trips(spark, data_dir)
    star = StarSchema(spark, new_work_folder(spark, "star"))
    star.rebuild(clean_trips(ingested_trips))
    star.load(clean_trips(new_trips), "files not in the manifest")
    return star.facts().select(
        "time_id", "distance_id", "trip_distance", "fare_amount", LOAD_NO, "trip_id"
    )


def star_sql_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, register its temporary views and run the monthly revenue query.

    Returns one row per month, day type and distance category, excluding facts with a null pickup
    time or non-finite amounts.
    """
    star = StarSchema(spark, new_work_folder(spark, "star"))
    star.rebuild(clean_trips(raw_trips(spark, data_dir)))
    star.publish()
    return spark.sql(MONTHLY_REVENUE_SQL)


def _build_date_filter(epoch_days: Sequence[int]) -> Column:
    """Build a predicate matching members whose ``pickup_date`` is null or in ``epoch_days``.

    Members are stored in date order, so predicate pushdown can skip the remaining data.
    """
    dates = ", ".join(f"date_from_unix_date({day})" for day in epoch_days)
    return F.col("pickup_date").isNull() | F.expr(f"pickup_date IN ({dates or 'NULL'})")
