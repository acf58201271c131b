"""A second star schema for data that processing drops: zones, vendors, payments and all charges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.trips import is_accepted, pickup_date
from tripmart.operators.checkpoints import SizedTable, checkpoint_with_size
from tripmart.operators.joins import lookup
from tripmart.operators.ordering import number_rows
from tripmart.schemas import CHARGE_COLUMNS, PICKUP, RAW_TRIPS_SCHEMA, ROUTE
from tripmart.session import run_in_parallel, new_work_folder, configure_session
from tripmart.sources.conform import conform_to_schema
from tripmart.sources.dataset import raw_trips, read_table
from tripmart.sources.load_table import LOAD_NO, LoadTable, IncompleteTableError
from tripmart.star.publishing import require_persistent_catalog

ZONES = "zone_dimension"
PAYMENTS = "payment_dimension"
FACTS = "revenue_facts"
PAYMENT_COLUMNS = ("vendor_id", "rate_code", "payment_type")
ZONE_ROLES = ("pu", "do")
FACT_KEYS = ("pu_zone_key", "do_zone_key", "payment_key")


class RevenueMart:
    """The ``zone_dimension``, ``payment_dimension`` and ``revenue_facts`` tables under ``root``.

    Nulls and zones missing from the zone lookup get their own dimension rows, so no foreign key is
    null. Each table records its build ID, and the mart is only served if all three IDs match.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure_session(spark)
        self._tables = {
            name: LoadTable(spark, f"{root}/{name}")
            for name in (ZONES, PAYMENTS, FACTS)
        }

    def rebuild(self, raw_trips: DataFrame, zones: DataFrame) -> None:
        """Rebuild all three tables from ``zones`` and the accepted rows of ``raw_trips``."""
        trips = conform_to_schema(raw_trips, RAW_TRIPS_SCHEMA).filter(is_accepted())
        metadata = {"build_id": uuid.uuid4().hex}

        def write_dimension(name: str, members: SizedTable) -> SizedTable:
            self._tables[name].write(members.frame, replace=True, notes=metadata)
            return members

        zone_dim, payment_dim = run_in_parallel(
            self.spark,
            lambda: write_dimension(ZONES, _build_zone_dimension(trips, zones)),
            lambda: write_dimension(PAYMENTS, _build_payment_dimension(trips)),
        )
        facts = lookup(trips, payment_dim, PAYMENT_COLUMNS, match_nulls=True)
        for role in ZONE_ROLES:
            key_lookup = _alias_for_role(zone_dim, role, "location_id", "zone_key")
            facts = lookup(
                facts,
                key_lookup,
                [f"{role}_location_id"],
                match_nulls=True,
                skewed_like=trips,
            )
        facts = facts.select(
            PICKUP, *FACT_KEYS, *CHARGE_COLUMNS, "total_amount", pickup_date()
        )
        self._tables[FACTS].write(
            facts, partition_by=["pickup_date"], replace=True, notes=metadata
        )

    def read(self, name: str) -> DataFrame:
        """Read one of the mart's tables by name."""
        self._require_complete()
        return self._tables[name].read().drop(LOAD_NO)

    def described_facts(self) -> DataFrame:
        """Enrich the facts with pickup and dropoff location and district, and payment details."""
        facts = self.read(FACTS)
        zone_dim = checkpoint_with_size(self.read(ZONES))
        enriched = facts
        for role in ZONE_ROLES:
            zone_lookup = _alias_for_role(
                zone_dim, role, "zone_key", "location_id", "district"
            )
            enriched = lookup(
                enriched, zone_lookup, [f"{role}_zone_key"], skewed_like=facts
            )
        return lookup(
            enriched,
            checkpoint_with_size(self.read(PAYMENTS)),
            ["payment_key"],
            skewed_like=facts,
        )

    def publish(self) -> None:
        """Register the three tables as temporary views, replacing any existing ones."""
        for name in self._tables:
            self.read(name).createOrReplaceTempView(name)

    def publish_to(self, database: str) -> None:
        """Register the three tables as views in ``database``. Requires a persistent catalog."""
        require_persistent_catalog(self.spark, database)
        self._require_complete()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name, table in self._tables.items():
            table.create_view(f"{database}.{name}")

    def _require_complete(self) -> None:
        if len({table.last_load()["build_id"] for table in self._tables.values()}) > 1:
            raise IncompleteTableError(
                f"{self._tables[FACTS].folder.path} is out of date"
            )


def publish_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the revenue mart, and return the facts with their dimension attributes.

    Analysts can then break down every charge by zone, district, vendor, rate and payment type.
    """
    mart = RevenueMart(spark, new_work_folder(spark, "mart"))
    mart.rebuild(raw_trips(spark, data_dir), read_table(spark, data_dir, "taxi_zones"))
    mart.publish()
    zone_columns = [
        f"{role}_{column}"
        for role in ZONE_ROLES
        for column in ("location_id", "district")
    ]
    amount_columns = "fare_amount", "tip_amount", "total_amount"
    return mart.described_facts().select(
        PICKUP, *FACT_KEYS, *amount_columns, *zone_columns, *PAYMENT_COLUMNS
    )


def _build_zone_dimension(trips: DataFrame, zones: DataFrame) -> SizedTable:
    location_ids = trips.select(F.explode(F.array(*ROUTE)).alias("location_id"))
    zone_keys = number_rows(
        location_ids.union(zones.select("location_id")).distinct(),
        ["location_id"],
        "zone_key",
    )
    return checkpoint_with_size(zone_keys.frame.join(zones, "location_id", "left"))


def _build_payment_dimension(trips: DataFrame) -> SizedTable:
    return number_rows(
        trips.select(*PAYMENT_COLUMNS).distinct(), PAYMENT_COLUMNS, "payment_key"
    )


def _alias_for_role(zone_dim: SizedTable, role: str, *columns: str) -> SizedTable:
    return zone_dim.select(*(F.col(name).alias(f"{role}_{name}") for name in columns))
