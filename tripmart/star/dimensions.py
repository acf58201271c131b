"""Dimensions: a trip column's distinct values with attributes and dense, ordered surrogate keys."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.labels import (
    BUSINESS_WEEKEND,
    day_type,
    distance_category,
    time_of_day,
)
from tripmart.operators.checkpoints import SizedTable, checkpoint_with_size
from tripmart.operators.joins import join_on, prefilter_by_keys
from tripmart.operators.ordering import number_rows
from tripmart.processing.cleaning import clean_trips
from tripmart.session import new_work_folder
from tripmart.sources.dataset import split_ingested_and_new_trips, raw_trips
from tripmart.sources.load_table import LOAD_NO, LoadTable

# Upper bound on the size of a dimension label.
LABEL_BYTES = 16
MAX_KEY_BY_TYPE = {"int": 2**31 - 1, "bigint": 2**63 - 1}


@dataclass(frozen=True)
class DimensionRows(SizedTable):
    """Dimension rows. If available, ``usage`` holds each value with its key and trip ``count``.

    Joins use ``usage`` to detect hot keys without an extra scan of the trips.
    """

    usage: DataFrame | None = None


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension derived from processed trips."""

    name: str
    value_column: str
    key_column: str
    attributes: Callable[[Column], dict[str, Column]]
    key_type: str = "int"

    def members(self, trips: DataFrame) -> DimensionRows:
        """Build one row per distinct value in ``trips``, with keys from 1 and null sorted first."""
        key_counts = self._numbered(trips.groupBy(self.value_column).count(), after=0)
        return DimensionRows(
            self._described(key_counts).frame, key_counts.rows, usage=key_counts.frame
        )

    def values(self, trips: DataFrame) -> DataFrame:
        """Return the distinct values in ``trips``. Map-side deduplication prevents shuffle skew."""
        return trips.select(self.value_column).distinct()

    def number(self, values: DataFrame, after: int) -> SizedTable:
        """Assign keys from ``after + 1`` to distinct values. Attributes are added post-shuffle."""
        return self._described(self._numbered(values, after))

    def keys(self, members: SizedTable) -> SizedTable:
        """Select only the value and surrogate key columns needed for key lookups."""
        return members.select(self.value_column, self.key_column)

    def _numbered(self, values: DataFrame, after: int) -> SizedTable:
        checkpointed = checkpoint_with_size(values)
        keyed_values = number_rows(
            checkpointed.frame,
            [self.value_column],
            self.key_column,
            start=after + 1,
            parts=checkpointed.parts,
        )
        if after + keyed_values.rows > MAX_KEY_BY_TYPE[self.key_type]:
            raise OverflowError(
                f"{self.name} has outgrown {self.key_type} keys; use bigint"
            )
        return keyed_values

    def _described(self, keyed_values: SizedTable) -> SizedTable:
        attributes = self.attributes(F.col(self.value_column))
        return keyed_values.select(
            self.value_column,
            *[attribute.alias(name) for name, attribute in attributes.items()],
            F.col(self.key_column).cast(self.key_type),
        )


def time_attributes(
    time: Column, weekend_days: Sequence[int] = BUSINESS_WEEKEND
) -> dict[str, Column]:
    """Return the time dimension attributes for a pickup time."""
    return {
        "pickup_date": F.to_date(time),
        "hour_of_day": F.hour(time),
        **calendar_attributes(time),
        "time_of_day": time_of_day(time),
        "day_type": day_type(time, weekend_days),
    }


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return the calendar attributes of a date or timestamp. ``day_of_week`` is 1 for Sunday."""
    return {"day_of_week": F.dayofweek(day), "month": F.month(day), "year": F.year(day)}


def distance_attributes(miles: Column) -> dict[str, Column]:
    """Return the distance dimension attributes for a trip distance."""
    return {"distance_category": distance_category(miles)}


TIME_DIMENSION = Dimension(
    "time_dimension", "pickup_datetime", "time_id", time_attributes
)
DATE_DIMENSION = Dimension(
    "date_dimension", "pickup_date", "date_id", calendar_attributes
)
DISTANCE_DIMENSION = Dimension(
    "distance_dimension", "trip_distance", "distance_id", distance_attributes
)


class StoredDimension:
    """A dimension table under ``root``. ``extend`` preserves keys; ``rebuild`` may change them."""

    def __init__(self, spark: SparkSession, root: str, dimension: Dimension) -> None:
        self.dimension = dimension
        self.table = LoadTable(spark, f"{root}/{dimension.name}")
        self._usage: DataFrame | None = None

    def is_stored(self) -> bool:
        """Return whether a completed build exists."""
        return self.table.ledger.last() is not None

    def build_id(self) -> str | None:
        """Return the ID of the rebuild that assigned the keys, or ``None`` if never rebuilt."""
        return (self.table.ledger.last() or {}).get("build_id")

    def read(self) -> DataFrame:
        """Read all dimension members with their attributes and keys."""
        return self.table.read().drop(LOAD_NO)

    def members(self) -> DimensionRows:
        """Return the stored rows, their count from the commit log and, after a rebuild, usage."""
        members = self.read()
        row_count = self.table.last_load()["total_rows"]
        label_count = sum(dtype == "string" for _, dtype in members.dtypes)
        return DimensionRows(
            members, row_count, row_count * label_count * LABEL_BYTES, self._usage
        )

    def rebuild(self, trips: DataFrame) -> None:
        """Rebuild the dimension from processed ``trips``, overwriting the stored table."""
        members = self.dimension.members(trips)
        self.table.write(
            members.frame, replace=True, notes={"build_id": uuid.uuid4().hex}
        )
        self._usage = members.usage

    def extend(
        self, trips: DataFrame, member_filter: Column | None = None
    ) -> DimensionRows:
        """Insert values missing from the dimension and return a key lookup covering all ``trips``.

        ``member_filter`` limits the scan of a large dimension to members the trips could match.
        """
        dimension, self._usage = self.dimension, None
        if not self.is_stored():
            members = dimension.members(trips)
            self.table.write(members.frame)
            return DimensionRows(
                dimension.keys(members).frame, members.rows, usage=members.usage
            )
        members = self.members()
        values = dimension.values(trips)
        existing_keys = dimension.keys(members)
        if not existing_keys.is_small:
            incoming_values = checkpoint_with_size(values)
            candidates = (
                members.frame
                if member_filter is None
                else members.frame.filter(member_filter)
            )
            existing_keys = checkpoint_with_size(
                prefilter_by_keys(candidates, incoming_values).select(
                    existing_keys.frame.columns
                )
            )
            values = incoming_values.frame
        new_values = join_on(
            values, existing_keys.frame, [dimension.value_column], "anti"
        )
        new_members = dimension.number(
            new_values, after=self.table.last_load()["rows_ever"]
        )
        if new_members.rows:
            self.table.write(new_members.frame, notes={"build_id": self.build_id()})
        return DimensionRows(
            existing_keys.frame.union(dimension.keys(new_members).frame),
            existing_keys.rows + new_members.rows,
        )


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct pickup time with its calendar attributes, labels and surrogate key.

    ``time_id`` is assigned in time order, starting at 1 with no gaps. Null sorts first.
    """
    return TIME_DIMENSION.members(clean_trips(raw_trips(spark, data_dir))).frame


def distance_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct trip distance with its category and surrogate key.

    ``distance_id`` is assigned in distance order, starting at 1 with no gaps. NaN sorts last.
    """
    return DISTANCE_DIMENSION.members(clean_trips(raw_trips(spark, data_dir))).frame


def time_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the time dimension of the ingested trips, then upsert and flag new pickup times.

    Members flagged ``is_new`` continue the key sequence, so existing keys are unchanged.
    """
    ingested_trips, new_trips = split_ingested_and_new_trips(spark, data_dir)
    time_dim = StoredDimension(spark, new_work_folder(spark, "star"), TIME_DIMENSION)
    time_dim.rebuild(clean_trips(ingested_trips))
    time_dim.extend(clean_trips(new_trips))
    return time_dim.table.read().withColumn("is_new", F.col(LOAD_NO) > 1).drop(LOAD_NO)
