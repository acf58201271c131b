"""The three additive measures shared by most reports. They can be safely re-aggregated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.schemas import DISTANCE, FARE

TOTAL_COLUMNS = ("trips", "total_fare", "total_miles")


def trip_totals() -> list[Column]:
    """Return aggregate expressions for trip count, total fare and total miles."""
    aggregates = (F.count("*"), F.sum(FARE), F.sum(DISTANCE))
    return [
        aggregate.alias(name)
        for name, aggregate in zip(TOTAL_COLUMNS, aggregates, strict=True)
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in columns]
