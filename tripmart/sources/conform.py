"""Bring trips of any layout to declared column names and types."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tripmart.functions.times import parse_time
from tripmart.schemas import REQUIRED_COLUMNS


class MissingColumnsError(ValueError):
    """The input lacks a column without which no trip can be processed."""


def find_missing_columns(column_names: Iterable[str]) -> list[str]:
    """The required columns that are absent in any spelling, in alphabetical order."""
    return sorted(set(REQUIRED_COLUMNS) - {name.lower() for name in column_names})


def require_trip_columns(trips: DataFrame) -> None:
    """Raise ``MissingColumnsError`` unless all required columns are there."""
    if missing := find_missing_columns(trips.columns):
        raise MissingColumnsError(
            f"The trips lack required columns: {', '.join(missing)}"
        )


def conform_to_schema(
    rows: DataFrame, schema: StructType, *, keep_others: bool = False
) -> DataFrame:
    """Select the columns of ``schema``, matching names in any case.

    Absent columns and values that cannot be converted become null. With ``keep_others`` the
    columns that the schema does not name follow unchanged.
    """
    unclaimed = {field.name.lower(): field for field in rows.schema}
    changed = {}
    for wanted in schema:
        found = unclaimed.pop(wanted.name.lower(), None)
        if found is None or (found.name, found.dataType) != (
            wanted.name,
            wanted.dataType,
        ):
            changed[wanted.name] = _cast_column(found, wanted.dataType)
    kept = [*schema, *(unclaimed.values() if keep_others else ())]
    converted = rows.withColumns(changed) if changed else rows
    return converted.selectExpr(*[quote_identifier(field.name) for field in kept])


def quote_identifier(column_name: str) -> str:
    """A column name in a form that SQL takes literally, whatever characters it has."""
    return "`" + column_name.replace("`", "``") + "`"


def _cast_column(found: StructField | None, wanted: DataType) -> Column:
    if found is None:
        return F.lit(None).cast(wanted)
    values = F.col(quote_identifier(found.name))
    if isinstance(found.dataType, StringType) and isinstance(wanted, TimestampType):
        return parse_time(values)
    return values.try_cast(wanted)
