"""Merge trips delivered with different schemas into one table."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tripmart.functions.times import parse_time
from tripmart.ingest.inspection import report_unreadable
from tripmart.ingest.manifest import is_trip_file
from tripmart.schemas import (
    DISTANCE,
    FARE,
    TIME_COLUMNS,
    TRIP_HISTORY_SCHEMA,
    build_schema,
)
from tripmart.session import new_work_folder
from tripmart.sources.conform import conform_to_schema
from tripmart.sources.dataset import raw_trips, read_table
from tripmart.sources.parquet import write_and_read_back
from tripmart.sources.parquet_files import (
    DECODING_ERRORS,
    iter_validated_batches,
    describe_error,
    open_parquet,
)

logger = logging.getLogger(__name__)

UPLOADED_TRIPS_SCHEMA = build_schema(
    **dict.fromkeys(TIME_COLUMNS, TimestampType()),
    **dict.fromkeys(
        ("passenger_count", DISTANCE, FARE, "tip_amount", "airport_fee"), DoubleType()
    ),
)

# Small files are coalesced into batches of about this many rows before being returned to Spark.
BATCH_ROWS = 20_000


def decode_trip_files(
    files_df: DataFrame, schema: StructType = UPLOADED_TRIPS_SCHEMA
) -> DataFrame:
    """Decode a table of small Parquet files into the timestamp and numeric columns of ``schema``.

    Each row keeps its ``file_path``. A file that cannot be fully decoded produces a single row with
    the ``error`` and no data rows. String values are returned to Spark unparsed, so the same
    parsing rules apply as in the rest of the pipeline.
    """
    decoded_schema = build_schema(
        file_path=StringType(),
        error=StringType(),
        **{field.name: field.dataType for field in schema},
        **{_text_column_name(field.name): StringType() for field in schema},
    )
    arrow_schema = to_arrow_schema(decoded_schema)
    target_cols = schema.names

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in zip(*batch.columns, strict=True))
        decoded_batches = (
            decoded_batch
            for path, content in files
            for decoded_batch in _decode_file(
                path.as_py(), content.as_buffer(), target_cols, arrow_schema
            )
        )
        return _coalesce_batches(decoded_batches)

    df = files_df.select("file_path", "file_bytes").mapInArrow(decode, decoded_schema)
    return df.select(
        "file_path", *[_coalesce_with_parsed_text(field) for field in schema], "error"
    )


def union_with_schema(
    *dfs: DataFrame, schema: StructType = TRIP_HISTORY_SCHEMA
) -> DataFrame:
    """Conform DataFrames to ``schema`` and union them.

    Numeric types are widened, timestamp strings are parsed, and missing columns are null.
    """
    return reduce(
        lambda a, b: a.union(b), [conform_to_schema(df, schema) for df in dfs]
    )


def load_merged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded trip files as one table, reporting rows loaded and files skipped.

    The result has one row per trip in each readable file, with its ``file_path``. Columns are
    matched case-insensitively by name, and missing columns are null.
    """
    files_df = read_table(spark, data_dir, "upload_files").where(
        is_trip_file(F.col("file_path"))
    )
    decoded_df, loaded_count = report_unreadable(decode_trip_files(files_df))
    logger.info("Loaded %d rows from the uploads", loaded_count)
    return decoded_df.where(F.col("error").isNull()).drop("error")


def unify_trip_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write legacy and current trips to a single history table and return it.

    No rows are cleaned or dropped. Columns missing from a source schema are null for its trips.
    """
    history_df = union_with_schema(
        raw_trips(spark, data_dir), read_table(spark, data_dir, "legacy_trips")
    )
    return write_and_read_back(history_df, new_work_folder(spark, "trip-history"))


def _decode_file(
    path: str, content: pa.Buffer, target_cols: list[str], arrow_schema: pa.Schema
) -> list[pa.RecordBatch]:
    def build_batch(columns: dict[str, pa.Array], num_rows: int) -> pa.RecordBatch:
        columns["file_path"] = pa.repeat(path, num_rows)
        arrays = [
            columns[f.name] if f.name in columns else pa.nulls(num_rows, f.type)
            for f in arrow_schema
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    try:
        return [
            build_batch(
                dict(_matching_columns(batch, target_cols, arrow_schema)),
                batch.num_rows,
            )
            for batch in iter_validated_batches(open_parquet(pa.BufferReader(content)))
        ]
    except DECODING_ERRORS as error:
        return [build_batch({"error": pa.array([describe_error(error)])}, 1)]


def _matching_columns(
    batch: pa.RecordBatch, target_cols: list[str], arrow_schema: pa.Schema
) -> Iterator[tuple[str, pa.Array]]:
    for source_name, values in zip(batch.schema.names, batch.columns, strict=True):
        name = source_name.lower()
        if name not in target_cols:
            continue
        if pa.types.is_dictionary(values.type):
            values = values.dictionary_decode()
        target_type = arrow_schema.field(name).type
        if values.type in (pa.string(), pa.large_string(), pa.string_view()):
            yield _text_column_name(name), values.cast(pa.string())
        elif _type_category(values.type) == _type_category(target_type):
            yield name, values.cast(target_type, safe=False)


def _type_category(data_type: pa.DataType) -> str | None:
    if pa.types.is_timestamp(data_type) or pa.types.is_date(data_type):
        return "time"
    numeric_checks = (pa.types.is_integer, pa.types.is_floating, pa.types.is_decimal)
    return (
        "number"
        if any(is_numeric(data_type) for is_numeric in numeric_checks)
        else None
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _coalesce_with_parsed_text(field: StructField) -> Column:
    text = F.col(_text_column_name(field.name))
    is_timestamp = isinstance(field.dataType, TimestampType)
    parsed = parse_time(text) if is_timestamp else text.try_cast(field.dataType)
    return F.coalesce(field.name, parsed).alias(field.name)


def _text_column_name(name: str) -> str:
    return f"{name}_text"
