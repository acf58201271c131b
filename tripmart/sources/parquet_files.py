"""Validate and inspect individual, possibly corrupt Parquet files inside Spark tasks."""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_type

from tripmart.sources.conform import find_missing_columns

# Arrow raises OSError for corrupt pages and ValueError for undecodable names.
DECODING_ERRORS = (pa.ArrowException, OSError, ValueError)

# Spark SQL types for unsigned Parquet integers, keyed by bit width.
UNSIGNED_TYPES = {8: "smallint", 16: "int", 32: "bigint", 64: "decimal(20,0)"}

# Sentinel for nanosecond timestamps, which pandas writes by default and Spark has no type for.
NANOSECONDS = "nanoseconds"


@dataclass(frozen=True)
class FileValidationResult:
    """The result of a full file scan: the row count and missing columns, or the read error."""

    row_count: int | None = None
    missing_columns: str | None = None
    error: str | None = None


def open_parquet(source: pa.NativeFile) -> pq.ParquetFile:
    """Open a Parquet file, reading only its footer."""
    return pq.ParquetFile(
        source, coerce_int96_timestamp_unit="us", page_checksum_verification=True
    )


def iter_validated_batches(parquet_file: pq.ParquetFile) -> Iterator[pa.RecordBatch]:
    """Yield fully validated record batches, then check the row count against the footer."""
    row_count = 0
    for batch in parquet_file.iter_batches(use_threads=False):
        batch.validate(full=True)
        row_count += batch.num_rows
        yield batch
    if row_count != parquet_file.metadata.num_rows:
        raise ValueError(
            f"The footer declares {parquet_file.metadata.num_rows} rows but {row_count} are there"
        )


def validate_file(source: pa.NativeFile) -> FileValidationResult:
    """Validate a file with a full scan, since a row count alone would only read the footer.

    Storage and memory errors do not indicate corruption, so they are re-raised for a retry.
    """
    tracked_file = _ErrorTrackingFile(source)
    try:
        parquet_file = open_parquet(pa.PythonFile(tracked_file, "r"))
        row_count = sum(
            batch.num_rows for batch in iter_validated_batches(parquet_file)
        )
        return FileValidationResult(
            row_count, ",".join(find_missing_columns(parquet_file.schema_arrow.names))
        )
    except DECODING_ERRORS as error:
        if tracked_file.failure or isinstance(error, MemoryError):
            raise tracked_file.failure or error from None
        return FileValidationResult(error=describe_error(error))


class _ErrorTrackingFile(io.RawIOBase):
    """Records storage errors in ``failure``, since Arrow reports them the same way as corruption.

    A corrupt footer can contain arbitrary offsets, so reads are clamped to the file's bounds.
    """

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._size = source.size()
        self._position = 0
        self.failure: Exception | None = None

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self._size)[whence]
        return self._position

    def read(self, size: int = -1) -> bytes:
        if not 0 <= self._position < self._size:
            return b""
        remaining = self._size - self._position
        try:
            content = self._source.read_at(
                remaining if size < 0 else min(size, remaining), self._position
            )
        except Exception as error:
            self.failure = error
            raise
        self._position += len(content)
        return content


def describe_error(error: Exception) -> str:
    """Format an exception as a single line of printable text."""
    printable = "".join(char if char.isprintable() else " " for char in str(error))
    return " ".join([f"{type(error).__name__}:", *printable.split()])


def column_types(parquet_file: pq.ParquetFile) -> dict[str, str]:
    """Map lowercase column names to SQL types or ``NANOSECONDS``, skipping null-typed columns."""

    def get_type_name(arrow_type: pa.DataType) -> str:
        is_nanos = pa.types.is_timestamp(arrow_type) and arrow_type.unit == "ns"
        return NANOSECONDS if is_nanos else sql_type(arrow_type)

    fields = [field for field in parquet_file.schema_arrow if field.type != pa.null()]
    return {field.name.lower(): get_type_name(field.type) for field in fields}


def sql_type(arrow_type: pa.DataType) -> str:
    """Return the Spark SQL name of an Arrow type, mapping all timestamp types to ``timestamp``."""
    if pa.types.is_timestamp(arrow_type):
        return "timestamp"
    if pa.types.is_unsigned_integer(arrow_type):
        return UNSIGNED_TYPES[arrow_type.bit_width]
    try:
        return from_arrow_type(arrow_type).simpleString().lower()
    except TypeError:
        return str(arrow_type)
