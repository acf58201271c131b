"""Apply Python functions to rows that each represent a large unit of work, such as a file or model."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_records(
    df: DataFrame, func: Callable[..., Iterable[dict[str, Any]]], schema: StructType
) -> DataFrame:
    """Flat-map ``func`` over the rows on the executors, passing columns as keyword arguments."""
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                result for record in batch.to_pylist() for result in func(**record)
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(process_batches, schema)
