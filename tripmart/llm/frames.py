"""Shared Spark helpers for corpus operators: Arrow UDFs, model broadcasts and scratch tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.llm.texts import Texts
from tripmart.session import new_work_folder, ensure_shared_dir
from tripmart.sources.folders import Folder, StagingFolder, escape_glob

Built = TypeVar("Built")
Materializer = Callable[[DataFrame], DataFrame]

SLICE_BYTES = 1 << 20
ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(named(name).cast("string"), F.lit("")))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    spark.conf.set(
        ARROW_BATCH_CONF, spark.conf.get(ARROW_BATCH_CONF, str(ARROW_BATCH_BYTES))
    )


class OutputSchema:
    """The output schema of a Python UDF, in both Spark and Arrow formats."""

    def __init__(self, columns: str | StructType) -> None:
        self.spark = (
            StructType.fromDDL(columns) if isinstance(columns, str) else columns
        )
        self.arrow = to_arrow_schema(self.spark)

    def batch(self, **columns: Any) -> pa.RecordBatch:
        """Build a record batch from lists, NumPy arrays or Arrow arrays, cast to this schema."""
        arrays = [_as_array(columns[field.name], field.type) for field in self.arrow]
        return pa.RecordBatch.from_arrays(arrays, schema=self.arrow)

    def table(self, **columns: Any) -> pa.Table:
        """Build an Arrow table from the same inputs as ``batch``."""
        return pa.Table.from_batches([self.batch(**columns)])


def annotate(
    df: DataFrame,
    text_col: str,
    compute: Callable[[Texts], Mapping[str, Any]],
    columns: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``columns`` that ``compute`` derives from each text, without a shuffle.

    Only the text column is sent to Python, where it is processed in slices of about ``slice_bytes``.
    """
    schema = OutputSchema(columns)
    limit_arrow_batches(df.sparkSession)

    def annotate_batch(values: pa.Array) -> pa.Array:
        results = []
        for texts in Texts.of(values).slices(slice_bytes):
            results.append(schema.batch(**compute(texts)).to_struct_array())
            # Arrow's allocator would retain the slice's working memory, which NumPy cannot reuse.
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    annotate_udf = F.arrow_udf(annotate_batch, schema.spark).asNondeterministic()
    result_col = unique_column_name(df, "result")
    return (
        df.withColumn(result_col, annotate_udf(sanitize_text(text_col)))
        .withColumns({name: F.col(result_col)[name] for name in schema.spark.names})
        .drop(result_col)
    )


def broadcast_lazy_model(
    spark: SparkSession, build_model: Callable[[Any], Built], source: Any
) -> Callable[[], Built]:
    """Broadcast raw ``source`` data and return a getter that builds the model once per worker.

    The model outlives a task, so later tasks on the same Python worker reuse its caches.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_model() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build_model(cache["source"])
        return cache["built"]

    return get_model


def materialize_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table supports column pruning and has an accurate size estimate.
    """
    return _write_and_reload(df, new_work_folder(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize_to_parquet`` whose tables are discarded on exit."""
    folder = StagingFolder(Folder(spark, ensure_shared_dir(spark)))
    table_ids = count()
    try:
        yield lambda df: _write_and_reload(df, f"{folder.path}/{next(table_ids)}")
    finally:
        folder.discard()


def _as_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
