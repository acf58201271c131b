"""Read datasets: directories with one ``NAME.parquet`` entry per table in ``DATASET_TABLES``.

Each entry is a file or a directory. Explicit schemas avoid a schema inference job, and timestamps
stored without a time zone are read as UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.schemas import DATASET_TABLES
from tripmart.session import configure_session
from tripmart.sources.folders import escape_glob


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table within a dataset."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table using its declared schema."""
    path = escape_glob(table_path(data_dir, table_name))
    return (
        configure_session(spark).read.schema(DATASET_TABLES[table_name]).parquet(path)
    )


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw trip records in a dataset."""
    return read_table(spark, data_dir, "raw_trips")


def split_ingested_and_new_trips(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split raw trips into (ingested, new) by whether their source file is in the manifest."""
    trips_df = raw_trips(spark, data_dir)
    manifest_df = read_table(spark, data_dir, "ingest_manifest").toDF("source_file")
    return trips_df.join(manifest_df, "source_file", "semi"), trips_df.join(
        manifest_df, "source_file", "anti"
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
