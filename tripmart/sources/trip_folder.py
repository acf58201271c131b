"""Read Parquet trip files into one DataFrame despite drift in column presence, case or type.

Rows are read with Spark's native Parquet scan, and the result has the union of all columns. Known
trip columns get their canonical name and type. ``source_file`` is set to the file name, overriding
any value stored in the file. A missing directory or a corrupt file raises an error.

Spark reports a type conflict only after every task attempt has read all its footers. Set
``drifting`` to compare the files' column types up front, which requires a file system that
Arrow supports.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tripmart.operators.checkpoints import checkpoint, checkpoint_with_size
from tripmart.operators.joins import lookup
from tripmart.operators.records import map_records
from tripmart.schemas import RAW_TRIPS_SCHEMA, build_schema
from tripmart.session import new_work_folder, configure_session
from tripmart.sources.conform import conform_to_schema, quote_identifier
from tripmart.sources.files import FileStore, parallelize_file_names, plain_name
from tripmart.sources.folders import Folder, escape_glob
from tripmart.sources.parquet_files import (
    DECODING_ERRORS,
    NANOSECONDS,
    column_types,
    open_parquet,
)

FILE_LAYOUT_SCHEMA = build_schema(file_name=StringType(), layout=StringType())
COPY_MAPPING_SCHEMA = build_schema(source_file=StringType(), _delivered_as=StringType())

# Spark error conditions for conflicting column types and for nanosecond timestamps.
MERGE_ERRORS = ("CANNOT_MERGE", "PARQUET_TYPE_ILLEGAL")

# Spark skips file names that start with _ or . and fails on names that contain a colon.
UNSCANNABLE_FILES_GLOB = "{[_.]*,*:*}.parquet"


def read_trip_folder(
    spark: SparkSession, path: str, *, drifting: bool = False
) -> DataFrame:
    """Read all trips in a directory, including ``.parquet`` files that Spark would skip by name."""
    folder = _require_folder(spark, path)
    if folder.count(UNSCANNABLE_FILES_GLOB):
        file_names = {*folder.names("[^_.]*"), *folder.names(UNSCANNABLE_FILES_GLOB)}
        return read_trip_files(spark, path, sorted(file_names), drifting=drifting)
    return _read_with_merged_schema(folder, [escape_glob(folder.path)], drifting)


def read_trip_files(
    spark: SparkSession, path: str, file_names: Sequence[str], *, drifting: bool = False
) -> DataFrame:
    """Read one or more files in a directory, including those with names Spark cannot scan."""
    folder = _require_folder(spark, path)
    dfs = []
    if scannable := [name for name in file_names if _is_scannable(name)]:
        dfs.append(
            _read_with_merged_schema(
                folder, _build_escaped_paths(folder, scannable), drifting
            )
        )
    if unscannable := [name for name in file_names if not _is_scannable(name)]:
        dfs.append(_read_through_copies(folder, unscannable))
    return _union_by_name(dfs)


def scanned_file_name() -> Column:
    """Return the decoded source file name of each scanned row.

    Spark percent-encodes the name but leaves plus signs literal, so they are escaped first.
    """
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)


def _require_folder(spark: SparkSession, path: str) -> Folder:
    folder = Folder(configure_session(spark), path)
    if not folder.exists():
        raise FileNotFoundError(f"No trip files at {path}")
    return folder


def _read_with_merged_schema(
    folder: Folder, paths: Sequence[str], drifting: bool
) -> DataFrame:
    """Read in one scan if Spark can merge the schemas, otherwise in one per compatible group."""
    groups = _group_files_by_schema(folder, paths) if drifting else []
    if len(groups) <= 1:
        try:
            return _standardise_schema(
                folder.spark.read.option("mergeSchema", True).parquet(*paths)
            )
        except (Py4JJavaError, PySparkException) as error:
            if not any(condition in str(error) for condition in MERGE_ERRORS):
                raise
    groups = groups or _group_files_by_schema(folder, paths)
    return _union_by_name(_standardise_schema(group.scan(folder)) for group in groups)


def _group_files_by_schema(folder: Folder, paths: Sequence[str]) -> list[_FileGroup]:
    groups: list[_FileGroup] = []
    for schema_json, file_names in sorted(_files_by_layout(folder, paths).items()):
        types = json.loads(schema_json)
        group = next((group for group in groups if group.admits(types)), None)
        if group is None:
            groups.append(_FileGroup(types, file_names))
        else:
            group.types |= types
            group.names += file_names
    return groups


@dataclass
class _FileGroup:
    """Files with no conflicting column types, which can be read in a single scan."""

    types: dict[str, str]
    names: list[str]

    def admits(self, types: Mapping[str, str]) -> bool:
        """Return whether these column types are compatible with the group's schema."""
        return all(
            self.types.get(name, dtype) == dtype for name, dtype in types.items()
        )

    def scan(self, folder: Folder) -> DataFrame:
        """Read the group's files, truncating nanosecond timestamps to microseconds."""
        nano_columns = [
            name for name, dtype in self.types.items() if dtype == NANOSECONDS
        ]
        read_types = self.types | dict.fromkeys(nano_columns, "bigint")
        schema = ", ".join(
            f"{quote_identifier(name)} {dtype}" for name, dtype in read_types.items()
        )
        df = folder.spark.read.schema(schema).parquet(
            *_build_escaped_paths(folder, self.names)
        )
        return df.withColumns(
            {
                name: F.expr(f"timestamp_micros({quote_identifier(name)} div 1000)")
                for name in nano_columns
            }
        )


def _files_by_layout(folder: Folder, paths: Sequence[str]) -> dict[str, list[str]]:
    """Return file names grouped by their JSON-encoded column types.

    Footers are read on executors. The driver receives one row per file, as in any scan planning.
    """
    spark, store = folder.spark, FileStore(folder)

    def read_file_schema(file_name: str) -> Iterator[dict[str, Any]]:
        with store.open(file_name) as stream:
            try:
                types = column_types(open_parquet(stream))
            except DECODING_ERRORS as error:
                raise OSError(f"Cannot read the footer of {file_name}") from error
        yield {"file_name": file_name, "layout": json.dumps(types, sort_keys=True)}

    root = _strip_scheme(folder.uri) + "/"
    file_uris = spark.read.schema(RAW_TRIPS_SCHEMA).parquet(*paths).inputFiles()
    files_df = parallelize_file_names(
        spark, [_strip_scheme(uri).removeprefix(root) for uri in file_uris]
    )
    files_by_schema: dict[str, list[str]] = {}
    for row in checkpoint(
        map_records(files_df, read_file_schema, FILE_LAYOUT_SCHEMA)
    ).toLocalIterator():
        files_by_schema.setdefault(row.layout, []).append(row.file_name)
    return files_by_schema


def _read_through_copies(folder: Folder, file_names: Sequence[str]) -> DataFrame:
    """Copy files to scannable names on executors, then read them and restore ``source_file``."""
    spark = folder.spark
    copy_dir = Folder(spark, new_work_folder(spark, "renamed-files")).make()
    source = FileStore(folder)
    target = FileStore(copy_dir)

    def copy_file(file_name: str) -> Iterator[dict[str, Any]]:
        safe_name = f"{plain_name(file_name)}.parquet"
        target.copy_from(source, file_name, safe_name)
        yield {"source_file": safe_name, "_delivered_as": file_name}

    name_mapping = checkpoint_with_size(
        map_records(
            parallelize_file_names(spark, file_names), copy_file, COPY_MAPPING_SCHEMA
        )
    )
    df = lookup(read_trip_folder(spark, copy_dir.path), name_mapping, ["source_file"])
    return df.drop("source_file").withColumnRenamed("_delivered_as", "source_file")


def _standardise_schema(scan_df: DataFrame) -> DataFrame:
    tagged_df = scan_df.withColumn("source_file", scanned_file_name())
    column_names = {name.lower() for name in tagged_df.columns}
    known_fields = [field for field in RAW_TRIPS_SCHEMA if field.name in column_names]
    return conform_to_schema(tagged_df, StructType(known_fields), keep_others=True)


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _is_scannable(name: str) -> bool:
    return not name.startswith(("_", ".")) and ":" not in name


def _build_escaped_paths(folder: Folder, file_names: Sequence[str]) -> list[str]:
    return [escape_glob(f"{folder.path}/{name}") for name in file_names]


def _strip_scheme(uri: str) -> str:
    return unquote(uri.partition(":")[2]).strip("/")
