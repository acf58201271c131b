"""File-level I/O: list files once, then read, copy or write them inside Spark tasks.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and offer no control
over output file names. Arrow file systems have neither limitation and work inside Python tasks.
"""

from __future__ import annotations

import hashlib
import shutil
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, TimestampType

from tripmart.operators.records import map_records
from tripmart.schemas import FILE_NAMES_SCHEMA, build_schema
from tripmart.sources.file_systems import open_file_system, storage_settings
from tripmart.sources.folders import Folder

LISTING_SCHEMA = build_schema(
    file_name=StringType(), size_bytes=LongType(), modified_at=TimestampType()
)
CHECKSUMS_SCHEMA = build_schema(
    file_name=StringType(), size_bytes=LongType(), content_md5=StringType()
)

CHUNK_BYTES = 4 * 1024 * 1024
BYTES_PER_TASK = 1024 * 1024 * 1024
FILES_PER_TASK = 10_000


class FileStore:
    """A serializable directory handle for tasks. I/O is streamed, so files can be any size."""

    def __init__(self, folder: Folder) -> None:
        settings = storage_settings(folder.spark)
        self.filesystem, self.root = open_file_system(folder.resolved_uri, settings)

    def has(self, name: str) -> bool:
        """Return whether the named file exists."""
        return self.filesystem.get_file_info(self._path(name)).is_file

    def move(self, name: str, new_name: str) -> None:
        """Rename a file, creating parent directories as needed."""
        self.filesystem.create_dir(self._path(new_name).rpartition("/")[0])
        self.filesystem.move(self._path(name), self._path(new_name))

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self.filesystem.open_input_file(self._path(name))

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so the write is safe to retry."""
        path = self._path(name)
        parent = path.rpartition("/")[0]
        self.filesystem.create_dir(parent)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.partial"
        stream = self.filesystem.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
        except Exception:
            self.filesystem.delete_file(temp_path)
            raise
        self.filesystem.move(temp_path, path)

    def copy_from(
        self, source: FileStore, name: str, new_name: str | None = None
    ) -> None:
        """Copy a file byte for byte from ``source``, optionally renaming it to ``new_name``."""
        with source.open(name) as src, self.create(new_name or name) as dst:
            shutil.copyfileobj(src, dst, CHUNK_BYTES)

    def _path(self, name: str) -> str:
        if {"", ".", ".."}.intersection(name.split("/")):
            raise ValueError(f"{name!r} is not a path below {self.root}")
        return f"{self.root}/{name}"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List file names, sizes and modification times non-recursively. ``path`` must exist."""
    return spark.createDataFrame(
        _build_listing(FileStore(Folder(spark, path))), LISTING_SCHEMA
    )


def repartition_files(
    files_df: DataFrame, file_count: int, size_bytes: int
) -> DataFrame:
    """Repartition file names by file count and total size, which Spark cannot infer from names."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, size_bytes // BYTES_PER_TASK, file_count // FILES_PER_TASK
    )
    return files_df.select("file_name").repartition(
        max(1, min(num_partitions, file_count)), "file_name"
    )


def parallelize_folder_files(spark: SparkSession, store: FileStore) -> DataFrame:
    """Return the ``file_name`` of each top-level file in ``store``, distributed across tasks."""
    listing = _build_listing(store)
    size_bytes = sum(listing["size_bytes"].to_pylist())
    return repartition_files(
        spark.createDataFrame(listing, LISTING_SCHEMA), len(listing), size_bytes
    )


def parallelize_file_names(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return ``names`` as a ``file_name`` DataFrame, distributed across tasks."""
    table = pa.table([names], schema=to_arrow_schema(FILE_NAMES_SCHEMA))
    return repartition_files(
        spark.createDataFrame(table, FILE_NAMES_SCHEMA), len(names), size_bytes=0
    )


def plain_name(name: str) -> str:
    """Hash a name to a fixed-length, path-safe string. Matches Spark's ``md5``."""
    return hashlib.md5(name.encode(), usedforsecurity=False).hexdigest()


def compute_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Compute the size and MD5 checksum of each top-level file in a directory."""
    store = FileStore(Folder(spark, path))

    def compute_checksum(file_name: str) -> Iterator[dict[str, Any]]:
        md5, size = hashlib.md5(usedforsecurity=False), 0
        with store.open(file_name) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                md5.update(chunk)
                size += len(chunk)
        yield {
            "file_name": file_name,
            "size_bytes": size,
            "content_md5": md5.hexdigest(),
        }

    return map_records(
        parallelize_folder_files(spark, store), compute_checksum, CHECKSUMS_SCHEMA
    )


def unpack_files(archive_df: DataFrame, path: str) -> None:
    """Extract files stored as ``file_path`` and ``file_bytes`` columns into a directory."""
    store = FileStore(Folder(archive_df.sparkSession, path).make())

    def extract_file(file_path: str, file_bytes: bytes) -> Iterator[dict[str, Any]]:
        with store.create(file_path) as stream:
            stream.write(file_bytes)
        yield {"file_name": file_path}

    extracted_df = map_records(
        archive_df.select("file_path", "file_bytes"), extract_file, FILE_NAMES_SCHEMA
    )
    extracted_df.write.format("noop").mode("overwrite").save()


def _build_listing(store: FileStore) -> pa.Table:
    entries = store.filesystem.get_file_info(arrow_fs.FileSelector(store.root))
    files = [
        entry for entry in entries if entry.is_file and not _is_partial(entry.base_name)
    ]
    columns = [[file.base_name for file in files], [file.size for file in files]]
    columns.append([file.mtime_ns // 1000 for file in files])
    return pa.table(columns, schema=to_arrow_schema(LISTING_SCHEMA))


def _is_partial(name: str) -> bool:
    return name.startswith(".") and name.endswith(".partial")
