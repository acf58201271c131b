"""A commit log that tracks completed work so jobs can resume after a restart."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripmart.sources.dataset import create_empty_df
from tripmart.sources.folders import Folder, escape_glob

Record = dict[str, Any]

TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


class CommitLog:
    """A single-writer, append-only log with one JSON file per record.

    Appends are atomic and serve as a job's commit point.
    Lookups never list the full log: files are named by sequence number, and each record name has
    an index directory of pointers to its records.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._seen = 0

    def append(self, record: Record, name: str | None = None) -> Record:
        """Append a record with a sequence number and timestamp, indexed by ``name`` if given."""
        record_no = self.size() + 1
        now = datetime.now(UTC).strftime(TIME_FORMAT)
        entry = {
            **record,
            "record_no": record_no,
            "recorded_at": now,
            "record_name": name,
        }
        # Write the pointer first. It is ignored unless its record is committed with the same name.
        if name is not None and not (index_dir := self._pointers(name)).has(
            _record_file_name(record_no)
        ):
            index_dir.write_text(_record_file_name(record_no), "")
        self.folder.write_text(_record_file_name(record_no), json.dumps(entry) + "\n")
        return entry

    def find(self, name: str) -> Record | None:
        """Return the latest record appended under ``name``, if any."""
        file_names = filter(
            self.folder.has, reversed(self._pointers(name).names("*.json"))
        )
        return next(
            (
                record
                for record in map(self._read, file_names)
                if record["record_name"] == name
            ),
            None,
        )

    def last(self) -> Record | None:
        """Return the latest record, or ``None`` if the log is empty."""
        return next(self.newest_first(), None)

    def newest_first(self) -> Iterator[Record]:
        """Lazily yield records from newest to oldest."""
        for record_no in range(self.size(), 0, -1):
            yield self._read(_record_file_name(record_no))

    def to_frame(self, schema: StructType) -> DataFrame:
        """Return all records as a DataFrame with the given schema."""
        spark = self.folder.spark
        if not self.size():
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).json(escape_glob(self.folder.path))

    def size(self) -> int:
        """Return the record count, using exponential search from the last known record."""
        size = (
            self._seen
            if self._seen and self.folder.has(_record_file_name(self._seen))
            else 0
        )
        step = 1
        while self.folder.has(_record_file_name(size + step)):
            size, step = size + step, 2 * step
        while step := step // 2:
            size += step if self.folder.has(_record_file_name(size + step)) else 0
        self._seen = size
        return size

    def _pointers(self, name: str) -> Folder:
        return self.folder / f"_names/{hashlib.sha256(name.encode()).hexdigest()[:32]}"

    def _read(self, file_name: str) -> Record:
        return json.loads(self.folder.read_text(file_name))


def _record_file_name(record_no: int) -> str:
    return f"{record_no:010d}.json"
