"""A partitioned Parquet table with exactly-once appends and partition rewrites."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.operators.checkpoints import checkpoint_with_metrics
from tripmart.sources.dataset import create_empty_df
from tripmart.sources.folders import Folder, StagingFolder, escape_glob
from tripmart.sources.ledger import CommitLog, Record
from tripmart.sources.load_table import IncompleteTableError
from tripmart.sources.parquet import (
    clear_partitions,
    repartition_for_write,
    needs_repartition,
    partition_text,
    write_and_read_back,
    write_table,
)

# Marker file that Spark creates when a write job completes.
SUCCESS_MARKER = "_SUCCESS"

# Optional column. Within a partition, rows with the same value are written by the same task.
FILE_GROUP = "_file_group"

# Subdirectory that retains swapped-out partitions. Readers ignore it.
REPLACED = "_replaced"

MOVE_THREADS = 16


class PartitionedTable:
    """A table partitioned by a date, numeric or other column whose values need no path escaping.

    Each change is fully staged and recorded in a commit log before the table is modified. The next
    writer completes any pending change before starting its own, so a failure at any point neither
    loses nor duplicates rows. Assumes a single writer at a time.

    Rows are repartitioned by the partition column before writing to limit the file count. Set
    ``clustered`` to skip that shuffle when each task already holds few partitions. For file-based
    input this is verified first, since one task may be assigned files from many days.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_column: str,
        *,
        max_rows_per_file: int = 0,
        clustered: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_column = partition_column
        self.max_rows_per_file = max_rows_per_file
        self.clustered = clustered
        self._staging = self.folder / "_staging"
        self._journal = CommitLog(self.folder / "_changes")

    def is_finished(self) -> bool:
        """Return whether the table exists and its most recent write completed."""
        last_entry = self._journal.last()
        return (
            last_entry["state"] == "applied"
            if last_entry
            else self.folder.count(SUCCESS_MARKER) > 0
        )

    def partitions(self) -> list[str]:
        """Return the existing partition values as they appear in the directory names."""
        partition_dirs = self.folder.names(f"{self.partition_column}=*")
        return [name.partition("=")[2] for name in partition_dirs]

    def partition_text(self) -> Column:
        """Return each row's partition value, formatted as in its directory name."""
        return partition_text(self.partition_column)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the files of the others."""
        if self._unfinished_change():
            raise IncompleteTableError(
                f"{self.folder.path} is mid-change; recover() finishes it"
            )
        root = self.folder.path
        if partitions is None:
            paths = [root] if self.folder.exists() else []
        else:
            existing = sorted(set(partitions).intersection(self.partitions()))
            paths = [f"{root}/{self.partition_column}={value}" for value in existing]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", root)
        return reader.parquet(*map(escape_glob, paths)).select(*self.schema.names)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows``, whether or not the table has them."""
        return sorted(
            value
            for (value,) in rows.select(self.partition_text()).distinct().collect()
        )

    def stored_partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the existing partitions that ``rows`` affect. Skips the scan if there are none."""
        existing = set(self.partitions())
        return (
            sorted(existing.intersection(self.partitions_of(rows))) if existing else []
        )

    def pin(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Checkpoint ``rows`` and return them with the existing partitions they affect."""
        checkpointed_df, metrics = checkpoint_with_metrics(
            rows, partitions=F.collect_set(self.partition_text())
        )
        return checkpointed_df, sorted(
            set(metrics["partitions"]).intersection(self.partitions())
        )

    def regroups(self, rows: DataFrame) -> bool:
        """Return whether ``rows`` need to be repartitioned before writing."""
        if not self.clustered:
            return True
        return bool(rows.inputFiles()) and needs_repartition(
            rows, self.partition_column
        )

    def overwrite(self, rows: DataFrame, *, regroup: bool | None = None) -> int:
        """Overwrite the whole table and return the number of rows written.

        If ``regroups`` was already called, pass its result as ``regroup`` to avoid a second check.
        """
        return self._write(rows, self.folder, regroup=regroup)

    def overwrite_partitions(self, rows: DataFrame) -> int:
        """Overwrite the partitions present in ``rows`` directly, without staging.

        The caller must retry after a failure, so ``rows`` must not be read from this table.
        """
        return self._write(rows, self.folder, keep_other_partitions=True)

    def has_applied(self, change: str | None) -> bool:
        """Recover any interrupted change, then return whether ``change`` has been applied."""
        self.recover()
        return change is not None and self._journal.find(change) is not None

    def mark(self, change: str | None) -> None:
        """Record ``change`` as applied in the commit log. ``overwrite`` clears the log."""
        self._journal.append({"state": "applied", "change": change}, change)

    def notes(self) -> int:
        """Return the number of commit log entries, which grows with every change or ``mark``."""
        return self._journal.size()

    def append(self, rows: DataFrame, change: str | None = None) -> None:
        """Append rows without modifying existing files. Idempotent if ``change`` is given."""
        if not self.has_applied(change):
            self._commit(self.stage(rows), {"action": "append", "change": change})

    def stage(self, rows: DataFrame) -> StagingFolder:
        """Write rows in the table's layout to a staging directory that is hidden from readers."""
        staged = StagingFolder(self._staging)
        self._write(rows, staged)
        return staged

    def append_staged(self, name: str) -> None:
        """Idempotently append the rows staged under ``name``, possibly by an earlier run."""
        if not self.has_applied(name):
            entry = {
                "action": "append",
                "change": name,
                "state": "staged",
                "folder": name,
            }
            self._apply(self._journal.append(entry))

    def swap_partitions(
        self,
        rows: DataFrame,
        change: str | None = None,
        *,
        including: Iterable[str] = (),
    ) -> None:
        """Like ``rewrite_partitions``, but write each row once and swap the partition directories.

        Nothing is deleted. Old directories remain in ``_replaced`` until the caller cleans them up.
        """
        if self.has_applied(change):
            return
        staged = self.stage(rows)
        staged_dirs = staged.names(f"{self.partition_column}=*")
        emptied = sorted(set(self._folders(including)).difference(staged_dirs))
        self._commit(staged, {"action": "swap", "change": change, "emptied": emptied})

    def rewrite_partitions(
        self,
        rows: DataFrame,
        change: str | None = None,
        *,
        including: Iterable[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``rows``, which may be read from this table.

        Partitions listed in ``including`` are cleared if ``rows`` has no data for them.
        The rows are staged first and then overwrite the old data, which is not retained.
        """
        if self.has_applied(change):
            return
        staged = StagingFolder(self._staging)
        emptied = set(including)
        staged_df = write_and_read_back(rows, staged.path)
        if emptied:
            emptied -= set(self.partitions_of(staged_df))
        metadata = {
            "schema": rows.schema.toDDL(),
            "emptied": self._folders(sorted(emptied)),
        }
        self._commit(staged, {"action": "replace", "change": change, **metadata})

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change: str | None = None,
    ) -> None:
        """Upsert ``rows``. Idempotent if ``change`` is given.

        ``merge_fn(existing, rows)`` returns the new contents of the partitions present in ``rows``.
        Other partitions are neither read nor written.
        """
        if self.has_applied(change):
            return
        rows, affected_partitions = self.pin(rows)
        if affected_partitions:
            self.rewrite_partitions(
                merge_fn(self.read(affected_partitions), rows), change
            )
        else:
            self.append(rows, change)

    def clear_replaced(self, is_expired: Callable[[str], bool]) -> None:
        """Clear the retained versions of swapped-out partitions whose value ``is_expired``."""
        replaced_dir = self.folder / REPLACED
        expired = [
            name for name in replaced_dir.names() if is_expired(name.partition("=")[2])
        ]
        versions = [
            f"{name}/{version}"
            for name in expired
            for version in (replaced_dir / name).names()
        ]
        clear_partitions(replaced_dir, versions, self._file_columns())

    def recover(self) -> None:
        """Apply the staged change left by an interrupted run, if any."""
        if pending_entry := self._unfinished_change():
            self._apply(pending_entry)

    def _unfinished_change(self) -> Record | None:
        last_entry = self._journal.last()
        return last_entry if last_entry and last_entry["state"] == "staged" else None

    def _commit(self, staged: StagingFolder, entry: Record) -> None:
        self._apply(
            self._journal.append({**entry, "state": "staged", "folder": staged.name})
        )
        staged.discard()

    def _apply(self, entry: Record) -> None:
        """Apply a staged change to the table. Safe to retry after a failure at any point."""
        staged = self._staging / entry["folder"]
        if entry["action"] == "append":
            self._move_in(staged)
        elif entry["action"] == "swap":
            self._swap_in(staged, entry["folder"], entry["emptied"])
        else:
            reader = self.spark.read.schema(entry["schema"])
            self.overwrite_partitions(reader.parquet(escape_glob(staged.path)))
            clear_partitions(self.folder, entry["emptied"], self._file_columns())
        self.mark(entry["change"])

    def _move_in(self, staged: Folder) -> None:
        def move_partition(partition: str) -> None:
            if self.folder.has(partition):
                (staged / partition).move_all("*.parquet", self.folder / partition)
            else:
                staged.move(partition, self.folder, partition)

        _move_in_parallel(move_partition, staged.names(f"{self.partition_column}=*"))

    def _swap_in(self, staged: Folder, version: str, emptied: list[str]) -> None:
        def swap_partition(partition: str) -> None:
            if self.folder.has(partition):
                self.folder.move(
                    partition, (self.folder / f"{REPLACED}/{partition}").make(), version
                )
            if staged.has(partition):
                staged.move(partition, self.folder, partition)

        _move_in_parallel(
            swap_partition, [*staged.names(f"{self.partition_column}=*"), *emptied]
        )

    def _folders(self, values: Iterable[str]) -> list[str]:
        return [f"{self.partition_column}={value}" for value in values]

    def _file_columns(self) -> StructType:
        return StructType(
            [field for field in self.schema if field.name != self.partition_column]
        )

    def _grouped(self, rows: DataFrame, regroup: bool | None) -> DataFrame:
        if FILE_GROUP in rows.columns:
            return rows.repartition(self.partition_column, FILE_GROUP).drop(FILE_GROUP)
        if regroup is None:
            regroup = self.regroups(rows)
        return repartition_for_write(rows, self.partition_column) if regroup else rows

    def _write(
        self,
        rows: DataFrame,
        folder: Folder,
        keep_other_partitions: bool = False,
        regroup: bool | None = None,
    ) -> int:
        return write_table(
            self._grouped(rows, regroup),
            folder.path,
            [self.partition_column],
            max_rows_per_file=self.max_rows_per_file,
            keep_other_partitions=keep_other_partitions,
        )["rows"]


def _move_in_parallel(move_fn: Callable[[str], None], partitions: list[str]) -> None:
    with ThreadPoolExecutor(MOVE_THREADS) as pool:
        list(pool.map(move_fn, partitions))
