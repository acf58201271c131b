"""A Parquet table that supports numbered incremental loads and deletes by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.operators.checkpoints import SizedTable
from tripmart.operators.joins import lookup
from tripmart.sources.folders import Folder, StagingFolder, escape_glob
from tripmart.sources.ledger import CommitLog, Record
from tripmart.sources.parquet import clear_partitions, partition_text, write_table

LOAD_NO = "load_no"


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or an interrupted write left it incomplete."""


class LoadTable:
    """A table with one ``load_no=N`` partition per load, visible only once the load is committed.

    An interrupted load stays invisible, and the next load reuses its number and overwrites it.
    The commit log is stored in the table directory by default, so a rebuild resets it.
    """

    def __init__(
        self, spark: SparkSession, path: str, ledger: CommitLog | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.ledger = ledger or CommitLog(self.folder / "_loads")

    def last_load(self) -> Record:
        """Return the commit record of the latest completed load."""
        record = self.ledger.last()
        if record is None:
            raise IncompleteTableError(f"{self.folder.path} has no finished load")
        if record.get("removal"):
            raise IncompleteTableError(
                f"{self.folder.path} is mid-change; recover() finishes it"
            )
        return record

    def read(self) -> DataFrame:
        """Read all committed loads, including the ``load_no`` column."""
        last_commit = self.last_load()
        reader = self.spark.read.schema(f"{last_commit['columns']}, {LOAD_NO} int")
        return reader.parquet(escape_glob(self.folder.path)).filter(
            F.col(LOAD_NO) <= last_commit[LOAD_NO]
        )

    def create_view(self, name: str) -> None:
        """Create or replace a permanent catalog view over the loads committed so far."""
        last_commit = self.last_load()
        select_list = ", ".join(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in StructType.fromDDL(last_commit["columns"])
        )
        escaped_path = escape_glob(unquote(self.folder.uri)).replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT {select_list}, {LOAD_NO} "
            f"FROM parquet.`{escaped_path}` WHERE {LOAD_NO} <= {last_commit[LOAD_NO]}"
        )

    def write(
        self,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        replace: bool = False,
        name: str | None = None,
        notes: Record | None = None,
        metrics: Mapping[str, Column] | None = None,
    ) -> Record:
        """Append ``rows`` as the next load, or overwrite the table if ``replace`` is set.

        The returned commit record holds the load's ``rows`` count, the table's ``total_rows`` and
        ``rows_ever`` (which includes deleted rows), the ``notes``, and the observed ``metrics``.
        """
        schema_ddl = ", ".join(
            f"`{column}` {data_type}" for column, data_type in rows.dtypes
        )
        last_commit = None if replace else self.recover()
        if last_commit and last_commit["columns"] != schema_ddl:
            raise ValueError(
                f"{self.folder.path} holds ({last_commit['columns']}), not ({schema_ddl})"
            )
        load_no = last_commit[LOAD_NO] + 1 if last_commit else 1
        if replace:
            rows = rows.withColumn(LOAD_NO, F.lit(load_no))
            path = self.folder.path
            partition_by = (LOAD_NO, *partition_by)
        else:
            path = f"{self.folder.path}/{LOAD_NO}={load_no}"
        write_metrics = write_table(rows, path, partition_by, metrics=metrics)
        totals = {
            key: write_metrics["rows"] + (last_commit[key] if last_commit else 0)
            for key in ("total_rows", "rows_ever")
        }
        record = {LOAD_NO: load_no, "columns": schema_ddl, **totals, **write_metrics}
        return self.ledger.append({**record, **(notes or {})}, name)

    def remove(
        self, keys: SizedTable, scope: Column, partition_by: Sequence[str] = ()
    ) -> None:
        """Delete rows matching ``keys``, which must be distinct, from the partitions in ``scope``.

        Only partitions with matching rows are rewritten. Their retained rows are first staged and
        recorded in the commit log, so ``recover`` can complete an interrupted delete.
        """
        last_commit = self.last_load()
        partition_columns = [LOAD_NO, *partition_by]
        partition_path = F.concat_ws(
            "/",
            *(F.concat(F.lit(f"{c}="), partition_text(c)) for c in partition_columns),
        )
        delete_markers = keys.select("*", F.lit(True).alias("_goes"))
        flagged_df = lookup(
            self.read().filter(scope),
            delete_markers,
            keys.frame.columns,
            from_scan=True,
        )
        counts_df = flagged_df.groupBy(partition_path).agg(
            F.count("_goes").alias("going"), F.count("*")
        )
        if not (affected_partitions := counts_df.filter("going > 0").collect()):
            return
        staging_dir = StagingFolder(self.folder / "_staging")
        paths_to_rewrite = [
            path for path, deleted, total in affected_partitions if deleted < total
        ]
        write_table(
            flagged_df.filter(
                partition_path.isin(paths_to_rewrite) & F.isnull("_goes")
            ).drop("_goes"),
            staging_dir.path,
        )
        paths_to_clear = [
            path for path, deleted, total in affected_partitions if deleted == total
        ]
        pending_delete = {
            "folder": staging_dir.name,
            "levels": partition_columns,
            "emptied": paths_to_clear,
        }
        total_rows = last_commit["total_rows"] - sum(
            row.going for row in affected_partitions
        )
        self.ledger.append(
            {**last_commit, "total_rows": total_rows, "removal": pending_delete}
        )
        self.recover()
        staging_dir.discard()

    def recover(self) -> Record | None:
        """Complete any pending delete and return the latest commit record."""
        last_commit = self.ledger.last()
        if not (pending_delete := last_commit and last_commit.get("removal")):
            return last_commit
        reader = self.spark.read.schema(f"{last_commit['columns']}, {LOAD_NO} int")
        retained_df = reader.parquet(
            escape_glob(f"{self.folder.path}/_staging/{pending_delete['folder']}")
        )
        write_table(
            retained_df,
            self.folder.path,
            pending_delete["levels"],
            keep_other_partitions=True,
        )
        clear_partitions(
            self.folder,
            pending_delete["emptied"],
            retained_df.drop(*pending_delete["levels"]).schema,
        )
        return self.ledger.append({**last_commit, "removal": None})
