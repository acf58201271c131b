"""Reliable checkpoints that collect metrics during the write."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tripmart.session import BROADCAST_BYTES, TASK_BYTES, ensure_shared_dir

WORD_BYTES = 8


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame that is cheap to re-read, with measured rather than estimated size statistics."""

    frame: DataFrame
    rows: int
    text_bytes: int = 0

    @property
    def size_bytes(self) -> int:
        """Approximate in-memory size in bytes."""
        return self.rows * (len(self.frame.columns) + 1) * WORD_BYTES + self.text_bytes

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_BYTES.of(self.frame.sparkSession)

    @property
    def parts(self) -> int | None:
        """Partitions needed to meet the task size limit, or ``None`` if any shuffle has enough.

        Spark coalesces small shuffle partitions down to one per core, but never adds partitions.
        """
        spark = self.frame.sparkSession
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        parallelism = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        waves = math.ceil(self.size_bytes / (parallelism * TASK_BYTES.of(spark)))
        return max(shuffle_partitions, waves * parallelism) if waves > 1 else None

    def select(self, *columns: str | Column) -> SizedTable:
        """Project the given columns, carrying over the size statistics."""
        df = self.frame.select(*columns)
        has_text = self.text_bytes and any(
            dtype in ("string", "binary") for _, dtype in df.dtypes
        )
        return SizedTable(df, self.rows, self.text_bytes if has_text else 0)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared directory so that the result survives executor loss.

    The result keeps its plan's size estimate, and joins multiply estimates. Do not join a checkpoint
    with a DataFrame derived from it in a loop: the estimate's digit count would double each iteration.
    """
    ensure_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate the given aggregates in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *metric_cols)), observation.get


def checkpoint_with_size(rows: DataFrame) -> SizedTable:
    """Checkpoint a DataFrame and record its size. Only atomic column types are supported."""
    text_bytes = F.lit(0)
    for field in rows.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"Cannot measure the nested column {field.name}")
        if isinstance(field.dataType, StringType | BinaryType):
            text_bytes += F.coalesce(F.sum(F.octet_length(field.name)), F.lit(0))
    checkpointed, metrics = checkpoint_with_metrics(
        rows, count=F.count("*"), text_bytes=text_bytes
    )
    return SizedTable(checkpointed, metrics["count"], metrics["text_bytes"])
