"""Row numbering in sort order, without a window over an entire table or group.

Rows are range partitioned into blocks of roughly equal size. A row's number is its position within
its block plus the row counts of all preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.numbers import literal_array
from tripmart.operators.checkpoints import SizedTable, checkpoint, checkpoint_with_size
from tripmart.operators.joins import lookup, tie_breaker

BLOCK_COL = "_block"
SEQUENCE_COL = "_serial"


def range_partition(
    df: DataFrame,
    sort_cols: Sequence[str],
    *,
    from_scan: bool = False,
    parts: int | None = None,
) -> DataFrame:
    """Range partition by ``sort_cols`` and add each row's partition ID as ``BLOCK_COL``.

    A tie-breaker splits even large numbers of duplicate rows across partitions. Spark resamples the
    range bounds on every evaluation, so checkpoint the result before reusing it.
    """
    partition_args = [parts] if parts else []
    return (
        df.withColumn("_tie_breaker", tie_breaker(df, from_scan=from_scan))
        .repartitionByRange(*partition_args, *sort_cols, "_tie_breaker")
        .select(*df.columns, F.spark_partition_id().alias(BLOCK_COL))
    )


def number_rows(
    df: DataFrame,
    sort_cols: Sequence[str],
    output_col: str,
    start: int = 1,
    *,
    parts: int | None = None,
) -> SizedTable:
    """Assign consecutive row numbers from ``start``, ascending with nulls first and NaNs last.

    ``parts`` sets the number of partitions for the sort; by default Spark chooses it.
    """
    blocks_df = _sorted_blocks(df, sort_cols, parts=parts)
    # Collects only one row per shuffle partition.
    block_stats = sorted(_runs(blocks_df, ()).collect())
    offsets = [0] * (block_stats[-1][BLOCK_COL] + 1 if block_stats else 1)
    row_count = 0
    for block_id, size, first_seq in block_stats:
        offsets[block_id] = start + row_count - first_seq
        row_count += size
    offset = literal_array(offsets)[F.col(BLOCK_COL)]
    return SizedTable(
        blocks_df.select(*df.columns, (F.col(SEQUENCE_COL) + offset).alias(output_col)),
        row_count,
    )


def number_rows_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    output_col: str,
    *,
    from_scan: bool = False,
) -> DataFrame:
    """Assign consecutive row numbers from 1 within each group, for any number or size of groups."""
    blocks_df = _sorted_blocks(df, [*group_cols, *sort_cols], from_scan)
    # A group has at most one summary row per block, which bounds the size of this window.
    preceding_rows = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy(BLOCK_COL)
    ) - F.col("_size")
    offsets_df = _runs(blocks_df, group_cols).select(
        BLOCK_COL,
        *group_cols,
        (1 + preceding_rows - F.col("_first_serial")).alias("_shift"),
    )
    joined_df = lookup(
        blocks_df,
        checkpoint_with_size(offsets_df),
        [BLOCK_COL, *group_cols],
        "inner",
        match_nulls=True,
    )
    return joined_df.select(
        *df.columns, (F.col(SEQUENCE_COL) + F.col("_shift")).alias(output_col)
    )


def _sorted_blocks(
    df: DataFrame,
    sort_cols: Sequence[str],
    from_scan: bool = False,
    parts: int | None = None,
) -> DataFrame:
    """Return sorted, checkpointed blocks with consecutive ``SEQUENCE_COL`` values in each block."""
    blocks_df = range_partition(
        df, sort_cols, from_scan=from_scan, parts=parts
    ).sortWithinPartitions(*sort_cols)
    return checkpoint(
        blocks_df.withColumn(SEQUENCE_COL, F.monotonically_increasing_id())
    )


def _runs(blocks_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return blocks_df.groupBy(BLOCK_COL, *group_cols).agg(
        F.count("*").alias("_size"), F.min(SEQUENCE_COL).alias("_first_serial")
    )
