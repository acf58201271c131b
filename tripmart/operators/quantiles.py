"""Exact quantiles per group. Spark's ``percentile`` would gather each group's values in one task.

Rows are first aggregated into value counts, which are range partitioned into blocks of similar
size. The block totals identify the blocks that contain a target rank, and only those are sorted.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.checkpoints import checkpoint, checkpoint_with_size
from tripmart.operators.joins import lookup
from tripmart.operators.ordering import BLOCK_COL, range_partition


@dataclass(frozen=True)
class NearestRank:
    """The nearest-rank quantile: the value at 1-based rank ``ceil(fraction * n)``."""

    fraction: float

    def aggregate(self, group_size: Column) -> Column:
        """Return the aggregate expression for this quantile over a group's ranked values."""
        return _value_at_rank(F.greatest(F.ceil(group_size * self.fraction), F.lit(1)))


@dataclass(frozen=True)
class Interpolated:
    """The linearly interpolated quantile at 0-based position ``fraction * (n - 1)``."""

    fraction: float

    def aggregate(self, group_size: Column) -> Column:
        """Return the aggregate expression for this quantile over a group's ranked values."""
        position = (group_size - 1) * self.fraction
        lower = _value_at_rank(F.floor(position) + 1)
        upper = _value_at_rank(F.ceil(position) + 1)
        weight = F.max(position - F.floor(position))
        return F.when(lower == upper, lower).otherwise(lower + (upper - lower) * weight)


Quantile = NearestRank | Interpolated

MEDIAN = Interpolated(0.5)
LOWER_MEDIAN = NearestRank(0.5)


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Quantile],
    *,
    count_as: str = "trips",
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return each group's row count, quantiles of ``value_col`` and totals of the ``sums`` columns.

    Rows where ``value_col`` is null are ignored; a null key forms its own group.
    """
    total_cols = [count_as, *sums]
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, F.col(value_col).alias("_value"))
        .agg(F.count("*").alias(count_as), *[F.sum(name).alias(name) for name in sums])
    )
    blocks_df = checkpoint(range_partition(counts_df, [*keys, "_value"]))
    target_blocks_df = _find_quantile_blocks(
        blocks_df, keys, total_cols, [q.fraction for q in quantiles.values()]
    )
    values_df = blocks_df.select(
        BLOCK_COL, *keys, "_value", F.col(count_as).alias("_copies")
    )
    rank_window = Window.partitionBy(BLOCK_COL, *keys).orderBy("_value")
    ranked_df = lookup(
        values_df,
        checkpoint_with_size(target_blocks_df),
        [BLOCK_COL, *keys],
        "inner",
        match_nulls=True,
    ).withColumn("_last_rank", F.col("_earlier") + F.sum("_copies").over(rank_window))
    group_size = F.col(count_as)
    return ranked_df.groupBy(*keys).agg(
        *[F.first(name).alias(name) for name in total_cols],
        *[
            quantile.aggregate(group_size).alias(name)
            for name, quantile in quantiles.items()
        ],
    )


def _find_quantile_blocks(
    blocks_df: DataFrame,
    keys: Sequence[str],
    total_cols: Sequence[str],
    fractions: Sequence[float],
) -> DataFrame:
    """Return each group's blocks near a target rank, with group totals and preceding row counts."""
    count_col = total_cols[0]
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum(count_col).over(group_window.orderBy(BLOCK_COL))
    block_stats_df = (
        blocks_df.groupBy(BLOCK_COL, *keys)
        .agg(*[F.sum(name).alias(name) for name in total_cols])
        .select(
            BLOCK_COL,
            *keys,
            (cumulative_count - F.col(count_col)).alias("_earlier"),
            cumulative_count.alias("_through"),
            *[F.sum(name).over(group_window).alias(name) for name in total_cols],
        )
    )
    # Both quantile methods read only ranks within two of ``fraction * n``.
    rank_conditions = [
        (F.col(count_col) * fraction).between(
            F.col("_earlier") - 2, F.col("_through") + 2
        )
        for fraction in fractions
    ]
    return block_stats_df.filter(reduce(operator.or_, rank_conditions)).drop("_through")


def _value_at_rank(rank: Column) -> Column:
    return F.min(F.when(F.col("_last_rank") >= rank, F.col("_value")))
