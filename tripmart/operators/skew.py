"""Detect partition skew before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum rows per partition, as a multiple of the mean partition size.
SKEW_FACTOR = 1.25


def build_skew_filter(
    df: DataFrame, keys: Sequence[str], *, min_rows: int = 0
) -> Column | None:
    """Return a filter for rows that a shuffle by ``keys`` would send to skewed partitions, if any.

    A partition is skewed if its row count exceeds both ``SKEW_FACTOR`` times the mean and
    ``min_rows``. Detection takes one pass over the keys and shuffles only counts.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.pmod(F.hash(*keys), F.lit(num_partitions))
    # Collects only one row per shuffle partition.
    partition_sizes = dict(df.groupBy(partition_id).count().collect())
    threshold = max(
        SKEW_FACTOR * sum(partition_sizes.values()) / num_partitions, min_rows
    )
    skewed_ids = [pid for pid, size in partition_sizes.items() if size > threshold]
    return partition_id.isin(skewed_ids) if skewed_ids else None
