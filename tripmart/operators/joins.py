"""Skew-aware joins between a large trip DataFrame and a smaller table."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.checkpoints import SizedTable, checkpoint_with_size
from tripmart.session import BROADCAST_BYTES

HOT_KEY_SAMPLE_FRACTION = 0.01
SPLITS_PER_PARTITION = 4


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = True,
) -> DataFrame:
    """Join on ``keys``, keeping the key columns of ``left_df``. The join is null-safe by default."""
    aliases = {key: f"_other_{key}" for key in keys}
    eq_op = "<=>" if match_nulls else "="
    condition = F.expr(
        " AND ".join(f"`{key}` {eq_op} `{alias}`" for key, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup(
    df: DataFrame,
    lookup_table: SizedTable,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    unique: bool = False,
    skewed_like: DataFrame | None = None,
    from_scan: bool = False,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a single lookup table. See ``SkewAwareJoiner`` for the options."""
    joiner = SkewAwareJoiner(df, keys, skewed_like, from_scan, key_counts)
    return joiner.match(lookup_table, how, match_nulls=match_nulls, unique=unique)


def prefilter_by_keys(df: DataFrame, key_table: SizedTable) -> DataFrame:
    """Semi join ``df`` to ``key_table`` if it can be broadcast; otherwise return ``df`` unchanged.

    An anti join can broadcast only its right side. Prefiltering that side lets a small batch be
    checked against a large table without shuffling the table. Key comparison is null-safe.
    """
    if not key_table.is_small:
        return df
    return lookup(df, key_table, key_table.frame.columns, "semi", match_nulls=True)


def tie_breaker(df: DataFrame, *, from_scan: bool = False) -> Column:
    """Return a number that varies among duplicate rows and is stable across task retries.

    The value is the partition ID. Set ``from_scan`` for rows read directly from a scan to add the
    file row index, if available. This splits even duplicates that compress so well that one task
    reads them all. Do not set it after ``distinct``: the index would belong to whichever duplicate
    came first, which can change on retry.
    """
    if from_scan:
        with suppress(AnalysisException):
            row_index = df.metadataColumn("_metadata")["row_index"]
            return F.spark_partition_id() + F.zeroifnull(row_index)
    return F.spark_partition_id()


@dataclass(frozen=True)
class SkewAwareJoiner:
    """Joins a large DataFrame, ``rows``, to lookup tables on ``keys``.

    A lookup table is broadcast if its measured size allows, so ``rows`` is not shuffled. Otherwise
    both sides are shuffled, and hot keys are salted to spread them over several tasks. Hot keys are
    detected once: from ``key_counts``, if the caller already has a ``count`` per key, or else by
    sampling ``rows`` or ``skewed_like``, a cheaper DataFrame with similar skew. See ``tie_breaker``
    for ``from_scan``.
    """

    rows: DataFrame
    keys: Sequence[str]
    skewed_like: DataFrame | None = None
    from_scan: bool = False
    key_counts: DataFrame | None = None

    def match(
        self,
        lookup_table: SizedTable,
        how: str = "left",
        *,
        match_nulls: bool = False,
        unique: bool = False,
    ) -> DataFrame:
        """Join ``rows`` to ``lookup_table`` with a left, inner, semi or anti join.

        A large table with ``unique`` keys is split into even partitions that fit in task memory and
        hash joined without a sort, provided the key types match and the join is not null-safe.
        """
        left_df = self.rows
        right_df = lookup_table.frame
        keys = self.keys
        if lookup_table.is_small:
            return join_on(
                left_df, F.broadcast(right_df), keys, how, match_nulls=match_nulls
            )

        if self._hot_keys.rows:
            num_salts = F.coalesce("_pieces", F.lit(1))
            left_df = left_df.withColumn(
                "_salt", tie_breaker(left_df, from_scan=self.from_scan)
            )
            left_df = self._salted(left_df, F.pmod("_salt", num_salts).cast("int"))
            right_df = self._salted(
                right_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            keys = [*keys, "_salt"]
        num_partitions = lookup_table.parts if unique and not match_nulls else None
        if num_partitions and _key_types(left_df, keys) == _key_types(right_df, keys):
            return _partitioned_hash_join(
                left_df, right_df, keys, how, num_partitions
            ).drop("_salt")
        # Either hint also stops Spark from broadcasting a table whose size it underestimates.
        max_hash_bytes = BROADCAST_BYTES.of(left_df.sparkSession) * self._partitions
        strategy = (
            "shuffle_hash" if lookup_table.size_bytes <= max_hash_bytes else "merge"
        )
        return join_on(
            left_df, right_df.hint(strategy), keys, how, match_nulls=match_nulls
        ).drop("_salt")

    @property
    def _partitions(self) -> int:
        return int(self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @cached_property
    def _hot_keys(self) -> SizedTable:
        """Keys too frequent for one task, each with its number of salt buckets in ``_pieces``.

        A hot key has more than ``1 / num_splits`` of the rows, so there are always fewer than
        ``num_splits`` hot keys. Keys missing from the counts are still joined.
        """
        num_splits = self._partitions * SPLITS_PER_PARTITION
        counts_df = (
            self._sampled_counts() if self.key_counts is None else self.key_counts
        )
        total = counts_df.agg(F.sum("count")).scalar()
        num_salts = F.ceil(F.col("count") / total * num_splits).cast("int")
        return checkpoint_with_size(
            counts_df.select(*self.keys, num_salts.alias("_pieces")).filter(
                "_pieces > 1"
            )
        )

    def _sampled_counts(self) -> DataFrame:
        keys_df = (self.rows if self.skewed_like is None else self.skewed_like).select(
            *self.keys
        )
        return (
            keys_df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(*self.keys).count()
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        joined_df = join_on(df, F.broadcast(self._hot_keys.frame), self.keys, "left")
        return joined_df.withColumn("_salt", salt).drop("_pieces")


def _partitioned_hash_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    num_partitions: int,
) -> DataFrame:
    """Hash join in ``num_partitions`` tasks, building on ``right_df`` and streaming ``left_df``."""
    # Spark would reshuffle floating-point keys, at the session's partition count, to normalize zeros
    # and NaNs. Joining on strings is just as exact once adding zero has turned -0.0 into 0.0.
    float_keys = [
        key
        for key, dtype in _key_types(left_df, keys).items()
        if dtype in ("float", "double")
    ]
    string_keys = {
        f"_text_{key}": (F.col(key) + 0.0).cast("string") for key in float_keys
    }
    keys = [*(key for key in keys if key not in float_keys), *string_keys]
    left_df = left_df.withColumns(string_keys).repartition(num_partitions, *keys)
    right_df = (
        right_df.withColumns(string_keys)
        .drop(*float_keys)
        .repartition(num_partitions, *keys)
    )
    return join_on(
        left_df, right_df.hint("shuffle_hash"), keys, how, match_nulls=False
    ).drop(*string_keys)


def _key_types(df: DataFrame, keys: Sequence[str]) -> dict[str, str]:
    return dict(df.select(*keys).dtypes)
