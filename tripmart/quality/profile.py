"""Numeric column profiling: null, non-finite and distinct counts, plus summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tripmart.functions.numbers import is_finite
from tripmart.operators.checkpoints import SizedTable, checkpoint
from tripmart.operators.joins import lookup
from tripmart.schemas import CHARGE_COLUMNS, DISTANCE
from tripmart.sources.dataset import raw_trips

NUMERIC_MEASURES = ("passenger_count", DISTANCE, *CHARGE_COLUMNS, "total_amount")

# Covers the low-order bits that can be lost when casting a bigint to a double.
LOW_BITS_MASK = 0xFFF

# Dividing by this factor prevents overflow when summing doubles.
LARGE_VALUE_SCALE = 2.0**100


def profile_columns(
    df: DataFrame, columns: Sequence[str] = NUMERIC_MEASURES
) -> DataFrame:
    """Return one row of summary statistics per column.

    Apart from the null and non-finite counts, all statistics use finite values only. The input is
    scanned once to build per-column value counts, from which every statistic is derived.
    """
    value = F.col("value")
    count = F.col("count")
    column_index = F.col("column_no")
    finite_value = F.when(is_finite(value), value)

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    def weighted_mean(expr: Column) -> Column:
        return F.try_divide(F.sum(count * expr), count_where(is_finite(value)))

    counts_df = checkpoint(_value_counts(df, columns))
    min_value = F.min(finite_value)
    max_value = F.max(finite_value)
    stable_mean = (
        F.when(min_value == max_value, min_value)
        .when(is_finite(weighted_mean(finite_value)), weighted_mean(finite_value))
        .otherwise(weighted_mean(finite_value / LARGE_VALUE_SCALE) * LARGE_VALUE_SCALE)
    )
    # Scale deviations by a power of two near the largest absolute value before squaring them.
    exponent = F.least(F.floor(F.log2(F.greatest(-min_value, max_value))), F.lit(1023))
    means_df = counts_df.groupBy(column_index).agg(
        stable_mean.alias("mean_value"), F.pow(2.0, exponent).alias("unit")
    )
    deviation = finite_value / F.col("unit") - F.col("mean_value") / F.col("unit")
    return (
        lookup(counts_df, SizedTable(means_df, len(columns)), ["column_no"])
        .groupBy(F.lit(list(columns))[column_index].alias("column_name"))
        .agg(
            count_where(value.isNull()).alias("null_values"),
            count_where(~is_finite(value)).alias("non_finite_values"),
            count_where(is_finite(value)).alias("finite_values"),
            count_where(finite_value < 0).alias("negative_values"),
            count_where(finite_value == 0).alias("zero_values"),
            F.count(finite_value).alias("distinct_values"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.first("mean_value").alias("mean_value"),
            (F.sqrt(weighted_mean(deviation * deviation)) * F.first("unit")).alias(
                "std_value"
            ),
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric measures of the raw trips.

    Returns one row per measure. Distinct counts are exact, and ``std_value`` is the population
    standard deviation.
    """
    return profile_columns(raw_trips(spark, data_dir))


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``column_no`` and ``value``, adding a zero-count placeholder per column.

    Values are cast to double. Bigints are also grouped by their low-order bits, so they remain
    distinct when the cast loses precision.
    """
    unpivoted = F.posexplode(F.array(*[F.col(name).cast("double") for name in columns]))
    low_bits = [
        F.when(F.col("_column_no") == index, F.col(name).bitwiseAND(LOW_BITS_MASK))
        for index, name in enumerate(columns)
        if isinstance(df.schema[name].dataType, LongType)
    ]
    column_indices_df = df.sparkSession.range(len(columns), numPartitions=1)
    return (
        df.select(*columns, unpivoted.alias("_column_no", "_value"))
        .groupBy("_column_no", "_value", *low_bits)
        .count()
        .select(
            F.col("_column_no").alias("column_no"),
            F.col("_value").alias("value"),
            "count",
        )
        .union(column_indices_df.select(F.col("id").cast("int"), F.lit(None), F.lit(0)))
    )
