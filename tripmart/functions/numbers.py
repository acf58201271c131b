"""Predicates and rounding for doubles that may be null, NaN, infinite or negative zero."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_amount(value: Column) -> Column:
    """Check that a value is finite and non-negative. Supports Parquet predicate pushdown.

    The lower bound is negative zero because Parquet, unlike Spark, orders it below zero.
    """
    return (value >= -0.0) & (value < math.inf)


def is_not_negative(value: Column) -> Column:
    """Return true for non-negative values and NaN, and false for null.

    The explicit NaN check is required. Parquet statistics exclude NaN, so pushing down only
    ``value >= 0`` could skip a row group of NaN and negative values and drop its NaN rows.
    """
    return value.isNotNull() & (F.isnan(value) | (value >= 0))


def round_hundredths(value: Column) -> Column:
    """Round a double's shortest decimal representation half up to two places (1.005 to 1.01).

    Equivalent to ``round(value, 2)``, which converts every value to a string. Only values near a
    tie need that conversion; the rest use plain arithmetic, which is several times faster.
    """
    scaled = value * 100
    nearest = F.rint(scaled)
    far_from_tie = (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e11)
    return F.when(far_from_tie, normalize_negative_zero(nearest / 100)).otherwise(
        F.round(value, 2)
    )


def normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0, leaving all other values unchanged."""
    return value + 0.0


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to an inclusive range. NaN maps to the upper bound and null to the lower."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def literal_array(numbers: Sequence[int] | Sequence[float]) -> Column:
    """Build a bigint or double array literal of any length in one call, with no precision loss."""
    all_ints = all(isinstance(number, int) for number in numbers)
    csv_values = ",".join(
        str(number if all_ints else float(number)) for number in numbers
    )
    return F.expr(
        f"cast(split('{csv_values}', ',') AS array<{'bigint' if all_ints else 'double'}>)"
    )
