"""Sigma clipping: iteratively remove outliers around each group's mean until convergence."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripmart.functions.numbers import literal_array
from tripmart.operators.checkpoints import checkpoint

# Sums of squares are centred on a pivot. If the pivot is more than this many standard deviations
# from the mean, the variance loses too much precision, so the pass is rerun centred on the mean.
MAX_PIVOT_DISTANCE = 1000
# Offsets are scaled by a power of two near the largest magnitude so that their squares neither
# overflow nor underflow. The pass is rerun if the scale's exponent is off by more than this.
FARTHEST_UNIT = 300


@dataclass
class ClippedGroup:
    """Clipping state of one group, which retains its values from ``lowest`` to ``highest``."""

    values: int = 0
    remaining: int = 0
    cuts: int = 0
    mean: float = 0.0
    deviation: float = 0.0
    lowest: float = -math.inf
    highest: float = math.inf
    exponent: int = 0
    settled: bool = False

    def advance(self, stats: Row, num_sigmas: float) -> None:
        """Update the state from one pass's aggregates and tighten the bounds if outliers remain."""
        self.values = self.values or stats.size
        self.remaining = stats.size
        if stats.least == stats.greatest:
            self.mean, self.deviation, self.settled = stats.least, 0.0, True
            return
        max_abs = max(abs(stats.least), abs(stats.greatest))
        if math.isinf(max_abs):
            self.mean, self.deviation, self.settled = (
                stats.least + stats.greatest,
                math.nan,
                True,
            )
            return
        exponent = math.frexp(max_abs)[1] - 1
        if abs(exponent - self.exponent) > FARTHEST_UNIT:
            self.exponent, self.mean = exponent, 0.0
            return
        scale = 2.0**self.exponent
        shift = stats.offsets / stats.size
        scaled_std = math.sqrt(max(stats.squares / stats.size - shift * shift, 0.0))
        pivot, self.mean, self.deviation = (
            self.mean,
            self.mean + shift * scale,
            scaled_std * scale,
        )
        if self.mean != pivot and abs(shift) > MAX_PIVOT_DISTANCE * scaled_std:
            return
        low = self.mean - num_sigmas * self.deviation
        high = self.mean + num_sigmas * self.deviation
        if stats.least < low or stats.greatest > high:
            self.lowest, self.highest = max(self.lowest, low), min(self.highest, high)
            self.cuts += 1
        else:
            self.settled = True


def clip_groups(
    df: DataFrame,
    group: Column,
    value: Column,
    group_count: int,
    num_sigmas: float = 3.0,
) -> list[ClippedGroup]:
    """Sigma-clip ``value`` in a fixed number of groups, where ``group`` is a zero-based index.

    The input is scanned once to compute value counts. Each pass then aggregates those counts to
    one row per group.
    """
    counts = checkpoint(df.groupBy(group.alias("group"), value.alias("value")).count())
    states = [ClippedGroup() for _ in range(group_count)]
    while group_stats := _aggregate_active_groups(counts, states):
        for row in group_stats:
            states[row.group].advance(row, num_sigmas)
        if all(state.settled or not state.values for state in states):
            break
    return states


def _aggregate_active_groups(
    counts: DataFrame, states: list[ClippedGroup]
) -> list[Row]:
    """Collect the count, range and centred sums of each unconverged group's retained values."""
    group = F.col("group")
    value = F.col("value")
    count = F.col("count")
    lower_bound = literal_array([state.lowest for state in states])[group]
    upper_bound = literal_array([state.highest for state in states])[group]
    scale = literal_array([2.0**state.exponent for state in states])[group]
    offset = (
        value / scale - literal_array([state.mean for state in states])[group] / scale
    )
    is_active = literal_array([int(not state.settled) for state in states])[group] == 1
    return (
        counts.filter(is_active & value.between(lower_bound, upper_bound))
        .groupBy(group)
        .agg(
            F.sum(count).alias("size"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            F.sum(count * offset).alias("offsets"),
            F.sum(count * offset * offset).alias("squares"),
        )
        .collect()
    )
