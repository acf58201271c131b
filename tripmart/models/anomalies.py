"""Compute trip anomaly scores to detect meter faults that rule-based checks miss.

Each signal bins one feature and measures how rare a trip's bin is among trips with the same
context, such as its fare given rate code, distance and duration. The surprisal is the log ratio of
the modal bin's count to the count of the trip's bin. A globally common fare can therefore be
anomalous for a particular trip, while a context with too little data contributes no surprisal.

Bin counts are smoothed using adjacent bins, so a value just outside a common bin is not flagged as
a fault.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.labels import first_match, time_of_day
from tripmart.functions.trips import trip_minutes
from tripmart.operators.checkpoints import SizedTable, checkpoint_with_metrics
from tripmart.operators.joins import lookup
from tripmart.schemas import (
    CHARGE_COLUMNS,
    DISTANCE,
    FARE,
    PICKUP,
    REQUIRED_COLUMNS,
    ROUTE,
)
from tripmart.sources.dataset import raw_trips

NEIGHBOUR_SHARE = 0.25


@dataclass(frozen=True)
class Signal:
    """A binned feature and the context columns its frequency is conditioned on."""

    name: str
    band: str
    context: tuple[str, ...] = ()

    def context_key(self) -> Column:
        """Return a hash key for the context. xxhash64 skips nulls, so null flags are hashed too."""
        parts = [
            f"'{self.name}'",
            *(f"{column}, {column} IS NULL" for column in self.context),
        ]
        return F.expr(f"xxhash64({', '.join(parts)})")

    def cell_key(self) -> Column:
        """Return a hash key for the (context, bin) pair."""
        return F.xxhash64(self.context_key(), self.band)


SIGNALS = (
    Signal("pickup_month", "_month"),
    Signal("distance", "_miles"),
    Signal("distance_for_route", "_miles", ROUTE),
    Signal("duration_for_distance", "_minutes", ("_miles", "_day_part")),
    Signal("fare_for_trip", "_fare", ("rate_code", "_miles", "_minutes")),
    Signal("tip_for_payment", "_tip", ("payment_type",)),
    Signal("surcharges_for_tariff", "_surcharges", ("rate_code",)),
    Signal("total_for_charges", "_shortfall"),
)


def fit_surprisals(trips: DataFrame) -> dict[str, SizedTable]:
    """Build a lookup table per signal with the surprisal of each non-modal (context, bin) pair.

    All signals are counted in one pass. A context has at most a few thousand bins.
    """
    cells = [
        F.struct(
            signal.context_key().alias("context"), F.col(signal.band).alias("band")
        )
        for signal in SIGNALS
    ]
    window = Window.partitionBy("context")
    mode_count = F.max("count").over(window)
    local_max = F.max("count").over(window.orderBy("band").rangeBetween(-1, 1))
    surprisal = F.log(
        (mode_count + 1) / (F.greatest("count", local_max * NEIGHBOUR_SHARE) + 1)
    )
    surprisals, counts = checkpoint_with_metrics(
        _add_binned_features(trips)
        .select(F.posexplode(F.array(*cells)).alias("signal", "keys"))
        .groupBy("signal", "keys.context", "keys.band")
        .count()
        .select(
            "signal",
            F.xxhash64("context", "band").alias("_cell"),
            surprisal.alias("surprise"),
        )
        .filter(F.col("surprise") > 0),
        **{
            signal.name: F.count_if(F.col("signal") == i)
            for i, signal in enumerate(SIGNALS)
        },
    )
    return {
        signal.name: SizedTable(
            surprisals.filter(F.col("signal") == i), counts[signal.name]
        ).select("_cell", F.col("surprise").alias(f"_{signal.name}"))
        for i, signal in enumerate(SIGNALS)
    }


def score_trips(trips: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` and ``main_signal``, using surprisals fitted on the same trips.

    The score is the L2 norm of the surprisals, so one strong signal outweighs many weak ones. A
    trip with no surprisal on any signal has a score of 0 and a null main signal.
    """
    tables = fit_surprisals(trips)
    scored = binned = _add_binned_features(trips)
    for signal in SIGNALS:
        keyed, skew_ref = (
            df.withColumn("_cell", signal.cell_key()) for df in (scored, binned)
        )
        scored = lookup(keyed, tables[signal.name], ["_cell"], skewed_like=skew_ref)
    surprisals = {signal.name: F.col(f"_{signal.name}") for signal in SIGNALS}
    score = F.sqrt(reduce(operator.add, (col * col for col in surprisals.values())))
    max_surprisal = F.col("_strongest")
    top_signal = first_match(
        (name, col == max_surprisal) for name, col in surprisals.items()
    )
    main_signal = F.when(max_surprisal > 0, top_signal)
    return (
        scored.withColumns(
            {f"_{name}": F.zeroifnull(col) for name, col in surprisals.items()}
        )
        .withColumn("_strongest", F.greatest(*surprisals.values()))
        .select(
            *trips.columns,
            score.alias("anomaly_score"),
            main_signal.alias("main_signal"),
        )
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every raw trip for anomalies in time, route, distance, duration and charges.

    A higher ``anomaly_score`` means a rarer trip. ``main_signal`` names the largest contributor to
    the score.
    """
    return score_trips(raw_trips(spark, data_dir)).select(
        "source_file",
        "vendor_id",
        *ROUTE,
        *REQUIRED_COLUMNS,
        "tip_amount",
        "total_amount",
        "anomaly_score",
        "main_signal",
    )


def _add_binned_features(trips: DataFrame) -> DataFrame:
    fare, tip = F.col(FARE), F.col("tip_amount")
    fee_cols = [
        F.zeroifnull(name)
        for name in CHARGE_COLUMNS
        if name not in (FARE, "tip_amount")
    ]
    surcharges = reduce(operator.add, fee_cols)
    shortfall = fare + F.zeroifnull(tip) + surcharges - F.col("total_amount")
    return trips.withColumns(
        {
            "_month": F.year(PICKUP) * 12 + F.month(PICKUP),
            "_day_part": time_of_day(F.col(PICKUP)),
            "_miles": _signed_log_bin(F.col(DISTANCE), unit=0.05, per_log_unit=2),
            "_minutes": _signed_log_bin(trip_minutes(), unit=0.5, per_log_unit=2),
            "_fare": _signed_log_bin(fare, unit=0.5, per_log_unit=3),
            "_tip": _signed_log_bin(F.try_divide(tip, fare), unit=0.05, per_log_unit=2),
            "_surcharges": _signed_log_bin(surcharges, unit=2, per_log_unit=1),
            "_shortfall": _signed_log_bin(shortfall, unit=0.1, per_log_unit=1),
        }
    )


def _signed_log_bin(value: Column, unit: float, per_log_unit: int) -> Column:
    """Return a signed bin: linear near zero, logarithmic past ``unit``, null for NaN/infinity."""
    magnitude = F.rint(F.log1p(F.abs(value) / unit) * per_log_unit)
    return F.nanvl(F.signum(value) * magnitude, F.lit(None)).try_cast("int")
