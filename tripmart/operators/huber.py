"""Linear regression with the Huber loss, for any number of groups of any size at once.

Each group starts from the exact fit of a bounded sample. Damped Newton steps over all its rows
then refine that fit. A step is one aggregation of a few sums per group, so no task ever holds a
group's rows, and two or three steps usually do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType

from tripmart.operators.checkpoints import (
    SizedTable,
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_with_size,
)
from tripmart.operators.joins import SkewAwareJoiner, lookup
from tripmart.operators.records import map_records
from tripmart.schemas import build_schema

INIT_SAMPLE_ROWS = 50_000
MIN_DAMPING = 1e-6

# A search ends when the next step promises less than this share of the loss, or next to nothing.
RELATIVE_TOLERANCE = 1e-8
TOLERANCE_PER_ROW = 1e-10

_DOUBLE_ARRAY = ArrayType(DoubleType())
_SOLVER_STATE_SCHEMA = build_schema(
    trial=_DOUBLE_ARRAY,
    best=_DOUBLE_ARRAY,
    sums=_DOUBLE_ARRAY,
    damping=DoubleType(),
    settled=BooleanType(),
)


@dataclass(frozen=True)
class HuberFits:
    """A table with one row per ``key``: its ``rows``, ``mean_loss`` and ``coefficients``.

    The intercept is the first coefficient; those of the ``features`` follow in order.
    """

    table: SizedTable
    key: str
    features: tuple[str, ...]

    def predict(self, rows: DataFrame, name: str, *, min_rows: int = 1) -> DataFrame:
        """Add the fitted value, which is null only if there was nothing at all to learn from.

        A key that had fewer than ``min_rows`` rows, or none, gets the fit of the largest group.
        """
        terms = [F.lit(1.0), *map(F.col, self.features)]
        largest = self.table.frame.orderBy(F.desc("rows"), self.key).first()
        fallback = largest.coefficients if largest else [None] * len(terms)
        trusted = SizedTable(
            self.table.frame.where(F.col("rows") >= min_rows), self.table.rows
        )
        fits = trusted.select(self.key, *_array_to_columns("coefficients", len(terms)))
        fitted = sum(
            term * F.coalesce(f"_c{i}", F.lit(fallback[i]))
            for i, term in enumerate(terms)
        )
        joined = lookup(rows, fits, [self.key], match_nulls=True)
        return joined.select(*rows.columns, fitted.alias(name))


@dataclass(frozen=True)
class _SolverState:
    """The coefficients to try next, and the best so far with their ``sums`` (see ``_sums``).

    A step solves the Newton equations with the outliers' reweighted curvature mixed in by
    ``damping``. At 1 that is reweighted least squares, which cannot raise the loss.
    """

    trial: list[float]
    best: list[float] | None = None
    sums: list[float] | None = None
    damping: float = 1.0
    settled: bool = False

    def advanced(self, trial_sums: Sequence[float], rows: int) -> _SolverState:
        """Keep the trial if it lowered the loss, damp harder if not, and choose the next one."""
        if self.sums is None or trial_sums[0] < self.sums[0]:
            damping = max(self.damping / 10, MIN_DAMPING)
            search = replace(
                self, best=self.trial, sums=list(trial_sums), damping=damping
            )
        elif self.damping < 1:
            search = replace(self, damping=min(self.damping * 10, 1.0))
        else:
            return replace(self, settled=True)
        gain = max(search._step(damping)[1] for damping in (MIN_DAMPING, 1.0))
        return replace(
            search,
            trial=(search.best + search._step(search.damping)[0]).tolist(),
            settled=bool(
                gain <= RELATIVE_TOLERANCE * search.sums[0] + TOLERANCE_PER_ROW * rows
            ),
        )

    def _step(self, damping: float) -> tuple[np.ndarray, float]:
        """The step away from the best coefficients, and the fall in loss that it promises."""
        size = len(self.best)
        descent = np.array(self.sums[1 : size + 1])
        inliers, outliers = np.reshape(self.sums[size + 1 :], (2, -1))
        curvature = np.zeros((size, size))
        curvature[np.triu_indices(size)] = inliers + damping * outliers
        curvature += np.triu(curvature, 1).T
        scale = np.sqrt(np.where(np.diag(curvature) > 0, np.diag(curvature), 1.0))
        scaled = np.linalg.lstsq(
            curvature / np.outer(scale, scale), descent / scale, 1e-12
        )[0]
        return scaled / scale, float(descent @ (scaled / scale)) / 2


def fit_huber(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    threshold: float = 1.0,
    start_rows: int = INIT_SAMPLE_ROWS,
) -> HuberFits:
    """Fit ``target`` to finite ``features`` for each value of a numeric ``key``, null included.

    Residuals up to ``threshold`` count squared; larger ones count only in proportion to their size.
    About ``start_rows`` of each group give its warm start. Steps go on until every fit has settled.
    """
    terms = ["1D", *(f"_x{i}" for i in range(len(features)))]
    values = [F.col(name).cast("double") for name in (*features, target)]
    training = checkpoint(points.select(key, *values).toDF("_key", *terms[1:], "_y"))
    keyed = SkewAwareJoiner(training, ["_key"])
    searches = _fit_initial_coefficients(keyed, terms[1:], threshold, start_rows)
    while True:
        searches, seen = checkpoint_with_metrics(
            searches,
            groups=F.count("*"),
            unsettled=F.count_if(~F.col("search.settled")),
        )
        if not seen["unsettled"]:
            break
        searches = _run_newton_step(
            searches, seen["unsettled"], keyed, terms, threshold
        )
    fits = searches.select(
        F.col("_key").alias(key),
        "rows",
        F.col("search.best").alias("coefficients"),
        (F.col("search.sums")[0] / F.col("rows")).alias("mean_loss"),
    )
    return HuberFits(SizedTable(fits, seen["groups"]), key, tuple(features))


def _fit_initial_coefficients(
    points: SkewAwareJoiner, features: Sequence[str], threshold: float, limit: int
) -> DataFrame:
    """Fit a sample of each group in a task, as the first trial for all of its rows."""
    schema = build_schema(
        _key=points.rows.schema["_key"].dataType,
        rows=LongType(),
        search=_SOLVER_STATE_SCHEMA,
    )
    layout = to_arrow_schema(schema)

    def start(sample: pa.Table) -> pa.Table:
        x = np.column_stack(
            [np.ones(len(sample)), *(sample[name] for name in features)]
        )
        y = sample["_y"].to_numpy()
        search = _SolverState(np.linalg.lstsq(x, y, 1e-10)[0].tolist())
        while not search.settled:
            search = search.advanced(
                _loss_statistics(x, y - x @ search.trial, threshold), len(y)
            )
        search = _SolverState(search.best, damping=0.01)
        rows = sample["count"][0].as_py()
        record = {
            "_key": sample["_key"][0].as_py(),
            "rows": rows,
            "search": asdict(search),
        }
        return pa.Table.from_pylist([record], layout)

    sized = points.match(
        checkpoint_with_size(points.rows.groupBy("_key").count()), match_nulls=True
    )
    sample = sized.where(F.rand(seed=0) * F.col("count") < limit)
    return sample.groupBy("_key").applyInArrow(start, schema)


def _run_newton_step(
    searches: DataFrame,
    unsettled: int,
    points: SkewAwareJoiner,
    terms: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Evaluate each unsettled search's trial on all rows of its group, and advance the search."""

    def advance(
        _key: Any, rows: int, search: dict, sums: list | None
    ) -> Iterator[dict[str, Any]]:
        if sums is not None:
            search = asdict(_SolverState(**search).advanced(sums, rows))
        yield {"_key": _key, "rows": rows, "search": search}

    trials = SizedTable(searches.where(~F.col("search.settled")), unsettled).select(
        "_key", *_array_to_columns("search.trial", len(terms))
    )
    fitted = " + ".join(f"_c{i} * {term}" for i, term in enumerate(terms))
    sums = (
        points.match(trials, "inner", match_nulls=True)
        .withColumn("_r", F.expr(f"_y - ({fitted})"))
        .groupBy("_key")
        .agg(_loss_statistics_expr(terms, threshold).alias("sums"))
    )
    evaluated = (
        searches.unionByName(sums, allowMissingColumns=True)
        .groupBy("_key")
        .agg(
            *[
                F.first(name, ignorenulls=True).alias(name)
                for name in ("rows", "search", "sums")
            ]
        )
    )
    return map_records(evaluated, advance, searches.schema)


def _loss_statistics(
    x: np.ndarray, residuals: np.ndarray, threshold: float
) -> list[float]:
    """The loss, its downhill gradient, and the curvature of the inliers and of the outliers."""
    pull = np.clip(residuals, -threshold, threshold)
    inlier = pull == residuals
    outlier_weight = ~inlier * threshold / np.maximum(np.abs(residuals), threshold)
    upper = np.triu_indices(x.shape[1])
    curvatures = [((x.T * weight) @ x)[upper] for weight in (inlier, outlier_weight)]
    return np.concatenate(
        [[np.sum(pull * (residuals - pull / 2))], pull @ x, *curvatures]
    ).tolist()


def _loss_statistics_expr(terms: Sequence[str], threshold: float) -> Column:
    """``_sums`` as an aggregate over the residual ``_r``."""
    limit = f"{float(threshold)!r}D"
    pull = f"greatest(-{limit}, least({limit}, _r))"
    weights = (
        f"if(abs(_r) <= {limit}, 1D, 0D)",
        f"if(abs(_r) <= {limit}, 0D, {limit} / abs(_r))",
    )
    products = [f"{a} * {b}" for a, b in combinations_with_replacement(terms, 2)]
    summands = [
        f"{pull} * (_r - {pull} / 2)",
        *(f"{pull} * {term}" for term in terms),
        *(f"{weight} * ({product})" for weight in weights for product in products),
    ]
    return F.expr(f"array({', '.join(f'sum({summand})' for summand in summands)})")


def _array_to_columns(array: str, size: int) -> list[Column]:
    return [F.col(array)[i].alias(f"_c{i}") for i in range(size)]
