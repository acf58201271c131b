"""Shared training utilities for small classifiers: sampling, optimization and calibration."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import sigmoid

LBFGS_HISTORY_SIZE = 20


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return ``text`` and a boolean ``label`` for at most ``max_docs`` ids, sampled by hash.

    The limit keeps the labels small enough to broadcast. Null ids and labels are ignored, and an id
    with conflicting labels is treated as positive.
    """
    valid_df = labels.select(
        "doc_id", (F.col(label_col).cast("int") > 0).alias("label")
    ).dropna()
    doc_labels = valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_docs)
    return (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").drop("doc_id")
    )


def sample_distinct_rows(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect the ``max_rows`` distinct rows with the smallest hashes. Row size must be bounded."""
    return df.distinct().orderBy(F.xxhash64(*df.columns)).limit(max_rows).toArrow()


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Run L-BFGS on a strictly convex objective that returns its value and gradient.

    Stops when the relative decrease over the last five steps falls below ``tolerance``.
    """
    point, (loss, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    recent_losses = deque([np.inf], maxlen=5)
    while recent_losses[0] - loss > tolerance * abs(loss) and gradient.any():
        recent_losses.append(loss)
        direction = _descent_direction(gradient, history)
        while (trial := objective(point + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        point, (loss, gradient) = point + direction, trial
    return point


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to targets in [0, 1] with a unit Gaussian prior of mean ``prior``."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        deviation = weights - prior
        loss = (
            np.logaddexp(0, logits).sum() - targets @ logits + deviation @ deviation / 2
        )
        return loss, (sigmoid(logits) - targets) @ features + deviation

    return minimize(objective, prior, tolerance=1e-9)
