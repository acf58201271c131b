"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import Materializer
from tripmart.operators.checkpoints import SizedTable, checkpoint_with_size
from tripmart.operators.joins import lookup


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two integer columns. Large-star and small-star steps alternate until the graph is
    a star forest (Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, 2014). Each step is a
    partial aggregation and a skew-aware lookup, so no task collects all neighbours of a hub node.
    """
    left, right = (F.col(name) for name in edges.columns)
    edges = edges.filter(left != right).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("root")
    )
    while True:
        edges = materialize(_large_star(_small_star(edges)))
        if _is_star_forest(edges):
            return edges


def _find_min_neighbours(edges: DataFrame) -> SizedTable:
    return checkpoint_with_size(
        edges.groupBy("node").agg(F.min("root").alias("smallest"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and all its smaller neighbours, to the smallest of them."""
    source = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup(edges, _find_min_neighbours(edges), ["node"])
    return joined.select(source.alias("node"), F.col("smallest").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    min_neighbours = _find_min_neighbours(edges).select(
        F.col("node").alias("root"), "smallest"
    )
    joined = lookup(edges, min_neighbours, ["root"])
    return joined.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (n, up)")
    degrees = endpoints.groupBy("n").agg(
        F.max("up").alias("up"), F.count("*").alias("degree")
    )
    return degrees.filter("up = 1 AND degree > 1").count() == 0
