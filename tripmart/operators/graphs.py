"""PageRank and shortest paths over weighted edges with columns ``source``, ``target``, ``weight``.

In both algorithms, each iteration joins the edges with the node state, aggregates and checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.checkpoints import (
    SizedTable,
    checkpoint_with_metrics,
    checkpoint_with_size,
)
from tripmart.operators.joins import SkewAwareJoiner, lookup


def weighted_degrees(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the total weight of its ``outgoing`` and ``incoming`` edges."""
    out_weights = edges.select("source", "weight", F.lit(0)).toDF(
        "node", "outgoing", "incoming"
    )
    return (
        out_weights.union(edges.select("target", F.lit(0), "weight"))
        .groupBy("node")
        .agg(F.sum("outgoing").alias("outgoing"), F.sum("incoming").alias("incoming"))
    )


def pagerank(
    edges: SizedTable, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``, a random walk's stationary probability.

    With probability ``damping``, the walk follows an edge chosen by weight. Otherwise, and always
    from a dangling node, it teleports to a random node. Iteration stops when the L1 change is below
    ``tolerance``, which is guaranteed because the change shrinks by a factor of ``damping`` per step.
    """
    nodes = checkpoint_with_size(weighted_degrees(edges.frame))
    num_nodes = max(nodes.rows, 1)
    edge_joiner = SkewAwareJoiner(edges.frame, ["source"])
    score = F.col("score")
    outgoing = F.col("outgoing")
    next_scores = nodes.frame.withColumns(
        {"score": F.lit(1 / num_nodes), "change": F.lit(1.0)}
    )
    while True:
        scores, metrics = checkpoint_with_metrics(
            next_scores.select("node", "outgoing", "score", "change"),
            change=F.sum("change"),
            stranded=F.sum(F.when(outgoing == 0, score).otherwise(0.0)),
        )
        if (metrics["change"] or 0) < tolerance:
            return scores.select("node", "score")
        score_per_weight = SizedTable(scores, nodes.rows).select(
            F.col("node").alias("source"),
            F.try_divide(score, outgoing).alias("per_weight"),
        )
        contributions = edge_joiner.match(score_per_weight, "inner").select(
            F.col("target").alias("node"),
            (F.col("per_weight") * F.col("weight")).alias("inflow"),
        )
        teleport_prob = (1 - damping + damping * metrics["stranded"]) / num_nodes
        new_score = teleport_prob + damping * F.zeroifnull(F.sum("inflow"))
        next_scores = (
            scores.unionByName(contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max(outgoing).alias("outgoing"),
                new_score.alias("score"),
                F.abs(new_score - F.max(score)).alias("change"),
            )
        )


def shortest_paths(edges: SizedTable) -> DataFrame:
    """Return the shortest path ``length`` from each ``source`` to every other reachable ``target``.

    Weights must be positive integers. Each iteration extends the newly improved paths by one edge,
    until no path improves.
    """
    next_hops = edges.select(F.col("source").alias("via"), "target", "weight")
    length = F.col("length")
    is_improved = F.col("fresh")
    candidates = edges.frame.select(
        "source", "target", F.col("weight").alias("length"), F.lit(True).alias("fresh")
    )
    while True:
        shortest = F.min(F.struct(length, is_improved))
        paths, metrics = checkpoint_with_metrics(
            candidates.filter(F.col("source") != F.col("target"))
            .groupBy("source", "target")
            .agg(shortest["length"].alias("length"), shortest["fresh"].alias("fresh")),
            improved=F.count_if(is_improved),
        )
        if not metrics["improved"]:
            return paths.drop("fresh")
        frontier = paths.filter(is_improved).withColumnRenamed("target", "via")
        extended_paths = lookup(frontier, next_hops, ["via"], "inner").select(
            "source", "target", length + F.col("weight"), is_improved
        )
        candidates = paths.withColumn("fresh", F.lit(False)).union(extended_paths)
