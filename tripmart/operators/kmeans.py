"""K-means from a given first assignment, which MLlib's DataFrame estimator cannot start from."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.labels import first_match
from tripmart.sources.dataset import create_small_df


@dataclass(frozen=True)
class Cluster:
    """How many points a cluster has, and their mean."""

    size: int
    centre: tuple[float, ...]


def refine_clusters(
    points: DataFrame, start: str, coordinates: Sequence[str], iterations: int
) -> dict[int, Cluster]:
    """Move each point to its nearest centre and recompute the centres, ``iterations`` times.

    Column ``start`` puts each point in one of a few numbered clusters. Ties go to the lower number,
    and a cluster that runs empty keeps its centre. Each iteration is one aggregation over the
    cached points, of which one row per cluster and task is shuffled.
    """
    cached = points.select(start, *coordinates).persist()
    try:
        clusters = _compute_centroids(cached, F.col(start), coordinates)
        if len(clusters) < 2:
            return clusters
        distances = {
            f"_to_{no}": _squared_distance(coordinates, position)
            for position, no in enumerate(clusters)
        }
        least = F.least(*distances)
        nearest = first_match((no, F.col(f"_to_{no}") == least) for no in clusters)
        for _ in range(iterations):
            compared = _with_centroids(cached, clusters).withColumns(distances)
            moved = _compute_centroids(compared, nearest, coordinates)
            clusters = {
                no: moved.get(no, Cluster(0, old.centre))
                for no, old in clusters.items()
            }
        return clusters
    finally:
        cached.unpersist()


def _compute_centroids(
    points: DataFrame, cluster: Column, coordinates: Sequence[str]
) -> dict[int, Cluster]:
    means = points.groupBy(cluster.alias("_cluster")).agg(
        F.count("*"), *map(F.avg, coordinates)
    )
    return {
        no: Cluster(size, tuple(centre))
        for no, size, *centre in sorted(means.collect())
    }


def _with_centroids(points: DataFrame, clusters: dict[int, Cluster]) -> DataFrame:
    """As data rather than literals, new centres leave the generated and compiled code as it is."""
    centres = [cluster.centre for cluster in clusters.values()]
    table = create_small_df(
        points.sparkSession, [(centres,)], "centres array<array<double>>"
    )
    return points.withColumn("_centres", table.scalar())


def _squared_distance(coordinates: Sequence[str], position: int) -> Column:
    centre = F.col("_centres")[position]
    offsets = [F.col(name) - centre[axis] for axis, name in enumerate(coordinates)]
    return sum(offset * offset for offset in offsets)
