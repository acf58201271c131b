"""K-means clustering of trips by distance, duration and fare."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.labels import DISTANCE_CATEGORIES, distance_category
from tripmart.models.training import get_plausible_trips
from tripmart.operators.kmeans import refine_clusters
from tripmart.schemas import DISTANCE, FARE
from tripmart.sources.dataset import create_small_df, raw_trips

FEATURE_COLUMNS = (DISTANCE, "minutes", FARE)


def cluster_trips(raw_trips: DataFrame, iterations: int = 10) -> DataFrame:
    """Run k-means seeded with the distance categories and return cluster sizes and centroids.

    Features are log-transformed, so distances reflect ratios and are independent of units.
    """
    category_no = distance_category(
        F.col(DISTANCE), range(1, len(DISTANCE_CATEGORIES) + 1)
    )
    points = get_plausible_trips(raw_trips).select(
        category_no.alias("category_no"),
        *[F.log(name).alias(name) for name in FEATURE_COLUMNS],
    )
    clusters = refine_clusters(points, "category_no", FEATURE_COLUMNS, iterations)
    return create_small_df(
        raw_trips.sparkSession,
        [
            (idx, cluster.size, *map(math.exp, cluster.centre))
            for idx, cluster in clusters.items()
        ],
        "cluster_no int, trips bigint, "
        "centre_miles double, centre_minutes double, centre_fare double",
    )


def trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plausible trips into five clusters by distance, duration and fare.

    Returns one row per cluster with its trip count and the geometric mean of each feature.
    """
    return cluster_trips(raw_trips(spark, data_dir))
