"""Tests comparing distributed operators with brute-force references on hot keys, ties and nulls."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.datasets import INF, NAN
from tests.solvers import (
    all_shortest_paths,
    sigma_clip,
    exact_pagerank,
    huber_loss,
    minimize_huber_loss,
)
from tripmart.operators.checkpoints import checkpoint_with_size
from tripmart.operators.clipping import clip_groups
from tripmart.operators.graphs import pagerank, shortest_paths
from tripmart.operators.huber import fit_huber
from tripmart.operators.joins import join_on, lookup, tie_breaker
from tripmart.operators.kmeans import Cluster, refine_clusters
from tripmart.operators.ordering import (
    BLOCK_COL,
    number_rows,
    number_rows_within_groups,
    range_partition,
)
from tripmart.operators.quantiles import Interpolated, NearestRank, group_quantiles
from tripmart.session import BROADCAST_BYTES
from tripmart.sources.dataset import create_small_df
from tripmart.sources.parquet import write_and_read_back

EDGE_SCHEMA = "source bigint, target bigint, weight bigint"


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 5000)
    return spark.range(120_000, numPartitions=24).select(key.alias("key"))


def max_group_fraction(df, group_col):
    sizes = [
        size
        for _, size in df.select(group_col.alias("by")).groupBy("by").count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_number_rows_matches_window_row_number(spark, either_scale):
    values = [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -1.0,
        1e300,
        *np.random.default_rng(1).normal(size=3000),
    ]
    df = spark.createDataFrame(pa.table({"value": values}))
    numbered = number_rows(df, ["value"], "no", start=2**40)
    expected_row_number = F.row_number().over(Window.orderBy("value")) + (2**40 - 1)
    assert numbered.rows == len(values)
    assert_same_rows(numbered.frame, df.withColumn("no", expected_row_number))


def test_number_rows_within_groups_handles_many_duplicates(skewed, either_scale):
    df = skewed.withColumn("group", F.col("key") % 50)
    expected_row_number = (
        F.row_number().over(Window.partitionBy("group").orderBy("key")).cast("bigint")
    )
    assert_same_rows(
        number_rows_within_groups(df, ["group"], ["key"], "no"),
        df.withColumn("no", expected_row_number),
    )


def test_range_partition_splits_duplicates_across_blocks(skewed, as_if_large):
    assert max_group_fraction(range_partition(skewed, ["key"]), F.col(BLOCK_COL)) < 0.2


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_matches_regular_join(spark, skewed, either_scale, how, match_nulls):
    lookup_df = create_small_df(
        spark, [(None, 0), (7, 1), (7, 2), (10, 3), (-1, 4)], "key bigint, tag int"
    )
    joined_df = lookup(
        skewed, checkpoint_with_size(lookup_df), ["key"], how, match_nulls=match_nulls
    )
    assert_same_rows(
        joined_df, join_on(skewed, lookup_df, ["key"], how, match_nulls=match_nulls)
    )


def test_large_lookup_distributes_hot_keys(spark, skewed, as_if_large):
    lookup_table = checkpoint_with_size(spark.range(5000).toDF("key"))
    assert (
        max_group_fraction(
            lookup(skewed, lookup_table, ["key"]), F.spark_partition_id()
        )
        < 0.3
    )


def test_duplicates_from_single_input_partition_are_distributed(
    spark, skewed, as_if_large, tmp_path
):
    df = write_and_read_back(skewed.coalesce(1), str(tmp_path)).select(
        (F.col("key") + 1).alias("key")
    )
    assert max_group_fraction(df, F.spark_partition_id()) == 1
    lookup_table = checkpoint_with_size(
        spark.range(5001).selectExpr("id AS key", "-id AS tag")
    )
    joined_df = lookup(df, lookup_table, ["key"], from_scan=True)
    assert_same_rows(joined_df, df.withColumn("tag", -F.col("key")))
    assert max_group_fraction(joined_df, F.spark_partition_id()) < 0.3
    assert (
        max_group_fraction(
            range_partition(df, ["key"], from_scan=True), F.col(BLOCK_COL)
        )
        < 0.2
    )


def test_tie_breaker_uses_partition_id_after_deduplication(skewed, tmp_path):
    keys_df = write_and_read_back(skewed, str(tmp_path)).distinct()
    pairs = keys_df.select(tie_breaker(keys_df), F.spark_partition_id()).collect()
    assert all(
        tie_break_value == partition_id for tie_break_value, partition_id in pairs
    )


def test_shuffled_hash_lookup_distributes_hot_keys(spark, skewed, configure, capsys):
    lookup_table = checkpoint_with_size(
        spark.range(5000).select("id", -F.col("id")).toDF("key", "tag")
    )
    configure({BROADCAST_BYTES.setting: lookup_table.size_bytes // 2})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    joined_df = lookup(skewed, lookup_table, ["key"])
    joined_df.explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out
    assert max_group_fraction(joined_df, F.spark_partition_id()) < 0.3
    assert_same_rows(joined_df, skewed.withColumn("tag", -F.col("key")))


def test_lookup_broadcasts_only_within_size_threshold(spark, skewed, configure, capsys):
    lookup_table = checkpoint_with_size(
        spark.range(100).select("id", F.lit("x" * 50)).toDF("key", "text")
    )
    assert lookup_table.size_bytes == 100 * (24 + 50)
    for threshold, is_shuffled in (
        (lookup_table.size_bytes, False),
        (lookup_table.size_bytes - 1, True),
    ):
        configure({BROADCAST_BYTES.setting: threshold})
        lookup(skewed, lookup_table, ["key"]).explain()
        assert ("Exchange hashpartitioning" in capsys.readouterr().out) == is_shuffled


def test_quantiles_are_exact_for_groups_of_any_size(spark, either_scale):
    rng = np.random.default_rng(2)
    groups = {
        None: rng.normal(size=5001),
        0: np.r_[np.full(3000, 2.5), rng.normal(size=40)],
    }
    groups |= {size: rng.integers(0, 9, size).astype(float) for size in range(1, 40)}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = (0, 0.25, 0.5, 0.99, 1)
    quantiles = {f"i{i}": Interpolated(p) for i, p in enumerate(probabilities)}
    quantiles |= {f"n{i}": NearestRank(p) for i, p in enumerate(probabilities)}
    df = create_small_df(spark, rows, "key int, value double")
    results = group_quantiles(df, ["key"], "value", quantiles, sums=["value"]).collect()
    assert len(results) == len(groups)
    for key, size, total, *actual in results:
        values = np.sort(groups[key])
        nearest_rank_values = [
            values[max(math.ceil(p * size), 1) - 1] for p in probabilities
        ]
        assert (size, total) == (len(values), pytest.approx(values.sum()))
        assert actual == pytest.approx(
            [*np.quantile(values, probabilities), *nearest_rank_values]
        )


def test_quantiles_distinguish_adjacent_and_extreme_doubles(spark, either_scale):
    values_near_one = [1 + step * 2.0**-52 for step in range(50)] + [
        1 + 2.0**-n for n in range(7, 45, 6)
    ]
    values = [
        -INF,
        -1e308,
        -5e-324,
        0.0,
        5e-324,
        *sorted(values_near_one),
        1.7e308,
        INF,
        NAN,
    ]
    ranks = (1, 2, 3, 4, 5, 6, 30, 56, len(values) - 2, len(values) - 1, len(values))
    quantiles = {f"at{rank}": NearestRank((rank - 0.5) / len(values)) for rank in ranks}
    df = create_small_df(
        spark, [(1, value) for value in reversed(values)], "key int, value double"
    )
    _, _, *actual = group_quantiles(df, ["key"], "value", quantiles).first()
    assert list(map(repr, actual)) == [repr(values[rank - 1]) for rank in ranks]


def test_clipping_matches_reference_sigma_clip(spark):
    rng = np.random.default_rng(3)
    groups = [
        rng.lognormal(size=3000).round(2),
        np.r_[1e9 + rng.normal(size=500), 1e18, 0.0],
        np.r_[np.full(100, 0.1), 50.0],
        np.array([]),
        np.array([4.0]),
    ]
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    df = create_small_df(spark, rows, "no int, value double")
    results = clip_groups(df, F.col("no"), F.col("value"), len(groups))
    for values, result in zip(groups, results, strict=True):
        remaining, cuts = sigma_clip(values)
        assert (result.values, result.remaining, result.cuts) == (
            len(values),
            len(remaining),
            cuts,
        )
        if len(values):
            assert result.mean == pytest.approx(remaining.mean(), rel=1e-12)
            assert result.deviation == pytest.approx(
                remaining.std(), rel=1e-6, abs=1e-12
            )


@pytest.mark.parametrize("outlier", [1e200, 1.7e308])
def test_clipping_handles_values_whose_squares_overflow_or_underflow(spark, outlier):
    inliers = np.linspace(4, 6, 50)
    groups = [np.r_[inliers, outlier], inliers * 1e300, inliers * 1e-300]
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    df = create_small_df(spark, rows, "no int, value double")
    results = clip_groups(df, F.col("no"), F.col("value"), len(groups))
    assert [(result.remaining, result.cuts) for result in results] == [
        (50, 1),
        (50, 0),
        (50, 0),
    ]
    for result, scale in zip(results, (1, 1e300, 1e-300), strict=True):
        assert (result.mean / scale, result.deviation / scale) == pytest.approx(
            (5, inliers.std())
        )


def test_kmeans_breaks_ties_by_lowest_id_and_keeps_empty_cluster_centroid(spark):
    points_df = create_small_df(
        spark, [(1, -1.0), (1, 1.0), (2, 0.0), (4, 9.0)], "start int, x double"
    )
    clusters = refine_clusters(points_df, "start", ["x"], iterations=3)
    assert clusters == {
        1: Cluster(3, (0.0,)),
        2: Cluster(0, (0.0,)),
        4: Cluster(1, (9.0,)),
    }


def test_pagerank_handles_dangling_nodes_and_self_loops(spark, either_scale):
    edges = [
        (1, 1, 5),
        (1, 2, 4),
        (2, 1, 3),
        (2, 2, 3),
        (2, 2**62, 1),
        (1, 2**62, 1),
        (-3, 1, 1),
    ]
    scores_df = pagerank(
        checkpoint_with_size(create_small_df(spark, edges, EDGE_SCHEMA))
    )
    assert dict(scores_df.collect()) == pytest.approx(exact_pagerank(edges), abs=1e-11)


def test_shortest_paths_follow_long_chains(spark, either_scale):
    rng = random.Random(4)
    weights = {
        tuple(rng.sample(range(12), 2)): rng.randrange(20, 60) for _ in range(25)
    }
    weights |= {(node, node + 1): 1 for node in range(7)} | {(100, 2**62): 5}
    edges = [(*pair, weight) for pair, weight in weights.items()]
    paths = shortest_paths(
        checkpoint_with_size(create_small_df(spark, edges, EDGE_SCHEMA))
    ).collect()
    assert sorted(paths) == sorted(all_shortest_paths(edges))


@pytest.mark.parametrize("start_rows", [100, 50_000])
def test_huber_fit_minimizes_loss_on_edge_case_groups(spark, either_scale, start_rows):
    rng = np.random.default_rng(5)
    x = rng.uniform(0.1, 30, (1500, 2))
    y_linear = 3 + x @ [2.5, 0.4]
    groups = {
        None: (x, y_linear + rng.standard_cauchy(1500)),
        1: (x, y_linear),
        2: (x, np.where(np.arange(1500) < 745, 20.0, 400.0)),
        3: (np.full((600, 2), 2.0), rng.normal(10, 5, 600)),
        4: (x[:, [0, 0]], rng.uniform(1, 500, 1500)),
        2**62 + 1: (x[:1], y_linear[:1]),
    }
    rows = [
        (key, *point)
        for key, (xs, ys) in groups.items()
        for point in np.c_[xs, ys].tolist()
    ]
    points_df = create_small_df(spark, rows, "key bigint, a double, b double, y double")
    fits = fit_huber(
        points_df, "key", ["a", "b"], "y", start_rows=start_rows
    ).table.frame.collect()
    assert {fit.key: fit.rows for fit in fits} == {
        key: len(ys) for key, (_, ys) in groups.items()
    }
    for fit in fits:
        loss = huber_loss(*groups[fit.key], fit.coefficients)
        assert fit.mean_loss == pytest.approx(loss, abs=1e-12)
        assert loss <= minimize_huber_loss(*groups[fit.key]) * 1.00001 + 1e-9
