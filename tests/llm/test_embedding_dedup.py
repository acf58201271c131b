"""Test cover trees and embedding similarity links against brute-force results."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.plain import reference_clusters_and_links
from tripmart.llm.cover_tree import (
    CoverTree,
    cosine_to_euclidean,
    find_linked_node_pairs,
)
from tripmart.llm.embedding_dedup import TreePartitioning, link_embeddings
from tripmart.sources.dataset import create_small_df

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def clustered(seed, count, dimensions):
    """Generate clustered unit vectors with varied spread, so many pairs lie near any threshold."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(12, dimensions))
    noise_scales = rng.choice([0, 1e-9, 0.02, 0.2, 0.35, 2], size=(count, 1))
    points = centres[rng.integers(12, size=count)] + noise_scales * rng.normal(
        size=(count, dimensions)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def find_pairs_with_cover_tree(left, right, min_cosine):
    pair_counts = np.zeros((len(left.points), len(right.points)), int)
    for left_nodes, right_nodes in find_linked_node_pairs(left, right, min_cosine):
        for a, b in zip(left_nodes, right_nodes, strict=True):
            rows = left.order[left.first[a] : left.end[a]]
            columns = right.order[right.first[b] : right.end[b]]
            pair_counts[np.ix_(rows, columns)] += 1
            if left is right and a != b:
                pair_counts[np.ix_(columns, rows)] += 1
    return pair_counts


def outcome(result_df):
    rows = result_df.collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    return Counter((row.vec_id, row.component_id, row.n_links) for row in rows)


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(clustered(1, 700, 6), 0.5)
    for node in np.flatnonzero(tree.radius > 1e-4):
        children = tree.first_child[node] + np.arange(tree.children[node])
        covered = tree.points[tree.first[node] : tree.end[node]]
        centres = tree.points[tree.first[children]]
        scale = 0.5 * 2 ** math.floor(math.log2(tree.radius[node] / 0.5))
        assert (
            np.linalg.norm(covered - covered[0], axis=1).max()
            <= tree.radius[node] + 1e-7
        )
        assert tree.first[children[0]] == tree.first[node]
        assert tree.radius[children].max() <= scale + 1e-7
        assert (
            cosine_to_euclidean(
                (centres @ centres.T)[np.triu_indices(len(centres), 1)]
            ).min()
            > scale
        )


@pytest.mark.parametrize("dimensions", [2, 6, 64])
@pytest.mark.parametrize("min_cosine", [0.3, 0.9, 0.999])
def test_traversal_finds_each_pair_once(dimensions, min_cosine):
    left_points = clustered(1, 500, dimensions)
    right_points = clustered(2, 300, dimensions)
    left, right = (
        CoverTree.build(points, cosine_to_euclidean(min_cosine))
        for points in (left_points, right_points)
    )
    assert np.array_equal(
        find_pairs_with_cover_tree(left, right, min_cosine),
        left_points @ right_points.T >= min_cosine,
    )
    assert np.array_equal(
        find_pairs_with_cover_tree(left, left, min_cosine),
        left_points @ left_points.T >= min_cosine,
    )


def test_dense_cluster_is_linked_without_enumerating_pairs():
    points = 1 + 0.01 * np.random.default_rng(3).normal(size=(2000, 32))
    tree = CoverTree.build(points / np.linalg.norm(points, axis=1, keepdims=True), 0.45)
    assert (
        sum(
            len(left_nodes) for left_nodes, _ in find_linked_node_pairs(tree, tree, 0.9)
        )
        == 1
    )


@pytest.mark.parametrize(
    ("dimensions", "sizes"),
    [(64, TreePartitioning()), (5, TreePartitioning(part_rows=20, sample_rows=100))],
)
def test_links_match_brute_force(spark, dimensions, sizes):
    points = clustered(4, 600, dimensions)
    ids = np.random.default_rng(5).permutation(600).tolist()
    vectors_df = create_small_df(
        spark, list(zip(ids, (3 * points).tolist(), strict=True)), EMBEDDING_SCHEMA
    )
    expected = reference_clusters_and_links(ids, points @ points.T >= 0.9)
    assert outcome(link_embeddings(vectors_df, sizes=sizes)) == expected


def test_handles_edge_case_vectors_and_column_name_collisions(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-310, 1e-310]),
        (None, [2.0, 2.1]),
    ]
    rows += [(30, [1.0, 1.0, 0.0])] * 2 + [(31, [1.0, 1.0, 0.1]), (None, [-1.0, 0.0])]
    vectors_df = create_small_df(spark, rows, EMBEDDING_SCHEMA).withColumns(
        {"kept": F.lit("x"), "node": F.lit(1)}
    )
    assert outcome(
        link_embeddings(vectors_df, sizes=TreePartitioning(sample_rows=1))
    ) == Counter(
        [(i, i, 0) for i in range(12)]
        + [(20, 20, 2), (21, 20, 2), (None, 20, 2), (None, None, 0)]
        + [(30, 30, 2), (30, 30, 2), (31, 30, 2)]
    )


def test_empty_table(spark):
    assert link_embeddings(create_small_df(spark, [], EMBEDDING_SCHEMA)).collect() == []
