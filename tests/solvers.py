"""Simple, unoptimized reference implementations for testing the iterative algorithms."""

from __future__ import annotations

import numpy as np

Edge = tuple[int, int, int]


def exact_pagerank(edges: list[Edge], damping: float = 0.85) -> dict[int, float]:
    """Compute PageRank by solving the linear system instead of iterating."""
    nodes, weights = _adjacency_matrix(edges, absent=0.0)
    weights[weights.sum(axis=1) == 0] = 1.0
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport_vector = np.full(len(nodes), (1 - damping) / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T, teleport_vector
    )
    return dict(zip(nodes, scores, strict=True))


def all_shortest_paths(edges: list[Edge]) -> list[Edge]:
    """Compute all-pairs shortest path distances with the Floyd-Warshall algorithm."""
    nodes, distances = _adjacency_matrix(edges, absent=np.inf)
    for via in range(len(nodes)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    reachable_pairs = np.argwhere(np.isfinite(distances))
    return [
        (nodes[a], nodes[b], int(distances[a, b])) for a, b in reachable_pairs if a != b
    ]


def sigma_clip(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Iteratively drop 3-sigma outliers; return the inliers and the number of clipping passes."""
    n_passes = 0
    while len(set(values)) > 1:
        is_inlier = np.abs(values - values.mean()) <= 3 * values.std()
        if is_inlier.all():
            break
        values, n_passes = values[is_inlier], n_passes + 1
    return values, n_passes


def huber_loss(
    features: np.ndarray, target: np.ndarray, coefficients: list[float]
) -> float:
    """Return the mean Huber loss with a threshold (delta) of 1."""
    error = np.abs(target - coefficients[0] - features @ coefficients[1:])
    return float(np.where(error <= 1, error**2 / 2, error - 0.5).mean())


def minimize_huber_loss(features: np.ndarray, target: np.ndarray) -> float:
    """Return the minimum Huber loss found by iteratively reweighted least squares (IRLS)."""
    design = np.c_[np.ones(len(target)), features]
    sqrt_weights = np.ones(len(target))
    for _ in range(1000):
        coefficients = np.linalg.lstsq(
            design * sqrt_weights[:, None], target * sqrt_weights, 1e-10
        )[0]
        sqrt_weights = np.maximum(np.abs(target - design @ coefficients), 1) ** -0.5
    return huber_loss(features, target, list(coefficients))


def lloyd_kmeans(
    points: np.ndarray, initial_labels: np.ndarray, iterations: int
) -> dict[int, list[float]]:
    """Run Lloyd's k-means and return each cluster's size followed by its centroid coordinates."""
    cluster_ids, labels = np.unique(initial_labels), initial_labels
    centroids = np.array(
        [
            points[initial_labels == cluster_id].mean(axis=0)
            for cluster_id in cluster_ids
        ]
    )
    for _ in range(iterations):
        labels = cluster_ids[
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        ]
        for i, cluster_id in enumerate(cluster_ids):
            if (labels == cluster_id).any():
                centroids[i] = points[labels == cluster_id].mean(axis=0)
    return {
        cluster_id: [(labels == cluster_id).sum(), *centroids[i]]
        for i, cluster_id in enumerate(cluster_ids)
    }


def _adjacency_matrix(edges: list[Edge], absent: float) -> tuple[list[int], np.ndarray]:
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    node_index = {node: i for i, node in enumerate(nodes)}
    matrix = np.full((len(nodes), len(nodes)), absent)
    for source, target, weight in edges:
        matrix[node_index[source], node_index[target]] = weight
    return nodes, matrix
