"""Cover trees of unit vectors, with a dual-tree traversal to find all pairs within a distance.

A node's children cover its points with balls of half its scale, and their centres are separated by
more than that radius. The first child shares its parent's centre, so the levels are nested
(Beygelzimer, Kakade and Langford, 2006). Levels where a node would have one child are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tripmart.llm.arrays import iter_batch_ranges, sizes_to_offsets, concat_ranges

# Tolerance that exceeds the rounding error of a distance derived from a dot product.
EPSILON = 1e-6
CENTRES_PER_BATCH = 256
PAIRS_PER_BATCH = 1 << 15
CELLS_PER_PRODUCT = 1 << 19
MIN_CELLS_FOR_PRODUCT = 512


def cosine_to_euclidean(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree.

    Node ``n`` covers ``points[first[n]:end[n]]``, all within ``radius[n]`` of the first point.
    Node 0 is the root. A node's ``children`` are stored contiguously from ``first_child``. A leaf
    holds one point and is its own only child. ``points`` are the input rows permuted by ``order``.
    """

    points: np.ndarray
    order: np.ndarray
    first: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, base_scale: float) -> CoverTree:
        """Build a tree from one or more points. Scales are ``base_scale`` times powers of two."""
        order = np.arange(len(points))
        spans = [(0, len(points))]
        radii = []
        child_ranges = []
        for node, (first, end) in enumerate(spans):
            if end - first == 1:
                radii.append(0.0)
                child_ranges.append((node, 1))
                continue
            node_points = points[order[first:end]]
            radii.append(
                float(cosine_to_euclidean((node_points @ node_points[0]).min()))
            )
            if radii[-1] > 2 * EPSILON:
                scale = base_scale * 2.0 ** math.floor(
                    math.log2((radii[-1] - EPSILON) / base_scale)
                )
                centres = _build_epsilon_net(node_points, scale)
            else:
                centres = np.arange(end - first)
            order[first:end] = order[first:end][np.argsort(centres, kind="stable")]
            offsets = (
                first + sizes_to_offsets(np.unique(centres, return_counts=True)[1])
            ).tolist()
            child_ranges.append((len(spans), len(offsets) - 1))
            spans.extend(zip(offsets[:-1], offsets[1:], strict=True))
        return cls(
            points[order],
            order,
            *np.array(spans).T,
            np.array(radii),
            *np.array(child_ranges).T,
        )


def _build_epsilon_net(points: np.ndarray, scale: float) -> np.ndarray:
    """Greedily select centres over ``scale`` apart; return each point's first covering centre."""
    min_cosine = 1 - scale**2 / 2
    centres = np.arange(len(points))
    uncovered = np.arange(len(points))
    while len(uncovered):
        candidates = uncovered[:CENTRES_PER_BATCH]
        uncovered = uncovered[CENTRES_PER_BATCH:]
        covers = np.triu(points[candidates] @ points[candidates].T >= min_cosine, 1)
        is_centre = np.ones(len(candidates), bool)
        for index in np.flatnonzero(covers.any(axis=1)).tolist():
            if is_centre[index]:
                centres[candidates[covers[index] & is_centre]] = candidates[index]
                is_centre &= ~covers[index]
        covers = points[uncovered] @ points[candidates[is_centre]].T >= min_cosine
        is_covered = covers.any(axis=1)
        centres[uncovered[is_covered]] = candidates[is_centre][
            covers[is_covered].argmax(axis=1)
        ]
        uncovered = uncovered[~is_covered]
    return centres


def find_linked_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs covering exactly the point pairs with similarity of at least ``min_cosine``.

    A pair is pruned if its balls are too far apart for any link, yielded if they are close enough
    that all their points link, and otherwise expanded into its child pairs. Two leaves are compared
    by cosine similarity. If ``left is right``, each pair is yielded in one order only, and every
    point is also paired with itself.
    """
    max_distance = float(cosine_to_euclidean(min_cosine))
    roots = np.zeros(1, np.int64)
    stack = [iter([(roots, roots, left.points[:1] @ right.points[0])])]
    while stack:
        if (batch := next(stack[-1], None)) is None:
            stack.pop()
            continue
        a, b, cosine = batch
        if left is right:
            a, b, cosine = (values[left.first[a] <= left.first[b]] for values in batch)
        distance = cosine_to_euclidean(cosine)
        radius_sum = left.radius[a] + right.radius[b] + EPSILON
        both_leaves = (left.children[a] == 1) & (right.children[b] == 1)
        is_linked = np.where(
            both_leaves, cosine >= min_cosine, distance + radius_sum <= max_distance
        )
        to_expand = ~both_leaves & ~is_linked & (distance - radius_sum <= max_distance)
        yield a[is_linked], b[is_linked]
        stack.append(
            _iter_child_pairs(left, right, a[to_expand], b[to_expand], max_distance)
        )


def _iter_child_pairs(
    left: CoverTree, right: CoverTree, a: np.ndarray, b: np.ndarray, max_distance: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield child pairs and the cosine similarity of their centres in bounded batches."""
    use_matmul = left.children[a] * right.children[b] >= MIN_CELLS_FOR_PRODUCT
    for left_idx, right_idx in zip(
        a[use_matmul].tolist(), b[use_matmul].tolist(), strict=True
    ):
        yield from _iter_close_child_pairs(
            left, right, left_idx, right_idx, max_distance
        )
    a, b = a[~use_matmul], b[~use_matmul]
    pair_counts = left.children[a] * right.children[b]
    for first, last in iter_batch_ranges(
        sizes_to_offsets(pair_counts), PAIRS_PER_BATCH
    ):
        counts = pair_counts[first:last]
        left_idx = np.repeat(a[first:last], counts)
        right_idx = np.repeat(b[first:last], counts)
        row, column = np.divmod(
            concat_ranges(np.zeros_like(counts), counts), right.children[right_idx]
        )
        left_idx = left.first_child[left_idx] + row
        right_idx = right.first_child[right_idx] + column
        centres = (
            left.points[left.first[left_idx]],
            right.points[right.first[right_idx]],
        )
        yield left_idx, right_idx, np.einsum("ij,ij->i", *centres)


def _iter_close_child_pairs(
    left: CoverTree, right: CoverTree, a: int, b: int, max_distance: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the child pairs of high-fanout nodes whose balls are within ``max_distance``.

    A pair qualifies if ``cosine >= 1 - (s + t) ** 2 / 2`` for the expanded radii ``s`` and ``t``.
    The centres are augmented with three coordinates so a matrix product gives this test's margin.
    """
    rows = left.first_child[a] + np.arange(left.children[a])
    columns = right.first_child[b] + np.arange(right.children[b])
    s = left.radius[rows] + max_distance + EPSILON
    t = right.radius[columns]
    left_centres = left.points[left.first[rows]]
    right_centres = right.points[right.first[columns]]
    left_augmented = np.column_stack([left_centres, s, s**2 / 2 - 1, np.ones(len(s))])
    right_augmented = np.column_stack([right_centres, t, np.ones(len(t)), t**2 / 2])
    block_rows = max(1, CELLS_PER_PRODUCT // len(columns))
    for first in range(0, len(rows), block_rows):
        candidates = np.flatnonzero(
            left_augmented[first : first + block_rows] @ right_augmented.T >= 0
        )
        for start in range(0, len(candidates), PAIRS_PER_BATCH):
            row, column = np.divmod(
                candidates[start : start + PAIRS_PER_BATCH], len(columns)
            )
            cosine = np.einsum(
                "ij,ij->i", left_centres[first + row], right_centres[column]
            )
            yield rows[first + row], columns[column], cosine
