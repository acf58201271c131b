"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

All tasks share the top level of the tree: centres selected by farthest-first traversal divide the
sphere into cells, each with a measured covering radius. Each partition of a cell builds its own
tree in a task. Two trees are compared only if the balls of their cells are within the distance
threshold, and the comparing task emits link counts and a spanning forest, never individual pairs.

Pruning depends on the intrinsic dimension. No exact method prunes well when vectors are spread
uniformly over many dimensions, and the cost approaches a blocked product of the table with itself.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import sizes_to_offsets, concat_ranges, min_component_labels
from tripmart.llm.classes import LINK_SCHEMA, cluster_nodes
from tripmart.llm.cover_tree import (
    CELLS_PER_PRODUCT,
    EPSILON,
    CoverTree,
    cosine_to_euclidean,
    find_linked_node_pairs,
)
from tripmart.llm.frames import (
    OutputSchema,
    limit_arrow_batches,
    named,
    scratch_tables,
    unique_column_name,
)
from tripmart.operators.joins import lookup


@dataclass(frozen=True)
class TreePartitioning:
    """Settings for partitioning the tree across tasks. They never affect the result.

    The top-level centres are selected from at most ``sample_rows`` vectors.
    """

    part_rows: int = 4096
    max_cells: int = 4096
    sample_rows: int = 16_384


def link_embeddings(
    df: DataFrame,
    min_cosine: float = 0.9,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sizes: TreePartitioning = TreePartitioning(),
) -> DataFrame:
    """Link all rows whose double-precision cosine similarity is at least ``min_cosine``.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the minimum id in
    the row's connected component, including its own) and ``kept`` (whether that is the row's id).

    Vectors that are null, empty or zero, or contain a null or non-finite element, never link.
    Neither do vectors of different lengths. Duplicate rows link to each other and share the same
    ``kept`` value. ``component_id`` is null only if all ids in the component are null.
    """
    limit_arrow_batches(df.sparkSession)
    vector = named(vector_col).cast("array<double>")
    join_key = unique_column_name(df, "vector_digest")
    df = df.drop("n_links", "component_id", "kept").withColumn(
        join_key, _hash_vector(vector)
    )
    valid_df = df.select(
        F.col(join_key).alias("digest"),
        named(id_col).cast("long").alias("id"),
        vector.alias("vector"),
    ).filter("digest IS NOT NULL")
    nodes = valid_df.groupBy("digest").agg(
        F.count("*").alias("weight"),
        F.min("id").alias("id"),
        F.first("vector").alias("vector"),
    )
    with scratch_tables(df.sparkSession) as materialize:
        nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
        clusters = cluster_nodes(
            nodes,
            ["digest"],
            _compute_link_reports(nodes, min_cosine, sizes),
            materialize,
        )
    linked = clusters.select(
        F.col("digest").alias(join_key), "n_links", F.expr("class_id AS component_id")
    )
    row_id = named(id_col).cast("long")
    component_id = F.coalesce("component_id", row_id)
    return (
        lookup(df, linked, [join_key])
        .withColumns({"n_links": F.zeroifnull("n_links"), "component_id": component_id})
        .withColumn("kept", row_id.eqNullSafe(F.col("component_id")))
        .drop(join_key)
    )


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if the vector cannot be linked."""
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = is_finite & F.exists(vector, lambda x: x != 0)
    hashes = (F.hex(F.xxhash64(F.lit(seed), vector)) for seed in range(2))
    return F.when(is_valid, F.concat_ws(":", *hashes))


def _compute_link_reports(
    nodes: DataFrame, min_cosine: float, sizes: TreePartitioning
) -> DataFrame:
    spark = nodes.sparkSession
    max_distance = float(cosine_to_euclidean(min_cosine))
    nodes = nodes.select(
        "node", "weight", "vector", F.size("vector").alias("dimensions")
    )
    centres = spark.sparkContext.broadcast(_select_top_centres(nodes, sizes))
    cell_schema = OutputSchema("cell int, distance double")

    def assign_cells(vectors: pa.Array) -> pa.Array:
        cells, distances = _find_nearest_centres(vectors, centres.value)
        return cell_schema.batch(cell=cells, distance=distances).to_struct_array()

    assigned = nodes.withColumn(
        "near", F.arrow_udf(assign_cells, cell_schema.spark)("vector")
    )
    assigned = assigned.select(*nodes.columns, "near.*")
    # One row per centre, plus one per vector length missing from the sample.
    cells = assigned.groupBy("dimensions", "cell").agg(
        F.ceil(F.count("*") / sizes.part_rows).alias("parts"),
        F.max("distance").alias("radius"),
    )
    cells = cells.toArrow()
    top_index = _TopLevelIndex(*(column.to_numpy() for column in cells.columns))
    partitions = cells.append_column(
        "first_part", pa.array(sizes_to_offsets(top_index.parts)[:-1])
    )
    assigned = assigned.join(
        F.broadcast(spark.createDataFrame(partitions)), ["dimensions", "cell"]
    )
    partition_key = F.col("first_part") + F.pmod(F.xxhash64("node"), "parts")
    tree_schema = OutputSchema("part long, tree binary, others array<long>")
    report_schema = OutputSchema(LINK_SCHEMA)

    def build_tree(group: pa.Table) -> pa.Table:
        partition_id = group["part"][0].as_py()
        tree = _TreePartition.pack(group, max(max_distance, EPSILON))
        return tree_schema.table(
            part=[partition_id],
            tree=[tree],
            others=[top_index.near(partition_id, centres.value, max_distance)],
        )

    def traverse_trees(pair: tuple, trees: pa.Table) -> pa.Table:
        # At the tolerance boundary, only one of two cells may have listed the other as a neighbour.
        if len(trees) == 1 and pair[0] != pair[1]:
            return report_schema.arrow.empty_table()
        return report_schema.table(
            **_report(list(map(_TreePartition, trees["tree"].to_pylist())), min_cosine)
        )

    grouped = assigned.select(
        partition_key.alias("part"), "node", "weight", "vector"
    ).groupBy("part")
    trees = grouped.applyInArrow(build_tree, tree_schema.spark).withColumn(
        "other", F.explode("others")
    )
    pairs = trees.select(
        F.least("part", "other").alias("low"),
        F.greatest("part", "other").alias("high"),
        "tree",
    )
    return pairs.groupBy("low", "high").applyInArrow(
        traverse_trees, report_schema.spark
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, rescaling first to avoid overflow and underflow."""
    points = vectors.astype(np.float64)
    points = np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _select_top_centres(
    nodes: DataFrame, sizes: TreePartitioning
) -> dict[int, np.ndarray]:
    """Select centres for each vector length by farthest-first traversal of a bounded sample."""
    target_cells = min(nodes.count() / sizes.part_rows, sizes.max_cells)
    sample = nodes.orderBy(F.xxhash64("vector")).limit(sizes.sample_rows).toArrow()
    vectors = sample["vector"].combine_chunks()
    dimensions = sample["dimensions"].to_numpy()
    centres = {}
    for length in np.unique(dimensions).tolist():
        points = _normalize_vectors(_to_matrix(vectors.filter(dimensions == length)))
        selected = []
        max_similarity = np.full(len(points), -np.inf)
        for _ in range(
            min(len(points), math.ceil(target_cells * len(points) / len(sample)))
        ):
            selected.append(max_similarity.argmin())
            max_similarity = np.maximum(max_similarity, points @ points[selected[-1]])
        centres[length] = points[selected]
    return centres


def _get_centres(centres: dict[int, np.ndarray], dimensions: int) -> np.ndarray:
    return centres[dimensions] if dimensions in centres else np.eye(1, dimensions)


def _find_nearest_centres(
    vectors: pa.Array, centres: dict
) -> tuple[np.ndarray, np.ndarray]:
    dimensions = vectors.value_lengths().to_numpy()
    cells = np.zeros(len(vectors), np.int32)
    distances = np.zeros(len(vectors))
    for length in np.unique(dimensions).tolist():
        rows = np.flatnonzero(dimensions == length)
        candidates = _get_centres(centres, length)
        batch_size = max(1, CELLS_PER_PRODUCT // len(candidates))
        for batch in np.split(rows, range(batch_size, len(rows), batch_size)):
            cosines = _normalize_vectors(_to_matrix(vectors.take(batch))) @ candidates.T
            cells[batch], distances[batch] = cosines.argmax(
                axis=1
            ), cosine_to_euclidean(cosines.max(axis=1))
    return cells, distances


@dataclass(frozen=True)
class _TopLevelIndex:
    """An index of the non-empty cells. Their partitions are numbered consecutively in this order."""

    dimensions: np.ndarray
    cell: np.ndarray
    parts: np.ndarray
    radius: np.ndarray

    def near(self, partition_id: int, centres: dict, max_distance: float) -> np.ndarray:
        """Return this partition and all others whose cell's ball is within ``max_distance``."""
        offsets = sizes_to_offsets(self.parts)
        cell_idx = np.searchsorted(offsets, partition_id, "right") - 1
        candidates = np.flatnonzero(self.dimensions == self.dimensions[cell_idx])
        points = _get_centres(centres, int(self.dimensions[cell_idx]))
        distances = cosine_to_euclidean(
            points[self.cell[candidates]] @ points[self.cell[cell_idx]]
        )
        neighbours = candidates[
            distances - (self.radius[candidates] + self.radius[cell_idx])
            <= max_distance + EPSILON
        ]
        return concat_ranges(offsets[neighbours], self.parts[neighbours])


class _TreePartition:
    """One partition's cover tree, with each point's node id, weight and accumulated links."""

    def __init__(self, serialized: bytes) -> None:
        arrays = dict(np.load(io.BytesIO(serialized)))
        self.nodes = arrays.pop("nodes")
        self.weights = arrays.pop("weights")
        self.tree = CoverTree(
            **arrays | {"points": _normalize_vectors(arrays["points"])}
        )
        self._weight_before = sizes_to_offsets(self.weights)
        self._link_steps, self._chain_steps = np.zeros(
            (2, len(self.nodes) + 1), np.int64
        )

    @staticmethod
    def pack(group: pa.Table, base_scale: float) -> bytes:
        """Build a cover tree for a group of nodes and serialize it for the shuffle.

        Vectors are stored unnormalized, as float32 when that is lossless, as for most embeddings.
        """
        vectors = _to_matrix(group["vector"].combine_chunks())
        tree = CoverTree.build(_normalize_vectors(vectors), base_scale)
        nodes, weights = (
            group[name].to_numpy()[tree.order] for name in ("node", "weight")
        )
        with np.errstate(over="ignore"):
            vectors_f32 = vectors.astype(np.float32)
        points = (vectors_f32 if np.array_equal(vectors_f32, vectors) else vectors)[
            tree.order
        ]
        buffer = io.BytesIO()
        np.savez(
            buffer, nodes=nodes, weights=weights, **vars(tree) | {"points": points}
        )
        return buffer.getvalue()

    def link(
        self, tree_nodes: np.ndarray, other: _TreePartition, other_nodes: np.ndarray
    ) -> None:
        """Link all points of each tree node to those of its paired node and mark them connected."""
        first = self.tree.first[tree_nodes]
        end = self.tree.end[tree_nodes]
        prefix_sums = other._weight_before[
            [other.tree.first[other_nodes], other.tree.end[other_nodes]]
        ]
        np.add.at(self._link_steps, first, prefix_sums[1] - prefix_sums[0])
        np.add.at(self._link_steps, end, prefix_sums[0] - prefix_sums[1])
        np.add.at(self._chain_steps, first, 1)
        np.add.at(self._chain_steps, end - 1, -1)

    def linked_weights(self) -> np.ndarray:
        """Return the total weight linked to each point."""
        return np.cumsum(self._link_steps)[:-1]

    def chained(self) -> np.ndarray:
        """Return a mask of the points that share a linked tree node with the next point."""
        return np.cumsum(self._chain_steps)[:-1] > 0


def _report(
    partitions: list[_TreePartition], min_cosine: float
) -> dict[str, np.ndarray]:
    """Return link counts and component roots from self-joining one tree or joining two."""
    left, right = partitions[0], partitions[-1]
    nodes = np.concatenate([partition.nodes for partition in partitions])
    right_offset = len(nodes) - len(right.nodes)
    labels = np.arange(len(nodes))
    for a, b in find_linked_node_pairs(left.tree, right.tree, min_cosine):
        if len(a):
            needs_reverse = (a != b) | (left is not right)
            left.link(a, right, b)
            right.link(b[needs_reverse], left, a[needs_reverse])
            endpoints = (
                labels[left.tree.first[a]],
                labels[right_offset + right.tree.first[b]],
            )
            labels = min_component_labels(len(nodes), *endpoints)[labels]
    chained = np.flatnonzero(
        np.concatenate([partition.chained() for partition in partitions])
    )
    labels = min_component_labels(len(nodes), labels[chained], labels[chained + 1])[
        labels
    ]
    roots = nodes.copy()
    np.minimum.at(roots, labels, nodes)
    link_counts = np.concatenate(
        [partition.linked_weights() for partition in partitions]
    )
    if left is right:
        link_counts -= left.weights
    has_links = link_counts > 0
    return {
        "node": nodes[has_links],
        "links": link_counts[has_links],
        "root": roots[labels][has_links],
    }
