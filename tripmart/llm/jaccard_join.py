"""Self-join of documents on the Jaccard similarity of their word shingles.

Pairs are never materialized as rows, so large groups of near-duplicates cause no row explosion:

1. Documents with the same shingle set are collapsed into one node, weighted by their row count.
2. Nodes that match on a band of their MinHash signatures share an LSH bucket, whose leader is its
   smallest node.
3. All buckets with the same leader form a cell, so each text is shuffled a few times rather than
   once per band.
4. In a large cell, texts that provably form a clique become a family. Its links are counted in
   bulk, so the cost is linear in the number of lightly edited copies.
5. The rest of a cell is split into blocks, and each pair of blocks is a tile of bounded size. A
   tile takes the pairs whose first matching band belongs to its cell, prunes them with the Bayesian
   test and verifies the rest exactly. It emits link counts and a spanning forest.
6. The forests are merged into classes (connected components).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import list_array
from tripmart.llm.classes import cluster_nodes
from tripmart.llm.frames import (
    Materializer,
    annotate,
    named,
    scratch_tables,
    unique_column_name,
    sanitize_text,
)
from tripmart.llm.minhash import LshCandidateFilter, ShingleSets
from tripmart.llm.shingle_cells import (
    Tiling,
    find_families,
    link_within_tiles,
    link_within_families,
    find_shared_buckets,
)
from tripmart.llm.shingle_tiles import TileJoiner
from tripmart.llm.texts import Texts
from tripmart.operators.checkpoints import SizedTable, checkpoint_with_size
from tripmart.operators.joins import lookup

SET_DIGEST_COLUMNS = ("set_high", "set_low")


@dataclass(frozen=True)
class SimilarityOptions:
    """Settings that determine when two texts are linked as near-duplicates.

    There are no false positives. The false negative probability is on the order of ``tolerance``
    at the threshold, and much lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityOptions = SimilarityOptions(),
    *,
    count_links: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Link similar documents and group them into connected components.

    Adds ``n_links``, the number of other rows linked directly, and ``class_id``, the smallest id in
    the row's component, including its own. If ``count_links`` is false, ``n_links`` is capped at 1,
    which skips most comparisons within a large class.

    Words are split on ASCII whitespace and compared exactly. A text shorter than the shingle size
    is a single shingle. Texts that are null or have no words are never linked. Duplicate rows link
    to each other. ``class_id`` is null only if every id in the class is null.
    """
    join_keys = unique_column_name(docs, "row_id"), unique_column_name(docs, "row_text")
    docs = docs.drop("n_links", "class_id").withColumns(
        {
            join_keys[0]: named(id_col).cast("long"),
            join_keys[1]: F.xxhash64(named(text_col).cast("string")),
        }
    )
    texts = docs.select(*join_keys, sanitize_text(text_col)).toDF(
        "id", "text_hash", "text"
    )
    with scratch_tables(docs.sparkSession) as materialize:
        linked = _find_linked_rows(texts, similarity, count_links, tiling, materialize)
        linked = checkpoint_with_size(linked.toDF(*join_keys, "n_links", "class_id"))
    result = lookup(docs, linked, join_keys, match_nulls=True)
    n_links = (
        F.zeroifnull("n_links")
        if count_links
        else F.col("n_links").isNotNull().cast("long")
    )
    class_id = F.coalesce("class_id", join_keys[0])
    return result.withColumns({"n_links": n_links, "class_id": class_id}).drop(
        *join_keys
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityOptions = SimilarityOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each ``jaccard_join`` class.

    If several rows share that id, exactly one is kept: the one with the smallest row hash.
    """
    rows = docs.select(
        named(id_col), named(text_col), F.struct(*map(named, docs.columns))
    )
    joined = jaccard_join(
        rows.toDF("doc_id", "text", "row"), similarity, count_links=False
    )
    min_id_groups = joined.filter("n_links > 0 AND class_id <=> doc_id").groupBy(
        "class_id"
    )
    representatives = min_id_groups.agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return (
        joined.filter("n_links = 0")
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _find_linked_rows(
    texts: DataFrame,
    similarity: SimilarityOptions,
    count_links: bool,
    tiling: Tiling,
    materialize: Materializer,
) -> DataFrame:
    """Return ``id``, ``text_hash``, ``n_links`` and ``class_id`` for rows that have a link."""
    joiner = TileJoiner(
        similarity.threshold, similarity.shingle_words, similarity.tolerance
    )
    sketches = materialize(
        _compute_sketches(texts, similarity.shingle_words, joiner.test)
    )
    nodes = materialize(_group_by_shingle_set(sketches))
    node_metadata = nodes.select(
        "node", "id", "text_hash", "weight", tiling.load().alias("load")
    )
    candidate_nodes = materialize(
        find_shared_buckets(nodes).join(node_metadata, "node")
    )
    candidate_keys = SizedTable(
        candidate_nodes.select("id", "text_hash", "node"), candidate_nodes.count()
    )
    matched_texts = lookup(
        texts, candidate_keys, ["id", "text_hash"], "inner", match_nulls=True
    )
    node_texts = matched_texts.select("node", "text").dropDuplicates(["node"])
    candidates = materialize(
        candidate_nodes.drop("id", "text_hash").join(node_texts.hint("merge"), "node")
    )

    families = find_families(candidates, tiling, joiner, all_linked=count_links)
    link_reports = link_within_tiles(candidates, families, tiling, joiner).union(
        link_within_families(families)
    )
    classes = cluster_nodes(nodes, SET_DIGEST_COLUMNS, link_reports, materialize)
    linked = lookup(sketches, classes, SET_DIGEST_COLUMNS, "inner", from_scan=True)
    return linked.select("id", "text_hash", "n_links", "class_id").distinct()


def _compute_sketches(
    texts: DataFrame, shingle_words: int, lsh_filter: LshCandidateFilter
) -> DataFrame:
    """Compute the shingle set digest and LSH band keys for each row with at least one word."""

    def sketch_batch(batch: Texts) -> dict:
        shingle_sets = ShingleSets.of(batch, shingle_words)
        band_keys = lsh_filter.band_keys(shingle_sets.signatures())
        return {
            **dict(zip(SET_DIGEST_COLUMNS, shingle_sets.digests(), strict=True)),
            "bytes": np.where(shingle_sets.sizes, batch.sizes, 0),
            "buckets": list_array(
                band_keys.ravel(), np.arange(len(batch) + 1) * band_keys.shape[1]
            ),
        }

    schema = "set_high long, set_low long, bytes long, buckets array<long>"
    return (
        annotate(texts, "text", sketch_batch, schema).drop("text").filter("bytes > 0")
    )


def _group_by_shingle_set(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per shingle set, with its row count and the row with the smallest id."""
    first_row = F.min_by(
        F.struct("id", "text_hash", "bytes", "buckets"), _nulls_last(F.col("id"))
    )
    distinct_sets = sketches.groupBy(*SET_DIGEST_COLUMNS).agg(
        F.count("*").alias("weight"), first_row.alias("first")
    )
    return distinct_sets.select(
        *SET_DIGEST_COLUMNS,
        "weight",
        "first.*",
        F.monotonically_increasing_id().alias("node"),
    )


def _nulls_last(value: Column) -> Column:
    return F.struct(value.isNull(), value)
