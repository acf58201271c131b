"""Partitioning of Jaccard join candidates into tasks of bounded size.

A candidate is a ``node`` with its ``weight``, ``load`` and ``text``, plus ``shared``: the bands in
which it shares a bucket with another node, each with that bucket's ``leader`` (minimum node id).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shingle_tiles import TILE_KEYS, TileJoiner
from tripmart.operators.checkpoints import SizedTable, checkpoint_with_size
from tripmart.operators.joins import lookup
from tripmart.sources.dataset import create_empty_df

CONSENSUS_SAMPLE_SIZE = 24


@dataclass(frozen=True)
class Tiling:
    """Partition sizes for splitting a large cell. They never affect the result."""

    part_nodes: int = 256
    part_bytes: int = 2 << 20

    def load(self) -> Column:
        """Return the partition capacity that a node uses, in bytes."""
        min_load = F.lit(self.part_bytes // self.part_nodes)
        return F.least(F.greatest("bytes", min_load), F.lit(self.part_bytes))

    def parts(self, total_load: Column) -> Column:
        """Return the number of partitions needed for ``total_load``."""
        return F.ceil(total_load / self.part_bytes)


def find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node`` and ``shared`` for nodes that share at least one of their ``buckets``."""
    entries_df = nodes.select("node", F.posexplode("buckets").alias("band", "bucket"))
    bounds_df = entries_df.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    shared_df = lookup(
        entries_df,
        checkpoint_with_size(bounds_df.filter("leader < last").drop("last")),
        ["bucket"],
        "inner",
    )
    return shared_df.groupBy("node").agg(
        F.collect_list(F.struct("band", "leader")).alias("shared")
    )


def find_families(
    candidates: DataFrame, tiling: Tiling, joiner: TileJoiner, *, all_linked: bool
) -> SizedTable:
    """Return the nodes that belong to a ``family``.

    Each node is tested against the family of its largest cell that needs multiple partitions. A
    family's candidates are hash-partitioned, and a small sample of them is replicated to every
    partition, so all partitions compare their own nodes against the same consensus.
    """
    members_df = _explode_cells(candidates).select(
        "node", "load", F.col("leader").alias("family")
    )
    num_partitions = tiling.parts(F.sum("load"))
    size = F.count("*")
    sample_interval = F.greatest(F.ceil(size / CONSENSUS_SAMPLE_SIZE), num_partitions)
    cells_df = members_df.groupBy("family").agg(
        size.alias("size"),
        num_partitions.alias("parts"),
        sample_interval.alias("one_in"),
    )
    large_cells = checkpoint_with_size(cells_df.filter("parts > 1"))
    if not large_cells.rows:
        return SizedTable(
            create_empty_df(members_df.sparkSession, joiner.family_members.spark), 0
        )
    largest_cell = F.max(F.struct("size", "family", "parts", "one_in")).alias("cell")
    node_cells_df = (
        lookup(members_df, large_cells, ["family"], "inner")
        .groupBy("node")
        .agg(largest_cell)
    )

    partition_id = _hash_partition_id("parts")
    is_sample = F.pmod(F.xxhash64("family", "node"), "one_in") == 0
    target_partitions = F.when(
        is_sample, F.sequence(F.lit(0), F.col("parts") - 1)
    ).otherwise(F.array(partition_id))
    return checkpoint_with_size(
        lookup(
            candidates.drop("shared"),
            checkpoint_with_size(node_cells_df.select("node", "cell.*")),
            ["node"],
            "inner",
        )
        .withColumn("part", F.explode(target_partitions))
        .withColumns({"is_own": F.col("part") == partition_id, "is_sample": is_sample})
        .groupBy("family", "part")
        .applyInArrow(
            lambda partition: joiner.family(partition, all_linked=all_linked),
            joiner.family_members.spark,
        )
    )


def link_within_families(families: SizedTable) -> DataFrame:
    """Return a link report for each family member, linking it to every other member."""
    totals_df = families.frame.groupBy("family").agg(
        F.sum("weight").alias("total"), F.min("node").alias("root")
    )
    members_df = lookup(families.frame, checkpoint_with_size(totals_df), ["family"])
    return members_df.selectExpr("node", "total - weight AS links", "root")


def link_within_tiles(
    candidates: DataFrame, families: SizedTable, tiling: Tiling, joiner: TileJoiner
) -> DataFrame:
    """Return link reports for all pairs except those within the same family.

    Each cell member is replicated to every tile that includes its partition. The cell's largest
    family gets dedicated ``inner`` partitions, which are joined only with the ``outer`` partitions
    that hold all other members.
    """
    members_df = _explode_cells(
        lookup(candidates, families.select("node", "family"), ["node"])
    )
    family_loads_df = members_df.groupBy("leader", "family").agg(
        F.sum("load").alias("load")
    )
    largest_family = F.max(
        F.when(F.col("family").isNotNull(), F.struct("load", "family"))
    )
    cells_df = family_loads_df.groupBy("leader").agg(
        largest_family["family"].alias("main"),
        tiling.parts(F.zeroifnull(largest_family["load"])).alias("inner"),
        tiling.parts(F.sum("load") - F.zeroifnull(largest_family["load"])).alias(
            "outer"
        ),
    )
    is_inner = F.col("family") == F.col("main")
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    partition_id = F.when(is_inner, num_outer + _hash_partition_id("inner")).otherwise(
        _hash_partition_id("outer")
    )
    num_tiles = F.when(is_inner, num_outer).otherwise(num_outer + num_inner)
    cell_buckets = F.filter(
        "shared", lambda bucket: bucket["leader"] == F.col("leader")
    )
    return (
        lookup(
            members_df,
            checkpoint_with_size(cells_df.filter((num_inner > 0) | (num_outer > 1))),
            ["leader"],
        )
        .fillna({"inner": 0, "outer": 1})
        .filter(num_outer > 0)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select(
            "node",
            "weight",
            "text",
            "leader",
            F.least(partition_id, "other").alias("low_part"),
            F.greatest(partition_id, "other").alias("high_part"),
            partition_id.alias("part"),
            F.coalesce("family", -1 - F.col("node")).alias("family"),
            cell_buckets["band"].alias("bands"),
        )
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "node")
        .mapInArrow(joiner.links, joiner.link_reports.spark)
    )


def _explode_cells(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("leader", F.explode(F.array_distinct("shared.leader")))


def _hash_partition_id(num_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), num_partitions_col)
