"""Aggregate the per-tile results of a similarity join into link counts and clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.frames import Materializer
from tripmart.operators.checkpoints import SizedTable, checkpoint_with_size
from tripmart.operators.joins import lookup

LINK_SCHEMA = "node long, links long, root long"


def cluster_nodes(
    nodes: DataFrame,
    key_cols: Sequence[str],
    link_reports: DataFrame,
    materialize: Materializer,
) -> SizedTable:
    """Return ``key_cols``, ``n_links`` and ``class_id`` for each node whose rows have links.

    A ``node`` represents ``weight`` identical rows, which are linked to each other, and carries
    their minimum ``id``. Each row of ``link_reports`` records that, within one tile, a node is
    linked to ``links`` rows of other nodes and is in the same component as the node ``root``.
    """
    link_reports = materialize(link_reports)
    roots = connected_components(link_reports.select("node", "root"), materialize)
    stats = link_reports.drop("root").unionByName(roots, allowMissingColumns=True)
    totals = stats.groupBy("node").agg(
        F.sum("links").alias("links"), F.min("root").alias("root")
    )
    n_links = (F.col("weight") - 1 + F.zeroifnull("links")).alias("n_links")
    linked = nodes.join(totals, "node", "left")
    linked = linked.select(
        *key_cols, "id", n_links, F.coalesce("root", "node").alias("root")
    )
    linked = materialize(linked.filter("n_links > 0"))
    class_ids = checkpoint_with_size(
        linked.groupBy("root").agg(F.min("id").alias("class_id"))
    )
    return checkpoint_with_size(lookup(linked, class_ids, ["root"]).drop("id", "root"))
