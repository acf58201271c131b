"""Executor-side logic for the Jaccard similarity join over bounded-size tiles of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tripmart.llm.arrays import (
    iter_batch_ranges,
    run_offsets,
    min_component_labels,
    is_run_start,
    segment_sums,
)
from tripmart.llm.classes import LINK_SCHEMA
from tripmart.llm.frames import SLICE_BYTES, OutputSchema
from tripmart.llm.minhash import LshCandidateFilter, ShingleSets
from tripmart.llm.texts import Texts

TILE_KEYS = ("leader", "low_part", "high_part")
Pairs = tuple[np.ndarray, np.ndarray]


class TileJoiner:
    """Finds similar pairs within tiles, and families (clusters) that can skip pairwise checks."""

    def __init__(self, threshold: float, shingle_words: int, tolerance: float) -> None:
        self.threshold = threshold
        self.shingle_words = shingle_words
        self.test = LshCandidateFilter(threshold, tolerance)
        self.link_reports = OutputSchema(LINK_SCHEMA)
        self.family_members = OutputSchema("node long, family long, weight long")

    def links(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each linked node's total neighbour weight and component root, per tile."""
        for table in _rebatch_by_tile(batches):
            sets = ShingleSets.of(Texts.of(table["text"]), self.shingle_words)
            signatures = sets.signatures()
            keys = self.test.band_keys(signatures)
            bands = table["bands"].combine_chunks()
            in_cell = np.zeros(keys.shape, bool)
            in_cell[
                bands.value_parent_indices().to_numpy(), bands.flatten().to_numpy()
            ] = True
            columns = "node", "weight", "family", "part", "low_part", "high_part"
            node, weight, family, part, low, high = (
                table[name].to_numpy() for name in columns
            )
            sides = np.column_stack([part == low, part == high])

            linked_weight = np.zeros(len(node), np.int64)
            root = node.copy()
            offsets = _tile_bounds(table).tolist()
            for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                tile = slice(start, end)
                pairs = _find_candidate_pairs(
                    keys[tile], in_cell[tile], family[tile], sides[tile]
                )
                left, right = self._similar(
                    sets.part(start, end), signatures[tile], pairs
                )
                np.add.at(linked_weight[tile], left, weight[tile][right])
                np.add.at(linked_weight[tile], right, weight[tile][left])
                root[tile] = node[tile][min_component_labels(end - start, left, right)]
            mask = linked_weight > 0
            yield self.link_reports.batch(
                node=node[mask], links=linked_weight[mask], root=root[mask]
            )

    def family(self, partition: pa.Table, *, all_linked: bool) -> pa.Table:
        """Return the partition's own nodes that belong to the family of its cell's sample.

        The consensus set holds the ``c`` shingles found in a majority of the sample. Suppose a text
        is missing ``m`` of them and has ``e`` extra. Two texts then have an intersection of at
        least ``c - m - m'`` and a union of at most ``c + e + e'``, so all texts with
        ``c - 2m >= threshold * (c + 2e)`` form a clique. If ``all_linked`` is false, texts similar
        to any sampled member of that clique are also included.
        """
        sets = ShingleSets.of(Texts.of(partition["text"]), self.shingle_words)
        is_sample = partition["is_sample"].to_numpy()
        shingles, counts = np.unique(
            sets.hashes[is_sample.repeat(sets.sizes)], return_counts=True
        )
        consensus = shingles[2 * counts > is_sample.sum()]
        overlap = segment_sums(np.isin(sets.hashes, consensus), sets.bounds)
        missing = len(consensus) - overlap
        extra = sets.sizes - overlap
        similarity_lower_bound = (len(consensus) - 2 * missing) / (
            len(consensus) + 2 * extra
        )
        is_member = similarity_lower_bound >= self.threshold
        if not all_linked:
            pairs = np.nonzero(np.outer(~is_member, is_member & is_sample))
            is_member[self._similar(sets, sets.signatures(), pairs)[0]] = True
        members = partition.filter(is_member & partition["is_own"].to_numpy())
        return members.select(self.family_members.spark.names)

    def _similar(
        self, sets: ShingleSets, signatures: np.ndarray, pairs: Pairs
    ) -> Pairs:
        """Prune pairs with the Bayesian test, then filter by exact Jaccard similarity."""
        passed = self.test.survivors(signatures, *pairs)
        left, right = pairs[0][passed], pairs[1][passed]
        overlap = sets.overlaps(left, right)
        is_similar = (
            overlap / (sets.sizes[left] + sets.sizes[right] - overlap) >= self.threshold
        )
        return left[is_similar], right[is_similar]


def _find_candidate_pairs(
    band_keys: np.ndarray, in_cell: np.ndarray, family: np.ndarray, sides: np.ndarray
) -> Pairs:
    """Return cross-side, cross-family pairs whose first matching LSH band is in this cell."""
    low_rows, high_rows = (np.flatnonzero(side) for side in sides.T)
    matches = band_keys[low_rows, None] == band_keys[high_rows]
    is_candidate = (
        matches.any(axis=2) & in_cell[low_rows[:, None], matches.argmax(axis=2)]
    )
    is_candidate &= family[low_rows, None] != family[high_rows]
    left, right = np.nonzero(np.triu(is_candidate, 1) if sides.all() else is_candidate)
    return low_rows[left], high_rows[right]


def _tile_bounds(table: pa.Table) -> np.ndarray:
    return run_offsets(
        np.any([is_run_start(table[name].to_numpy()) for name in TILE_KEYS], axis=0)
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows into small tables without splitting a tile. Input must be sorted by tile."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start, end in iter_batch_ranges(
            Texts.of(batch["text"]).bounds, SLICE_BYTES
        ):
            table = pa.Table.from_batches([*pending, batch[start:end]])
            last_tile_start = int(_tile_bounds(table)[-2])
            pending = table[last_tile_start:].to_batches()
            if last_tile_start:
                yield table[:last_tile_start]
    if pending:
        yield pa.Table.from_batches(pending)
