"""Word shingling, MinHash signatures, and LSH candidate filtering with Bayesian pruning."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tripmart.llm.arrays import (
    iter_batch_ranges,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    is_run_start,
    segment_sums,
)
from tripmart.llm.texts import Texts, hash_strings

SIGNATURE_SIZE = 128
HASHES_PER_ROUND = 16
SHINGLES_PER_BATCH = 1 << 16
MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class ShingleSets:
    """The sorted 64-bit hashes of each text's distinct shingles (word n-grams)."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_words: int) -> ShingleSets:
        """Shingle each text. One with too few words is a single shingle; a blank text has none."""
        words = texts.words()
        vocabulary, word_ids = words.bytes.distinct()
        pad_positions = np.repeat(words.bounds[1:], shingle_words - 1)
        padded = np.insert(hash_strings(vocabulary)[word_ids], pad_positions, 0)
        word_counts = np.diff(words.bounds)
        shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        starts = concat_ranges(
            words.bounds[:-1] + np.arange(len(texts)) * (shingle_words - 1),
            shingle_counts,
        )
        hashes = padded[starts]
        for offset in range(1, shingle_words):
            hashes = mix64(hashes) + padded[starts + offset]

        bounds = sizes_to_offsets(shingle_counts)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            hashes[start:end].sort()
        is_first = is_run_start(hashes)
        is_first[bounds[:-1][shingle_counts > 0]] = True
        return cls(hashes[is_first], sizes_to_offsets(segment_sums(is_first, bounds)))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def part(self, start: int, end: int) -> ShingleSets:
        """Return the sets from ``start`` (inclusive) to ``end`` (exclusive)."""
        bounds = self.bounds[start : end + 1]
        return ShingleSets(self.hashes[bounds[0] : bounds[-1]], bounds - bounds[0])

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 128-bit digest of each set as two 64-bit halves."""
        mixed = mix64(self.hashes)
        return tuple(
            segment_sums(h.view(np.int64), self.bounds) for h in (mixed, mix64(~mixed))
        )

    def signatures(self) -> np.ndarray:
        """Return one MinHash signature row per set, using ``SIGNATURE_SIZE`` permutations."""
        multipliers, xor_masks = (
            mix64(np.arange(1, 2 * SIGNATURE_SIZE + 1)).astype(np.uint32).reshape(2, -1)
        )
        signatures = np.zeros((len(self.sizes), SIGNATURE_SIZE), np.uint32)
        for start, end in iter_batch_ranges(self.bounds, SHINGLES_PER_BATCH):
            batch = self.part(start, end)
            non_empty = np.flatnonzero(batch.sizes)
            hashes, set_starts = (
                mix64(batch.hashes).astype(np.uint32),
                batch.bounds[non_empty],
            )
            min_hashes = [
                np.minimum.reduceat((hashes ^ xor_mask) * multiplier, set_starts)
                for multiplier, xor_mask in zip(
                    multipliers | np.uint32(1), xor_masks, strict=True
                )
            ]
            signatures[start + non_empty] = np.column_stack(min_hashes)
        return signatures

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair of sets.

        When there are more pairs than sets, an incidence matrix product computes them all at once.
        """
        if len(left) <= len(self.sizes):
            sets = np.split(self.hashes, self.bounds[1:-1])
            pairs = zip(left.tolist(), right.tolist(), strict=True)
            return np.array(
                [len(np.intersect1d(sets[a], sets[b], True)) for a, b in pairs], int
            )
        order = np.argsort(self.hashes)
        is_first = is_run_start(self.hashes[order])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)[order[is_shared]]
        columns = np.cumsum(is_first[is_shared]) - 1
        overlaps = np.zeros(len(left), np.int64)
        for start in range(0, int(columns.max(initial=-1)) + 1, MATRIX_COLUMNS):
            block = slice(*np.searchsorted(columns, [start, start + MATRIX_COLUMNS]))
            incidence = np.zeros(
                (len(self.sizes), columns[block][-1] - start + 1), np.float32
            )
            incidence[rows[block], columns[block] - start] = 1
            overlaps += (incidence @ incidence.T)[left, right].astype(np.int64)
        return overlaps


class LshCandidateFilter:
    """Generates candidate pairs by LSH banding and prunes them as in BayesLSH-Lite.

    Two sets match on a signature value with a probability equal to their similarity. With a uniform
    prior, ``m`` matches in ``n`` values give the posterior Beta(m + 1, n - m + 1). A pair is pruned
    as soon as the posterior mass at or above the threshold falls below ``tolerance`` (Satuluri and
    Parthasarathy, 2012). Bands use the largest width whose false negative rate is at most
    ``tolerance``.
    """

    def __init__(self, threshold: float, tolerance: float) -> None:
        widths = range(1, SIGNATURE_SIZE + 1)
        valid_widths = [
            w
            for w in widths
            if (1 - threshold**w) ** (SIGNATURE_SIZE // w) <= tolerance
        ]
        if not valid_widths:
            raise ValueError(f"No bands find similarity {threshold} within {tolerance}")
        self._width = max(valid_widths)
        self._looks = range(HASHES_PER_ROUND, SIGNATURE_SIZE + 1, HASHES_PER_ROUND)
        self._needed = [
            next(
                m
                for m in range(n + 1)
                if m == n or similarity_posterior(threshold, m, n) >= tolerance
            )
            for n in self._looks
        ]

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of bucket keys per signature, hashing each band with its band number."""
        n_bands = SIGNATURE_SIZE // self._width
        keys = mix64(np.arange(1, n_bands + 1))
        for offset in range(self._width):
            keys = mix64(
                keys + signatures[:, offset : n_bands * self._width : self._width]
            )
        return keys.view(np.int64)

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the candidate pairs that pass every pruning round."""
        candidates = np.arange(len(left))
        n_matches = np.zeros(len(left), np.int64)
        for n_compared, min_matches in zip(self._looks, self._needed, strict=True):
            hashes = signatures[:, n_compared - HASHES_PER_ROUND : n_compared]
            n_matches += (
                hashes.take(left[candidates], 0) == hashes.take(right[candidates], 0)
            ).sum(axis=1)
            candidates = candidates[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
        return candidates


def similarity_posterior(threshold: float, n_matches: int, n_compared: int) -> float:
    """Compute the posterior probability that similarity >= ``threshold``, as a binomial sum."""
    trials = n_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(n_matches + 1)
    )
