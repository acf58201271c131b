"""A run-length compressed Burrows-Wheeler transform (BWT) with suffix-array samples at run ends.

Index size is proportional to the number of runs, which is small for repetitive text (Gagie, Navarro
and Prezza, 2020). Matching statistics are computed in two passes: positions by backward traversal,
then lengths from the text (Bannai, Gagie and I, 2020).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tripmart.llm.arrays import (
    sizes_to_offsets,
    sliding_uint64,
    run_offsets,
    min_component_labels,
    is_run_start,
)
from tripmart.llm.texts import Texts

TERMINATOR, SEPARATOR, FIRST_BYTE = 0, 1, 2


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes by prefix doubling. The last symbol must be unique and the smallest."""
    size = len(symbols)
    rank_bits = size.bit_length()
    symbol_ranks = np.cumsum(np.bincount(symbols) > 0) - 1
    symbol_bits = max(1, int(symbol_ranks[-1]).bit_length())
    prefix_length = (63 - rank_bits) // symbol_bits
    padded = np.concatenate([symbol_ranks[symbols], np.zeros(prefix_length, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    rank = np.empty(size, np.int32)
    tied = rows = np.arange(size)
    while len(tied):
        keys, order = _sort_with_indices(keys)
        tied = tied[order]
        is_group_start = is_run_start(keys)
        group_row = np.maximum.accumulate(rows * is_group_start)
        rank[tied] = group_row
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied, rows = tied[still_tied], rows[still_tied]
        keys = group_row[still_tied] << rank_bits | rank[tied + prefix_length]
        prefix_length *= 2
    suffixes = np.empty(size, np.int32)
    suffixes[rank] = np.arange(size, dtype=np.int32)
    return suffixes


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Packing the indices into the keys' unused bits is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


@dataclass(frozen=True)
class RunLengthIndex:
    """An index of passages, each followed by a separator. Positions include the separators.

    For each BWT run it stores the start row, that row's target under the last-to-first (LF)
    mapping, and the suffix-array sample at the end of the run that maps directly above that target.
    The full suffix array is not stored.
    """

    text: np.ndarray
    separators: np.ndarray
    sorted_separators: np.ndarray
    run_starts: np.ndarray
    run_targets: np.ndarray
    run_end_samples: np.ndarray

    @classmethod
    def build(cls, passages: Texts) -> RunLengthIndex:
        """Index one or more passages."""
        separators = passages.bounds[1:] + np.arange(len(passages))
        text = np.append(np.insert(passages.data, passages.bounds[1:], 0), np.uint8(0))
        symbols = text.astype(np.int16) + FIRST_BYTE
        symbols[separators], symbols[-1] = SEPARATOR, TERMINATOR
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]

        runs = run_offsets(is_run_start(bwt)).astype(np.int32)
        by_symbol = np.argsort(bwt[runs[:-1]], kind="stable")
        targets, samples = np.empty((2, len(by_symbol)), np.int32)
        targets[by_symbol] = sizes_to_offsets(np.diff(runs)[by_symbol])[:-1]
        samples[by_symbol] = np.roll(suffixes[runs[1:] - 1][by_symbol], 1)
        sorted_separators = suffixes[: len(passages) + 1].copy()
        return cls(text, separators, sorted_separators, runs[:-1], targets, samples)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each position's longest match among smaller suffixes.

        Considering only lexicographically smaller suffixes prevents self-matches while still
        linking all occurrences of a substring. Matches stop at the end of either passage.
        """
        sources = self._stream_sources()
        return sources, self._match_lengths(sources)

    def repeated_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and offset of every ``width``-byte window that also occurs earlier."""
        sources, lengths = self.matching_statistics()
        long_matches = np.flatnonzero(lengths >= width)
        earliest = min_component_labels(
            len(sources), long_matches, sources[long_matches]
        )
        repeated = np.flatnonzero(earliest < np.arange(len(sources)))
        passage_ids = np.searchsorted(self.separators, repeated)
        return passage_ids, repeated - np.append(0, self.separators + 1)[passage_ids]

    def _stream_sources(self) -> np.ndarray:
        """Find match positions by traversing all passages backwards in lockstep, byte by byte.

        Within a run, the previous row has the same symbol, so the match extends by that byte. At
        the start of a run it cannot be extended, so the suffix-array sample gives the new best
        match.
        """
        ends = self.sorted_separators[1:]
        sizes = (np.diff(self.separators, prepend=-1) - 1)[
            np.searchsorted(self.separators, ends)
        ]
        longest_first = np.argsort(-sizes).astype(np.int32)
        rows = longest_first + 1
        ends = ends[longest_first]
        matches = self.sorted_separators[longest_first]
        sources = np.full(len(self.text), len(self.text) - 1, np.int32)
        active_counts = np.searchsorted(-sizes[longest_first], -np.arange(sizes.max()))
        for step, count in enumerate(active_counts.tolist(), 1):
            rows = rows[:count]
            runs = self.run_starts.searchsorted(rows, "right") - 1
            offsets_in_run = rows - self.run_starts[runs]
            matches = (
                np.where(offsets_in_run, matches[:count], self.run_end_samples[runs])
                - 1
            )
            rows = self.run_targets[runs] + offsets_in_run
            sources[ends[:count] - step] = matches
        return sources % len(self.text)

    def _match_lengths(self, sources: np.ndarray) -> np.ndarray:
        """Return the match length at each position.

        Bytes are compared only where a match does not extend the next position's match. Elsewhere
        the length is the next position's plus one.
        """
        positions = np.arange(len(self.text))
        boundaries = np.append(self.separators, len(self.text) - 1)
        max_lengths = np.repeat(boundaries, np.diff(boundaries, prepend=-1)) - positions
        max_lengths = np.minimum(max_lengths, max_lengths[sources])
        extends_next = (sources + 1 == np.roll(sources, -1)) & (
            self.text == self.text[sources]
        )
        breaks = np.flatnonzero(~extends_next | (max_lengths == 0))
        ends = breaks + self._common_prefixes(
            breaks, sources[breaks], max_lengths[breaks]
        )
        return np.repeat(ends, np.diff(breaks, prepend=-1)) - positions

    def _common_prefixes(
        self, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        words = sliding_uint64(self.text)
        lengths = np.zeros(len(left), np.int64)
        pending, offset = np.flatnonzero(max_lengths), 0
        while len(pending):
            difference = words[left[pending] + offset] ^ words[right[pending] + offset]
            equal_bits = np.bitwise_count(~difference & (difference - np.uint64(1)))
            lengths[pending] = offset + (equal_bits >> 3).astype(np.int64)
            offset += 8
            pending = pending[(difference == 0) & (max_lengths[pending] > offset)]
        return np.minimum(lengths, max_lengths)
