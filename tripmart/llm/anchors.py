"""Select anchors: short substrings that identical text windows are guaranteed to share.

Among the positions where an anchor fits in a window, the one with the minimum 8-byte hash is
selected, with ties broken by leftmost position. The selection depends only on the window's bytes,
and adjacent windows usually share an anchor (winnowing: Schleimer, Wilkerson and Aiken, 2003).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tripmart.llm.arrays import (
    sliding_uint64,
    mix64,
    concat_ranges,
    run_offsets,
    is_run_start,
)
from tripmart.llm.texts import Texts

MIN_WIDTH = 8
ANCHOR_FRACTION = 0.4
WINDOWS_PER_BATCH = 1 << 17
# Fibonacci hashing constant: the odd integer nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Flag bit that distinguishes whole-window keys from anchor keys.
WHOLE_WINDOW_FLAG = np.uint64(1 << 63)


@dataclass(frozen=True)
class WindowRuns:
    """Runs of consecutive windows. Those starting in ``[starts[i], ends[i])`` share ``keys[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray

    def __getitem__(self, index: np.ndarray) -> WindowRuns:
        return WindowRuns(self.starts[index], self.ends[index], self.keys[index])

    def merged(self) -> WindowRuns:
        """Merge contiguous runs that have the same key."""
        is_start = is_run_start(self.keys)
        is_start[1:] |= self.starts[1:] != self.ends[:-1]
        offsets = run_offsets(is_start)
        return WindowRuns(
            self.starts[offsets[:-1]],
            self.ends[offsets[1:] - 1],
            self.keys[offsets[:-1]],
        )


class ByteWindows:
    """Sliding windows of ``width`` bytes that do not cross text boundaries."""

    def __init__(self, texts: Texts, width: int) -> None:
        self.texts, self.width = texts, width
        self._anchor_bytes = max(MIN_WIDTH, int(ANCHOR_FRACTION * width))
        self._words = sliding_uint64(texts.data)

    def by_anchor(self) -> Iterator[WindowRuns]:
        """Yield bounded batches with one run per anchor occurrence, keyed by the anchor's hash."""
        counts = np.maximum(self.texts.sizes - self.width + 1, 0)
        mask_run_lengths = np.column_stack([counts, self.texts.sizes - counts]).ravel()
        valid_mask = np.repeat(np.tile([True, False], len(counts)), mask_run_lengths)
        num_windows = len(valid_mask) - self.width + 1
        for start in range(0, num_windows, WINDOWS_PER_BATCH):
            yield self._anchored(
                start, valid_mask[start : min(start + WINDOWS_PER_BATCH, num_windows)]
            )

    def one_by_one(self, runs: WindowRuns) -> WindowRuns:
        """Expand runs into individual windows, each keyed by a hash of all its bytes."""
        starts = concat_ranges(runs.starts, runs.ends - runs.starts)
        return WindowRuns(
            starts, starts + 1, self._hashes(starts, self.width) | WHOLE_WINDOW_FLAG
        )

    def _anchored(self, batch_start: int, valid_mask: np.ndarray) -> WindowRuns:
        num_candidates = self.width - self._anchor_bytes + 1
        words = self._words[
            batch_start : batch_start + len(valid_mask) + num_candidates - 1
        ]
        hashes = (words * HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32)
        min_hashes, span = hashes, 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        is_start = is_run_start(min_hashes) | is_run_start(valid_mask)
        is_start[1:] |= hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        offsets = run_offsets(is_start)
        is_valid_run = valid_mask[offsets[:-1]]
        starts = offsets[:-1][is_valid_run]
        ends = offsets[1:][is_valid_run]
        anchors = (
            batch_start
            + starts
            + sliding_window_view(hashes, num_candidates)[starts].argmin(axis=1)
        )
        keys = self._hashes(anchors, self._anchor_bytes) & ~WHOLE_WINDOW_FLAG
        return WindowRuns(batch_start + starts, batch_start + ends, keys)

    def _hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in (*range(0, length - 8, 8), length - 8):
            hashes = (hashes ^ self._words[starts + offset]) * HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
        return mix64(hashes)
