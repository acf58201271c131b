"""Build a sequence packing plan (patterns and their repeat counts) from a length histogram.

Patterns of up to three lengths that fill a sequence exactly are enumerated, and their repeat counts
are fitted to the histogram by non-negative least squares (Krell, Kosec, Perez and Fitzgibbon,
2021). The counts are rounded, and the remaining pieces are packed with best-fit decreasing. The
cost depends on the capacity, not on the number of documents.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter

import numpy as np

from tripmart.llm.arrays import concat_ranges

Pattern = tuple[int, ...]

MAX_PACKING_DEPTH = 3
STEPS_PER_ROUND = 150
# Stop fitting when a round reduces the squared error by less than this fraction, or to below 1.
TOLERANCE = 1e-3


def plan_patterns(histogram: np.ndarray) -> Counter[Pattern]:
    """Return patterns and repeat counts that pack exactly ``histogram[n]`` pieces of length ``n``.

    The capacity is the histogram's last index. Zero-length pieces are ignored.
    """
    remaining = np.append(0, histogram[1:]).astype(np.int64)
    patterns = enumerate_full_patterns(remaining)
    repeats = fit_repeat_counts(patterns, remaining)
    plan: Counter[Pattern] = Counter()
    selected = np.flatnonzero(repeats >= 0.5)
    for index in selected[np.argsort(-repeats[selected], kind="stable")]:
        pattern = tuple(length for length in patterns[index].tolist() if length)
        max_repeats = min(
            remaining[length] // pattern.count(length) for length in pattern
        )
        plan[pattern] = int(min(round(repeats[index]), max_repeats))
        np.subtract.at(remaining, list(pattern), plan[pattern])
    return plan + best_fit_decreasing(remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all descending, zero-padded triples of observed lengths that sum to the capacity."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    longest = np.flatnonzero(is_present)
    min_second = (capacity - longest + 1) // 2
    n_choices = np.maximum(np.minimum(longest, capacity - longest) - min_second + 1, 0)
    first = np.repeat(longest, n_choices)
    second = concat_ranges(min_second, n_choices)
    patterns = np.column_stack([first, second, capacity - first - second])
    return patterns[is_present[patterns].all(axis=1)]


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Each round solves over an active set: the patterns already in use plus, for every length, the
    pattern that reduces the error fastest. This keeps the solution sparse enough to round.
    """
    repeats = np.zeros(len(patterns))
    residual = histogram.astype(np.float64)
    columns = np.ascontiguousarray(patterns.T)
    previous_error = math.inf
    while 1 <= (error := residual @ residual) < previous_error * (1 - TOLERANCE):
        gains = residual[columns].sum(axis=0)
        is_active = repeats > 0
        for lengths in columns:
            best_gain = np.zeros(len(histogram))
            best_pattern = np.full(len(histogram), -1)
            np.maximum.at(best_gain, lengths, gains)
            best_indices = np.flatnonzero(gains >= best_gain[lengths])
            best_pattern[lengths[best_indices]] = best_indices
            is_active[best_pattern[best_pattern >= 0]] = True
        active_set = np.flatnonzero(is_active)
        repeats[active_set] = _projected_gradient_descent(
            columns[:, active_set], repeats[active_set], histogram
        )
        previous_error = error
        residual = histogram - _usage(
            columns[:, active_set], repeats[active_set], len(histogram)
        )
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack the histogram with best-fit decreasing, updating identical sequences in bulk."""
    capacity = len(histogram) - 1
    sequences: list[tuple[int, Pattern, int]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            index = bisect.bisect_left(sequences, (length,))
            free_space, pattern, count = (
                sequences.pop(index)
                if index < len(sequences)
                else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            bisect.insort(
                sequences,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if pattern and n_filled < count:
                bisect.insort(sequences, (free_space, pattern, count - n_filled))
            remaining -= per_sequence * n_filled
    plan: Counter[Pattern] = Counter()
    for _, pattern, count in sequences:
        plan[pattern] += count
    return plan


def _usage(columns: np.ndarray, repeats: np.ndarray, size: int) -> np.ndarray:
    usage = np.bincount(columns.ravel(), np.tile(repeats, MAX_PACKING_DEPTH), size)
    usage[0] = 0
    return usage


def _projected_gradient_descent(
    columns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient steps, scaled down for patterns with shared lengths."""
    size = len(histogram)
    step_size = 1 / _usage(columns, np.ones(len(repeats)), size)[columns].sum(axis=0)
    lookahead = repeats
    for iteration in range(STEPS_PER_ROUND):
        gains = (histogram - _usage(columns, lookahead, size))[columns].sum(axis=0)
        updated = np.maximum(lookahead + step_size * gains, 0)
        repeats, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats
