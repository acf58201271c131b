"""Brute-force Python reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np


def reference_clusters_and_links(
    ids: list[int | None], adjacency: np.ndarray
) -> Counter:
    """Compute each row's id, smallest reachable id and link count from an adjacency matrix."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    while not np.array_equal(
        next_reachable := reachable.astype(np.float32) @ reachable > 0, reachable
    ):
        reachable = next_reachable
    component_ids = [
        min((ids[i] for i in np.flatnonzero(row) if ids[i] is not None), default=None)
        for row in reachable
    ]
    return Counter(zip(ids, component_ids, adjacency.sum(axis=1).tolist(), strict=True))


def reference_passage_removal(rows, window_size):
    """Remove previously seen windows; return each row's id, removed spans and remaining bytes."""
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removed_mask[start : start + window_size] = True
            seen.add(data[start : start + window_size])
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        remaining_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append((doc_id, tuple(map(tuple, spans.tolist())), remaining_bytes))
    return Counter(results)


def reference_text_counts(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams.

    The last element of the result indicates whether the text fails the base quality rules.
    """
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def reference_secret_spans(text):
    """Return ``(kind, start, end)`` for each match of the three secret detection rules."""
    keywords = "password|passwd|secret|token|api_?key"
    assign_pattern = rf"""({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])
