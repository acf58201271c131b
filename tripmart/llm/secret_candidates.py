"""Rule-based secret detection, and broader candidate extraction for the classifier."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.char_network import Snippet
from tripmart.llm.texts import Texts, to_python_list

CONTEXT_BEFORE, CONTEXT_AFTER = 32, 12

# Maps each kind of secret to its regex and the minimum length of the captured value.
RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}

# A candidate is a value assigned to a credential keyword, the password in a URL, or any long run of
# characters typically used in keys.
ASSIGNMENT_PATTERN = (
    r"""(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth)["']? *[:=]"""
)
CANDIDATE_PATTERNS = (
    rf"""(?ai){ASSIGNMENT_PATTERN} *["']?([^\s"',;]{{6,}})""",
    r"://[^\s/:@]+:([^\s/@]+)@",
    r"([A-Za-z0-9+/_-]{16,}(?:\.[A-Za-z0-9_-]{16,})*={0,2})",
)
# Matches every text with a rule match or a candidate. Arrow evaluates it without backtracking.
PREFILTER_PATTERN = rf"(?i){ASSIGNMENT_PATTERN}|://|[a-z0-9+/_-]{{16}}"


class Span(NamedTuple):
    """A half-open range of a text, in code points."""

    kind: str
    start: int
    end: int
    probability: float | None = None


def prefilter_texts(texts: Texts) -> Iterator[tuple[int, str]]:
    """Return the row index and content of each text that may contain a candidate."""
    column = texts.to_arrow()
    matches = pc.match_substring_regex(column, PREFILTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    rows = np.flatnonzero(matches)
    return zip(
        rows.tolist(),
        to_python_list(column.take(rows).cast(pa.large_string())),
        strict=True,
    )


def find_rule_matches(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches whose value meets the minimum length."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, min_length) in RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]


def find_candidates(text: str) -> list[tuple[int, int]]:
    """Return the sorted, distinct start and end offsets of all candidates."""
    return sorted(
        {
            match.span(1)
            for pattern in CANDIDATE_PATTERNS
            for match in re.finditer(pattern, text)
        }
    )


def extract_snippet(text: str, start: int, end: int) -> Snippet:
    """Return a candidate and its surrounding context as ``(before, value, after)``."""
    before = text[max(0, start - CONTEXT_BEFORE) : start]
    after = text[end : end + CONTEXT_AFTER]
    return before, text[start:end], after
