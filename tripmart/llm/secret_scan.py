"""Secret scanning with regex rules, plus a character-level classifier for other candidates."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import merge_spans, sigmoid
from tripmart.llm.char_network import CharNetwork, Snippet
from tripmart.llm.fitting import sample_distinct_rows, fit_logistic
from tripmart.llm.frames import annotate, named, unique_column_name
from tripmart.llm.secret_candidates import (
    Span,
    find_candidates,
    find_rule_matches,
    extract_snippet,
    prefilter_texts,
)
from tripmart.llm.texts import Texts

LEARNED_KIND = "learned"
SPANS_SCHEMA = "array<struct<kind:string,start:long,end:long,probability:double>>"
HOLDOUT_FRACTION = 0.25
TRAINING_STEPS = 900
CONFIDENCE = 0.95


@dataclass(frozen=True)
class SecretScanner:
    """A secret classifier with its calibration (slope and intercept) and decision threshold."""

    network: CharNetwork
    calibration: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        min_recall: float = 0.98,
        max_findings: int = 20_000,
        seed: int = 0,
    ) -> SecretScanner:
        """Train on rows of ``before``, ``value``, ``after`` and ``is_secret``.

        Samples at most ``max_findings`` rows and holds out a quarter. The holdout set is used to
        calibrate the scores by Platt scaling, and to lower the threshold from 0.5 as far as needed
        to reach ``min_recall`` with 95% confidence. Findings are deduplicated, and those with a
        null value or label are dropped. Raises ``ValueError`` if the holdout set has too few
        secrets to establish that recall.
        """
        labelled_df = findings.select("before", "value", "after", "is_secret")
        sample = sample_distinct_rows(
            labelled_df.fillna("", ["before", "after"]).dropna(), max_findings
        )
        snippets = [tuple(row.values())[:3] for row in sample.to_pylist()]
        labels = sample["is_secret"].to_numpy()
        num_holdout = int(HOLDOUT_FRACTION * len(sample))
        positives = int(labels[:num_holdout].sum())
        max_misses = max_false_negatives(positives, min_recall)

        network = CharNetwork.train(
            snippets[num_holdout:], labels[num_holdout:], TRAINING_STEPS, seed
        )
        inputs = np.column_stack(
            [network.logits(snippets[:num_holdout]), np.ones(num_holdout)]
        )
        targets = np.where(
            labels[:num_holdout],
            1 - 1 / (positives + 2),
            1 / (num_holdout - positives + 2),
        )
        calibration = fit_logistic(inputs, targets, prior=np.array([1.0, 0.0]))
        positive_scores = np.sort(sigmoid(inputs @ calibration)[labels[:num_holdout]])
        return cls(network, calibration, min(0.5, float(positive_scores[max_misses])))

    def probabilities(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the calibrated probability that each candidate is a secret."""
        slope, intercept = self.calibration
        return sigmoid(slope * self.network.logits(snippets) + intercept)

    def scan(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add ``secret_spans``, in code points, ordered by start and then by kind.

        The kinds are the rules ``assign``, ``access`` and ``hex``, whose matches are always
        reported, followed by ``learned``: a candidate that scores at or above the threshold and is
        not contained in a rule match, with its ``probability``. Null and empty texts have no spans.
        """

        def scan_batch(texts: Texts) -> dict:
            spans_by_row = self._spans(dict(prefilter_texts(texts)))
            return {
                "secret_spans": [spans_by_row.get(row, []) for row in range(len(texts))]
            }

        return annotate(docs, text_col, scan_batch, f"secret_spans {SPANS_SCHEMA}")

    def redact(
        self,
        docs: DataFrame,
        placeholder: str = "[REDACTED]",
        *,
        text_col: str = "text",
    ) -> DataFrame:
        """Replace the spans found by ``scan``. Nulls and texts with no spans are unchanged."""
        redacted_col = unique_column_name(docs, "redacted")

        def redact_batch(texts: Texts) -> dict:
            prefiltered = dict(prefilter_texts(texts))
            results = [None] * len(texts)
            for row, spans in self._spans(prefiltered).items():
                starts, ends = merge_spans(
                    *np.array([(span.start, span.end) for span in spans]).T
                )
                gaps = zip([0, *ends], [*starts, None], strict=True)
                results[row] = placeholder.join(
                    prefiltered[row][start:end] for start, end in gaps
                )
            return {redacted_col: results}

        scanned_df = annotate(docs, text_col, redact_batch, f"{redacted_col} string")
        return scanned_df.withColumn(
            text_col, F.coalesce(redacted_col, named(text_col))
        ).drop(redacted_col)

    def _spans(self, texts: dict[int, str]) -> dict[int, list[Span]]:
        """Return secret spans keyed by row, omitting rows that have none."""
        candidates = [
            (row, *offsets)
            for row, text in texts.items()
            for offsets in find_candidates(text)
        ]
        scores = self.probabilities(
            [extract_snippet(texts[row], start, end) for row, start, end in candidates]
        )
        spans_by_row = {row: find_rule_matches(text) for row, text in texts.items()}
        for (row, start, end), score in zip(candidates, scores.tolist(), strict=True):
            if score >= self.threshold:
                spans_by_row[row].append(Span(LEARNED_KIND, start, end, score))
        return {
            row: _drop_contained_spans(spans)
            for row, spans in spans_by_row.items()
            if spans
        }


def max_false_negatives(positives: int, min_recall: float) -> int:
    """Return the maximum number of holdout false negatives allowed by the exact binomial bound."""
    cdf = 0.0
    for misses in range(positives + 1):
        hits = positives - misses
        log_comb = (
            math.lgamma(positives + 1) - math.lgamma(misses + 1) - math.lgamma(hits + 1)
        )
        cdf += math.exp(
            log_comb + misses * math.log(1 - min_recall) + hits * math.log(min_recall)
        )
        if cdf > 1 - CONFIDENCE:
            break
    if misses == 0:
        raise ValueError(
            f"{positives} held-out secrets are too few to show a recall of {min_recall}"
        )
    return misses - 1


def _drop_contained_spans(spans: list[Span]) -> list[Span]:
    """Sort by start, keeping kind order on ties, and drop learned spans inside an earlier span."""
    result, max_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.kind != LEARNED_KIND or span.end > max_end:
            result.append(span)
            max_end = max(max_end, span.end)
    return result
