"""Quality filtering by labelling each line as content or boilerplate.

A linear-chain conditional random field (CRF) uses only language-independent line features. Viterbi
decoding labels the lines of a document jointly, so the same heading is content within prose but
boilerplate within a menu. The share of content determines whether the document is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    sizes_to_offsets,
    list_array,
    offsets_to_group_ids,
    run_offsets,
    struct_list_array,
)
from tripmart.llm.chain_crf import ChainModel, DenseFeatures
from tripmart.llm.fitting import sample_distinct_rows
from tripmart.llm.frames import annotate
from tripmart.llm.text_statistics import LineCounts
from tripmart.llm.texts import Texts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
RUN_LINES = 8
RUNS_PER_SEQUENCE = 4

# Line feature weights before training. Positive weights favour boilerplate.
PRIOR_WEIGHTS = {
    "constant": -1.0,
    "log_words": -0.5,
    "log_word_length": 0.0,
    "symbols": 8.0,
    "punctuation": 2.0,
    "capitals": 3.0,
    "digits": 2.0,
    "short_words": 0.0,
    "repeat_words": 1.0,
    "is_duplicate": 1.0,
    "ends_sentence": -1.0,
}
PRIOR_TRANSITIONS = ((0.0, -1.0), (-1.0, 0.0))

QUALITY_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double,
    boilerplate_spans array<struct<start:long,end:long>>
"""


@dataclass(frozen=True)
class LineLabeller:
    """A CRF line classifier in which label 1 is boilerplate."""

    model: ChainModel

    @classmethod
    def fit(cls, examples: DataFrame, max_runs: int = 10_000) -> LineLabeller:
        """Train on texts whose boolean ``label`` is true for content and false for boilerplate.

        Examples may be single lines, passages or whole documents. They are split into runs of up to
        eight lines, and at most ``max_runs`` runs are sampled. Runs from different texts are
        concatenated into sequences so that the CRF also sees label transitions. With no examples,
        the model equals its prior.
        """

        def split_into_runs(texts: Texts) -> dict:
            lines = LineCounts.of(texts)
            line_numbers = (
                np.arange(lines.bounds[-1])
                - lines.bounds[offsets_to_group_ids(lines.bounds)]
            )
            run_bounds = run_offsets(line_numbers % RUN_LINES == 0)
            run_features = list_array(
                extract_line_features(lines).ravel(), run_bounds * len(PRIOR_WEIGHTS)
            )
            return {
                "runs": list_array(
                    run_features, np.searchsorted(run_bounds, lines.bounds)
                )
            }

        labelled = examples.select("text", "label").dropna(subset="label")
        runs = annotate(labelled, "text", split_into_runs, "runs array<array<double>>")
        runs = runs.select(F.explode("runs").alias("run"), "label")
        return cls(_fit_spliced(sample_distinct_rows(runs, max_runs)))

    def judge(
        self, docs: DataFrame, min_content_share: float = 0.5, *, text_col: str = "text"
    ) -> DataFrame:
        """Add quality metrics, ``boilerplate_spans`` as code point offsets, and the ``kept`` flag.

        Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
        the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier
        line, and ``n_repeat_words`` the words in trigrams that occur at least twice.
        ``base_failed`` is true if a text has fewer than 50 words or over half of them are repeated.
        ``kept`` is true if it passes those checks and at least ``min_content_share`` of its word
        characters are in content lines.

        A null or empty text has all metrics set to zero and is not kept.
        """

        def label_batch(texts: Texts) -> dict:
            lines = LineCounts.of(texts)
            features = DenseFeatures(extract_line_features(lines))
            is_boilerplate = self.model.chains(features, lines.bounds).viterbi()
            n_words = lines.per_text(lines.words)
            n_chars = lines.per_text(lines.word_chars)
            n_repeat_words = lines.per_text(lines.repeat_words)
            base_failed = (n_words < MIN_WORDS) | (
                100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
            )
            content_share = lines.per_text(
                lines.word_chars * ~is_boilerplate
            ) / np.maximum(n_chars, 1)
            text_indices = offsets_to_group_ids(lines.bounds)[is_boilerplate]
            return {
                "n_words": n_words,
                "word_chars": n_chars,
                "n_symbols": lines.per_text(lines.symbols),
                "n_dup_lines": lines.per_text(lines.is_duplicate),
                "n_repeat_words": n_repeat_words,
                "base_failed": base_failed,
                "kept": ~base_failed & (content_share >= min_content_share),
                "content_share": content_share,
                "boilerplate_spans": struct_list_array(
                    sizes_to_offsets(lines.per_text(is_boilerplate)),
                    start=texts.character_offsets(
                        text_indices, lines.starts[is_boilerplate]
                    ),
                    end=texts.character_offsets(
                        text_indices, lines.ends[is_boilerplate]
                    ),
                ),
            }

        return annotate(docs, text_col, label_batch, QUALITY_SCHEMA)


def extract_line_features(lines: LineCounts) -> np.ndarray:
    """Return one feature row per line. Character ratios use square roots to spread small values."""
    features = {
        "constant": np.ones(len(lines.words)),
        "log_words": np.log(lines.words),
        "log_word_length": np.log(lines.word_chars / lines.words),
        "symbols": np.sqrt(lines.symbols / lines.word_chars),
        "punctuation": np.sqrt(lines.punctuation / lines.word_chars),
        "capitals": np.sqrt(lines.capitals / lines.word_chars),
        "digits": np.sqrt(lines.digits / lines.word_chars),
        "short_words": lines.short_words / lines.words,
        "repeat_words": lines.repeat_words / lines.words,
        "is_duplicate": lines.is_duplicate,
        "ends_sentence": lines.ends_sentence,
    }
    return np.column_stack([features[name] for name in PRIOR_WEIGHTS])


def _fit_spliced(sample: pa.Table) -> ChainModel:
    runs = sample["run"].combine_chunks()
    run_lengths = runs.value_lengths().to_numpy() // len(PRIOR_WEIGHTS)
    features = DenseFeatures(runs.flatten().to_numpy().reshape(-1, len(PRIOR_WEIGHTS)))
    labels = np.repeat(~sample["label"].to_numpy(), run_lengths)
    sequence_bounds = np.append(
        sizes_to_offsets(run_lengths)[:-1:RUNS_PER_SEQUENCE], len(labels)
    )
    prior = ChainModel(
        np.array(list(PRIOR_WEIGHTS.values())), np.array(PRIOR_TRANSITIONS)
    )
    return prior.fitted(features, sequence_bounds, labels, penalty=1.0)
