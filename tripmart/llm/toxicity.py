"""Toxic spans and document scores from a linear-chain conditional random field over tokens."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    sizes_to_offsets,
    list_array,
    mix64,
    run_offsets,
    segment_sums,
)
from tripmart.llm.chain_crf import ChainModel, IndicatorFeatures
from tripmart.llm.frames import (
    SLICE_BYTES,
    OutputSchema,
    annotate,
    limit_arrow_batches,
    sanitize_text,
)
from tripmart.llm.texts import Texts
from tripmart.llm.word_features import SPANS_SCHEMA, Tokens, lookup_key_indices
from tripmart.operators.checkpoints import checkpoint

PASSAGE_TOKENS = 16
MIN_NEIGHBOUR_COUNT = 3
PRIOR_LOG_ODDS = -9.0
REGULARIZATION_STRENGTH = 0.05

# A document scores 0.5 when the expected toxic token count in its most toxic window equals
# TOLERATED_TOKENS + TOLERATED_SHARE * window length.
WINDOW_TOKENS = 300
TOLERATED_TOKENS, TOLERATED_SHARE = 0.5, 0.01


@dataclass(frozen=True)
class ToxicityTagger:
    """CRF token tagger using the current, previous and next word as features. Label 1 is toxic.

    The weight vector holds the features in ``keys``, then an out-of-vocabulary weight, then a bias.
    """

    keys: np.ndarray
    model: ChainModel

    @classmethod
    def fit(cls, examples_df: DataFrame, max_passages: int = 6000) -> ToxicityTagger:
        """Train on the ``text`` column, using ``toxic_spans`` as token labels.

        Texts are split into 16-token passages, stratified by whether they contain a toxic token.
        Up to ``max_passages`` are sampled per stratum and weighted by inverse sampling rate.
        If the training data has no toxic tokens, the tagger predicts no spans.
        """
        passages, weights = _sample_passages(examples_df, max_passages)
        labels = passages["labels"].combine_chunks()
        offsets = sizes_to_offsets(labels.value_lengths().to_numpy())
        labels = labels.flatten().to_numpy(zero_copy_only=False)
        keys = passages["keys"].combine_chunks().flatten().to_numpy().reshape(-1, 3)
        neighbours, counts = np.unique(keys[labels, 1:], return_counts=True)
        vocab = np.union1d(keys[labels, 0], neighbours[counts >= MIN_NEIGHBOUR_COUNT])
        prior = ChainModel(
            np.append(np.zeros(len(vocab) + 1), PRIOR_LOG_ODDS), np.zeros((2, 2))
        )
        features = _build_features(keys, vocab)
        model = prior.fitted(
            features,
            offsets,
            labels,
            penalty=REGULARIZATION_STRENGTH,
            sequence_weights=weights,
        )
        return cls(vocab, model)

    def score(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1, and ``toxic_spans`` as code point offsets.

        The forward-backward algorithm gives each token's probability of being toxic. Spans are runs
        of tokens with probability >= 0.5. The score increases with the maximum expected toxic token
        count over a sliding window, so a long text neither dilutes an abusive passage nor
        accumulates a high score from isolated words. Null texts and texts without tokens score 0.
        """

        def score_batch(texts: Texts) -> dict:
            tokens = Tokens.of(texts)
            features = _build_features(_feature_keys(tokens), self.keys)
            marginals = self.model.chains(features, tokens.words.bounds).marginals()
            return {
                "score": _score_documents(marginals, tokens),
                "toxic_spans": tokens.spans(marginals >= 0.5),
            }

        return annotate(
            docs, text_col, score_batch, f"score double, toxic_spans {SPANS_SCHEMA}"
        )


def _feature_keys(tokens: Tokens) -> np.ndarray:
    return np.column_stack([tokens.keys, *tokens.neighbours()])


def _build_features(keys: np.ndarray, vocab: np.ndarray) -> IndicatorFeatures:
    feature_ids = lookup_key_indices(keys.ravel(), vocab).reshape(keys.shape)
    bias_ids = np.full(len(feature_ids), len(vocab) + 1)
    return IndicatorFeatures(np.column_stack([feature_ids, bias_ids]), len(vocab) + 2)


def _score_documents(marginals: np.ndarray, tokens: Tokens) -> np.ndarray:
    offsets = tokens.words.bounds
    prefix_sums = np.append(0, np.cumsum(marginals))
    window_ends = np.minimum(
        np.arange(len(marginals)) + WINDOW_TOKENS, offsets[tokens.owners + 1]
    )
    max_window_sum = np.zeros(len(tokens.texts))
    np.maximum.at(
        max_window_sum, tokens.owners, prefix_sums[window_ends] - prefix_sums[:-1]
    )
    tolerance = TOLERATED_TOKENS + TOLERATED_SHARE * np.minimum(
        np.diff(offsets), WINDOW_TOKENS
    )
    return max_window_sum / (max_window_sum + tolerance)


def _sample_passages(examples_df: DataFrame, limit: int) -> tuple[pa.Table, np.ndarray]:
    """Return a bottom-k hash sample of distinct passages per class, with sample weights.

    Each partition keeps only its local bottom-k. The largest sampled hash in a class estimates
    that class's sampling rate.
    """
    limit_arrow_batches(examples_df.sparkSession)
    schema = OutputSchema(
        "draw double, toxic boolean, keys array<long>, labels array<boolean>"
    )

    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = schema.arrow.empty_table()
        for batch in batches:
            spans = batch["toxic_spans"]
            for texts in Texts.of(batch["text"]).slices(SLICE_BYTES):
                passages = schema.table(
                    **_split_passages(Tokens.of(texts), spans[: len(texts)])
                )
                sample = _take_smallest_hashes(
                    pa.concat_tables([sample, passages]), limit
                )
                spans = spans[len(texts) :]
        yield from sample.to_batches()

    input_df = examples_df.select(
        sanitize_text("text").alias("text"), F.col("toxic_spans").cast(SPANS_SCHEMA)
    )
    candidates_df = checkpoint(input_df.mapInArrow(sample_partition, schema.spark))
    strata = [
        _take_smallest_hashes(
            candidates_df.filter(F.col("toxic") == label)
            .orderBy("draw")
            .limit(limit)
            .toArrow(),
            limit,
        )
        for label in (False, True)
    ]
    rates = [
        np.full(len(stratum), stratum["draw"].to_numpy().max(initial=0))
        for stratum in strata
    ]
    return pa.concat_tables(strata), np.concatenate(rates).max(
        initial=0
    ) / np.concatenate(rates)


def _split_passages(tokens: Tokens, spans: pa.ListArray) -> dict:
    labels = tokens.within(spans)
    positions = (
        np.arange(len(labels)) - tokens.words.bounds[tokens.owners]
    ) % PASSAGE_TOKENS
    offsets = run_offsets(positions == 0)
    hashes = mix64(segment_sums(mix64(tokens.keys + positions).view(np.int64), offsets))
    return {
        "draw": (hashes + 1.0) / 2.0**64,
        "toxic": segment_sums(labels, offsets) > 0,
        "keys": list_array(_feature_keys(tokens).ravel(), 3 * offsets),
        "labels": list_array(labels, offsets),
    }


def _take_smallest_hashes(passages: pa.Table, limit: int) -> pa.Table:
    _, indices = np.unique(passages["draw"].to_numpy(), return_index=True)
    is_toxic = passages["toxic"].to_numpy()[indices]
    return passages.take(
        np.concatenate([indices[~is_toxic][:limit], indices[is_toxic][:limit]])
    )
