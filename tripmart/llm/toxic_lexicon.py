"""Derive token labels from document labels, using words found almost only in toxic documents."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import is_run_start
from tripmart.llm.frames import (
    OutputSchema,
    annotate,
    limit_arrow_batches,
    sanitize_text,
)
from tripmart.llm.texts import Texts
from tripmart.llm.word_features import SPANS_SCHEMA, Tokens, lookup_key_indices
from tripmart.operators.checkpoints import checkpoint_with_metrics

# Candidate values of P(toxic document | toxic word). Some toxic words also have benign uses.
TOXIC_WORD_PRECISIONS = (0.97, 0.8)
# Prior odds that a word is toxic.
TOXIC_WORD_ODDS = 1e-3
SLICE_BYTES = 4 << 20


def mark_toxic_spans(labelled_df: DataFrame, max_words: int = 20_000) -> DataFrame:
    """Add ``toxic_spans``, marking lexicon matches in texts whose boolean ``label`` is true."""
    lexicon = build_toxic_lexicon(labelled_df, max_words)

    def find_spans(texts: Texts) -> dict:
        tokens = Tokens.of(texts)
        return {
            "toxic_spans": tokens.spans(
                lookup_key_indices(tokens.keys, lexicon) < len(lexicon)
            )
        }

    annotated_df = annotate(
        labelled_df, "text", find_spans, f"toxic_spans {SPANS_SCHEMA}"
    )
    return annotated_df.withColumn(
        "toxic_spans", F.filter("toxic_spans", lambda _: F.col("label"))
    )


def build_toxic_lexicon(labelled_df: DataFrame, max_words: int) -> np.ndarray:
    """Return the hash keys of up to ``max_words`` words that are more likely toxic than neutral.

    Neutral words are assumed to occur in toxic documents at the base rate over all words. A word's
    toxic document count is capped at its number of distinct contexts in those documents, so
    duplicate texts add no evidence.
    """
    limit_arrow_batches(labelled_df.sparkSession)
    schema = OutputSchema("key long, toxic long, clean long, context long")

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            for texts in Texts.of(batch["text"]).slices(SLICE_BYTES):
                tokens, (slice_labels, labels) = Tokens.of(texts), np.split(
                    labels, [len(texts)]
                )
                yield schema.batch(**_document_counts(tokens, slice_labels))
                yield schema.batch(**_toxic_contexts(tokens, slice_labels))

    valid_df = labelled_df.select(sanitize_text("text").alias("text"), "label").dropna()
    partial_counts_df = valid_df.mapInArrow(count_partition, schema.spark)
    counts_df = partial_counts_df.groupBy("key").agg(
        F.least(F.sum("toxic"), F.count_distinct("context")).alias("toxic"),
        F.sum("clean").alias("clean"),
    )
    counts_df, totals = checkpoint_with_metrics(
        counts_df, toxic=F.sum("toxic"), clean=F.sum("clean")
    )
    if not totals["toxic"] or not totals["clean"]:
        return np.zeros(0, np.int64)
    base_rate = totals["toxic"] / (totals["toxic"] + totals["clean"])

    log_ratios = [
        F.col("toxic") * math.log(p / base_rate)
        + F.col("clean") * math.log((1 - p) / (1 - base_rate))
        for p in TOXIC_WORD_PRECISIONS
    ]
    log_ratio = F.greatest(*log_ratios)
    ranked_df = counts_df.filter(log_ratio > -math.log(TOXIC_WORD_ODDS)).orderBy(
        log_ratio.desc(), "key"
    )
    return ranked_df.limit(max_words).toArrow()["key"].to_numpy()


def _document_counts(tokens: Tokens, labels: np.ndarray) -> dict:
    """Return one row per word with its toxic and clean document frequencies."""
    encoded = pa.array(tokens.keys).dictionary_encode()
    pairs = np.sort(tokens.owners << 32 | encoded.indices.to_numpy())
    vocab_size = len(encoded.dictionary)
    text_ids, word_ids = np.divmod(pairs[is_run_start(pairs)], 1 << 32)
    return {
        "key": encoded.dictionary,
        "toxic": np.bincount(word_ids[labels[text_ids]], minlength=vocab_size),
        "clean": np.bincount(word_ids[~labels[text_ids]], minlength=vocab_size),
        "context": pa.nulls(vocab_size),
    }


def _toxic_contexts(tokens: Tokens, labels: np.ndarray) -> dict:
    """Return one row per word and distinct context (previous and next word) in toxic documents."""
    in_toxic = labels[tokens.owners]
    contexts, indices = np.unique(tokens.contexts()[in_toxic], return_index=True)
    zeros = np.zeros(len(contexts), np.int64)
    return {
        "key": tokens.keys[in_toxic][indices],
        "toxic": zeros,
        "clean": zeros,
        "context": contexts,
    }
