"""Exact word, symbol and repetition counts per line and per text."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tripmart.llm.arrays import sizes_to_offsets, offsets_to_group_ids, segment_sums
from tripmart.llm.texts import Texts, is_continuation_byte

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?\"'"
REPEAT_WINDOW_WORDS = 3
SHORT_WORD_CHARS = 3


@dataclass(frozen=True)
class LineCounts:
    """Statistics for each non-blank line. ``bounds[i:i + 2]`` is the line range of text ``i``."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    word_chars: np.ndarray
    symbols: np.ndarray
    punctuation: np.ndarray
    capitals: np.ndarray
    digits: np.ndarray
    short_words: np.ndarray
    repeat_words: np.ndarray
    is_duplicate: np.ndarray
    ends_sentence: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> LineCounts:
        """Split the texts on newlines and compute per-line statistics."""
        words = texts.words()
        lines = texts.words(texts.data != ord("\n"))
        line_offsets = np.append(
            np.searchsorted(words.starts, lines.starts), len(words.starts)
        )
        has_words = np.diff(line_offsets) > 0
        word_offsets = line_offsets[np.append(has_words, True)]

        distinct_words, word_ids = words.bytes.distinct()
        vocab = Texts.of(distinct_words)
        word_lengths = segment_sums(~is_continuation_byte(vocab.data), vocab.bounds)

        def sum_per_line(vocab_values: np.ndarray) -> np.ndarray:
            return segment_sums(vocab_values[word_ids], word_offsets)

        def count_chars(charset: str) -> np.ndarray:
            return sum_per_line(
                segment_sums(_is_in_charset(vocab.data, charset), vocab.bounds)
            )

        return cls(
            bounds=sizes_to_offsets(segment_sums(has_words, lines.bounds)),
            starts=lines.starts[has_words],
            ends=lines.ends[has_words],
            words=np.diff(word_offsets),
            word_chars=sum_per_line(word_lengths),
            symbols=count_chars(SYMBOLS),
            punctuation=count_chars(string.punctuation),
            capitals=count_chars(string.ascii_uppercase),
            digits=count_chars(string.digits),
            short_words=sum_per_line(word_lengths <= SHORT_WORD_CHARS),
            repeat_words=segment_sums(
                _in_repeated_window(word_ids, words.bounds), word_offsets
            ),
            is_duplicate=_is_duplicate_in_group(
                lines.bytes.distinct()[1], lines.bounds
            )[has_words],
            ends_sentence=_is_in_charset(
                texts.data[words.ends[word_offsets[1:] - 1] - 1], SENTENCE_ENDS
            ),
        )

    def per_text(self, line_values: np.ndarray) -> np.ndarray:
        """Sum a count over the lines of each text."""
        return segment_sums(line_values, self.bounds)


def _is_in_charset(data: np.ndarray, charset: str) -> np.ndarray:
    return np.isin(np.arange(256), list(charset.encode())).take(data)


def _is_duplicate_in_group(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of ids that already occurred earlier in their group."""
    is_duplicate = np.ones(len(ids), bool)
    is_duplicate[
        np.unique(offsets_to_group_ids(offsets) << 32 | ids, return_index=True)[1]
    ] = False
    return is_duplicate


def _in_repeated_window(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of words covered by an n-gram that occurs more than once in the same text."""
    text_ids = offsets_to_group_ids(offsets).astype(np.int32)
    max_shift = REPEAT_WINDOW_WORDS - 1
    starts = np.flatnonzero(text_ids[:-max_shift] == text_ids[max_shift:])
    keys = np.column_stack(
        [text_ids[starts], *(word_ids[starts + k] for k in range(max_shift + 1))]
    )
    key_type = pa.binary(keys.itemsize * keys.shape[1])
    ngrams = pa.Array.from_buffers(
        key_type, len(keys), [None, pa.py_buffer(keys.ravel())]
    )
    ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[np.add.outer(repeated_starts, np.arange(max_shift + 1))] = True
    return is_covered
