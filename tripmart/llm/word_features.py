"""Tokenization and hashed token features for the toxicity tagger."""

from __future__ import annotations

import string
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.arrays import mix64, offsets_to_group_ids, struct_list_array
from tripmart.llm.texts import (
    Texts,
    Words,
    to_python_list,
    is_continuation_byte,
    hash_strings,
)

SPANS_SCHEMA = "array<struct<start:long,end:long>>"
ASCII_TOKEN_BYTES = (string.ascii_letters + string.digits).encode()


@dataclass(frozen=True)
class Tokens:
    """Runs of Unicode letters, marks and digits, with case-insensitive hashes in ``keys``."""

    texts: Texts
    words: Words
    owners: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Tokens:
        """Tokenize a batch of texts."""
        words = texts.words(_is_token_byte(texts.data))
        vocab, word_ids = words.bytes.distinct()
        keys = hash_strings(pc.utf8_lower(vocab.cast(pa.large_string()))).view(np.int64)
        return cls(texts, words, offsets_to_group_ids(words.bounds), keys[word_ids])

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Return previous- and next-word feature keys, offset to differ from the word keys."""
        same_text = self.owners[1:] == self.owners[:-1]
        prev_keys, next_keys = np.zeros((2, len(self.keys)), np.int64)
        prev_keys[1:], next_keys[:-1] = (
            self.keys[:-1] * same_text,
            self.keys[1:] * same_text,
        )
        return prev_keys + 1, next_keys + 2

    def contexts(self) -> np.ndarray:
        """Hash each token together with its previous and next word."""
        prev_keys, next_keys = self.neighbours()
        return mix64(
            mix64(mix64(prev_keys) ^ next_keys.view(np.uint64)) ^ mix64(self.keys)
        ).view(np.int64)

    def within(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of tokens that overlap any of their text's spans, given in code points."""
        flat_spans = spans.flatten()
        row_keys = spans.value_parent_indices().to_numpy() << 32
        starts, ends = (
            np.sort(row_keys + flat_spans.field(name).to_numpy())
            for name in ("start", "end")
        )
        token_starts, token_ends = (
            (self.owners << 32) + offsets
            for offsets in self._offsets(slice(None), slice(None))
        )
        return np.searchsorted(starts, token_ends) > np.searchsorted(
            ends, token_starts, "right"
        )

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Merge consecutive tokens selected by ``mask`` into code point spans for each text."""
        continues_span = np.zeros(len(mask) + 1, bool)
        continues_span[1:-1] = (
            mask[1:] & mask[:-1] & (self.owners[1:] == self.owners[:-1])
        )
        first_idx = np.flatnonzero(mask & ~continues_span[:-1])
        start, end = self._offsets(
            first_idx, np.flatnonzero(mask & ~continues_span[1:])
        )
        return struct_list_array(
            np.searchsorted(first_idx, self.words.bounds), start=start, end=end
        )

    def _offsets(
        self, first_idx: np.ndarray | slice, last_idx: np.ndarray | slice
    ) -> list[np.ndarray]:
        byte_offsets = self.words.starts[first_idx], self.words.ends[last_idx]
        return [
            self.texts.character_offsets(self.owners[first_idx], offsets)
            for offsets in byte_offsets
        ]


def lookup_key_indices(keys: np.ndarray, vocab: np.ndarray) -> np.ndarray:
    """Return each key's index in ``vocab``, or ``len(vocab)`` for out-of-vocabulary keys."""
    return pc.fill_null(
        pc.index_in(keys, pa.array(vocab, pa.int64())), len(vocab)
    ).to_numpy()


def _is_token_byte(data: np.ndarray) -> np.ndarray:
    mask = np.isin(np.arange(256), list(ASCII_TOKEN_BYTES)).take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    starts = np.flatnonzero(~is_continuation_byte(data[non_ascii]))
    characters = Texts(data[non_ascii], np.append(starts, len(non_ascii)))
    distinct_chars, char_ids = characters.distinct()
    categories = [
        unicodedata.category(char.decode())[0]
        for char in to_python_list(distinct_chars)
    ]
    mask[non_ascii] = np.repeat(
        np.isin(categories, list("LMN"))[char_ids], characters.sizes
    )
    return mask
