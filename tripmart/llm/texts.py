"""Columnar text for executors: many rows in one UTF-8 buffer, with no per-row Python objects."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripmart.llm.arrays import iter_batch_ranges, sizes_to_offsets


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def to_python_list(strings: pa.Array) -> list:
    """Convert an Arrow string or binary column to a list. Faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value, deterministic across processes."""
    values = to_python_list(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    bytes: Texts


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray | list) -> Texts:
        """Build from a string or binary column, treating nulls as empty strings."""
        if isinstance(column, list):
            column = pa.array(column, pa.large_binary())
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offset_buffer, data = column.buffers()
        bounds = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the texts, returning the distinct values and each text's index."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def slices(self, max_bytes: int) -> Iterator[Texts]:
        """Yield consecutive batches of whole texts up to ``max_bytes``, or one oversized text."""
        for start, end in iter_batch_ranges(self.bounds, max_bytes):
            bounds = self.bounds[start : end + 1]
            yield Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def cut(self, split_after: np.ndarray) -> tuple[Texts, np.ndarray]:
        """Split after byte ``i`` where ``split_after[i]``. Return chunks and per-text offsets."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_after
        is_boundary[self.bounds] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return Texts(self.data, chunk_offsets), np.searchsorted(
            chunk_offsets, self.bounds
        )

    def words(self, word_mask: np.ndarray | None = None) -> Words:
        """Return the maximal runs of bytes selected by ``word_mask`` (default: non-whitespace)."""
        if word_mask is None:
            word_mask = ~is_space(self.data)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        word_bytes = Texts(self.data[word_mask], sizes_to_offsets(ends - starts))
        return Words(starts, ends, np.searchsorted(starts, self.bounds), word_bytes)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Remove byte spans, which must be sorted, disjoint and each within a single text."""
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        removed_before = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return Texts(self.data[keep_mask], self.bounds - removed_before)

    def character_offsets(
        self, text_ids: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the corresponding texts."""
        continuations = np.flatnonzero(is_continuation_byte(self.data))
        starts = self.bounds[text_ids]
        skipped = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
            continuations, starts
        )
        return byte_offsets - starts - skipped
