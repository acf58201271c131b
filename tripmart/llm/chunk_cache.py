"""Cache tokenization results to avoid re-tokenizing repeated words."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.texts import Texts, to_python_list

MAX_ENTRIES = 1_000_000
MAX_CHUNK_BYTES = 48
TOKEN_ID = np.dtype("<i4")


class ChunkCache:
    """A bounded cache of ``compute`` results for short byte strings, backed by two Arrow arrays.

    Frequent words tend to appear first, so a full cache keeps its older half and evicts the rest.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable[Any]],
        value_type: pa.DataType,
        max_entries: int = MAX_ENTRIES,
    ) -> None:
        self._compute = compute
        self._max_entries = max_entries
        self._chunks = pa.array([], pa.large_binary())
        self._values = pa.array([], value_type)

    def __len__(self) -> int:
        return len(self._chunks)

    def values(self, chunks: Texts) -> pa.Array:
        """Return the value for each chunk, computing only the cache misses."""
        distinct, inverse_indices = chunks.distinct()
        match_indices = pc.fill_null(pc.index_in(self._chunks, distinct), -1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self) + np.arange(len(misses))
        computed = pa.array(
            list(self._compute(to_python_list(misses))), self._values.type
        )
        values = pa.concat_arrays([self._values, computed]).take(cache_indices)
        self._remember(misses, computed)
        return values.take(inverse_indices)

    def token_ids(
        self, chunks: Texts, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids and each chunk group's offsets. Values must be packed token ids."""
        packed = Texts.of(self.values(chunks))
        return packed.data.view(TOKEN_ID), packed.bounds[offsets] // TOKEN_ID.itemsize

    def _remember(self, chunks: pa.Array, values: pa.Array) -> None:
        cacheable = pc.less_equal(pc.binary_length(chunks), MAX_CHUNK_BYTES)
        n_kept = len(self) if len(self) < self._max_entries else self._max_entries // 2
        self._chunks, self._values = (
            pa.concat_arrays(
                [old[:n_kept], new.filter(cacheable)[: self._max_entries - n_kept]]
            )
            for old, new in ((self._chunks, chunks), (self._values, values))
        )
