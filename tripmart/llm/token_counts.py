"""Token counting for SentencePiece BPE models, using a heap and a linked list to apply merges."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tripmart.llm.arrays import segment_sums
from tripmart.llm.chunk_cache import ChunkCache
from tripmart.llm.frames import annotate, broadcast_lazy_model
from tripmart.llm.texts import Texts, is_continuation_byte

SPACE_MARKER = "▁"
SLICE_BYTES = 4 << 20


def count_tokens(
    docs: DataFrame, model_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count excluding BOS and EOS tokens.

    Null and empty texts have zero tokens. Strings such as ``<s>`` are treated as ordinary text.
    """
    get_counter = broadcast_lazy_model(
        docs.sparkSession, TokenCounter, read_merge_ranks(model_path)
    )

    def count_batch(texts: Texts) -> dict:
        return {"n_tokens": get_counter().count(texts)}

    return annotate(docs, text_col, count_batch, "n_tokens long", SLICE_BYTES)


def read_merge_ranks(model_path: str) -> dict[str, int]:
    """Return each piece's merge rank, with space markers replaced by spaces.

    Pieces with equal scores share a rank. The model must use byte fallback and apply no
    normalization other than prepending a space.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    piece_ids = range(model.get_piece_size())
    probe = " A  ﬁ\t "
    if model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARKER):
        raise ValueError(f"{model_path} normalizes text, which the counter does not")
    if not any(map(model.is_byte, piece_ids)):
        raise ValueError(f"{model_path} has no byte fallback")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(i).replace(SPACE_MARKER, " "): model.get_score(i)
        for i in piece_ids
        if not any(is_special(i) for is_special in special_checks)
    }
    ranks = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    return {piece: ranks[score] for piece, score in scores.items()}


class TokenCounter:
    """Counts BPE tokens without materializing them."""

    def __init__(self, ranks: dict[str, int]) -> None:
        self._ranks = ranks
        # Bytes that are never adjacent in a piece cannot merge, so splitting between them is safe.
        self._separable = np.tile(~is_continuation_byte(np.arange(256)), (256, 1))
        for piece in map(str.encode, ranks):
            self._separable[list(piece[:-1]), list(piece[1:])] = False
        self._cache = ChunkCache(
            lambda chunks: [self.merge(c.decode()) for c in chunks], pa.int32()
        )

    def count(self, texts: Texts) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalized = Texts.of(pc.replace_substring(texts.to_arrow(), SPACE_MARKER, " "))
        non_empty = normalized.sizes > 0
        data = np.insert(normalized.data, normalized.bounds[:-1][non_empty], ord(" "))
        prefixed = Texts(data, normalized.bounds + np.append(0, np.cumsum(non_empty)))
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        chunks, offsets = prefixed.cut(self._separable.ravel().take(byte_pairs))
        return segment_sums(self._cache.values(chunks).to_numpy(), offsets)

    def merge(self, chunk: str) -> int:
        """Return the chunk's token count: the initial symbol count minus the number of merges.

        Merges apply lowest rank first, with ties broken left to right. Each symbol is identified
        by its start offset and ends at ``next_start[offset]``. An out-of-vocabulary character
        counts as one token per byte and never merges.
        """
        get_rank, size = self._ranks.get, len(chunk)
        num_symbols = sum([1 if c in self._ranks else len(c.encode()) for c in chunk])
        prev_start = list(range(-1, size))
        next_start = list(range(1, size + 2))
        heap = [
            (rank, left, left + 1, left + 2)
            for left in range(size - 1)
            if (rank := get_rank(chunk[left : left + 2])) is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            _, left, right, end = heappop(heap)
            if next_start[left] != right or next_start[right] != end:
                continue
            next_start[left], next_start[right], prev_start[end] = end, -1, left
            num_merges += 1
            before, after = prev_start[left], next_start[end]
            if before >= 0 and (rank := get_rank(chunk[before:end])) is not None:
                heappush(heap, (rank, before, left, end))
            if end < size and (rank := get_rank(chunk[left:after])) is not None:
                heappush(heap, (rank, left, end, after))
        return num_symbols - num_merges
