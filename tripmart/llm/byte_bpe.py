"""Byte-level BPE encoding and decoding of a corpus, with tiktoken-compatible token IDs."""

from __future__ import annotations

import base64
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tripmart.llm.arrays import sizes_to_offsets, list_array
from tripmart.llm.chunk_cache import ChunkCache
from tripmart.llm.frames import (
    annotate,
    limit_arrow_batches,
    named,
    broadcast_lazy_model,
)
from tripmart.llm.prefix_encoding import PrefixEncoding, Vocabulary
from tripmart.llm.texts import Texts, is_space

# The published pre-tokenization pattern for byte-level BPE. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Second-to-last bytes in the UTF-8 encodings of non-ASCII whitespace characters.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
SLICE_BYTES = 4 << 20


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    *,
    round_trip: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add ``token_ids``, the concatenated encodings of each ``SPLIT_PATTERN`` match.

    There are no special tokens. Null and empty texts produce an empty list. With ``round_trip``,
    also add the output of ``decode_ids`` without sending the IDs to a second Python worker.
    """
    get_codec = broadcast_lazy_model(
        docs.sparkSession, ByteCodec, read_ranks(ranks_path)
    )

    def encode(texts: Texts) -> dict:
        ids = list_array(*get_codec().encode(texts))
        return {
            "token_ids": ids,
            "decoded": get_codec().decode(ids) if round_trip else None,
        }

    output_schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return annotate(docs, text_col, encode, output_schema, SLICE_BYTES)


def decode_ids(
    df: DataFrame, ranks_path: str, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the bytes decoded from each list of token IDs.

    The result is null if the list is null or contains a null or out-of-vocabulary ID.
    """
    limit_arrow_batches(df.sparkSession)
    get_codec = broadcast_lazy_model(df.sparkSession, ByteCodec, read_ranks(ranks_path))

    def decode(id_lists: pa.Array) -> pa.Array:
        return get_codec().decode(id_lists)

    return df.withColumn("decoded", F.arrow_udf(decode, "binary")(named(ids_col)))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class ByteCodec:
    """Encodes and decodes texts in batches, caching the encoding of each distinct word."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._vocabulary = Vocabulary(ranks)
        tokens = map(self._vocabulary.tokens.get, range(max(ranks.values()) + 1))
        self._tokens = pa.array(tokens, pa.large_binary())
        # This engine's Unicode tables match tiktoken's. The regex module matches extra letters.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._cache = ChunkCache(self._encode_chunks, pa.large_binary())

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the offsets of each text.

        Texts are chunked where whitespace begins and where an ASCII letter is followed by an ASCII
        non-letter. A pattern match always ends at these boundaries and none looks past them, so a
        chunk pre-tokenizes the same way in isolation as in the full text.
        """
        is_whitespace = is_space(texts.data)
        space_starts = is_whitespace[1:] & ~is_whitespace[:-1]
        for byte in WIDE_SPACE_BYTES:
            space_starts[1:] &= texts.data[:-2] != byte
        is_letter = (texts.data | 0x20 >= ord("a")) & (texts.data | 0x20 <= ord("z"))
        word_ends = is_letter[:-1] & ~is_letter[1:] & (texts.data[1:] < 0x80)
        return self._cache.token_ids(*texts.cut(space_starts | word_ends))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each ID list to bytes, or to null if it is null or contains an invalid ID."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        bounds = sizes_to_offsets(
            pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
        )
        is_valid = id_lists.is_valid().to_numpy(zero_copy_only=False)
        unknown_positions = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        is_valid[np.searchsorted(bounds, unknown_positions, "right") - 1] = False
        token_bytes = Texts.of(tokens)
        decoded = (
            Texts(token_bytes.data, token_bytes.bounds[bounds])
            .to_arrow()
            .cast(pa.binary())
        )
        return pc.if_else(is_valid, decoded, None)

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Encode chunks in sorted order so consecutive pieces can reuse encoded prefixes."""
        encoding = PrefixEncoding(self._vocabulary)
        packed_ids = {}
        for chunk in sorted(chunks):
            ids = array("i")
            for piece in self._pieces(chunk):
                encoding.change_to(piece)
                ids.extend(encoding.ids())
            packed_ids[chunk] = ids.tobytes()
        return [packed_ids[chunk] for chunk in chunks]

    def _pieces(self, chunk: bytes) -> list[bytes]:
        """Pre-tokenize a chunk, with a fast path for the common case of a single Latin word."""
        text = chunk.decode()
        if LATIN_WORD.fullmatch(text):
            return [chunk]
        return [piece.encode() for piece, _ in self._split(text)]
