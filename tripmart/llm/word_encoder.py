"""Token id encoding with a per-word cache, for tokenizers that discard whitespace."""

from __future__ import annotations

import re
import string
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tripmart.llm.chunk_cache import ChunkCache
from tripmart.llm.texts import Texts

LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
TRAILING_PUNCTUATION = "!#$%&*,.:;?"
PLAIN_WORD = re.compile(f"([{LATIN_LETTERS}]+)([{TRAILING_PUNCTUATION}]*)")


class WordEncoder:
    """Produces the same ids as the tokenizer defined by ``tokenizer_json``, without special tokens.

    Normalization and pre-tokenization dominate the library's runtime. For words made of Latin
    letters and optional trailing punctuation, a fast path replaces both steps with a per-character
    lookup and calls the model directly. It is enabled only if it matches the full pipeline on probe
    strings covering all of those characters.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " One  word,\tor\n\x0b\x0c2\r\nmore "
        if self._in_full(probe) != b"".join(map(self._in_full, probe.split())):
            raise ValueError(
                "This tokenizer encodes white space, so it cannot go word by word"
            )

        self._tokenize = self._tokenizer.model.tokenize
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in LATIN_LETTERS
        }
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [LATIN_LETTERS, f"Word{TRAILING_PUNCTUATION}", *added_tokens]
        if any(
            self._encode_word(word.encode()) != self._in_full(word) for word in probes
        ):
            self._spelling = {}
        self._cache = ChunkCache(
            lambda words: map(self._encode_word, words), pa.large_binary()
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them."""
        words = texts.words()
        return self._cache.token_ids(words.bytes, words.bounds)

    def _encode_word(self, word: bytes) -> bytes:
        match = self._spelling and PLAIN_WORD.fullmatch(word.decode())
        if not match:
            return self._in_full(word.decode())
        tokens = self._tokenize(match[1].translate(self._spelling))
        if match[2]:
            tokens += self._tokenize(match[2])
        return array("i", [token.id for token in tokens]).tobytes()

    def _in_full(self, text: str) -> bytes:
        return array(
            "i", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        if not pre_tokenizer:
            return letter
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
