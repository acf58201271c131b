"""Incremental byte-pair encoding (BPE) by dynamic programming over the prefixes of a byte string.

Any prefix of an encoding is itself the encoding of its bytes. A token sequence is a valid encoding
if and only if each adjacent pair is, so exactly one of the tokens that end a prefix is compatible
with the preceding token. Storing that last token for every prefix gives all their encodings at
once. Bytes can then be appended without re-encoding earlier ones, and an edit requires only local
re-encoding (van Antwerpen and Neubeck, 2024; Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import sys

NO_TOKEN = -1
MAX_CACHED_PAIRS = 500_000


class Vocabulary:
    """A BPE vocabulary whose token ids are merge ranks. It must have a token for every byte."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._halves = {
            rank: self._last_merge(token) for token, rank in ranks.items() if token[1:]
        }
        self._endings = {
            token[start:]: NO_TOKEN for token in ranks for start in range(1, len(token))
        }
        self._endings.update(ranks)
        self._pairs: dict[tuple[int, int], bool] = {}

    def extend(self, data: bytes, last_tokens: list[int], end: int) -> None:
        """Extend ``last_tokens``, the last token of each prefix of ``data``, to ``end`` bytes."""
        lookup_suffix = self._endings.get
        lookup_cached_pair = self._pairs.get
        for stop in range(len(last_tokens), end + 1):
            candidates, start = [], stop - 1
            while start >= 0 and (token := lookup_suffix(data[start:stop])) is not None:
                if token != NO_TOKEN:
                    candidates.append((last_tokens[start], token))
                start -= 1
            # Longer tokens are more likely. If none is compatible, the single-byte token must be.
            pair = candidates.pop()
            while candidates:
                is_compatible = lookup_cached_pair(pair)
                if is_compatible or (is_compatible is None and self._remember(pair)):
                    break
                pair = candidates.pop()
            last_tokens.append(pair[1])

    def trace(self, last_tokens: list[int], end: int) -> list[int]:
        """Backtrack through ``last_tokens`` to return the token ids of the first ``end`` bytes."""
        ids = []
        while end:
            ids.append(last_tokens[end])
            end -= len(self.tokens[last_tokens[end]])
        return ids[::-1]

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Their merges are undone in reverse order. At no step may the two symbols at the boundary
        form a token that would have been merged earlier.
        """
        rank_limit = sys.maxsize
        while (
            self.ranks.get(self.tokens[left] + self.tokens[right], rank_limit)
            >= rank_limit
        ):
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _remember(self, pair: tuple[int, int]) -> bool:
        if len(self._pairs) >= MAX_CACHED_PAIRS:
            self._pairs.clear()
        is_compatible = self._pairs[pair] = pair[0] == NO_TOKEN or self.compatible(
            *pair
        )
        return is_compatible

    def _last_merge(self, token: bytes) -> tuple[int, int]:
        """Return the two tokens of lower rank that merge into ``token``."""
        token_rank = self.ranks[token]
        parts = [token[index : index + 1] for index in range(len(token))]
        while len(parts) > 2:
            ranks = [
                self.ranks.get(a + b, token_rank)
                for a, b in zip(parts, parts[1:], strict=False)
            ]
            if min(ranks) >= token_rank:
                raise ValueError(f"No merge of earlier tokens gives {token!r}")
            index = ranks.index(min(ranks))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]


class PrefixEncoding:
    """The exact BPE encoding of a byte string, updated incrementally on appends and edits."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self._vocabulary = vocabulary
        self._last = [NO_TOKEN]
        self.data = b""
        self.append(data)

    def ids(self, prefix_bytes: int | None = None) -> list[int]:
        """Return the token ids of the whole string, or of its first ``prefix_bytes`` bytes."""
        end = len(self.data) if prefix_bytes is None else prefix_bytes
        return self._vocabulary.trace(self._last, end)

    def append(self, suffix: bytes) -> None:
        """Append bytes, encoding only the new prefixes."""
        self.data += suffix
        self._vocabulary.extend(self.data, self._last, len(self.data))

    def change_to(self, data: bytes) -> None:
        """Replace the string with ``data``, reusing the table entries for their common prefix."""
        size = min(len(data), len(self.data))
        diff_bits = int.from_bytes(data[:size]) ^ int.from_bytes(self.data[:size])
        del self._last[size - (diff_bits.bit_length() + 7) // 8 + 1 :]
        self.data = data
        self._vocabulary.extend(data, self._last, len(data))

    def replace(self, start: int, end: int, replacement: bytes) -> int:
        """Replace ``data[start:end]`` with ``replacement`` and return the recomputed prefix count.

        An entry depends only on the preceding bytes and entries within the maximum token length.
        Once that many consecutive entries match the old table, all later ones match too.
        """
        old_last_tokens = self._last
        shift = len(replacement) - (end - start)
        self.data = self.data[:start] + replacement + self.data[end:]
        last_tokens = old_last_tokens[: start + 1]
        self._vocabulary.extend(self.data, last_tokens, start + len(replacement))
        n_matches = 0
        while (
            len(last_tokens) <= len(self.data) and n_matches < self._vocabulary.longest
        ):
            self._vocabulary.extend(self.data, last_tokens, len(last_tokens))
            n_matches = (
                n_matches + 1
                if last_tokens[-1] == old_last_tokens[len(last_tokens) - 1 - shift]
                else 0
            )
        self._last = last_tokens + old_last_tokens[len(last_tokens) - shift :]
        return len(last_tokens) - 1 - start
