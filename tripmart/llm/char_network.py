"""A small byte-level convolutional network over a candidate span and its surrounding context.

Bytes pass through an embedding, a convolution and a ReLU. The activations are max-pooled over the
left context, the candidate and the right context, and mean-pooled over the candidate. A hidden
layer maps these features to a logit. Snippets are concatenated, so none is padded or truncated.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tripmart.llm.arrays import sizes_to_offsets, offsets_to_group_ids, sigmoid

Snippet = tuple[str, str, str]

EMBEDDING, WIDTH, FILTERS, HIDDEN = 12, 5, 32, 32
# Each of a snippet's three parts is wrapped in separator bytes that never occur in UTF-8.
PART_SEPARATORS = tuple(bytes([byte]) * (WIDTH // 2) for byte in (0xFD, 0xFE, 0xFF))
# The first embedding dimensions are initialized to indicate membership in these classes.
BYTE_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.punctuation,
)
BYTES_PER_STEP = 1 << 15
BATCH_SNIPPETS = 64
LEARNING_RATE = 0.01
MOMENT_DECAYS = (0.9, 0.999)


@dataclass(frozen=True)
class CharNetwork:
    """A byte-level CNN classifier with ``weights`` keyed by layer name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def initial(cls, rng: np.random.Generator) -> CharNetwork:
        """Initialize variance-preserving weights. Both cases of a letter get similar embeddings."""
        shapes = {
            "filters": (WIDTH * EMBEDDING, FILTERS),
            "hidden": (4 * FILTERS + 1, HIDDEN),
            "output": (HIDDEN, 1),
        }
        embedding = rng.normal(0, 0.3, (256, EMBEDDING))[
            list(bytes(range(256)).lower())
        ]
        for dim, chars in enumerate(BYTE_CLASSES):
            embedding[list(chars.encode()), dim] += 1
        weights = {"embedding": embedding}
        for name, shape in shapes.items():
            weights[name] = rng.normal(0, np.sqrt(1 / shape[0]), shape)
            weights[f"{name}_bias"] = np.zeros(shape[1])
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    @classmethod
    def train(
        cls, snippets: Sequence[Snippet], labels: np.ndarray, steps: int, seed: int
    ) -> CharNetwork:
        """Minimize the cross-entropy with Adam, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        network = cls.initial(rng)
        moments = {
            name: np.zeros((2, *w.shape), w.dtype)
            for name, w in network.weights.items()
        }
        for step in range(1, steps + 1):
            batch = rng.integers(len(snippets), size=BATCH_SNIPPETS)
            gradients = network.gradients([snippets[i] for i in batch], labels[batch])
            lr = LEARNING_RATE * (1 - (step - 1) / steps)
            for name, gradient in gradients.items():
                estimates = []
                for moment, decay, power in zip(
                    moments[name], MOMENT_DECAYS, (1, 2), strict=True
                ):
                    moment += (1 - decay) * (gradient**power - moment)
                    estimates.append(moment / (1 - decay**step))
                network.weights[name] -= (
                    lr * estimates[0] / (np.sqrt(estimates[1]) + 1e-8)
                )
        return network

    def logits(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return each snippet's logit, convolving in chunks to bound memory on long snippets."""
        data, bounds = _encode_snippets(snippets)
        maxima, sums = np.zeros(
            (2, len(bounds) - 1, FILTERS), self.weights["filters"].dtype
        )
        for start in range(0, bounds[-1], BYTES_PER_STEP):
            _, activations = self._convolved(
                data[start : start + BYTES_PER_STEP + WIDTH - 1]
            )
            first, last = np.searchsorted(bounds, [start + 1, start + len(activations)])
            parts = slice(first - 1, last)
            offsets = np.append(0, bounds[first:last] - start)
            maxima[parts] = np.maximum(
                maxima[parts], np.maximum.reduceat(activations, offsets)
            )
            sums[parts] += np.add.reduceat(activations, offsets)
        return self._head(maxima, sums, bounds)[-1]

    def gradients(
        self, snippets: Sequence[Snippet], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy by backpropagation."""
        w, (data, bounds) = self.weights, _encode_snippets(snippets)
        windows, activations = self._convolved(data)
        maxima, sums = (
            pool.reduceat(activations, bounds[:-1]) for pool in (np.maximum, np.add)
        )
        pooled, hidden, logits = self._head(maxima, sums, bounds)

        d_output = ((sigmoid(logits) - labels) / len(labels)).astype(activations.dtype)[
            :, None
        ]
        d_hidden = d_output @ w["output"].T * (hidden > 0)
        d_pooled = d_hidden @ w["hidden"].T
        part_ids = offsets_to_group_ids(bounds)
        d_sums = np.zeros_like(sums)
        d_sums[1::3] = d_pooled[:, 3 * FILTERS : -1] / np.diff(bounds)[1::3, None]
        max_mask = (activations == maxima[part_ids]).astype(activations.dtype)
        tie_counts = np.add.reduceat(max_mask, bounds[:-1])
        d_maxima = d_pooled[:, : 3 * FILTERS].reshape(maxima.shape) / tie_counts
        d_filters = (max_mask * d_maxima[part_ids] + d_sums[part_ids]) * (
            activations > 0
        )
        d_windows = (d_filters @ w["filters"].T).reshape(-1, WIDTH, EMBEDDING)
        d_embedded = np.zeros((len(data), EMBEDDING), activations.dtype)
        for offset in range(WIDTH):
            d_embedded[offset : offset + len(activations)] += d_windows[:, offset]

        gradients = {
            "embedding": np.column_stack(
                [np.bincount(data, d, 256) for d in d_embedded.T]
            )
        }
        layers = (
            ("filters", windows, d_filters),
            ("hidden", pooled, d_hidden),
            ("output", hidden, d_output),
        )
        for name, inputs, d_outputs in layers:
            gradients[name], gradients[f"{name}_bias"] = (
                inputs.T @ d_outputs,
                d_outputs.sum(axis=0),
            )
        return gradients

    def _convolved(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embedded = self.weights["embedding"].take(data, axis=0).ravel()
        windows = sliding_window_view(embedded, WIDTH * EMBEDDING)[::EMBEDDING].copy()
        return windows, np.maximum(self._layer("filters", windows), 0)

    def _head(
        self, maxima: np.ndarray, sums: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        lengths = np.diff(bounds)[1::3, None].astype(maxima.dtype)
        pooled = np.hstack(
            [
                maxima.reshape(-1, 3 * FILTERS),
                sums[1::3] / lengths,
                np.log(lengths / 32),
            ]
        )
        hidden = np.maximum(self._layer("hidden", pooled), 0)
        return pooled, hidden, self._layer("output", hidden)[:, 0]

    def _layer(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights[name] + self.weights[f"{name}_bias"]


def _encode_snippets(snippets: Sequence[Snippet]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each part's offsets into the convolution windows.

    Both ends are padded with the separator an adjacent snippet would have, so a snippet's score
    does not depend on its position in the batch.
    """
    parts = [
        separator + text.encode() + separator
        for snippet in snippets
        for text, separator in zip(snippet, PART_SEPARATORS, strict=True)
    ]
    data = np.frombuffer(
        b"".join([PART_SEPARATORS[-1], *parts, PART_SEPARATORS[0]]), np.uint8
    )
    return data, sizes_to_offsets(np.fromiter(map(len, parts), np.int64, len(parts)))
