"""A linear-chain conditional random field (CRF) with labels 0 and 1 (Lafferty et al., 2001).

All sequences in a batch are concatenated. The forward and backward recursions are products of 2 x 2
matrices, so they are evaluated as parallel scans. This takes linear work and a logarithmic number
of NumPy calls, whether the batch has many short sequences or a single long one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tripmart.llm.arrays import offsets_to_group_ids, sigmoid, segment_sums
from tripmart.llm.fitting import minimize


@dataclass(frozen=True)
class IndicatorFeatures:
    """A sparse feature matrix. Each row of ``ids`` lists the active features at one position."""

    ids: np.ndarray
    count: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of the active features at each position."""
        return weights[self.ids].sum(axis=1)

    def totals(self, position_weights: np.ndarray) -> np.ndarray:
        """For each feature, sum ``position_weights`` over the positions where it is active."""
        return np.bincount(
            self.ids.ravel(), np.repeat(position_weights, self.ids.shape[1]), self.count
        )


@dataclass(frozen=True)
class DenseFeatures:
    """A dense feature matrix with one row per position."""

    values: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the features at each position."""
        return self.values @ weights

    def totals(self, position_weights: np.ndarray) -> np.ndarray:
        """Sum each feature's values, weighted by ``position_weights``."""
        return position_weights @ self.values


@dataclass(frozen=True)
class Chains:
    """Scored sequences. ``emissions`` holds each position's score for label 1; label 0 scores zero.

    ``transitions[i, j]`` scores label ``i`` followed by ``j``, and ``transitions[0, 0]`` is zero.
    """

    emissions: np.ndarray
    transitions: np.ndarray
    bounds: np.ndarray

    def marginals(self) -> np.ndarray:
        """Compute the probability of label 1 at each position using forward-backward."""
        log_potentials = self._steps()
        scores = _forward_scores(log_potentials, np.logaddexp) + _backward_scores(
            log_potentials
        )
        return sigmoid(scores[1] - scores[0])

    def viterbi(self) -> np.ndarray:
        """Return the labels of the most likely path through each sequence. Ties prefer label 0."""
        log_potentials = self._steps()
        best_scores = _forward_scores(log_potentials, np.maximum)
        # backpointers[j, t] is the best label at position t given that the next label is j.
        next_potentials = np.concatenate(
            [log_potentials[:, :, 1:], np.zeros_like(log_potentials[:, :, :1])], axis=2
        )
        backpointers = (
            best_scores[1] + next_potentials[1] > best_scores[0] + next_potentials[0]
        )
        # Backtrack from positions where both backpointers agree, flipping the label wherever they
        # point to the opposite label.
        merge_points = np.flatnonzero(backpointers[0] == backpointers[1])
        next_merge = np.repeat(merge_points, np.diff(merge_points, prepend=-1))
        flips = np.append(0, np.cumsum(backpointers[0] & ~backpointers[1]))
        return backpointers[0][next_merge] ^ ((flips[next_merge] - flips[:-1]) % 2 == 1)

    def loss(
        self, labels: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the weighted negative log-likelihood and its emission and transition gradients."""
        log_potentials = self._steps()
        sequence_ids = offsets_to_group_ids(self.bounds)
        forward = _forward_scores(log_potentials, np.logaddexp)
        backward = _backward_scores(log_potentials)
        prev_forward = np.column_stack([np.zeros(2), forward[:, :-1]])
        pair_grad = np.exp(
            prev_forward[:, None]
            + log_potentials
            + backward
            - np.logaddexp(*forward[:, -1])
        )
        prev_labels = np.append(0, labels[:-1])
        positions = np.arange(len(labels))
        gold_scores = log_potentials[prev_labels, labels, positions]
        position_nll = (
            np.logaddexp(*forward) - np.logaddexp(*prev_forward) - gold_scores
        )
        pair_grad[prev_labels, labels, positions] -= 1
        pair_grad *= weights[sequence_ids]
        has_transition = positions != self.bounds[sequence_ids]
        total_loss = float(segment_sums(position_nll, self.bounds) @ weights)
        return total_loss, pair_grad[:, 1].sum(axis=0), pair_grad @ has_transition

    def _steps(self) -> np.ndarray:
        """Return log-potentials, where ``[i, j, t]`` scores label ``j`` at ``t`` after label ``i``.

        The previous label is ignored at the start of a sequence.
        """
        log_potentials = np.repeat(
            self.transitions[:, :, None], len(self.emissions), axis=2
        )
        log_potentials[:, :, self.bounds[self.bounds < len(self.emissions)]] = 0
        log_potentials[:, 1] += self.emissions
        return log_potentials


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: feature weights for label 1 and transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def chains(
        self, features: DenseFeatures | IndicatorFeatures, bounds: np.ndarray
    ) -> Chains:
        """Score a batch of sequences."""
        return Chains(features.scores(self.weights), self.transitions, bounds)

    def fitted(
        self,
        features: DenseFeatures | IndicatorFeatures,
        bounds: np.ndarray,
        labels: np.ndarray,
        *,
        penalty: float,
        sequence_weights: np.ndarray | None = None,
    ) -> ChainModel:
        """Return the MAP estimate under a Gaussian prior centred on this model's parameters."""
        if not len(labels):
            return self
        prior = np.concatenate([self.weights, self.transitions.ravel()[1:]])
        labels = labels.astype(np.int64)
        weights = (
            np.ones(len(bounds) - 1) if sequence_weights is None else sequence_weights
        )

        def build_model(params: np.ndarray) -> ChainModel:
            return ChainModel(params[:-3], np.append(0.0, params[-3:]).reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            chains = build_model(params).chains(features, bounds)
            loss, emission_grad, transition_grad = chains.loss(labels, weights)
            gradient = np.concatenate(
                [features.totals(emission_grad), transition_grad.ravel()[1:]]
            )
            delta = params - prior
            return loss + penalty / 2 * delta @ delta, gradient + penalty * delta

        return build_model(minimize(objective, prior))


def _forward_scores(log_potentials: np.ndarray, combine: Callable) -> np.ndarray:
    """Reduce the scores of all paths ending at each label and position using ``combine``."""
    length = log_potentials.shape[2]
    scores = np.zeros((2, length + 1))
    if length > 1:
        even = log_potentials[:, :, : length - 1 : 2]
        odd = log_potentials[:, :, 1::2]
        pair_products = combine(even[:, :1] + odd[:1], even[:, 1:] + odd[1:])
        scores[:, 2::2] = _forward_scores(pair_products, combine)
    path_scores = scores[:, None, :length:2] + log_potentials[:, :, ::2]
    scores[:, 1::2] = combine(path_scores[0], path_scores[1])
    return scores[:, 1:]


def _backward_scores(log_potentials: np.ndarray) -> np.ndarray:
    scores = np.zeros(log_potentials.shape[1:])
    scores[:, :-1] = _forward_scores(
        log_potentials.transpose(1, 0, 2)[:, :, :0:-1], np.logaddexp
    )[:, ::-1]
    return scores
