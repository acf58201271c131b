"""Test the linear-chain conditional random field (CRF) against exhaustive enumeration."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmart.llm.arrays import sizes_to_offsets
from tripmart.llm.chain_crf import ChainModel, Chains, DenseFeatures


def make_random_chains(sizes, seed):
    rng = np.random.default_rng(seed)
    transitions = np.append(0, rng.normal(0, 2, 3)).reshape(2, 2)
    return Chains(
        rng.normal(0, 2, sum(sizes)), transitions, sizes_to_offsets(np.array(sizes))
    )


def enumerate_labellings(chains):
    """Yield all possible labellings and their scores for each non-empty sequence."""
    for emissions in filter(len, np.split(chains.emissions, chains.bounds[1:-1])):
        paths = np.array(list(product((0, 1), repeat=len(emissions))))
        yield paths, paths @ emissions + chains.transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)


@settings(deadline=None)
@given(st.lists(st.integers(0, 8), max_size=5), st.integers(0, 1000))
def test_marginals_and_viterbi_paths_match_enumeration(sizes, seed):
    chains = make_random_chains(sizes, seed)
    marginals = []
    best_labels = []
    for paths, scores in enumerate_labellings(chains):
        marginals.extend(np.exp(scores) @ paths / np.exp(scores).sum())
        best_labels.extend(paths[scores.argmax()])
    assert chains.marginals() == pytest.approx(marginals)
    assert chains.viterbi().tolist() == best_labels


def test_viterbi_returns_an_optimal_path_on_ties():
    alternating = np.array([[0.0, 5.0], [5.0, 0.0]])
    assert Chains(np.zeros(4), alternating, np.array([0, 4])).viterbi().tolist() == [
        1,
        0,
        1,
        0,
    ]


def test_loss_matches_enumeration_and_gradients_match_finite_differences():
    chains = make_random_chains([3, 1, 5], 1)
    weights = np.array([1.0, 2.0, 0.5])
    labels = np.array([1, 1, 0, 1, 0, 0, 1, 0, 1])
    loss, emission_grad, transition_grad = chains.loss(labels, weights)
    neg_log_likelihoods = [
        np.logaddexp.reduce(scores) - scores[(paths == true_path).all(axis=1)][0]
        for (paths, scores), true_path in zip(
            enumerate_labellings(chains), np.split(labels, [3, 4]), strict=True
        )
    ]
    assert loss == pytest.approx(weights @ neg_log_likelihoods)
    for delta, grad in zip(
        1e-6 * np.eye(13), np.append(emission_grad, transition_grad), strict=True
    ):
        transitions = chains.transitions + delta[9:].reshape(2, 2)
        perturbed = Chains(chains.emissions + delta[:9], transitions, chains.bounds)
        assert (perturbed.loss(labels, weights)[0] - loss) / 1e-6 == pytest.approx(
            grad, abs=1e-4
        )


def test_fitted_crf_outperforms_per_position_baseline():
    rng = np.random.default_rng(2)
    labels = np.repeat(rng.integers(2, size=400), 10)
    signal = labels - 0.5 + rng.normal(0, 0.8, 4000)
    features = DenseFeatures(np.column_stack([np.ones(4000), signal]))
    bounds = np.arange(0, 4001, 100)
    model = ChainModel(np.zeros(2), np.zeros((2, 2))).fitted(
        features, bounds, labels, penalty=0.1
    )
    baseline_accuracy = ((signal > 0) == labels).mean()
    assert (
        model.chains(features, bounds).viterbi() == labels
    ).mean() > baseline_accuracy + 0.12
