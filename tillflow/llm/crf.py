"""A binary linear-chain conditional random field (CRF), vectorised over many sequences.

Sequences are concatenated in flat arrays. Each token has a fixed number of hashed features, whose
weights sum to its emission score for tag 1 (Lafferty et al., "Conditional Random Fields",
2001).
"""

from typing import NamedTuple

import numpy as np

FEATURE_BITS = 22
_START_STATE = 2
_MAX_SCORE = 30.0


class Crf(NamedTuple):
    """Sparse feature weights and a ``transitions[from, to]`` matrix; row 2 is the start state."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def weight_table(self) -> np.ndarray:
        """Return the weights as a dense array indexed by feature."""
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.features] = self.weights
        return table


def forward_backward(
    scores: np.ndarray, is_first: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return exact pairwise marginals: ``[i, j, t]`` is ``P(tag[t - 1] = i, tag[t] = j)``.

    ``scores`` holds each token's emission score for tag 1. The factor for the first token of a
    sequence ignores the previous tag, which keeps sequences independent.
    """
    potentials = np.exp(transitions)
    factors = np.repeat(potentials[:_START_STATE, :, None], len(scores), axis=2)
    factors[:, :, is_first] = potentials[_START_STATE, :, None]
    factors[:, 1] *= np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    forward = _compute_messages(factors)
    backward = _compute_messages(factors.transpose(1, 0, 2)[:, :, ::-1])[:, ::-1]
    factors *= forward[:, None]
    factors *= backward[None]
    return factors / factors.sum(axis=(0, 1))


def _compute_messages(factors: np.ndarray) -> np.ndarray:
    """Compute the normalised incoming message for each factor with a parallel prefix scan.

    Adjacent factors are multiplied pairwise and the half-length chain is solved recursively, so a
    chain of any length takes linear work in a logarithmic number of array operations.
    """
    count = factors.shape[2]
    if count <= 1:
        return np.full((2, count), 0.5)
    even = factors[:, :, 0::2]
    odd = factors[:, :, 1::2]
    products = even.copy()
    left = even[:, :, : count // 2]
    products[:, :, : count // 2] = left[:, :1] * odd[0] + left[:, 1:] * odd[1]
    products /= products.sum(axis=(0, 1))

    messages = np.empty((2, count))
    messages[:, 0::2] = incoming = _compute_messages(products)
    outgoing = incoming[0, : count // 2] * left[0] + incoming[1, : count // 2] * left[1]
    messages[:, 1::2] = outgoing / outgoing.sum(axis=0)
    return messages


def fit_crf(
    features: np.ndarray,
    is_first: np.ndarray,
    tags: np.ndarray,
    l2_penalty: float = 0.05,
    n_iterations: int = 60,
) -> Crf:
    """Maximise the L2-regularised likelihood with AdaGrad. ``features`` has a row per template."""
    feature_ids, indices = np.unique(features, return_inverse=True)
    indices, tags = indices.reshape(features.shape), tags.astype(np.int64)
    previous_tags = np.where(is_first, _START_STATE, np.roll(tags, 1))
    observed = np.bincount(2 * previous_tags + tags, minlength=6).reshape(3, 2)

    weights = np.zeros(len(feature_ids))
    transitions = np.tile([0.0, np.log((tags.sum() + 0.01) / (len(tags) + 1))], (3, 1))
    weight_accumulator = np.ones_like(weights)
    transition_accumulator = np.ones_like(transitions)
    for _ in range(n_iterations):
        marginals = forward_backward(
            weights[indices].sum(axis=0), is_first, transitions
        )
        residuals = tags - marginals[:, 1].sum(axis=0)
        grad = (
            sum(np.bincount(row, residuals, len(feature_ids)) for row in indices)
            - l2_penalty * weights
        )
        weight_accumulator += grad**2
        weights += grad / np.sqrt(weight_accumulator)

        start_counts = marginals[:, :, is_first].sum(axis=2)
        expected = np.vstack(
            [marginals.sum(axis=2) - start_counts, start_counts.sum(axis=0)]
        )
        grad = observed - expected
        transition_accumulator += grad**2
        transitions += grad / np.sqrt(transition_accumulator)
    return Crf(feature_ids, weights.astype(np.float32), transitions)
