"""A tree-structured conditional random field (CRF), with exact marginals by sum-product message passing.

Every node has a hidden state. The potential between a parent's state and a child's is log-linear in the
child's features. A root is treated as the child of a virtual node in state 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from faultcast.models.network import Adam


@dataclass(frozen=True)
class Trees:
    """A batch of trees: per-node ``features`` and ``parents``, and node indices grouped by depth in ``levels``."""

    features: np.ndarray
    parents: np.ndarray
    levels: Sequence[np.ndarray]


@dataclass(frozen=True)
class TreeCrf:
    """A tree CRF whose ``weights`` are indexed by (feature, parent state, child state)."""

    weights: np.ndarray

    def pair_marginals(self, trees: Trees) -> np.ndarray:
        """Compute the joint distribution of (parent state, node state) for each node."""
        n_states = self.weights.shape[1]
        pairwise = np.tensordot(trees.features, self.weights, 1)
        # Upward pass: each node's message marginalizes out its subtree, leaving P(node state | parent state).
        child_messages = np.zeros((len(pairwise) + 1, n_states))
        for level in reversed(trees.levels):
            scores = pairwise[level] + child_messages[level, None]
            max_score = scores.max(axis=2, keepdims=True)
            exp_scores = np.exp(scores - max_score)
            normalizer = exp_scores.sum(axis=2, keepdims=True)
            pairwise[level] = exp_scores / normalizer
            np.add.at(
                child_messages,
                trees.parents[level],
                (max_score + np.log(normalizer))[..., 0],
            )
        # Downward pass: each parent's marginal propagates evidence from the rest of the tree to its children.
        marginals = np.zeros_like(child_messages)
        marginals[-1, 0] = 1
        for level in trees.levels:
            pairwise[level] *= marginals[trees.parents[level], :, None]
            marginals[level] = pairwise[level].sum(axis=1)
        return pairwise

    def marginals(self, trees: Trees) -> np.ndarray:
        return self.pair_marginals(trees).sum(axis=1)

    def gradient(self, trees: Trees, states: np.ndarray) -> np.ndarray:
        """Compute the negative log-likelihood gradient, averaged over trees: expected minus observed feature counts."""
        residuals = self.pair_marginals(trees)
        residuals[
            np.arange(len(states)), np.append(states, 0)[trees.parents], states
        ] -= 1
        return np.tensordot(trees.features.T, residuals, 1) / len(trees.levels[0])

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Trees, np.ndarray]],
        n_states: int,
        steps: int,
        decay: float,
    ) -> "TreeCrf":
        """Maximise the likelihood of labelled trees with Adam, cycling through the batches."""
        optimiser = Adam.starting_at(
            np.zeros((batches[0][0].features.shape[1], n_states, n_states))
        )
        for step in range(steps):
            gradient = cls(optimiser.parameters).gradient(*batches[step % len(batches)])
            optimiser.update(
                gradient + decay * optimiser.parameters, rate=0.4 * (1 - step / steps)
            )
        return cls(optimiser.parameters)
