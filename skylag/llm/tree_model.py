"""A tree-structured conditional random field, with exact inference by sum-product message passing.

Each node takes one of a few states. An edge potential, computed from the child's features, models the transition from
parent state to child state; a unary potential gives the evidence for the node's own state. Edge potentials are
normalized per parent state and unary potentials are scaled by the node's weight, so a node is influenced by the content
of its children rather than by their number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class FlatForest:
    """A batch of trees stored as flat arrays. A root's ``parent`` is -1. Messages pass level by level across all trees."""

    def __init__(
        self,
        parent: np.ndarray,
        depth: np.ndarray,
        features: np.ndarray,
        weight: np.ndarray,
    ):
        self.parent = parent
        self.features = features
        self.weight = weight
        self.depth = depth
        self.levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF where ``weights[f, s, t]`` is the weight of feature f for parent state s and child state t.

    An extra last row ``s`` holds the unary weights. Roots are treated as children of a virtual parent in state 0.
    """

    weights: np.ndarray

    def potentials(self, forest: FlatForest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's edge potentials by (parent state, child state) and its unary log-potentials by state."""
        scores = np.tensordot(
            forest.features, self.weights.astype(forest.features.dtype), 1
        ).astype(np.float64)
        edge_potentials = np.exp(np.clip(scores[:, :-1], -60, 60))
        return (
            edge_potentials / np.einsum("nst->ns", edge_potentials)[:, :, None],
            scores[:, -1] * forest.weight[:, None],
        )

    def marginals(self, forest: FlatForest) -> np.ndarray:
        """Return each node's marginal state probabilities given the whole tree."""
        return np.einsum(
            "nst->nt", _compute_pairwise_marginals(forest, *self.potentials(forest))
        )

    def gradient(self, forest: FlatForest, states: np.ndarray) -> np.ndarray:
        """Return the gradient of the log-likelihood of ``states`` with respect to the weights."""
        edge_potentials, log_unary = self.potentials(forest)
        residuals = -_compute_pairwise_marginals(forest, edge_potentials, log_unary)
        residuals[
            np.arange(len(states)), np.append(states, 0)[forest.parent], states
        ] += 1
        edge_grad = (
            residuals - np.einsum("nst->ns", residuals)[:, :, None] * edge_potentials
        )
        unary_grad = np.einsum("nst,n->nt", residuals, forest.weight)[:, None]
        score_grad = np.concatenate(
            [edge_grad, unary_grad], axis=1, dtype=forest.features.dtype
        )
        return np.tensordot(forest.features.T, score_grad, 1)


def fit_tree_model(
    forest: FlatForest, states: np.ndarray, n_states: int, steps: int, l2_penalty: float
) -> TreeModel:
    """Use Adam to maximize the log-likelihood of ``states`` minus ``l2_penalty`` times half the squared weight norm."""
    weights = np.zeros((forest.features.shape[1], n_states + 1, n_states))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, steps + 1):
        gradient = TreeModel(weights).gradient(forest, states) - l2_penalty * weights
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
        weights = weights + 0.2 * (1 - (step - 1) / steps) * direction
    return TreeModel(weights)


def _compute_pairwise_marginals(
    forest: FlatForest, edge_potentials: np.ndarray, log_unary: np.ndarray
) -> np.ndarray:
    """Return each node's joint (parent state, own state) probabilities. An extra last row is the roots' virtual parent."""
    n_states = log_unary.shape[1]
    upward_log_beliefs = np.vstack([log_unary, np.zeros(n_states)])
    pair_marginals = np.empty_like(edge_potentials)
    for nodes in reversed(forest.levels):
        log_beliefs = upward_log_beliefs[nodes]
        joint = (
            edge_potentials[nodes]
            * np.exp(log_beliefs - log_beliefs.max(axis=1, keepdims=True))[:, None]
        )
        message = np.einsum("nst->ns", joint)
        pair_marginals[nodes] = joint / message[:, :, None]
        for state, log_message in enumerate(np.log(message).T):
            np.add.at(upward_log_beliefs[:, state], forest.parent[nodes], log_message)

    marginals = np.zeros_like(upward_log_beliefs)
    marginals[-1, 0] = 1
    for nodes in forest.levels:
        pair_marginals[nodes] = joint = (
            pair_marginals[nodes] * marginals[forest.parent[nodes], :, None]
        )
        marginals[nodes] = np.einsum("nst->nt", joint)
    return pair_marginals
