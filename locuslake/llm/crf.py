"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

A chain's score is the sum of the feature weights of its positive nodes, plus a transition weight
for each pair of adjacent labels that depends on the kind of edge between them.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np

from locuslake.llm.arrays import indices_within_segments

_N_STEPS = 80
_LEARNING_RATE = 0.5
_L2_PENALTY = 0.5
_MIN_FEATURE_COUNT = 3


class Chain(NamedTuple):
    """A training sequence with the features, incoming edge kind and label of each node."""

    features: Sequence[Sequence[str]]
    edges: Sequence[int]
    labels: Sequence[bool]


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters. `transitions[kind][a][b]` scores label b after label a for that edge kind."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], edges: Sequence[int]
    ) -> list[bool]:
        """Return the highest-scoring labels using the Viterbi algorithm. Ties resolve to False."""
        neg_score = pos_score = 0.0
        backpointers = []
        for names, edge in zip(features, edges):
            transition = self.transitions[edge] if backpointers else ((0, 0), (0, 0))
            to_neg, to_pos = (
                (neg_score + transition[0][b], pos_score + transition[1][b])
                for b in (0, 1)
            )
            backpointers.append((to_neg[1] > to_neg[0], to_pos[1] > to_pos[0]))
            neg_score, pos_score = max(to_neg), max(to_pos) + sum(
                map(self.weights.get, names, repeat(0.0))
            )
        labels, label = [], pos_score > neg_score
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


def _compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, nodes_by_position: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm over all chains at once.

    `nodes_by_position` lists the node indices at each chain position, starting from the second.
    Returns each node's positive-label probability and the pairwise marginals of its incoming edge.
    """
    emissions = np.stack([np.zeros_like(scores), scores], axis=1)
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for nodes in nodes_by_position:
        path_scores = forward[nodes - 1, :, None] + transitions[nodes]
        forward[nodes] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for nodes in reversed(nodes_by_position):
        path_scores = transitions[nodes] + (emissions[nodes] + backward[nodes])[:, None]
        backward[nodes - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
    node_scores = forward + backward
    log_z = np.logaddexp(node_scores[:, 0], node_scores[:, 1])
    pair_scores = (
        np.roll(forward, 1, axis=0)[:, :, None]
        + transitions
        + (emissions + backward)[:, None]
    )
    return np.exp(node_scores[:, 1] - log_z), np.exp(
        np.minimum(pair_scores - log_z[:, None, None], 0)
    )


def train_chain_model(chains: Sequence[Chain], n_edge_kinds: int) -> ChainModel:
    """Maximise the L2-regularised conditional log-likelihood using full-batch AdaGrad."""
    node_features = [names for chain in chains for names in chain.features]
    feature_counts = Counter(name for names in node_features for name in names)
    vocabulary = sorted(
        name for name, count in feature_counts.items() if count >= _MIN_FEATURE_COUNT
    )
    index = {name: i for i, name in enumerate(vocabulary)}
    occurrences = [
        (node, index[n])
        for node, names in enumerate(node_features)
        for n in names
        if n in index
    ]
    node_ids, feature_ids = np.array(occurrences, np.int64).reshape(-1, 2).T.copy()
    labels = np.array([label for chain in chains for label in chain.labels], np.int64)
    edges = np.array([edge for chain in chains for edge in chain.edges], np.int64)
    positions = indices_within_segments(
        np.array([len(chain.labels) for chain in chains], np.int64)
    )
    nodes_by_position = [
        np.flatnonzero(positions == i) for i in range(1, positions.max(initial=0) + 1)
    ]
    edge_kind_mask = (
        (edges == np.arange(n_edge_kinds)[:, None]) & (positions > 0)
    ).astype(float)
    observed_pairs = np.eye(4)[2 * np.roll(labels, 1) + labels]

    parameters = np.zeros(len(vocabulary) + 4 * n_edge_kinds)
    weights = parameters[: len(vocabulary)]
    transitions = parameters[len(vocabulary) :].reshape(-1, 2, 2)
    squared_grad_sum = np.full_like(parameters, 1e-8)
    for _ in range(_N_STEPS):
        scores = np.bincount(node_ids, weights[feature_ids], len(node_features)).astype(
            float
        )
        node_probs, pair_probs = _compute_marginals(
            scores, transitions[edges], nodes_by_position
        )
        feature_grad = np.bincount(
            feature_ids, (labels - node_probs)[node_ids], len(vocabulary)
        )
        transition_grad = np.einsum(
            "kn,np->kp", edge_kind_mask, observed_pairs - pair_probs.reshape(-1, 4)
        )
        gradient = np.append(feature_grad, transition_grad) - _L2_PENALTY * parameters
        squared_grad_sum += gradient**2
        parameters += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return ChainModel(dict(zip(vocabulary, weights.tolist())), transitions.tolist())
