"""Linear-chain conditional random field (CRF) for binary sequence labelling."""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np

from scenebook.llm.batches import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)

FeatureSequence = Sequence[Collection[str]]
LabelledSequence = tuple[FeatureSequence, Sequence[bool]]


@dataclass(frozen=True)
class ChainCRF:
    """Binary CRF. `weights` holds each feature's score for the true label; `transitions[a][b]` scores label a -> b."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, items: FeatureSequence) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to false."""
        (neg_to_neg, neg_to_pos), (pos_to_neg, pos_to_pos) = self.transitions
        scores = [
            sum(self.weights.get(feature, 0.0) for feature in features)
            for features in items
        ]
        if not scores:
            return []
        best_neg = 0.0
        best_pos = scores[0]
        backpointers = []
        for score in scores[1:]:
            backpointers.append(
                (
                    best_pos + pos_to_neg > best_neg + neg_to_neg,
                    best_pos + pos_to_pos > best_neg + neg_to_pos,
                )
            )
            best_neg, best_pos = (
                max(best_neg + neg_to_neg, best_pos + pos_to_neg),
                max(best_neg + neg_to_pos, best_pos + pos_to_pos) + score,
            )
        labels = [best_pos > best_neg]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Self:
        return cls(**json.loads(text))

    @classmethod
    def fit(
        cls,
        sequences: Sequence[LabelledSequence],
        n_steps: int = 150,
        learning_rate: float = 0.5,
        l2_penalty: float = 0.5,
    ) -> Self:
        """Maximize the L2-regularized conditional log-likelihood using full-batch AdaGrad."""
        items = [features for sequence, _ in sequences for features in sequence]
        if not items:
            return cls({}, [[0.0, 0.0], [0.0, 0.0]])
        feature_names = sorted(set().union(*items))
        feature_index = {name: index for index, name in enumerate(feature_names)}
        feature_ids = np.array(
            [feature_index[name] for item in items for name in sorted(item)], np.int64
        )
        offsets = lengths_to_offsets([len(item) for item in items])
        item_ids = segment_ids(offsets)
        labels = np.array(
            [label for _, sequence in sequences for label in sequence], np.int64
        )

        lengths = np.array(
            [len(sequence_labels) for _, sequence_labels in sequences], np.int64
        )
        observed_counts = np.bincount(
            (2 * labels[:-1] + labels[1:])[_places(lengths)[1:] > 0], minlength=4
        )

        parameters = np.zeros(len(feature_names) + 4)
        grad_sq_sum = np.full_like(parameters, 1e-8)
        weights = parameters[:-4]
        transitions = parameters[-4:].reshape(2, 2)
        for _ in range(n_steps):
            marginals, expected_counts = compute_marginals(
                segment_sums(weights[feature_ids], offsets), transitions, lengths
            )
            gradient = np.append(
                np.bincount(
                    feature_ids, (marginals - labels)[item_ids], len(feature_names)
                ),
                expected_counts.ravel() - observed_counts,
            )
            gradient += l2_penalty * parameters
            grad_sq_sum += gradient**2
            parameters -= learning_rate * gradient / np.sqrt(grad_sq_sum)
        return cls(dict(zip(feature_names, weights.tolist())), transitions.tolist())


def _places(lengths: np.ndarray) -> np.ndarray:
    return concat_ranges(np.zeros(len(lengths), np.int64), lengths)


def _prefix_products(matrices: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the first row of each prefix product of 2 x 2 matrices within a sequence, up to a scale factor.

    The matrices are stacked along the last axis. Each pass doubles the stride, so the scan takes O(log n) passes.
    """
    products, stride = matrices.copy(), 1
    while len(indices := np.flatnonzero(positions >= stride)):
        left = products.take(indices - stride, axis=2)
        right = products.take(indices, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, indices], stride = (
            combined / combined.sum(axis=(0, 1)),
            2 * stride,
        )
    return products[0]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of true and the expected transition counts, using forward-backward.

    `scores` holds the concatenated item scores of sequences with the given `lengths`.
    """
    positions = _places(lengths)
    positions_from_end = _places(lengths[::-1])[::-1]
    emissions = np.stack([np.ones(len(scores)), np.exp(scores.clip(-50, 50))])
    potentials = (
        np.where(positions > 0, np.exp(transitions)[:, :, None], 1.0) * emissions
    )
    next_potentials = np.where(
        positions_from_end > 0, np.roll(potentials, -1, axis=2), 1.0
    )
    forward = _prefix_products(potentials, positions)
    backward = _prefix_products(
        next_potentials.transpose(1, 0, 2)[:, :, ::-1], positions_from_end[::-1]
    )[:, ::-1]

    unary = forward * backward
    pairwise = np.roll(forward, 1, axis=1)[:, None] * potentials * backward
    return unary[1] / unary.sum(axis=0), (
        pairwise * ((positions > 0) / pairwise.sum(axis=(0, 1)))
    ).sum(axis=2)
