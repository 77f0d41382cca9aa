"""A linear-chain conditional random field over hashed features.

Arrays of scores and probabilities have one row per label and one column per word.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from blocktime.llm.arrays import lengths_to_offsets

NUM_BUCKETS = 2**17
LEARNING_RATE = 0.1
# Floor on a label's log score relative to the word's best label, to prevent underflow.
MIN_SCORE = -30.0


class WordSequences(NamedTuple):
    """A batch of word sequences, with features stored once per distinct word."""

    # Feature i belongs to distinct word ``owners[i]`` and hashes to weight bucket ``buckets[i]``.
    owners: np.ndarray
    buckets: np.ndarray
    # Distinct-word indices of the concatenated sequences, and the length of each sequence.
    words: np.ndarray
    lengths: np.ndarray


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginal label probabilities and the expected transition counts.

    Vectorized across sequences: words are packed in time-major order, longest sequence first.
    """
    starts = lengths_to_offsets(lengths)[:-1][np.argsort(-lengths, kind="stable")]
    num_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    order = np.concatenate([starts[:count] + t for t, count in enumerate(num_active)])
    offsets = lengths_to_offsets(num_active)
    step_slices = [
        (
            slice(offsets[t - 1], offsets[t - 1] + num_active[t]),
            slice(offsets[t], offsets[t + 1]),
        )
        for t in range(1, len(num_active))
    ]
    emissions = np.exp(np.maximum(scores - scores.max(axis=0), MIN_SCORE)).take(
        order, axis=1
    )
    exp_transitions = np.exp(transitions - transitions.max())

    forward = emissions.copy()
    for prev, curr in step_slices:
        forward[:, curr] *= exp_transitions.T @ forward[:, prev]
        forward[:, curr] /= forward[:, curr].sum(axis=0)
    backward = np.ones_like(emissions)
    expected_counts = np.zeros_like(exp_transitions)
    for prev, curr in reversed(step_slices):
        weighted_backward = emissions[:, curr] * backward[:, curr]
        unnormalized = exp_transitions @ weighted_backward
        norm = (forward[:, prev] * unnormalized).sum(axis=0)
        backward[:, prev] = unnormalized / norm
        expected_counts += exp_transitions * (
            (forward[:, prev] / norm) @ weighted_backward.T
        )

    joint = forward * backward
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return (joint / joint.sum(axis=0)).take(inverse_order, axis=1), expected_counts


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF parameterized by feature weights and label transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    def infer(self, batch: WordSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return label marginals and expected transition counts from ``forward_backward``."""
        scores = np.array(
            [np.bincount(batch.owners, row[batch.buckets]) for row in self.weights]
        )
        return forward_backward(
            scores.take(batch.words, axis=1), self.transitions, batch.lengths
        )

    @classmethod
    def fit(
        cls, num_labels: int, batches: Iterable[tuple[WordSequences, np.ndarray]]
    ) -> Self:
        """Maximize the conditional log-likelihood with AdaGrad, one step per labelled batch."""
        crf = cls(
            np.zeros((num_labels, NUM_BUCKETS), np.float32), np.zeros((num_labels,) * 2)
        )
        params = (crf.weights, crf.transitions)
        accumulators = [np.ones_like(param) for param in params]
        for batch, labels in batches:
            probabilities, expected_counts = crf.infer(batch)
            errors = (labels == np.arange(num_labels)[:, None]) - probabilities
            feature_grads = (
                np.bincount(batch.words, row)[batch.owners] for row in errors
            )
            bucket_grads = [
                np.bincount(batch.buckets, row, NUM_BUCKETS) for row in feature_grads
            ]
            non_initial = np.delete(
                np.arange(len(labels)), lengths_to_offsets(batch.lengths)[:-1]
            )
            observed_counts = np.zeros_like(expected_counts)
            np.add.at(
                observed_counts, (labels[non_initial - 1], labels[non_initial]), 1
            )
            grads = (
                np.array(bucket_grads, np.float32),
                observed_counts - expected_counts,
            )
            for param, accumulator, grad in zip(
                params, accumulators, grads, strict=True
            ):
                accumulator += grad**2
                param += LEARNING_RATE * grad / np.sqrt(accumulator)
        return crf
