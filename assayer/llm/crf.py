"""A linear-chain conditional random field (CRF) for labelling words (Lafferty, McCallum and Pereira, 2001).

A word's emission score for a label is the sum of its feature weights. The features are byte prefixes,
suffixes and n-grams, hashed into a fixed-size table, plus lexicon membership. Transition weights model
dependencies between adjacent labels. All operations are vectorized across sequences.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assayer.llm.tasks import lengths_to_offsets, to_uint64_windows, flatten_bytes

_FEATURE_HASH_BITS = 17
_NGRAM_BYTES = (1, 2, 3)
_AFFIX_BYTES = (1, 2, 3, 4, 5)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LEXICON_MIN_COUNT = 3
# Each word has dozens of features, so distinct words are processed in batches to limit memory usage.
_WORDS_PER_BATCH = 4096
_PIECE_WORDS, _SEAM_TOLERANCE = 256, 1e-4
_SEQUENCES_PER_STEP = 128
_MIN_STEPS, _MIN_EPOCHS = 60, 2
_LEARNING_RATE, _WEIGHT_DECAY = 0.2, 1e-3


class Features(NamedTuple):
    """Sparse (vocabulary index, feature index) pairs, plus the vocabulary index of each word in the input."""

    owners: np.ndarray
    slots: np.ndarray
    numbers: np.ndarray


@dataclass(frozen=True)
class WordLabeller:
    """A fitted CRF. ``weights`` has one row per label, and ``transitions`` has one row per previous label."""

    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, words: pa.Array, labels: np.ndarray, lengths: np.ndarray, label_count: int
    ) -> WordLabeller:
        """Maximise the conditional likelihood of labelled sequences of the given ``lengths`` using AdaGrad."""
        word_counts_by_label = [
            pc.value_counts(words.filter(labels == label)).flatten()
            for label in range(label_count)
        ]
        lexicons = [
            values.filter(counts.to_numpy() >= _LEXICON_MIN_COUNT)
            for values, counts in word_counts_by_label
        ]
        shapes = (label_count, 2**_FEATURE_HASH_BITS + label_count), (
            label_count,
            label_count,
        )
        model = cls(lexicons, *(np.zeros(shape, np.float32) for shape in shapes))

        offsets, batches = lengths_to_offsets(lengths), []
        for batch_start in range(0, len(lengths), _SEQUENCES_PER_STEP):
            batch_lengths = lengths[batch_start : batch_start + _SEQUENCES_PER_STEP]
            word_slice = slice(
                offsets[batch_start], offsets[batch_start + len(batch_lengths)]
            )
            batches.append(
                (model._features(words[word_slice]), labels[word_slice], batch_lengths)
            )

        parameters = (model.weights, model.transitions)
        squared_grad_sums = [np.ones(shape, np.float32) for shape in shapes]
        for batch in batches * max(_MIN_EPOCHS, -(-_MIN_STEPS // len(batches))):
            for values, gradient, squared_grad_sum in zip(
                parameters, model._gradients(*batch), squared_grad_sums
            ):
                squared_grad_sum += gradient**2
                values += (
                    _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
                    - _WEIGHT_DECAY * values
                )
        return model

    def probabilities(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of each label (rows) for each word (columns), given its full sequence."""
        encoded = words.dictionary_encode()
        batches = (
            encoded.dictionary.slice(start, _WORDS_PER_BATCH)
            for start in range(0, len(encoded.dictionary), _WORDS_PER_BATCH)
        )
        emissions = np.hstack(
            [self._evidence(self._features(batch)) for batch in batches]
        )
        return forward_backward_chunked(
            emissions.take(encoded.indices.to_numpy(), axis=1),
            self.transitions,
            lengths,
        )

    def _features(self, words: pa.Array) -> Features:
        encoded = words.dictionary_encode()
        data, offsets = flatten_bytes(encoded.dictionary)
        byte_windows = to_uint64_windows(data)
        word_lengths = np.diff(offsets)
        byte_to_word = np.repeat(np.arange(len(word_lengths)), word_lengths)
        remaining_bytes = offsets[1:][byte_to_word] - np.arange(len(data))

        templates = [
            (np.flatnonzero(remaining_bytes >= length), length)
            for length in _NGRAM_BYTES
        ]
        templates += [
            (offsets[:-1][word_lengths >= length], length) for length in _AFFIX_BYTES
        ]
        templates += [
            (offsets[1:][word_lengths >= length] - length, length)
            for length in _AFFIX_BYTES
        ]
        word_indices, feature_indices = [], []
        for template_id, (starts, length) in enumerate(templates):
            feature_keys = byte_windows[starts] & np.uint64(
                256**length - 1
            ) | np.uint64(template_id << 48)
            word_indices.append(byte_to_word[starts])
            feature_indices.append(
                (
                    feature_keys * _HASH_MULTIPLIER
                    >> np.uint64(64 - _FEATURE_HASH_BITS)
                ).view(np.int64)
            )
        for label, lexicon in enumerate(self.lexicons):
            word_indices.append(np.flatnonzero(pc.is_in(encoded.dictionary, lexicon)))
            feature_indices.append(
                np.full(len(word_indices[-1]), 2**_FEATURE_HASH_BITS + label)
            )
        return Features(
            np.concatenate(word_indices),
            np.concatenate(feature_indices),
            encoded.indices.to_numpy(),
        )

    def _evidence(self, features: Features) -> np.ndarray:
        word_scores = [
            np.bincount(features.owners, weights[features.slots])
            for weights in self.weights
        ]
        return np.array(word_scores, np.float32).take(features.numbers, axis=1)

    def _gradients(
        self, features: Features, labels: np.ndarray, lengths: np.ndarray
    ) -> list[np.ndarray]:
        """Return the log-likelihood gradients for weights and transitions: observed minus expected counts."""
        marginals, expected_transitions = forward_backward(
            self._evidence(features), self.transitions, lengths
        )
        one_hot = (labels == np.arange(len(self.weights))[:, None]).astype(np.float32)
        word_grads = [
            np.bincount(features.numbers, residual) for residual in one_hot - marginals
        ]
        feature_grads = [
            np.bincount(features.slots, grad[features.owners], self.weights.shape[1])
            for grad in word_grads
        ]
        prev_indices = np.delete(np.arange(len(labels)), np.cumsum(lengths) - 1)
        return [
            np.array(feature_grads, np.float32),
            one_hot[:, prev_indices] @ one_hot[:, prev_indices + 1].T
            - expected_transitions,
        ]


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities for each word and the expected count of each transition.

    ``emissions`` has one row per label and one column per word, with sequences of the given positive
    ``lengths`` concatenated. Words are reordered by position in their sequence, longest sequence first,
    so that each time step is a single matrix product over all active sequences.
    """
    starts = lengths_to_offsets(lengths)[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    order = np.concatenate(
        [
            starts[:0],
            *(starts[:count] + step for step, count in enumerate(active_counts)),
        ]
    )
    step_offsets = lengths_to_offsets(active_counts)
    step_slices = [
        (
            slice(step_offsets[step - 1], step_offsets[step - 1] + active_counts[step]),
            slice(step_offsets[step], step_offsets[step + 1]),
        )
        for step in range(1, len(active_counts))
    ]
    exp_emissions = np.exp(emissions - emissions.max(axis=0)).take(order, axis=1)
    exp_transitions = np.exp(transitions - transitions.max())

    forward = exp_emissions / exp_emissions.sum(axis=0)
    scales = np.ones(len(order), exp_emissions.dtype)
    for prev, curr in step_slices:
        unscaled = exp_transitions.T @ forward[:, prev] * exp_emissions[:, curr]
        scales[curr] = unscaled.sum(axis=0)
        forward[:, curr] = unscaled / scales[curr]

    backward = np.ones_like(exp_emissions)
    pair_sums = np.zeros_like(exp_transitions)
    for prev, curr in reversed(step_slices):
        message = exp_emissions[:, curr] * backward[:, curr] / scales[curr]
        backward[:, prev] = exp_transitions @ message
        pair_sums += forward[:, prev] @ message.T

    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return (forward * backward).take(inverse_order, axis=1), pair_sums * exp_transitions


def forward_backward_chunked(
    emissions: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
    chunk_size: int = _PIECE_WORDS,
) -> np.ndarray:
    """Compute the `forward_backward` marginals without iterating over every word of the longest sequence.

    Sequences are split into chunks that are processed as one batch. Adjacent chunks then exchange
    forward and backward messages across their boundary until convergence. This usually takes two passes,
    and never more than the number of chunks in the longest sequence.
    """
    offsets = lengths_to_offsets(lengths)
    boundaries = np.concatenate(
        [
            np.arange(start + chunk_size, end, chunk_size)
            for start, end in pairwise(offsets)
        ]
    )
    chunk_lengths = np.diff(np.union1d(offsets, boundaries))
    exp_transitions = np.exp(transitions - transitions.max())
    messages = np.ones((2, len(exp_transitions), len(boundaries)), emissions.dtype)
    for _ in range(0, lengths.max(), chunk_size):
        (forward, backward), adjusted_emissions = messages, emissions - emissions.max(
            axis=0
        )
        adjusted_emissions[:, boundaries] += np.log(forward)
        adjusted_emissions[:, boundaries - 1] += np.log(backward)
        marginals, _ = forward_backward(adjusted_emissions, transitions, chunk_lengths)

        # Divide out the incoming message at each chunk boundary to avoid double-counting evidence.
        last_word_beliefs = marginals[:, boundaries - 1] / backward
        first_word_beliefs = marginals[:, boundaries] / forward
        messages = np.array(
            [
                exp_transitions.T @ last_word_beliefs,
                exp_transitions @ first_word_beliefs,
            ]
        )
        messages /= messages.max(axis=1, keepdims=True)
        if np.allclose(messages, [forward, backward], rtol=_SEAM_TOLERANCE, atol=0):
            break
    return marginals
