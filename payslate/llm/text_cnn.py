"""A small convolutional network over hashed word embeddings, in NumPy.

See Kim, "Convolutional Neural Networks for Sentence Classification" (2014). Filters of several widths are convolved
over a text's term embeddings, and their activations are max-pooled and passed to a logistic output layer.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from payslate.llm.arrays import Words, counts_to_offsets, offsets_to_group_ids

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
DIMENSIONS = 8
BUCKETS = 1 << 19
# A term's embedding sums one bucket per stem and two for the full term, so a single collision cannot alias two terms.
STEM_BYTES = (4, 6)

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_BATCH_SIZE = 16
_EPOCHS, _MIN_STEPS = 3, 300
_DENSE_RATE, _EMBEDDING_RATE = 0.05, 0.02
_TERM_DROPOUT_RATE = 0.2


def hash_terms(texts: pa.Array) -> list[np.ndarray]:
    """Return a matrix of embedding bucket indices for each text, with one row per term."""
    terms = Words.terms(texts)
    term_hashes = terms.hashes()
    hashes = [
        term_hashes,
        term_hashes >> 20,
        *(terms.hashes(length) >> (38 + length) for length in STEM_BYTES),
    ]
    return np.split(
        (np.column_stack(hashes) % BUCKETS).astype(np.int32), terms.offsets[1:-1]
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


class TextCnn:
    """A binary classifier trained on :func:`hash_terms` output with 0/1 labels. Both classes are weighted equally."""

    def __init__(self, texts: Sequence[np.ndarray], labels: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        # Narrower filters are zero-padded to the maximum filter width.
        self._taps = (
            np.arange(_MAX_FILTER_WIDTH * DIMENSIONS) < DIMENSIONS * widths[:, None]
        ).astype(np.float32)
        self.filters = self._taps * rng.normal(0, 0.1, self._taps.shape).astype(
            np.float32
        )
        self.filters[:, 0] += 1
        self.filter_biases = -rng.uniform(0, 1, len(widths)).astype(np.float32)
        self.weights = np.full(len(widths), 1 / len(widths), np.float32)
        self.bias = np.full(1, -1, np.float32)
        self.embeddings = np.zeros((BUCKETS, DIMENSIONS), np.float32)
        if len(np.unique(labels)) == 2:
            self._train(texts, labels, rng)

    def log_odds(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log odds of label 1. All filter activations are zero for a text with no terms."""
        return self._forward(texts)[0] @ self.weights + self.bias

    def _forward(
        self, texts: Sequence[np.ndarray], term_scores: np.ndarray | float = 0
    ) -> tuple[np.ndarray, ...]:
        """Return the pooled activations, their argmax rows, the input window at each row, and each term's row index.

        Texts are concatenated with enough zero padding between them that no window spans two texts.
        """
        buckets = np.concatenate(texts)
        offsets = counts_to_offsets([len(text) for text in texts])
        term_rows = np.arange(len(buckets)) + _MAX_FILTER_WIDTH * offsets_to_group_ids(
            offsets
        )
        vectors = np.zeros(
            (len(buckets) + _MAX_FILTER_WIDTH * len(texts), DIMENSIONS), np.float32
        )
        vectors[term_rows] = sum(
            self.embeddings.take(column, axis=0) for column in buckets.T
        )
        vectors[term_rows, 0] += term_scores
        windows = np.lib.stride_tricks.sliding_window_view(
            vectors.ravel(), _MAX_FILTER_WIDTH * DIMENSIONS
        )[::DIMENSIONS].copy()
        feature_maps = self.filters @ windows.T

        argmax_rows = np.zeros((len(texts), len(self.filters)), np.int64)
        for text_index, (start, end) in enumerate(pairwise(offsets)):
            if end > start:
                argmax_rows[text_index] = term_rows[start] + feature_maps[
                    :, term_rows[start] : term_rows[end - 1] + 1
                ].argmax(axis=1)
        pooled = np.maximum(
            feature_maps[np.arange(len(self.filters)), argmax_rows]
            + self.filter_biases,
            0,
        )
        return pooled * (np.diff(offsets) > 0)[:, None], argmax_rows, windows, term_rows

    def _train(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train with Adagrad on class-balanced batches, using term dropout so no prediction relies on a single term.

        Max pooling propagates gradients only to the argmax positions, so with zero-initialised embeddings it rarely
        finds the few discriminative terms in a long text. The first dimension therefore also includes a count-based
        score for each bucket (Li et al., "Initializing Convolutional Filters with Semantic Features", 2017). During
        training the scores are leave-one-out: they exclude the text's own counts.
        """
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        doc_freqs = np.zeros((2, BUCKETS))
        prior_odds = len(class_indices[1]) / len(class_indices[0])
        for text, label in zip(texts, labels, strict=True):
            doc_freqs[label, text.ravel()] += 1
        leave_one_out_scores = [
            _score_buckets(np.maximum(doc_freqs - one_hot[:, None], 0), prior_odds)
            for one_hot in np.eye(2)
        ]

        dense_params = [self.filters, self.filter_biases, self.weights, self.bias]
        accumulators = [np.full_like(param, 0.1) for param in dense_params]
        batch_labels = np.repeat([0, 1], _BATCH_SIZE // 2)
        for _ in range(max(_MIN_STEPS, _EPOCHS * len(texts) // _BATCH_SIZE)):
            batch = [texts[rng.choice(class_indices[label])] for label in batch_labels]
            batch = [
                text[rng.random(len(text)) >= _TERM_DROPOUT_RATE] for text in batch
            ]
            term_scores = [
                leave_one_out_scores[label][text].sum(axis=1)
                for text, label in zip(batch, batch_labels, strict=True)
            ]
            gradients = self._backward(batch, np.concatenate(term_scores), batch_labels)
            for param, accumulator, gradient in zip(
                dense_params, accumulators, gradients, strict=True
            ):
                accumulator += gradient**2
                param -= _DENSE_RATE * gradient / np.sqrt(accumulator)
        self.embeddings[:, 0] += _score_buckets(doc_freqs, prior_odds)

    def _backward(
        self, texts: Sequence[np.ndarray], term_scores: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate the log loss, update the embeddings in place, and return the dense parameter gradients.

        Embeddings use plain SGD, because an adaptive learning rate would overfit to terms seen only once.
        """
        pooled, argmax_rows, windows, term_rows = self._forward(texts, term_scores)
        errors = sigmoid(pooled @ self.weights + self.bias) - labels
        conv_grads = np.outer(errors, self.weights) * (pooled > 0)

        row_to_term = np.full(len(windows) + _MAX_FILTER_WIDTH, -1)
        row_to_term[term_rows] = range(len(term_rows))
        active_terms = row_to_term[
            argmax_rows[:, :, None] + np.arange(_MAX_FILTER_WIDTH)
        ].ravel()
        updates = (
            (-_EMBEDDING_RATE * conv_grads[:, :, None] * self.filters)
            .reshape(-1, DIMENSIONS)
            .astype(np.float32)
        )
        for column in np.concatenate(texts)[active_terms[active_terms >= 0]].T:
            np.add.at(self.embeddings, column, updates[active_terms >= 0])

        filter_grads = (
            np.einsum("tf,tfw->fw", conv_grads, windows[argmax_rows]) * self._taps
        )
        return [
            filter_grads,
            conv_grads.sum(axis=0),
            errors @ pooled,
            errors.sum(keepdims=True),
        ]


def _score_buckets(doc_freqs: np.ndarray, prior_odds: float) -> np.ndarray:
    """Score each bucket's association with label 1 from per-class document frequencies, discounting sampling noise."""
    discounted_positives = doc_freqs[1] - np.sqrt(doc_freqs[1])
    return np.maximum(
        np.log((discounted_positives + prior_odds) / ((doc_freqs[0] + 1) * prior_odds)),
        0,
    ) / (2 + len(STEM_BYTES))
