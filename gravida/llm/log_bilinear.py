"""A log-bilinear language model over a fixed vocabulary, run locally within a Spark task.

The model predicts a vector as a linear function of the embeddings of the preceding symbols, and
scores each candidate by its dot product with that vector (Mnih and Hinton, 2007). Training uses
noise-contrastive estimation (NCE), which avoids normalizing over the vocabulary (Mnih and Teh,
2012). Scoring does normalize, so that probabilities sum to one, and keeps this cheap with a
class-based softmax: it predicts a symbol class first, then a symbol within that class.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import cache

import numpy as np

from gravida.llm.arrays import run_start_mask, sizes_to_offsets, concat_ranges

NOISE_SAMPLES = 8
NOISE_GROUP_SIZE = 32

# Small batches let a task with few tokens learn; large batches keep a task with many tokens fast.
INITIAL_BATCH_SIZE = 256
FINAL_BATCH_SIZE = 8192
LEARNING_RATE = 0.3

SCORE_BATCH_SIZE = 2**14


class LogBilinear:
    """A log-bilinear model with all weights in one matrix, so Spark can average them as a table."""

    def __init__(self, frequencies: np.ndarray, context: int, dimensions: int):
        """Initialize an untrained unigram model from ``frequencies``, which must be descending."""
        if context < 1 or dimensions < 2 or dimensions % 2:
            raise ValueError(
                "context must be positive, and dimensions positive and even"
            )
        vocab_size = len(frequencies)
        # Binning by equal sums of sqrt(frequency) keeps the classes of frequent symbols small.
        sqrt_freqs = np.sqrt(frequencies)
        is_class_start = run_start_mask(
            (np.cumsum(sqrt_freqs) - sqrt_freqs)
            * math.isqrt(vocab_size // 2 + 1)
            // sqrt_freqs.sum()
        )
        self.class_of = (np.cumsum(is_class_start) - 1).astype(np.int16)
        self.class_starts = np.append(np.flatnonzero(is_class_start), vocab_size)
        self.context = context

        symbol_probs = frequencies / frequencies.sum()
        class_probs = np.bincount(self.class_of, symbol_probs)
        self._log_shares = np.log([*symbol_probs, *class_probs], dtype=np.float32)
        self._symbol_cuts = np.cumsum(symbol_probs[:-1])
        self._class_cuts = np.cumsum(class_probs[:-1])
        # Row layout: output embeddings, class embeddings, input embeddings, start token, projection.
        self._first_class, self._first_input = vocab_size, len(self._log_shares)
        self._start = self._first_input + vocab_size
        shape = (self._start + 1 + context * dimensions, dimensions)
        self.weights = np.random.default_rng(0).normal(0, 0.1, shape).astype(np.float32)
        self.weights[: self._first_input, -1] = self._log_shares
        self.weights[self._start + 1 :] = (
            np.tile(np.eye(dimensions), (context, 1)) / context**0.5
        )

    def contexts(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the weight row indices of each symbol's context, given text lengths ``counts``."""
        positions = concat_ranges(
            sizes_to_offsets(counts + self.context)[:-1] + self.context, counts
        )
        padded = np.full(
            len(symbols) + len(counts) * self.context, self._start, np.int32
        )
        padded[positions] = symbols + self._first_input
        return np.stack(
            [padded[positions - lag] for lag in range(1, self.context + 1)], axis=1
        )

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol given its context."""
        result = np.empty(len(symbols))
        for start in range(0, len(symbols), SCORE_BATCH_SIZE):
            classes = self.class_of[symbols[start : start + SCORE_BATCH_SIZE]]
            rows = start + np.argsort(classes, kind="stable")
            targets = symbols[rows]
            predicted = self._predict(self.weights, contexts[rows])[1]
            class_vectors = self.weights[self._first_class : self._first_input]
            log_probs = _log_softmax_at(
                class_vectors @ predicted.T, self.class_of[targets]
            )
            offsets = sizes_to_offsets(np.bincount(classes))
            for class_id in np.flatnonzero(np.diff(offsets)):
                class_rows = slice(*offsets[class_id : class_id + 2])
                low, high = self.class_starts[class_id : class_id + 2]
                if high - low > 1:
                    scores = self.weights[low:high] @ predicted[class_rows].T
                    log_probs[class_rows] += _log_softmax_at(
                        scores, targets[class_rows] - low
                    )
            result[rows] = log_probs
        return result

    def trained(
        self, examples: Iterable[tuple[np.ndarray, np.ndarray]], seed: int
    ) -> tuple[np.ndarray, int]:
        """Train a copy of the weights for one Adagrad epoch; return it and the symbol count."""
        # An unpickled array has its own dtype instance, which puts np.add.at on a slow path.
        weights = self.weights.astype(np.float32)
        rng = np.random.default_rng(seed)
        grad_sq_sums = np.ones(len(weights), np.float32)
        learning_rates = np.full(len(weights), LEARNING_RATE, np.float32)
        learning_rates[self._start + 1 :] /= weights.shape[1]
        n_symbols, batch_size = 0, INITIAL_BATCH_SIZE
        for contexts, symbols in examples:
            n_symbols += len(symbols)
            padded_size = -(-len(symbols) // NOISE_GROUP_SIZE) * NOISE_GROUP_SIZE
            remaining = np.resize(rng.permutation(len(symbols)), padded_size)
            while len(remaining):
                rows = remaining[:batch_size]
                remaining = remaining[batch_size:]
                batch_contexts = contexts.take(rows, axis=0)
                gradient = self.gradient(weights, batch_contexts, symbols[rows], rng)
                grad_sq_sums += np.einsum("ij,ij->i", gradient, gradient)
                weights += gradient * (learning_rates / np.sqrt(grad_sq_sums))[:, None]
                batch_size = min(batch_size + NOISE_GROUP_SIZE, FINAL_BATCH_SIZE)
        return weights, n_symbols

    def gradient(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        symbols: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Return the gradient (ascent direction) of the NCE objective for symbols and classes."""
        gradient = np.zeros_like(weights)
        inputs, predicted = self._predict(weights, contexts)
        groups = predicted.reshape(-1, NOISE_GROUP_SIZE, weights.shape[1])
        predicted_grad = np.zeros_like(predicted)
        for row_offset, targets, noise_cdf in (
            (0, symbols, self._symbol_cuts),
            (
                self._first_class,
                self.class_of[symbols].astype(np.int64),
                self._class_cuts,
            ),
        ):
            true_rows = row_offset + targets
            noise_rows = row_offset + np.searchsorted(
                noise_cdf, rng.random((len(groups), NOISE_SAMPLES))
            )
            true_vectors = weights.take(true_rows, axis=0)
            noise_vectors = weights.take(noise_rows, axis=0)
            true_scores = (
                np.einsum("ij,ij->i", predicted, true_vectors)
                - self._log_shares[true_rows]
            )
            noise_scores = (
                groups @ noise_vectors.mT - self._log_shares[noise_rows][:, None]
            )
            true_error = 1 - _nce_posterior(true_scores)[:, None]
            noise_error = _nce_posterior(noise_scores)
            _scatter_add_rows(gradient, true_rows, true_error * predicted)
            _scatter_add_rows(gradient, noise_rows, -(noise_error.mT @ groups))
            predicted_grad += true_error * true_vectors - (
                noise_error @ noise_vectors
            ).reshape(predicted_grad.shape)
        predicted_grad[:, -1] = 0
        gradient[self._start + 1 :] = inputs.T @ predicted_grad
        _scatter_add_rows(
            gradient, contexts, predicted_grad @ weights[self._start + 1 :].T
        )
        return gradient

    def _predict(
        self, weights: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        inputs = weights.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = inputs @ weights[self._start + 1 :]
        # Fixing the last coordinate at 1 makes each target's last weight its bias term.
        predicted[:, -1] = 1
        return inputs, predicted


def _nce_posterior(log_ratios: np.ndarray) -> np.ndarray:
    """Return the probability that a sample is real data, given its model-to-noise log ratio."""
    return 0.5 + 0.5 * np.tanh(0.5 * (log_ratios - math.log(NOISE_SAMPLES)))


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to the given rows in place, accumulating over repeated indices.

    ``np.add.at`` is only fast in one dimension, and a complex view adds two elements at a time.
    """
    complex_view = matrix.view(np.complex64)
    flat_indices = _flat_indices(*complex_view.shape).take(rows, axis=0)
    np.add.at(
        complex_view.reshape(-1),
        flat_indices.reshape(-1),
        values.reshape(-1).view(np.complex64),
    )


@cache
def _flat_indices(rows: int, columns: int) -> np.ndarray:
    return np.arange(rows * columns).reshape(rows, columns)


def _log_softmax_at(scores: np.ndarray, targets: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=0)
    target_scores = scores[targets, np.arange(len(targets))]
    return target_scores - np.log(np.exp(scores, out=scores).sum(axis=0))
