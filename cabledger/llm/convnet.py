"""A convolutional text classifier (Kim, 2014) over hashed words, in numpy.

A word's embedding is a sum of rows from a hashed embedding table: one for the word and one for each
of its stems, which lets the model generalise to unseen forms of known words. Convolution filters of
several widths are followed by max pooling, ReLU and a linear layer that outputs log odds.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from cabledger.llm.tokens import TokenizedTexts, sizes_to_bounds
from cabledger.llm.training import prior_logit, sigmoid

# Embedding row fixed at zero. Padding follows each text so that no filter spans two texts.
PADDING_TOKEN = 0


@dataclass(frozen=True)
class ConvNetConfig:
    """Model and training hyperparameters. Small datasets are repeated to reach ``min_steps``."""

    table_rows: int = 1 << 19
    stem_letters: tuple[int, ...] = (3, 4, 5, 6)
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 2
    min_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.3
    seed: int = 0

    @property
    def rows_per_word(self) -> int:
        return 1 + len(self.stem_letters)

    def tokens(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's embedding row indices. A short word's stems still get their own rows."""
        stems = (
            words.hashes(length) >> np.uint64(length) for length in self.stem_letters
        )
        hashes = np.column_stack([words.hashes(), *stems])
        return (hashes.astype(np.uint32) % np.uint32(self.table_rows - 1) + 1).astype(
            np.int32
        )


class _Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates parameters in place."""

    def __init__(self, params: Sequence[np.ndarray]):
        self.states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in params
        ]
        self.steps = 0

    def descend(self, gradients: Sequence[np.ndarray], lr: float) -> None:
        self.steps += 1
        step_size = lr * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for (param, first_moment, second_moment), gradient in zip(
            self.states, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def count_tokens_by_label(
    examples: Iterable[tuple[np.ndarray, int, float]], vocab_size: int
) -> np.ndarray:
    """Return each token's weighted document frequency per label, from (tokens, label, weight)."""
    counts = np.zeros((2, vocab_size))
    for tokens, label, weight in examples:
        # NumPy increments a repeated index only once.
        counts[label][tokens] += weight
    return counts


def _compute_label_association(counts: np.ndarray, base_rate: float) -> np.ndarray:
    """Return a lower bound on how far each token's positive rate exceeds ``base_rate``.

    Max pooling passes gradients only to the words with the highest activations, so this score is
    used to initialise the embeddings. The Wilson lower bound keeps rare words from scoring high
    by chance.
    """
    negatives, positives = counts
    total, z = negatives + positives, 3
    margin = z * np.sqrt(positives * negatives / np.maximum(total, 1) + z * z / 4)
    return np.maximum((positives + z * z / 2 - margin) / (total + z * z) - base_rate, 0)


class ConvNet:
    """Weights and forward/backward passes for texts encoded by :meth:`ConvNetConfig.tokens`."""

    def __init__(self, design: ConvNetConfig, intercept: float):
        rng = np.random.default_rng(design.seed)
        self.design = design
        self.reach = max(design.widths)
        widths = np.repeat(design.widths, design.filters_per_width)
        # Narrower filters are stored at the maximum width, with trailing weights masked to zero.
        self.live = (
            np.arange(self.reach * design.dimensions)
            < widths[:, None] * design.dimensions
        )
        self.filters = (rng.normal(0, 0.3, self.live.shape) * self.live).astype(
            np.float32
        )
        self.biases = np.zeros(len(widths), np.float32)
        self.output = np.zeros(len(widths), np.float32)
        self.intercept = np.array([intercept], np.float32)
        shape = design.table_rows, design.dimensions
        self.table = 0.01 * rng.standard_normal(shape, np.float32)
        self.table[PADDING_TOKEN] = 0

    def _windows(
        self, texts: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the padded tokens, the embedding window at each position, and the text bounds."""
        padding = np.full(
            (self.reach, self.design.rows_per_word), PADDING_TOKEN, np.int32
        )
        tokens = np.concatenate(
            [*(part for text in texts for part in (text, padding)), padding]
        )
        embeddings = sum(self.table.take(rows, axis=0) for rows in tokens.T)
        windows = np.lib.stride_tricks.sliding_window_view(
            embeddings.ravel(), self.live.shape[1]
        )
        bounds = sizes_to_bounds([len(text) + self.reach for text in texts])
        return (
            tokens,
            np.ascontiguousarray(windows[:: self.design.dimensions][:-1]),
            bounds,
        )

    def logits(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log odds of label 1 for each text."""
        _, windows, bounds = self._windows(texts)
        pooled = np.maximum.reduceat(self.filters @ windows.T, bounds[:-1], axis=1).T
        return (
            np.maximum(pooled + self.biases, 0).astype(float) @ self.output
            + self.intercept
        )

    def gradients(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        weights: np.ndarray | float = 1.0,
    ) -> tuple:
        """Compute the gradients of the mean log loss.

        Return the gradients for :meth:`dense_weights`, the embedding row indices, and the
        gradients for those rows.
        """
        tokens, windows, bounds = self._windows(texts)
        conv_out = self.filters @ windows.T
        max_idx = np.array(
            [a + conv_out[:, a:b].argmax(axis=1) for a, b in pairwise(bounds)]
        )
        pooled = np.maximum(
            conv_out[np.arange(len(conv_out)), max_idx] + self.biases, 0
        )
        error = (
            (sigmoid(pooled @ self.output + self.intercept) - labels)
            * weights
            / len(labels)
        )
        pool_grads = (error[:, None] * self.output * (pooled > 0)).astype(np.float32)
        filter_grads = np.einsum("tf,tfw->fw", pool_grads, windows[max_idx]) * self.live
        dense_grads = (
            filter_grads,
            pool_grads.sum(axis=0),
            error @ pooled,
            error.sum(keepdims=True),
        )
        rows = tokens[max_idx[:, :, None] + np.arange(self.reach)].ravel()
        word_grads = (pool_grads[:, :, None] * self.filters).reshape(
            -1, self.design.dimensions
        )
        return (
            dense_grads,
            rows,
            np.repeat(word_grads, self.design.rows_per_word, axis=0),
        )

    def dense_weights(self) -> tuple[np.ndarray, ...]:
        """Return all weights except the embedding table."""
        return self.filters, self.biases, self.output, self.intercept

    def as_matrix(self) -> np.ndarray:
        """Copy all weights into one matrix: embeddings, then dense weights padded to whole rows."""
        dense = np.concatenate([param.ravel() for param in self.dense_weights()])
        padded = np.pad(dense, (0, -len(dense) % self.design.dimensions))
        return np.vstack([self.table, padded.reshape(-1, self.design.dimensions)])

    def load_matrix(self, matrix: np.ndarray) -> None:
        """Load weights from a matrix in the layout produced by :meth:`as_matrix`."""
        params = self.table, *self.dense_weights()
        parts = np.split(matrix.ravel(), np.cumsum([param.size for param in params]))
        for param, part in zip(params, parts):
            param[:] = part.reshape(param.shape)

    def start_from(self, counts: np.ndarray, base_rate: float) -> None:
        """Initialise weights from :func:`count_tokens_by_label` and the base rate of label 1."""
        self.table[:, 0] += 4 * _compute_label_association(counts, base_rate)
        self.filters[:, 0] = np.abs(self.filters[:, 0]) + 0.5
        self.output += 0.1

    def train_epoch(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        weights: np.ndarray,
        epoch: int,
    ) -> None:
        """Train on all texts in minibatches, using the learning rate decay for ``epoch``."""
        config = self.design
        optimiser = _Adam(self.dense_weights())
        rng = np.random.default_rng([config.seed, epoch])
        num_batches = -(-len(texts) // config.batch_size)
        num_passes = max(1, -(-config.min_steps // (config.epochs * num_batches)))
        orders = [rng.permutation(len(texts)) for _ in range(num_passes)]
        batches = [
            batch for order in orders for batch in np.array_split(order, num_batches)
        ]
        decays = np.linspace(1, 0.1, config.epochs * len(batches)).reshape(
            config.epochs, -1
        )
        for batch, decay in zip(batches, decays[epoch]):
            batch_texts = [texts[i] for i in batch]
            grads, rows, row_grads = self.gradients(
                batch_texts, labels[batch], weights[batch]
            )
            optimiser.descend(grads, config.learning_rate * decay)
            np.subtract.at(
                self.table, rows, np.float32(config.embedding_rate * decay) * row_grads
            )
            self.table[PADDING_TOKEN] = 0

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, design: ConvNetConfig
    ) -> ConvNet:
        """Train in memory. Return an intercept-only model unless both classes are present."""
        net = cls(design, prior_logit(labels))
        weights = np.ones(len(labels))
        if len(np.unique(labels)) < 2:
            return net
        net.start_from(
            count_tokens_by_label(zip(texts, labels, weights), design.table_rows),
            labels.mean(),
        )
        for epoch in range(design.epochs):
            net.train_epoch(texts, labels, weights, epoch)
        return net
