"""A small convolutional text classifier (Kim, 2014) over hashed word embeddings.

A word's embedding is the sum of three rows of a shared table, indexed by its fingerprint, so a
hash collision in one row affects only a third of the embedding. Convolution filters of several
widths are applied to the embeddings, followed by max pooling over the whole text and a logistic
output layer.
"""

import math
import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc

from millrace.llm.arrays import (
    ArrowColumn,
    from_binary,
    iter_text_chunk_slices,
    to_binary,
)
from millrace.llm.fingerprints import Words

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
EMBEDDING_DIM = 8
TABLE_BITS = 19

_ROW_SHIFTS = np.arange(3, dtype=np.uint64)[:, None] * np.uint64(TABLE_BITS)
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
# All filters are zero-padded to the maximum kernel width.
_FILTER_MASK = np.arange(_MAX_KERNEL_WIDTH * EMBEDDING_DIM) < EMBEDDING_DIM * np.repeat(
    KERNEL_WIDTHS, FILTERS_PER_WIDTH
).reshape(-1, 1)
_WORDS_PER_BATCH = 16_384
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

_BATCH_SIZE_PER_CLASS = 16
_MIN_TRAINING_STEPS = 200
_LAYER_LEARNING_RATE = 0.1
_EMBEDDING_LEARNING_RATE = 0.02
_WORD_DROPOUT = 0.3


def tokenize(texts: ArrowColumn) -> list[np.ndarray]:
    """Return each text's word fingerprints, lowercased and with ASCII punctuation as whitespace."""
    tokens = []
    for chunk_slice in iter_text_chunk_slices(texts):
        data, offsets = from_binary(pc.utf8_lower(texts[chunk_slice]))
        normalized = np.frombuffer(
            data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
        )
        words = Words.of(to_binary(normalized, offsets))
        fingerprints = words.fingerprints()
        tokens += [fingerprints[start:end] for start, end in pairwise(words.offsets)]
    return tokens


def _get_embedding_indices(words: np.ndarray) -> np.ndarray:
    return ((words >> _ROW_SHIFTS) & np.uint64((1 << TABLE_BITS) - 1)).view(np.int64)


def _sigmoid(logit: float) -> float:
    return 0.5 * (1 + math.tanh(logit / 2))


@dataclass
class ConvNet:
    """The weights of the network."""

    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: ArrowColumn) -> np.ndarray:
        """Predict the positive-class probability of each text, without truncating it."""
        tokens = (
            words
            for chunk_slice in iter_text_chunk_slices(texts)
            for words in tokenize(texts[chunk_slice])
        )
        return np.fromiter(map(self._probability, tokens), np.float64, len(texts))

    def _probability(self, words: np.ndarray) -> float:
        return _sigmoid(self._logit(self._pool(words)[0]))

    def _logit(self, pooled: np.ndarray) -> float:
        return float(self.output @ pooled + self.output_bias[0])

    def _windows(self, words: np.ndarray) -> np.ndarray:
        """Return the sliding window of embeddings at each position, zero-padded at the end."""
        embeddings = np.zeros(
            (len(words) + _MAX_KERNEL_WIDTH - 1, EMBEDDING_DIM), np.float32
        )
        embeddings[: len(words)] = self.table.take(
            _get_embedding_indices(words), axis=0
        ).sum(axis=0)
        return np.hstack(
            [
                embeddings[shift : shift + len(words)]
                for shift in range(_MAX_KERNEL_WIDTH)
            ]
        )

    def _pool(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and the position of that maximum."""
        filter_ids = np.arange(len(self.filters))
        pooled = np.zeros(len(filter_ids), np.float32)
        positions = np.zeros_like(filter_ids)
        for start in range(0, len(words), _WORDS_PER_BATCH):
            windows = self._windows(
                words[start : start + _WORDS_PER_BATCH + _MAX_KERNEL_WIDTH - 1]
            )
            feature_maps = self.filters @ windows[:_WORDS_PER_BATCH].T
            batch_argmax = feature_maps.argmax(axis=1)
            batch_max = feature_maps[filter_ids, batch_argmax] + self.filter_bias
            positions = np.where(batch_max > pooled, start + batch_argmax, positions)
            pooled = np.maximum(pooled, batch_max)
        return pooled, positions

    def _backpropagate(self, words: np.ndarray, label: int) -> list[np.ndarray]:
        """Update the embeddings by SGD on one text's log loss and return the layer gradients."""
        pooled, positions = self._pool(words)
        error = _sigmoid(self._logit(pooled)) - label
        conv_grad = error * self.output * (pooled > 0)

        window_positions = positions[:, None] + np.arange(_MAX_KERNEL_WIDTH)
        in_bounds = window_positions < len(words)
        indices = _get_embedding_indices(words[window_positions[in_bounds]])
        windows = np.zeros((*window_positions.shape, EMBEDDING_DIM), np.float32)
        windows[in_bounds] = self.table[indices].sum(axis=0)
        window_grad = (conv_grad[:, None] * self.filters).reshape(windows.shape)
        np.subtract.at(
            self.table,
            indices,
            _EMBEDDING_LEARNING_RATE / len(indices) * window_grad[in_bounds],
        )

        filter_grad = (
            conv_grad[:, None] * windows.reshape(self.filters.shape) * _FILTER_MASK
        )
        return [filter_grad, conv_grad, error * pooled, np.array([error])]


def train(
    negatives: list[np.ndarray],
    positives: list[np.ndarray],
    prior_odds: float,
    epochs: int = 2,
) -> ConvNet:
    """Train a network on the output of :func:`tokenize`. Training is deterministic.

    Batches are class-balanced, and the output bias is then adjusted for ``prior_odds``, the odds
    of the positive class in the population. If either class is empty, the network always predicts
    the prior.
    """
    rng = np.random.default_rng(0)
    net = _init_network(rng)
    if negatives and positives:
        _init_embeddings(net, negatives, positives)
        steps = (
            epochs * (len(negatives) + len(positives)) // (2 * _BATCH_SIZE_PER_CLASS)
        )
        _train_adagrad(
            net, (negatives, positives), max(steps, _MIN_TRAINING_STEPS), rng
        )
    net.output_bias += math.log(prior_odds)
    return net


def _init_network(rng: np.random.Generator) -> ConvNet:
    filters = rng.normal(0, 0.3, _FILTER_MASK.shape) * _FILTER_MASK
    return ConvNet(
        table=np.zeros((1 << TABLE_BITS, EMBEDDING_DIM), np.float32),
        filters=filters.astype(np.float32),
        filter_bias=np.zeros(len(filters), np.float32),
        output=np.zeros(len(filters), np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def _init_embeddings(net: ConvNet, negatives: list, positives: list) -> None:
    """Initialize each word's first embedding dimension to its positive-class log-ratio.

    Max pooling propagates gradients only to the words with the highest activations, so random
    initialization rarely finds a few discriminative words in a long text. The log-ratio is a
    conservative naive Bayes estimate, and is zero for words too rare to be informative. Frequent
    words also get small random values so that the wider filters can distinguish their n-grams.
    """
    unique_words = [np.unique(words) for words in positives]
    vocab, positive_counts = np.unique(np.concatenate(unique_words), return_counts=True)
    negative_counts = np.zeros(len(vocab))
    for words in negatives if len(vocab) else []:
        words = np.sort(words)
        positions = np.searchsorted(vocab[:-1], words)
        negative_counts[positions[vocab[positions] == words]] += 1
    min_positive_rate = np.maximum(
        positive_counts - 1.5 * np.sqrt(positive_counts), 1e-9
    ) / len(positives)
    max_negative_rate = (negative_counts + np.sqrt(negative_counts) + 1) / len(
        negatives
    )
    log_ratio = np.clip(np.log(min_positive_rate / max_negative_rate), 0, 3)

    embeddings = np.random.default_rng(1).normal(0, 0.1, (len(vocab), EMBEDDING_DIM))
    embeddings[positive_counts < 0.1 * len(positives)] = 0
    embeddings[:, 0] = log_ratio
    indices = _get_embedding_indices(vocab)
    np.add.at(net.table, indices, (embeddings / len(indices)).astype(np.float32))


def _train_adagrad(
    net: ConvNet, texts_by_class: tuple, steps: int, rng: np.random.Generator
) -> None:
    """Minimise the log loss with AdaGrad. Word dropout prevents overfitting to a single word."""
    params = [net.filters, net.filter_bias, net.output, net.output_bias]
    squared_grad_sums = [np.full_like(param, 1e-4) for param in params]
    for _ in range(steps):
        gradients = []
        for label, texts in enumerate(texts_by_class):
            for sample_index in rng.integers(len(texts), size=_BATCH_SIZE_PER_CLASS):
                keep_mask = rng.random(len(texts[sample_index])) >= _WORD_DROPOUT
                gradients.append(
                    net._backpropagate(texts[sample_index][keep_mask], label)
                )
        for param, squared_grad_sum, sample_grads in zip(
            params, squared_grad_sums, zip(*gradients)
        ):
            gradient = np.mean(sample_grads, axis=0)
            squared_grad_sum += gradient**2
            param -= _LAYER_LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
