"""A convolutional text classifier in NumPy: hashed word embeddings, filters of several widths and max pooling.

A word's embedding is the sum of several embedding table rows: two selected by hashes of the word, to limit the
impact of a hash collision, and two for each of its stems, which are shared by its inflected forms.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallbook.llm.buffers import (
    find_words,
    hash_words,
    lengths_to_offsets,
    local_indices,
    splitmix64,
    utf8_bytes,
)

KERNEL_WIDTHS = (1, 2, 3)
NUM_HASH_BUCKETS = 1 << 19
EMBEDDING_DIM = 8
FILTERS_PER_WIDTH = 8

_STEM_BYTES = (5, 7)
_PADDING = max(KERNEL_WIDTHS) - 1
_SLAB = 1 << 13
_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_SMOOTHING = 3
_ATTRIBUTION_ITERATIONS = 30
_FILTER_MASK = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None] > np.repeat(
    np.arange(_PADDING, -1, -1), EMBEDDING_DIM
)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Encoded:
    """Concatenated texts, stored as embedding row indices per word. Each text is followed by padding (row 0)."""

    rows: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, texts: np.ndarray) -> "Encoded":
        """Select the texts at the given indices."""
        starts = self.offsets[texts]
        stops = self.offsets[texts + 1]
        parts = (self.rows[:, start:stop] for start, stop in zip(starts, stops))
        return Encoded(
            np.hstack([self.rows[:, :0], *parts]), lengths_to_offsets(stops - starts)
        )

    def means(self, word_values: np.ndarray) -> np.ndarray:
        """Average per-word values within each text."""
        return np.add.reduceat(word_values, self.offsets[:-1]) / np.diff(self.offsets)

    @staticmethod
    def concatenate(parts: list["Encoded"]) -> "Encoded":
        """Concatenate the texts of all parts, preserving order."""
        lengths = np.concatenate([np.diff(part.offsets) for part in parts])
        return Encoded(
            np.concatenate([part.rows for part in parts], axis=1),
            lengths_to_offsets(lengths),
        )


def encode(texts: pa.Array) -> Encoded:
    """Lowercase texts, tokenize on punctuation and whitespace, and hash the words. Texts are never truncated."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, byte_offsets = utf8_bytes(normalized)
    starts, lengths, word_offsets = find_words(_IS_WORD_BYTE.take(data), byte_offsets)
    features = [hash_words(data, starts, lengths)]
    features += [
        splitmix64(hash_words(data, starts, np.minimum(lengths, stem_len)) + stem_len)
        for stem_len in _STEM_BYTES
    ]
    word_counts = np.diff(word_offsets)
    offsets = lengths_to_offsets(word_counts + _PADDING)
    rows = np.zeros((2 * len(features), offsets[-1]), np.int32)
    positions = np.repeat(offsets[:-1], word_counts) + local_indices(word_counts)
    for row, hashes in zip(
        rows, (feature >> shift for feature in features for shift in (0, 32))
    ):
        row[positions] = (hashes & (NUM_HASH_BUCKETS - 1)) + 1
    return Encoded(rows, offsets)


@dataclass(frozen=True)
class TextCNN:
    """Model weights. Each filter is stored as one row, zero-padded to the maximum kernel width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, texts: Encoded) -> np.ndarray:
        """Return the log-odds of the positive class for each text."""
        hidden = np.maximum(self.pool(texts)[0] + self.filter_bias, 0)
        return (hidden * self.output).sum(axis=1, dtype=np.float64) + self.output_bias

    def pool(
        self, texts: Encoded, locate: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation per text and, if ``locate`` is set, that window's end position.

        The convolution runs in chunks to bound the memory used by activations on long texts.
        """
        pooled = np.full((len(texts), len(self.filters)), -np.inf, np.float32)
        max_positions = np.zeros(pooled.shape, np.int64)
        rows = np.pad(texts.rows, ((0, 0), (_PADDING, 0)))
        for start in range(0, texts.offsets[-1], _SLAB):
            size = min(_SLAB, texts.offsets[-1] - start)
            vectors = self.embeddings.take(
                rows[:, start : start + size + _PADDING], axis=0
            ).sum(axis=0)
            activations = (
                self.filters
                @ np.hstack(
                    [vectors[step : step + size] for step in range(_PADDING + 1)]
                ).T
            )
            bounds = np.clip(texts.offsets - start, 0, size)
            text_ids = np.flatnonzero(np.diff(bounds))
            chunk_max = np.maximum.reduceat(activations, bounds[text_ids], axis=1).T
            if locate:
                argmax = [
                    bounds[i] + activations[:, bounds[i] : bounds[i + 1]].argmax(axis=1)
                    for i in text_ids
                ]
                max_positions[text_ids] = np.where(
                    chunk_max > pooled[text_ids],
                    start + np.array(argmax),
                    max_positions[text_ids],
                )
            pooled[text_ids] = np.maximum(pooled[text_ids], chunk_max)
        return pooled, max_positions


def fit_network(
    texts: Encoded,
    labels: np.ndarray,
    steps: int,
    seed: int,
    novelty: np.ndarray | None = None,
) -> TextCNN:
    """Minimize the logistic loss on random mini-batches, using Adam for the dense weights and SGD for the embeddings.

    ``novelty`` holds a weight from 0 to 1 for each word. Texts are sampled in proportion to their mean weight, and
    those with a mean of 0 are excluded.
    """
    rng = np.random.default_rng(seed)
    word_weights = np.ones(texts.offsets[-1]) if novelty is None else novelty
    network = _initialize_network(texts, labels, word_weights, rng)
    text_weights = texts.means(word_weights)
    batch_size = min(_BATCH_SIZE, np.count_nonzero(text_weights))
    params = [network.filters, network.filter_bias, network.output, network.output_bias]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1 if batch_size else 0):
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        batch = rng.choice(
            len(texts),
            batch_size,
            replace=False,
            p=None if novelty is None else text_weights / text_weights.sum(),
        )
        dense_grads, rows, row_grads = compute_gradients(
            network, texts.take(batch), labels[batch]
        )
        for param, grad, first_moment, second_moment in zip(
            params, dense_grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
            )
        np.subtract.at(network.embeddings, rows, learning_rate * row_grads)
        network.embeddings[0] = 0
    return network


def compute_gradients(
    network: TextCNN, texts: Encoded, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Backpropagate the mean logistic loss, returning the dense gradients, embedding row indices and their gradients.

    Max pooling passes a gradient to one window per text and filter, so only those windows are visited.
    """
    pooled, max_positions = network.pool(texts, locate=True)
    hidden = np.maximum(pooled + network.filter_bias, 0)
    error = (
        (sigmoid(hidden @ network.output + network.output_bias) - labels) / len(texts)
    ).astype(np.float32)
    pooled_grads = error[:, None] * network.output * (hidden > 0)
    # Positions before the first text wrap around to the padding of the last.
    rows = texts.rows[:, max_positions[:, :, None] + np.arange(-_PADDING, 1)]
    windows = network.embeddings[rows].sum(axis=0).reshape(*max_positions.shape, -1)
    filter_grads = np.einsum("tf,tfw->fw", pooled_grads, windows) * _FILTER_MASK
    window_grads = (pooled_grads[:, :, None] * network.filters).reshape(
        *rows.shape[1:], EMBEDDING_DIM
    )
    return (
        [
            filter_grads,
            pooled_grads.sum(axis=0),
            error @ hidden,
            error.sum(keepdims=True),
        ],
        rows,
        window_grads,
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def _initialize_network(
    texts: Encoded, labels: np.ndarray, novelty: np.ndarray, rng: np.random.Generator
) -> TextCNN:
    """Initialize weights randomly, seeding two dimensions of each embedding with evidence for the positive class.

    With fully random initialization, max pooling rarely selects the few informative words in a long text, and the
    network overfits by memorizing its training texts. For the same reason, rare words are initialized near zero.
    """
    is_included = texts.means(novelty) > 0
    labels = labels * is_included
    size = np.count_nonzero(is_included)
    prior = (labels.sum() + 0.5) / (size + 2)
    bucket_stats = np.zeros((NUM_HASH_BUCKETS + 1, 3), np.float32)
    for first, second in zip(texts.rows[::2], texts.rows[1::2]):
        per_text = (
            np.split(values, texts.offsets[1:-1]) for values in (first, second, novelty)
        )
        features, feature_stats = _compute_feature_stats(
            *zip(*map(_get_weighted_features, *per_text)), labels, size, prior
        )
        np.maximum.at(
            bucket_stats,
            np.array([features >> 32, features & 0xFFFFFFFF]),
            feature_stats,
        )
    embeddings = (
        rng.standard_normal((NUM_HASH_BUCKETS + 1, EMBEDDING_DIM), np.float32)
        * 0.3
        * bucket_stats.max(axis=1, keepdims=True)
    )
    embeddings[:, :2] = bucket_stats[:, :2]
    embeddings[0] = 0
    filters = 0.1 * rng.standard_normal(_FILTER_MASK.shape, np.float32) * _FILTER_MASK
    filters[:, -EMBEDDING_DIM:][:, :2] = 0.5
    zeros = np.zeros(len(filters), np.float32)
    return TextCNN(
        embeddings,
        filters,
        zeros,
        zeros + 0.1,
        np.float32([np.log(prior / (1 - prior))]),
    )


def _compute_feature_stats(
    features: Sequence[np.ndarray],
    feature_weights: Sequence[np.ndarray],
    labels: np.ndarray,
    size: int,
    prior: float,
) -> tuple[np.ndarray, ...]:
    """Return the distinct features (words or stems) with attribution, squared lift and relative document frequency.

    Lift measures how far the positive rate among texts containing the feature exceeds the prior. Attribution is the
    probability that the feature alone makes a text positive, under a noisy-OR model fitted by EM, in which a feature
    that accounts for many positives explains away co-occurring features.
    """
    vocab = np.unique(np.concatenate(features), return_counts=True)[0]
    doc_freq = np.zeros(len(vocab))
    for text_features, weight in zip(features, feature_weights):
        doc_freq[np.searchsorted(vocab, text_features)] += weight
    positives = np.flatnonzero(labels)
    feature_ids = np.searchsorted(
        vocab, np.concatenate([features[0][:0], *(features[i] for i in positives)])
    )
    weights = np.concatenate(
        [feature_weights[0][:0], *(feature_weights[i] for i in positives)]
    )
    text_ids = np.repeat(
        np.arange(len(positives)), [len(features[i]) for i in positives]
    )
    attribution = np.full(len(vocab), 1e-3)
    for _ in range(_ATTRIBUTION_ITERATIONS):
        positive_prob = 1 - 0.999 * np.exp(
            np.bincount(text_ids, np.log1p(-attribution[feature_ids]))
        )
        attribution *= np.bincount(
            feature_ids, weights / positive_prob[text_ids], len(vocab)
        ) / (doc_freq + _SMOOTHING)
    excess_positives = np.bincount(feature_ids, weights, len(vocab)) - prior * doc_freq
    lift = np.maximum(excess_positives, 0) / (doc_freq + 2 * _SMOOTHING) / (1 - prior)
    return vocab, np.column_stack(
        [attribution, lift**2, doc_freq / (size + _SMOOTHING)]
    ).astype(np.float32)


def _get_weighted_features(
    first: np.ndarray, second: np.ndarray, novelty: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct features, excluding padding, and their weights (summed novelty, capped at 1)."""
    features, inverse = np.unique(
        first.astype(np.int64) << 32 | second, return_inverse=True
    )
    weights = np.minimum(np.bincount(inverse, novelty), 1).astype(np.float32)
    return features[features != 0], weights[features != 0]
