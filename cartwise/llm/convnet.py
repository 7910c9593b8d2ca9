"""A small convolutional text classifier in numpy (Kim, 2014), over hashed word embeddings.

Each word vector is the sum of two embeddings, looked up by the word hash and the stem hash.
Convolutions of several kernel widths are followed by global max pooling and a logistic output layer.
The output layer also takes the text length as a feature, since the pooled maxima grow with length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartwise.llm.batches import slice_texts_by_bytes
from cartwise.llm.words import (
    NOT_ALPHANUMERIC,
    hash_spans,
    offsets_to_row_indices,
    split_words,
)

KERNEL_WIDTHS = (1, 2, 3)
CHANNELS = 16
_BUCKET_BITS = 22
_PADDING_BUCKET = 1 << _BUCKET_BITS
_STEM_BYTES = 6
_PRIOR_COUNT = 10
_PADDING_WORDS = max(KERNEL_WIDTHS) - 1
_WORDS_PER_BATCH = 1 << 13


class Network(NamedTuple):
    """Parameters of a fitted classifier. Embedding 0 is reserved for padding and unknown buckets."""

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (word, stem) bucket pair per word and the text offsets. Each text is padded at the end."""
    words = split_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC, fold_case=False)
    stem_hashes = ~hash_spans(
        words.data, words.starts, np.minimum(words.ends - words.starts, _STEM_BYTES)
    )
    offsets = words.bounds + _PADDING_WORDS * np.arange(len(words.bounds))
    buckets = np.full((offsets[-1], 2), _PADDING_BUCKET, np.int32)
    positions = np.arange(len(stem_hashes)) + _PADDING_WORDS * offsets_to_row_indices(
        words.bounds
    )
    for column, hashes in enumerate((words.hashes, stem_hashes)):
        buckets[positions, column] = hashes >> np.uint64(64 - _BUCKET_BITS)
    return buckets, offsets


def build_embedding_index(buckets: np.ndarray) -> np.ndarray:
    """Build a lookup array that maps each hash bucket to its embedding ID."""
    index = np.zeros(_PADDING_BUCKET + 1, np.int32)
    index[buckets] = np.arange(1, len(buckets) + 1)
    return index


def _find_max_activations(
    network: Network, embedding_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's maximum activation and its window position for one padded text."""
    max_activations = np.full(len(network.filters), -np.inf, np.float32)
    max_positions = np.zeros(len(max_activations), np.int64)
    for start in range(0, len(embedding_ids) - _PADDING_WORDS, _WORDS_PER_BATCH):
        batch = embedding_ids[start : start + _WORDS_PER_BATCH + _PADDING_WORDS]
        vectors = network.embeddings.take(
            batch[:, 0], axis=0
        ) + network.embeddings.take(batch[:, 1], axis=0)
        windows = np.hstack(
            [
                vectors[shift : len(batch) - _PADDING_WORDS + shift]
                for shift in range(_PADDING_WORDS + 1)
            ]
        )
        activations = network.filters @ windows.T
        positions = activations.argmax(axis=1)
        batch_max = activations[np.arange(len(max_activations)), positions]
        max_positions = np.where(
            batch_max > max_activations, start + positions, max_positions
        )
        max_activations = np.maximum(batch_max, max_activations)
    return max_activations, max_positions


def _max_pool(
    network: Network, embedding_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the output layer's input features and each filter's argmax position for one padded text."""
    max_activations, max_positions = _find_max_activations(network, embedding_ids)
    length_feature = np.log1p(len(embedding_ids) - _PADDING_WORDS) / 4 - 1
    return (
        np.append(
            np.maximum(max_activations + network.filter_bias, 0), [length_feature, 1]
        ),
        max_positions,
    )


def predict(network: Network, index: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return the probability of label 1 for each text, without truncating it.

    ``index`` is the result of :func:`build_embedding_index` for the network's buckets.
    """
    logits = []
    for batch_slice in slice_texts_by_bytes(texts):
        buckets, offsets = hash_words_to_buckets(texts[batch_slice])
        logits += [
            _max_pool(network, embedding_ids)[0] @ network.output
            for embedding_ids in np.split(index[buckets], offsets[1:-1])
        ]
    return sigmoid(np.array(logits, np.float64))


def _width_mask() -> np.ndarray:
    """Return a mask of each filter's active weights. Narrow filters are zero-padded to the maximum width."""
    return (
        np.arange(max(KERNEL_WIDTHS) * CHANNELS)
        < CHANNELS * np.repeat(KERNEL_WIDTHS, CHANNELS)[:, None]
    )


def _count_bucket_contexts(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded text's unique buckets and the number of distinct words that follow each.

    Counting distinct bigrams keeps repeated lines from inflating the counts.
    """
    bigrams = (
        buckets[:-_PADDING_WORDS].astype(np.int64) << 32
        | buckets[1 : len(buckets) - _PADDING_WORDS + 1, :1]
    )
    return np.unique(
        (np.unique(bigrams, return_counts=True)[0] >> 32).astype(np.int32),
        return_counts=True,
    )


def _compute_log_count_ratios(
    documents: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets seen in multiple documents and their log-count ratios for label 1, clipped at 0.

    To reduce noise, each bucket's largest per-document count is excluded and pseudocounts are added.
    Stems are smoothed toward the overall positive rate, and words toward the rate of their stem.
    """
    total_counts, positive_counts, max_counts, stem_by_bucket = np.zeros(
        (4, _PADDING_BUCKET + 1), np.int32
    )
    stem_by_bucket[:] = _PADDING_BUCKET
    for document, label in zip(documents, labels):
        doc_buckets, counts = _count_bucket_contexts(document)
        total_counts[doc_buckets] += counts
        positive_counts[doc_buckets] += counts * label
        max_counts[doc_buckets] = np.maximum(max_counts[doc_buckets], counts)
        stem_by_bucket[document[:, 0]] = document[:, 1]

    def estimate_positive_rate(
        buckets: np.ndarray, prior: np.ndarray | float
    ) -> np.ndarray:
        smoothed_positives = (positive_counts[buckets] - max_counts[buckets]).clip(
            0
        ) + _PRIOR_COUNT * prior
        return smoothed_positives / (
            total_counts[buckets] - max_counts[buckets] + _PRIOR_COUNT
        )

    buckets = np.flatnonzero(total_counts > max_counts)
    base_rate = (positive_counts.sum() + 1) / (total_counts.sum() + 2)
    return buckets, np.log(
        estimate_positive_rate(
            buckets, estimate_positive_rate(stem_by_bucket[buckets], base_rate)
        )
        / base_rate
    ).clip(0)


def _init_network(
    documents: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> Network:
    """Initialize a network, seeding one channel of each embedding from :func:`_compute_log_count_ratios`.

    Max pooling passes gradients only to the argmax windows. With purely random initialization, those
    would rarely contain the few words that determine the label of a long text.
    """
    buckets, log_ratios = _compute_log_count_ratios(documents, labels)
    embeddings = rng.normal(0, 0.01, (len(buckets) + 1, CHANNELS)).astype(np.float32)
    embeddings[np.arange(1, len(embeddings)), buckets % CHANNELS] += log_ratios
    embeddings[0] = 0
    filters = rng.normal(0, 0.02, _width_mask().shape) + np.tile(
        np.eye(CHANNELS), (len(KERNEL_WIDTHS), max(KERNEL_WIDTHS))
    )
    prior_log_odds = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    output_weights = np.append(np.full(len(filters), 0.3), [0, prior_log_odds - 1])
    bias = np.full(len(filters), -0.8, np.float32)
    return Network(
        buckets,
        embeddings,
        (filters * _width_mask()).astype(np.float32),
        bias,
        output_weights,
    )


def compute_gradients(
    network: Network, embedding_ids: np.ndarray, label: float
) -> Network:
    """Compute log loss gradients for one padded text. ``buckets`` holds the embedding IDs to update."""
    features, max_positions = _max_pool(network, embedding_ids)
    error = sigmoid(features @ network.output) - label
    activation_grads = (error * network.output[:-2] * (features[:-2] > 0)).astype(
        np.float32
    )
    window_embedding_ids = embedding_ids.take(
        max_positions[:, None] + np.arange(max(KERNEL_WIDTHS)), axis=0, mode="clip"
    )
    windows = (
        network.embeddings[window_embedding_ids]
        .sum(axis=2)
        .reshape(len(max_positions), -1)
    )
    embedding_grads = (
        (activation_grads[:, None] * network.filters)
        .reshape(-1, CHANNELS)
        .repeat(2, axis=0)
    )
    return Network(
        window_embedding_ids.ravel(),
        embedding_grads,
        activation_grads[:, None] * windows,
        activation_grads,
        error * features,
    )


def fit(
    texts: pa.Array, labels: np.ndarray, epochs: int, learning_rate: float, seed: int
) -> Network:
    """Train all layers with SGD, decaying the learning rate linearly to 0. Requires at least one text."""
    rng = np.random.default_rng(seed)
    documents = []
    for batch_slice in slice_texts_by_bytes(texts):
        buckets, offsets = hash_words_to_buckets(texts[batch_slice])
        documents += np.split(buckets, offsets[1:-1])
    network = _init_network(documents, labels, rng)
    index = build_embedding_index(network.buckets)
    mask = _width_mask()
    _, embeddings, filters, filter_bias, output_weights = network

    sample_order = np.concatenate(
        [rng.permutation(len(documents)) for _ in range(epochs)]
    )
    for doc_index, step_size in zip(
        sample_order,
        np.linspace(learning_rate, 0, len(sample_order), endpoint=False).tolist(),
    ):
        grads = compute_gradients(
            network, index[documents[doc_index]], labels[doc_index]
        )
        update_mask = (grads.buckets > 0) & grads.embeddings.any(axis=1)
        np.subtract.at(
            embeddings,
            grads.buckets[update_mask],
            step_size * grads.embeddings[update_mask],
        )
        filters -= step_size * grads.filters * mask
        filter_bias -= step_size * grads.filter_bias
        output_weights -= step_size * grads.output
    return network
