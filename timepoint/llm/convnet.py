"""A convolutional text classifier (Kim, 2014) over hashed word embeddings.

Each word vector is the sum of the hashed embeddings of the word and its stems, so inflected forms share parameters
and a single hash collision cannot make two words indistinguishable. Filters of several widths are convolved over the
text, followed by ReLU, global max pooling and a linear layer that outputs a logit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from timepoint.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
)
from timepoint.llm.text import TokenizedTexts, stem_hashes
from timepoint.llm.training import Weights

_STEM_LENGTHS = (None, 3, 4, 5, 6, 7, 8)
_NUM_BUCKETS = 1 << 19
_WINDOWS_PER_BATCH = 1 << 15

# Prior probability and assumed error rate of markers: words or stems that almost always determine the label.
_MARKER_PRIOR, _MARKER_ERROR = 1e-4, 0.02


@dataclass(frozen=True)
class ConvNetConfig:
    """Network architecture and AdaGrad training hyperparameters."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    min_steps: int = 400
    batch_texts: int = 32
    learning_rate: float = 0.1
    embedding_rate: float = 0.02
    seed: int = 0


def sigmoid(logit: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logit)


def compute_logits(weights: Weights, words: TokenizedTexts) -> np.ndarray:
    """Return the positive-class logit for each text."""
    vectors = _embed_words(weights["embeddings"], _hash_to_buckets(words.distinct))
    pooled, _ = Windows(words.codes, words.offsets, len(weights["filters"])).max_pool(
        weights, vectors
    )
    return pooled.astype(np.float64) @ weights["output"] + weights["output_bias"]


def train(words: TokenizedTexts, labels: np.ndarray, config: ConvNetConfig) -> Weights:
    """Fit all layers to boolean labels by minibatch gradient descent on the log loss."""
    rng = np.random.default_rng(config.seed)
    buckets = _hash_to_buckets(words.distinct)
    lengths = words.lengths
    widths = np.repeat(config.widths, config.filters_per_width)
    # All filters are padded to the maximum width; the mask keeps the padding at zero.
    filter_mask = (np.arange(widths.max())[:, None, None] < widths).astype(np.float32)
    weights = {
        "embeddings": rng.standard_normal((_NUM_BUCKETS, config.dimensions), np.float32)
        / 100,
        "filters": rng.standard_normal(
            (widths.max(), config.dimensions, len(widths)), np.float32
        )
        * filter_mask
        / 3,
        "filter_bias": np.zeros(len(widths), np.float32),
        "output": np.full(len(widths), 0.1, np.float32),
        "output_bias": np.array(
            [np.log((labels.sum() + 0.5) / ((~labels).sum() + 0.5))], np.float32
        ),
    }
    counts = _count_texts_by_label(words, buckets, labels)
    weights["embeddings"][:, 0] = _indicator_posterior(counts)
    weights["embeddings"][counts.sum(axis=0) < 2] = 0

    squared_grad_sums = {
        name: np.full_like(values, 1e-4) for name, values in weights.items()
    }
    n_steps = max(config.min_steps, config.epochs * len(words) // config.batch_texts)
    for batch in rng.integers(len(words), size=(n_steps, config.batch_texts)):
        batch_vocab, codes = np.unique(
            words.codes[concat_ranges(words.offsets[batch], lengths[batch])],
            return_inverse=True,
        )
        windows = Windows(codes, lengths_to_offsets(lengths[batch]), widths.max())
        for name, (rows, gradient) in compute_gradients(
            weights, windows, buckets[:, batch_vocab], labels[batch]
        ).items():
            learning_rate = (
                config.embedding_rate if name == "embeddings" else config.learning_rate
            )
            squared_grad_sums[name][rows] += gradient**2
            weights[name][rows] -= (
                learning_rate * gradient / np.sqrt(squared_grad_sums[name][rows])
            )
        weights["filters"] *= filter_mask
    return weights


def compute_gradients(
    weights: Weights, windows: Windows, buckets: np.ndarray, labels: np.ndarray
) -> dict[str, tuple]:
    """Return the gradient of the mean log loss for each layer as a ``(row indices, gradient)`` pair."""
    vectors = _embed_words(weights["embeddings"], buckets)
    pooled, argmax_positions = windows.max_pool(weights, vectors, locate=True)
    grad_logits = (
        sigmoid(pooled @ weights["output"] + weights["output_bias"]) - labels
    ) / len(labels)

    # Max pooling backpropagates only through the window with each filter's highest activation.
    text_idx, filter_idx = np.nonzero(pooled)
    grad_pooled = grad_logits[text_idx] * weights["output"][filter_idx]
    window_codes = windows.words_at(argmax_positions[text_idx, filter_idx])
    grad_conv = grad_pooled[:, None] * (
        filter_idx[:, None] == np.arange(pooled.shape[1])
    )
    grad_vectors = (weights["filters"][:, :, filter_idx] * grad_pooled).transpose(
        0, 2, 1
    )[window_codes >= 0]
    rows, inverse_idx = np.unique(
        buckets[:, window_codes[window_codes >= 0]].ravel(), return_inverse=True
    )
    grad_embeddings = np.zeros((len(rows), vectors.shape[1]), vectors.dtype)
    np.add.at(grad_embeddings, inverse_idx, np.tile(grad_vectors, (len(buckets), 1)))
    return {
        "embeddings": (rows, grad_embeddings),
        "filters": (..., vectors[window_codes].transpose(0, 2, 1) @ grad_conv),
        "filter_bias": (..., grad_conv.sum(axis=0)),
        "output": (..., grad_logits @ pooled),
        "output_bias": (..., grad_logits.sum()),
    }


class Windows:
    """Sliding windows over a batch of texts, one per word, padded with code -1 past the end of each text."""

    def __init__(self, codes: np.ndarray, offsets: np.ndarray, width: int):
        self.codes = codes
        self.offsets = offsets
        self.width = width
        self.text_no = offsets_to_row_indices(offsets)

    def words_at(self, starts: np.ndarray) -> np.ndarray:
        positions = starts + np.arange(self.width)[:, None]
        return np.where(
            positions < self.offsets[self.text_no[starts] + 1],
            self.codes.take(positions, mode="clip"),
            -1,
        )

    def max_pool(
        self, weights: Weights, vectors: np.ndarray, locate: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum ReLU activation per text and filter and, if ``locate`` is set, its window position."""
        kernel = weights["filters"].reshape(-1, len(weights["filter_bias"]))
        pooled = np.zeros((len(self.offsets) - 1, kernel.shape[1]), kernel.dtype)
        argmax_positions = np.zeros(pooled.shape, np.int64)
        for batch_start in range(0, len(self.codes), _WINDOWS_PER_BATCH):
            starts = np.arange(
                batch_start, min(batch_start + _WINDOWS_PER_BATCH, len(self.codes))
            )
            inputs = vectors.take(self.words_at(starts).T, axis=0).reshape(
                len(starts), -1
            )
            conv_outputs = kernel.T @ inputs.T + weights["filter_bias"][:, None]
            text_offsets = find_run_offsets(self.text_no[starts])
            text_idx = self.text_no[starts[text_offsets[:-1]]]
            pooled[text_idx] = np.maximum(
                pooled[text_idx],
                np.maximum.reduceat(conv_outputs, text_offsets[:-1], axis=1).T,
            )
            if locate:
                filter_idx, window_idx = np.nonzero(
                    conv_outputs
                    == np.repeat(pooled[text_idx].T, np.diff(text_offsets), axis=1)
                )
                argmax_positions[self.text_no[starts[window_idx]], filter_idx] = starts[
                    window_idx
                ]
        return pooled, argmax_positions


def _hash_to_buckets(words: pa.Array) -> np.ndarray:
    return (stem_hashes(words, _STEM_LENGTHS) % _NUM_BUCKETS).astype(np.int32)


def _embed_words(embeddings: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return one vector per word, plus a trailing zero vector for the padding code -1."""
    return np.pad(embeddings.take(buckets, axis=0).sum(axis=0), ((0, 1), (0, 0)))


def _count_texts_by_label(
    words: TokenizedTexts, buckets: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the document frequency of each hash bucket per label."""
    counts = np.zeros((2, _NUM_BUCKETS), np.int32)
    for text_idx, label in enumerate(labels):
        counts[int(label), buckets[:, words[text_idx]]] += 1
    return counts


def _indicator_posterior(counts: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each bucket is a marker for the positive class.

    Used to initialize one embedding dimension. Max pooling backpropagates to only a few words per text, so with purely
    random initialization a rare marker in a long text would almost never receive a gradient.
    """
    base_rate = (counts[1].sum() + 1) / (counts.sum() + 2)
    log_likelihood_ratio = counts[1] * np.log((1 - _MARKER_ERROR) / base_rate) + counts[
        0
    ] * np.log(_MARKER_ERROR / (1 - base_rate))
    return sigmoid(log_likelihood_ratio + np.log(_MARKER_PRIOR))
