"""A small convolutional text classifier, based on Kim (2014), with hashed word embeddings.

A word's embedding is the sum of the embeddings of its own hash bucket and those of its prefixes, so
inflected forms share parameters. Filters of several widths are convolved over the whole text,
followed by global max pooling and a logistic output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from deskwatch.llm.numerics import Adagrad, run_offsets, positions_in_runs, sigmoid
from deskwatch.llm.words import CHUNK_CHARS, TokenizedTexts, iter_split_bounds

_BUCKET_BITS = 20
_EMBEDDING_DIM = 4
_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
_FILTER_WIDTHS = np.repeat([1, 2, 3], 4)
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())
_BATCH_SIZE = 32
_EPOCHS = 3
_MIN_STEPS = 300
_WORD_DROPOUT = 0.1
# Additive smoothing: treat each bucket as if it appeared in this many extra texts of each label.
_PRIOR_PSEUDOCOUNT = 3.0


class Batch:
    """Texts encoded as one sequence of token ids, padded so that no filter spans two texts."""

    def __init__(self, texts: Sequence[str]) -> None:
        tokens = TokenizedTexts(texts)
        padding = _MAX_FILTER_WIDTH - 1
        prefixes = [
            tokens.prefix_buckets(length, _BUCKET_BITS) for length in _PREFIX_LENGTHS
        ]
        self.buckets = np.array([tokens.whole_buckets(_BUCKET_BITS), *prefixes])
        self.blank = len(tokens.lengths)
        self.bounds = run_offsets(tokens.counts + padding)
        self.sequence = np.full(
            self.bounds[-1] + _MAX_FILTER_WIDTH, self.blank, np.int32
        )
        positions = np.repeat(
            self.bounds[:-1] + padding, tokens.counts
        ) + positions_in_runs(tokens.counts)
        self.sequence[positions] = tokens.kinds
        self.last_words = list(
            map(slice, tokens.starts[-padding:], tokens.ends[-padding:])
        )

    def distinct_buckets(self, text_index: int) -> np.ndarray:
        token_ids = np.unique(
            self.sequence[self.bounds[text_index] : self.bounds[text_index + 1]]
        )
        return np.unique(self.buckets[:, token_ids[token_ids != self.blank]])


@dataclass(frozen=True)
class TextCnn:
    """The network's weights, 16 MB in total. Filter weights beyond a filter's width stay zero."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def convolve(
        self, batch: Batch, sequence: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding window and the filter responses at each position."""
        vectors = np.zeros((batch.blank + 1, _EMBEDDING_DIM))
        vectors[:-1] = sum(
            self.embeddings.take(buckets, axis=0) for buckets in batch.buckets
        )
        embedded = vectors.take(sequence, axis=0).ravel()
        windows = sliding_window_view(embedded, _MAX_FILTER_WIDTH * _EMBEDDING_DIM)[
            :-1:_EMBEDDING_DIM
        ].copy()
        return windows, self.filters @ windows.T

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU features and the probability of label 1 from max-pooled responses."""
        features = np.maximum(pooled + self.filter_biases[:, None], 0)
        return features, sigmoid(self.output_weights @ features + self.output_bias)

    def _strongest_in_pieces(self, text: str, chunk_chars: int) -> np.ndarray:
        """Max-pool by chunk. Window n ends at word n, so a chunk adds the windows ending in it."""
        pooled = np.full((len(self.filters), 1), -np.inf)
        overlap = []
        for start, stop in iter_split_bounds(text, chunk_chars):
            batch = Batch([chunk := " ".join([*overlap, text[start:stop]])])
            _, responses = self.convolve(batch, batch.sequence)
            new_responses = responses[
                :, len(overlap) : None if stop == len(text) else 1 - _MAX_FILTER_WIDTH
            ]
            pooled = np.hstack([pooled, new_responses]).max(axis=1, keepdims=True)
            overlap = [chunk[span] for span in batch.last_words]
        return pooled

    def predict(
        self, texts: Sequence[str], chunk_chars: int = CHUNK_CHARS
    ) -> np.ndarray:
        """Return each full text's probability of label 1. A single long text is read in chunks."""
        if len(texts) == 1 and len(texts[0]) > chunk_chars:
            return self.classify(self._strongest_in_pieces(texts[0], chunk_chars))[1]
        batch = Batch(texts)
        _, responses = self.convolve(batch, batch.sequence)
        return self.classify(np.maximum.reduceat(responses, batch.bounds[:-1], axis=1))[
            1
        ]

    def gradients(
        self,
        batch: Batch,
        sequence: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the embedding row indices used and the weighted log loss gradient per field."""
        windows, responses = self.convolve(batch, sequence)
        spans = zip(batch.bounds[:-1], batch.bounds[1:])
        max_indices = np.column_stack(
            [start + responses[:, start:end].argmax(axis=1) for start, end in spans]
        )
        features, probabilities = self.classify(
            np.take_along_axis(responses, max_indices, axis=1)
        )
        errors = weights * (probabilities - labels)
        feature_grads = np.outer(self.output_weights, errors) * (features > 0)
        token_grads = (feature_grads[:, :, None] * self.filters[:, None, :]).reshape(
            -1, _EMBEDDING_DIM
        )
        token_ids = sequence[
            max_indices[:, :, None] + np.arange(_MAX_FILTER_WIDTH)
        ].ravel()
        non_padding = token_ids != batch.blank
        return batch.buckets[:, token_ids[non_padding]].ravel(), [
            np.tile(token_grads[non_padding], (len(batch.buckets), 1)),
            np.einsum("ft,ftw->fw", feature_grads, windows[max_indices])
            * _filter_mask(),
            feature_grads.sum(axis=1),
            features @ errors,
            errors.sum(keepdims=True),
        ]


def _filter_mask() -> np.ndarray:
    return (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)
        < _FILTER_WIDTHS[:, None] * _EMBEDDING_DIM
    )


def _initialize_network(
    batches: Sequence[Batch],
    labels: np.ndarray,
    weights: np.ndarray,
    rng: np.random.Generator,
) -> TextCnn:
    """Set embedding dimension 0 from each bucket's log-count ratio and weight filters towards it.

    Max pooling only passes gradients to the words with the highest response, so with random
    initialization the network would be very slow to find a few predictive words among thousands.
    """
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.float32)
    for index, label in enumerate(labels):
        counts[
            label, batches[index // _BATCH_SIZE].distinct_buckets(index % _BATCH_SIZE)
        ] += 1
    expected = counts[0] * float((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    log_ratios = np.log(
        (counts[1] + _PRIOR_PSEUDOCOUNT) / (expected + _PRIOR_PSEUDOCOUNT)
    )
    embeddings[:, 0] = np.maximum(log_ratios - np.log1p(1 / _PRIOR_PSEUDOCOUNT), 0) / 2

    filters = rng.normal(0, 0.1, _filter_mask().shape) * _filter_mask()
    filters[:, 0] += 1
    prior = np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5))
    output_weights = np.full(len(filters), 1 / len(filters))
    return TextCnn(
        embeddings,
        filters,
        -rng.random(len(filters)),
        output_weights,
        np.array([prior]),
    )


def train_text_cnn(
    texts: Sequence[str], labels: np.ndarray, weights: np.ndarray, seed: int
) -> TextCnn:
    """Train on binary labels by backpropagation, using word dropout to reduce overfitting."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    labels = labels[order]
    weights = weights[order] * len(texts) / (weights.sum() or 1)
    spans = [
        slice(start, start + _BATCH_SIZE) for start in range(0, len(texts), _BATCH_SIZE)
    ]
    batches = [Batch([texts[index] for index in order[span]]) for span in spans]
    network = _initialize_network(batches, labels, weights, rng)
    embeddings, *layers = vars(network).values()
    embedding_optimizer = Adagrad(embeddings, rate=0.05, damping=1.0)
    dense_optimizers = [Adagrad(layer, rate=0.05) for layer in layers[:-1]] + [
        Adagrad(layers[-1], 0.5)
    ]
    for step in range(max(_EPOCHS * len(batches), _MIN_STEPS) if batches else 0):
        batch, span = batches[step % len(batches)], spans[step % len(batches)]
        dropout_mask = rng.random(len(batch.sequence)) < _WORD_DROPOUT
        sequence = np.where(dropout_mask, batch.blank, batch.sequence)
        rows, (embedding_grads, *dense_grads) = network.gradients(
            batch, sequence, labels[span], weights[span]
        )
        embedding_optimizer.step_rows(rows, embedding_grads)
        for optimizer, gradient in zip(dense_optimizers, dense_grads):
            optimizer.step(gradient)
    return network
