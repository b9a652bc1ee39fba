"""A CNN text classifier in NumPy, based on Kim, "Convolutional Neural Networks for Sentence Classification".

Each word's embedding is the sum of a few embedding table rows, indexed by hashes of the word and its stems, so no
vocabulary is needed and unseen word forms are still represented. Convolution filters of several widths are applied to
the embeddings, followed by global max pooling and a logistic output layer.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.batches import ALPHANUMERIC, hash_strings, slice_by_bytes, split_words

ROW_BITS, N_DIMENSIONS = 19, 8
STEM_CHARS = (5, 7)
WIDTHS, FILTERS_PER_WIDTH = (1, 2, 3), 8
REACH = max(WIDTHS)
N_FILTERS = len(WIDTHS) * FILTERS_PER_WIDTH
# Filters are indexed by (word offset, filter, dimension). Narrower filters are zero-padded to the maximum width.
FILTER_MASK = (np.arange(REACH)[:, None] < np.repeat(WIDTHS, FILTERS_PER_WIDTH))[
    :, :, None
]
WORDS_PER_PRODUCT = 2**16
TEXTS_PER_STEP = 16
# Small samples train for extra epochs, until either this many texts or this many words have been processed.
ENOUGH_TEXTS, ENOUGH_WORDS = 4800, 2**23
TABLE_RATE, DENSE_RATE = 0.005, 0.1
# An embedding row is common if it reaches both this frequency per training text and this total count.
COMMON_SHARE, COMMON_USES = 0.01, 20
INIT_SCALE = 0.1
# The pseudocount for smoothing a row's counts, and the number of standard errors subtracted from its log ratio.
PRIOR_USES, CAUTION = 2, 2


class TextCnn:
    """A binary text classifier. Before training, it predicts a probability just under 0.5 for every text."""

    def __init__(self):
        self.table = np.zeros((2**ROW_BITS, N_DIMENSIONS), np.float32)
        self.filters = np.zeros((REACH, N_FILTERS, N_DIMENSIONS), np.float32)
        self.offsets = np.zeros(N_FILTERS, np.float32)
        self.weights = np.zeros(N_FILTERS, np.float32)
        self.bias = np.full(1, -0.1, np.float32)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        words = split_words(texts, ALPHANUMERIC)
        embeddings = self._embed(hash_embedding_indices(words.vocabulary))
        pooled = [
            self._pool(embeddings.take(codes, axis=0))[0] for codes in words.by_text()
        ]
        return pa.array(self._probability(np.reshape(pooled, (-1, N_FILTERS))))

    def fit(self, texts: pa.Array, labels: np.ndarray, *, n_epochs: int = 3) -> None:
        """Minimise log loss, using SGD for the embedding table and Adagrad for the dense parameters."""
        examples = list(_embedding_indices_by_text(texts))
        if not examples:
            return
        rng = np.random.default_rng(0)
        self._start_from_counts(examples, labels, rng)
        dense_params = [self.filters, self.offsets, self.weights, self.bias]
        accumulators = [np.ones_like(param) for param in dense_params]
        n_words = max(sum(map(len, examples)), 1)
        n_epochs = max(
            n_epochs, min(ENOUGH_TEXTS // len(examples), ENOUGH_WORDS // n_words)
        )
        order = np.concatenate(
            [rng.permutation(len(examples)) for _ in range(n_epochs)]
        )
        for start in range(0, len(order), TEXTS_PER_STEP):
            grads = [
                self._learn(examples[i], labels[i])
                for i in order[start : start + TEXTS_PER_STEP]
            ]
            for param, acc, grad in zip(
                dense_params,
                accumulators,
                map(sum, zip(*grads, strict=True)),
                strict=True,
            ):
                acc += grad**2
                param -= DENSE_RATE * grad / np.sqrt(acc)

    def _start_from_counts(
        self, examples: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Initialise embedding dimension 0, and a filter that reads it, from each row's association with label 1.

        Max pooling passes a gradient to one word per filter, so random initialisation would need many examples to
        find the few informative words (Li et al., "Initializing Convolutional Filters with Semantic Features for
        Text Classification", 2017). Other weights are initialised randomly, except that rare words' rows start at zero.
        """
        counts = np.zeros((2, len(self.table)))
        for indices, label in zip(examples, labels, strict=True):
            _, distinct_words = np.unique(indices[:, 0], return_index=True)
            np.add.at(counts[label], indices[distinct_words], 1)
        is_common = counts.sum(axis=0) >= max(COMMON_SHARE * len(examples), COMMON_USES)
        self.table[is_common] = rng.normal(
            0, INIT_SCALE, (is_common.sum(), N_DIMENSIONS)
        )
        self.filters[:] = rng.normal(0, INIT_SCALE, self.filters.shape) * FILTER_MASK
        self.weights[:] = rng.normal(0, INIT_SCALE, N_FILTERS)

        totals = counts.sum(axis=1, keepdims=True) + 1
        counts += PRIOR_USES * totals / totals.sum()
        log_freqs = np.log(counts / totals)
        log_ratio_lower_bound = (
            log_freqs[1] - log_freqs[0] - CAUTION * np.sqrt((1 / counts).sum(axis=0))
        )
        self.table[:, 0] = log_ratio_lower_bound.clip(min=0) / (2 + len(STEM_CHARS))
        self.filters[0, 0] = np.eye(N_DIMENSIONS)[0]
        self.weights[0], self.bias[0] = 4, -4

    def _learn(self, indices: np.ndarray, label: int) -> tuple[np.ndarray, ...]:
        """Update the embeddings for one text, and return the gradients of filters, offsets, weights and bias."""
        embeddings = self._embed(indices)
        pooled, positions = self._pool(embeddings)
        error = np.float32(self._probability(pooled) - label)
        d_pooled = error * self.weights * (pooled > 0)
        d_filters = np.zeros_like(self.filters)
        for shift in range(REACH):
            active = np.flatnonzero(
                FILTER_MASK[shift, :, 0] & (positions + shift < len(indices))
            )
            d_filters[shift, active] = (
                d_pooled[active, None] * embeddings[positions[active] + shift]
            )
            d_embeddings = d_pooled[active, None] * self.filters[shift, active]
            np.subtract.at(
                self.table,
                indices[positions[active] + shift],
                TABLE_RATE * d_embeddings[:, None],
            )
        return d_filters, d_pooled, error * pooled, error

    def _embed(self, indices: np.ndarray) -> np.ndarray:
        return sum(self.table.take(column, axis=0) for column in indices.T)

    def _pool(self, embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply convolution, ReLU and max pooling. Return each filter's maximum activation and its start position."""
        pooled = np.zeros(N_FILTERS, np.float32)
        positions = np.zeros(N_FILTERS, np.int64)
        for start in range(0, len(embeddings), WORDS_PER_PRODUCT):
            feature_maps = (
                self.filters[0] @ embeddings[start : start + WORDS_PER_PRODUCT].T
            )
            for shift in range(1, REACH):
                shifted = embeddings[start + shift : start + shift + WORDS_PER_PRODUCT]
                feature_maps[:, : len(shifted)] += self.filters[shift] @ shifted.T
            argmax = feature_maps.argmax(axis=1)
            chunk_max = feature_maps[np.arange(N_FILTERS), argmax] + self.offsets
            pooled, positions = np.maximum(pooled, chunk_max), np.where(
                chunk_max > pooled, start + argmax, positions
            )
        return pooled, positions

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(
                0,
                -(pooled.astype(np.float64) * self.weights).sum(axis=-1) - self.bias[0],
            )
        )


def hash_embedding_indices(words: pa.Array) -> np.ndarray:
    """Return each word's embedding table indices: two for the full word and one per stem."""
    words = pc.utf8_lower(words)
    variants = [
        words,
        *(pc.utf8_slice_codeunits(words, 0, n_chars) for n_chars in STEM_CHARS),
    ]
    word_hash, *stem_hashes = map(hash_strings, variants)
    hashes = np.stack(
        [
            word_hash >> np.uint64(2 * ROW_BITS),
            word_hash >> np.uint64(ROW_BITS),
            *stem_hashes,
        ],
        axis=1,
    )
    return (hashes % 2**ROW_BITS).astype(np.int32)


def _embedding_indices_by_text(texts: pa.Array) -> Iterator[np.ndarray]:
    for chunk in slice_by_bytes(texts):
        words = split_words(texts[chunk], ALPHANUMERIC)
        indices = hash_embedding_indices(words.vocabulary)
        yield from (indices[codes] for codes in words.by_text())
