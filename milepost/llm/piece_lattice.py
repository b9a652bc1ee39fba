"""Vectorized marginalization over all segmentations of words into pieces from a fixed subword vocabulary."""

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from milepost.llm.batches import concat_ranges, to_bytes

# Words are processed one byte per step, so longer words are split into chunks of this size that run in parallel.
MAX_WORD_BYTES = 1024


class _Step(NamedTuple):
    """One step of the forward pass, which advances every sufficiently long word by one byte."""

    # Indices of the active words and, per model, their scaling factors: the ratio of the prefix probability at this
    # byte to that at the previous byte.
    words: np.ndarray
    gains: np.ndarray
    # Spans that end at this byte and match a trie node and, per model, their fraction of the word's scaling factor.
    starts: np.ndarray
    stops: np.ndarray
    nodes: np.ndarray
    shares: np.ndarray


class PieceLattice:
    """A trie of byte-level pieces, including every single byte. A model assigns a probability to each trie node."""

    def __init__(self, pieces: Sequence[bytes]):
        pieces = {*pieces, *(bytes([byte]) for byte in range(256))}
        prefixes = {
            piece[:length] for piece in pieces for length in range(1, len(piece) + 1)
        }
        # With this ordering, a single byte's node id equals its value and the children of a node are contiguous.
        self.prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        self.is_piece = np.array([prefix in pieces for prefix in self.prefixes])
        node_ids = {prefix: node for node, prefix in enumerate(self.prefixes)}
        self._edges = np.array(
            [
                node_ids[prefix[:-1]] * 256 + prefix[-1]
                for prefix in self.prefixes[256:]
            ],
            np.int64,
        )
        self._before_children = 255 + np.searchsorted(
            self._edges, 256 * np.arange(len(node_ids))
        )

    @cached_property
    def _child_ranks(self) -> np.ndarray:
        """Lookup table from ``node * 256 + byte`` to the 1-based child rank, or 0 if there is no such child.

        Built lazily, so it is only allocated where it is used.
        """
        ranks = (
            256
            + np.arange(len(self._edges))
            - self._before_children[self._edges // 256]
        )
        table = np.zeros(
            len(self.is_piece) * 256, np.min_scalar_type(ranks.max(initial=0))
        )
        table[self._edges] = ranks
        return table

    def log_likelihoods(self, words: pa.Array, models: np.ndarray) -> np.ndarray:
        """Return the log-likelihood for each model and word, marginalized over all segmentations."""
        data, offsets, word_indices = _split_long_words(words)
        totals = np.zeros((len(models), len(word_indices)))
        for step in self._forward(data, offsets, models):
            totals[:, step.words] += np.log(step.gains)
        return np.array(
            [
                np.bincount(word_indices, model_totals, len(words))
                for model_totals in totals
            ]
        )

    def expected_counts(
        self, words: pa.Array, weights: np.ndarray, model: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece in the weighted words, using the forward-backward algorithm."""
        data, offsets, word_indices = _split_long_words(words)
        # Total weight of the segmentations in which a piece ends just before each byte.
        boundary_weights = np.zeros(len(data) + 1)
        boundary_weights[offsets[1:]] = weights[word_indices]
        counts = np.zeros(len(model))
        for depth, step in reversed(
            list(enumerate(self._forward(data, offsets, model[None]), 1))
        ):
            span_counts = step.shares[0] * boundary_weights[step.stops]
            np.add.at(counts, step.nodes, span_counts)
            starts_mid_word = step.stops - step.starts < depth
            boundary_weights[step.starts[starts_mid_word]] += span_counts[
                starts_mid_word
            ]
        return counts

    def _forward(
        self, data: np.ndarray, offsets: np.ndarray, models: np.ndarray
    ) -> Iterator[_Step]:
        """Run the forward algorithm, rescaling after every byte to avoid underflow on long words.

        Each open span tracks its word, start offset, trie node and scaled forward probability (alpha): the probability
        of the word up to the span's start, divided by that up to the current byte. Words are sorted by descending
        length, so the active ones come first.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        word_starts = offsets[order]
        span_words = starts = nodes = np.empty(0, np.int64)
        alphas = np.empty((len(models), 0))
        for depth, n_active in enumerate(
            (len(lengths) - np.cumsum(np.bincount(lengths)))[:-1].tolist()
        ):
            next_bytes = data[word_starts[:n_active] + depth]
            ranks = self._child_ranks[
                nodes * 256 + next_bytes.take(span_words, mode="clip")
            ]
            extendable = np.flatnonzero((ranks > 0) & (span_words < n_active))
            span_words = np.concatenate([span_words[extendable], np.arange(n_active)])
            starts = np.concatenate(
                [starts[extendable], word_starts[:n_active] + depth]
            )
            nodes = np.concatenate(
                [
                    self._before_children[nodes[extendable]] + ranks[extendable],
                    next_bytes,
                ]
            )
            alphas = np.concatenate(
                [alphas.take(extendable, axis=1), np.ones((len(models), n_active))],
                axis=1,
            )

            piece_probs = models.take(nodes, axis=1)
            scales = np.array(
                [
                    np.bincount(span_words, span_probs, n_active)
                    for span_probs in alphas * piece_probs
                ]
            )
            alphas /= scales.take(span_words, axis=1)
            yield _Step(
                order[:n_active],
                scales,
                starts,
                word_starts[span_words] + depth + 1,
                nodes,
                alphas * piece_probs,
            )


def _split_long_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split words into chunks and return the raw bytes, the chunk offsets, and the word index of each chunk."""
    data, offsets = to_bytes(words)
    n_chunks = -(-np.diff(offsets) // MAX_WORD_BYTES)
    word_indices = np.repeat(np.arange(len(words)), n_chunks)
    starts = offsets[word_indices] + MAX_WORD_BYTES * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    return data, np.append(starts, len(data)), word_indices
