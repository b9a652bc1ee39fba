"""An R-tree over the count vectors of sets, for Jaccard similarity search within a single task.

Tokens are hashed into groups, and each set is represented by its vector of group counts. The sum of the element-wise
minima of two vectors is an upper bound on their sets' intersection size. The same sum against a bounding box's upper
corner gives a bound for every set in the box (Zhang et al., "An Efficient Framework for Exact Set Similarity Search
Using Tree Structure Indexes", 2017).
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from milepost.llm.batches import sizes_to_offsets, concat_ranges

N_GROUPS = 64
FANOUT = 8


class CountTree:
    """An index of non-empty sets, each a sorted array of distinct hashes."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction):
        self._threshold = threshold
        self._sizes = np.array([len(tokens) for tokens in sets])
        self._bounds = sizes_to_offsets(self._sizes)
        self._tokens, self._codes = np.unique(np.concatenate(sets), return_inverse=True)

        points = count_vectors(sets)
        self._leaves = _spatial_sort(points, np.arange(len(sets)))
        # Lower and upper bounding box corners for each level, from the root down to the leaf points.
        self._levels = [(points[self._leaves], points[self._leaves])]
        while len(self._levels[0][0]) > 1:
            lower, upper = self._levels[0]
            child_starts = np.arange(0, len(lower), FANOUT)
            self._levels.insert(
                0,
                (
                    np.minimum.reduceat(lower, child_starts),
                    np.maximum.reduceat(upper, child_starts),
                ),
            )

    def candidates(self, queries: Sequence[np.ndarray]) -> list[np.ndarray]:
        """For each query, return the indices of the sets whose similarity upper bound meets the threshold."""
        points = count_vectors(queries)
        query_ids = np.arange(len(queries))
        node_ids = np.zeros(len(queries), np.int64)
        for lower, upper in self._levels:
            n_children = np.minimum(len(lower) - node_ids * FANOUT, FANOUT)
            query_ids = np.repeat(query_ids, n_children)
            node_ids = concat_ranges(node_ids * FANOUT, n_children)
            counts = points[query_ids]
            max_intersection = np.minimum(counts, upper[node_ids]).sum(axis=1)
            min_union = np.maximum(counts, lower[node_ids]).sum(axis=1)
            is_candidate = self._is_similar(max_intersection, min_union)
            query_ids = query_ids[is_candidate]
            node_ids = node_ids[is_candidate]
        return np.split(
            self._leaves[node_ids],
            np.searchsorted(query_ids, np.arange(1, len(queries))),
        )

    def verify(
        self, query: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the threshold and their exact Jaccard similarities to the query."""
        if not len(candidates):
            return candidates, np.empty(0)
        token_indices = np.searchsorted(self._tokens, query).clip(
            max=len(self._tokens) - 1
        )
        in_query = np.zeros(len(self._tokens), bool)
        in_query[token_indices[self._tokens[token_indices] == query]] = True
        sizes = self._sizes[candidates]
        is_shared = in_query[
            self._codes[concat_ranges(self._bounds[candidates], sizes)]
        ]
        intersection = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union = len(query) + sizes - intersection
        is_similar = self._is_similar(intersection, union)
        return candidates[is_similar], (intersection / union)[is_similar]

    def _is_similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )


def count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    return np.array(
        [np.bincount(tokens % N_GROUPS, minlength=N_GROUPS) for tokens in sets],
        np.int32,
    )


def _spatial_sort(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` so that each subtree is a contiguous range of nearby points.

    Points are sorted along the axis of highest variance, then split into subtrees recursively.
    """
    if len(indices) <= FANOUT:
        return indices
    indices = indices[
        np.argsort(points[indices, points[indices].var(axis=0).argmax()], kind="stable")
    ]
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    return np.concatenate(
        [
            _spatial_sort(points, indices[i : i + subtree_size])
            for i in range(0, len(indices), subtree_size)
        ]
    )
