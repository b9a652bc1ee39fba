"""Convert texts to sets of hashed word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from milepost.llm.batches import (
    sizes_to_offsets,
    hash_strings,
    concat_ranges,
    split_words,
)

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
HASH_BITS, LONGEST = 56, 127


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingles, and the per-text offsets into it.

    A shingle is ``width`` consecutive words, or all the words of a shorter text. It is encoded from its length and
    hash so that long shingles, which tend to be rare, sort first.
    """
    words = split_words(texts)
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    word_lengths = words.stops - words.starts
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    text_ends = np.repeat(words.bounds[1:], n_shingles)

    hashes = np.zeros(len(starts), np.uint64)
    lengths = np.zeros(len(starts), np.int64)
    for i in range(width):
        in_bounds = starts + i < text_ends
        hashes = (
            hashes + word_hashes.take(starts + i, mode="clip") * in_bounds
        ) * HASH_MULTIPLIER
        lengths += word_lengths.take(starts + i, mode="clip") * in_bounds
    codes = (LONGEST - lengths).clip(min=0) << HASH_BITS | (
        hashes >> np.uint64(64 - HASH_BITS)
    ).astype(np.int64)

    offsets = sizes_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        codes[start:end].sort()
    is_first_occurrence = np.diff(codes, prepend=-1) != 0
    is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
    return codes[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]
