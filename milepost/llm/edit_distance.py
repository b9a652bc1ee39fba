"""Spark expressions for finding strings within a small edit distance of each other.

An edit inserts, deletes or replaces one code point. Join keys follow Li et al., "Pass-Join: A Partition-based Method
for Similarity Joins" (2011). Verification uses the diagonal variant of Hyyrö, "A Bit-Vector Algorithm for Computing
Levenshtein and Damerau Edit Distances" (2003).
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.llm.expressions import indices, let

# The band of 2 * max_edits + 1 diagonals and a carry bit must fit in a BIGINT.
MAX_SUPPORTED_EDITS = 30
# Number of characters processed between early-termination checks during verification.
STRIDE = 8
SKETCH_WORDS = 3


def segment_keys(text: Column, length: Column, max_edits: int) -> list[Column]:
    """Return an index key for each of ``max_edits + 1`` segments. The edits must leave at least one unchanged."""
    return [
        _segment_key(text, length, max_edits, segment, 0)
        for segment in range(max_edits + 1)
    ]


def probe_keys(
    text: Column, length: Column, max_edits: int, *, longer_too: bool = True
) -> list[Column]:
    """Return probe keys that match at least one segment key of every string within ``max_edits``.

    The string's own segment keys come first. Some unchanged segment has at most as many edits before it as there are
    segments before it, and likewise after it, so only a few offsets need probing for each candidate length.
    """
    shifted_keys = [
        _segment_key(text, length - length_diff, max_edits, segment, shift)
        for length_diff in range(-max_edits if longer_too else 0, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
        and (length_diff, shift) != (0, 0)
    ]
    return segment_keys(text, length, max_edits) + shifted_keys


def _segment_key(
    text: Column, indexed_length: Column, max_edits: int, segment: int, shift: int
) -> Column:
    start, stop = (
        (indexed_length.cast("bigint") * i / (max_edits + 1)).cast("int")
        for i in (segment, segment + 1)
    )
    return F.xxhash64(
        indexed_length,
        F.lit(segment),
        F.substring(text, start + (shift + 1), stop - start),
    )


def class_keys(text: Column, max_edits: int) -> Column:
    """Bucket characters into classes by code point and hash each class's subsequence.

    An edit affects at most two of the ``2 * max_edits + 1`` classes, so strings within ``max_edits`` share at least
    one hash. Unlike a segment, a class spans the whole string, regardless of where its fixed and variable parts are.
    """
    n_classes = 2 * max_edits + 1

    def hash_classes(characters: Column) -> Column:
        def hash_class(class_id: Column) -> Column:
            members = F.filter(
                characters, lambda character: F.ascii(character) % n_classes == class_id
            )
            return F.xxhash64(class_id, F.array_join(members, ""))

        return F.transform(indices(F.lit(n_classes)), hash_class)

    return let(F.split(text, ""), hash_classes)


def bigram_sketch(text: Column) -> Column:
    """Build a sketch of ``SKETCH_WORDS`` 64-bit words. Each character bigram flips one bit in every word."""

    def hash_bigrams(characters: Column) -> Column:
        return F.transform(
            characters, lambda character, i: F.hash(character, F.get(characters, i + 1))
        )

    def build_word(hashes: Column, word_idx: int) -> Column:
        def flip_bit(acc: Column, bigram_hash: Column) -> Column:
            # Only the lowest six bits of the shift amount are used.
            bit = F.call_function(
                "shiftleft",
                F.lit(1).cast("bigint"),
                F.shiftright(bigram_hash, 6 * word_idx),
            )
            return acc.bitwiseXOR(bit)

        return F.aggregate(hashes, F.lit(0).cast("bigint"), flip_bit).alias(
            f"word{word_idx}"
        )

    hashes = let(F.split(text, ""), hash_bigrams)
    return let(
        hashes,
        lambda hashes: F.struct(*(build_word(hashes, i) for i in range(SKETCH_WORDS))),
    )


def may_be_within_distance(
    sketch: Column, other_sketch: Column, max_edits: int
) -> Column:
    """Prefilter a pair by its sketches, with no false negatives: an edit removes and adds at most two bigrams each."""
    differences = (
        sketch[f"word{i}"].bitwiseXOR(other_sketch[f"word{i}"])
        for i in range(SKETCH_WORDS)
    )
    return F.greatest(*map(F.bit_count, differences)) <= 4 * max_edits


def common_prefix_length(left: Column, right: Column) -> Column:
    """Find the common prefix length by binary search, which is much faster than comparing character by character."""

    def extend_prefix(prefix_length: Column, bit: Column) -> Column:
        candidate = prefix_length + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.left(left, candidate) == F.left(right, candidate), candidate
        ).otherwise(prefix_length)

    def binary_search(max_length: Column) -> Column:
        bits = F.reverse(indices(F.ceil(F.log2(max_length + 2))))
        return F.least(F.aggregate(bits, F.lit(0), extend_prefix), max_length)

    return let(F.least(F.length(left), F.length(right)), binary_search)


def is_within_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the edit distance between two strings is at most ``max_edits``."""

    def strip_and_reverse(pair: Column, _: Column) -> Column:
        def strip_prefix(prefix_length: Column) -> Column:
            return F.transform(
                pair, lambda text: F.reverse(F.substr(text, prefix_length + 1))
            )

        return let(common_prefix_length(pair[0], pair[1]), strip_prefix)

    # Removing the common prefix and suffix does not change the distance.
    trimmed = F.aggregate(
        F.lit(["start", "end"]), F.array(left, right), strip_and_reverse
    )
    characters = F.transform(
        trimmed, lambda text: F.slice(F.split(text, ""), 1, F.length(text))
    )
    return (
        let(characters, lambda pair: _banded_distance(pair[0], pair[1], max_edits))
        <= max_edits
    )


def _banded_distance(rows: Column, columns: Column, max_edits: int) -> Column:
    """Return the edit distance of two arrays if it is at most ``max_edits``, otherwise some value above that limit.

    Bit b represents the cell ``b - max_edits`` rows below the main diagonal. The state fields ``rises`` and ``falls``
    mark vertical deltas of +1 and -1 from the cell above. ``distance`` tracks the diagonal that ends in the last cell,
    along which values are non-decreasing.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    upper_mask = (1 << max_edits) - 1
    length_diff = F.size(rows) - F.size(columns)

    def bit_or(*masks: Column) -> Column:
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    def make_state(v_pos: Column, v_neg: Column, distance: Column) -> Column:
        fields = {"rises": v_pos, "falls": v_neg, "distance": distance}
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    def process_column(state: Column, col_idx: Column) -> Column:
        v_pos, v_neg = state["rises"], state["falls"]

        def compute_diag_zero(matches: Column) -> Column:
            return bit_or(
                (matches.bitwiseAND(v_pos) + v_pos).bitwiseXOR(v_pos), matches, v_neg
            ).bitwiseAND(band_mask)

        def update_state(diag_zero: Column) -> Column:
            h_pos = bit_or(v_neg, F.bitwise_not(bit_or(diag_zero, v_pos)))
            h_neg = diag_zero.bitwiseAND(v_pos)
            diag_shifted = F.shiftright(diag_zero, 1)
            is_zero_delta = F.call_function(
                "shiftright", diag_zero, length_diff + max_edits
            ).bitwiseAND(1)
            new_v_pos = bit_or(
                h_neg, F.bitwise_not(bit_or(diag_shifted, h_pos))
            ).bitwiseAND(band_mask)
            return make_state(
                new_v_pos,
                diag_shifted.bitwiseAND(h_pos),
                state["distance"] + 1 - is_zero_delta,
            )

        matches = (
            F.when(
                F.get(rows, col_idx + (bit - max_edits)) == F.get(columns, col_idx),
                1 << bit,
            ).otherwise(0)
            for bit in range(2 * max_edits + 1)
        )
        return let(let(bit_or(*matches), compute_diag_zero), update_state)

    def process_stride(state: Column, stride_idx: Column) -> Column:
        steps = F.sequence(
            stride_idx * STRIDE, F.least((stride_idx + 1) * STRIDE, F.size(columns)) - 1
        )
        return F.when(state["distance"] > max_edits, state).otherwise(
            F.aggregate(steps, state, process_column)
        )

    initial = make_state(
        F.lit(band_mask - upper_mask), F.lit(upper_mask), F.abs(length_diff)
    )
    return F.aggregate(
        indices(F.ceil(F.size(columns) / STRIDE)),
        initial,
        process_stride,
        lambda acc: acc["distance"],
    )
