"""Align two word sequences with the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of matching words, strictly increasing on both sides.

    The common prefix and suffix are matched first. Between them, words that are unique on both sides are candidate
    anchors, and their longest increasing subsequence is kept. Each gap between anchors is then aligned the same way,
    since more words are unique within the smaller range.
    """
    pairs, gaps = [], [(0, len(left), 0, len(right))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and left[i] == right[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        # Match a common suffix only if the gap ends at an anchor, because the inputs may be truncated anywhere.
        while (
            i < i_end < len(left) and j < j_end and left[i_end - 1] == right[j_end - 1]
        ):
            i_end, j_end = i_end - 1, j_end - 1
            pairs.append((i_end, j_end))
        anchors = [
            (i + x, j + y)
            for x, y in longest_increasing_subsequence(
                _find_anchors(left[i:i_end], right[j:j_end])
            )
        ]
        if anchors:
            pairs += anchors
            boundaries = [(i - 1, j - 1), *anchors, (i_end, j_end)]
            gaps += [
                (x + 1, x_end, y + 1, y_end)
                for (x, y), (x_end, y_end) in pairwise(boundaries)
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence whose second elements strictly increase, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of the words that occur exactly once on each side.

    If there are none, fall back to the first occurrences of the least frequent shared word.
    """
    left_counts = Counter(left)
    right_counts = Counter(right)
    total_counts = {
        word: count + right_counts[word]
        for word, count in left_counts.items()
        if word in right_counts
    }
    right_indices = {word: j for j, word in enumerate(right)}
    unique_pairs = [
        (i, right_indices[word])
        for i, word in enumerate(left)
        if total_counts.get(word) == 2
    ]
    if unique_pairs or not total_counts:
        return unique_pairs
    rarest_word = min(total_counts, key=total_counts.get)
    return [(left.index(rarest_word), right.index(rarest_word))]
