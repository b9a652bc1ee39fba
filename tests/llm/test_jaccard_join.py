import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from milepost.llm import jaccard_join
from milepost.llm.count_tree import CountTree
from milepost.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpus import (
    Doc,
    ascii_lower,
    create_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows


def extract_shingles(text: str | None, width: int) -> frozenset:
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def all_links(
    docs: list[Doc], width: int, threshold: float
) -> list[tuple[str, str, float]]:
    shingle_sets = {
        text: shingles
        for _, text in docs
        if (shingles := extract_shingles(text, width))
    }
    overlaps = (
        (left, right, len(shingle_sets[left] & shingle_sets[right]))
        for left, right in combinations(shingle_sets, 2)
    )
    pairs = (
        (
            left,
            right,
            Fraction(n, len(shingle_sets[left]) + len(shingle_sets[right]) - n),
        )
        for left, right, n in overlaps
    )
    return [
        (left, right, float(jaccard))
        for left, right, jaccard in pairs
        if jaccard >= Fraction(str(threshold))
    ]


def get_min_doc_id(docs: list[Doc], texts: set[str]) -> int | None:
    return min(
        (doc_id for doc_id, text in docs if text in texts and doc_id is not None),
        default=None,
    )


def generate_near_duplicates(seed: int) -> list[Doc]:
    """Generate documents by successive random edits, so many pairs fall near any threshold and many share a passage."""
    rng = random.Random(seed)
    passage = generate_text(rng, 30).split()
    texts = [
        generate_text(rng, size).split() + passage * rng.randrange(2)
        for size in (1, 2, 4, 9, 12, 20, 40, 40, 80, 150)
    ]
    for _ in range(350):
        words = list(rng.choice(texts))
        edit_pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[edit_pos : edit_pos + rng.randrange(2)] = generate_text(
            rng, rng.randrange(3), "aB"
        ).split()
        texts.append(words)
    return list(
        zip(rng.sample(range(100, 1000), len(texts)), map(" ".join, texts), strict=True)
    )


def test_count_tree_prunes_candidates_without_false_negatives():
    rng = np.random.default_rng(0)
    bases = [rng.integers(2**60, size=size) for size in (5, 30, 30, 200, 200)]
    sets = [
        np.unique(base[rng.random(len(base)) < 0.93])
        for base in bases
        for _ in range(30)
    ]
    tree = CountTree(sets, Fraction(9, 10))
    for query, candidates in zip(sets, tree.candidates(sets), strict=True):
        expected = [
            i
            for i, other in enumerate(sets)
            if 10 * len({*query} & {*other}) >= 9 * len({*query, *other})
        ]
        assert sorted(tree.verify(query, candidates)[0]) == expected
        assert len(candidates) <= 30


@pytest.mark.parametrize(
    ("width", "threshold", "cell_weight"),
    [(3, 0.9, 1000), (5, 0.8, 250_000), (1, 0.5, 2500)],
)
def test_groups_match_brute_force_comparison(
    spark, monkeypatch, width, threshold, cell_weight
):
    monkeypatch.setattr(jaccard_join, "CELL_WEIGHT", cell_weight)
    docs = make_edge_case_docs() + generate_near_duplicates(width)
    groups = {text: {text} for _, text in docs}
    for left, right, _ in all_links(docs, width, threshold):
        groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)

    assert collect_sorted_rows(
        find_near_duplicate_groups(
            create_docs_df(spark, docs), width=width, threshold=threshold
        )
    ) == sort_rows(
        (
            (
                doc_id,
                len(extract_shingles(text, width)),
                get_min_doc_id(docs, groups[text]),
                get_min_doc_id(docs, {text}),
            )
            if split_words(text)
            else (doc_id, 0, doc_id, doc_id)
        )
        for doc_id, text in docs
    )


def test_each_similar_pair_is_returned_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_WEIGHT", 3000)
    docs = generate_near_duplicates(0)
    assert collect_sorted_rows(
        find_similar_pairs(create_docs_df(spark, docs), width=3, threshold=0.8)
    ) == sorted(
        (*sorted(get_min_doc_id(docs, {text}) for text in texts), jaccard)
        for *texts, jaccard in all_links(docs, 3, 0.8)
    )


def test_dedup_keeps_one_unchanged_row_per_group(spark, either_join):
    words = [f"w{i}" for i in range(14)]
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[3:])
    docs = [
        (None, " ".join(words)),
        (5, at_threshold),
        (5, at_threshold),
        (6, at_threshold.upper()),
        (7, below_threshold),
    ]
    docs_df = create_docs_df(spark, [*docs, (8, None), (9, None)])

    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        docs_df.filter("doc_id IN (5, 7, 8, 9)").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_docs_df(spark, [])).collect() == []
