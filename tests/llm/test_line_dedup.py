import random

import pytest
from pyspark.sql import functions as F

from milepost.llm import edit_distance, line_dedup
from milepost.llm.line_dedup import dedup_lines, drop_duplicate_lines
from tests.llm.corpus import (
    create_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check that the edit distance is at most ``max_edits`` by recursively trying each edit at the first mismatch."""
    if max_edits < 0:
        return False
    mismatch_pos = next(
        (
            pos
            for pos, pair in enumerate(zip(left, right, strict=False))
            if pair[0] != pair[1]
        ),
        None,
    )
    if mismatch_pos is None:
        return abs(len(left) - len(right)) <= max_edits
    return any(
        is_within_edit_distance(
            left[mismatch_pos + i :], right[mismatch_pos + j :], max_edits - 1
        )
        for i, j in [(1, 1), (0, 1), (1, 0)]
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        edit_pos = rng.randrange(len(text) + 1)
        text = (
            text[:edit_pos]
            + rng.choice(["", "a", "b", "😀"])
            + text[edit_pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("max_edits", [0, 1, 2, 4])
def test_bit_parallel_check_is_exact_and_filters_have_no_false_negatives(
    spark, max_edits
):
    rng = random.Random(max_edits)
    texts = ("".join(rng.choices("aab😀", k=rng.randrange(40))) for _ in range(1500))
    pairs = [
        (text, apply_random_edits(rng, text, rng.randrange(2 * max_edits + 3)))
        for text in texts
    ]
    left, right = F.col("left"), F.col("right")
    probes = F.array(*edit_distance.probe_keys(left, F.length(left), max_edits))
    segments = F.array(*edit_distance.segment_keys(right, F.length(right), max_edits))
    is_candidate = edit_distance.may_be_within_distance(
        *map(edit_distance.bigram_sketch, (left, right)), max_edits
    )
    is_candidate &= F.arrays_overlap(
        *(edit_distance.class_keys(text, max_edits) for text in (left, right))
    )

    results_df = create_df(spark, pairs, "left string, right string").select(
        "*",
        edit_distance.is_within_distance(left, right, max_edits),
        F.arrays_overlap(probes, segments) & is_candidate,
    )

    for left_text, right_text, is_match, passes_filters in results_df.collect():
        assert is_match == is_within_edit_distance(left_text, right_text, max_edits)
        assert passes_filters or not is_match


@pytest.mark.parametrize(
    ("crowd", "patience"), [(3, 10_000), (10_000, 10_000), (10_000, 2)]
)
def test_dedup_matches_brute_force_comparison(
    spark, monkeypatch, either_join, crowd, patience
):
    for name, value in {
        "CROWD": crowd,
        "PATIENCE": patience,
        "FIRST_WAVE": 2,
        "WAVE_GROWTH": 12,
        "TILE": 5,
    }.items():
        monkeypatch.setattr(line_dedup, name, value)
    rng = random.Random(crowd)
    lines = [generate_text(rng, n_words) for n_words in (1, 2, 3, 3, 8, 30)] + [
        "",
        " ",
        "ab" * 9,
    ]
    for _ in range(400):
        lines.append(apply_random_edits(rng, rng.choice(lines), rng.randrange(6)))
    numbers = (rng.randrange(10 ** rng.randrange(8)) for _ in range(150))
    lines += [
        f"Entry {number} was posted by the editors of this site" for number in numbers
    ]
    rng.shuffle(lines)

    docs, expected, seen = [], [], set()
    for doc_id, start in enumerate(range(0, len(lines), 7), -20):
        doc_lines = lines[start : start + 7]
        retained_lines = []
        n_exact = 0
        for line in doc_lines:
            candidates = (other for other in seen if min(len(line), len(other)) >= 12)
            if (
                not line.strip()
                or line not in seen
                and not any(
                    is_within_edit_distance(line, other, 2) for other in candidates
                )
            ):
                retained_lines.append(line)
            n_exact += bool(line.strip()) and line in seen
            seen.add(line)
        docs.append((doc_id, "\n".join(doc_lines)))
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(doc_lines),
                n_exact,
                len(doc_lines) - len(retained_lines) - n_exact,
            )
        )

    assert (
        collect_sorted_rows(dedup_lines(create_docs_df(spark, docs), min_near_chars=12))
        == expected
    )


def test_two_field_template_lines_avoid_quadratic_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_verify = line_dedup._verified

    def count_and_verify(pairs_df, **kwargs):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, **kwargs)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    monkeypatch.setattr(line_dedup, "PATIENCE", 8)
    rng = random.Random(0)
    # Synthetic log lines.
    template = "{:012x} was accepted by the gateway and then handed on to the storage node {:012x}"
    lines = [
        template.format(rng.getrandbits(48), rng.getrandbits(48)) for _ in range(3000)
    ]
    lines += [f"x{line[1:-1]}y" for line in lines[:20]]

    near_duplicates_df = dedup_lines(create_docs_df(spark, enumerate(lines))).filter(
        "n_near = 1"
    )

    assert collect_sorted_rows(near_duplicates_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(3000, 3020)
    ]
    assert sum(pair_counts) < 30 * len(lines)


def test_edge_case_docs_lose_only_lines_duplicated_from_earlier_docs(spark):
    expected = [
        (
            (doc_id, "", 1, 1, 0)
            if doc_id == 2**63 - 1
            else (doc_id, text, 0 if text is None else text.count("\n") + 1, 0, 0)
        )
        for doc_id, text in make_edge_case_docs()
    ]
    assert collect_sorted_rows(
        dedup_lines(create_docs_df(spark, make_edge_case_docs()))
    ) == sort_rows(expected)


def test_drops_docs_emptied_by_dedup_and_preserves_other_columns(spark):
    docs = [
        (None, "menu\nlast"),
        (1, "menu\n\nbody\nbody"),
        (2, "menu\n \nbody"),
        (3, None),
        (4, " "),
    ]
    expected = [(None, "last"), (1, "menu\n\nbody"), (3, None), (4, " ")]
    assert collect_sorted_rows(
        drop_duplicate_lines(create_docs_df(spark, docs))
    ) == collect_sorted_rows(create_docs_df(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_docs_df(spark, [])).collect() == []
