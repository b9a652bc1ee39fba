import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import license_templates, queries
from milepost.llm.license_scan import LicenseScanner, scan_licenses
from milepost.llm.license_templates import TEMPLATES, Template
from milepost.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpus import (
    create_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    read_rows,
    to_string_array,
)
from tests.support import collect_sorted_rows

SCANNER = LicenseScanner(TEMPLATES, 0.8)


def strip_template_markers(template: str) -> str:
    return template.replace("{{", "").replace("}}", "")


def scan(text: str) -> list[dict]:
    return SCANNER.scan(to_string_array([text]))[0].as_py()


@settings(deadline=None, database=None)
@given(st.permutations(range(7)))
def test_patience_sorting_finds_longest_increasing_subsequence(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence)
    assert not any(
        list(longer) == sorted(longer)
        for longer in combinations(values, len(subsequence) + 1)
    )


@settings(deadline=None, database=None)
@given(st.text("abcde", max_size=15), st.text("abcde", max_size=15))
def test_align_pairs_equal_words_in_order(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in pairwise(pairs)
    )
    assert bool(pairs) == bool(set(left) & set(right))


def test_align_matches_words_unique_only_within_a_gap():
    assert align("1a2X3a4", "5a6X7a8") == [(1, 1), (3, 3), (5, 5)]


def test_each_template_matches_only_its_own_license():
    for template in TEMPLATES:
        (match,) = scan(
            f"Some words come first. {strip_template_markers(template.text)} And the rest follows."
        )
        assert (match["license"], match["coverage"]) == (template.license, 1)


def test_reflowed_and_modified_license_matches_with_lower_coverage():
    words = (
        strip_template_markers(license_templates.MIT_TEXT)
        .replace("AUTHORS", "EXAMPLE COMPANY AND ITS STAFF")
        .split()
    )
    del words[100:110]
    (match,) = scan("\n * ".join(words))
    assert match["license"] == "MIT" and 0.9 < match["coverage"] < 0.95


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Acme License, mit Freude.",
        "All the rights that we have are reserved.",
        "Licensed under the GNU General Public License, version 9.",
        strip_template_markers(license_templates.MIT_TEXT)[:400],
        " ".join(sorted(strip_template_markers(license_templates.MIT_TEXT).split())),
    ],
)
def test_license_keywords_alone_do_not_match(text):
    assert scan(text) == []


def test_repeated_notices_in_long_text_have_code_point_offsets(spark):
    filler = f"😀 {generate_text(random.Random(0), 50_000)} é "
    notice = "Released under the MIT License"
    docs = [*make_edge_case_docs(), (99, f"{filler}{notice}. {notice}")]
    starts = [len(filler), len(filler) + len(notice) + 2]

    assert collect_sorted_rows(scan_licenses(create_docs_df(spark, docs))) == sort_rows(
        (
            doc_id,
            [
                ("MIT", 1.0, start, start + len(notice))
                for start in starts
                if doc_id == 99
            ],
        )
        for doc_id, _ in docs
    )
    assert scan_licenses(create_docs_df(spark, [])).collect() == []


def test_template_without_required_phrase_raises():
    with pytest.raises(ValueError, match="required phrase"):
        LicenseScanner([Template("Acme", "do as you like")], 0.8)


def test_finds_all_corpus_notices_without_false_positives(spark, corpus_dir):
    notices_by_license = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    assert dict(
        queries.license_findings(spark, corpus_dir)
        .select("doc_id", "licenses")
        .collect()
    ) == {
        doc["doc_id"]: ",".join(
            license_id
            for license_id, notice in notices_by_license.items()
            if notice in doc["text"]
        )
        for doc in read_rows(corpus_dir, "documents")
    }
