import math
import random
from collections.abc import Iterator

import numpy as np
import pytest

from milepost.llm import queries
from milepost.llm.language_id import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from milepost.llm.piece_lattice import PieceLattice
from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    read_rows,
    to_string_array,
)
from tests.support import create_df, collect_sorted_rows

LABELLED_SCHEMA = "lang string, text string"
LATTICE = PieceLattice([b"ab", b"ba", b"abab", b"bbb", "é".encode()])
WORDS = ["abab", "", "b", "abbbbabé", "bababa", "é"]
MODELS = np.random.default_rng(0).random((2, len(LATTICE.is_piece))) * LATTICE.is_piece


def iter_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for node, piece in enumerate(LATTICE.prefixes):
        if LATTICE.is_piece[node] and word.startswith(piece):
            yield from (
                [node, *rest] for rest in iter_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, generate_text(rng, 80, alphabet))
        for lang, alphabet in [("la", "aeinorst"), ("el", "αβγδεζ")] * 20
    ]
    return fit_language_model(
        create_df(
            spark, [*rows, (None, "xxx"), ("la", None), ("el", "")], LABELLED_SCHEMA
        )
    )


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        [
            sum(
                model[segmentation].prod()
                for segmentation in iter_segmentations(word.encode())
            )
            for word in WORDS
        ]
        for model in MODELS
    ]
    assert LATTICE.log_likelihoods(to_string_array(WORDS), MODELS) == pytest.approx(
        np.log(expected)
    )


def test_long_word_likelihood_does_not_underflow():
    log_prob_x = math.log(MODELS[0, LATTICE.prefixes.index(b"x")] / 1e6)
    assert LATTICE.log_likelihoods(
        to_string_array(["x" * 2000]), MODELS[:1] / 1e6
    ) == pytest.approx(2000 * log_prob_x)


def test_expected_counts_average_over_all_segmentations():
    expected = np.zeros(MODELS.shape[1])
    weights = np.arange(1, len(WORDS) + 1)
    for word, weight in zip(WORDS, weights, strict=True):
        segmentations = list(iter_segmentations(word.encode()))
        for segmentation in segmentations:
            np.add.at(
                expected,
                segmentation,
                weight
                * MODELS[0, segmentation].prod()
                / sum(MODELS[0, other].prod() for other in segmentations),
            )
    assert LATTICE.expected_counts(
        to_string_array(WORDS), weights, MODELS[0]
    ) == pytest.approx(expected)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rng = random.Random(1)
    mostly_greek = f"{generate_text(rng, 300)} {generate_text(rng, 900, 'ΑΒΓΔΕΖ')}"
    rows = identify_languages(
        create_docs_df(spark, [*make_edge_case_docs(), (99, mostly_greek)]), model
    ).collect()

    assert len(rows) == len(make_edge_case_docs()) + 1
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {1, 2, 3, 7, None}
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in rows
    )
    assert {row.doc_id: row.lang_pred for row in rows if row.doc_id in (8, 10, 99)} == {
        8: "la",
        10: "la",
        99: "el",
    }


def test_drops_unidentified_rows_and_preserves_others(spark, model):
    docs_df = create_docs_df(
        spark, [(1, None), (2, "?!"), (3, "a stone"), (3, "a stone"), (None, "βγδ")]
    )
    assert collect_sorted_rows(
        drop_unidentified(docs_df, model)
    ) == collect_sorted_rows(docs_df.filter("doc_id IS NULL OR doc_id = 3"))
    assert drop_unidentified(create_docs_df(spark, []), model).collect() == []


def test_tied_prediction_uses_first_language_and_is_dropped(spark):
    tied_model = fit_language_model(
        create_df(spark, [("b", "same"), ("a", "same")], LABELLED_SCHEMA)
    )
    docs_df = create_docs_df(spark, [(1, "same")])
    assert collect_sorted_rows(identify_languages(docs_df, tied_model)) == [
        (1, "a", 0.5)
    ]
    assert drop_unidentified(docs_df, tied_model).collect() == []


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(create_docs_df(spark, [(1, "word")]), empty_model)
    ) == [(1, "und", 0)]


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    languages = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(corpus_dir, "documents")
    }
    held_out = (
        queries.language_predictions(spark, corpus_dir).filter("held_out").collect()
    )
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) > 0.97
