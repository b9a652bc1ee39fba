import math
import random
from collections import Counter

import numpy as np
import pytest

from milepost.llm import lm_scoring, queries
from milepost.llm.lm_scoring import fit_corpus_model, score_documents
from milepost.llm.log_bilinear import LogBilinear, ModelShape
from tests.llm.corpus import (
    ascii_lower,
    create_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    to_string_array,
    split_words,
)
from tests.support import collect_sorted_rows

SMALL_SHAPE = ModelShape(n_classes=4, class_size=8, n_dimensions=8, n_context=2)


def tokenize(text: str | None) -> list[str | None]:
    return [*split_words(ascii_lower(text)), None]


def make_random_network() -> LogBilinear:
    rng = np.random.default_rng(1)
    network = LogBilinear(SMALL_SHAPE, rng.dirichlet(np.ones(SMALL_SHAPE.n_units)))
    network.parameters = rng.normal(0, 0.5, network.parameters.shape)
    return network


def test_probabilities_sum_to_one_for_any_context():
    units = np.arange(SMALL_SHAPE.n_units)
    for context in ([3, 30], [SMALL_SHAPE.n_rows - 1] * 2):
        probabilities = np.exp(
            make_random_network().log_probabilities(
                np.tile(context, (len(units), 1)), units
            )
        )
        assert probabilities.sum() == pytest.approx(1)


def test_gradient_matches_finite_differences_of_noise_contrastive_loss():
    network = make_random_network()
    units = np.array([3, 9, 3, 31, 0])
    contexts = network.contexts(units, np.array([0, 3, 5]))
    noise_units = np.array([3, 5, 5])
    noise_classes = np.array([1, 2])

    def compute_loss(parameters: np.ndarray) -> float:
        embeddings, biases, context_weights = np.split(
            parameters, [SMALL_SHAPE.n_rows * 8, SMALL_SHAPE.n_rows * 9]
        )
        embeddings = embeddings.reshape(-1, 8)
        scores = (
            embeddings[contexts].reshape(5, -1)
            @ context_weights.reshape(-1, 8)
            @ embeddings.T
            + biases
        )
        target_noise_pairs = (
            (units, noise_units),
            (32 + units // 8, 32 + noise_classes),
        )
        return sum(
            np.logaddexp(0, np.log(len(noise)) - scores[np.arange(5), targets]).sum()
            + np.logaddexp(0, scores[:, noise] - np.log(len(noise))).sum()
            for targets, noise in target_noise_pairs
        )

    perturbations = 1e-6 * np.eye(len(network.parameters))
    numerical_gradient = [
        (
            compute_loss(network.parameters + delta)
            - compute_loss(network.parameters - delta)
        )
        / 2e-6
        for delta in perturbations
    ]
    assert network.gradient(
        contexts, units, noise_units[None], noise_classes[None]
    ) == pytest.approx(numerical_gradient, abs=1e-5)


def test_token_counts_are_exact_and_unit_totals_match_smoothed_counts(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "N_LISTED", 40)
    docs = [
        *make_edge_case_docs(),
        (50, f"unseen {generate_text(random.Random(3), 200)}"),
    ]
    counts = Counter(
        token for _, text in make_edge_case_docs() for token in tokenize(text)
    )
    model = fit_corpus_model(
        create_docs_df(spark, make_edge_case_docs()), SMALL_SHAPE, n_stages=2
    )

    def compute_expected(text: str | None) -> tuple:
        train_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in train_counts
        )
        return len(train_counts), np.count_nonzero(train_counts), score

    actual = collect_sorted_rows(score_documents(create_docs_df(spark, docs), model))
    for row, expected in zip(
        actual,
        sort_rows((doc_id, *compute_expected(text)) for doc_id, text in docs),
        strict=True,
    ):
        assert (
            row[:3] == expected[:3]
            and row[3] == pytest.approx(expected[3])
            and -math.inf < row[4] < 0
        )

    units, _ = model.lexicon.look_up(
        to_string_array(token or lm_scoring.END_TOKEN for token in counts)
    )
    assert (
        np.bincount(units, np.array(list(counts.values())) + 1) + (np.arange(32) >= 24)
        == model.unit_totals
    ).all()


def test_merged_replicas_learn_word_order_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "REPLICAS_PER_MERGE", 2)
    rng = random.Random(0)
    phrases = ["red apple falls", "blue river runs", "old clock ticks"]
    train_df = create_docs_df(
        spark,
        [(doc_id, " ".join(rng.choices(phrases, k=300))) for doc_id in range(400)],
    )
    model, repartitioned_model = (
        fit_corpus_model(
            train_df.repartition(n), SMALL_SHAPE, n_stages=2, tokens_per_task=70_000
        )
        for n in (1, 5)
    )

    eval_df = create_docs_df(
        spark,
        enumerate(
            ["red apple falls old clock ticks", "falls apple red ticks clock old"]
        ),
    )
    fluent, scrambled = sorted(score_documents(eval_df, model).collect())
    assert fluent.base_score == pytest.approx(scrambled.base_score)
    assert fluent.score - 2 > fluent.base_score > scrambled.score
    assert (model.network.parameters == repartitioned_model.network.parameters).all()


def test_model_fit_on_empty_input_can_score_documents(spark):
    model = fit_corpus_model(create_docs_df(spark, []), SMALL_SHAPE)
    (row,) = score_documents(create_docs_df(spark, [(1, "two words")]), model).collect()
    assert row[:4] == (1, 3, 0, 0) and row.score == pytest.approx(
        -3 * math.log10(32), rel=0.05
    )
    assert score_documents(create_docs_df(spark, []), model).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, corpus_dir):
    scores = queries.language_model_scores(spark, corpus_dir).toPandas()
    held_out = scores[scores.held_out]
    assert (
        held_out.score.sum()
        > held_out.base_score.sum() + 0.05 * held_out.n_tokens.sum()
    )
    assert (scores.train_tokens == scores[~scores.held_out].n_known.sum()).all()
