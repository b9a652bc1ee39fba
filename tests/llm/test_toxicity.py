import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from milepost.llm import queries, text_cnn
from milepost.llm.sampling import sample_ids, sample_texts
from milepost.llm.text_cnn import TextCnn
from milepost.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity,
    flag_toxic,
    score_toxicity,
)
from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    read_rows,
    to_string_array,
)
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insult for the tests. The same words are non-toxic in any other order.
INSULT, HARMLESS = "muddy pug", "pug muddy"


def generate_examples(seed: int, count: int) -> tuple[pa.Array, np.ndarray]:
    rng = random.Random(seed)
    labels = np.arange(count) % 2
    return (
        to_string_array(
            f"{generate_text(rng, 6)} {INSULT if label else HARMLESS} {generate_text(rng, 6)}"
            for label in labels
        ),
        labels,
    )


@pytest.fixture(scope="module")
def model() -> TextCnn:
    classifier = TextCnn()
    classifier.fit(*generate_examples(0, 1000))
    return classifier


def test_wide_filters_learn_word_order(model):
    texts, labels = generate_examples(1, 200)
    assert ((model.predict(texts).to_numpy() >= 0.5) == labels).mean() > 0.95


def test_long_text_is_fully_scored_in_overlapping_chunks(model, monkeypatch):
    texts = to_string_array(
        f"{'zzz ' * n_words}{INSULT}" for n_words in (7, 8, 9, 10, 5000)
    )
    baseline_scores = model.predict(texts).to_pylist()
    monkeypatch.setattr(text_cnn, "WORDS_PER_PRODUCT", 10)
    assert model.predict(texts).to_pylist() == pytest.approx(baseline_scores, rel=1e-4)
    assert min(baseline_scores) > 0.5


def test_calibration_selects_best_f1_threshold_per_language(spark):
    examples = [
        (105, "low", 0),
        (305, "low", 1),
        (705, "high", 0),
        (1000, "high", 1),
        (100, "even", 0),
        (900, "even", 1),
    ]
    examples = 2 * [*examples, (900, "even", None), (200, None, 1), (200, "few", 7)] + [
        (200, "few", 1)
    ]
    examples = create_df(
        spark,
        ((doc_id, *row) for doc_id, row in enumerate(examples)),
        "doc_id bigint, score int, lang string, toxic int",
    )
    thresholds_df = calibrate_thresholds(
        examples.withColumn("score", F.col("score") / 1000),
        examples.union(examples),
        min_toxic=2,
    )
    assert collect_sorted_rows(thresholds_df) == [
        ("even", 0.5),
        ("high", 0.71),
        ("low", 0.3),
    ]


def test_edge_case_documents_are_scored_and_flagged_by_language_threshold(spark, model):
    docs_df = create_docs_df(spark, make_edge_case_docs()).withColumn(
        "lang", F.when(F.col("doc_id") == 4, "strict")
    )
    rows = flag_toxic(
        score_toxicity(docs_df, model),
        spark.sql("SELECT 'strict' AS lang, 0D AS threshold"),
    ).collect()

    assert len(rows) == len(make_edge_case_docs()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (1, 2, 3)}) == 1
    assert all(row.flagged == (row.doc_id == 4 or row.score >= 0.5) for row in rows)


@pytest.mark.parametrize(
    "labels", [[], [(4, None), (None, 1)], [(1, 0), (5, 0), (10, 0)]]
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    classifier = fit_toxicity(
        create_docs_df(spark, make_edge_case_docs()),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    assert (
        classifier.predict(to_string_array(["", "a b", INSULT])).to_numpy().max() < 0.5
    )


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    rows = [("big", f"{i:099}") for i in range(2000)]
    rows += [("one", "x" * 9000)] * 3 + [(None, "a"), ("null", None)]
    labelled_df = create_df(spark, rows, "label string, text string")
    sample = collect_sorted_rows(sample_texts(labelled_df, "label", 5000))
    assert [label for label, _ in sample] == ["big"] * 50 + ["null", "one"]
    assert (
        collect_sorted_rows(sample_texts(labelled_df.repartition(5), "label", 5000))
        == sample
    )
    assert (
        sample_ids(
            spark.range(900).selectExpr("id AS doc_id", "id < 7 AS label"), "label", 100
        ).count()
        == 107
    )


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(
    spark, corpus_dir
):
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, corpus_dir).collect()
    }
    labels = [
        label
        for label in read_rows(corpus_dir, "labels")
        if scores[label["doc_id"]].held_out
    ]
    toxic_preds, clean_preds = (
        [scores[row["doc_id"]].predicted for row in labels if row["toxic"] == value]
        for value in (1, 0)
    )
    assert np.mean(toxic_preds) >= 0.75 and np.mean(clean_preds) <= 0.03
