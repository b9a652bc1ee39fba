import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from milepost.llm import queries
from milepost.llm.quality import fit_log_ratios, ngram_buckets, score_quality
from tests.llm.corpus import (
    create_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import collect_sorted_rows


def measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def test_quality_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    half_repeated = " ".join([generate_text(rng, 15)] * 2 + [generate_text(rng, 30)])
    texts = [
        half_repeated,
        half_repeated.rpartition(" ")[0],
        generate_text(rng, 49),
        generate_text(rng, 50),
        "a b c " * 20_000,
    ]
    texts += [
        "".join(
            rng.choices(["a ", "b ", "A\n", "\n", "<|>", "\r"], k=rng.randrange(90))
        )
        for _ in range(150)
    ]
    docs = [*make_edge_case_docs(), *enumerate(texts, 100)]

    scored_df = score_quality(create_docs_df(spark, docs), [0.0]).drop("log_ratio")

    assert collect_sorted_rows(scored_df) == sort_rows(
        (doc_id, *measures(text)) for doc_id, text in docs
    )


def test_score_is_mean_log_ratio_of_trusted_and_raw_multinomials(spark):
    docs_df = create_docs_df(spark, enumerate(["a b, a", "a b!! c", "x $$$", ""]))
    buckets_by_doc = dict(
        docs_df.select("doc_id", ngram_buckets(F.col("text"), 50)).collect()
    )
    raw_counts = Counter(sum(buckets_by_doc.values(), []))
    trusted_counts = Counter(buckets_by_doc[0])
    assert len(buckets_by_doc[0]) == 8

    def compute_log_ratio(bucket: int) -> float:
        raw_prob = (raw_counts[bucket] + 1) / (raw_counts.total() + 50)
        return math.log(
            (trusted_counts[bucket] + 5 * raw_prob)
            / (trusted_counts.total() + 5)
            / raw_prob
        )

    weights = fit_log_ratios(
        docs_df, docs_df.filter("doc_id = 0"), n_buckets=50, prior=0.1
    )
    expected = {
        doc_id: sum(map(compute_log_ratio, buckets)) / max(len(buckets), 1)
        for doc_id, buckets in buckets_by_doc.items()
    }
    assert dict(
        score_quality(docs_df, weights).select("doc_id", "log_ratio").collect()
    ) == pytest.approx(expected)


def test_score_threshold_is_inclusive(spark):
    docs_df = create_docs_df(spark, [(1, generate_text(random.Random(0), 64))])
    assert [
        score_quality(docs_df, [-0.25], min_log_ratio=threshold).first().kept
        for threshold in (-0.25, -0.24)
    ] == [True, False]


def test_empty_inputs_return_zero_weights_and_no_rows(spark):
    empty_df = create_docs_df(spark, [])
    assert fit_log_ratios(empty_df, empty_df, n_buckets=4) == [0] * 4
    assert (
        fit_log_ratios(
            create_docs_df(spark, make_edge_case_docs()), empty_df, n_buckets=4
        )
        == [0] * 4
    )
    assert score_quality(empty_df, [0.0]).collect() == []


def test_keeps_high_quality_docs_and_rejects_low_quality_docs(spark, corpus_dir):
    results_by_doc = {
        row.doc_id: row for row in queries.quality_verdicts(spark, corpus_dir).collect()
    }
    labels = {row["doc_id"]: row["quality"] for row in read_rows(corpus_dir, "labels")}
    texts = {row["doc_id"]: row["text"] for row in read_rows(corpus_dir, "documents")}
    unlabelled_prose_kept = [
        row.kept
        for doc_id, row in results_by_doc.items()
        if doc_id not in labels
        and not row.base_failed
        and not row.n_symbols
        and "!!" not in texts[doc_id]
    ]
    low_quality_kept = [
        results_by_doc[doc_id].kept
        for doc_id, quality in labels.items()
        if quality == 0
    ]
    assert sum(unlabelled_prose_kept) >= 0.99 * len(unlabelled_prose_kept) > 0
    assert sum(low_quality_kept) <= 0.05 * len(low_quality_kept)
