import random
import re

import pytest
from pyspark.sql import functions as F

from milepost.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.corpus import (
    Doc,
    ascii_lower,
    create_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_normalized_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def search(text: str | None, benchmark_items: list[Doc]) -> tuple:
    ngram_index = {}
    for item_id, item_text in benchmark_items:
        words = split_normalized_words(item_text)
        for i in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[i : i + 10], set()).add(item_id)
    words = split_normalized_words(text)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, ngram_index)):
        for i in range(len(words) - length + 1):
            if ids := ngram_index.get(words[i : i + length]):
                matched_positions = matched_positions | set(range(i, i + length))
                matched_ids = matched_ids | ids
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        sorted(matched_positions),
    )


@pytest.mark.parametrize("short_lengths", [(), (1, 2, 4, 5, 6, 9)])
def test_findings_match_brute_force_ngram_search(spark, either_join, short_lengths):
    rng = random.Random(2)
    texts = [generate_text(rng, length) for length in (*short_lengths, 10, 11, 40)]
    texts += ["la " * 14, "Tick tock " * 8, "É b c d e f g h i j"]
    items = [
        *enumerate(texts),
        (90, texts[-4]),
        (90, texts[-4]),
        (None, generate_text(rng, 12)),
        (91, None),
        (92, "?!"),
    ]
    passages = [text.split() for _, text in items if text]

    def sample_excerpt() -> str:
        words = rng.choice(passages)
        start = rng.choice([0, 0, rng.randrange(len(words))])
        return rng.choice([" ", ",\n", "_"]).join(
            words[start : start + rng.choice([9, 10, 11, 25])]
        )

    doc_texts = [
        " ".join(
            rng.choice(
                [sample_excerpt(), sample_excerpt().upper(), generate_text(rng, 4)]
            )
            for _ in range(3)
        )
        for _ in range(150)
    ]
    docs = [
        *make_edge_case_docs(),
        *enumerate(doc_texts, 100),
        (100, doc_texts[0]),
        (None, texts[-4]),
    ]

    findings = find_contamination(
        create_docs_df(spark, docs), create_df(spark, items, BENCHMARK_SCHEMA)
    ).collect()

    assert sort_rows(
        (*row[:4], [i for span in row.spans for i in range(*span)]) for row in findings
    ) == sort_rows((doc_id, *search(text, items)) for doc_id, text in docs)


def test_winnowing_keeps_about_two_in_seven_fingerprints(spark):
    words_df = spark.range(1).select(
        F.split(F.lit(generate_text(random.Random(0), 3000)), " ").alias("words")
    )
    positions = words_df.select(winnow(F.col("words"), 10, 5)["position"]).first()[0]
    assert len(positions) == pytest.approx(3000 * 2 / 7, rel=0.1)
    assert (
        max(
            next_pos - pos
            for pos, next_pos in zip(positions, positions[1:], strict=False)
        )
        <= 6
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = create_docs_df(spark, make_edge_case_docs())
    assert collect_sorted_rows(
        drop_contaminated(
            docs_df, create_df(spark, [(1, "two, words")], BENCHMARK_SCHEMA)
        )
    ) == collect_sorted_rows(docs_df.filter("doc_id IS DISTINCT FROM 5"))


def test_empty_inputs_report_no_contamination(spark):
    findings_df = find_contamination(
        create_docs_df(spark, [(1, "a b")]), create_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(findings_df) == [(1, 2, 0, [], [])]
    assert (
        find_contamination(
            create_docs_df(spark, []), create_df(spark, [(1, "a b")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
