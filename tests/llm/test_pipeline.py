import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from milepost.sources.scratch import materialize
from tests.llm.corpus import create_docs_df, make_edge_case_docs, generate_text
from tests.support import create_arrow_table

BENCHMARK_TEXT = generate_text(random.Random(9), 20)


@pytest.fixture
def data_dir(tmp_path) -> str:
    pq.write_table(
        create_arrow_table([(1, BENCHMARK_TEXT)], "item_id bigint, text string"),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def documents(spark, docs):
    lang = F.when(F.col("doc_id") != 6, "la")
    return create_docs_df(spark, docs).withColumns(
        {"lang": lang, "n_chars": F.length("text").cast("bigint")}
    )


def test_each_stage_drops_expected_documents(spark, data_dir):
    rng = random.Random(0)
    footer = generate_text(rng, 12)
    article = generate_text(rng, 300)
    other_article = generate_text(rng, 80)
    docs = [
        (1, f"{article}\n{footer}"),
        (2, "1234 5678"),
        (3, f"{footer}!\n{article}"),
        (4, f"{article} and one more thing"),
        (5, f"{generate_text(rng, 80)} {BENCHMARK_TEXT}"),
        (6, f"{other_article}\n{footer}"),
    ]
    docs_df = documents(spark, docs)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")

    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))

    assert doc_ids_by_stage == [[1, 3, 4, 5, 6], [1, 4, 5, 6], [1, 5, 6], [1, 6]]
    assert sorted(docs_df.collect()) == sorted(
        documents(spark, [docs[0], (6, other_article)]).collect()
    )
    assert {
        piece.doc_id for piece in corpus_pipeline.run(spark, data_dir).collect()
    } == {1, 6}


@pytest.mark.parametrize(
    ("name", "n_dropped"),
    [
        ("language_id", 5),
        ("line_dedup", 1),
        ("jaccard_join", 2),
        ("decontamination", 0),
    ],
)
def test_filter_stage_handles_edge_case_docs(spark, data_dir, name, n_dropped):
    docs_df = documents(spark, make_edge_case_docs())
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    assert len(filtered_df.collect()) == len(make_edge_case_docs()) - n_dropped


def test_empty_corpus_returns_no_rows(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
