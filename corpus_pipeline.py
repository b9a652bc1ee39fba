"""From a raw corpus to packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, and an empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.decontamination import drop_contaminated
from milepost.llm.jaccard_join import drop_near_duplicates
from milepost.llm.language_id import drop_unidentified, fit_language_model
from milepost.llm.line_dedup import drop_duplicate_lines
from milepost.llm.packing import explode_pieces, pack_documents
from milepost.llm.tables import load_corpus_table
from milepost.session import build_session
from milepost.sources.scratch import new_scratch_path, scratch_tables


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not clearly match any language in the ``lang`` column.

    Rows with a null ``lang`` are classified by their text like any other. If every ``lang`` is null, all are dropped.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence; drop documents that lose all their words; update ``n_chars``.

    Null and blank texts pass through, and rows with the same id and text get the same result.
    """
    deduped = drop_duplicate_lines(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in deduped.columns
        else deduped
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    Null and blank texts match nothing and pass through. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and blank texts pass through, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece with its document, position and token ids.

    Every row is packed; a null or empty text contributes only the end token.
    """
    return explode_pieces(pack_documents(docs, window=1024))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and write to ``output_path``, or to shared scratch space by default.

    Each stage's result is written to Parquet and read back, so losing an executor does not recompute finished stages.
    """
    output_path = output_path or new_scratch_path(spark, "packed_corpus")
    docs = load_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, pack_stage) = STAGES
    with scratch_tables(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        pack_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output)
