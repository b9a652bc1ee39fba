"""Queries that run each corpus operator on all documents in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.decontamination import find_contamination
from milepost.llm.jaccard_join import find_near_duplicate_groups
from milepost.llm.language_id import fit_language_model, identify_languages
from milepost.llm.license_scan import scan_licenses
from milepost.llm.line_dedup import dedup_lines
from milepost.llm.lm_scoring import fit_corpus_model, score_documents
from milepost.llm.packing import explode_pieces, pack_documents
from milepost.llm.quality import fit_log_ratios, score_quality
from milepost.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from milepost.llm.tables import load_corpus_table
from milepost.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity,
    flag_toxic,
    score_toxicity,
)
from milepost.operators.joins import join_lookup
from milepost.sources.scratch import materialize


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    return explode_pieces(
        pack_documents(_load_documents(spark, data_dir), window=1024)
    ).drop("token_ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter flags per document, using those labelled high quality as the trusted set."""
    docs = _load_documents(spark, data_dir)
    trusted_ids = (
        load_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    trusted = join_lookup(
        docs.select("doc_id", "text"), trusted_ids, ["doc_id"], "semi", salt_by="text"
    )
    return score_quality(docs, fit_log_ratios(docs, trusted))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on six sevenths of the corpus."""
    docs = _load_documents(spark, data_dir)
    held_out = _holdout_flag(2, of=7)
    model = fit_corpus_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    scores = score_documents(docs, model)
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return find_near_duplicate_groups(
        _load_documents(spark, data_dir), width=3, threshold=0.9
    ).drop("copy_of")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    findings = find_contamination(
        _load_documents(spark, data_dir),
        load_corpus_table(spark, data_dir, "benchmark"),
    )
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return findings.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their spans."""
    return scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id",
        F.size("matches").cast("bigint").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("coverage"),
        _format_spans(F.col("matches"), "license").alias("spans"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of those that match a known pattern."""
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    return scan_secrets(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(filter_spans(*kinds), "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity with a model trained on four fifths of the labels, and flag it using per-language thresholds."""
    docs = _load_documents(spark, data_dir)
    held_out = _holdout_flag(0, of=5)
    labels = load_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scores = materialize(score_toxicity(docs, fit_toxicity(docs, labels)))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    flags = flag_toxic(scores, calibrate_thresholds(scores, labels))
    return flags.select("doc_id", held_out, "score", predicted, "threshold", "flagged")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = _load_documents(spark, data_dir)
    held_out = _holdout_flag(1, of=3)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line in the corpus."""
    return dedup_lines(_load_documents(spark, data_dir))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus_table(spark, data_dir, "documents")


def _holdout_flag(remainder: int, *, of: int) -> Column:
    """Build a ``held_out`` flag from the id's CRC32, so any engine can reproduce it. Null ids are not held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of)
        .eqNullSafe(remainder)
        .alias("held_out")
    )


def _format_spans(spans: Column, label: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span[label], span["start"], span["end"]),
        ),
        ",",
    )
