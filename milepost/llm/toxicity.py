"""Toxicity scoring with a CNN classifier and per-language decision thresholds.

``labels`` has ``doc_id`` and ``toxic`` columns. Rows with a null id or a label other than 0 or 1 are dropped.
Labels are deduplicated, and a document with both labels counts toward both classes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.batches import map_texts
from milepost.llm.sampling import sample_ids, sample_texts
from milepost.llm.text_cnn import TextCnn
from milepost.operators.joins import join_lookup

DEFAULT_THRESHOLD = 0.5
# Candidate thresholds are multiples of 1 / N_STEPS.
N_STEPS = 100


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 50_000,
    sample_bytes: int = 2**24,
) -> TextCnn:
    """Train on a sample of at most ``sample_rows`` documents and about ``sample_bytes`` of text per label.

    Texts are deduplicated, and training runs on the driver. If there are no toxic examples, every text scores
    below 0.5.
    """
    sampled_ids = sample_ids(_valid_labels(labels), "toxic", sample_rows)
    examples = join_lookup(
        docs.select("doc_id", "text"), sampled_ids, ["doc_id"], salt_by="text"
    )
    sample = sample_texts(examples, "toxic", sample_bytes).toArrow()
    sample = sample.sort_by([("text", "ascending"), ("toxic", "ascending")])
    model = TextCnn()
    model.fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``doc_id``, ``lang`` and a toxicity ``score`` from 0 to 1 that depends only on the text.

    All texts with no words, including nulls, get the same score.
    """
    return docs.select(
        "doc_id", "lang", map_texts(docs, model.predict, "double").alias("score")
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, *, min_toxic: int = 20
) -> DataFrame:
    """Return each ``lang`` with the ``threshold`` that maximises F1 over all its labelled rows.

    Ties are broken by distance from 0.5, then by the lower threshold. Null languages and languages with fewer than
    ``min_toxic`` toxic rows are omitted.
    """
    score_bin = F.least(F.floor(F.col("score") * N_STEPS), F.lit(N_STEPS - 1)).alias(
        "step"
    )
    labelled = (
        scores.dropna(subset="lang")
        .select("doc_id", "lang", score_bin)
        .join(_valid_labels(labels).distinct(), "doc_id")
    )
    histogram = labelled.groupBy("lang", "step").agg(
        F.count("*").alias("n_rows"), F.sum("toxic").alias("n_toxic")
    )
    candidates = (
        histogram.withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(N_STEPS - 1))))
        .groupBy("lang", "cut")
        .agg(
            F.sum("n_toxic").alias("n_toxic"),
            F.expr("sum(if(step >= cut, n_toxic, 0))").alias("n_caught"),
            F.expr("sum(if(step >= cut, n_rows, 0))").alias("n_flagged"),
        )
    )
    threshold = F.col("cut") / N_STEPS
    f1 = F.expr("try_divide(2 * n_caught, n_flagged + n_toxic)")
    best_threshold = F.min_by(
        threshold,
        F.struct(-f1, F.abs(F.col("cut") - DEFAULT_THRESHOLD * N_STEPS), "cut"),
    )
    return (
        candidates.filter(F.col("n_toxic") >= min_toxic)
        .groupBy("lang")
        .agg(best_threshold.alias("threshold"))
    )


def flag_toxic(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Apply per-language thresholds and return ``doc_id``, ``score``, ``threshold`` and ``flagged``.

    Scores at or above the threshold are flagged. Null or unlisted languages use the default threshold of 0.5.
    """
    joined = join_lookup(
        scores.select("doc_id", "lang", "score"),
        thresholds,
        ["lang"],
        "left",
        salt_by="doc_id",
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return joined.select(
        "doc_id",
        "score",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("flagged"),
    )


def _valid_labels(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", F.col("toxic").try_cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
