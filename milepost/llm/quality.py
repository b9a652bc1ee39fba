"""Quality filtering with heuristic rules and a score of similarity to trusted text relative to the raw corpus.

The score is the log importance weight from Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023), averaged over n-grams. Only native Spark expressions are used: texts are scored row by row, and
only one count per hash bucket and task is shuffled.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.expressions import WORD, find_all, indices, let, text_or_empty, total

SYMBOL = r"[#*$%&|<>]"
# Punctuation runs count as tokens and case is preserved, since both help distinguish junk from prose.
TOKEN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
REPEAT_WINDOW = 3


def score_quality(
    docs: DataFrame,
    weights: Sequence[float],
    *,
    min_log_ratio: float = -0.2,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Compute quality metrics and filter flags per document, using ``weights`` from :func:`fit_log_ratios`.

    Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` and ``n_symbols``: counts of words (split on ASCII whitespace), characters in those
      words, and typical markup characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by three-word windows that occur more than once;
    - ``base_failed``: true if there are too few words or too many repeated words, including null and empty texts;
    - ``log_ratio``: the mean weight of the text's n-grams, or 0 if it has none;
    - ``kept``: true if the rules pass and ``log_ratio >= min_log_ratio``.
    """
    text = text_or_empty()
    metrics_df = docs.select(
        "doc_id",
        let(find_all(text), lambda words: _compute_metrics(text, words)).alias(
            "measures"
        ),
        _mean_weight(text, weights).alias("log_ratio"),
    ).select("doc_id", "measures.*", "log_ratio")
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    is_kept = ~failed & (F.col("log_ratio") >= min_log_ratio)
    return metrics_df.select(
        *metrics_df.columns[:-1],
        failed.alias("base_failed"),
        is_kept.alias("kept"),
        "log_ratio",
    )


def fit_log_ratios(
    raw: DataFrame, trusted: DataFrame, *, n_buckets: int = 10_000, prior: float = 4.0
) -> list[float]:
    """Return the log ratio of ``trusted`` to ``raw`` relative frequency for each unigram and bigram hash bucket.

    All texts in both tables are counted. Trusted counts are smoothed with an average of ``prior`` pseudocounts per
    bucket, following the raw distribution, so sparse data gives weights near 0 and no trusted text gives exactly 0.
    """
    raw_counts = _bucket_counts(raw, n_buckets)
    trusted_counts = _bucket_counts(trusted, n_buckets)
    n_raw = sum(raw_counts) + n_buckets
    n_trusted = sum(trusted_counts)
    n_prior = prior * n_buckets
    return [
        math.log(
            (trusted_count * n_raw / (raw_count + 1) + n_prior) / (n_trusted + n_prior)
        )
        for raw_count, trusted_count in zip(raw_counts, trusted_counts, strict=True)
    ]


def ngram_buckets(text: Column, n_buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram in the text."""

    def hash_ngrams(tokens: Column) -> Column:
        def hash_bigram(token: Column, i: Column) -> Column:
            return F.pmod(
                F.xxhash64(F.coalesce(F.get(tokens, i - 1), F.lit("")), token),
                n_buckets,
            )

        unigrams = F.transform(
            tokens, lambda token: F.pmod(F.xxhash64(token), n_buckets)
        )
        return F.concat(unigrams, F.transform(tokens, hash_bigram))

    return let(find_all(text, TOKEN), hash_ngrams)


def _bucket_counts(docs: DataFrame, n_buckets: int) -> list[int]:
    buckets = docs.select(
        F.explode(ngram_buckets(text_or_empty(), n_buckets)).alias("bucket")
    )
    counts = dict(buckets.groupBy("bucket").count().collect())
    return [counts.get(bucket, 0) for bucket in range(n_buckets)]


def _mean_weight(text: Column, weights: Sequence[float]) -> Column:
    # A single constant-folded JSON string is much faster to plan than thousands of literals.
    lookup = F.from_json(F.lit(json.dumps(list(weights))), "array<double>")

    def mean(buckets: Column) -> Column:
        weight_sum = F.aggregate(
            buckets,
            F.lit(0.0),
            lambda acc, bucket: acc + F.get(lookup, bucket.cast("int")),
        )
        return weight_sum / F.greatest(F.size(buckets), F.lit(1))

    return let(ngram_buckets(text, len(weights)), mean)


def _compute_metrics(text: Column, words: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": let(
            lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(
        *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Sorting by hash makes duplicates adjacent in O(n log n) time."""

    def hash_window(start: Column) -> Column:
        content_hash = F.xxhash64(
            *(F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return F.struct(content_hash.alias("content"), start.alias("start"))

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["content"].isin(
                F.get(windows, i - 1)["content"], F.get(windows, i + 1)["content"]
            )

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        n_new = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return total(n_new)

    windows = F.sort_array(
        F.transform(indices(F.size(words) - REPEAT_WINDOW + 1), hash_window)
    )
    return let(let(windows, find_duplicate_starts), count_covered_words)
