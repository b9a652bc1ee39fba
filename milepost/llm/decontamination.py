"""Detect benchmark contamination in training documents using winnowing.

In each window of consecutive k-grams, only the minimum hash is kept as a fingerprint (Schleimer et al.,
"Winnowing: Local Algorithms for Document Fingerprinting", 2003). Identical windows select the same k-gram, so
joining on fingerprints has no false negatives. Each hit is then extended to the full window and compared exactly.
All logic uses native Spark expressions, and only texts with a hit are tokenized a second time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.expressions import (
    ascii_lower,
    digest,
    find_all,
    indices,
    let,
    slice_array,
    text_or_empty,
    total,
)
from milepost.operators.joins import join_broadcast_or_salted, join_lookup, join_salted
from milepost.sources.scratch import materialize

# Words consist of letters, digits and non-ASCII characters; matching ignores case, punctuation and spacing. Separators
# are listed individually because Java matches such a character class several times faster than a few ranges.
WORD = "[^{}]+".format(
    "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
POSITION_BITS = 31


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find each document's overlap with ``benchmark`` (``item_id``, ``text``).

    Every sequence of ``window`` consecutive words in an item is searched for. Shorter items must match in full, and
    items with no words are ignored. ``gram`` is the number of words per fingerprint and does not affect the result.

    The output has ``doc_id``, ``n_words``, ``spans`` (matched word ranges, with ``start`` and exclusive ``end``),
    ``n_hit`` (the number of matched words) and ``item_ids`` (sorted, distinct ids of the matched items). An item
    with a null id counts towards the matched words but is omitted from ``item_ids``. A null text has no words.
    """
    word_counts = _with_text_key(docs).select(
        "doc_id", "text_key", F.regexp_count("text", F.lit(WORD)).alias("n_words")
    )
    matches = (
        _find_occurrences(docs, benchmark, window, gram)
        .groupBy("text_key")
        .agg(
            F.collect_set("place").alias("places"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    matches = matches.select(
        "text_key", "item_ids", _merge_spans(F.col("places")).alias("spans")
    )
    spans = F.coalesce("spans", F.array())
    return join_salted(
        word_counts, matches, ["text_key"], "left", salt_by="doc_id"
    ).select(
        "doc_id",
        F.col("n_words").cast("bigint"),
        total(F.transform(spans, lambda span: span["end"] - span["start"])).alias(
            "n_hit"
        ),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        spans.alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_contamination` finds no match."""
    contaminated_keys = (
        _find_occurrences(docs, benchmark, window, gram).select("text_key").distinct()
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), "doc_id", digest(text_or_empty()).alias("text_key")
    )
    return join_lookup(
        keyed_docs, contaminated_keys, ["text_key"], "left_anti", salt_by="doc_id"
    ).select("row.*")


def winnow(words: Column, window: int, gram: int) -> Column:
    """Return the ``position`` and ``fingerprint`` of the minimum-hash k-gram in every ``window`` consecutive words.

    Ties are broken by taking the leftmost k-gram.
    """
    gram = min(gram, window)
    grams_per_window = window - gram + 1

    def hash_at(start: Column) -> Column:
        return F.xxhash64(*(F.get(words, start + offset) for offset in range(gram)))

    def sort_key_at(start: Column) -> Column:
        return F.shiftleft(hash_at(start), POSITION_BITS).bitwiseOR(start)

    def select_positions(sort_keys: Column) -> Column:
        def window_argmin(start: Column) -> Column:
            min_key = F.least(
                *(
                    F.get(sort_keys, start + offset)
                    for offset in range(grams_per_window)
                )
            )
            return min_key.bitwiseAND(2**POSITION_BITS - 1).cast("int")

        return F.array_distinct(
            F.transform(
                indices(F.size(sort_keys) - grams_per_window + 1), window_argmin
            )
        )

    starts = indices(F.size(words) - gram + 1)
    positions = (
        let(F.transform(starts, sort_key_at), select_positions)
        if grams_per_window > 1
        else starts
    )
    return F.transform(
        positions,
        lambda pos: F.struct(pos.alias("position"), hash_at(pos).alias("fingerprint")),
    )


def _with_text_key(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        digest(text_or_empty()).alias("text_key"),
        text_or_empty().alias("text"),
    )


def _words() -> Column:
    return find_all(ascii_lower(text_or_empty()), WORD)


def _content_digest(words: Column) -> Column:
    return digest(F.concat_ws(" ", words)).alias("content")


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return ``text_key``, ``place`` (``start`` and ``length`` in words) and ``item_id`` for each matched window."""
    if window < 1 or gram < 1:
        raise ValueError("windows and fingerprints hold at least one word")
    windows = materialize(_benchmark_windows(benchmark, window, gram))
    hits = materialize(_fingerprint_hits(docs, windows, window, gram))
    candidate_spans = hits.groupBy("text_key").agg(
        F.collect_list("place").alias("places")
    )
    texts = join_broadcast_or_salted(
        _with_text_key(docs),
        hits.select("text_key"),
        hits.count(),
        ["text_key"],
        "semi",
        salt_by="doc_id",
    )

    def extract_passages(words: Column) -> Column:
        def hash_passage(span: Column) -> Column:
            return F.struct(
                span.alias("place"),
                _content_digest(slice_array(words, span["start"], span["length"])),
            )

        return F.transform(
            F.filter(
                "places", lambda span: span["start"] + span["length"] <= F.size(words)
            ),
            hash_passage,
        )

    candidates = (
        texts.select("text_key", "text")
        .dropDuplicates(["text_key"])
        .join(candidate_spans, "text_key")
    )
    passages = candidates.select("text_key", F.inline(let(_words(), extract_passages)))
    return join_lookup(
        passages,
        windows.select("content", "item_id").distinct(),
        ["content"],
        salt_by="text_key",
    )


def _benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return each benchmark window with a fingerprint from its first ``span`` words and that fingerprint's ``offset``.

    Items shorter than a window are not guaranteed a winnowed fingerprint, so their first k-gram is used instead.
    """

    def build_windows(words: Column) -> Column:
        n_windows = F.greatest(
            F.size(words) - window + 1, F.least(F.size(words), F.lit(1))
        )
        length = F.least(F.size(words), F.lit(window))
        return F.transform(
            indices(n_windows), lambda start: slice_array(words, start, length)
        )

    windows = benchmark.select(
        "item_id", F.explode(let(_words(), build_windows)).alias("words")
    )
    words, length = F.col("words"), F.size("words")
    # xxhash64 gives the same result for an array as for its elements passed as separate arguments.
    first_gram = F.struct(
        F.lit(0).alias("position"),
        F.xxhash64(F.slice(words, 1, gram)).alias("fingerprint"),
    )
    selected_gram = F.coalesce(F.get(winnow(words, window, gram), 0), first_gram)
    return windows.select(
        "item_id",
        _content_digest(words),
        length.alias("length"),
        F.when(length == window, window)
        .otherwise(F.least(length, F.lit(gram)))
        .alias("span"),
        selected_gram["position"].alias("offset"),
        selected_gram["fingerprint"].alias("fingerprint"),
    )


def _fingerprint_hits(
    docs: DataFrame, windows: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return ``text_key`` and ``place`` for each candidate window found by joining on fingerprints."""
    window_sizes = sorted(
        {window, *(row.span for row in windows.select("span").distinct().collect())}
    )
    fingerprints = let(
        _words(),
        lambda words: F.concat(*(winnow(words, size, gram) for size in window_sizes)),
    )
    doc_fingerprints = _with_text_key(docs).select("text_key", F.inline(fingerprints))
    benchmark_fingerprints = windows.select(
        "fingerprint", "offset", "length"
    ).distinct()
    hits = join_lookup(
        doc_fingerprints, benchmark_fingerprints, ["fingerprint"], salt_by="text_key"
    ).filter("position >= offset")
    span = F.struct((F.col("position") - F.col("offset")).alias("start"), "length")
    return hits.select("text_key", span.alias("place")).distinct()


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, disjoint ranges."""

    def to_ranges(positions: Column) -> Column:
        first_positions = F.filter(
            positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
        )
        last_positions = F.filter(
            positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
        )
        return F.zip_with(
            first_positions,
            last_positions,
            lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
        )

    word_positions = F.transform(
        spans,
        lambda span: F.sequence(span["start"], span["start"] + span["length"] - 1),
    )
    return let(F.sort_array(F.array_distinct(F.flatten(word_positions))), to_ranges)
