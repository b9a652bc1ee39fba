"""Line-level deduplication of a corpus, covering exact and near duplicates.

Near duplicates are found with a segment-partition edit distance join (see :mod:`milepost.llm.edit_distance`) over the
distinct lines. Everything is implemented with Spark expressions. Most lines are shuffled only as hashes: the text is
shuffled just for the few that share a segment with a different line.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm import edit_distance
from milepost.llm.expressions import WORD, digest, indices, let, text_or_empty
from milepost.operators.joins import join_broadcast_or_salted, join_lookup
from milepost.sources.scratch import Store, materialize, scratch_tables

NULL_ID_SENTINEL = 2**63 - 1
# A blocking key with more than CROWD lines is a hot key. At most MAX_CROWDS of the hottest are split into sub-keys.
CROWD, MAX_CROWDS = 64, 100_000
# Approximate comparisons per line and key in the first round, and the growth factor for each later round.
FIRST_WAVE, WAVE_GROWTH = 8, 32
# After this many failed comparisons under a key, a line is only compared with lines that share a character class key.
PATIENCE = 256
# Approximate number of lines per tile. Tiles spread the lines of one key across tasks.
TILE = 256


def dedup_lines(
    docs: DataFrame, *, max_edits: int = 2, min_near_chars: int = 30
) -> DataFrame:
    """Remove duplicate lines and report per-document counts.

    Returns ``doc_id``, the deduplicated ``text``, the original line count ``n_lines``, and the numbers of exact and
    near duplicates removed, ``n_exact`` and ``n_near``.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. A line is removed if it equals an
    earlier line, or if it is within ``max_edits`` of any earlier line (even a removed one) and both have at least
    ``min_near_chars`` characters. Blank lines are kept. A null text stays null and has no lines. Rows with the same
    id and text count as one document and get the same result; different texts with the same id are ordered by hash.
    """
    return _with_removals(docs, max_edits, min_near_chars).select(
        "doc_id",
        _remaining_text().alias("text"),
        F.coalesce(F.array_size(F.split("text", "\n")), F.lit(0))
        .cast("bigint")
        .alias("n_lines"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("n_exact", "n_near")),
    )


def drop_duplicate_lines(
    docs: DataFrame, *, max_edits: int = 2, min_near_chars: int = 30
) -> DataFrame:
    """Return ``docs`` with text deduplicated as in :func:`dedup_lines`, dropping documents that lose all words."""
    n_non_blank = F.size(F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)))
    rows = _with_removals(docs, max_edits, min_near_chars)
    retained = rows.filter(
        F.col("removed").isNull() | (F.size("removed") < n_non_blank)
    )
    return retained.select(
        F.col("row").withField("text", _remaining_text()).alias("row")
    ).select("row.*")


def _document_key() -> Column:
    return F.struct(
        F.coalesce("doc_id", F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64("text").alias("hash"),
    ).alias("doc")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its ``length``, ``content`` hash and corpus position ``place``."""
    texts = docs.select(_document_key(), text_or_empty().alias("text"))
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(F.col("line").rlike(WORD)).select(
        F.struct("doc", "line_no").alias("place"),
        digest(F.col("line")).alias("content"),
        F.length("line").alias("length"),
        "line",
    )


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(indices(F.size(lines)), "removed")
        return F.array_join(
            F.transform(remaining_indices, lambda line_no: lines[line_no]), "\n"
        )

    return F.when(F.col("removed").isNull(), F.col("text")).otherwise(
        let(F.split("text", "\n"), join_remaining_lines)
    )


def _with_removals(docs: DataFrame, max_edits: int, min_near_chars: int) -> DataFrame:
    """Join each input ``row`` to its ``removed`` line numbers and duplicate counts, all null if it has none."""
    if not 0 <= max_edits <= edit_distance.MAX_SUPPORTED_EDITS:
        raise ValueError(
            f"max_edits must lie between 0 and {edit_distance.MAX_SUPPORTED_EDITS}"
        )
    with scratch_tables(docs.sparkSession) as store:
        lines = _explode_lines(docs)
        keys = edit_distance.probe_keys(
            F.col("line"), F.col("length"), max_edits, longer_too=False
        )
        keys = F.when(F.col("length") >= min_near_chars, F.array(*keys))
        line_hashes = store(lines.select("place", "content", keys.alias("keys")))
        near_duplicates = _find_near_duplicates(
            store(_find_candidates(lines, line_hashes, max_edits)), max_edits, store
        )
        duplicates = (
            _find_exact_duplicates(line_hashes)
            .withColumn("is_near", F.lit(False))
            .union(near_duplicates.select("place", F.lit(True)))
        )
        duplicates = materialize(duplicates.select("place.*", "is_near"))
    removals = duplicates.groupBy("doc").agg(
        F.collect_list("line_no").alias("removed"),
        F.count_if(~F.col("is_near")).alias("n_exact"),
        F.count_if("is_near").alias("n_near"),
    )
    rows = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        F.col("text").cast("string"),
        _document_key(),
    )
    return join_broadcast_or_salted(
        rows, removals, duplicates.count(), ["doc"], "left", salt_by="doc_id"
    )


def _find_exact_duplicates(line_hashes: DataFrame) -> DataFrame:
    first_occurrences = line_hashes.groupBy("content").agg(
        F.min("place").alias("first"), F.count("*").alias("n_copies")
    )
    first_occurrences = first_occurrences.filter("n_copies > 1").drop("n_copies")
    occurrences = join_lookup(
        line_hashes.select("place", "content"),
        first_occurrences,
        ["content"],
        salt_by="place",
    )
    return occurrences.filter("place != first").select("place")


def _find_candidates(
    lines: DataFrame, line_hashes: DataFrame, max_edits: int
) -> DataFrame:
    """Return the first occurrence of each line that shares a blocking key with a different line.

    The shared key must be a segment key of at least one of the lines.
    """
    keys = line_hashes.select("content", F.posexplode("keys").alias("key_no", "key"))
    key_stats = keys.groupBy("key").agg(
        (F.min("content.low") != F.max("content.low")).alias("is_shared"),
        (F.min("key_no") <= max_edits).alias("is_segment"),
    )
    shared_keys = key_stats.filter("is_shared AND is_segment").select("key")
    candidate_hashes = (
        join_lookup(keys, shared_keys, ["key"], "semi", salt_by="content")
        .select("content")
        .distinct()
    )
    occurrences = join_lookup(
        lines, candidate_hashes, ["content"], "semi", salt_by="place"
    )
    first_occurrences = occurrences.groupBy("content").agg(
        F.min("place").alias("place"), F.first("line").alias("line")
    )
    sketch = edit_distance.bigram_sketch(F.col("line"))
    return first_occurrences.select(
        "place", "line", F.length("line").alias("length"), sketch.alias("sketch")
    )


def _find_near_duplicates(
    suspects: DataFrame, max_edits: int, store: Store
) -> DataFrame:
    """Return the ``place`` of each line that is within ``max_edits`` of an earlier line.

    Lines generated from a template with several fields can share a hot key without being near duplicates. Those still
    unmatched after the first rounds have their keys split by :func:`milepost.llm.edit_distance.class_keys`, which
    introduces no false negatives.
    """
    affix_lengths = materialize(_common_affix_lengths(suspects, max_edits))
    index = _explode_blocking_keys(
        suspects,
        affix_lengths,
        partial(edit_distance.segment_keys, max_edits=max_edits),
    )
    probes = _explode_blocking_keys(
        suspects, affix_lengths, partial(edit_distance.probe_keys, max_edits=max_edits)
    )
    verify = partial(_verified, suspects=suspects, max_edits=max_edits)
    search = _Search.build(index, probes, store)
    matched = search.settle(
        suspects.select("place").limit(0), verify, min(search.n_turns, PATIENCE)
    )
    if search.n_turns <= PATIENCE:
        return matched

    probes = store(
        search.probes.filter(F.col("size") > PATIENCE).join(
            matched, "place", "left_anti"
        )
    )
    index = store(
        search.index.join(probes.select("key").distinct(), "key", "semi").select(
            "key", "other.*"
        )
    )
    hot_key_lines = suspects.join(
        index.select("place").union(probes.select("place")), "place", "semi"
    )
    class_keys = store(
        hot_key_lines.select(
            "place", edit_distance.class_keys(F.col("line"), max_edits).alias("classes")
        )
    )
    sub_key = F.explode(
        F.transform("classes", lambda class_key: F.xxhash64("key", class_key))
    ).alias("key")
    index, probes = (
        side.join(class_keys, "place").select(sub_key, "place", "sketch")
        for side in (index, probes)
    )
    search = _Search.build(index, probes, store)
    return search.settle(matched, verify, search.n_turns)


@dataclass(frozen=True)
class _Search:
    """Matches probe lines against earlier lines indexed under the same blocking key."""

    store: Store
    # Columns: key, size (lines in the key's bucket), other (the indexed line) and turn (its hash slot in [0, size)).
    index: DataFrame
    # Columns: key, place, sketch and size. Only includes probes whose bucket contains an earlier line.
    probes: DataFrame
    n_turns: int

    @classmethod
    def build(cls, index: DataFrame, probes: DataFrame, store: Store) -> "_Search":
        """Build a search from index and probe DataFrames with columns ``key``, ``place`` and ``sketch``."""
        index = store(index)
        buckets = store(
            index.groupBy("key").agg(
                F.count("*").alias("size"), F.min("place").alias("first")
            )
        )
        probes = store(
            probes.join(buckets, "key").filter("first < place").drop("first")
        )
        slot = F.pmod(F.xxhash64("key", "place"), "size")
        indexed_line = F.struct("place", "sketch")
        index = store(
            index.join(buckets, "key").select(
                "key", "size", slot.alias("turn"), indexed_line.alias("other")
            )
        )
        return cls(store, index, probes, probes.agg(F.max("size")).first()[0] or 0)

    def settle(
        self, matched: DataFrame, verify: Callable[[DataFrame], DataFrame], n_slots: int
    ) -> DataFrame:
        """Search at least the first ``n_slots`` slots and return ``matched`` plus the newly matched line positions.

        One match is enough to mark a line as a duplicate, so comparisons run in rounds of increasing size and matched
        lines skip later rounds. This keeps the work linear in the size of a near-duplicate cluster. In a round with
        few tiles, the probes are salted and the index rows replicated, so that no task gets all probes of a hot key.
        """
        first_slot, last_slot = 0, FIRST_WAVE - 1
        while first_slot < n_slots:
            last_tile = F.floor(F.least(F.col("size") - 1, F.lit(last_slot)) / TILE)
            n_salts = F.ceil(F.col("size") / max(last_slot + 1, TILE))
            unmatched = self.probes.filter(F.col("size") > first_slot).join(
                matched, "place", "left_anti"
            )
            unmatched = unmatched.withColumn(
                "tile", F.explode(F.sequence(F.lit(first_slot // TILE), last_tile))
            )
            unmatched = unmatched.withColumn(
                "share", F.pmod(F.xxhash64("place"), n_salts)
            )
            indexed = self.index.filter(F.col("turn").between(first_slot, last_slot))
            indexed = indexed.withColumn("tile", F.floor(F.col("turn") / TILE))
            indexed = indexed.withColumn(
                "share", F.explode(F.sequence(F.lit(0), n_salts - 1))
            )
            matched = self.store(
                matched.union(
                    verify(
                        unmatched.join(indexed.hint("merge"), ["key", "tile", "share"])
                    )
                )
            )
            first_slot = last_slot + 1
            last_slot = (last_slot + 1) * WAVE_GROWTH - 1
        return matched


def _verified(pairs: DataFrame, suspects: DataFrame, max_edits: int) -> DataFrame:
    passes_prefilter = edit_distance.may_be_within_distance(
        F.col("sketch"), F.col("other.sketch"), max_edits
    )
    candidates = pairs.filter(
        passes_prefilter & (F.col("other.place") < F.col("place"))
    )
    candidates = candidates.select(
        "place", F.col("other.place").alias("earlier")
    ).distinct()
    texts = suspects.select("place", "line")
    text_pairs = candidates.join(texts.toDF("earlier", "earlier_line"), "earlier").join(
        texts, "place"
    )
    is_duplicate = edit_distance.is_within_distance(
        F.col("line"), F.col("earlier_line"), max_edits
    )
    return text_pairs.filter(is_duplicate).select("place").distinct()


def _common_affix_lengths(suspects: DataFrame, max_edits: int) -> DataFrame:
    """Return the lengths of the prefix (``head``) and suffix (``tail``) common to all lines of each hot key.

    Lines generated from one template share most segments. Stripping the common prefix and suffix preserves their edit
    distances, and the remainder can be segmented again. Omitting a key only makes its search slower.
    """
    line, length = F.col("line"), F.col("length")
    keys = suspects.withColumn(
        "key", F.explode(F.array(*edit_distance.probe_keys(line, length, max_edits)))
    )
    segments = suspects.select(
        F.explode(F.array(*edit_distance.segment_keys(line, length, max_edits))).alias(
            "key"
        )
    )
    hot_keys = (
        segments.groupBy("key")
        .count()
        .filter(F.col("count") > CROWD)
        .orderBy(F.desc("count"), "key")
    )
    # The common prefix of a set of strings equals that of its lexicographic minimum and maximum.
    min_max = (
        keys.join(F.broadcast(hot_keys.limit(MAX_CROWDS)), "key", "semi")
        .groupBy("key")
        .agg(
            F.min(length).alias("shortest"),
            F.array(F.min(line), F.max(line)).alias("forward"),
            F.array(F.min(F.reverse(line)), F.max(F.reverse(line))).alias("backward"),
        )
    )
    prefix_len, suffix_len = (
        edit_distance.common_prefix_length(F.col(name)[0], F.col(name)[1])
        for name in ("forward", "backward")
    )
    return min_max.select(
        "key",
        prefix_len.alias("head"),
        F.least(suffix_len, F.col("shortest") - prefix_len).alias("tail"),
    )


def _explode_blocking_keys(
    suspects: DataFrame,
    affix_lengths: DataFrame,
    key_fn: Callable[[Column, Column], list[Column]],
) -> DataFrame:
    """Return ``key``, ``place`` and ``sketch`` for each blocking key of each line.

    A hot key is replaced by sub-keys computed after stripping the common prefix and suffix from the line.
    """
    rows = suspects.withColumn(
        "key", F.explode(F.array(*key_fn(F.col("line"), F.col("length"))))
    )
    stripped_length = F.col("length") - F.col("head") - F.col("tail")

    def build_sub_keys(stripped_line: Column) -> Column:
        return F.array(
            *(F.xxhash64("key", key) for key in key_fn(stripped_line, stripped_length))
        )

    sub_keys = let(
        F.substring("line", F.col("head") + 1, stripped_length), build_sub_keys
    )
    keys = F.when(stripped_length < F.col("length"), sub_keys).otherwise(F.array("key"))
    return rows.join(F.broadcast(affix_lengths), "key", "left").select(
        F.explode(keys).alias("key"), "place", "sketch"
    )
