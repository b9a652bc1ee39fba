"""Secret detection using regex patterns and Shannon entropy.

All logic is built from row-level Spark expressions, so a scan reads the corpus once and needs no shuffle.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.expressions import find_all, indices, let, prefix_sums, text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule. The secret, captured by ``group``, must end the match and have ``min_length``+ characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule. Flags a string over ``alphabet`` if any ``window`` consecutive characters reach ``min_bits``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)

CANDIDATE_PATTERN = SecretPattern(
    "candidate", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
)
# A candidate is assigned to the first class whose alphabet contains all its characters.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base32",
        string.ascii_uppercase + string.digits,
        window=20,
        min_bits=3.6,
    ),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        min_bits=3.8,
    ),
)
# Known false positives of the entropy check.
ALLOW_LIST = (
    # Words and numbers, alone or joined into identifiers, paths and slugs.
    r"^[/_+-]*+(?:(?:(?:[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+|[A-Z]++)[0-9]{0,4}+|[0-9]++)(?:[/_+-]++|$))++$",
    # Long words with up to three uppercase letters.
    r"^(?:[a-z]*+[A-Z]){0,3}+[a-z]*+$",
    # UUIDs.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Integrity checksums, placeholders and sequential characters.
    r"^sha(?:1|256|384|512)-",
    r"(?i:example|placeholder|changeme|abcdefgh|01234567)",
)


def scan_secrets(
    docs: DataFrame,
    *,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``: the ``kind``, ``start`` and exclusive ``end`` of each secret, in code points.

    Each pattern yields its leftmost non-overlapping matches. Spans cover the full match, so an assignment includes
    its key. A high-entropy string adds a span unless it contains an ``allow_list`` match or a pattern already found
    exactly the same secret; pattern matches are never suppressed.
    Spans are sorted by start and then by kind, in the order of ``patterns`` and ``classes``. Spans of different kinds
    may overlap. Null and empty texts have no spans.
    """
    text = text_or_empty()
    kinds = F.lit([rule.kind for rule in (*patterns, *classes)])

    def build_span(match: Column, rank: Column) -> Column:
        value_start, start, end = (
            match[name].alias(name) for name in ("value_start", "start", "end")
        )
        return F.struct(value_start, rank.alias("rank"), start, end)

    def find_pattern_spans(rank: int) -> Column:
        return F.transform(
            _matches(text, patterns[rank]), lambda match: build_span(match, F.lit(rank))
        )

    def classify_candidate(match: Column) -> Column:
        return build_span(
            match,
            len(patterns) + _high_entropy_class(match["value"], classes, allow_list),
        )

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            preceding = (
                F.get(spans, i - lag).dropFields("rank", "start")
                for lag in range(1, len(patterns) + 2)
            )
            is_duplicate = (
                span.dropFields("rank", "start").isin(*preceding).eqNullSafe(True)
            )
            return (span["rank"] < len(patterns)) | ~is_duplicate

        return F.filter(spans, should_keep)

    def to_sort_key(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("start", "rank", "end")))

    def resolve_kind(span: Column) -> Column:
        return F.struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    entropy_spans = F.filter(
        F.transform(_matches(text, CANDIDATE_PATTERN), classify_candidate),
        lambda span: span["rank"].isNotNull(),
    )
    spans = F.sort_array(
        F.concat(*map(find_pattern_spans, range(len(patterns))), entropy_spans)
    )
    sorted_spans = F.sort_array(F.transform(let(spans, deduplicate_spans), to_sort_key))
    return docs.select("doc_id", F.transform(sorted_spans, resolve_kind).alias("spans"))


def peak_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding window of ``window`` characters.

    Returns null if the string is shorter than the window. Entropy is derived from the sum of c log c over the
    window's character counts c. Each step increments one count and decrements one, so only those two terms are updated.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window + 2)]
    term_lookup = F.lit(terms)

    def update_counts(state: Column, symbol: Column, delta: int) -> Column:
        count = state["counts"][symbol]
        counts = F.transform(
            state["counts"], lambda n, i: F.when(i == symbol, n + delta).otherwise(n)
        )
        term_sum = state["sum"] + term_lookup[count + delta] - term_lookup[count]
        return F.struct(
            counts.alias("counts"), term_sum.alias("sum"), state["least"].alias("least")
        )

    def find_min_sum(symbols: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            def record_and_evict(current: Column) -> Column:
                updated = current.withField(
                    "least", F.least(current["least"], current["sum"])
                )
                return F.when(i < window - 1, current).otherwise(
                    update_counts(updated, symbols[i - window + 1], -1)
                )

            return let(update_counts(state, symbols[i], 1), record_and_evict)

        initial_state = F.struct(
            F.array_repeat(F.lit(0), len(alphabet)).alias("counts"),
            F.lit(0.0).alias("sum"),
            F.lit(None).cast("double").alias("least"),
        )
        return F.aggregate(
            indices(F.length(value)),
            initial_state,
            slide_window,
            lambda state: state["least"],
        )

    symbols = F.transform(
        F.split(value, ""), lambda character: F.position(character, F.lit(alphabet)) - 1
    )
    return math.log2(window) - let(symbols, find_min_sum) / window


def _high_entropy_class(
    value: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    """Return the string's character class index if it has high entropy and is not allow-listed, otherwise null."""
    is_allowed = (
        value.rlike("|".join(f"(?:{pattern})" for pattern in allow_list))
        if allow_list
        else F.lit(False)
    )
    result = F.when(is_allowed, F.lit(None).cast("int"))
    for index, char_class in enumerate(classes):
        is_high_entropy = (
            peak_entropy(value, char_class.alphabet, char_class.window)
            >= char_class.min_bits
        )
        result = result.when(
            F.translate(value, char_class.alphabet, "") == "",
            F.when(is_high_entropy, index),
        )
    return result


def _matches(text: Column, rule: SecretPattern) -> Column:
    """Return each match's ``start`` and ``end``, and its secret's ``value`` and ``value_start``.

    Offsets are computed from the cumulative lengths of the matches and the gaps between them.
    """

    def add_offsets(matches: Column) -> Column:
        def build_secret(value: Column, end: Column) -> Column:
            return F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("value_start"),
                end.alias("end"),
            )

        def with_start(secret: Column, match: Column) -> Column:
            return secret.withField("start", secret["end"] - F.length(match))

        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        values = (
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        all_matches = F.zip_with(
            F.zip_with(values, ends, build_secret), matches, with_start
        )
        valid_matches = F.filter(
            all_matches, lambda match: F.length(match["value"]) >= rule.min_length
        )
        return F.when(F.size(matches) > 0, valid_matches).otherwise(F.array())

    return let(find_all(text, rule.pattern), add_offsets)
