"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from milepost.llm import queries
from milepost.llm.secret_scan import peak_entropy, scan_secrets
from tests.llm.corpus import create_docs_df, sort_rows, make_edge_case_docs, read_rows
from tests.support import create_df, collect_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
RANDOM_KEY = "q7Zp2LxW9vKt4RbY8mNc3HdJ"


def find_expected_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_secret_kinds(spark, texts: list[str], **options) -> list[list[str]]:
    findings_df = scan_secrets(create_docs_df(spark, enumerate(texts)), **options)
    return [
        [span.kind for span in spans] for _, spans in collect_sorted_rows(findings_df)
    ]


def test_known_pattern_spans_match_reference_regex_search(spark):
    rng = random.Random(4)
    parts = ["token", "API_Key", "passwd'", "ſecret", " = ", ":", '"']
    parts += ["AKIA", "Q7" * 6, "0a" * 8, "0a" * 8, "😀", "\n", "xyz"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)]
    docs = [
        *make_edge_case_docs(),
        *enumerate(
            [*texts, "token=token: abcdefgh", "é secret=12345678 " * 20_000], 100
        ),
    ]

    findings = scan_secrets(create_docs_df(spark, docs)).collect()

    pattern_spans = sort_rows(
        (
            row.doc_id,
            [span for span in row.spans if not span.kind.startswith("entropy")],
        )
        for row in findings
    )
    assert pattern_spans == sort_rows(
        (doc_id, find_expected_spans(text)) for doc_id, text in docs
    )
    assert {span.kind for _, spans in pattern_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        f'😀 token = "{"0a" * 16}"',
        "passwd=1234567 Secret:12345678",
        f"api_key: {RANDOM_KEY}",
    ]
    create_docs_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    findings_df = queries.secret_findings(spark, str(tmp_path)).select(
        "doc_id", "spans", "base_sha256"
    )

    assert collect_sorted_rows(findings_df) == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(
            ["assign:2:43,hex:11:43", "assign:15:30", "assign:0:33"]
        )
    ]


def test_incremental_entropy_matches_per_window_recomputation(spark):
    def compute_entropy(window: str) -> float:
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    rng = random.Random(5)
    values = {
        "".join(rng.choices("abcdefg"[: rng.randint(1, 7)], k=rng.randrange(30)))
        for _ in range(200)
    }
    entropy_df = create_df(spark, zip(values), "value string").select(
        "value", peak_entropy(F.col("value"), "abcdefg", 8)
    )
    assert dict(entropy_df.collect()) == pytest.approx(
        {
            value: max(
                (compute_entropy(value[i : i + 8]) for i in range(len(value) - 7)),
                default=None,
            )
            for value in values
        }
    )


@pytest.mark.parametrize(
    ("kind", "alphabet"),
    [
        ("entropy_hex", "0123456789ABCDEF"),
        ("entropy_base32", string.ascii_uppercase + "234567"),
        ("entropy_base64", string.ascii_letters + string.digits + "+/"),
    ],
)
def test_detects_random_keys_in_each_character_class(spark, kind, alphabet):
    rng = random.Random(6)
    detected_kinds = detect_secret_kinds(
        spark, [f"use {''.join(rng.choices(alphabet, k=32))}." for _ in range(200)]
    )
    assert detected_kinds.count([kind]) >= 190


def test_detects_high_entropy_substring_in_low_entropy_string(spark):
    assert detect_secret_kinds(
        spark, ["A" * 500 + RANDOM_KEY + "A" * 500, "Ab1" * 100]
    ) == [["entropy_base64"], []]


def test_allow_list_suppresses_only_entropy_findings(spark):
    benign_texts = [
        "123e4567-e89b-12d3-a456-426614174000",
        "docs/quick-start/jumpy_wizard2",
        "fetchQuickBrownJumpyWizard",
        f"sha512-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert detect_secret_kinds(spark, benign_texts) == [[]] * 5
    assert (
        detect_secret_kinds(spark, benign_texts[1:], allow_list=[])
        == [["entropy_base64"]] * 4
    )
    assert detect_secret_kinds(spark, ["token=EXAMPLE12", f"token={RANDOM_KEY}"]) == [
        ["assign"],
        ["assign"],
    ]


def test_allow_list_matches_long_identifiers_without_stack_overflow(spark):
    assert detect_secret_kinds(
        spark, ["quick-jumpy/wizard7_" * 20_000, "a" + "QuickJumpyWizardFox" * 20_000]
    ) == [[], []]


def test_empty_table_returns_no_findings(spark):
    assert detect_secret_kinds(spark, []) == []


def test_detects_known_corpus_secrets_without_false_positives(spark, corpus_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(corpus_dir, "documents")}
    for row in queries.secret_findings(spark, corpus_dir).collect():
        spans = find_expected_spans(texts.pop(row.doc_id))
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind, *_ in SECRET_RULES)
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert not texts
