"""Detect license texts and notices in documents by patience alignment against templates.

Words are runs of letters and digits; case, punctuation, comment markers and line breaks are ignored. A scan reads
the corpus once and requires no shuffle.
"""

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from milepost.llm import patience
from milepost.llm.batches import (
    ALPHANUMERIC,
    TokenizedTexts,
    sizes_to_offsets,
    map_texts,
    lookup_indices,
    split_words,
    to_bytes,
)
from milepost.llm.license_templates import TEMPLATES, Template

MATCHES_DDL = (
    "array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
)
MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``doc_id`` and ``matches`` (``license``, ``coverage``, ``start``, exclusive ``end``) in text order.

    Coverage is the fraction of a template's words that align with the text. Offsets are in code points. A match must
    reach ``min_coverage`` and contain every required phrase contiguously. It may span up to about twice the template's
    word count. Overlaps are resolved by most aligned words, then highest coverage, earliest start and license sort
    order. A null or empty text has no matches.
    """
    matches = map_texts(docs, LicenseScanner(templates, min_coverage).scan, MATCHES_DDL)
    return docs.select("doc_id", matches.alias("matches"))


class _Match(NamedTuple):
    license: str
    n_aligned: int
    coverage: float
    first_word: int
    last_word: int


@dataclass(frozen=True)
class _Pattern:
    """A template as word codes, with the positions of its required ``phrases`` and of an anchor word (``key``) in one."""

    license: str
    words: list[int]
    phrases: list[range]
    key: int

    def match_at(self, codes: np.ndarray, pos: int) -> _Match | None:
        """Align outward in both directions from the occurrence of the anchor word at ``pos``."""
        aligned = {self.key: pos}
        for step in (1, -1):
            expected = self.words[self.key :: step][1:]
            window = codes[pos::step][1 : 2 * len(expected) + 3].tolist()
            aligned |= {
                self.key + step * (j + 1): pos + step * (i + 1)
                for i, j in patience.align(window, expected)
            }
        for phrase in self.phrases:
            if not all(idx in aligned for idx in phrase) or aligned[
                phrase[-1]
            ] - aligned[phrase[0]] >= len(phrase):
                return None
        coverage = len(aligned) / len(self.words)
        return _Match(
            self.license,
            len(aligned),
            coverage,
            min(aligned.values()),
            max(aligned.values()),
        )


class LicenseScanner:
    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._min_coverage = min_coverage
        texts = pa.array([template.text for template in templates], pa.string())
        self._vocabulary = split_words(texts, ALPHANUMERIC).vocabulary
        self._patterns = [self._compile(template) for template in templates]

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        matches_by_text = defaultdict(list)
        for text_idx, match in self._matches(self._codes(words), words.bounds):
            matches_by_text[text_idx].append(match)

        data, offsets = to_bytes(texts)
        results = [[] for _ in range(len(texts))]
        for text_idx, matches in matches_by_text.items():
            first_byte = offsets[text_idx]
            first_word = words.bounds[text_idx]
            # In UTF-8, every byte starts a character except continuation bytes (10xxxxxx).
            char_offsets = sizes_to_offsets(
                data[first_byte : offsets[text_idx + 1]] & 0xC0 != 0x80
            )
            for match in _remove_overlaps(matches):
                start = char_offsets[
                    words.starts[first_word + match.first_word] - first_byte
                ]
                end = char_offsets[
                    words.stops[first_word + match.last_word] - first_byte
                ]
                results[text_idx].append((match.license, match.coverage, start, end))
        return pa.array(results, MATCHES_TYPE)

    def _matches(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, _Match]]:
        """Yield (text index, match) pairs. Texts missing a template's required words cannot match and are skipped."""
        known_positions = np.flatnonzero(codes >= 0)
        known_codes = codes[known_positions]

        @cache
        def find_texts_containing(code: int) -> np.ndarray:
            return np.unique(
                np.searchsorted(offsets, known_positions[known_codes == code], "right")
                - 1
            )

        for pattern in self._patterns:
            postings = (
                find_texts_containing(pattern.words[pos])
                for phrase in pattern.phrases
                for pos in phrase
            )
            for text_idx in reduce(np.intersect1d, postings).tolist():
                text_codes = codes[offsets[text_idx] : offsets[text_idx + 1]]
                for pos in np.flatnonzero(
                    text_codes == pattern.words[pattern.key]
                ).tolist():
                    match = pattern.match_at(text_codes, pos)
                    if match and match.coverage >= self._min_coverage:
                        yield text_idx, match

    def _codes(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's index in the template vocabulary, or -1 if it is out of vocabulary."""
        return lookup_indices(words.vocabulary, self._vocabulary)[words.codes]

    def _compile(self, template: Template) -> _Pattern:
        parts = split_words(
            pa.array(re.split(r"\{\{|\}\}", template.text)), ALPHANUMERIC
        )
        offsets = parts.bounds.tolist()
        phrases = [
            range(start, end)
            for start, end in zip(offsets[1::2], offsets[2::2], strict=False)
            if start < end
        ]
        if not phrases:
            raise ValueError(
                f"a template of {template.license} has no required phrase in double braces"
            )
        anchor = max(
            (i for phrase in phrases for i in phrase),
            key=lambda i: parts.stops[i] - parts.starts[i],
        )
        return _Pattern(template.license, self._codes(parts).tolist(), phrases, anchor)


def _remove_overlaps(matches: list[_Match]) -> list[_Match]:
    """Greedily select the best non-overlapping matches and return them in text order."""
    selected: list[_Match] = []
    for match in sorted(
        matches, key=lambda m: (-m.n_aligned, -m.coverage, m.first_word, m.license)
    ):
        idx = bisect(selected, match.last_word, key=lambda m: m.first_word)
        if idx == 0 or selected[idx - 1].last_word < match.first_word:
            selected.insert(idx, match)
    return selected
