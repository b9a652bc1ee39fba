"""Language identification using unigram models over a fixed, public subword vocabulary.

Each language has its own probability for every subword piece. A word's likelihood is summed over all its possible
segmentations, as in Kudo, "Subword Regularization" (2018), so each language can favour a different segmentation.
The vocabulary is never changed; only the probabilities are learned, by expectation-maximisation.
"""

import base64
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.batches import (
    ALPHANUMERIC,
    map_texts,
    slice_by_bytes,
    split_words,
    segmented_sum,
    to_structs,
)
from milepost.llm.piece_lattice import PieceLattice
from milepost.llm.sampling import sample_texts
from milepost.llm.tokenizing import vocabulary_path

UNDETERMINED = "und"
# Added to the expected count of every piece so that no text has zero probability in any language.
SMOOTHING = 0.01
# Bytes of distinct words per lattice batch. Divided by the number of languages when scoring.
LATTICE_BYTES = 2**19


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models with one row of ``probabilities`` over the ``lattice`` nodes per entry in sorted ``languages``."""

    lattice: PieceLattice
    languages: list[str]
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        best_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            log_probs = self.log_likelihoods(texts)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            best_idx = np.where(has_letter, log_probs.argmax(axis=0), best_idx)
            score = has_letter / np.exp(log_probs - log_probs.max(axis=0)).sum(axis=0)
        return to_structs(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            score=score,
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods by language and text. Pieces never span words, so distinct words are scored once."""
        words, codes, offsets = _tokenize_words(texts)
        chunks = slice_by_bytes(words, max(LATTICE_BYTES // len(self.languages), 1))
        word_scores = np.hstack(
            [
                self.lattice.log_likelihoods(words[chunk], self.probabilities)
                for chunk in chunks
            ]
        )
        return np.array(
            [segmented_sum(lang_scores[codes], offsets) for lang_scores in word_scores]
        )


def fit_language_model(
    labelled: DataFrame,
    pieces_path: str | Path | None = None,
    *,
    sample_bytes: int = 2**22,
    n_iterations: int = 3,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of ``labelled``, sampling up to about ``sample_bytes`` per language.

    Rows with a null ``lang`` are ignored. Each language is fitted in a separate task. To bound the model size, more
    than ``max_languages`` languages raises ``ValueError``. ``pieces_path`` is a file on the submitting machine with
    one base64-encoded piece at the start of each line, as in the rank files of byte-level tokenizers.
    """
    lines = (
        Path(pieces_path or vocabulary_path("byte_bpe_multi_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    lattice = PieceLattice(
        [base64.b64decode(line.split()[0]) for line in lines if line]
    )

    def fit(sample: pa.Table) -> pa.Table:
        words, codes, _ = _tokenize_words(sample["text"].combine_chunks())
        weights = np.bincount(codes, minlength=len(words))
        model = lattice.is_piece / lattice.is_piece.sum()
        for _ in range(n_iterations):
            counts = SMOOTHING * lattice.is_piece
            for chunk in slice_by_bytes(words, LATTICE_BYTES):
                counts += lattice.expected_counts(words[chunk], weights[chunk], model)
            model = counts / counts.sum()
        return pa.table(
            {"lang": sample["lang"][:1], "model": [model.astype(np.float32).tobytes()]}
        )

    examples = labelled.select(F.col("lang").cast("string"), "text")
    if examples.select("lang").dropna().distinct().count() > max_languages:
        raise ValueError(f"the lang column holds more than {max_languages} languages")
    sample = sample_texts(examples, "lang", sample_bytes)
    fitted = sorted(
        sample.groupBy("lang").applyInArrow(fit, "lang string, model binary").collect()
    )
    probabilities = np.array([np.frombuffer(row.model, np.float32) for row in fitted])
    return LanguageModel(lattice, [row.lang for row in fitted], probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred``, and its probability ``score``.

    Scores depend only on the text and are normalized over the model's languages. Ties go to the language that sorts
    first. The result is ``und`` with a score of 0 if the text is null or has no letters, or the model has no languages.
    """
    return docs.select(
        "doc_id", _predict_language(docs, model).alias("prediction")
    ).select("doc_id", "prediction.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, *, min_score: float = 0.65
) -> DataFrame:
    """Keep the rows of ``docs`` whose :func:`identify_languages` score is at least ``min_score``."""
    if not 0 < min_score <= 1:
        raise ValueError("min_score lies above 0 and at most at 1")
    return docs.filter(_predict_language(docs, model)["score"] >= min_score)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    return map_texts(docs, model.predict, "lang_pred string, score double")


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, their dictionary codes in text order, and the offsets of each text.

    Words are normalized to match the vocabulary: a leading space followed by lowercase letters.
    """
    words = split_words(texts, ALPHANUMERIC)
    space_prefixed = pc.utf8_replace_slice(pc.utf8_lower(words.vocabulary), 0, 0, " ")
    normalized = pc.utf8_rtrim(
        pc.replace_substring_regex(space_prefixed, r" ?[^\pL\pM ]+", " "), " "
    )
    return normalized, words.codes, words.bounds
