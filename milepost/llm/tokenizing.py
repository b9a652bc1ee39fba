"""Encode full texts as token ids with a public byte-level BPE tokenizer."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from milepost.llm.batches import sizes_to_offsets, from_bytes, concat_ranges, to_bytes

SPACE_BYTE = 0x20
# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
RUNS_PER_CALL = 256


def vocabulary_path(file_name: str) -> Path:
    """Return the path of a public tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], file_name)


class BatchEncoder:
    """Produces the same ids as the wrapped tokenizer, but encodes each distinct word in a batch only once.

    A byte-level tokenizer always starts a new token at a space followed by anything other than whitespace or a
    special token. Texts can therefore be split into segments, or rejoined, at those points without changing the ids.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = isinstance(
            pre_tokenizer, pre_tokenizers.ByteLevel
        ) and isinstance(tokenizer.model, models.BPE)
        if (
            not (is_byte_level and pre_tokenizer.use_regex)
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer
        ):
            raise ValueError(
                "the tokenizer must be a byte-level BPE, without a normalizer or a prefix space"
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the word cache: it would never be hit, and it outlives the tokenizer in every thread that used it.
        tokenizer.model._resize_cache(0)

        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._may_follow_cut = np.arange(256) > SPACE_BYTE
        self._may_follow_cut[list(UNICODE_SPACE_LEAD_BYTES)] = False
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            content_bytes = added_token.content.encode()
            self._token_bytes[token_id] = len(content_bytes)
            self._may_follow_cut[content_bytes[0]] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and the per-text offsets into it."""
        data, text_offsets = to_bytes(texts)
        is_split = self._safe_cuts(data, text_offsets)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        segments = from_bytes(data, splits).dictionary_encode()
        ids, id_offsets = self._encode_runs(segments.dictionary)
        codes = segments.indices.to_numpy()
        sizes = np.diff(id_offsets)[codes]
        return (
            ids[concat_ranges(id_offsets[codes], sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(splits, text_offsets)],
        )

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = (data[:-1] == SPACE_BYTE) & self._may_follow_cut[data[1:]]
        is_split[offsets - 1] = False
        return is_split

    def _encode_runs(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments in concatenated batches, then recover per-segment offsets from the token byte lengths."""
        data, offsets = to_bytes(segments)
        is_batch_start = ~self._safe_cuts(data, offsets)[offsets]
        is_batch_start[::RUNS_PER_CALL] = True
        batches = from_bytes(data, offsets[is_batch_start]).to_pylist()
        encodings = (
            self._tokenizer.encode_batch_fast([batch], add_special_tokens=False)[0]
            for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
