import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from milepost.llm import queries
from milepost.llm.packing import best_fit_decreasing, explode_pieces, pack_documents
from milepost.llm.tokenizing import BatchEncoder, vocabulary_path
from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_docs,
    read_rows,
    to_string_array,
)

TOKENIZER_JSON = vocabulary_path("byte_bpe_50k.json").read_text(encoding="utf-8")
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = BatchEncoder(TOKENIZER_JSON)
SPACES = [" ", " ", "  ", "\n", "\t", "\xa0", "\N{EM SPACE}", "\x85", "\x1c"]
FRAGMENTS = [*SPACES, "'s", "'", "the", "é", "中", "12", "!", "<|endoftext|>"]


def ids_of(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6)
)
def test_batch_encoder_matches_reference_tokenizer(texts):
    ids, offsets = ENCODER.encode(to_string_array(texts))
    assert [
        ids[offsets[i] : offsets[i + 1]].tolist() for i in range(len(texts))
    ] == list(map(ids_of, texts))


def test_batch_encoder_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BatchEncoder(vocabulary_path("word_bpe_49k.json").read_text(encoding="utf-8"))


@pytest.mark.parametrize("capacity", [1, 7, 16, 100])
def test_each_piece_is_assigned_to_best_fit_window(capacity):
    lengths = np.array(random.Random(capacity).choices(range(1, capacity + 1), k=300))
    windows, offsets = best_fit_decreasing(lengths, capacity)

    used_by_window = Counter()
    for piece in np.argsort(-lengths, kind="stable"):
        expected_offset = max(
            (
                used
                for used in used_by_window.values()
                if used + lengths[piece] <= capacity
            ),
            default=0,
        )
        assert offsets[piece] == used_by_window[windows[piece]] == expected_offset
        used_by_window[windows[piece]] += lengths[piece]


def test_edge_case_docs_round_trip_through_padded_sequences(spark):
    docs_df = create_docs_df(spark, make_edge_case_docs())
    sequences = pack_documents(
        docs_df, window=64, end_id=50_256, pad_id=7, pool_tokens=500
    ).collect()

    piece_counts = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.token_ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            piece_counts[
                (
                    piece.doc_id,
                    piece.start,
                    piece.doc_tokens,
                    *ids[piece.offset : offset],
                )
            ] += 1
        assert offset == sequence.n_tokens and ids[offset:] == [7] * (64 - offset)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert piece_counts == Counter(
        (doc_id, start, len(ids), *ids[start : start + 64])
        for doc_id, text in make_edge_case_docs()
        for ids in [[*ids_of(text), 50_256]]
        for start in range(0, len(ids), 64)
    )


def test_empty_input_returns_no_rows(spark):
    assert explode_pieces(pack_documents(create_docs_df(spark, []))).collect() == []


def test_packed_corpus_has_correct_checksums_and_low_padding(spark, corpus_dir):
    ids_by_doc = {
        doc["doc_id"]: np.array([*ids_of(doc["text"]), 0], "<u4")
        for doc in read_rows(corpus_dir, "documents")
    }
    pieces = queries.packed_pieces(spark, corpus_dir).collect()

    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length].tobytes()
        )
    n_tokens = sum(piece.length for piece in pieces)
    assert n_tokens == sum(map(len, ids_by_doc.values()))
    assert n_tokens > 0.99 * 1024 * len({piece.sequence_id for piece in pieces})
