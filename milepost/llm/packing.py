"""Pack documents into training sequences with best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer than the context
window are split, into full windows and a remainder. Each task packs pools of a few thousand windows, which is enough
to make padding negligible, so no shuffle is needed and every text is tokenized once.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.batches import (
    limit_arrow_batch_size,
    sizes_to_offsets,
    concat_ranges,
    sanitized_text,
    slice_by_bytes,
    to_lists,
    to_structs,
)
from milepost.llm.tokenizing import BatchEncoder, vocabulary_path

ID_TYPE = np.dtype("<u4")
SEQUENCE_DDL = (
    "n_tokens bigint, token_ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
SEQUENCES_PER_BATCH = 1024


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path | None = None,
    *,
    window: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
    pool_tokens: int = 2**23,
) -> DataFrame:
    """Return one row per packed training sequence: ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces``.

    ``token_ids`` holds ``window`` little-endian uint32 ids, padded after the first ``n_tokens``. A piece is a slice of
    a document with ``doc_tokens`` ids: it begins at ``start``, spans ``length`` ids and sits at ``offset`` in the
    sequence. ``end_id`` is appended to every document, so a null or empty text yields just that id. Duplicate rows are
    packed once per occurrence, and pieces of equal length are placed in input order. Sequence ids are unique but not
    consecutive.

    Each task buffers about ``pool_tokens`` ids at a time. Pools are filled in input order, so shuffle an input that is
    sorted by length. ``tokenizer_path`` is a byte-level tokenizer's JSON file on the submitting machine.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    tokenizer_json = Path(
        tokenizer_path or vocabulary_path("byte_bpe_50k.json")
    ).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core, but by default the tokenizer starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for pool in _iter_pools(
            batches, BatchEncoder(tokenizer_json), end_id, pool_tokens
        ):
            yield from _pack_pool(pool, window, pad_id)

    limit_arrow_batch_size(docs)
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    return texts.mapInArrow(pack_partition, SEQUENCE_DDL).select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``token_ids`` and their checksum ``ids_crc32``."""
    id_bytes = ID_TYPE.itemsize
    piece_token_ids = F.substring(
        "token_ids",
        (F.col("offset") * id_bytes + 1).cast("int"),
        (F.col("length") * id_bytes).cast("int"),
    )
    pieces = sequences.select(
        "sequence_id", "token_ids", F.inline("pieces")
    ).withColumn("token_ids", piece_token_ids)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


class _OpenWindows:
    """Partially filled windows indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._first_leaf)
        self._windows: dict[int, list[int]] = {}

    def add(self, window: int, free_space: int) -> None:
        self._windows.setdefault(free_space, []).append(window)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and return it with its free space, or None if no window fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._first_leaf
        window = self._windows[free_space].pop()
        self._refresh(free_space)
        return window, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        value = free_space if self._windows[free_space] else 0
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            node, value = node // 2, max(value, self._greatest[node ^ 1])


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's window and offset, placing pieces longest first where they leave the least free space."""
    windows, offsets = np.empty((2, len(lengths)), np.int64)
    open_windows = _OpenWindows(capacity)
    n_windows = 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        window, free_space = open_windows.take_tightest(length) or (n_windows, capacity)
        n_windows = max(n_windows, window + 1)
        windows[piece], offsets[piece] = window, capacity - free_space
        if free_space > length:
            open_windows.add(window, free_space - length)
    return windows, offsets


def _iter_pools(
    batches: Iterator[pa.RecordBatch],
    encoder: BatchEncoder,
    end_id: int,
    pool_tokens: int,
) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """Yield pools of ``(doc_id, token_ids)`` pairs. The same list is cleared and reused for each pool."""
    pool, n_tokens = [], 0
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][chunk])
            ids = np.insert(ids, offsets[1:], end_id)
            documents = np.split(ids, (offsets + np.arange(len(offsets)))[1:-1])
            pool += zip(batch["doc_id"][chunk].to_pylist(), documents, strict=True)
            n_tokens += len(ids)
            # The memory overhead per document is equivalent to about 64 ids.
            if n_tokens + 64 * len(pool) >= pool_tokens:
                yield pool
                pool.clear()
                n_tokens = 0
    if pool:
        yield pool


def _pack_pool(
    pool: list[tuple[int | None, np.ndarray]], window: int, pad_id: int
) -> Iterator[pa.RecordBatch]:
    doc_ids, documents = zip(*pool, strict=True)
    doc_lengths = np.array([len(ids) for ids in documents])
    n_pieces = -(-doc_lengths // window)
    doc_indices = np.repeat(np.arange(len(pool)), n_pieces)
    starts = concat_ranges(np.zeros(len(pool), np.int64), n_pieces) * window
    lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
    sequences, offsets = best_fit_decreasing(lengths, window)

    order = np.lexsort([offsets, sequences])
    list_offsets = sizes_to_offsets(np.bincount(sequences))
    pieces = to_structs(
        doc_id=pa.array(doc_ids, pa.int64()).take(doc_indices),
        start=starts,
        length=lengths,
        doc_tokens=doc_lengths[doc_indices],
        offset=offsets,
    )
    pieces = to_lists(pieces.take(order), list_offsets)
    n_tokens = np.bincount(sequences, lengths).astype(np.int64)
    padding = np.full(window, pad_id, ID_TYPE)

    def serialize_sequence(sequence: int) -> bytes:
        piece_indices = order[list_offsets[sequence] : list_offsets[sequence + 1]]
        parts = (
            documents[doc_indices[piece]][starts[piece] :][:window]
            for piece in piece_indices
        )
        return np.concatenate(
            [*parts, padding[n_tokens[sequence] :]], dtype=ID_TYPE
        ).tobytes()

    for batch_start in range(0, len(pieces), SEQUENCES_PER_BATCH):
        batch = np.arange(
            batch_start, min(batch_start + SEQUENCES_PER_BATCH, len(pieces))
        )
        token_ids = pa.array(map(serialize_sequence, batch), pa.binary())
        yield pa.record_batch(
            {
                "n_tokens": n_tokens[batch],
                "token_ids": token_ids,
                "pieces": pieces.take(batch),
            }
        )
