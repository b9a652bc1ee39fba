"""Arrow and NumPy helpers for batching texts by size and encoding their words as integers within a task."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.expressions import text_or_empty

# Approximate amount of text a task processes at a time. A single text that is larger is still processed whole.
SLICE_BYTES = 4 * 2**20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Lookup tables for the UTF-8 bytes that belong to a word: non-whitespace, or letters, digits and all non-ASCII bytes.
NOT_SPACE = ~np.isin(np.arange(256), list(string.whitespace.encode()))
ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    # Start and end byte offsets of each word in the concatenated texts.
    starts: np.ndarray
    stops: np.ndarray

    def by_text(self) -> Iterator[np.ndarray]:
        return (self.codes[start:stop] for start, stop in pairwise(self.bounds))


def sanitized_text() -> Column:
    """Return the ``text`` column made safe for Python, with nulls as empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(text_or_empty())


def limit_arrow_batch_size(docs: DataFrame) -> None:
    """Limit Arrow batches to ``SLICE_BYTES`` for the rest of the session, unless a limit is already configured.

    By default, a batch of documents takes tens of megabytes, with several copies held outside the executor's heap.
    """
    if docs.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        docs.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to slices of the ``text`` column in an Arrow UDF. It must return one value per text."""
    limit_arrow_batch_size(docs)

    @F.arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in slice_by_bytes(texts)]
        )
        # Python workers are reused across tasks and would otherwise hold this memory during later stages.
        pa.default_memory_pool().release_unused()
        return values

    return apply(sanitized_text())


def slice_by_bytes(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of ``texts``, each at most ``n_bytes`` in size excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy()
    split_indices = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // n_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``. Empty segments sum to zero."""
    segment_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return np.bincount(segment_ids, values, len(offsets) - 1).astype(np.float64)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def split_words(
    texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE
) -> TokenizedTexts:
    """Tokenize each text into maximal runs of word bytes, lowercasing ASCII letters."""
    data, offsets = to_bytes(pc.ascii_lower(texts))
    in_word = is_word_byte[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = from_bytes(
        data[in_word], sizes_to_offsets(stops - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
        stops,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def lookup_indices(strings: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each string in ``vocabulary``, or -1 if it is not found."""
    return pc.index_in(strings, vocabulary.cast(strings.type)).fill_null(-1).to_numpy()
