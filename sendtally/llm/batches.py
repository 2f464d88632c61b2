"""Utilities for processing size-bounded Arrow batches and zero-copy text splitting."""

from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from sendtally.session import ship_library

Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 4 << 20

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"
_ASCII_SPACES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f "
_ALPHANUMERIC = bytes(code for code in range(128) if chr(code).isalnum())


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow``, shipping this library so executors do not need it installed."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def slice_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Slice batches at row boundaries so each holds a few megabytes of ``column``."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        starts = np.unique(cumulative_bytes // _SLICE_BYTES, return_index=True)[
            1
        ].tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``offsets``. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.result_type(values.dtype, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from the segments of ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the segments of ``values`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lowercase and split on ASCII whitespace, returning the words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.dictionary_encode().filter(non_empty),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def split_before_delimiters(
    texts: pa.Array, whitespace: bytes, punctuation: bytes = b""
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts losslessly, returning the segments and per-text offsets.

    A segment starts at any ``whitespace`` byte that is known not to follow whitespace, and at any
    ``punctuation`` byte that follows an ASCII letter or digit.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]

    positions = (
        np.flatnonzero(_byte_lookup_table(whitespace + punctuation)[data[2:]]) + 2
    )
    prev_bytes = data[positions - 1]
    maybe_unicode_space = (prev_bytes >= 128) & _byte_lookup_table(
        _UNICODE_SPACE_BYTES
    )[data[positions - 2]]
    after_word = ~(_byte_lookup_table(_ASCII_SPACES)[prev_bytes] | maybe_unicode_space)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[positions] = np.where(
        _byte_lookup_table(whitespace)[data[positions]],
        after_word,
        _byte_lookup_table(_ALPHANUMERIC)[prev_bytes],
    )
    is_split[text_offsets] = True
    split_offsets = np.flatnonzero(is_split)
    buffers = pa.py_buffer(split_offsets), pa.py_buffer(data)
    segments = pa.LargeStringArray.from_buffers(len(split_offsets) - 1, *buffers)
    return segments.dictionary_encode(), np.searchsorted(split_offsets, text_offsets)


@cache
def _byte_lookup_table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))
