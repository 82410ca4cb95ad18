"""Vectorized word tokenization and hashing that operate directly on Arrow buffers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Word character classes. Both exclude only ASCII characters, so they behave the same on strings and UTF-8 bytes.
NON_WHITESPACE = r"[^\x20\x09-\x0D]"
LOWER_CASE_OR_DIGIT = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

# Tasks process text in chunks of about this size to bound memory usage.
CHUNK_BYTES = 2**19
TRANSFER_BYTES = 2**22

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_sql(text_expr: str) -> str:
    """Return a SQL expression that splits text on whitespace. Null text yields an empty array."""
    return f"regexp_extract_all(coalesce({text_expr}, ''), r'{NON_WHITESPACE}+', 0)"


def map_texts(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str | StructType
) -> DataFrame:
    """Apply ``mapInArrow`` to wide rows, setting a small Arrow batch size limit if the session has none.

    The JVM and Python both hold several off-heap copies of each batch and are slow to release that memory.
    """
    conf = df.sparkSession.conf
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(conf_key, None) is None:
        conf.set(conf_key, TRANSFER_BYTES)
    return df.mapInArrow(func, schema)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges whose total size, excluding the last item, is at most ``limit``."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 0
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``limit`` bytes of ``column`` each. Oversized values are not split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_ranges_by_size(sizes, limit or CHUNK_BYTES):
            yield batch[start:end]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each run of ``width`` consecutive hashes into a 64-bit n-gram hash."""
    combined = np.full(max(len(hashes) - width + 1, 0), width, np.uint64)
    for offset in range(width):
        combined = combined * _HASH_MULTIPLIER + hashes[offset : offset + len(combined)]
    return splitmix64_finalize(combined)


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a batch of texts. Text i contains the words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, char_class: str = NON_WHITESPACE) -> WordSpans:
        """Tokenize each text into runs of characters matching ``char_class``."""
        data, offsets = flatten_bytes(texts)
        is_word_byte = np.zeros(256, bool)
        is_word_byte[
            list(b"".join(re.findall(char_class.encode(), bytes(range(256)))))
        ] = True
        in_word = is_word_byte.take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(
            data, starts, inclusive_ends - starts + 1, np.searchsorted(starts, offsets)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def spellings(self) -> pa.Array:
        """Return the words as a binary array."""
        return to_binary_array(
            self.data[concat_ranges(self.starts, self.lengths)],
            lengths_to_offsets(self.lengths),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        block_counts = (self.lengths + 7) // 8
        block_offsets = 8 * concat_ranges(np.zeros_like(block_counts), block_counts)
        excess_bits = 8 * np.maximum(
            block_offsets + 8 - np.repeat(self.lengths, block_counts), 0
        )
        blocks = uint64_view[
            np.repeat(self.starts, block_counts) + block_offsets
        ] << excess_bits.view(np.uint64)
        sums = np.add.reduceat(
            splitmix64_finalize(
                blocks + block_offsets.view(np.uint64) * _HASH_MULTIPLIER
            ),
            lengths_to_offsets(block_counts)[:-1],
        )
        return splitmix64_finalize(sums + self.lengths.view(np.uint64))
