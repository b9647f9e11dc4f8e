"""Vectorized text processing and word hashing over size-bounded Arrow blocks."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * BLOCK_BYTES

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class HashedWords(NamedTuple):
    """Hashes and byte ranges of a block's words, with per-text word offsets in ``bounds``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def map_blocks(
    spark: SparkSession,
    func: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    col: Column,
    result_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF to each task's blocks of a non-null string or binary column.

    The UDF is marked non-deterministic only to stop the optimizer from evaluating it twice.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            batch[row_slice] for batch in batches for row_slice in block_slices(batch)
        )

    limit_arrow_batch_size(spark)
    return arrow_udf(process_batches, result_type).asNondeterministic()(col)


def block_slices(values: pa.Array) -> list[slice]:
    """Return row slices of about :data:`BLOCK_BYTES` each, without splitting any value."""
    block_ids = buffers(values)[1][:-1] // BLOCK_BYTES
    boundaries = [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(values)]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array."""
    _, offset_buffer, data = (large_array := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_array.offset : large_array.offset + len(large_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of ``values``, split into rows at element ``offsets``."""
    arrow_buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, arrow_buffers
    ).cast(pa.binary())


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from ``values``, split into rows at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields) -> pa.Array:
    """Build a struct array with the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` defined by ``offsets``; empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def generate_hash_seeds(count: int) -> np.ndarray:
    """Generate deterministic, pseudorandom 64-bit seeds for a family of hash functions."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20))


def hash_words(texts: pa.Array) -> HashedWords:
    """Split texts on ASCII whitespace and compute a 64-bit hash of each ASCII-lowercased word."""
    data, offsets = buffers(texts)
    in_word = np.concatenate([[False], ~is_space(data), [False]])
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)
    lengths = ends - starts

    padded = np.concatenate([lower_ascii(data), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        return mix(
            (uint64_view[positions] << excess_bits)
            + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_word_ids = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_word_ids] - 1) // 8
    word_ids = np.repeat(long_word_ids, n_tail_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(long_word_ids), n_tail_chunks)
    tail_hashes = hash_chunks(
        starts[word_ids] + chunk_offsets, lengths[word_ids] - chunk_offsets
    )
    hashes[long_word_ids] += segment_sums(
        tail_hashes, lengths_to_offsets(n_tail_chunks)
    )
    return HashedWords(hashes, starts, ends, np.searchsorted(starts, offsets))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` values, doubling the window on each pass."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        current_size += step
    return hashes


def hash_shingles(
    words: HashedWords, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word shingles in order, and the per-text offsets.

    A text with fewer than ``shingle_size`` words forms one shingle. A text with no words has none.
    """
    word_counts = np.diff(words.bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], shingle_size - 1), 0)
    starts = words.bounds[:-1] + (shingle_size - 1) * np.arange(len(word_counts))
    return rolling_hashes(padded, shingle_size)[
        concat_ranges(starts, shingle_counts)
    ], lengths_to_offsets(shingle_counts)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
