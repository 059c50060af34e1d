"""Flat NumPy views of Arrow text columns, for vectorized processing within a task.

Texts are concatenated into a single array. ``offsets`` always has one more entry than there are
items, and item ``i`` is ``flat[offsets[i] : offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tasks process about this many bytes of text at a time to bound memory use.
SLICE_BYTES = 2**20


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent item index of each flattened element, given the item sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = offsets_of(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values >> 30
    mixed ^= values
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def unpack_binary(array: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column without nulls into a flat array and offsets."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a flat array and offsets into a binary column; the inverse of ``unpack_binary``."""
    byte_offsets = np.asarray(offsets, np.int64) * flat.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def lists(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def iter_slices(array: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``target_size`` bytes or list elements each."""
    length_func = (
        pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length
    )
    row_offsets = offsets_of(length_func(array).fill_null(0).to_numpy())[:-1]
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(row_offsets // target_size)), len(array)]
    ):
        yield slice(start, stop)


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    result_type: str,
    target_size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF, one bounded slice at a time."""

    @F.arrow_udf(result_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, target_size):
                yield func(batch[row_slice])

    return map_slices(column)


def word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of words in UTF-8 texts, and per-text word offsets."""
    in_word = _is_word_byte(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def tokenize_lowercase(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased words of all texts, and per-text word offsets."""
    data, offsets = unpack_binary(pc.ascii_lower(texts))
    starts, ends, word_offsets = word_spans(data, offsets)
    return (
        pack_binary(data[_is_word_byte(data)], offsets_of(ends - starts)),
        word_offsets,
    )


def hashes(array: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each value in a binary column."""
    encoded = array.dictionary_encode()
    unique_values = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, unique_values), np.uint64)[
        encoded.indices.to_numpy()
    ]


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, indexed by the window's start."""
    n_windows = max(len(values) - window_size + 1, 0)
    combined = values[:n_windows]
    for offset in range(1, window_size):
        combined = mix64(combined) + values[offset : offset + n_windows]
    return combined


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))
