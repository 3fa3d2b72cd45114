"""Ragged arrays stored as flat NumPy arrays, for vectorized processing of whole row batches.

List ``i`` is ``values[offsets[i]:offsets[i + 1]]``. In a table, each numeric list is packed into one binary value,
which Spark shuffles without processing individual elements.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike

ArrowColumn = pa.Array | pa.ChunkedArray

# Constants from the SplitMix64 generator. All are odd, so they are invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list. Elements may be scalars or vectors."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.promote_types(values.dtype, np.int64)
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def iter_key_runs(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal keys."""
    boundaries = (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries, len(keys)])
        if end > start
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size, excluding each slice's last item, is below ``limit``."""
    return iter_key_runs(lengths_to_offsets(sizes)[:-1] // limit)


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list into a single Arrow binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_lists(
    column: ArrowColumn, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into flat values and offsets, treating nulls as empty lists."""
    packed = column.cast(pa.large_binary()).fill_null(b"")
    packed = packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


class KeyCounter:
    """Counts 64-bit keys across all batches of a task, using 16 bytes per distinct key."""

    def __init__(self) -> None:
        self._keys = np.empty(0, np.int64)
        self._counts = np.empty(0, np.int64)

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Update the counts and return the number of prior occurrences of each element of ``keys``."""
        unique_keys, counts = np.unique(keys, return_counts=True)
        positions = np.searchsorted(self._keys, unique_keys)
        is_new = positions == np.searchsorted(self._keys, unique_keys, side="right")
        self._keys = np.insert(self._keys, positions[is_new], unique_keys[is_new])
        self._counts = np.insert(self._counts, positions[is_new], 0)
        positions += lengths_to_offsets(is_new)[:-1]
        prior_counts = np.empty(len(keys), np.int64)
        prior_counts[np.argsort(keys, kind="stable")] = concat_ranges(
            self._counts[positions], counts
        )
        self._counts[positions] += counts
        return prior_counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so every output bit depends on all input bits."""
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (30, 27), strict=True):
        values = (values ^ (values >> shift)) * np.uint64(multiplier)
    return values ^ (values >> 31)


def hash_ranges(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial hash of each ``hashes[start:end]``, in constant time per range."""
    powers = np.cumprod(np.full(len(hashes) + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros_like(powers)
    np.cumsum(hashes * powers[:-1], out=prefix_sums[1:])
    inverse_powers = powers[::-1] * np.uint64(pow(_HASH_BASE, -len(powers), 1 << 64))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
