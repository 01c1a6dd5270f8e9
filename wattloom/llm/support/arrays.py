"""NumPy helpers for ragged data, stored as one flat array plus row lengths."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash

# Small enough for one chunk's arrays to fit in the CPU cache.
_VALUES_PER_STEP = 1 << 15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def reduce_by_group(
    ufunc: np.ufunc,
    group_ids: np.ndarray,
    values: np.ndarray,
    n_groups: int,
    initial: int = 0,
) -> np.ndarray:
    """Reduce integers by group using `ufunc`. Group ids must be less than `n_groups`."""
    result = np.full(n_groups, initial, np.int64)
    ufunc.at(result, group_ids, values.astype(np.int64, copy=False))
    return result


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the stable `argsort` of an integer array."""
    return _sort_with_indices(values)[0]


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted values. Packing indices into the low bits allows a faster, plain sort."""
    if not len(values):
        return np.empty(0, np.int64), values
    min_value = int(values.min())
    index_bits = len(values).bit_length()
    truncated_bits = max(
        (int(values.max()) - min_value).bit_length() + index_bits - 64, 0
    )
    packed = np.empty(len(values), np.uint64)
    for start in range(0, len(values), _VALUES_PER_STEP):
        chunk = packed[start : start + _VALUES_PER_STEP]
        chunk[:] = values[start : start + _VALUES_PER_STEP]
        chunk -= np.uint64(min_value % (1 << 64))
        chunk >>= np.uint64(truncated_bits)
        chunk <<= np.uint64(index_bits)
        chunk |= np.arange(start, start + len(chunk), dtype=np.uint64)
    packed.sort()
    packed &= np.uint64((1 << index_bits) - 1)
    order = packed.view(np.int64)
    sorted_values = values.take(order)
    if truncated_bits and (sorted_values[1:] < sorted_values[:-1]).any():
        # Values can be out of order only if they differ solely in the truncated bits, and merging sorted runs is cheap.
        merge_order = np.argsort(sorted_values, kind="stable")
        return order[merge_order], sorted_values[merge_order]
    return order, sorted_values


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct integers and the inverse indices that reconstruct `values`."""
    order, sorted_values = _sort_with_indices(values)
    is_first = differs_from_previous(sorted_values)
    inverse = np.empty(len(values), np.int64)
    last_idx = -1
    for start in range(0, len(values), _VALUES_PER_STEP):
        chunk = is_first[start : start + _VALUES_PER_STEP].astype(np.int64)
        chunk[0] += last_idx
        inverse[order[start : start + _VALUES_PER_STEP]] = np.cumsum(chunk, out=chunk)
        last_idx = chunk[-1]
    return sorted_values.compress(is_first), inverse


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend(sequences: np.ndarray, elements: np.ndarray) -> np.ndarray:
    """Return the updated sequence hashes after appending one element to each sequence."""
    return mix64(sequences * np.uint64(0x9E3779B97F4A7C15) + elements)


def hash_each(values: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return hash_each(
        data[start:end]
        for start, end in zip(memoryview(starts), memoryview(ends), strict=True)
    )


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer (zero-copy) and offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets. Inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
