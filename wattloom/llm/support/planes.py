"""Byte-plane and bit-plane integer encoding. Grouping data by byte or bit position improves compression."""

from __future__ import annotations

import struct

import numpy as np
import zstandard

# Value count, minimum value, bytes per value, unsigned flag, compressed size.
_HEADER = struct.Struct("<QQB?Q")


def to_byte_planes(values: np.ndarray, width: int) -> np.ndarray:
    """Transpose values into one row for each of the `width` least significant bytes."""
    little_endian = np.ascontiguousarray(values, values.dtype.newbyteorder("<"))
    return np.ascontiguousarray(
        little_endian.view(np.uint8).reshape(-1, values.itemsize)[:, :width].T
    )


def from_byte_planes(planes: np.ndarray, itemsize: int) -> np.ndarray:
    values = np.zeros((planes.shape[1], itemsize), np.uint8)
    for position, plane in enumerate(planes):
        values[:, position] = plane
    return values.view(f"<u{itemsize}").ravel()


def to_bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Transpose values into one row for each of the `bits` least significant bits, packed eight values per byte."""
    byte_planes = to_byte_planes(values, -(-bits // 8))
    return np.stack(
        [np.packbits(byte_planes[bit // 8] & (1 << bit % 8)) for bit in range(bits)]
    )


def from_bit_planes(planes: np.ndarray, itemsize: int, count: int) -> np.ndarray:
    byte_planes = np.zeros((-(-len(planes) // 8), count), np.uint8)
    for bit, plane in enumerate(planes):
        byte_planes[bit // 8] |= np.unpackbits(plane, count=count) << bit % 8
    return from_byte_planes(byte_planes, itemsize)


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize and compress integer or boolean arrays into a single value for a binary column."""
    compressor = zstandard.ZstdCompressor(level=1)
    parts = []
    for array in arrays:
        min_value = int(array.min()) % (1 << 64) if len(array) else 0
        residuals = array.astype(np.uint64) - np.uint64(min_value)
        width = -(-int(residuals.max(initial=0)).bit_length() // 8)
        data = compressor.compress(to_byte_planes(residuals, width).tobytes())
        parts += [
            _HEADER.pack(
                len(array), min_value, width, array.dtype == np.uint64, len(data)
            ),
            data,
        ]
    return b"".join(parts)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of `pack`. uint64 arrays keep their dtype; all others are returned as int64."""
    decompressor = zstandard.ZstdDecompressor()
    arrays, offset = [], 0
    while offset < len(packed):
        count, min_value, width, is_unsigned, size = _HEADER.unpack_from(packed, offset)
        offset += _HEADER.size + size
        planes = np.frombuffer(
            decompressor.decompress(packed[offset - size : offset]), np.uint8
        ).reshape(width, count)
        values = from_byte_planes(planes, 1 << max(width - 1, 0).bit_length()).astype(
            np.uint64, copy=False
        )
        if min_value:
            values += np.uint64(min_value)
        arrays.append(values if is_unsigned else values.view(np.int64))
    return arrays
