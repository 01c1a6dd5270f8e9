"""A random-access file format for token ids: fixed-size chunks, each stored as compressed byte or bit planes.

    planes of chunk 0 | planes of chunk 1 | ... | chunk index | trailer

Each plane is one Zstandard frame with a checksum. The chunk index holds the offset of every frame and then of the
index itself, as little-endian 64-bit integers. Only the last chunk may be partial.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from wattloom.llm.support import planes

_MAGIC = b"WLPLANE1"
# Number of ids, offset of the chunk index, bits per id, bit-plane flag, ids per chunk, magic.
_TRAILER = struct.Struct("<QQB?I8s")


@dataclass(frozen=True)
class PlaneLayout:
    """Storage layout for ids below `2 ** id_bits`, transposed into byte planes or, if `by_bit`, into bit planes."""

    id_bits: int = 16
    by_bit: bool = False
    chunk_ids: int = 1 << 18

    def __post_init__(self) -> None:
        if not 1 <= self.id_bits <= 32 or self.chunk_ids < 1:
            raise ValueError("id_bits must be between 1 and 32 and chunk_ids positive")

    @property
    def plane_count(self) -> int:
        return self.id_bits if self.by_bit else -(-self.id_bits // 8)


class PlaneWriter:
    """Appends ids to a stream, buffering less than one chunk between calls."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout, level: int = 3):
        self.count = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._waiting = np.empty(0, np.uint32)
        self._frames = [0]

    def append(self, ids: np.ndarray) -> None:
        if len(ids) and (ids.min() < 0 or int(ids.max()) >> self._layout.id_bits):
            raise ValueError(f"an id does not fit into {self._layout.id_bits} bits")
        self.count += len(ids)
        self._waiting = np.concatenate([self._waiting, ids.astype(np.uint32)])
        while len(self._waiting) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk()
        layout = self._layout
        trailer = _TRAILER.pack(
            self.count,
            self._frames[-1],
            layout.id_bits,
            layout.by_bit,
            layout.chunk_ids,
            _MAGIC,
        )
        self._stream.write(np.array(self._frames, "<u8").tobytes() + trailer)

    def _write_chunk(self) -> None:
        chunk, self._waiting = np.split(self._waiting, [self._layout.chunk_ids])
        transpose = (
            planes.to_bit_planes if self._layout.by_bit else planes.to_byte_planes
        )
        for plane in transpose(chunk, self._layout.plane_count):
            frame = self._compressor.compress(plane.tobytes())
            self._stream.write(frame)
            self._frames.append(self._frames[-1] + len(frame))


class PlaneReader:
    """Reads any range of ids by decompressing only the chunks that overlap it."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = max(file.size() - _TRAILER.size, 0)
        trailer = file.read_at(_TRAILER.size, trailer_offset)
        if len(trailer) < _TRAILER.size or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete file of token ids")
        self.count, index_offset, *layout, _ = _TRAILER.unpack(trailer)
        self.layout = PlaneLayout(*layout)
        self._file = file
        self._frames = np.frombuffer(
            file.read_at(trailer_offset - index_offset, index_offset), "<u8"
        ).tolist()
        self._last = (-1, np.empty(0, "<u4"))

    def read(self, start: int, count: int) -> np.ndarray:
        if not 0 <= start <= start + count <= self.count:
            raise IndexError(
                f"ids {start} to {start + count} are not among the file's {self.count}"
            )
        chunk_size = self.layout.chunk_ids
        parts = [
            self._chunk(chunk_idx)[
                max(start - chunk_idx * chunk_size, 0) : start
                + count
                - chunk_idx * chunk_size
            ]
            for chunk_idx in range(
                start // chunk_size, -(-(start + count) // chunk_size)
            )
        ]
        return np.concatenate([np.empty(0, "<u4"), *parts])

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        if self._last[0] != chunk_idx:
            layout = self.layout
            offsets = self._frames[
                chunk_idx * layout.plane_count : (chunk_idx + 1) * layout.plane_count
                + 1
            ]
            buf = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
            raw = [
                zstandard.decompress(buf[start - offsets[0] : end - offsets[0]])
                for start, end in pairwise(offsets)
            ]
            rows = np.frombuffer(b"".join(raw), np.uint8).reshape(len(raw), -1)
            count = min(layout.chunk_ids, self.count - chunk_idx * layout.chunk_ids)
            ids = (
                planes.from_bit_planes(rows, 4, count)
                if layout.by_bit
                else planes.from_byte_planes(rows, 4)
            )
            self._last = (chunk_idx, ids)
        return self._last[1]
