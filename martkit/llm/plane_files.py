"""Shard file format for token ids: fixed-size blocks stored as compressed bit or byte planes.

All numbers are little-endian. A shard contains, in order:

- for each block, one zstandard frame per plane, least significant first. Plane ``p`` holds bit or
  byte ``p`` of every id in the block, so unused high bits of 32-bit ids take almost no space;
- the chunk index: the file offset of every frame and the end offset of the last, as int64;
- the document ids, followed by each document's token count, as int64;
- the trailer: ids per block, bits per plane, token count, document count and magic bytes.

Every block except the last is full, and any token id can be accessed by reading a single block.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import zstandard

from martkit.llm.tokens import TOKEN_ID_DTYPE

_TRAILER = struct.Struct("<4q8s")
_MAGIC = b"IDPLANE1"
_INT64_DTYPE = np.dtype("<i8")


@dataclass(frozen=True)
class ShardLayout:
    """A shard's block size in token ids and its plane width (1 or 8 bits per id)."""

    block_ids: int = 1 << 16
    plane_bits: int = 8

    def __post_init__(self):
        if self.block_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError(
                "a block holds at least one id, and a plane 1 or 8 bits of each"
            )

    @property
    def n_planes(self) -> int:
        return 8 * TOKEN_ID_DTYPE.itemsize // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        """Transpose a block into one row of bytes per plane."""
        id_bytes = ids.view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize)
        if self.plane_bits == 1:
            return np.packbits(
                np.unpackbits(id_bytes, axis=1, bitorder="little").T, axis=1
            )
        return id_bytes.T

    def from_planes(self, planes: list[np.ndarray], n_ids: int) -> np.ndarray:
        """Reconstruct a block's token ids from its planes; the inverse of ``to_planes``."""
        if self.plane_bits == 1:
            bits = np.column_stack(
                [np.unpackbits(plane, count=n_ids) for plane in planes]
            )
            return np.packbits(bits, bitorder="little").view(TOKEN_ID_DTYPE)
        return np.column_stack(planes).ravel().view(TOKEN_ID_DTYPE)


class ShardWriter:
    """Writes documents to a stream, buffering less than one block of token ids."""

    def __init__(self, stream: BinaryIO, layout: ShardLayout):
        self._stream = stream
        self._layout = layout
        self._packer = zstandard.ZstdCompressor(write_checksum=True)
        self._waiting = np.empty(0, TOKEN_ID_DTYPE)
        self._offsets = [0]
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []

    def add(self, doc_ids: list[int], ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents whose token ids are concatenated in ``ids``."""
        self.doc_ids += doc_ids
        self.lengths += lengths.tolist()
        ids = np.concatenate([self._waiting, ids], dtype=TOKEN_ID_DTYPE)
        block_size = self._layout.block_ids
        *blocks, self._waiting = np.split(
            ids, range(block_size, len(ids) + 1, block_size)
        )
        for block in blocks:
            self._write_block(block)

    def finish(self) -> None:
        """Flush the last block, then write the indexes and the trailer."""
        if len(self._waiting):
            self._write_block(self._waiting)
        self._stream.write(
            np.array(
                self._offsets + self.doc_ids + self.lengths, _INT64_DTYPE
            ).tobytes()
        )
        layout = self._layout.block_ids, self._layout.plane_bits
        self._stream.write(
            _TRAILER.pack(*layout, sum(self.lengths), len(self.lengths), _MAGIC)
        )

    def _write_block(self, ids: np.ndarray) -> None:
        for plane in self._layout.to_planes(ids):
            frame = self._packer.compress(plane.tobytes())
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class ShardReader:
    """Reads any range of token ids from a seekable shard stream. Corrupt frames raise an error."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        trailer_offset = stream.seek(0, 2) - _TRAILER.size
        trailer = self._bytes(max(trailer_offset, 0), _TRAILER.size)
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        *layout, self.n_ids, n_documents, _ = _TRAILER.unpack(trailer)
        self.layout = ShardLayout(*layout)
        n_offsets = -(-self.n_ids // self.layout.block_ids) * self.layout.n_planes + 1
        index_size = (n_offsets + 2 * n_documents) * _INT64_DTYPE.itemsize
        index = np.frombuffer(
            self._bytes(trailer_offset - index_size, index_size), _INT64_DTYPE
        )
        self._offsets = index[:n_offsets].tolist()
        self.doc_ids, self.lengths = index[n_offsets:].reshape(2, -1)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)`` within the shard."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(
                f"ids {start} to {end} lie outside a shard of {self.n_ids}"
            )
        block_size = self.layout.block_ids
        blocks = map(self._block, range(start // block_size, -(-end // block_size)))
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *blocks])[
            start % block_size :
        ][: end - start]

    def _block(self, block_idx: int) -> np.ndarray:
        block_size = self.layout.block_ids
        n_planes = self.layout.n_planes
        offsets = self._offsets[block_idx * n_planes : (block_idx + 1) * n_planes + 1]
        frames = self._bytes(offsets[0], offsets[-1] - offsets[0])
        relative_offsets = [offset - offsets[0] for offset in offsets]
        planes = [
            np.frombuffer(zstandard.decompress(frames[start:end]), np.uint8)
            for start, end in zip(relative_offsets, relative_offsets[1:])
        ]
        return self.layout.from_planes(
            planes, min(block_size, self.n_ids - block_idx * block_size)
        )

    def _bytes(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)
