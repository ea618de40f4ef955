"""A compressed file format for token IDs that supports random access.

Token IDs from consecutive documents are concatenated and split into fixed-size blocks. Each block
is transposed into planes, where a plane holds the same byte or bit position of every ID, and each
plane is stored as a Zstandard frame. High-order planes are nearly constant and compress to almost
nothing. All integers are little-endian::

    frames          4 byte planes or 32 bit planes per block, least significant first
    chunk index     int64 offset of each frame, followed by the end offset of the last frame
    document index  int64 document IDs; int64 document start offsets, then the total token count
    footer          int64 IDs per block, planes per block, block count, document count; magic bytes
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

from tickgate.llm.arrays import lengths_to_offsets
from tickgate.llm.tokenizing import TOKEN_ID_DTYPE

MAGIC = b"TGPLANE1"
PLANES = {"byte": 4, "bit": 32}

_FOOTER = struct.Struct("<4q8s")
_INDEX_ENTRY = np.dtype("<i8")


def to_planes(token_ids: np.ndarray, num_planes: int) -> np.ndarray:
    """Transpose a block of token IDs into a byte matrix with one row per plane."""
    byte_planes = np.ascontiguousarray(
        token_ids.astype(TOKEN_ID_DTYPE).view(np.uint8).reshape(-1, 4).T
    )
    if num_planes == PLANES["byte"]:
        return byte_planes
    return np.stack(
        [np.packbits(plane & 1 << bit) for plane in byte_planes for bit in range(8)]
    )


def from_planes(planes: list[np.ndarray], num_tokens: int) -> np.ndarray:
    """Reconstruct ``num_tokens`` token IDs from their byte or bit planes."""
    token_ids = np.zeros(num_tokens, TOKEN_ID_DTYPE)
    bit_width = 32 // len(planes)
    for plane_index, plane in enumerate(planes):
        values = plane if bit_width == 8 else np.unpackbits(plane, count=num_tokens)
        token_ids |= values.astype(TOKEN_ID_DTYPE) << plane_index * bit_width
    return token_ids


class PlaneWriter:
    """Streaming document writer that buffers less than one block of token IDs between calls."""

    def __init__(self, stream: BinaryIO, block_ids: int, num_planes: int, level: int):
        self._stream = stream
        self._block_ids = block_ids
        self._planes = num_planes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._waiting = np.zeros(0, TOKEN_ID_DTYPE)
        self._frame_sizes: list[int] = []
        self._doc_ids = [np.zeros(0, np.int64)]
        self._lengths = [np.zeros(0, np.int64)]

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given their concatenated ``token_ids`` delimited by ``offsets``."""
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(np.diff(offsets))
        buffer = np.concatenate([self._waiting, token_ids])
        while len(buffer) >= self._block_ids:
            block, buffer = np.split(buffer, [self._block_ids])
            self._write_block(block)
        self._waiting = buffer

    def finish(self) -> None:
        """Flush any partial block, then write the indexes and footer."""
        if len(self._waiting):
            self._write_block(self._waiting)
        doc_ids = np.concatenate(self._doc_ids)
        chunk_index = lengths_to_offsets(np.array(self._frame_sizes, np.int64))
        for index in (
            chunk_index,
            doc_ids,
            lengths_to_offsets(np.concatenate(self._lengths)),
        ):
            self._stream.write(index.astype(_INDEX_ENTRY).tobytes())
        num_blocks = len(self._frame_sizes) // self._planes
        self._stream.write(
            _FOOTER.pack(self._block_ids, self._planes, num_blocks, len(doc_ids), MAGIC)
        )

    def _write_block(self, token_ids: np.ndarray) -> None:
        for plane in to_planes(token_ids, self._planes):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._frame_sizes.append(len(frame))


class PlaneReader:
    """Random-access reader for token IDs. Document ``doc_ids[n]`` starts at ``starts[n]``."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        file_size = stream.seek(0, 2)
        footer = self._bytes(max(file_size - _FOOTER.size, 0), file_size)
        if len(footer) < _FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError("Not a complete file of token planes")
        self._block_ids, self._planes, num_blocks, num_docs, _ = _FOOTER.unpack(footer)
        num_frame_offsets = num_blocks * self._planes + 1
        index_end = file_size - _FOOTER.size
        index_bytes = self._bytes(
            index_end - _INDEX_ENTRY.itemsize * (num_frame_offsets + 2 * num_docs + 1),
            index_end,
        )
        self._chunk_index, self.doc_ids, self.starts = np.split(
            np.frombuffer(index_bytes, _INDEX_ENTRY),
            [num_frame_offsets, num_frame_offsets + num_docs],
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs in ``[start, end)``, reading only the blocks that contain them."""
        first_block, offset = divmod(start, self._block_ids)
        blocks = [
            self._block(block_index)
            for block_index in range(first_block, -(-end // self._block_ids))
        ]
        return np.concatenate([np.zeros(0, TOKEN_ID_DTYPE), *blocks])[
            offset : offset + end - start
        ]

    def _block(self, block_index: int) -> np.ndarray:
        offsets = self._chunk_index[block_index * self._planes :][: self._planes + 1]
        chunk = np.frombuffer(self._bytes(offsets[0], offsets[-1]), np.uint8)
        frames = np.split(chunk, offsets[1:-1] - offsets[0])
        planes = [
            np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames
        ]
        return from_planes(
            planes,
            min(self._block_ids, self.starts[-1] - block_index * self._block_ids),
        )

    def _bytes(self, start: int, end: int) -> bytes:
        self._stream.seek(int(start))
        return self._stream.read(int(end - start))
