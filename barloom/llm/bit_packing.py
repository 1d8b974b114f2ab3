"""Token file format: fixed-width, bit-packed ids in independently readable blocks.

All numbers are little-endian::

    header    "BPK1", bits per id (uint32), ids per block (uint32), number of ids (uint64)
    offsets   file offset of each block, then the end offset of the last block (uint64 each)
    blocks    id i of a block occupies bits [i * width, (i + 1) * width), least significant bit first

The last block is zero-padded to a multiple of eight ids.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np

IDS_PER_BLOCK = 4096
_MAGIC = b"BPK1"
_HEADER = "<4sIIQ"
_HEADER_BYTES = struct.calcsize(_HEADER)


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every id below ``vocabulary_size``."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into ``width`` bits each, vectorized over groups of eight ids, which fill exactly ``width`` bytes."""
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"id {ids.max()} does not fit in {width} bits")
    groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), width), np.uint8)
    for slot in range(8):
        byte_offset, shift = divmod(slot * width, 8)
        shifted = (groups[:, slot].astype("<u8") << shift).view(np.uint8).reshape(-1, 8)
        for i in range((shift + width + 7) // 8):
            packed[:, byte_offset + i] |= shifted[:, i]
    return packed.tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    """Decode the output of ``pack``, including its zero padding."""
    padded = data + bytes(width + 8)
    groups = np.empty((len(data) // width, 8), np.uint32)
    for slot in range(8):
        byte_offset, shift = divmod(slot * width, 8)
        groups[:, slot] = (
            np.ndarray(len(groups), "<u8", padded, byte_offset, (width,)) >> shift
            & (1 << width) - 1
        )
    return groups.ravel()


def write_ids(file: BinaryIO, ids: np.ndarray, width: int) -> None:
    """Write a complete token file."""
    num_blocks = -(-len(ids) // IDS_PER_BLOCK)
    id_offsets = np.minimum(
        np.arange(num_blocks + 1) * IDS_PER_BLOCK, len(ids) + -len(ids) % 8
    )
    byte_offsets = _HEADER_BYTES + 8 * (num_blocks + 1) + id_offsets // 8 * width
    file.write(
        struct.pack(_HEADER, _MAGIC, width, IDS_PER_BLOCK, len(ids))
        + byte_offsets.astype("<u8").tobytes()
    )
    for start in range(0, len(ids), 32 * IDS_PER_BLOCK):
        file.write(pack(ids[start : start + 32 * IDS_PER_BLOCK], width))


class TokenFile:
    """Random-access reader for an open token file. It does not need Spark, so a training loop can use it directly."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        magic, self.width, self._block_ids, self.n_tokens = struct.unpack(
            _HEADER, self._read(0, _HEADER_BYTES)
        )
        if magic != _MAGIC:
            raise ValueError("not a token file")
        num_blocks = -(-self.n_tokens // self._block_ids)
        self._offsets = np.frombuffer(
            self._read(_HEADER_BYTES, 8 * (num_blocks + 1)), "<u8"
        ).tolist()

    def ids(self, start: int, count: int) -> np.ndarray:
        """Return ``count`` ids from index ``start``, reading only the blocks that contain them."""
        if not 0 <= start <= start + count <= self.n_tokens:
            raise IndexError(f"ids {start} to {start + count} of {self.n_tokens}")
        first_block, index_in_block = divmod(start, self._block_ids)
        start_byte = self._offsets[first_block]
        end_byte = self._offsets[-(-(start + count) // self._block_ids)]
        return unpack(self._read(start_byte, end_byte - start_byte), self.width)[
            index_in_block : index_in_block + count
        ]

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        if len(data := self._file.read(size)) != size:
            raise ValueError("the token file is cut short")
        return data
