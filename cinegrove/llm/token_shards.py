"""Shard file format: fixed-width, bit-packed token IDs in byte-aligned blocks.

A 16-byte header stores the magic bytes, the bits per ID and the IDs per block. The IDs follow,
least significant bit first, and the last block is zero-padded. All blocks have the same size, so
any block's offset can be computed without reading the others.
"""

import os
import struct
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.fs

from cinegrove.llm.tokenizing import TOKEN_ID_DTYPE

IDS_PER_BLOCK = 1024

_HEADER = struct.Struct("<8sII")
_MAGIC_BYTES = b"TOKBITS1"
# Map Hadoop filesystem schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def pack_ids(ids: np.ndarray, bit_width: int) -> np.ndarray:
    """Bit-pack each group of eight IDs into ``bit_width`` bytes. The count must be a multiple of 8."""
    id_groups = ids.reshape(-1, 8)
    words = np.zeros((len(id_groups), -(-bit_width // 8)), "<u8")
    for lane in range(8):
        word_index, shift = divmod(lane * bit_width, 64)
        values = id_groups[:, lane].astype(np.uint64)
        words[:, word_index] |= values << shift
        if shift + bit_width > 64:
            words[:, word_index + 1] |= values >> (64 - shift)
    return words.view(np.uint8)[:, :bit_width].ravel()


def unpack_ids(packed: bytes, bit_width: int) -> np.ndarray:
    """Unpack token IDs encoded by ``pack_ids``."""
    id_groups = np.empty((len(packed) // bit_width, 8), TOKEN_ID_DTYPE)
    padded = packed + bytes(bit_width + 8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        words = np.ndarray(len(id_groups), "<u8", padded, byte_offset, (bit_width,))
        id_groups[:, lane] = (words >> shift) & ((1 << bit_width) - 1)
    return id_groups.ravel()


class ShardWriter:
    """Appends token IDs to a new shard file. Use as a context manager."""

    def __init__(self, path: str, bit_width: int) -> None:
        filesystem, file_path = _resolve_filesystem(path)
        filesystem.create_dir(file_path.rpartition("/")[0])
        self._stream = filesystem.open_output_stream(file_path, compression=None)
        self._stream.write(_HEADER.pack(_MAGIC_BYTES, bit_width, IDS_PER_BLOCK))
        self._bits = bit_width
        self._pending = np.empty(0, TOKEN_ID_DTYPE)
        self.count = 0

    def __enter__(self) -> "ShardWriter":
        return self

    def __exit__(self, *exc_info) -> None:
        with self._stream:
            self._write_blocks(np.zeros(-self.count % IDS_PER_BLOCK, TOKEN_ID_DTYPE))

    def append(self, ids: np.ndarray) -> None:
        """Append token IDs, which must fit the shard's bit width."""
        if int(ids.max(initial=0)) >> self._bits:
            raise ValueError(f"id {ids.max()} does not fit {self._bits} bits")
        self.count += len(ids)
        self._write_blocks(ids)

    def _write_blocks(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self._pending, ids])
        full_blocks, self._pending = np.split(
            ids, [len(ids) - len(ids) % IDS_PER_BLOCK]
        )
        self._stream.write(pa.py_buffer(pack_ids(full_blocks, self._bits)))


class ShardReader:
    """Random-access shard file reader that does not require Spark. Use as a context manager."""

    def __init__(self, path: str) -> None:
        filesystem, file_path = _resolve_filesystem(path)
        self._file = filesystem.open_input_file(file_path)
        magic, self.bits, self._block_ids = _HEADER.unpack(
            self._file.read(_HEADER.size)
        )
        if magic != _MAGIC_BYTES:
            raise ValueError(f"{path} is no token shard")

    def __enter__(self) -> "ShardReader":
        return self

    def __exit__(self, *exc_info) -> None:
        self._file.close()

    def block_offset(self, block_index: int) -> int:
        """Return the byte offset of a block."""
        return _HEADER.size + block_index * self._block_ids * self.bits // 8

    def read(self, position: int, count: int) -> np.ndarray:
        """Return ``count`` IDs starting at ``position``, reading only the blocks that contain them."""
        first_block, offset_in_block = divmod(position, self._block_ids)
        start_byte = self.block_offset(first_block)
        end_byte = self.block_offset(-(-(position + count) // self._block_ids))
        if end_byte > self._file.size():
            raise IndexError(f"the shard ends before id {position + count}")
        ids = unpack_ids(
            self._file.read_at(end_byte - start_byte, start_byte), self.bits
        )
        return ids[offset_in_block : offset_in_block + count]


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    parsed_url = urlparse(path)
    if parsed_url.scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), os.path.abspath(parsed_url.path)
    scheme = _SCHEME_ALIASES.get(parsed_url.scheme, parsed_url.scheme)
    return pyarrow.fs.FileSystem.from_uri(parsed_url._replace(scheme=scheme).geturl())
