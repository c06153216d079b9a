"""Token shard file format: token ids bit-packed to the minimum width for the vocabulary.

All numbers are little-endian. File layout, in order:

    blocks       ``block_ids`` ids each (fewer in the last), ``bits`` bits per id, LSB first
    block index  per block: file offset u64, size u32, CRC-32 u32
    documents    per document: doc_id i64, has_id u8, token offset u64, token count u64
    footer       bits u32, block_ids u32, token count u64, document count u64,
                 block index offset u64, and the eight magic bytes ``TGTOKEN1``

A training data loader can read shards without Spark: ``ShardReader(file).read(start, count)``
fetches only the blocks that contain the requested ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence
from typing import BinaryIO

import numpy as np

from tidegust.llm.encoding import ID_TYPE

BLOCK_IDS = 1 << 16

_MAGIC = b"TGTOKEN1"
_FOOTER = struct.Struct("<IIQQQ8s")
_BLOCK_DTYPE = np.dtype([("offset", "<u8"), ("size", "<u4"), ("crc", "<u4")])
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("start", "<i8"), ("count", "<i8")]
)

# Eight ids fill exactly ``bits`` bytes, so every eighth id has the same bit offset within a byte.
_LANES = 8


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack each id into ``bits`` bits, where ``bits`` is between 1 and 32."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit into {bits} bits")
    lanes = np.pad(ids, (0, -len(ids) % _LANES)).reshape(-1, _LANES)
    packed = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        shifted = lanes[:, lane].astype(np.uint64) << shift
        for i in range((shift + bits + 7) // 8):
            packed[:, byte_offset + i] |= (shifted >> 8 * i).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from bit-packed data."""
    n_rows = -(-count // _LANES)
    padded = data.ljust((n_rows + 1) * bits + 8, b"\0")
    ids = np.empty((n_rows, _LANES), ID_TYPE)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        windows = np.ndarray((n_rows,), "<u8", padded, byte_offset, (bits,))
        ids[:, lane] = windows >> shift & (1 << bits) - 1
    return ids.ravel()[:count]


class ShardWriter:
    """Streaming shard writer that buffers less than one block of ids between calls."""

    def __init__(self, file: BinaryIO, bits: int, block_ids: int = BLOCK_IDS):
        self.file = file
        self.bits = bits
        self.block_ids = block_ids
        self.n_ids = self.n_documents = 0
        self._pending = np.empty(0, ID_TYPE)
        self._blocks: list[tuple[int, int, int]] = []
        self._documents: list[bytes] = []

    def add(
        self, doc_ids: Sequence[int | None], ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, where document ``i`` consists of ``ids[offsets[i]:offsets[i + 1]]``."""
        entries = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        entries["doc_id"] = [doc_id or 0 for doc_id in doc_ids]
        entries["has_id"] = [doc_id is not None for doc_id in doc_ids]
        entries["start"], entries["count"] = self.n_ids + offsets[:-1], np.diff(offsets)
        self._documents.append(entries.tobytes())
        self.n_documents += len(doc_ids)
        self.n_ids += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self.block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._pending):
            self._write_block()
        footer = (
            self.bits,
            self.block_ids,
            self.n_ids,
            self.n_documents,
            self.file.tell(),
            _MAGIC,
        )
        self.file.write(np.array(self._blocks, _BLOCK_DTYPE).tobytes())
        self.file.write(b"".join(self._documents))
        self.file.write(_FOOTER.pack(*footer))

    def _write_block(self) -> None:
        block = pack_bits(self._pending[: self.block_ids], self.bits)
        self._pending = self._pending[self.block_ids :]
        self._blocks.append((self.file.tell(), len(block), zlib.crc32(block)))
        self.file.write(block)


class ShardReader:
    """Random-access reader for a seekable shard file. Raises ``ValueError`` on corrupt data."""

    def __init__(self, file: BinaryIO):
        self.file = file
        footer = self._bytes(max(file.seek(0, 2) - _FOOTER.size, 0), _FOOTER.size)
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("not a token shard, or one that was cut short")
        self.bits, self.block_ids, self.n_ids, n_documents, index_offset, _ = (
            _FOOTER.unpack(footer)
        )
        index_size = -(-self.n_ids // self.block_ids) * _BLOCK_DTYPE.itemsize
        self._blocks = np.frombuffer(
            self._bytes(index_offset, index_size), _BLOCK_DTYPE
        )
        entries = self._bytes(
            index_offset + index_size, n_documents * _DOCUMENT_DTYPE.itemsize
        )
        self.documents = np.frombuffer(entries, _DOCUMENT_DTYPE)

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids starting at token offset ``start`` in this shard."""
        if not 0 <= start <= start + count <= self.n_ids:
            raise IndexError(
                f"{count} ids from {start} are not within the shard's {self.n_ids}"
            )
        first_block, offset = divmod(start, self.block_ids)
        block_indices = range(first_block, -(-(start + count) // self.block_ids))
        blocks = [np.empty(0, ID_TYPE), *map(self._block, block_indices)]
        return np.concatenate(blocks)[offset : offset + count]

    def document(self, index: int) -> np.ndarray:
        """Read the token ids of the document at ``index`` in this shard."""
        entry = self.documents[index]
        return self.read(int(entry["start"]), int(entry["count"]))

    def _block(self, index: int) -> np.ndarray:
        offset, size, crc = self._blocks[index].tolist()
        data = self._bytes(offset, size)
        if zlib.crc32(data) != crc:
            raise ValueError(f"block {index} of the token shard is damaged")
        count = min(self.block_ids, self.n_ids - index * self.block_ids)
        return unpack_bits(data, self.bits, count)

    def _bytes(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)
