"""Shard file format: blocks of fixed-width, bit-packed token ids, with block and document indexes.

    blocks      up to ``block_ids`` ids each, least significant bit first, byte-aligned
    offsets     uint64 per block, plus a final end offset: the block's byte offset in the file
    checksums   uint32 per block: the CRC-32 of its bytes
    documents   per document: id (int64), whether the id is non-null (bool), and length (int64)
    footer      bits, block_ids, block count, document count (uint64 each), and the magic bytes

All numbers are little-endian.
"""

import struct
import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from gleanery.llm.arrays import Ragged, lengths_to_offsets

_MAGIC = b"TOKBITS1"
_FOOTER_FORMAT = "<4Q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("length", "<i8")])


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack each id into ``bit_width`` bits (at most 32), using eight lanes for byte alignment."""
    lanes = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(lanes), bit_width), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        shifted = lanes[:, lane].astype(np.uint64) << shift
        for byte in range((shift + bit_width + 7) // 8):
            packed[:, byte_offset + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * bit_width + 7) // 8]


def unpack_bits(data: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from the output of ``pack_bits``."""
    lanes = np.empty(((count + 7) // 8, 8), "<u4")
    padded = data + bytes(bit_width + 8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        words = np.ndarray(len(lanes), "<u8", padded, byte_offset, (bit_width,))
        lanes[:, lane] = (words >> shift) & ((1 << bit_width) - 1)
    return lanes.ravel()[:count]


class ShardWriter:
    """Streams documents to a shard file, buffering only the indexes and a partial block of ids."""

    def __init__(self, file: BinaryIO, bit_width: int, block_ids: int):
        self._file = file
        self._bits = bit_width
        self._block_ids = block_ids
        self._waiting = np.empty(0, np.uint32)
        self._sizes: list[int] = []
        self._checksums: list[int] = []
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]

    def add(self, doc_ids: pa.Array, ids: Ragged) -> None:
        entries = np.empty(len(ids), _DOCUMENT_DTYPE)
        entries["id"] = doc_ids.fill_null(0).to_numpy()
        entries["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        entries["length"] = ids.lengths
        self._documents.append(entries)
        self._waiting = np.concatenate([self._waiting, ids.values])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> np.ndarray:
        """Flush the last block, write the indexes and footer, and return the document index."""
        if len(self._waiting):
            self._write_block()
        documents = np.concatenate(self._documents)
        self._file.write(
            lengths_to_offsets(np.array(self._sizes)).astype("<u8").tobytes()
        )
        self._file.write(np.array(self._checksums, "<u4").tobytes())
        self._file.write(documents.tobytes())
        counts = len(self._sizes), len(documents)
        self._file.write(
            struct.pack(_FOOTER_FORMAT, self._bits, self._block_ids, *counts, _MAGIC)
        )
        return documents

    def _write_block(self) -> None:
        block = pack_bits(self._waiting[: self._block_ids], self._bits)
        self._waiting = self._waiting[self._block_ids :]
        self._file.write(block)
        self._sizes.append(len(block))
        self._checksums.append(zlib.crc32(block))


class ShardReader:
    """Random-access shard reader. Document ``i`` spans tokens ``[starts[i], starts[i + 1])``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER_BYTES
        footer = file.read_at(_FOOTER_BYTES, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        self.bits, self._block_ids, num_blocks, num_docs, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        index_dtype = np.dtype(
            [
                ("offsets", "<u8", (num_blocks + 1,)),
                ("checksums", "<u4", (num_blocks,)),
                ("documents", _DOCUMENT_DTYPE, (num_docs,)),
            ]
        )
        (index,) = np.frombuffer(
            file.read_at(index_dtype.itemsize, footer_offset - index_dtype.itemsize),
            index_dtype,
        )
        self._offsets = index["offsets"].tolist()
        self._checksums = index["checksums"]
        documents = index["documents"]
        self.doc_ids = pa.array(documents["id"].copy(), mask=~documents["has_id"])
        self.starts = lengths_to_offsets(documents["length"])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        first_block, offset = divmod(start, self._block_ids)
        blocks = map(self._block, range(first_block, -(-end // self._block_ids)))
        return np.concatenate([np.empty(0, "<u4"), *blocks])[
            offset : offset + end - start
        ]

    def _block(self, block_index: int) -> np.ndarray:
        start, end = self._offsets[block_index : block_index + 2]
        data = self._file.read_at(end - start, start)
        if zlib.crc32(data) != self._checksums[block_index]:
            raise ValueError(f"block {block_index} of the token file is damaged")
        count = min(self._block_ids, self.starts[-1] - block_index * self._block_ids)
        return unpack_bits(data, self.bits, count)
