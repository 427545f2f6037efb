"""Packed token file format: blocks of fixed-width token IDs, with offsets for random access.

All numbers are little-endian, and IDs are packed least significant bit first. The sections, in file order, are:

=============  ============================================================================
blocks         ``block_ids`` IDs each (the last may be shorter); each is byte-aligned
block offsets  int64 byte offset per block, plus an end offset
id offsets     int64 token offset per document, plus an end offset
doc ids        int64 per document
null flags     one byte per document: 1 if its doc ID is null
footer         ``TOKPACK1``, bit width and ``block_ids`` (uint32), token and document
               counts (uint64)
=============  ============================================================================
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import lengths_to_bounds
from tillhouse.llm.workers import resolve_file_system

BLOCK_IDS = 4096

_MAGIC = b"TOKPACK1"
_FOOTER = struct.Struct("<8sIIQQ")


def required_bit_width(max_id: int) -> int:
    """Return the minimum bit width needed to represent IDs from 0 to ``max_id``."""
    return max(max_id.bit_length(), 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack IDs of up to 32 bits. Each group of eight takes ``bits`` bytes; the last group is zero-padded."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 2**bits:
        raise ValueError(f"an id does not fit into {bits} bits")
    packed = np.zeros((-(-len(ids) // 8), bits), np.uint8)
    for lane in range(8):
        offset, shift = divmod(lane * bits, 8)
        shifted = ids[lane::8].astype(np.uint64) << np.uint64(shift)
        for byte in range(-(-(shift + bits) // 8)):
            packed[: len(shifted), offset + byte] |= (
                shifted >> np.uint64(8 * byte)
            ).astype(np.uint8)
    return packed.tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Decode the IDs encoded by ``pack``, including any zero padding."""
    n_groups = len(packed) // bits
    padded = packed + bytes(bits + 8)
    ids = np.empty((n_groups, 8), "<u4")
    for lane in range(8):
        offset, shift = divmod(lane * bits, 8)
        ids[:, lane] = (
            np.ndarray(n_groups, "<u8", padded, offset, (bits,)) >> np.uint64(shift)
        ) & np.uint64(2**bits - 1)
    return ids.ravel()


class PackedWriter:
    """Streaming writer for a packed token file. The file is incomplete until ``finish`` is called."""

    def __init__(self, location: str, bits: int):
        fs, path = resolve_file_system(location)
        fs.create_dir(path.rpartition("/")[0])
        self._stream = fs.open_output_stream(path, compression=None)
        self._bits = bits
        self._unwritten = np.empty(0, np.uint32)
        self._doc_ids: list[pa.Array] = []
        self._lengths: list[np.ndarray] = []
        self.n_tokens = self.n_documents = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents, given their concatenated token IDs and per-document token counts."""
        buffered = np.concatenate((self._unwritten, ids))
        flush_count = len(buffered) - len(buffered) % BLOCK_IDS
        self._stream.write(pack(buffered[:flush_count], self._bits))
        self._unwritten = buffered[flush_count:]
        # Copy the doc IDs, because a slice would keep the entire batch's text in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(lengths)
        self.n_tokens += len(ids)
        self.n_documents += len(doc_ids)

    def finish(self) -> None:
        """Flush the last block, write the index and footer, and close the file."""
        with self._stream as stream:
            stream.write(pack(self._unwritten, self._bits))
            block_offsets = np.append(
                np.arange(0, self.n_tokens, BLOCK_IDS) * self._bits // 8, stream.tell()
            )
            doc_ids = pa.concat_arrays(self._doc_ids)
            for section in (
                block_offsets,
                lengths_to_bounds(np.concatenate(self._lengths)),
                doc_ids.fill_null(0).to_numpy(),
            ):
                stream.write(section.astype("<i8").tobytes())
            stream.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
            stream.write(
                _FOOTER.pack(
                    _MAGIC, self._bits, BLOCK_IDS, self.n_tokens, self.n_documents
                )
            )


class PackedFile:
    """Random-access reader for a packed token file. Use as a context manager; no Spark session is required."""

    def __init__(self, location: str):
        fs, path = resolve_file_system(location)
        self._file = fs.open_input_file(path)
        footer_offset = self._file.size() - _FOOTER.size
        footer = self._file.read_at(_FOOTER.size, max(footer_offset, 0))
        if footer_offset < 0 or not footer.startswith(_MAGIC):
            raise ValueError(f"{location} is not a finished token file")
        _, self.bits, self._block_ids, self.n_tokens, n_documents = _FOOTER.unpack(
            footer
        )
        sections = np.cumsum(
            [-(-self.n_tokens // self._block_ids) + 1, n_documents + 1, n_documents]
        ).tolist()
        index_size = 8 * sections[-1] + n_documents
        index = self._file.read_at(index_size, footer_offset - index_size)
        self._block_offsets, self.bounds, doc_ids = np.split(
            np.frombuffer(index, "<i8", sections[-1]), sections[:-1]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=8 * sections[-1])
        )

    def __enter__(self) -> PackedFile:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at positions ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"positions {start} to {stop} are not within the file's {self.n_tokens} ids"
            )
        first_block, offset = divmod(start, self._block_ids)
        start_byte, end_byte = self._block_offsets[
            [first_block, -(-stop // self._block_ids)]
        ].tolist()
        return unpack(self._file.read_at(end_byte - start_byte, start_byte), self.bits)[
            offset : offset + stop - start
        ]

    def document(self, index: int) -> np.ndarray:
        """Return the token IDs of the document at the given zero-based index."""
        return self.tokens(self.bounds[index], self.bounds[index + 1])
