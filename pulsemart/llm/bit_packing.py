"""A bit-packed file format for token ids, using the minimum bit width for the vocabulary.

All numbers are little-endian::

    blocks      ``width``-bit token ids, LSB first; each block is padded to a multiple of 8 ids
    int64[]     byte offset of each block, plus the end of the last block
    int64[]     token offset of each block, plus the total token count
    int64[]     token offset of each document, plus the total token count
    int64[]     document ids, ascending
    footer      block count, document count, ``width`` and file signature

Documents never span blocks. Eight ids fill exactly ``width`` bytes, so the n-th id of every group
can be unpacked in one strided pass, and any id can be read without a sequential scan.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

from pulsemart.llm.arrays import sliding_byte_view, sizes_to_offsets

SIGNATURE = b"PMTOKEN1"

_FOOTER = struct.Struct("<qqq8s")


def id_width(max_id: int) -> int:
    """Return the minimum bit width for ids up to and including ``max_id``."""
    return max(1, max_id.bit_length())


def pack_bits(token_ids: np.ndarray, width: int) -> bytes:
    """Pack token ids into ``width`` bits each, zero-padded to a multiple of eight ids."""
    if len(token_ids) and int(token_ids.max()) >> width:
        raise ValueError(f"Id {token_ids.max()} does not fit into {width} bits.")
    groups = np.pad(token_ids, (0, -len(token_ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), width), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for byte in range((shift + width + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()


def unpack_bits(data: bytes, width: int) -> np.ndarray:
    """Unpack token ids written by ``pack_bits``, including any padding."""
    words = sliding_byte_view(np.frombuffer(data, np.uint8), "<u8")
    groups = np.empty((len(data) // width, 8), "<u4")
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        groups[:, lane] = words[first_byte::width] >> shift & (1 << width) - 1
    return groups.ravel()


class TokenFileWriter:
    """Writes a token file block by block. Documents must be added in ascending id order."""

    def __init__(self, stream: BinaryIO, width: int) -> None:
        self._stream = stream
        self._width = width
        self._block_bytes: list[int] = []
        self._lengths: list[np.ndarray] = []
        self._doc_ids: list[np.ndarray] = []

    def add_block(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append a block of documents, given as a ragged array of token ids."""
        self._block_bytes.append(self._stream.write(pack_bits(token_ids, self._width)))
        self._lengths.append(np.diff(offsets))
        self._doc_ids.append(doc_ids.copy())

    def finish(self) -> tuple[np.ndarray, int]:
        """Write the index and footer, and return the document ids and total token count.

        At least one block must have been added.
        """
        doc_ids = np.concatenate(self._doc_ids)
        block_starts = sizes_to_offsets([lengths.sum() for lengths in self._lengths])
        doc_starts = sizes_to_offsets(np.concatenate(self._lengths))
        index = np.concatenate(
            [sizes_to_offsets(self._block_bytes), block_starts, doc_starts, doc_ids]
        )
        self._stream.write(index.astype("<i8").tobytes())
        self._stream.write(
            _FOOTER.pack(len(self._lengths), len(doc_ids), self._width, SIGNATURE)
        )
        return doc_ids, int(doc_starts[-1])


class TokenFile:
    """Random-access reader for a token file. Only the index is held in memory."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        footer_start = stream.seek(-_FOOTER.size, 2)
        n_blocks, n_docs, self.width, signature = _FOOTER.unpack(
            stream.read(_FOOTER.size)
        )
        if signature != SIGNATURE:
            raise ValueError("This is not a token file, or it has been cut short.")
        offsets = sizes_to_offsets(
            [n_blocks + 1, n_blocks + 1, n_docs + 1, n_docs]
        ).tolist()
        stream.seek(footer_start - 8 * offsets[-1])
        index = np.split(
            np.frombuffer(stream.read(8 * offsets[-1]), "<i8"), offsets[1:-1]
        )
        self._block_offsets, self._block_starts, self.doc_starts, self.doc_ids = index

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the required bytes."""
        if not 0 <= start <= end <= self.doc_starts[-1]:
            raise IndexError(f"The file has no ids from {start} to {end}.")
        chunks = [np.empty(0, "<u4")]
        while start < end:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            count = int(min(end, self._block_starts[block + 1]) - start)
            group, lane = divmod(int(start - self._block_starts[block]), 8)
            self._stream.seek(int(self._block_offsets[block]) + group * self.width)
            data = self._stream.read((lane + count + 7) // 8 * self.width)
            chunks.append(unpack_bits(data, self.width)[lane : lane + count])
            start += count
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of one document."""
        index = np.searchsorted(self.doc_ids, doc_id)
        if doc_id not in self.doc_ids[index : index + 1]:
            raise KeyError(doc_id)
        return self.read(*self.doc_starts[index : index + 2])

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each block's document ids, their token offsets in the file, and their token ids."""
        block_doc_offsets = np.searchsorted(self.doc_starts, self._block_starts)
        for start, end in zip(
            block_doc_offsets[:-1], block_doc_offsets[1:], strict=True
        ):
            offsets = self.doc_starts[start : end + 1]
            yield self.doc_ids[start:end], offsets, self.read(offsets[0], offsets[-1])
