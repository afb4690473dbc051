"""Encode WARC records (ISO 28500) and scan WARC files, reading content blocks lazily.

Each record is written as a separate gzip member that stores its length in the conventional ``sl``
extra field. This lets a reader skip a record after decompressing only its headers.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b"

# Gzip header (deflate, FEXTRA only, no mtime, unknown OS), then the ``sl`` field with both sizes.
_MEMBER_START = GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_SIZE_PAIR_STRUCT = struct.Struct("<II")
_MEMBER_OVERHEAD = len(_MEMBER_START) + len(_SKIP_FIELD) + 2 * _SIZE_PAIR_STRUCT.size

_HEADER_READ_BYTES = 1024
_CHUNK_BYTES = 64 * 1024


def encode_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Encode a record as a gzip member, omitting null headers and computing ``Content-Length``."""
    lines = ["WARC/1.1"]
    lines += [
        f"{n}: {v}"
        for n, v in headers
        if v is not None and n.lower() != "content-length"
    ]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError(f"A WARC header holds a line break: {lines}")
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
    record = b"".join([header.encode(), block, b"\r\n\r\n"])
    compressed = zlib.compress(record, wbits=-zlib.MAX_WBITS)
    lengths = _SIZE_PAIR_STRUCT.pack(len(compressed) + _MEMBER_OVERHEAD, len(record))
    trailer = _SIZE_PAIR_STRUCT.pack(zlib.crc32(record), len(record))
    return b"".join([_MEMBER_START, _SKIP_FIELD, lengths, compressed, trailer])


def read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to a blank line, lowercasing names and joining folded or repeated fields."""
    fields: dict[str, str] = {}
    name = None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name is not None and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


class Record:
    """A WARC record with parsed headers. Its block is readable until the next record is fetched."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.headers = read_header_fields(stream)
        if not self.headers.get("content-length", "").isdecimal():
            raise ValueError(
                f"A WARC record has no valid Content-Length: {self.headers}"
            )
        self.unread = int(self.headers["content-length"])

    def read(self, limit: int | None = None) -> bytes:
        """Read the rest of the block, up to ``limit`` bytes if given."""
        size = min(self.unread, limit or self.unread)
        data = self._stream.read(size)
        if len(data) < size:
            raise EOFError("The WARC file ends inside a record.")
        self.unread -= size
        return data


def scan_records(file: io.BufferedReader) -> Iterator[tuple[int, Record]]:
    """Yield ``(offset, record)`` pairs. In a gzipped file, the offset is the gzip member's."""
    if not file.peek(2).startswith(GZIP_MAGIC):
        while (offset := _seek_next_record(file)) is not None:
            yield offset, (record := Record(file))
            file.seek(record.unread, io.SEEK_CUR)
        return

    while file.peek(1):
        offset = file.tell()
        compressed_size, raw_size = _read_skip_lengths(file)
        member = io.BufferedReader(_GzipMember(file), _HEADER_READ_BYTES)
        while _seek_next_record(member) is not None:
            yield offset, (record := Record(member))
            # If the block was fully read, continue to the end of the member to verify its checksum.
            if record.unread and raw_size == member.tell() + record.unread + len(
                b"\r\n\r\n"
            ):
                file.seek(offset + compressed_size)
                break
            while record.unread:
                record.read(_CHUNK_BYTES)


def _seek_next_record(stream: BinaryIO) -> int | None:
    """Advance past the next WARC version line and return its offset, or ``None`` at EOF."""
    while line := stream.readline(_HEADER_READ_BYTES):
        if line.startswith(b"WARC/"):
            return stream.tell() - len(line)
        if line.strip():
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}.")
    return None


def _read_skip_lengths(file: io.BufferedReader) -> tuple[int, int]:
    """Peek at the next member's compressed and uncompressed sizes; zeros if ``sl`` is absent."""
    header = file.read(len(_MEMBER_START) + len(_SKIP_FIELD) + _SIZE_PAIR_STRUCT.size)
    file.seek(-len(header), io.SEEK_CUR)
    if (
        header.startswith(_MEMBER_START[:4])
        and header[len(_MEMBER_START) : -8] == _SKIP_FIELD
    ):
        return _SIZE_PAIR_STRUCT.unpack(header[-8:])
    return 0, 0


class _GzipMember(io.RawIOBase):
    """Lazily decompresses one gzip member, leaving the file at the next member when exhausted."""

    def __init__(self, file: io.BufferedReader) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                4 * _HEADER_READ_BYTES
            )
            if not compressed:
                raise EOFError("The WARC file ends inside a gzip member.")
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
