"""Serialize and parse WARC 1.1 records, either uncompressed or with one gzip member per record."""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
# Gzip header up to the value of the "sl" extra field: a member's compressed and uncompressed sizes.
GZIP_HEADER = GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + b"\x0c\0sl\x08\0"
TWO_WORDS, TWO_WORDS_BYTES = "<II", 8
INFLATE_BYTES = 1024
SKIP_BYTES = 2**20
MAX_HEAD_BYTES = 2**24


def encode_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record, setting ``Content-Length`` and escaping line breaks in header fields."""
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    ]
    escaped_lines = [
        line.replace("\r", "%0D").replace("\n", "%0A").encode() for line in lines
    ]
    record = CRLF.join([b"WARC/1.1", *escaped_lines, b"", block, b"", b""])
    if not compress:
        return record
    deflated = zlib.compress(record, level=3, wbits=-zlib.MAX_WBITS)
    member_size = len(GZIP_HEADER) + len(deflated) + 2 * TWO_WORDS_BYTES
    header = GZIP_HEADER + struct.pack(TWO_WORDS, member_size, len(record))
    return header + deflated + struct.pack(TWO_WORDS, zlib.crc32(record), len(record))


class Record:
    """A WARC record with a parsed header and a lazily read content block."""

    def __init__(self, stream: BinaryIO, offset: int):
        self.offset = offset
        version, *lines = (
            _read_head(stream, MAX_HEAD_BYTES).decode(errors="replace").split("\n")
        )
        self.fields: dict[str, str] = {}
        name = ""
        for line in filter(str.strip, lines):
            if line[0] in " \t" and name:
                self.fields[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                name = name.strip().lower()
                self.fields[name] = value.strip()
        length = self.fields.get("content-length", "")
        if not (version.startswith("WARC/") and length.isdecimal()):
            raise ValueError(f"no WARC record begins at byte {offset}")
        self._stream, self._unread = stream, int(length)

    def http_head(self) -> bytes | None:
        """Read the HTTP status line, headers and trailing blank line, or return None if not HTTP."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None
        header = _read_head(self._stream, self._unread)
        self._unread -= len(header)
        return header

    def read(self, n_bytes: int | None = None) -> bytes:
        """Read up to ``n_bytes`` from the content block, or all remaining bytes by default."""
        n_bytes = self._unread if n_bytes is None else min(n_bytes, self._unread)
        data = self._stream.read(n_bytes)
        if len(data) < n_bytes:
            raise ValueError(f"the record at byte {self.offset} is cut off")
        self._unread -= n_bytes
        return data

    def skip(self) -> None:
        if self._stream.seekable() and self._unread:
            self._stream.seek(self._unread - 1, io.SEEK_CUR)
            self._unread = 1
        while self._unread:
            self.read(SKIP_BYTES)


def scan_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield the records in a WARC file, skipping any content the caller leaves unread.

    Uncompressed blocks and gzip members that declare their size are skipped by seeking. Other
    members must be decompressed to find their end. A corrupt file raises an error.
    """
    while prefix := file.read(len(GZIP_HEADER) + TWO_WORDS_BYTES):
        offset = file.seek(-len(prefix), io.SEEK_CUR)
        if not prefix.startswith(GZIP_MAGIC):
            yield from _iter_records(file, None)
            return
        member = io.BufferedReader(_GzipMemberReader(file), INFLATE_BYTES)
        if prefix[3] & 4 and prefix[10:-TWO_WORDS_BYTES] == GZIP_HEADER[10:]:
            yield Record(member, offset)
            member_size, _ = struct.unpack_from(TWO_WORDS, prefix, len(GZIP_HEADER))
            file.seek(offset + max(len(prefix), member_size) - 1)
            if not file.read(1):
                raise ValueError(f"the record at byte {offset} is cut off")
        else:
            yield from _iter_records(member, offset)


def _iter_records(stream: io.BufferedReader, offset: int | None) -> Iterator[Record]:
    while next_byte := stream.peek(1)[:1]:
        if next_byte in CRLF:
            stream.readline()
            continue
        record = Record(stream, stream.tell() if offset is None else offset)
        yield record
        record.skip()


def _read_head(stream: BinaryIO, limit: int) -> bytes:
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (CRLF, b"\n"):
            break
    return b"".join(lines)


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: io.BufferedReader):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not (data or self._inflater.eof):
            compressed = self._inflater.unconsumed_tail or self._file.read(len(buffer))
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not (compressed or data):
                raise ValueError("a gzip member is cut off")
        buffer[: len(data)] = data
        return len(data)
