"""Serialize and parse plain or gzipped WARC records (ISO 28500), reading headers first."""

from __future__ import annotations

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

Headers = dict[str, str]
Record = tuple[Headers, bytes | None]

# A gzip header with one extra field, "ML", which stores the member length so it can be skipped.
# Other gzip readers ignore the field.
_SIZED_MEMBER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00ML\x08\x00"
_LENGTH = struct.Struct("<Q")
_TRAILER = struct.Struct("<II")
_MEMBER_HEAD_BYTES = len(_SIZED_MEMBER) + _LENGTH.size
_GZIP_MAGIC = _SIZED_MEMBER[:2]
_HEADER_CHUNK_BYTES = 512
_MAX_LINE_BYTES = 2**24
_LINE_BREAKS = str.maketrans({"\r": "%0D", "\n": "%0A"})


class MalformedArchive(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting ``headers`` set to None and escaping line breaks in the rest."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    escaped = [
        line if line.isprintable() else line.translate(_LINE_BREAKS) for line in lines
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *escaped, "", ""]).encode(), block, b"\r\n\r\n"]
    )


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress ``record`` into a standalone gzip member whose header stores the member length."""
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    length = _LENGTH.pack(_MEMBER_HEAD_BYTES + len(compressed) + _TRAILER.size)
    trailer = _TRAILER.pack(zlib.crc32(record), len(record) % 2**32)
    return b"".join([_SIZED_MEMBER, length, compressed, trailer])


def read_records(
    archive: io.BufferedReader,
    predicate: Callable[[Headers], bool],
    include_blocks: bool,
) -> Iterator[Record]:
    """Yield the headers (keyed by lowercase name) and optionally the block of each matching record.

    Unneeded blocks are skipped with a seek in plain archives and those from :func:`gzip_member`. In
    other gzip files they must be decompressed to find their end, but are never retained or parsed.
    """
    while prefix := archive.read(_MEMBER_HEAD_BYTES):
        start = archive.seek(-len(prefix), io.SEEK_CUR)
        if not prefix.startswith(_SIZED_MEMBER) or len(prefix) < _MEMBER_HEAD_BYTES:
            stream = (
                gzip.GzipFile(fileobj=archive)
                if prefix.startswith(_GZIP_MAGIC)
                else archive
            )
            yield from _read_stream(stream, predicate, include_blocks)
            return
        (length,) = _LENGTH.unpack_from(prefix, len(_SIZED_MEMBER))
        yield from _read_member(archive, start + length, predicate, include_blocks)
        _skip_bytes(archive, start + length - archive.tell())


def _read_stream(
    stream: BinaryIO, predicate: Callable[[Headers], bool], include_blocks: bool
) -> Iterator[Record]:
    while headers := _read_headers(stream):
        is_match = predicate(headers)
        if is_match and include_blocks:
            yield headers, _read_block(stream, headers)
            continue
        _skip_bytes(stream, int(headers["content-length"]))
        if is_match:
            yield headers, None


def _read_member(
    archive: BinaryIO,
    end: int,
    predicate: Callable[[Headers], bool],
    include_blocks: bool,
) -> Iterator[Record]:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    buffer = bytearray()
    search_start = 0
    while buffer.find(b"\r\n\r\n", search_start) < 0:
        if not (chunk := archive.read(min(_HEADER_CHUNK_BYTES, end - archive.tell()))):
            raise MalformedArchive("the archive ends within a record's header")
        search_start = max(0, len(buffer) - 3)
        buffer += decompressor.decompress(chunk)
    record = io.BytesIO(buffer)
    if not predicate(headers := _read_headers(record)):
        return
    if not include_blocks:
        yield headers, None
        return
    remainder = record.read() + decompressor.decompress(
        archive.read(end - archive.tell())
    )
    yield headers, _read_block(io.BytesIO(remainder), headers)


def _read_headers(stream: BinaryIO) -> Headers | None:
    """Parse the next record's headers, or return None at EOF. Repeated fields keep the last value."""
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedArchive(f"a record begins with {line[:20]!r}")
    headers, name = {}, None
    while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")) not in (
        "\r\n",
        "\n",
    ):
        if not line.endswith("\n"):
            raise MalformedArchive("the archive ends within a record's header")
        if name and line[0] in " \t":
            headers[name] = f"{headers[name]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t\r\n")
    if not headers.get("content-length", "").isdecimal():
        raise MalformedArchive("a record has no valid Content-Length")
    return headers


def _read_block(stream: BinaryIO, headers: Headers) -> bytes:
    length = int(headers["content-length"])
    if len(block := stream.read(length)) < length:
        raise MalformedArchive("the archive ends within a record's block")
    return block


def _skip_bytes(stream: BinaryIO, count: int) -> None:
    if count:
        stream.seek(count - 1, io.SEEK_CUR)
        if not stream.read(1):
            raise MalformedArchive("the archive ends within a record's block")
