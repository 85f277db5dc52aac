"""Plan input partitions by packing small archives together and splitting large gzipped ones.

A record belongs to the split in which its gzip member starts. Each task uses the same search to
find the first member in its split and the first one after it, then reads the bytes in between as a
complete archive. No record is duplicated or lost: a boundary inside a record would fail the job.

Uncompressed archives are never split, because only a reader starting from the beginning can
distinguish a record from a payload that looks like one.
"""

from __future__ import annotations

import io
import math
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa

from feedmart.llm import files

_MEMBER_START = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/"
# Upper bound on the payload bytes that DEFLATE stores verbatim before inserting a block header.
_STORED_BLOCK_BYTES = 2**16
_SEARCH_BYTES, _INFLATE_BYTES = 2**18, 2**14
# Below this size, the extra parallelism does not justify a split's two boundary searches.
_MIN_SPLIT_BYTES = 2**22


@dataclass(frozen=True)
class Split:
    """The records in the archive at ``path`` that start in the byte range ``[start, end)``."""

    path: str
    start: int
    end: int

    @property
    def size(self) -> int:
        """The size of the split in bytes."""
        return self.end - self.start

    @contextmanager
    def open(self) -> Iterator[io.BufferedReader]:
        """Stream this split's records. A single-member gzip file is read by its first split."""
        with files.open_file(self.path) as archive:
            start = (
                _find_next_member(archive, self.start, self.end) if self.start else 0
            )
            end = (
                _find_next_member(archive, self.end, archive.size())
                if start < self.end
                else start
            )
            archive.seek(start)
            yield io.BufferedReader(_BoundedReader(archive, end), _SEARCH_BYTES)


def plan_splits(
    archives: Sequence[tuple[str, int]], partition_bytes: int, min_partitions: int
) -> list[list[Split]]:
    """Split ``archives``, given as (path, size) pairs, and pack them into one or more partitions."""
    target_bytes = min(
        partition_bytes, sum(size for _, size in archives) / min_partitions
    )
    split_bytes = max(target_bytes, min(partition_bytes, _MIN_SPLIT_BYTES))
    splits = []
    for path, size in archives:
        num_splits = (
            max(1, math.ceil(size / split_bytes)) if path.endswith(".gz") else 1
        )
        boundaries = (size * i // num_splits for i in range(num_splits + 1))
        splits += [Split(path, start, end) for start, end in pairwise(boundaries)]
    partitions, current_bytes = [[]], 0
    for split in sorted(splits, key=lambda split: -split.size):
        if partitions[-1] and current_bytes + split.size > target_bytes:
            partitions.append([])
            current_bytes = 0
        partitions[-1].append(split)
        current_bytes += split.size
    return partitions


class _BoundedReader(io.RawIOBase):
    """File wrapper that reports EOF at offset ``end``."""

    def __init__(self, file: pa.NativeFile, end: int) -> None:
        self._file, self._end = file, end

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._end - self._file.tell()
        return (
            self._file.readinto(memoryview(buffer)[:remaining]) if remaining > 0 else 0
        )


def _find_next_member(archive: pa.NativeFile, start: int, end: int) -> int:
    """Return the offset of the first gzipped record in ``[start, end)``, or ``end`` if none."""
    for offset in range(start, end, _SEARCH_BYTES):
        read_size = min(_SEARCH_BYTES, end - offset) + len(_MEMBER_START) - 1
        chunk = archive.read_at(read_size, offset)
        pos = -1
        while (pos := chunk.find(_MEMBER_START, pos + 1)) >= 0:
            if _is_record_boundary(archive, offset + pos):
                return offset + pos
    return end


def _is_record_boundary(archive: pa.NativeFile, start: int) -> bool:
    """Check that valid records continue far enough to rule out an archive nested in a payload."""
    archive.seek(start)
    lookahead_end = min(start + _STORED_BLOCK_BYTES, archive.size())
    while archive.tell() < lookahead_end:
        if not _try_skip_record(archive):
            return False
    return True


def _try_skip_record(archive: pa.NativeFile) -> bool:
    """Try to skip one gzip member; return whether it starts a record and has a valid checksum."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    prefix = b""
    while not decompressor.eof and _RECORD_START.startswith(prefix):
        if not (chunk := archive.read(_INFLATE_BYTES)):
            return False
        try:
            prefix += decompressor.decompress(chunk)[: len(_RECORD_START) - len(prefix)]
        except zlib.error:
            return False
    archive.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return prefix == _RECORD_START
