"""Direct file I/O for Python tasks, on any filesystem that Arrow supports.

Each task writes staged files under unique hidden names. Only files from attempts that Spark accepts
are committed, so failed or retried tasks leave no output visible to readers.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]+):(?://([^/]*))?(.*)", re.DOTALL)
# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_STAGING_PREFIX = re.compile(r"(?<=/)_[0-9a-f]{32}_(?=[^/]*\Z)")
_PARALLEL_MOVES = 16


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or unescaped URI to a filesystem and the path within it."""
    if not (uri_match := _URI.fullmatch(path)):
        return fs.LocalFileSystem(), os.path.abspath(path)
    scheme, authority, uri_path = uri_match.groups("")
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(uri_path)}")


def open_file(path: str) -> pa.NativeFile:
    """Open ``path`` for random-access reading."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def list_visible_files(path: str) -> list[tuple[str, int]]:
    """Return sorted ``(path, size)`` pairs for a file or directory tree, skipping hidden entries."""
    filesystem, fs_path = resolve_filesystem(path)
    info = filesystem.get_file_info(fs_path)
    if info.is_file:
        return [(path, info.size)]
    entries = filesystem.get_file_info(fs.FileSelector(fs_path, recursive=True))
    files = [
        (entry.path[len(fs_path.rstrip("/")) :], entry.size)
        for entry in entries
        if entry.is_file
    ]
    directory = path.rstrip("/")
    return sorted(
        (directory + name, size) for name, size in files if not re.search("/[._]", name)
    )


def create_staged_file(directory: str, filename: str) -> tuple[str, pa.NativeFile]:
    """Create a staged file for ``filename`` and return its path and output stream."""
    staged_path = f"{directory.rstrip('/')}/_{uuid.uuid4().hex}_{filename}"
    filesystem, fs_path = resolve_filesystem(staged_path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return staged_path, filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=2**20
    )


def commit_staged_files(staged_paths: Iterable[str]) -> None:
    """Move staged files to their final paths."""

    def commit_file(staged_path: str) -> None:
        filesystem, fs_path = resolve_filesystem(staged_path)
        filesystem.move(fs_path, _STAGING_PREFIX.sub("", fs_path))

    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        list(pool.map(commit_file, staged_paths))
