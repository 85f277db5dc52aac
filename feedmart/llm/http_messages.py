"""Parse raw HTTP messages stored by a crawler and decode their content and transfer encodings."""

from __future__ import annotations

import gzip
import re
import zlib

_BLANK_LINE = re.compile(rb"\r\n\r\n|\n\n")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")


def split_http(message: bytes) -> tuple[int | None, str, bytes]:
    """Split an HTTP message into its status code (responses only), headers and body."""
    raw_headers, body = (*_BLANK_LINE.split(message, maxsplit=1), b"")[:2]
    headers = raw_headers.decode("latin-1")
    status = headers.partition(" ")[2][:3] if headers.startswith("HTTP/") else ""
    return int(status) if status.isdecimal() else None, headers, body


def decode_body(headers: str, body: bytes) -> bytes | None:
    """Dechunk and decompress ``body`` according to the encodings declared in ``headers``.

    An empty body is returned as is. Return None for a corrupt body or an unsupported encoding.
    """
    encodings = _parse_encodings(headers, "content-encoding") + _parse_encodings(
        headers, "transfer-encoding"
    )
    for encoding in reversed(encodings) if body else ():
        if encoding not in _DECODERS:
            return None
        try:
            body = _DECODERS[encoding](body)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
            return None
    return body


def _parse_encodings(headers: str, header_name: str) -> list[str]:
    return re.findall(
        r"[^\s,]+", ",".join(re.findall(rf"(?m)^{header_name}:(.*)", headers.lower()))
    )


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while offset < len(body) and (size_match := _CHUNK_SIZE.match(body, offset)):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + size
        chunks.append(body[size_match.end() : offset])
    raise ValueError("the body has no last chunk")


def _inflate(body: bytes) -> bytes:
    """Decompress a deflate body, which servers send both with and without the zlib wrapper."""
    try:
        return zlib.decompress(body)
    except zlib.error:
        return zlib.decompress(body, -zlib.MAX_WBITS)


_DECODERS = {
    "identity": bytes,
    "chunked": _decode_chunked,
    "gzip": gzip.decompress,
    "x-gzip": gzip.decompress,
    "deflate": _inflate,
}
