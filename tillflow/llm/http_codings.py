"""Decode the transfer and content encodings of an archived HTTP body (RFC 9110 and RFC 9112)."""

import re
import zlib
from collections.abc import Mapping

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def decode_body(body: bytes, headers: Mapping[str, str], max_bytes: int) -> bytes:
    """Decode the body according to its headers. An empty body, as in a revisit record, stays empty.

    Raises ``ValueError`` for an unknown encoding, corrupt data or decompression past ``max_bytes``.
    """
    encodings = (
        f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}"
    )
    for encoding in reversed(encodings.lower().replace(",", " ").split()):
        if not body or encoding == "identity":
            continue
        if encoding == "chunked":
            body = _decode_chunked(body)
        elif encoding in ("gzip", "x-gzip", "deflate"):
            body = _inflate(body, max_bytes)
        else:
            raise ValueError(f"unknown coding {encoding[:20]}")
    return body


def _decode_chunked(body: bytes) -> bytes:
    decoded, position = bytearray(), 0
    while header := _CHUNK_SIZE.match(body, position):
        if not (size := int(header[1], 16)):
            return bytes(decoded)
        end = header.end() + size
        if body[end : end + 2] != b"\r\n":
            break
        decoded += body[header.end() : end]
        position = end + 2
    raise ValueError("damaged chunks")


def _inflate(body: bytes, max_bytes: int) -> bytes:
    """Decompress gzip, zlib or raw deflate data. Servers send any of these under either label."""
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            decompressed = decompressor.decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        if len(decompressed) > max_bytes:
            raise ValueError("too large")
        if decompressor.eof and not decompressor.unused_data.strip():
            return decompressed
    raise ValueError("damaged compression")
