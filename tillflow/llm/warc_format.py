"""Encode and parse WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import BinaryIO

# Maps each column to its source WARC header.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
}
# Columns parsed from the HTTP head (status line and headers) at the start of a block.
HTTP_COLUMNS = ("http_status", "media_type")

# A gzip header with the "sl" (skip lengths) extra field, which stores the member and record sizes.
_GZIP_START = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_GZIP_HEADER_BYTES = 24
_GZIP_TRAILER_BYTES = 8

_MEMBER_START = re.compile(_GZIP_START[:3])
_RECORD_SEPARATOR = re.compile(rb"\r\n\r\n(?=WARC/\d\.\d+\r\n)")
_SEARCH_BYTES = 1 << 20
# Enough bytes to cover a gzip member's header and its first Huffman table.
_PROBE_BYTES = 4 << 10


def encode_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Encode a record with its ``Content-Length``. Omit null headers and escape header newlines."""
    lines = ["WARC/1.1"]
    for name, value in headers:
        if value is not None and name.lower() != "content-length":
            lines.append(f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A"))
    lines.append(f"Content-Length: {len(block)}")
    return b"\r\n\r\n".join(["\r\n".join(lines).encode(), block, b""])


def gzip_member(record: bytes, level: int) -> bytes:
    """Build a gzip member that stores its own size, so readers can skip it without decompressing."""
    body = zlib.compress(record, level, -zlib.MAX_WBITS)
    sizes = struct.pack(
        "<II", _GZIP_HEADER_BYTES + len(body) + _GZIP_TRAILER_BYTES, len(record)
    )
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    return b"".join([_GZIP_START, _SKIP_FIELD, sizes, body, trailer])


def read_records(
    file: BinaryIO,
    predicate: Callable[[dict], bool],
    with_payload: bool = True,
    header_columns: Mapping[str, str] = HEADER_COLUMNS,
) -> Iterator[dict]:
    """Yield the records of a seekable file whose header columns satisfy ``predicate``.

    The predicate is evaluated after reading the WARC headers, and again once the ``HTTP_COLUMNS``
    are available. Blocks of rejected records are skipped by seeking in an uncompressed file, or by
    their skip length in a compressed one. Without a skip length they are decompressed and discarded.
    """
    for stream, is_single_record in _iter_streams(file):
        while headers := _read_warc_headers(stream):
            record = {
                column: headers.get(name) for column, name in header_columns.items()
            }
            record |= {
                "content_length": int(headers["content-length"]),
                "headers": headers,
            }
            end = stream.tell() + record["content_length"]
            if predicate(record) and predicate(
                record := _read_http_head(record, stream, end)
            ):
                if with_payload:
                    record["payload"] = _read_payload(stream, end, is_single_record)
                yield record
            if is_single_record:
                break
            stream.seek(end)
            if not stream.read(1):
                raise ValueError("a record is cut off")


def find_record_start(file: BinaryIO, start: int, end: int) -> int | None:
    """Scan from ``start`` to ``end`` and return the offset of the first apparent record, if any.

    An archive nested in a payload can cause a false positive. The enclosing record then fails to
    read as truncated, so the error is never silent.
    """
    file.seek(0)
    is_compressed = file.read(2) == _GZIP_START[:2]
    for position in range(start, end, _SEARCH_BYTES):
        file.seek(position)
        chunk_size = min(_SEARCH_BYTES, end - position)
        data = file.read(chunk_size + _PROBE_BYTES)
        for match in (_MEMBER_START if is_compressed else _RECORD_SEPARATOR).finditer(
            data
        ):
            if match.start() >= chunk_size:
                break
            if not is_compressed:
                return position + match.end()
            if _is_gzipped_record(data[match.start() : match.start() + _PROBE_BYTES]):
                return position + match.start()
    return None


def _is_gzipped_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(data, 5) == b"WARC/"
    except zlib.error:
        return False


def _iter_streams(file: BinaryIO) -> Iterator[tuple[BinaryIO, bool]]:
    """Yield the file's content as ``(stream, is_single_record)`` pairs, decompressing lazily."""
    while header := file.read(_GZIP_HEADER_BYTES):
        if (
            header[:4] == _GZIP_START[:4]
            and header[len(_GZIP_START) : -8] == _SKIP_FIELD
        ):
            size, _ = struct.unpack("<II", header[-8:])
            member = header + file.read(max(0, size - len(header)))
            if len(member) != size:
                raise ValueError("a record is cut off")
            yield gzip.GzipFile(fileobj=io.BytesIO(member)), True
        else:
            file.seek(-len(header), io.SEEK_CUR)
            is_compressed = header[:2] == _GZIP_START[:2]
            yield (
                gzip.GzipFile(fileobj=file, mode="rb") if is_compressed else file
            ), False
            return


def _read_warc_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Read the next record's headers, or return ``None`` at the end of the stream."""
    lines = iter(stream.readline, b"")
    version = next((line for line in lines if line.strip()), None)
    if version is None:
        return None
    headers = _fields(lines) if version.startswith(b"WARC/") else {}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError(f"expected a WARC record with a length at {version[:40]!r}")
    return headers


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse headers up to an empty line, keyed by lowercase name. Join folded and repeated ones."""
    fields, name = {}, None
    for raw_line in lines:
        if not (line := raw_line.decode(errors="replace").rstrip("\r\n")):
            break
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _read_http_head(record: dict, stream: BinaryIO, end: int) -> dict:
    """Read the block's HTTP head. If it has none, the ``HTTP_COLUMNS`` are null."""
    if not (record["content_type"] or "").lower().startswith("application/http"):
        return record | dict.fromkeys(HTTP_COLUMNS)
    lines = iter(lambda: stream.readline(end - stream.tell()), b"")
    status = next(lines, b"").split()[1:2]
    headers = _fields(lines)
    return record | {
        "http_status": int(status[0][:3]) if status and status[0].isdigit() else None,
        "media_type": headers.get("content-type", "").partition(";")[0].strip().lower()
        or None,
        "http_headers": headers,
    }


def _read_payload(stream: BinaryIO, end: int, is_last_in_member: bool) -> bytes:
    """Read the rest of the block as raw bytes."""
    payload = stream.read(end - stream.tell())
    if stream.tell() != end:
        raise ValueError("a record is cut off")
    if is_last_in_member:
        # Drain the stream: gzip only verifies the checksum at the end of the member.
        stream.read()
    return payload
