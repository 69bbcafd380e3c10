"""Parse the HTTP response from a fetched WARC (ISO 28500) byte range. Runs on executors."""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

# Registered HTTP codings that this module can't decode. Any other unknown label, such as "utf-8" or "none", is
# treated as a server mislabelling an unencoded body.
_UNSUPPORTED_CODINGS = frozenset(
    "aes128gcm br compress dcb dcz exi pack200-gzip x-compress zstd".split()
)

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP = 16 + zlib.MAX_WBITS
_ZLIB = zlib.MAX_WBITS
_RAW_DEFLATE = -zlib.MAX_WBITS

_EMPTY_LINE = re.compile(rb"\n\r?\n")
_WARC_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})(?!\S)")
_HEADER = re.compile(r"\n([^:\n]+):(.*(?:\n[ \t].*)*)")
_CHUNK_SIZE = re.compile(rb"(?:^|\r?\n)([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")


class Response(NamedTuple):
    status: int
    target_uri: str | None
    content_type: str | None
    body: bytes


def parse_first_response(data: bytes) -> Response | None:
    """Return the first ``response`` record in ``data``, if any. Corrupt data up to that point raises ``ValueError``."""
    for record_headers, block in _iter_records(data):
        if record_headers.get("warc-type", "").lower() == "response":
            status_line = _STATUS_LINE.match(block)
            if not status_line:
                raise ValueError("no HTTP status line")
            headers, body_start = _parse_headers(block)
            body = _decode_body(block[body_start:], headers)
            target_uri = record_headers.get("warc-target-uri")
            return Response(
                int(status_line[1]), target_uri, headers.get("content-type"), body
            )
    return None


def _iter_records(
    data: bytes, inside_member: bool = False
) -> Iterator[tuple[dict[str, str], bytes]]:
    while data:
        if data.startswith(_GZIP_MAGIC) and not inside_member:
            member, data = _inflate(data, _GZIP)
            yield from _iter_records(member, inside_member=True)
            continue
        if not _WARC_LINE.match(data):
            raise ValueError("not a WARC record")
        headers, start = _parse_headers(data)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("record without a Content-Length")
        end = start + int(headers["content-length"])
        if end > len(data):
            raise ValueError("block shorter than its Content-Length")
        yield headers, data[start:end]
        data = data[end:].lstrip(b"\r\n")


def _parse_headers(message: bytes) -> tuple[dict[str, str], int]:
    """Return the first value of each header, keyed by lowercase name, and the offset of the content."""
    header_end = _EMPTY_LINE.search(message)
    if not header_end:
        raise ValueError("headers are cut off")
    fields = _HEADER.findall(message[: header_end.start()].decode("utf-8", "replace"))
    return {
        name.strip().lower(): value.strip() for name, value in reversed(fields)
    }, header_end.end()


def _decode_body(body: bytes, headers: dict[str, str]) -> bytes:
    codings = (
        f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}"
    )
    for coding in reversed(codings.lower().replace(",", " ").split()):
        if not body:
            break
        if coding == "chunked":
            body = b"".join(_iter_http_chunks(body))
        elif coding in ("gzip", "x-gzip"):
            body = b"".join(_iter_gzip_members(body))
        elif coding == "deflate":
            # Servers send "deflate" both with and without the two-byte zlib header.
            has_header = (
                body[0] & 0x0F == zlib.DEFLATED and int.from_bytes(body[:2]) % 31 == 0
            )
            body, _ = _inflate(body, _ZLIB if has_header else _RAW_DEFLATE)
        elif coding in _UNSUPPORTED_CODINGS:
            raise ValueError(f"the coding {coding} can't be undone")
    return body


def _iter_gzip_members(body: bytes) -> Iterator[bytes]:
    """Yield the decompressed content of each gzip member, ignoring trailing padding."""
    while True:
        content, body = _inflate(body, _GZIP)
        yield content
        if not body.startswith(_GZIP_MAGIC):
            return


def _iter_http_chunks(body: bytes) -> Iterator[bytes]:
    offset = 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        size = int(size_line[1], 16)
        if size == 0:
            return
        offset = min(size_line.end() + size, len(body))
        yield body[size_line.end() : offset]
    raise ValueError("chunked body is damaged or cut off")


def _inflate(data: bytes, wbits: int) -> tuple[bytes, bytes]:
    """Decompress one stream and return its content along with the remaining bytes."""
    decompressor = zlib.decompressobj(wbits)
    try:
        content = decompressor.decompress(data)
    except zlib.error as error:
        raise ValueError(f"compressed data is damaged ({error})") from error
    if not decompressor.eof:
        raise ValueError("compressed data is cut off")
    return content, decompressor.unused_data
