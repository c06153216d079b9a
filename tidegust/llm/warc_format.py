"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_HEADER_TERMINATOR = b"\r\n\r\n"
_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")


class FormatError(ValueError):
    """Raised on malformed WARC or HTTP data."""


def serialize_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as its own gzip member, omitting headers whose value is ``None``."""
    all_headers = {**headers, "Content-Length": len(block)}
    lines = (
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    )
    head = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        head + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR, level, _GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercase names) and block from an uncompressed stream."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise FormatError("expected the start of a record")
        lines = []
        while (line := stream.readline(_MAX_LINE_BYTES)).strip():
            lines.append(line)
        headers = _parse_headers(lines)
        if (
            remaining := parse_int64(headers.get("content-length"))
        ) is None or remaining < 0:
            raise FormatError("record without a length")
        # Read in chunks so that a corrupt Content-Length cannot trigger a huge allocation.
        chunks = []
        while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
            chunks.append(chunk)
            remaining -= len(chunk)
        if remaining:
            raise FormatError("record cut short")
        yield headers, b"".join(chunks)


def parse_int64(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, or return ``None`` if it is invalid."""
    is_number = text and re.fullmatch(r"-?[0-9]{1,19}", text)
    return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None


def build_response_head(size: int, chunk_bytes: int) -> bytes:
    """Build an HTML response's status line and headers. Bodies over ``chunk_bytes`` are chunked."""
    framing = (
        "Transfer-Encoding: chunked"
        if size > chunk_bytes
        else f"Content-Length: {size}"
    )
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", framing]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def build_response_body(payload: bytes, chunk_bytes: int) -> bytes:
    if len(payload) <= chunk_bytes:
        return payload
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def parse_response(block: bytes) -> tuple[int, dict[str, str], bytes]:
    """Parse an HTTP response into status, headers and body. The body remains transfer-encoded."""
    status = _STATUS.match(block)
    separator = _BLANK_LINE.search(block)
    if not status or not separator:
        raise FormatError("not an HTTP response")
    headers = _parse_headers(block[: separator.start()].split(b"\n")[1:])
    return int(status[1]), headers, block[separator.end() :]


def decode_transfer_encoding(headers: Mapping[str, str], body: bytes) -> bytes:
    """Strip chunk sizes, extensions and trailers from a body. Content-Encoding is not decoded."""
    if "chunked" not in headers.get("transfer-encoding", "").lower():
        return body
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        start = size_line.end()
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        if not (terminator := _CHUNK_END.match(body, start + size)):
            break
        chunks.append(body[start : start + size])
        offset = terminator.end()
    raise FormatError("broken chunked framing")


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    headers, name = {}, None
    for line in (raw.decode(errors="replace") for raw in lines):
        if name and line[:1] in " \t":
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers
