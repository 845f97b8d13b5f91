"""Encoding and parsing of WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa

_CRLF = b"\r\n"
_MAX_HEADER_LINE = 1 << 20
_CHUNK_SIZE_LINE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CONTENT_HEADER = re.compile(
    rb"^content-(type|encoding):([^\r\n]*)", re.IGNORECASE | re.MULTILINE
)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
# HTML requires a page to declare its charset within this many bytes.
_CHARSET_SNIFF_BYTES = 1024
# Maps each HTTP content encoding to the Arrow codec that decompresses it.
_CODECS = {
    "identity": None,
    "gzip": "gzip",
    "x-gzip": "gzip",
    "deflate": "gzip",
    "br": "brotli",
    "zstd": "zstd",
}


class CorruptRecordError(ValueError):
    """Raised when a record is malformed or truncated. The message describes the problem."""


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload as uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    return zlib.compress(
        header_bytes + block + 2 * _CRLF, compression_level, wbits=16 + zlib.MAX_WBITS
    )


def decode_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in an uncompressed stream. Header names are lowercased."""
    while version_line := stream.readline(_MAX_HEADER_LINE):
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise CorruptRecordError(f"expected a record, found {version_line[:40]!r}")
        headers, name = {}, None
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                headers[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip(" \t")
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise CorruptRecordError("the archive ends inside a record")
        yield headers, block


def build_http_response(payload: bytes, chunk_bytes: int | None) -> bytes:
    """Build an HTTP response for an HTML payload, using chunked transfer encoding if it exceeds ``chunk_bytes``."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if chunk_bytes is None or len(payload) <= chunk_bytes:
        return b"%bContent-Length: %d\r\n\r\n%b" % (head, len(payload), payload)
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    return b"%bTransfer-Encoding: chunked\r\n\r\n%b" % (head, body)


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripping any chunk sizes, chunk extensions and trailers."""
    head, _, body = message.partition(2 * _CRLF)
    if not _CHUNKED.search(head):
        return body
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE_LINE.match(body, offset):
        start = size_line.end()
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        offset = start + size + len(_CRLF)
        if body[start + size : offset] != _CRLF:
            break
        chunks.append(body[start : start + size])
    raise CorruptRecordError("broken chunk framing")


def parse_content_headers(message: bytes) -> dict[str, str]:
    """Return the ``content_type`` and ``content_encoding`` of an HTTP message, omitting absent headers."""
    headers = _CONTENT_HEADER.findall(message.partition(2 * _CRLF)[0])
    return {
        f"content_{name.lower().decode()}": value.strip().decode(errors="replace")
        for name, value in headers
    }


def decode_page_text(
    payload: bytes, content_type: str, content_encoding: str | None
) -> str | None:
    """Decompress and decode a payload. Return None if the content encoding is unknown or decompression fails.

    The charset comes from the content type, falling back to the page's own declaration and then to UTF-8.
    Undecodable bytes are replaced with U+FFFD.
    """
    try:
        for encoding in reversed(
            (content_encoding or "").lower().replace(",", " ").split()
        ):
            payload = pa.input_stream(pa.py_buffer(payload), _CODECS[encoding]).read()
    except (KeyError, OSError):
        return None
    for charset in _CHARSET.findall(
        b"%b %b" % (content_type.encode(), payload[:_CHARSET_SNIFF_BYTES])
    ):
        with suppress(LookupError, UnicodeError):
            # Re-encoding as UTF-8 rejects the lone surrogates that a few codecs can produce.
            return (
                payload.decode(charset.decode(), "replace").encode().decode("utf-8-sig")
            )
    return payload.decode("utf-8-sig", "replace")
