"""Parse and serialize individual WARC records (ISO 28500) and the HTTP responses they contain."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import zstandard

RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
# HTML must declare its character set within this many bytes.
_CHARSET_SNIFF_BYTES = 1024
# Compressed bytes per decompression call. Even zstd cannot expand a chunk this size to much more than 32 MB.
_DECOMPRESS_CHUNK_BYTES = 1024


class Message(NamedTuple):
    """A WARC record or HTTP response: a start line, headers in their original order and case, and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        name = name.lower()
        return next(
            (value for field, value in self.headers if field.lower() == name), None
        )


def parse_message(data: bytes, protocol: str) -> Message:
    """Parse a message, raising ``ValueError`` unless ``data`` starts with a complete ``protocol`` header."""
    separator = _BLANK_LINE.search(data)
    if not separator or not data.startswith(protocol.encode()):
        raise ValueError(f"no {protocol} header")
    try:
        header_text = data[: separator.start()].decode()
    except UnicodeDecodeError:
        header_text = data[: separator.start()].decode("latin-1")
    first_line, *lines = _FOLDED_LINE.sub(" ", header_text).split("\n")
    headers = [
        (name.strip(), value.strip())
        for name, _, value in (line.partition(":") for line in lines)
    ]
    return Message(first_line.strip(), headers, data[separator.end() :])


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, raising ``ValueError`` if its id is missing or its block is incomplete."""
    record = parse_message(data, "WARC/")
    length = int(record.get("Content-Length") or -1)
    if not 0 <= length <= len(record.body) or not record.get("WARC-Record-ID"):
        raise ValueError("incomplete WARC record")
    return record._replace(body=record.body[:length])


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the records of an uncompressed stream. Any other content is yielded as fragments that fail to parse."""
    header = b""
    for line in stream:
        if line.startswith(b"WARC/") and header:
            yield header
            header = b""
        if line.strip():
            header += line
        elif header:
            length_match = (
                re.search(rb"(?im)^content-length:\s*(\d{1,10})\s*$", header)
                if header.startswith(b"WARC/")
                else None
            )
            yield header + line + stream.read(
                int(length_match[1]) if length_match else 0
            )
            header = b""
    if header:
        yield header


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def is_digest_mismatch(expected: str | None, data: bytes) -> bool:
    """Return whether a base32 or hex digest differs from that of ``data``; false if it is missing or unsupported."""
    algorithm, _, value = (
        (expected or "").upper().replace("-", "").rstrip("=").partition(":")
    )
    if algorithm not in ("MD5", "SHA1", "SHA256", "SHA512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    return value != actual.hex().upper() and value != base64.b32encode(
        actual
    ).decode().rstrip("=")


def format_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a record with its non-null headers and ``Content-Length``, without the trailing ``RECORD_END``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
    )


def dechunk_body(response: Message) -> bytes:
    """Return the body with chunked transfer encoding removed. Some crawlers dechunk it but keep the header."""
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    stream, chunks = io.BytesIO(response.body), []
    while size_match := re.fullmatch(
        rb"([0-9a-fA-F]{1,8})[ \t]*(?:;.*)?\r?\n", stream.readline()
    ):
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return b"".join(chunks) if chunks else response.body


def _create_decompressor(content_encoding: str, data: bytes):
    if content_encoding == "zstd":
        return zstandard.ZstdDecompressor().decompressobj()
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content coding {content_encoding}")
    is_raw_deflate = (
        content_encoding == "deflate" and int.from_bytes(data[:2], "big") % 31 != 0
    )
    return zlib.decompressobj(
        -zlib.MAX_WBITS if is_raw_deflate else 32 + zlib.MAX_WBITS
    )


def decompress(
    data: bytes, content_encoding: str | None, max_bytes: int
) -> tuple[bytes, bool]:
    """Decompress all members or frames of ``data``, returning the bytes and whether the last one is complete.

    Raises ``ValueError`` if the encoding is unknown, the data is corrupt, or the output exceeds ``max_bytes``.
    """
    content_encoding = (content_encoding or "identity").lower()
    if content_encoding == "identity" or not data:
        return data, True
    output = bytearray()
    offset = 0
    decompressor = _create_decompressor(content_encoding, data)
    while offset < len(data) and not decompressor.eof:
        chunk = data[offset : offset + _DECOMPRESS_CHUNK_BYTES]
        try:
            output += decompressor.decompress(chunk)
        except (zlib.error, zstandard.ZstdError) as error:
            raise ValueError(f"broken {content_encoding} coding") from error
        if len(output) > max_bytes:
            raise ValueError(f"the payload expands beyond {max_bytes} bytes")
        offset += len(chunk) - len(decompressor.unused_data)
        if decompressor.eof and data.startswith(
            (GZIP_MAGIC, zstandard.FRAME_HEADER), offset
        ):
            decompressor = _create_decompressor(content_encoding, data)
    return bytes(output), decompressor.eof


def decode_text(data: bytes, content_type: str) -> str:
    """Decode using the header's charset, falling back to the page's, then UTF-8. Invalid bytes become U+FFFD."""
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        data, 0, _CHARSET_SNIFF_BYTES
    )
    try:
        return data.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, ValueError):
        return data.decode("utf-8", "replace")
