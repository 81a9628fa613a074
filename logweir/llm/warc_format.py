"""Encode and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_FIELD = re.compile(r"^([^:\s]+)[ \t]*:(.*)$", re.MULTILINE)
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_BLOCK_LENGTH = re.compile(r"[0-9]{1,9}")


def encode_gzip_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member, omitting fields whose value is None."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header.encode(),
        len(block),
        block,
    )
    return zlib.compress(record, level=1, wbits=31)


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield the header fields, keyed by lowercase name, and the block of each record in a plain or gzipped archive.

    The block is None if the record is truncated or has no valid Content-Length. Corrupt gzip data yields a final
    entry with no fields and a None block.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                header_lines = []
                while (line := stream.readline()).strip():
                    header_lines.append(line)
                header = _FOLDED_LINE.sub(
                    " ", b"".join(header_lines).decode(errors="replace")
                )
                fields = {
                    name.lower(): value.strip()
                    for name, value in _FIELD.findall(header)
                }
                length_match = _BLOCK_LENGTH.fullmatch(fields.get("content-length", ""))
                block = stream.read(int(length_match[0])) if length_match else b""
                yield fields, (
                    block
                    if length_match and len(block) == int(length_match[0])
                    else None
                )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def split_http(message: bytes) -> tuple[bytes, bytes | None]:
    """Split an HTTP message into its header and de-chunked body, dropping trailers.

    The body is None if the chunk framing is malformed.
    """
    header, body = (*_HEADER_END.split(message, maxsplit=1), b"")[:2]
    if not body or not _CHUNKED.search(header):
        return header, body
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        start = size_match.end()
        size = int(size_match[1], 16)
        if not size:
            return header, b"".join(chunks)
        if size > len(body) or not (terminator := _LINE_END.match(body, start + size)):
            break
        chunks.append(body[start : start + size])
        position = terminator.end()
    return header, None
