"""Byte-level parsing and formatting of WARC records (ISO 28500)."""

from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
# Longer headers are treated as corrupt, so a file without line breaks cannot exhaust memory.
MAX_HEADER_BYTES = 16 << 20
CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive violates the WARC format or does not match its own headers."""


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Format a WARC or HTTP header as bytes, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def parse_header(header: bytes) -> dict[str, str]:
    """Parse a header into a dict keyed by lowercase field name, unfolding continuation lines."""
    text = header.decode(errors="replace").replace("\r\n", "\n")
    lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")[1:]
    pairs = (line.partition(":") for line in lines if line)
    return {name.lower(): value.strip() for name, _, value in pairs}


def read_header(stream: BinaryIO) -> bytes:
    """Skip leading blank lines and read through the next blank line. Return empty bytes at EOF."""
    header = bytearray()
    while line := stream.readline(MAX_HEADER_BYTES):
        is_blank = line in (b"\r\n", b"\n")
        if header or not is_blank:
            header += line
            if is_blank:
                break
        if len(header) > MAX_HEADER_BYTES:
            raise CorruptArchiveError("a head does not end")
    return bytes(header)


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's header fields and an iterator over its bytes.

    The bytes are streamed in chunks, so a record need not fit in memory. Each iterator must be
    fully consumed before advancing to the next record.
    """
    while header := read_header(stream):
        fields = parse_header(header)
        if (
            not header.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(f"expected a WARC record, found {header[:40]!r}")
        yield fields, _iter_record_chunks(stream, header, int(fields["content-length"]))


def _iter_record_chunks(
    stream: BinaryIO, header: bytes, remaining: int
) -> Iterator[bytes]:
    yield header
    while remaining:
        if not (chunk := stream.read(min(remaining, CHUNK_BYTES))):
            raise CorruptArchiveError("the last record is cut short")
        remaining -= len(chunk)
        yield chunk
    yield RECORD_END
