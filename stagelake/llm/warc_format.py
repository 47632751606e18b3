"""Serialization and streaming parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"
VERSION_PREFIX = b"WARC/1."
GZIP_LEVEL = 4
# A gzip member ends with its uncompressed length, whose last byte is zero up to this size.
MEMBER_BYTES = (1 << 24) - 1
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


class Record(NamedTuple):
    """A record's header fields, keyed by lowercase name, and content block. Unreadable data has no fields.

    The values of a repeated field are joined with newlines.
    """

    fields: dict[str, str]
    block: bytes


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: dict[str, str], block: bytes) -> bytes:
    """Serialize a record, gzipped independently so that readers can seek to it. The last byte is always zero."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    record = "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE
    members = (
        record[start : start + MEMBER_BYTES]
        for start in range(0, len(record), MEMBER_BYTES)
    )
    return b"".join(
        zlib.compress(member, GZIP_LEVEL, 16 + zlib.MAX_WBITS) for member in members
    )


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse ``name: value`` header lines into a dict keyed by lowercase name."""
    fields: dict[str, str] = {}
    for line in _HEADER_FOLD_PATTERN.sub(" ", header.decode(errors="replace")).split(
        "\n"
    ):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.lower(), value.strip(" \t\r")
            fields[name] = f"{fields[name]}\n{value}" if name in fields else value
    return fields


def parse_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Parse an uncompressed archive from a stream of chunks, buffering one record at a time.

    Blocks are delimited by their declared length, so they may contain arbitrary bytes. Malformed data
    and truncated records are yielded as unreadable (without fields), and parsing resumes after them.
    """
    chunks, buffer = iter(chunks), bytearray()

    def fill_buffer() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    def find_marker(marker: bytes) -> int:
        search_start = 0
        while (offset := buffer.find(marker, search_start)) < 0:
            search_start = max(len(buffer) - len(marker), 0)
            if not fill_buffer():
                return len(buffer)
        return offset

    def read_bytes(n_bytes: int) -> bytes:
        while len(buffer) < n_bytes and fill_buffer():
            pass
        data = bytes(buffer[:n_bytes])
        del buffer[:n_bytes]
        return data

    while True:
        if (unparsed := read_bytes(find_marker(VERSION_PREFIX))).strip():
            yield Record({}, unparsed)
        if not buffer:
            return
        header = read_bytes(find_marker(BLANK_LINE) + len(BLANK_LINE))
        fields = parse_fields(header)
        length = fields.get("content-length", "")
        block = read_bytes(int(length)) if length.isdecimal() else b""
        yield (
            Record(fields, block)
            if length.isdecimal() and len(block) == int(length)
            else Record({}, header + block)
        )
