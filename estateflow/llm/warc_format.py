"""Serialization and parsing of WARC records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_MAX_HEAD_BYTES = 2**24
_READ_BYTES = 2**24


class Record(NamedTuple):
    """A raw WARC record. ``head`` contains the version line, the headers and the blank line before ``block``."""

    head: bytes
    block: bytes

    @property
    def headers(self) -> dict[str, str]:
        return parse_headers(self.head)

    def encode(self) -> bytes:
        return b"".join((self.head, self.block, b"\r\n\r\n"))


def build_record(headers: Mapping[str, str], block: bytes) -> Record:
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    return Record(_VERSION + lines.encode() + b"\r\n", block)


def parse_headers(head: bytes) -> dict[str, str]:
    """Parse the WARC or HTTP headers after the first line, keyed by lowercase name. Folded lines are joined."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode(errors="replace").split("\n")[1:]
    return {
        name.lower(): value.strip()
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def split_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP message into its headers and payload."""
    head, *payload = _BLANK_LINE.split(block, maxsplit=1)
    return parse_headers(head), b"".join(payload)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raises ``ValueError`` at the first malformed record."""
    while line := stream.readline(_MAX_HEAD_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with a WARC version")
        head = bytearray(line)
        while line not in (b"\r\n", b"\n"):
            if not (line := stream.readline(_MAX_HEAD_BYTES - len(head))):
                raise ValueError("a record's head does not end")
            head += line
        length = parse_headers(head).get("content-length", "")
        if not length.isdecimal():
            raise ValueError("a record has no Content-Length")
        yield Record(bytes(head), b"".join(_read_exactly(stream, int(length))))


def _read_exactly(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Read ``length`` bytes in chunks, so a corrupt length cannot force an allocation far beyond the stream's size."""
    while length:
        if not (chunk := stream.read(min(length, _READ_BYTES))):
            raise ValueError("a record's block is cut short")
        length -= len(chunk)
        yield chunk
