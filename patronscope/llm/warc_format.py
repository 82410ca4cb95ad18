"""Serialize and parse WARC 1.1 records (ISO 28500), stored as one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

# Maximum number of bytes to read or decompress at a time.
STEP_BYTES = 2**16
MAX_HEADER_BYTES = 2**24

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_RECORD_END = b"\r\n\r\n"


@dataclass
class Record:
    """A record parsed from the gzip member of ``length`` bytes at ``offset``. Header names are lowercased."""

    offset: int
    length: int = 0
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    error: str | None = None


def compute_warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format (``sha1:<base32>``)."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def pack_record(headers: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Serialize a record as one gzip member, adding block digest and length headers and omitting None values."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + _RECORD_END,
        level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO, keep_payload: bool = True) -> Iterator[Record]:
    """Stream an archive's records in order, buffering one chunk, plus one payload if ``keep_payload`` is set.

    A corrupt record is yielded with its ``error`` and covers all bytes up to the next readable WARC header.
    """
    reader = _GzipMemberReader(stream)
    corrupt_record = None
    while reader.start_next():
        record = Record(reader.offset)
        try:
            _parse_record(
                io.BufferedReader(_DecompressedStream(reader)), record, keep_payload
            )
            record.length = reader.offset - record.offset
        except (ValueError, zlib.error) as error:
            record.payload, record.error = None, str(error)
            reader.search_from(record.offset + 1)
        if corrupt_record and record.headers:
            corrupt_record.length = record.offset - corrupt_record.offset
            yield corrupt_record
            corrupt_record = None
        if record.error:
            corrupt_record = corrupt_record or record
        else:
            yield record
    if corrupt_record:
        corrupt_record.length = reader.offset - corrupt_record.offset
        yield corrupt_record


class _GzipMemberReader:
    """Reader for concatenated gzip members. ``pending`` buffers the unconsumed bytes starting at ``offset``."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream = stream
        self.offset = 0
        self.pending = b""

    def start_next(self) -> bool:
        self.inflater = zlib.decompressobj(_GZIP_WBITS)
        self.pending = self.pending or self.stream.read(STEP_BYTES)
        return bool(self.pending)

    def inflate(self, limit: int) -> bytes:
        """Return up to ``limit`` decompressed bytes, or empty bytes once the member ends and zlib has checked its CRC."""
        while not self.inflater.eof:
            compressed = self.pending or self.stream.read(STEP_BYTES)
            data = self.inflater.decompress(compressed, limit)
            self.pending = (
                self.inflater.unused_data
                if self.inflater.eof
                else self.inflater.unconsumed_tail
            )
            self.offset += len(compressed) - len(self.pending)
            if data:
                return data
            if not compressed and not self.inflater.eof:
                raise ValueError("The archive ends inside a record.")
        return b""

    def search_from(self, offset: int) -> None:
        """Scan from ``offset`` to the next gzip magic number, or to EOF if there is none."""
        self.stream.seek(offset)
        window = b""
        while _GZIP_MAGIC not in window and (chunk := self.stream.read(STEP_BYTES)):
            window = window[1 - len(_GZIP_MAGIC) :] + chunk
        self.pending = (
            window[window.index(_GZIP_MAGIC) :] if _GZIP_MAGIC in window else b""
        )
        self.offset = self.stream.tell() - len(self.pending)


class _DecompressedStream(io.RawIOBase):
    """File-like view of the current gzip member's decompressed bytes."""

    def __init__(self, members: _GzipMemberReader) -> None:
        self.members = members

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self.members.inflate(len(buffer))
        buffer[: len(data)] = data
        return len(data)


class _DigestVerifier:
    """Incremental hash that uses a digest header's algorithm and is verified against that header's value."""

    def __init__(self, headers: Mapping[str, str], header_name: str) -> None:
        algorithm, _, self.stated = headers.get(header_name, "sha1:").partition(":")
        self.name = header_name
        self.running = hashlib.new(algorithm.lower().replace("-", ""))

    def verified(self) -> str:
        digest = self.running.digest()
        base32 = base64.b32encode(digest).decode()
        if self.stated and self.stated.upper().rstrip("=") not in (
            base32.rstrip("="),
            digest.hex().upper(),
        ):
            raise ValueError(f"The content does not match its {self.name}.")
        return base32


def _parse_record(member: BinaryIO, record: Record, keep_payload: bool) -> None:
    header_block = _read_header_block(member, MAX_HEADER_BYTES)
    if not header_block.startswith(b"WARC/1."):
        raise ValueError("The member is not a WARC record.")
    headers = record.headers = _fields(header_block)
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("The record states no valid length.")
    remaining_bytes = int(headers["content-length"])
    block_digest = _DigestVerifier(headers, "warc-block-digest")
    payload_digest = _DigestVerifier(headers, "warc-payload-digest")
    if headers.get("content-type", "").startswith("application/http"):
        http_headers = _read_header_block(
            member, min(remaining_bytes, MAX_HEADER_BYTES)
        )
        block_digest.running.update(http_headers)
        remaining_bytes -= len(http_headers)
    payload_bytes, chunks = remaining_bytes, []
    while remaining_bytes and (chunk := member.read(min(remaining_bytes, STEP_BYTES))):
        remaining_bytes -= len(chunk)
        block_digest.running.update(chunk)
        payload_digest.running.update(chunk)
        if keep_payload:
            chunks.append(chunk)
    if remaining_bytes or member.read(len(_RECORD_END) + 1) != _RECORD_END:
        raise ValueError("The member does not end where the record's length says.")
    block_digest.verified()
    if headers.get("warc-type") == "revisit":
        record.payload_digest = payload_digest.stated.upper() or None
    else:
        record.payload_digest, record.payload_bytes = (
            payload_digest.verified(),
            payload_bytes,
        )
        record.payload = b"".join(chunks) if keep_payload else None


def _read_header_block(member: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first empty line, consuming at most ``limit`` bytes."""
    header_block = bytearray()
    while line := member.readline(limit - len(header_block)):
        header_block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header_block)


def _fields(header_block: bytes) -> dict[str, str]:
    unfolded = (
        header_block.replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
        .decode(errors="replace")
    )
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }
