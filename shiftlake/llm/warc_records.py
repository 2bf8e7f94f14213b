"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 * 1024
_INFLATE_BYTES = 1024**2
_MAX_HEADER_BYTES = 1024**2


class CorruptRecordError(Exception):
    """Raised when a record is truncated or corrupt."""


@dataclass
class Record:
    """A parsed WARC record. Header names are lowercase; the payload excludes any HTTP header."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    error: str | None = None


def compress_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record, adding the block digest and Content-Length headers."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        f"Content-Length: {len(block)}",
    ]
    parts = ["\r\n".join(lines).encode(), block, b""]
    return zlib.compress(_BLANK_LINE.join(parts), level, _GZIP)


def read_records(file: BinaryIO, keep_payloads: bool = True) -> Iterator[Record]:
    """Read an archive sequentially, holding at most one record in memory.

    A corrupt byte range yields one record with an ``error``; reading resumes at the next valid
    gzip member.
    """
    reader, resyncing = _GzipMemberReader(file), False
    while reader.begin():
        record = Record(reader.offset)
        try:
            _read_record(reader, record, keep_payloads)
        except (CorruptRecordError, zlib.error) as exc:
            record.error = str(exc)
            reader.seek_member(record.offset + 1)
        # Skip false matches on the gzip magic bytes inside a corrupt member.
        if not resyncing or record.headers:
            yield record
        resyncing = record.error is not None


def _read_record(reader: _GzipMemberReader, record: Record, keep_payload: bool) -> None:
    """Populate ``record`` in place. Only Content-Length determines where the block ends."""
    record.headers = headers = _parse_headers(reader.read_header(_MAX_HEADER_BYTES))
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise CorruptRecordError("no valid Content-Length")
    remaining = int(length)

    block_verifier = _DigestVerifier(headers.get("warc-block-digest"), "block")
    if remaining and headers.get("content-type", "").startswith("application/http"):
        http_header = reader.read_header(min(remaining, _MAX_HEADER_BYTES))
        block_verifier.update(http_header)
        remaining -= len(http_header)

    # A revisit omits its payload, so its declared payload digest cannot be verified here.
    is_revisit = headers.get("warc-type") == "revisit"
    payload_verifier = _DigestVerifier(
        None if is_revisit else headers.get("warc-payload-digest"), "payload"
    )
    chunks = []
    for chunk in reader.read_exactly(remaining):
        block_verifier.update(chunk)
        payload_verifier.update(chunk)
        if keep_payload:
            chunks.append(chunk)
    if (
        b"".join(reader.read_exactly(len(_BLANK_LINE))) != _BLANK_LINE
        or reader.has_more()
    ):
        raise CorruptRecordError("the block does not end at its Content-Length")

    block_verifier.verified()
    record.payload_digest, record.payload_bytes = payload_verifier.verified(), remaining
    record.payload = b"".join(chunks) if keep_payload else None


def _parse_headers(data: bytes) -> dict[str, str]:
    unfolded = data.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    version, *lines = unfolded.decode(errors="replace").split("\r\n")
    if not version.startswith("WARC/1.") or not data.endswith(_BLANK_LINE):
        raise CorruptRecordError("no WARC header")
    fields = (line.partition(":") for line in lines if line)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


class _DigestVerifier:
    """Computes a SHA-256 digest and verifies an optional declared ``algorithm:value`` digest."""

    def __init__(self, declared_digest: str | None, subject: str):
        algorithm, _, self._declared = (declared_digest or "sha256:").partition(":")
        self._algorithm = algorithm.lower().replace("-", "")
        self._subject = subject
        if self._algorithm not in (
            "md5",
            "sha1",
            "sha224",
            "sha256",
            "sha384",
            "sha512",
        ):
            raise CorruptRecordError(f"unknown algorithm of the {subject} digest")
        self._hashes = {name: hashlib.new(name) for name in {"sha256", self._algorithm}}

    def update(self, data: bytes) -> None:
        for hasher in self._hashes.values():
            hasher.update(data)

    def verified(self) -> str:
        """Verify any declared digest (hex or Base32) and return the SHA-256 hex digest."""
        actual = self._hashes[self._algorithm].digest()
        expected = self._declared
        if expected and expected.lower() != actual.hex():
            if expected.upper().rstrip("=") != base64.b32encode(actual).decode().rstrip(
                "="
            ):
                raise CorruptRecordError(f"wrong {self._subject} digest")
        return self._hashes["sha256"].hexdigest()


class _GzipMemberReader:
    """Reads a file's gzip members sequentially, decompressing them in bounded chunks."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._compressed = self._inflated = b""
        self._inflater = zlib.decompressobj(_GZIP)
        self.offset = 0

    def begin(self) -> bool:
        """Start reading the next member. Return False at end of file."""
        self._compressed = self._compressed or self._file.read(_READ_BYTES)
        self.offset = self._file.tell() - len(self._compressed)
        self._inflater, self._inflated = zlib.decompressobj(_GZIP), b""
        return bool(self._compressed)

    def read_header(self, limit: int) -> bytes:
        """Read up to and including the next blank line, but at most ``limit`` bytes."""
        while (end := self._inflated.find(_BLANK_LINE, 0, limit)) < 0:
            if len(self._inflated) >= limit:
                return self._take(limit)
            if not self._inflate():
                raise CorruptRecordError("the member ends inside a header")
        return self._take(end + len(_BLANK_LINE))

    def read_exactly(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.has_more():
                raise CorruptRecordError("the member ends before its Content-Length")
            chunk = self._take(size)
            size -= len(chunk)
            yield chunk

    def has_more(self) -> bool:
        return bool(self._inflated) or self._inflate()

    def seek_member(self, offset: int) -> None:
        """Seek to the first gzip magic bytes at or after ``offset``."""
        self._file.seek(offset)
        buffer = b""
        while _GZIP_MAGIC not in buffer and (chunk := self._file.read(_READ_BYTES)):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        self._compressed = b"".join(buffer.partition(_GZIP_MAGIC)[1:])

    def _take(self, size: int) -> bytes:
        chunk, self._inflated = self._inflated[:size], self._inflated[size:]
        return chunk

    def _inflate(self) -> bool:
        """Decompress a chunk. Return False once the member ends and its checksum is verified."""
        while not self._inflater.eof:
            data = self._compressed or self._file.read(_READ_BYTES)
            chunk = self._inflater.decompress(data, _INFLATE_BYTES)
            self._compressed = (
                self._inflater.unused_data or self._inflater.unconsumed_tail
            )
            if chunk:
                self._inflated += chunk
                return True
            if not data:
                raise CorruptRecordError("the file ends inside a member")
        return False
