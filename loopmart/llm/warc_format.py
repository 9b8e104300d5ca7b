"""Encode WARC records as gzip members, and read and validate them from a stream."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_INFLATE_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 24


class CorruptRecordError(ValueError):
    """Raised when a record is truncated, malformed or fails digest verification."""


@dataclass(frozen=True)
class Record:
    """A WARC record with the offset and length of its gzip member. Header names are lowercase.

    For a record containing an HTTP message, the payload is the message body. A corrupt record has
    ``error`` set and no headers or payload.
    """

    offset: int
    length: int
    headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def format_sha1_digest(data: bytes) -> str:
    """Return the digest in the usual WARC format: ``sha1:`` followed by 32 Base32 characters."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member. Add its length and block digest, and omit null headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    header_bytes = "\r\n".join(["WARC/1.1", *fields]).encode()
    return gzip.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]), level, mtime=0
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable stream, resuming at the next record after a corrupt one."""
    reader = _GzipMemberReader(stream)
    while reader.open_next():
        offset = reader.position
        try:
            headers, payload = _read_record(reader)
        except (CorruptRecordError, zlib.error) as exc:
            reader.skip_to_record_after(offset)
            yield Record(offset, reader.position - offset, error=str(exc))
        else:
            yield Record(offset, reader.position - offset, headers, payload)


class _GzipMemberReader:
    """Decompresses the gzip members of a stream in bounded chunks."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._unread = b""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    @property
    def position(self) -> int:
        return self._stream.tell() - len(self._unread)

    def open_next(self) -> bool:
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._unread = self._unread or self._stream.read(_READ_BYTES)
        return bool(self._unread)

    def inflate(self) -> bytes:
        """Return the next chunk, or empty bytes at the member's end, where its CRC is verified."""
        while not self._inflater.eof:
            compressed = self._unread or self._stream.read(_READ_BYTES)
            data = self._inflater.decompress(compressed, _INFLATE_BYTES)
            self._unread = self._inflater.unconsumed_tail
            if self._inflater.eof:
                self._unread = self._inflater.unused_data
            elif not data and not compressed:
                raise CorruptRecordError("the archive ends inside a record")
            if data:
                return data
        return b""

    def skip_to_record_after(self, offset: int) -> None:
        """Seek to the next gzip member that starts with a WARC signature, or to EOF."""
        self._unread, position = b"", offset + 1
        while True:
            self._stream.seek(position)
            data = self._stream.read(_READ_BYTES)
            magic_index = data.find(_GZIP_MAGIC)
            if magic_index < 0 and len(data) < _READ_BYTES:
                return
            if magic_index == 0 and _is_record_start(data):
                self._unread = data
                return
            position += (
                max(magic_index, 1)
                if magic_index >= 0
                else len(data) - len(_GZIP_MAGIC)
            )


def _is_record_start(data: bytes) -> bool:
    try:
        return zlib.decompressobj(_GZIP_WBITS).decompress(data, 5) == b"WARC/"
    except zlib.error:
        return False


def _read_record(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    data = bytearray()
    while (
        header_end := data.find(_BLANK_LINE, max(0, len(data) - _INFLATE_BYTES - 3))
    ) < 0:
        chunk = reader.inflate()
        if not chunk or len(data) > _MAX_HEADER_BYTES:
            raise CorruptRecordError("the header does not end")
        data += chunk
    headers = _parse_header(data[:header_end].decode(errors="replace"))

    start = header_end + len(_BLANK_LINE)
    end = start + int(headers["content-length"])
    while len(data) <= end + len(_BLANK_LINE) and (chunk := reader.inflate()):
        data += chunk
    if data[end:] != _BLANK_LINE:
        raise CorruptRecordError("the member does not end where Content-Length says")

    block = payload = bytes(data[start:end])
    _verify_digest(headers, "warc-block-digest", block)
    if headers.get("content-type", "").lower().startswith("application/http"):
        payload = [*re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""][1]
    # The payload digest of a revisit or truncated record covers bytes that it does not contain.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _parse_header(header_text: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header_text).split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    has_length = re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
    if not version.startswith("WARC/") or not has_length:
        raise CorruptRecordError("the header lacks its version or Content-Length")
    return headers


def _verify_digest(headers: Mapping[str, str], header_name: str, data: bytes) -> None:
    """Verify a Base32 or hex digest if the header is present and its algorithm is supported."""
    algorithm, _, expected = (
        headers.get(header_name, "").lower().replace("-", "").partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        base32 = base64.b32encode(digest).decode().lower()
        if expected not in (digest.hex(), base32, base32.rstrip("=")):
            raise CorruptRecordError(f"the content does not match its {header_name}")
