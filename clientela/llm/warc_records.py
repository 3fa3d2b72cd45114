"""Serialization and parsing of WARC (ISO 28500) records, with one gzip member per record."""

import base64
import hashlib
import re
import sys
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/"
_RECORD_END = b"\r\n\r\n"
_EMPTY_LINE = re.compile(rb"\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_READ_CHUNK_BYTES = 1 << 14
_DECOMPRESS_CHUNK_BYTES = 1 << 18
# An HTTP message that exceeds this size with no empty line before the limit is treated as payload with no header.
_MAX_HTTP_HEADER_BYTES = 1 << 18


class CorruptRecordError(ValueError):
    """Raised when a record cannot be decompressed or does not match its declared length or digests."""


@dataclass
class WarcRecord:
    """A record stored as a gzip member of ``length`` bytes at ``offset``.

    ``fields`` holds the WARC header fields, with lowercased names.
    """

    offset: int
    length: int = 0
    fields: dict[str, str] = field(default_factory=dict)
    http_header: str | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    error: str | None = None


def gzip_member(content: bytes) -> bytes:
    """Compress ``content`` into a single gzip member. The output is deterministic."""
    return zlib.compress(content, wbits=_GZIP_WBITS)


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting ``None`` fields and adding the block digest and content length."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, _RECORD_END])


def read_records(stream: BinaryIO, with_payload: bool) -> Iterator[WarcRecord]:
    """Yield the stream's records in order. Memory use is independent of payload size unless ``with_payload`` is set.

    A corrupt record has ``error`` set and extends to the next gzip magic number. The stream is rewound only in that
    case; otherwise each byte is read once.
    """
    offset, lookahead = 0, b""
    while lookahead := lookahead or stream.read(_READ_CHUNK_BYTES):
        record = WarcRecord(offset)
        reader = _GzipMemberReader(stream, lookahead)
        try:
            _parse_record(reader, record, with_payload)
            lookahead = reader.finish()
        except (CorruptRecordError, zlib.error) as error:
            record, lookahead = (
                WarcRecord(offset, fields=record.fields, error=str(error)),
                b"",
            )
            _seek_next_member(stream, offset + 1)
        offset = stream.tell() - len(lookahead)
        record.length = offset - record.offset
        yield record


class _GzipMemberReader:
    """Lazily decompresses one gzip member. ``lookahead`` holds its first bytes, already read from ``stream``."""

    def __init__(self, stream: BinaryIO, lookahead: bytes) -> None:
        self._stream = stream
        self._ahead = lookahead
        self._content = b""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def pieces(self, size: int) -> Iterator[bytes]:
        """Yield the next ``size`` bytes in chunks."""
        while size:
            if not (self._content or self._inflate()):
                raise CorruptRecordError(
                    "the record is shorter than its Content-Length"
                )
            chunk, self._content = self._content[:size], self._content[size:]
            size -= len(chunk)
            yield chunk

    def peek(self, size: int) -> bytes:
        """Return up to ``size`` bytes without consuming them."""
        while len(self._content) < size and self._inflate():
            pass
        return self._content[:size]

    def header_length(self, limit: int) -> int | None:
        """Return the number of bytes through the next empty line, or ``None`` if there is none within ``limit``."""
        search_start = 0
        while not (match := _EMPTY_LINE.search(self._content, search_start, limit)):
            search_start = max(len(self._content) - 2, 0)
            if len(self._content) >= limit or not self._inflate():
                return None
        return match.end()

    def header(self, limit: int = sys.maxsize) -> bytes:
        """Read through the next empty line, stopping early at ``limit`` bytes or the end of the member."""
        return b"".join(
            self.pieces(self.header_length(limit) or min(limit, len(self._content)))
        )

    def finish(self) -> bytes:
        """Read to the end of the member so that zlib verifies the CRC-32, and return any bytes read past it."""
        while not self._content:
            if not self._inflate():
                return self._inflater.unused_data
        raise CorruptRecordError("the gzip member goes on after its record")

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        compressed = self._ahead or self._stream.read(_READ_CHUNK_BYTES)
        if not compressed:
            raise CorruptRecordError("the file ends inside a record")
        self._content += self._inflater.decompress(compressed, _DECOMPRESS_CHUNK_BYTES)
        self._ahead = self._inflater.unconsumed_tail
        return True


def _parse_record(
    reader: _GzipMemberReader, record: WarcRecord, with_payload: bool
) -> None:
    """Parse a gzip member into ``record`` in place. An empty member leaves the record without fields."""
    if not (prefix := reader.peek(len(_RECORD_START))):
        return
    if prefix != _RECORD_START:
        raise CorruptRecordError("the gzip member is not a WARC record")
    _, *lines = _HEADER_FOLD.sub(" ", reader.header().decode(errors="replace")).split(
        "\n"
    )
    pairs = (line.partition(":") for line in lines)
    fields = record.fields = {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in pairs
        if colon
    }
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise CorruptRecordError("the record has no valid Content-Length")
    length = int(fields["content-length"])
    is_http = fields.get("content-type", "").startswith("application/http")
    has_header = is_http and (
        length <= _MAX_HTTP_HEADER_BYTES or reader.header_length(_MAX_HTTP_HEADER_BYTES)
    )
    http_header = reader.header(length) if has_header else b""

    block_verifier = _DigestVerifier(fields.get("warc-block-digest"))
    # A revisit's payload digest refers to a payload stored in another record, so it cannot be verified here.
    payload_verifier = _DigestVerifier(
        (
            None
            if fields.get("warc-type") == "revisit"
            else fields.get("warc-payload-digest")
        ),
        "sha256",
    )
    block_verifier.update(http_header)
    payload_chunks = []
    for chunk in reader.pieces(length - len(http_header)):
        block_verifier.update(chunk)
        payload_verifier.update(chunk)
        if with_payload:
            payload_chunks.append(chunk)
    if b"".join(reader.pieces(len(_RECORD_END))) != _RECORD_END:
        raise CorruptRecordError(
            "the record does not end where its Content-Length says"
        )
    block_verifier.verify("block")
    payload_verifier.verify("payload")
    record.http_header = http_header.decode("latin-1") or None
    record.payload = b"".join(payload_chunks) if with_payload else None
    record.payload_bytes, record.payload_digest = (
        length - len(http_header),
        payload_verifier.hashes["sha256"].hexdigest(),
    )


class _DigestVerifier:
    """Incrementally hashes data and verifies it against a ``declared`` digest (``algorithm:value``, hex or base32).

    ``hashes`` holds a hash object for the declared algorithm and for each of ``extra_algorithms``.
    """

    def __init__(self, declared: str | None, *extra_algorithms: str) -> None:
        algorithm, _, self._value = (declared or "").lower().rstrip("=").partition(":")
        self._algorithm = algorithm.replace("-", "")
        if declared and self._algorithm not in _DIGEST_ALGORITHMS:
            raise CorruptRecordError(f"the digest algorithm {algorithm:.20} is unknown")
        self.hashes = {
            name: hashlib.new(name)
            for name in {self._algorithm, *extra_algorithms}
            if name
        }

    def update(self, data: bytes) -> None:
        for hasher in self.hashes.values():
            hasher.update(data)

    def verify(self, part: str) -> None:
        if self._algorithm:
            actual = self.hashes[self._algorithm].digest()
            if self._value != actual.hex() and self._value != base64.b32encode(
                actual
            ).decode().lower().rstrip("="):
                raise CorruptRecordError(f"the {part} does not match its digest")


def _seek_next_member(stream: BinaryIO, start: int) -> None:
    """Seek to the first gzip magic number at or after ``start``, or to the end of the stream if there is none."""
    stream.seek(start)
    window = b""
    while chunk := stream.read(_READ_CHUNK_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (index := window.find(_GZIP_MAGIC)) >= 0:
            stream.seek(stream.tell() - len(window) + index)
            return
