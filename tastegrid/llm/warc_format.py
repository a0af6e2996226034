"""Framing, digests and sequential reading of WARC records (ISO 28500) stored as gzip members."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_VERSION = "WARC/1.1"
_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 16
_INFLATE_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


class Record(NamedTuple):
    """A record from the gzip member of ``size`` bytes at ``offset``. Header names are lowercase.

    ``error`` is None for a valid record. A record with a digest mismatch keeps its headers and
    payload; an unreadable record has neither.
    """

    offset: int
    size: int
    headers: dict[str, str] | None
    payload: bytes | None
    error: str | None


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Build one gzip member, adding the block's digest and length and omitting null headers."""
    framing = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    fields = (
        f"{k}: {value}"
        for k, value in {**headers, **framing}.items()
        if value is not None
    )
    head = "\r\n".join([_VERSION, *fields]).encode()
    return zlib.compress(
        b"".join([head, _DOUBLE_CRLF, block, _DOUBLE_CRLF]), level, _GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time.

    Each corrupt byte range yields one error record, and reading resumes at the next valid member.
    """
    reader = _GzipMemberReader(stream)
    corrupt_record = None
    while reader.begin():
        offset = reader.offset
        try:
            headers, block = _read_headers_and_block(reader)
        except (ValueError, zlib.error) as error:
            corrupt_record = corrupt_record or Record(offset, 0, None, None, str(error))
            reader.search_from(offset + 1)
            continue
        if corrupt_record:
            yield corrupt_record._replace(size=offset - corrupt_record.offset)
            corrupt_record = None
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = block.partition(_DOUBLE_CRLF)[2] if is_http else block
        error = _check_digests(headers, block, payload)
        yield Record(offset, reader.offset - offset, headers, payload, error)
    if corrupt_record:
        yield corrupt_record._replace(size=reader.offset - corrupt_record.offset)


class _GzipMemberReader:
    """Lazily decompresses consecutive gzip members."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._input = b""
        self._output = bytearray()
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    @property
    def offset(self) -> int:
        return self._stream.tell() - len(self._input)

    def begin(self) -> bool:
        """Start reading the next member, or return False at EOF."""
        self._inflater, self._output = zlib.decompressobj(_GZIP_WBITS), bytearray()
        self._input = self._input or self._stream.read(_READ_BYTES)
        return bool(self._input)

    def take(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes, or fewer if the member ends first."""
        while len(self._output) < size and not self._inflater.eof:
            self._inflate()
        data = bytes(self._output[:size])
        del self._output[:size]
        return data

    def take_through(self, delimiter: bytes, limit: int) -> bytes:
        while (index := self._output.find(delimiter)) < 0:
            if self._inflater.eof or len(self._output) > limit:
                raise ValueError("the header does not end")
            self._inflate()
        return self.take(index + len(delimiter))

    def search_from(self, offset: int) -> None:
        """Seek to the first gzip magic bytes at or after ``offset``, or to EOF if not found."""
        self._stream.seek(offset)
        self._input = window = b""
        while chunk := self._stream.read(_READ_BYTES):
            window = window[1 - len(_GZIP_MAGIC) :] + chunk
            if (index := window.find(_GZIP_MAGIC)) >= 0:
                self._input = window[index:]
                return

    def _inflate(self) -> None:
        data = self._input or self._stream.read(_READ_BYTES)
        if not data:
            raise ValueError("the archive ends inside a record")
        self._output += self._inflater.decompress(data, _INFLATE_BYTES)
        at_eof = self._inflater.eof
        self._input = (
            self._inflater.unused_data if at_eof else self._inflater.unconsumed_tail
        )


def _read_headers_and_block(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    head = reader.take_through(_DOUBLE_CRLF, _MAX_HEADER_BYTES).decode(errors="replace")
    version, *lines = _FOLDED_LINE.sub(" ", head).rstrip("\r\n").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = headers.get("content-length", "")
    if not (version.startswith("WARC/") and length.isdecimal()):
        raise ValueError("the member holds no WARC header")
    block = reader.take(int(length))
    # Request one extra byte to reach the end of the member, where zlib verifies the checksum.
    if reader.take(len(_DOUBLE_CRLF) + 1) != _DOUBLE_CRLF:
        raise ValueError("Content-Length does not match the member")
    return headers, block


def _check_digests(
    headers: Mapping[str, str], block: bytes, payload: bytes
) -> str | None:
    # Revisit and truncated records lack the full payload, so its digest cannot be verified.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    parts = (
        {"block": block, "payload": payload} if has_full_payload else {"block": block}
    )
    for part, data in parts.items():
        if digest_header := headers.get(f"warc-{part}-digest"):
            algorithm, _, value = digest_header.lower().rstrip("=").partition(":")
            if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
                return f"the {part} digest has an unknown algorithm"
            actual = hashlib.new(algorithm, data).digest()
            if value not in (
                base64.b32encode(actual).decode().lower().rstrip("="),
                actual.hex(),
            ):
                return f"the {part} digest does not match"
    return None
