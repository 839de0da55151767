"""Read and write individual WARC records (ISO 28500), uncompressed or one gzip member per record.

The reader parses a record's headers first and reads its block lazily. Gzip members written here
store their length in the extra field ``sl``, as the standard suggests, so they can be skipped
with a seek. Skipping a member without that field requires decompressing and discarding it.
"""

import base64
import hashlib
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with a single extra field, "sl": the member's compressed and uncompressed lengths.
_GZIP_MEMBER_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_UINT32_PAIR = struct.Struct("<II")
_BLANK_LINE = b"\r\n\r\n"
_HEADER_STEP = 2**10
_BLOCK_STEP = 2**16
_WINDOW_BYTES = 2**20
_MAX_HEADER_BYTES = 2**24


class CorruptArchiveError(ValueError):
    """Raised when a WARC archive is malformed or truncated."""


def sha1_label(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(headers: Mapping[str, str], block: bytes, level: int | None) -> bytes:
    """Serialize a record as a gzip member at ``level``, or uncompressed if ``level`` is None.

    Line breaks in headers are percent-encoded to prevent header injection.
    """
    lines = [
        "WARC/1.1",
        *map(": ".join, headers.items()),
        f"Content-Length: {len(block)}",
    ]
    header_text = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    record = b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])
    if level is None:
        return record
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    framing_size = len(_GZIP_MEMBER_HEADER) + 2 * _UINT32_PAIR.size
    lengths = _UINT32_PAIR.pack(framing_size + len(compressed), len(record))
    trailer = _UINT32_PAIR.pack(zlib.crc32(record), len(record))
    return b"".join([_GZIP_MEMBER_HEADER, lengths, compressed, trailer])


def read_records(
    file: BinaryIO,
) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lowercase name, and a callable that reads its block.

    The callable can be used only once, and only before the iterator advances.
    """
    source = _BufferedFile(file)
    stream = (
        _GzipMemberStream(source)
        if source.at(0, 2) == _GZIP_MAGIC
        else _UncompressedStream(source)
    )
    while raw_headers := stream.read_head():
        headers = _parse_headers(raw_headers)
        length = int(headers["content-length"])
        block_end = stream.position + length
        yield headers, lambda length=length: stream.read(length)
        stream.skip(block_end - stream.position)


def split_http(headers: Mapping[str, str], block: bytes) -> tuple[bytes | None, bytes]:
    """Split a block into its HTTP headers (None for a non-HTTP record) and its payload."""
    if not headers.get("content-type", "").startswith("application/http"):
        return None, block
    http_headers, _, payload = block.partition(_BLANK_LINE)
    return http_headers, payload


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(f"not a record header: {raw_headers[:60]!r}")
    return headers


class _BufferedFile:
    """Buffered random access to a file, since small reads are slow on remote storage."""

    def __init__(self, file: BinaryIO):
        self.size = file.seek(0, 2)
        self._file = file
        self._start = 0
        self._bytes = b""

    def at(self, offset: int, count: int) -> bytes:
        stop = min(offset + count, self.size)
        if offset < self._start or stop > self._start + len(self._bytes):
            self._start = self._file.seek(offset)
            self._bytes = self._file.read(max(count, _WINDOW_BYTES))
        return self._bytes[offset - self._start : stop - self._start]


class _UncompressedStream:
    """Stream over an uncompressed archive. ``position`` is the number of bytes consumed."""

    def __init__(self, source: _BufferedFile):
        self.position = 0
        self._source = source
        self._offset = 0
        self._ahead = bytearray()

    def read_head(self) -> bytes:
        """Return the next record's raw headers, or empty bytes at the end of the archive."""
        while (end := (buffered := self._ahead.lstrip(b"\r\n")).find(_BLANK_LINE)) < 0:
            chunk = self._more(max(_HEADER_STEP, len(buffered)))
            if not chunk and not buffered:
                return b""
            if not chunk or len(buffered) > _MAX_HEADER_BYTES:
                raise CorruptArchiveError("a record header has no end")
            self._ahead += chunk
        self.read(len(self._ahead) - len(buffered) + end + len(_BLANK_LINE))
        return bytes(buffered[:end])

    def read(self, count: int) -> bytes:
        while len(self._ahead) < count:
            chunk = self._more(count - len(self._ahead) + len(_BLANK_LINE))
            if not chunk:
                raise CorruptArchiveError("the archive ends within a record")
            self._ahead += chunk
        data = bytes(self._ahead[:count])
        del self._ahead[:count]
        self.position += count
        return data

    def skip(self, count: int) -> None:
        unread = count - len(self._ahead)
        if unread > 0 and self._jump(unread):
            if self._offset > self._source.size:
                raise CorruptArchiveError("the archive ends within a record")
            self._ahead.clear()
            self.position += count
            return
        for skipped in range(0, count, _BLOCK_STEP):
            self.read(min(_BLOCK_STEP, count - skipped))

    def _more(self, count: int) -> bytes:
        chunk = self._source.at(self._offset, count)
        self._offset += len(chunk)
        return chunk

    def _jump(self, count: int) -> bool:
        self._offset += count
        return True


class _GzipMemberStream(_UncompressedStream):
    """Stream over concatenated gzip members that decompresses only the requested bytes."""

    _inflater = None

    def _more(self, count: int) -> bytes:
        while self._inflater or self._offset < self._source.size:
            inflater = self._inflater or self._open_member()
            compressed = self._source.at(
                self._offset, min(count + _HEADER_STEP, _BLOCK_STEP)
            )
            try:
                chunk = inflater.decompress(compressed, count)
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            if not (chunk or compressed or inflater.eof):
                raise CorruptArchiveError("the archive ends within a gzip member")
            unused = inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            self._offset += len(compressed) - len(unused)
            self._inflater = None if inflater.eof else inflater
            self._left_in_member -= len(chunk)
            if chunk:
                return chunk
        return b""

    def _open_member(self):
        header = self._source.at(
            self._offset, len(_GZIP_MEMBER_HEADER) + _UINT32_PAIR.size
        )
        lengths = header[len(_GZIP_MEMBER_HEADER) :]
        has_lengths = (
            len(lengths) == _UINT32_PAIR.size
            and header[3] & 4
            and header[12:16] == b"sl\x08\x00"
        )
        compressed_size, self._left_in_member = (
            _UINT32_PAIR.unpack(lengths) if has_lengths else (0, 0)
        )
        self._member_end = self._offset + compressed_size
        return zlib.decompressobj(16 + zlib.MAX_WBITS)

    def _jump(self, count: int) -> bool:
        if (
            self._left_in_member != count + len(_BLANK_LINE)
            or self._member_end < self._offset
        ):
            return False
        self._offset, self._inflater = self._member_end, None
        return True
