"""Serialize and parse WARC 1.1 records, either uncompressed or stored as gzip members."""

import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa

# Gzip header with the "sl" extra field, where crawlers store a member's compressed and uncompressed sizes.
_SIZED_MEMBER_HEADER = struct.Struct("<4s6xH2sHII")
_SIZED_PREFIX = b"\x1f\x8b\x08\x04", 12, b"sl", 8
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_TRAILER = struct.Struct("<II")

BLANK_LINE = b"\r\n\r\n"

_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_HEADER_STEP, _MAX_HEADER = 1 << 10, 1 << 24
_DECODE_STEP, _READ_AHEAD = 1 << 16, 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when the input is not valid WARC data or is truncated mid-record."""


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Compress a record into a gzip member with size metadata. Control characters in headers are percent-encoded."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    lines = ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    header_text = "\r\n".join(
        _CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), line) for line in lines
    )
    record = b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])
    body = zlib.compress(record, level, -zlib.MAX_WBITS) + _GZIP_TRAILER.pack(
        zlib.crc32(record), len(record)
    )
    return (
        _SIZED_MEMBER_HEADER.pack(
            *_SIZED_PREFIX, _SIZED_MEMBER_HEADER.size + len(body), len(record)
        )
        + body
    )


class RecordReader:
    """Iterate over the records in a byte range, yielding ``(offset, headers)`` with lowercase header names.

    A record's content block is decoded only if ``read_block`` is called before the iterator advances. Otherwise the
    reader seeks past it or, for gzip members without size metadata, decompresses and discards it in small chunks.
    """

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._position = start
        self._end = end
        self._window, self._window_start = b"", start
        self._compressed = self._peek(2) == _GZIP_MAGIC
        self._decoded = bytearray()
        self._unread = 0
        self._inflater = None
        self._member_start = start
        self._member_end = None
        self._member_left = 0

    def __iter__(self) -> Iterator[tuple[int, dict[str, str]]]:
        while self._reach_record():
            offset = (
                self._member_start
                if self._compressed
                else self._position - len(self._decoded)
            )
            yield offset, self._read_headers(offset)
            self._skip_block()

    def read_block(self) -> bytes:
        while len(self._decoded) < self._unread:
            self._decoded += self._require(self._unread - len(self._decoded))
        block = bytes(self._decoded[: self._unread])
        del self._decoded[: self._unread]
        self._unread = 0
        return block

    def _reach_record(self) -> bool:
        while not (stripped := self._decoded.lstrip(b"\r\n")):
            self._decoded = bytearray(self._decode(_HEADER_STEP))
            if not self._decoded:
                return False
        self._decoded = stripped
        return True

    def _read_headers(self, offset: int) -> dict[str, str]:
        while (end := self._decoded.find(BLANK_LINE)) < 0 and len(
            self._decoded
        ) < _MAX_HEADER:
            self._decoded += self._require(max(_HEADER_STEP, len(self._decoded)))
        version, *lines = _HEADER_FOLD_PATTERN.sub(
            " ", self._decoded[: max(end, 0)].decode(errors="replace")
        ).split("\r\n")
        fields = (line.partition(":") for line in lines)
        headers = {
            name.strip().lower(): value.strip(" \t") for name, _, value in fields
        }
        if (
            not version.startswith("WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(f"no WARC record starts at byte {offset}")
        del self._decoded[: end + len(BLANK_LINE)]
        self._unread = int(headers["content-length"])
        return headers

    def _skip_block(self) -> None:
        bytes_to_skip = self._unread - len(self._decoded)
        del self._decoded[: self._unread]
        if bytes_to_skip <= 0:
            return
        if not self._compressed:
            self._position += bytes_to_skip
        elif self._member_end and self._member_left == bytes_to_skip + len(BLANK_LINE):
            self._position, self._inflater = self._member_end, None
        else:
            while bytes_to_skip:
                bytes_to_skip -= len(self._require(bytes_to_skip))
        if self._position > self._end:
            raise CorruptArchiveError("the archive ends within a record")

    def _require(self, max_bytes: int) -> bytes:
        if content := self._decode(max_bytes):
            return content
        raise CorruptArchiveError("the archive ends within a record")

    def _decode(self, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` of uncompressed record data. Return empty bytes at the end of the range."""
        max_bytes = min(max_bytes, _DECODE_STEP)
        if not self._compressed:
            content = self._peek(max_bytes)
            self._position += len(content)
            return content
        while compressed := self._peek(max_bytes + _SIZED_MEMBER_HEADER.size):
            if self._inflater is None:
                self._open_member(compressed)
            if content := self._inflate(compressed, max_bytes):
                return content
        if self._inflater is not None:
            raise CorruptArchiveError("the archive ends within a gzip member")
        return b""

    def _open_member(self, compressed: bytes) -> None:
        *prefix, size, self._member_left = _SIZED_MEMBER_HEADER.unpack_from(
            compressed.ljust(_SIZED_MEMBER_HEADER.size)
        )
        self._member_start = self._position
        self._member_end = (
            self._position + size if tuple(prefix) == _SIZED_PREFIX and size else None
        )
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def _inflate(self, compressed: bytes, max_bytes: int) -> bytes:
        try:
            content = self._inflater.decompress(compressed, max_bytes)
        except zlib.error as error:
            raise CorruptArchiveError(
                f"the gzip member at byte {self._member_start} is corrupt"
            ) from error
        unconsumed = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        self._position += len(compressed) - len(unconsumed)
        self._member_left -= len(content)
        if self._inflater.eof:
            self._inflater = None
        return content

    def _peek(self, size: int) -> bytes:
        size = min(size, self._end - self._position)
        if self._position + size > self._window_start + len(self._window):
            self._window = self._file.read_at(
                min(_READ_AHEAD, self._end - self._position), self._position
            )
            self._window_start = self._position
        window_offset = self._position - self._window_start
        return self._window[window_offset : window_offset + size]
