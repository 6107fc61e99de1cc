"""Detect and parse WARC records, uncompressed or gzipped per record, in a byte range of an archive."""

import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

MAX_HEADER_BYTES = 2**20

_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_HEADER = re.compile(
    _MAGIC.pattern + rb"((?:(?:[\w.-]++:|[ \t])[^\r\n]*+\r\n){1,500}+)\r\n"
)
_RECORD_END = b"\r\n\r\n"
_INFLATE_BYTES = 2**13


class ArchiveRange:
    """Buffered byte range ``start`` to ``end`` of an open archive. Data past the buffer is read on demand."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._end = end
        self._size = file.size()
        self._buffer = file.read_at(
            min(end + MAX_HEADER_BYTES, self._size) - start, start
        )
        self._gzipped = bool(_GZIP_MAGIC.match(self._read(0, 3)))

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each well-formed candidate record that starts in this range."""
        for match in (_GZIP_MAGIC if self._gzipped else _MAGIC).finditer(self._buffer):
            offset = self._start + match.start()
            if offset >= self._end:
                return
            if parsed := self._member(offset) if self._gzipped else self._frame(offset):
                yield offset, parsed[-1]

    def record(self, offset: int) -> tuple[dict[str, str], bytes, int]:
        """Return the header fields, content block and end offset of the candidate record at ``offset``."""
        if self._gzipped:
            return self._member(offset)
        fields, block_start, end = self._frame(offset)
        return fields, self._read(block_start, end - len(_RECORD_END)), end

    def _frame(self, offset: int) -> tuple[dict[str, str], int, int] | None:
        """Return an uncompressed record's fields, block start and record end without reading the block."""
        if not (header := _parse_header(self._buffer, offset - self._start)):
            return None
        fields, block_start, block_end = header
        end = self._start + block_end + len(_RECORD_END)
        if end > self._size or self._read(end - len(_RECORD_END), end) != _RECORD_END:
            return None
        return fields, self._start + block_start, end

    def _member(self, offset: int) -> tuple[dict[str, str], bytes, int] | None:
        """Return a gzip member's fields, block and end offset, or None unless it contains exactly one record."""
        decompressor = zlib.decompressobj(wbits=31)
        data = bytearray()
        try:
            while (
                not decompressor.eof
                and offset < self._size
                and b"WARC/".startswith(data[:5])
            ):
                chunk = self._read(offset, offset + _INFLATE_BYTES)
                data += decompressor.decompress(chunk)
                offset += len(chunk)
        except zlib.error:
            return None
        if (
            not decompressor.eof
            or not (header := _parse_header(data, 0))
            or data[header[2] :] != _RECORD_END
        ):
            return None
        return (
            header[0],
            bytes(data[header[1] : header[2]]),
            offset - len(decompressor.unused_data),
        )

    def _read(self, start: int, end: int) -> bytes:
        end = min(end, self._size)
        if self._start <= start and end <= self._start + len(self._buffer):
            return self._buffer[start - self._start : end - self._start]
        return self._file.read_at(end - start, start)


@contextmanager
def open_range(hadoop_path: str, start: int, end: int) -> Iterator[ArchiveRange]:
    filesystem, path = FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", hadoop_path), safe="/:@")
    )
    with filesystem.open_input_file(path) as file:
        yield ArchiveRange(file, start, end)


def split_block(fields: dict[str, str], block: bytes) -> tuple[dict[str, str], bytes]:
    """Split a block into HTTP headers and payload. A non-HTTP block is returned whole as the payload."""
    if not fields.get("content-type", "").startswith("application/http"):
        return {}, block
    http_header, _, payload = block.partition(_RECORD_END)
    return _parse_fields(http_header.partition(b"\r\n")[2]), payload


def _parse_header(data: bytes, offset: int) -> tuple[dict[str, str], int, int] | None:
    """Parse the WARC header at ``offset`` into (fields, block start, block end), or return None if malformed."""
    match = _HEADER.match(data, offset, offset + MAX_HEADER_BYTES)
    fields = _parse_fields(match[1]) if match else {}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    return fields, match.end(), match.end() + int(fields["content-length"])


def _parse_fields(header_lines: bytes) -> dict[str, str]:
    """Unfold header lines and parse them into a dict keyed by lowercase name. Duplicate fields keep the last value."""
    unfolded = re.sub(r"\r\n[ \t]+", " ", header_lines.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\r\n") if line)
    return {name.lower(): value.strip(" \t") for name, _, value in parts}
