"""Encode and parse WARC records (ISO 28500), uncompressed or with one gzip member per record."""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO, NamedTuple

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with a single 8-byte extra field, "sl", holding the total member size and the
# uncompressed size. Some crawlers write this field so that readers can skip the member.
SKIPPABLE_GZIP_PREFIX = (
    GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
)
READ_BUFFER_BYTES = 16 * 2**10
MAX_HEADER_LINE_BYTES = 2**24

Headers = dict[str, str]


class WarcError(ValueError):
    """Raised when an archive is truncated or malformed."""


class Record(NamedTuple):
    """A WARC record. It (or its gzip member) starts at ``offset``; header names are lowercase."""

    offset: int
    headers: Headers
    block: bytes | None


def encode_record(headers: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialise a record, adding Content-Length and percent-encoding line breaks in headers."""
    fields = [
        f"{name}: {value}" for name, value in [*headers, ("Content-Length", len(block))]
    ]
    lines = [
        field.replace("\r", "%0D").replace("\n", "%0A").encode() for field in fields
    ]
    return CRLF.join([b"WARC/1.1", *lines, b"", block, b"", b""])


def encode_gzip_member(content: bytes, level: int) -> bytes:
    """Compress ``content`` into a gzip member whose header includes the member size."""
    compressed = zlib.compress(content, level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(content), len(content))
    size = len(SKIPPABLE_GZIP_PREFIX) + 8 + len(compressed) + len(trailer)
    return b"".join(
        [
            SKIPPABLE_GZIP_PREFIX,
            struct.pack("<II", size, len(content)),
            compressed,
            trailer,
        ]
    )


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO):
        self.file, self.start = file, file.tell()
        self.inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self.pending = header = file.read(len(SKIPPABLE_GZIP_PREFIX) + 4)
        is_skippable = (
            header[:4] == SKIPPABLE_GZIP_PREFIX[:4]
            and header[10:16] == SKIPPABLE_GZIP_PREFIX[10:]
        )
        self.stated_end = (
            self.start + int.from_bytes(header[16:], "little") if is_skippable else 0
        )

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self.inflater.eof:
            compressed = self.pending or self.file.read(READ_BUFFER_BYTES)
            content = self.inflater.decompress(compressed, len(buffer))
            self.pending = self.inflater.unconsumed_tail
            if not (compressed or content or self.inflater.eof):
                raise WarcError("the archive ends within a gzip member")
        buffer[: len(content)] = content
        return len(content)

    def can_be_skipped(self) -> bool:
        return self.stated_end > self.start

    def leave(self) -> None:
        """Seek to the start of the next gzip member."""
        if self.inflater.eof:
            self.file.seek(-len(self.inflater.unused_data), io.SEEK_CUR)
        else:
            _skip_bytes(self.file, self.stated_end - self.file.tell())


def _read_headers(stream: BinaryIO) -> Headers | None:
    """Parse the next record's headers, or return None at EOF. Repeated fields are comma-joined."""
    while (line := stream.readline(MAX_HEADER_LINE_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcError(f"a record starts with {line[:20]!r}")
    headers: Headers = {}
    name = None
    while (
        line := stream.readline(MAX_HEADER_LINE_BYTES)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = (part.strip(" \t") for part in line.partition(":"))
            name = name.lower()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise WarcError("a record has no Content-Length")
    return headers


def _read_exactly(stream: BinaryIO, num_bytes: int) -> bytes:
    content = stream.read(num_bytes)
    if len(content) < num_bytes:
        raise WarcError("the archive ends within a record")
    return content


def _skip_bytes(stream: BinaryIO, num_bytes: int) -> None:
    if stream.seekable():
        stream.seek(num_bytes - 1, io.SEEK_CUR)
        num_bytes = 1
    while num_bytes:
        num_bytes -= len(_read_exactly(stream, min(num_bytes, READ_BUFFER_BYTES)))


def read_records(
    file: io.BufferedReader,
    predicate: Callable[[Headers], bool],
    with_blocks: bool = True,
) -> Iterator[Record]:
    """Yield the records whose headers satisfy ``predicate``.

    Other records' blocks are skipped with a seek if the file is uncompressed or the gzip member
    declares its size. Otherwise they must be decompressed, but are discarded without parsing.
    """
    while lookahead := file.peek(1):
        member = _GzipMemberReader(file) if lookahead[0] == GZIP_MAGIC[0] else None
        stream = io.BufferedReader(member, 1024) if member else file
        while True:
            while not member and file.peek(1)[:1].isspace():
                file.read(1)
            offset = member.start if member else file.tell()
            if (headers := _read_headers(stream)) is None:
                break
            is_match = predicate(headers)
            length = int(headers["content-length"])
            if is_match:
                block = _read_exactly(stream, length) if with_blocks else None
                yield Record(offset, headers, block)
            if not (is_match and with_blocks):
                if member and member.can_be_skipped():
                    break
                _skip_bytes(stream, length)
        if member:
            member.leave()


def split_block(record: Record) -> tuple[str | None, bytes | None]:
    """Split a record's block into HTTP headers (None if it is not HTTP) and the raw payload."""
    is_http = (
        record.headers.get("content-type", "").lower().startswith("application/http")
    )
    if record.block is None or not is_http:
        return None, record.block
    http_headers, _, payload = record.block.partition(CRLF * 2)
    return http_headers.decode(errors="replace"), payload
