"""Streaming reads and writes of records in a single uncompressed or gzipped WARC file."""

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b"
BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 64 * 1024
HEAD_STEP = 1024
MAX_HEAD_BYTES = 16 * 1024 * 1024

# Gzip header whose "sl" extra field holds the member's compressed and uncompressed sizes, as
# suggested by drafts of the WARC standard. It lets a reader skip a record without decompressing it.
_SKIP_HEADER = struct.Struct("<4s6sH2sHII")
_SKIP_FLAGS = GZIP_MAGIC + b"\x08\x04"


class CorruptArchiveError(ValueError):
    """Raised when the input contains malformed or truncated WARC records."""


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding ``Content-Length`` and percent-encoding header control characters."""
    fields = {**headers, "Content-Length": len(block)}
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    escaped = (
        re.sub(r"[\x00-\x1f]", lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    return b"".join(["\r\n".join(escaped).encode(), BLANK_LINE, block, BLANK_LINE])


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a standalone gzip member with its sizes in the header."""
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    body = compressor.compress(record) + compressor.flush() + trailer
    lengths = _SKIP_HEADER.size + len(body), len(record)
    return (
        _SKIP_HEADER.pack(_SKIP_FLAGS, b"\0\0\0\0\0\xff", 12, b"sl", 8, *lengths) + body
    )


class _PlainReader:
    """Reader for uncompressed files that skips bytes by seeking."""

    def __init__(self, file: BinaryIO, size: int):
        self.file, self.size = file, size

    def read(self, max_bytes: int) -> bytes:
        return self.file.read(max_bytes)

    def skip(self, num_bytes: int) -> None:
        if self.file.tell() + num_bytes > self.size:
            raise CorruptArchiveError("the file ends within a record")
        self.file.seek(num_bytes, io.SEEK_CUR)


class _GzipReader:
    """Reader for multi-member gzip files that decompresses only as many bytes as requested."""

    def __init__(self, file: BinaryIO, size: int):
        self.file, self.size = file, size
        self.inflater = None
        self.stated_end = self.stated_rest = 0

    def _open_member(self) -> None:
        start = self.file.tell()
        header = self.file.read(_SKIP_HEADER.size).ljust(_SKIP_HEADER.size)
        flags, _, _, subfield_id, _, compressed_size, uncompressed_size = (
            _SKIP_HEADER.unpack(header)
        )
        self.stated_end = start + compressed_size
        self.stated_rest = (
            uncompressed_size if (flags, subfield_id) == (_SKIP_FLAGS, b"sl") else 0
        )
        self.file.seek(start)
        self.inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)

    def read(self, max_bytes: int) -> bytes:
        while self.inflater or self.file.tell() < self.size:
            if not self.inflater:
                self._open_member()
            compressed = self.inflater.unconsumed_tail or self.file.read(
                max(max_bytes, HEAD_STEP)
            )
            data = self.inflater.decompress(compressed, max_bytes)
            self.stated_rest -= len(data)
            if self.inflater.eof:
                self.file.seek(-len(self.inflater.unused_data), io.SEEK_CUR)
                self.inflater = None
            elif not compressed and not data:
                raise CorruptArchiveError("the file ends within a gzip member")
            if data:
                return data
        return b""

    def _jump_to_stated_end(self) -> bool:
        original_offset = self.file.tell()
        self.file.seek(min(self.stated_end, self.size))
        is_boundary = self.stated_end == self.size or self.file.read(2) == GZIP_MAGIC
        self.file.seek(self.stated_end if is_boundary else original_offset)
        return is_boundary

    def skip(self, num_bytes: int) -> None:
        if (
            self.inflater
            and 0 < num_bytes == self.stated_rest
            and self._jump_to_stated_end()
        ):
            self.inflater = None
            return
        while num_bytes:
            data = self.read(min(num_bytes, READ_BYTES))
            if not data:
                raise CorruptArchiveError("the file ends within a record")
            num_bytes -= len(data)


def _parse_head(raw_headers: bytes) -> dict[str, str]:
    """Parse WARC headers, lowercasing names, unfolding lines and comma-joining repeated fields."""
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    fields = {}
    for line in lines:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(f"no record begins with {raw_headers[:40]!r}")
    return fields


def read_records(
    file: BinaryIO, predicate: Callable[[dict[str, str]], bool], include_blocks: bool
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield ``(headers, block)`` for records whose headers match ``predicate``, skipping the rest.

    If ``include_blocks`` is false, content blocks are skipped and ``block`` is ``None``.
    """
    size = file.seek(0, io.SEEK_END)
    file.seek(0)
    reader = (_GzipReader if file.read(2) == GZIP_MAGIC else _PlainReader)(file, size)
    file.seek(0)
    buffer = b""
    while True:
        while BLANK_LINE not in (buffer := buffer.lstrip(b"\r\n")):
            chunk = reader.read(max(HEAD_STEP, len(buffer)))
            if not chunk and not buffer:
                return
            if not chunk or len(buffer) > MAX_HEAD_BYTES:
                raise CorruptArchiveError("a record's headers do not end")
            buffer += chunk
        raw_headers, _, buffer = buffer.partition(BLANK_LINE)
        headers = _parse_head(raw_headers)
        content_length = int(headers["content-length"])
        is_match = predicate(headers)
        bytes_to_consume = content_length + len(BLANK_LINE)
        if is_match and include_blocks:
            block = bytearray(buffer)
            while len(block) < bytes_to_consume:
                if not (
                    chunk := reader.read(min(bytes_to_consume - len(block), READ_BYTES))
                ):
                    raise CorruptArchiveError("the file ends within a record")
                block += chunk
            yield headers, bytes(block[:content_length])
        else:
            reader.skip(max(bytes_to_consume - len(buffer), 0))
            if is_match:
                yield headers, None
        buffer = buffer[bytes_to_consume:]
