"""Read and write individual Web ARChive (ISO 28500) records, plain or as one gzip member each."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

WARC_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
READ_BYTES = 2**13

_LENGTH_FIELD = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The raw body if the block is an HTTP message, otherwise the whole block."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(BLANK_LINE)[2]
        return self.block


def serialize(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting null fields, and compress it unless ``gzip_level`` is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = header + BLANK_LINE + block + BLANK_LINE
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, GZIP_WINDOW)
    )


def magic_offsets(file: pa.NativeFile, start: int, end: int) -> list[int]:
    """Return the sorted offsets in a byte range where WARC or gzip magic bytes begin."""
    content = file.read_at(end - start + len(WARC_MAGIC), start)
    matches_by_magic = (
        re.finditer(re.escape(magic), content) for magic in (WARC_MAGIC, GZIP_MAGIC)
    )
    offsets = (
        start + match.start() for matches in matches_by_magic for match in matches
    )
    return sorted(offset for offset in offsets if offset < end)


def find_record_end(file: pa.NativeFile, offset: int) -> int | None:
    """Return the end of the record at ``offset``, or None if no complete record begins there."""
    if file.read_at(len(GZIP_MAGIC), offset) == GZIP_MAGIC:
        return _find_gzip_member_end(file, offset)

    header = bytearray()
    for chunk in _read_chunks(file, offset):
        header += chunk
        if (
            header_size := header.find(BLANK_LINE, max(0, len(header) - len(chunk) - 3))
        ) >= 0:
            header_size += len(BLANK_LINE)
            length_match = _LENGTH_FIELD.search(header, 0, header_size)
            end = (
                offset + header_size + int(length_match[1])
                if length_match
                else file.size()
            )
            is_terminated = (
                end < file.size() and file.read_at(len(BLANK_LINE), end) == BLANK_LINE
            )
            return end + len(BLANK_LINE) if is_terminated else None
    return None


def read_records(file: pa.NativeFile, offset: int, end: int) -> Iterator[Record]:
    """Yield the record between two verified boundaries, or several if they share a gzip member."""
    content = file.read_at(end - offset, offset)
    if content.startswith(GZIP_MAGIC):
        content = zlib.decompress(content, GZIP_WINDOW)
    start = 0
    while start < len(content):
        header_end = content.index(BLANK_LINE, start)
        unfolded = re.sub(
            "\r\n[ \t]+", " ", content[start:header_end].decode(errors="replace")
        )
        field_parts = (line.partition(":") for line in unfolded.split("\r\n")[1:])
        fields = {name.lower(): value.strip(" \t") for name, _, value in field_parts}
        start = header_end + len(BLANK_LINE)
        block = content[start : start + int(fields["content-length"])]
        yield Record(fields, block)
        start += len(block) + len(BLANK_LINE)


def _find_gzip_member_end(file: pa.NativeFile, offset: int) -> int | None:
    """Return the end offset of a gzip member, or None if it is invalid, truncated or not WARC.

    The end can only be found by decompressing the member. The output is checked for the WARC magic
    bytes and then discarded.
    """
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    prefix = b""
    for chunk in _read_chunks(file, offset):
        offset += len(chunk)
        try:
            prefix = (prefix + decompressor.decompress(chunk)[: len(WARC_MAGIC)])[
                : len(WARC_MAGIC)
            ]
        except zlib.error:
            return None
        if not WARC_MAGIC.startswith(prefix):
            return None
        if decompressor.eof:
            return (
                offset - len(decompressor.unused_data) if prefix == WARC_MAGIC else None
            )
    return None


def _read_chunks(file: pa.NativeFile, offset: int) -> Iterator[bytes]:
    return (
        file.read_at(READ_BYTES, start)
        for start in range(offset, file.size(), READ_BYTES)
    )
