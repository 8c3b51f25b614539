"""Serialize and parse WARC 1.1 records (ISO 28500)."""

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_LINE_END = b"\r\n"
_BLANK_LINE = _LINE_END * 2
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14


class Record(NamedTuple):
    """A record's header fields by lowercase name, its content block, and the file byte range containing it."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int


def build_message(start_line: str, fields: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC or HTTP message from its start line, header fields and body. Null fields are omitted."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return _LINE_END.join(line.encode() for line in lines) + _BLANK_LINE + body


def parse_headers(data: bytes, start: int = 0) -> tuple[dict[str, str], int]:
    """Return the header fields and body offset of the message at `start`."""
    end = data.find(_BLANK_LINE, start)
    end = len(data) if end < 0 else end
    lines = data[start:end].decode(errors="replace").split("\r\n")[1:]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    return fields, end + len(_BLANK_LINE)


def build_compressed_record(
    fields: Mapping[str, object], block: bytes, level: int
) -> bytes:
    """Serialize a record as its own gzip member, so it can be read independently of the rest of the file."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
    record = build_message(
        "WARC/1.1", {**fields, "Content-Length": len(block)}, block + _BLANK_LINE
    )
    return compressor.compress(record) + compressor.flush()


def parse_records(archive: bytes) -> Iterator[Record]:
    """Yield the records of an uncompressed or gzip-compressed WARC file.

    Raises:
        ValueError: the file is truncated or is not a WARC archive.
    """
    if not archive.startswith(_GZIP_MAGIC):
        yield from _parse_uncompressed_records(archive)
        return
    position = 0
    while position < len(archive):
        offset = position
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        decompressed_chunks = []
        while not decompressor.eof:
            chunk = archive[position : position + _READ_BYTES]
            if not chunk:
                raise ValueError(f"The archive ends within the record at byte {offset}")
            decompressed_chunks.append(decompressor.decompress(chunk))
            position += len(chunk) - len(decompressor.unused_data)
        for record in _parse_uncompressed_records(b"".join(decompressed_chunks)):
            yield record._replace(offset=offset, length=position - offset)


def _parse_uncompressed_records(data: bytes) -> Iterator[Record]:
    offset = 0
    while offset < len(data):
        fields, start = parse_headers(data, offset)
        end = start + int(fields.get("content-length", 0))
        if (
            not data.startswith(b"WARC/", offset)
            or end < start
            or not data.startswith(_BLANK_LINE, end)
        ):
            raise ValueError(f"There is no whole record at byte {offset}")
        yield Record(fields, data[start:end], offset, end + len(_BLANK_LINE) - offset)
        offset = end + len(_BLANK_LINE)
