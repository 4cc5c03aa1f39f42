"""Encode and parse WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Extension header field that stores the record's page id.
PAGE_ID_FIELD = "WARC-Page-ID"

_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MEMBER = re.compile(b"\x1f\x8b\x08")
_MAGIC_BYTES = len(b"WARC/1.1\r\n")
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 4096

# Far above any real header length; avoids repeatedly scanning a payload full of header-like lines.
_MAX_HEADER_LINES = 1000


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset do not form a complete, valid record."""


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, following WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(fields: Mapping[str, str], block: bytes, gzipped: bool) -> bytes:
    """Serialize a record, adding the Content-Length header."""
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    ]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    return zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_WBITS) if gzipped else record


def read_record(stream: BinaryIO, gzipped: bool) -> Record:
    """Read the record at the current position and advance the stream to the next record."""
    source = io.BytesIO(_inflate_member(stream)) if gzipped else stream
    fields = _read_header(source)
    length = int(fields["content-length"])
    start = source.tell()
    _skip_block(source, length)
    source.seek(start)
    block = source.read(length + len(_BLANK_LINE))[:length]
    if gzipped and source.read(1):
        raise InvalidRecordError("a gzip member holds more than one record")
    return Record(fields, block)


def find_candidate_records(
    stream: BinaryIO, start: int, end: int, gzipped: bool
) -> Iterator[tuple[int, int]]:
    """Yield (offset, successor offset) for each candidate record starting in [`start`, `end`).

    Candidates include records embedded in another record's payload.
    """
    stream.seek(start)
    content = stream.read(end - start + _MAGIC_BYTES)
    for magic in (_GZIP_MEMBER if gzipped else _VERSION).finditer(content):
        if (offset := start + magic.start()) >= end:
            break
        stream.seek(offset)
        try:
            if gzipped:
                read_record(stream, gzipped)
            else:
                _skip_block(stream, int(_read_header(stream)["content-length"]))
        except InvalidRecordError:
            continue
        yield offset, stream.tell()


def _read_header(stream: BinaryIO) -> dict[str, str]:
    if not _VERSION.fullmatch(stream.read(_MAGIC_BYTES)):
        raise InvalidRecordError("no version line")
    fields, name = {}, None
    for _ in range(_MAX_HEADER_LINES):
        line = stream.readline().decode(errors="replace")
        if line == "\r\n" and re.fullmatch(
            "[0-9]{1,18}", fields.get("content-length", "")
        ):
            return fields
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        elif field := re.fullmatch(r"([^\s:]+):(.*)\r\n", line):
            name = field[1].lower()
            fields[name] = field[2].strip(" \t")
        else:
            break
    raise InvalidRecordError("broken header")


def _skip_block(stream: BinaryIO, length: int) -> None:
    end = stream.tell() + length
    try:
        is_terminated = (
            stream.seek(end) == end and stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        )
    except OSError:
        # Some file systems raise when seeking past EOF; re-raise any other I/O error.
        if end <= stream.seek(0, io.SEEK_END):
            raise
        is_terminated = False
    if not is_terminated:
        raise InvalidRecordError("the block does not end where its length says")


def _inflate_member(stream: BinaryIO) -> bytearray:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        if not (compressed := stream.read(_READ_BYTES)):
            raise InvalidRecordError("a gzip member is cut off")
        try:
            content += decompressor.decompress(compressed)
        except zlib.error as error:
            raise InvalidRecordError(str(error)) from error
        if len(content) >= _MAGIC_BYTES and not _VERSION.match(content):
            raise InvalidRecordError("no version line")
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return content
