"""Split a WARC file (ISO 28500), uncompressed or gzipped per record, into valid records and corrupt byte ranges.

Every byte of a file belongs to exactly one extent, and memory use does not depend on record or file size.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

from wakeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_SEPARATOR = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 20
_FIELD = re.compile(
    rb"\r\n(content-length|warc-block-digest|warc-record-id|warc-target-uri):[ \t]*([^\r\n]*)",
    re.I,
)


class Extent(NamedTuple):
    """A byte range of a file with the SHA-256 of its raw bytes. `intact` is true if it is a single valid record."""

    offset: int
    length: int
    digest: bytes
    intact: bool
    record_id: str | None
    uri: str | None


def scan_extents(
    file: BinaryIO, size: int, gzipped: bool, span: range | None = None
) -> Iterator[Extent]:
    """Yield the extents of a seekable file in order, resuming at the next valid record after corrupt data.

    If a `span` of byte offsets is given, yield only the records that start within it and any corrupt range following
    each one. The first span also includes corrupt data at the start of the file. Later spans cannot detect whether
    their first records are nested inside another record.
    """
    span_start, span_stop = (span.start, min(span.stop, size)) if span else (0, size)
    record = _next_record(file, span_start, span_stop if span_start else size, gzipped)
    if span_start and not record:
        return
    start = record[0] if span_start else 0
    while record:
        offset, end, fields = record
        if start < offset:
            yield Extent(
                start,
                offset - start,
                _hash_byte_range(file, start, offset),
                False,
                None,
                None,
            )
        if offset >= span_stop:
            return
        identifiers = (fields.get("warc-record-id"), fields.get("warc-target-uri"))
        yield Extent(
            offset,
            end - offset,
            _hash_byte_range(file, offset, end),
            True,
            *identifiers,
        )
        start = end
        record = _next_record(file, end, size, gzipped)
    if start < size or not size:
        yield Extent(
            start, size - start, _hash_byte_range(file, start, size), False, None, None
        )


def _next_record(
    file: BinaryIO, offset: int, stop: int, gzipped: bool
) -> tuple[int, int, dict[str, str]] | None:
    """Return the start, end and header fields of the first valid record starting in `[offset, stop)`, or None."""
    while offset < stop:
        try:
            return offset, *_check_record(file, offset, gzipped)
        except (ValueError, zlib.error):
            offset = _find_marker(
                file, _GZIP_MAGIC if gzipped else _WARC_MAGIC, offset + 1, stop
            )
    return None


def _check_record(
    file: BinaryIO, offset: int, gzipped: bool
) -> tuple[int, dict[str, str]]:
    """Return the end and header fields of the record at `offset`. Raises on invalid framing, CRC or block digest."""
    file.seek(offset)
    chunks = (
        _inflate_member(file) if gzipped else iter(lambda: file.read(_READ_BYTES), b"")
    )
    header, rest = _read_header(chunks)
    fields = {
        name.lower().decode(): value.strip().decode(errors="replace")
        for name, value in _FIELD.findall(header)
    }
    length = remaining = int(fields.get("content-length", ""))
    algorithm, _, expected_digest = fields.get("warc-block-digest", "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    can_verify = algorithm in ("md5", "sha1", "sha256", "sha512")
    hasher = hashlib.new(algorithm if can_verify else "sha1")
    tail = b""
    for chunk in chain([rest], chunks):
        hasher.update(chunk[:remaining])
        tail = (tail + chunk[remaining:])[: len(_SEPARATOR)]
        remaining = max(remaining - len(chunk), 0)
        if len(tail) == len(_SEPARATOR) and not gzipped:
            break
    digest_encodings = (
        hasher.hexdigest().upper(),
        base64.b32encode(hasher.digest()).decode().rstrip("="),
    )
    if (
        length < 0
        or tail != _SEPARATOR
        or (can_verify and expected_digest.upper().rstrip("=") not in digest_encodings)
    ):
        raise ValueError("The block does not match its header.")
    return (
        file.tell() if gzipped else offset + len(header) + length + 2 * len(_SEPARATOR)
    ), fields


def _read_header(chunks: Iterator[bytes]) -> tuple[bytes, bytes]:
    """Return a record's header and any bytes read past the header separator."""
    buffer = b""
    for chunk in chunks:
        buffer += chunk
        if (
            not buffer.startswith(_WARC_MAGIC[: len(buffer)])
            or len(buffer) > _MAX_HEADER_BYTES
        ):
            break
        header, separator, rest = buffer.partition(_SEPARATOR)
        if separator:
            return header, rest
    raise ValueError("No record starts here.")


def _inflate_member(file: BinaryIO) -> Iterator[bytes]:
    """Decompress one gzip member in bounded chunks, leaving the file positioned at the end of the member."""
    decompressor = zlib.decompressobj(wbits=31)
    while not decompressor.eof:
        compressed = decompressor.unconsumed_tail or file.read(_READ_BYTES)
        if not compressed:
            raise ValueError("The file ends inside a gzip member.")
        yield decompressor.decompress(compressed, 16 * _READ_BYTES)
    file.seek(-len(decompressor.unused_data), 1)


def _find_marker(file: BinaryIO, marker: bytes, start: int, size: int) -> int:
    for position in range(start, size, _READ_BYTES):
        file.seek(position)
        if (match_offset := file.read(_READ_BYTES + len(marker)).find(marker)) >= 0:
            return position + match_offset
    return size


def _hash_byte_range(file: BinaryIO, start: int, end: int) -> bytes:
    file.seek(start)
    hasher = hashlib.sha256()
    for position in range(start, end, _READ_BYTES):
        hasher.update(file.read(min(_READ_BYTES, end - position)))
    return hasher.digest()
