"""WARC record serialization (ISO 28500) and a single-file parser that recovers from corruption."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD_NAME = re.compile(rb"[!-9;-~]+:")
_GZIP_MEMBER_PATTERN = re.compile(_GZIP_MAGIC)
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_MARKER_BYTES = len(b"WARC/1.1\r\n")
_MAX_HEADER_BYTES = 1 << 24
_SEARCH_BYTES = 1 << 16
_INFLATE_BYTES = 1 << 13

BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record with lowercase header names. ``start`` is the offset of the record or its gzip member."""

    start: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range containing unrecoverable records, with the first validation error in that range."""

    start: int
    end: int
    reason: str


class _InvalidRecordError(Exception):
    pass


def digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format in WARC archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(
    headers: Mapping[str, str], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record with its length and block digest, as one gzip member unless ``gzip_level`` is None."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def _read_headers(stream: io.BufferedReader) -> dict[str, str]:
    headers = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    saw_version = False
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        # A valid value may end like a version line, so assume a new record started only if a field then repeats.
        if (
            not line.endswith(b"\r\n")
            or saw_version
            and text.partition(":")[0].lower() in headers
        ):
            raise _InvalidRecordError("header cut short")
        saw_version |= bool(_VERSION_LINE.fullmatch(line[-_MAX_MARKER_BYTES:]))
        if name and text[0] in " \t":
            headers[name] += " " + text.strip()
        elif _FIELD_NAME.match(line):
            name, value = text.split(":", 1)
            name = name.lower()
            headers[name] = value.strip()
        else:
            raise _InvalidRecordError("malformed header")
    return headers


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def _read_record(
    stream: io.BufferedReader, start: int, max_record_bytes: int
) -> Record:
    """Read and validate one record. The stream must be positioned just after its version line."""
    headers = _read_headers(stream)
    length = headers.get("content-length", "")
    if not (
        {"warc-type", "warc-record-id"} <= headers.keys()
        and re.fullmatch("[0-9]{1,18}", length)
    ):
        raise _InvalidRecordError("required header missing")
    if int(length) > max_record_bytes:
        raise _InvalidRecordError("record too large")
    block = stream.read(int(length))
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise _InvalidRecordError("wrong length")
    if not _matches_digest(block, headers.get("warc-block-digest", "")):
        raise _InvalidRecordError("wrong digest")
    # Peeking also reaches the end of a gzip member, so its checksum is verified before the record is returned.
    while stream.peek(1)[:1] in (b"\r", b"\n"):
        stream.read(1)
    return Record(start, headers, block)


class _GzipMemberReader(io.RawIOBase):
    """Stream that decompresses the gzip member at the current offset, leaving the file at the member's end."""

    def __init__(self, file: io.BufferedReader):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                _INFLATE_BYTES
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise zlib.error("the member is cut short")
            if data:
                buffer[: len(data)] = data
                return len(data)
        return 0


def _read_member_entries(
    file: io.BufferedReader, start: int, max_record_bytes: int
) -> Iterator[Record | Gap]:
    """Yield the valid records of a gzip member. If any are invalid, also report the whole member as a gap."""
    stream = io.BufferedReader(_GzipMemberReader(file))
    reason = None
    while line := stream.readline(_SEARCH_BYTES):
        try:
            if not _VERSION_LINE.fullmatch(line):
                raise _InvalidRecordError("no version line")
            yield _read_record(stream, start, max_record_bytes)
        except _InvalidRecordError as error:
            reason = reason or str(error)
    if reason:
        yield Gap(start, file.tell(), reason)


def _read_entries_at(
    file: io.BufferedReader, start: int, max_record_bytes: int
) -> Iterator[Record | Gap]:
    file.seek(start)
    marker = file.read(_MAX_MARKER_BYTES)
    if marker.startswith(_GZIP_MAGIC):
        file.seek(start)
        yield from _read_member_entries(file, start, max_record_bytes)
    elif _VERSION_LINE.fullmatch(marker):
        yield _read_record(file, start, max_record_bytes)
    else:
        raise _InvalidRecordError("no version line")


def _find(file: io.BufferedReader, pattern: re.Pattern, start: int, size: int) -> int:
    for chunk_start in range(start, size, _SEARCH_BYTES):
        file.seek(chunk_start)
        if match := pattern.search(file.read(_SEARCH_BYTES + _MAX_MARKER_BYTES)):
            return chunk_start + match.start()
    return size


def recover_records(
    file: io.BufferedReader, max_record_bytes: int
) -> Iterator[Record | Gap]:
    """Yield all valid records and the gaps between them, holding one record in memory at a time.

    After a validation error, scanning resumes one byte past the start of the invalid record, because its declared
    length cannot be trusted. A gzip header or version line that starts no valid record extends the current gap.
    """
    size = file.seek(0, io.SEEK_END)
    position = 0
    gap = None
    while position < size:
        resync_pattern = _RECORD_START_PATTERN
        try:
            for entry in _read_entries_at(file, position, max_record_bytes):
                if gap:
                    yield gap._replace(end=position)
                # If this member fails later, resync on gzip headers only, so uncompressed blocks yield no duplicates.
                gap, resync_pattern = None, _GZIP_MEMBER_PATTERN
                yield entry
            position = file.tell()
        except (_InvalidRecordError, zlib.error) as error:
            gap = gap or Gap(
                position,
                size,
                (
                    str(error)
                    if isinstance(error, _InvalidRecordError)
                    else "broken gzip member"
                ),
            )
            position = _find(file, resync_pattern, position + 1, size)
    if gap:
        yield gap
