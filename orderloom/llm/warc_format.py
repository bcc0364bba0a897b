"""WARC format (ISO 28500): record serialization and fault-tolerant archive parsing."""

import gzip
import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_MAX_HEADER_BYTES = 2**24
_INFLATE_CHUNK_BYTES = 2**14


class Record(NamedTuple):
    """A record that passed validation. If compressed, the offsets are those of its gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """An unreadable byte range, with the first validation error found in it."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(ValueError):
    """Raised when no valid record starts at the given offset."""


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in WARC headers."""
    return b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``None`` fields and adding the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _BLANK_LINE


def compress_gzip_member(content: bytes) -> bytes:
    """Compress without a timestamp, so that a retried task writes identical bytes."""
    return gzip.compress(content, compresslevel=6, mtime=0)


def scan_archive(
    archive: bytes, max_member_bytes: int = 2**30
) -> Iterator[Record | Gap]:
    """Yield the valid records of a plain, compressed or mixed archive and the gaps between them.

    After a validation error, parsing resumes at the next gzip header or version line that passes
    all checks. Lengths declared by corrupt records are never trusted. A gzip member that would
    decompress to more than ``max_member_bytes`` is reported as a gap. So is a member containing a
    corrupt record, though its valid records are still yielded.
    """
    position, gap = 0, None
    while position < len(archive):
        try:
            entries, end = _read_at(archive, position, max_member_bytes)
        except _CorruptRecordError as error:
            next_start = _RECORD_START_PATTERN.search(archive, position + 1)
            end = next_start.start() if next_start else len(archive)
            gap = gap._replace(end=end) if gap else Gap(position, end, str(error))
        else:
            if gap:
                yield gap
            gap = None
            yield from entries
        position = end
    if gap:
        yield gap


def _read_at(
    archive: bytes, start: int, limit: int
) -> tuple[Iterator[Record | Gap], int]:
    if not archive.startswith(_GZIP_MAGIC, start):
        record = _parse_record(archive, start)
        return iter([record]), record.end
    content, end = _inflate(archive, start, limit)
    # A limit of zero prevents nested gzip members from being decompressed.
    return (
        entry._replace(start=start, end=end) for entry in scan_archive(content, 0)
    ), end


def _inflate(archive: bytes, start: int, limit: int) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    chunks = []
    size = 0
    for position in range(start, len(archive), _INFLATE_CHUNK_BYTES):
        compressed = archive[position : position + _INFLATE_CHUNK_BYTES]
        try:
            chunks.append(decompressor.decompress(compressed))
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        size += len(chunks[-1])
        if size > limit:
            raise _CorruptRecordError("oversized gzip member")
        if decompressor.eof:
            return b"".join(chunks), position + len(compressed) - len(
                decompressor.unused_data
            )
    raise _CorruptRecordError("truncated gzip member")


def _parse_record(archive: bytes, start: int) -> Record:
    version = _VERSION_LINE.match(archive, start)
    if not version:
        raise _CorruptRecordError("no version line")
    header_end = archive.find(_BLANK_LINE, start, start + _MAX_HEADER_BYTES)
    if header_end < 0:
        raise _CorruptRecordError("unterminated header")
    fields = _parse_header_fields(archive[version.end() : header_end])
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(fields["content-length"])
    if not archive.startswith(_BLANK_LINE, block_end):
        raise _CorruptRecordError("wrong content length")
    block = archive[block_start:block_end]
    _check_digest(fields, "warc-block-digest", block)
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if "warc-block-digest" not in fields and fields["warc-type"] != "revisit":
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(start, block_end + len(_BLANK_LINE), fields, payload)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\r\n"):
        name, colon, value = line.partition(":")
        name = name.lower()
        # A truncated header runs into the next record's header, which duplicates its fields.
        if not colon or (name in fields and name in _REQUIRED_FIELDS):
            raise _CorruptRecordError("malformed header")
        fields[name] = value.strip(" \t")
    if not _REQUIRED_FIELDS <= fields.keys() or not _CONTENT_LENGTH_PATTERN.fullmatch(
        fields["content-length"]
    ):
        raise _CorruptRecordError("incomplete header")
    return fields


def _check_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            actual.hex(),
            b32encode(actual).decode().lower().rstrip("="),
        ):
            raise _CorruptRecordError("wrong digest")
