"""Write web pages to WARC archives and read them back, tolerating corrupt records."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    make_valid_utf8,
    struct,
    to_json,
    when,
)

from orderloom.llm.execution import map_partitions, materialize_and_clean_shuffle
from orderloom.llm.text import digest, encode_utf8
from orderloom.llm.warc_format import (
    Gap,
    compress_gzip_member,
    serialize_record,
    scan_archive,
    sha1_base32,
)
from orderloom.operators.joins import join_lookup
from orderloom.storage import files

RESPONSE, REVISIT = "response", "revisit"

_ENTRY_SCHEMA = (
    "archive string, start long, end long, gap string, record_type string, record_id string,"
    " refers_to_record string, page_id string, url string, payload_digest string, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_CHUNK_BYTES = 2**20


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_megabytes: int = 32,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored as a response and the others as revisits of it. Rows tied for the smallest id are all
    responses, and null ids sort last. A null ``html`` is written as an empty payload. Spaces and
    control characters in URLs are percent-encoded. Other columns are ignored.

    ``output_dir`` must not exist yet. Spark's own writer commits the files, so any file system
    works, and failed or duplicate task attempts leave no output behind.
    """
    captures_df = pages_df.select(
        "page_id",
        "url",
        encode_utf8("html").alias("payload"),
        digest(encode_utf8("html")).alias("content"),
    ).withColumn("record", digest(to_json(struct("page_id", "url", "content"))))
    originals_df = materialize_and_clean_shuffle(
        captures_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            count("*").alias("copies"),
            F.min(struct(isnull("page_id"), "page_id", "record")).alias("first"),
        )
        .where(col("copies") > 1)
        .select("content", "first")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("first.page_id"))
    records_df = join_lookup(captures_df, originals_df, ["content"], "left").select(
        "page_id",
        "url",
        "payload",
        "record",
        when(is_revisit, col("first.record")).alias("of"),
    )
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    chunks_df = map_partitions(
        records_df, partial(_serialize_chunks, date=date), "chunk binary"
    )
    writer = chunks_df.select(col("chunk").cast("string")).write
    writer.option("maxRecordsPerFile", archive_megabytes).text(
        output_dir, "none", lineSep="\0"
    )
    for name in files.list_names(pages_df.sparkSession, output_dir):
        if name.startswith("part-"):
            archive_name = f"{name.removesuffix('.txt')}.warc.gz"
            files.rename(
                pages_df.sparkSession,
                f"{output_dir}/{name}",
                f"{output_dir}/{archive_name}",
            )


def read_archives(
    spark: SparkSession, path: str, max_member_bytes: int = 2**30
) -> DataFrame:
    """Read all archives under ``path``, returning a row per valid record or corrupt byte range.

    ``archive``, ``start`` and ``end`` locate the bytes. ``gap`` is null for a valid record;
    otherwise it names the failed check, and these rows serve as the quarantine log.
    ``payload_digest`` is computed from the payload, except for revisits, where it is taken from the
    header.

    Archives are read in parallel. Each is loaded into memory by one task, up to Spark's 2 GB limit.
    """
    archives_df = spark.read.format("binaryFile").load(path).select("path", "content")
    entries_df = map_partitions(
        archives_df, partial(_parse_archives, limit=max_member_bytes), _ENTRY_SCHEMA
    )
    return entries_df.withColumn("page_id", col("page_id").try_cast("long"))


def index_captures(entries_df: DataFrame) -> DataFrame:
    """Replace the payloads from ``read_archives`` with ``payload_bytes`` and resolve revisits.

    A revisit gets the payload size of its response, and that response's page id as ``refers_to``.
    Both are null if the response is not in ``entries_df``.
    """
    index_df = materialize_and_clean_shuffle(
        entries_df.withColumn("payload_bytes", length("payload")).drop("payload")
    )
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    responses_df = (
        index_df.where(col("record_type") == RESPONSE)
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(
            F.max("payload_bytes").alias("payload_bytes"),
            F.min("page_id").alias("refers_to"),
        )
    )
    revisits_df = index_df.where(is_revisit).drop("payload_bytes")
    resolved_df = join_lookup(revisits_df, responses_df, ["refers_to_record"], "left")
    return (
        index_df.where(~is_revisit)
        .unionByName(resolved_df, allowMissingColumns=True)
        .withColumn("payload_bytes", col("payload_bytes").cast("long"))
    )


def restore_pages(entries_df: DataFrame) -> DataFrame:
    """Rebuild ``page_id``, ``url`` and ``html`` from ``read_archives`` responses and revisits.

    A revisit gets the payload of its response, or null if the response is not in ``entries_df``.
    Payloads are decoded as UTF-8, with invalid bytes replaced by U+FFFD. Gaps and other record
    types are dropped.
    """
    captures_df = materialize_and_clean_shuffle(
        entries_df.where(col("record_type").isin(RESPONSE, REVISIT))
    )
    responses_df = captures_df.where(col("record_type") == RESPONSE)
    revisits_df = captures_df.where(col("record_type") == REVISIT).drop("payload")
    # Only payloads referenced by a revisit need to be deduplicated and joined.
    referenced_payloads_df = join_lookup(
        responses_df.select(col("record_id").alias("refers_to_record"), "payload"),
        revisits_df.select("refers_to_record").distinct(),
        ["refers_to_record"],
    ).dropDuplicates(["refers_to_record"])
    html = make_valid_utf8(col("payload").cast("string")).alias("html")
    resolved_df = join_lookup(
        revisits_df, referenced_payloads_df, ["refers_to_record"], "left"
    )
    return responses_df.unionByName(resolved_df).select("page_id", "url", html)


def _serialize_chunks(captures: Iterator[tuple], date: str) -> Iterator[tuple[bytes]]:
    buffer = bytearray()
    for capture in captures:
        buffer += compress_gzip_member(_build_record(*capture, date))
        if len(buffer) >= _CHUNK_BYTES:
            yield (_encode_for_text_writer(buffer),)
            buffer.clear()
    if buffer:
        yield (_encode_for_text_writer(buffer),)


def _encode_for_text_writer(members: bytearray) -> bytes:
    """Strip the trailing zero byte, which the text writer adds back as its line separator.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below
    16 MB. If it is nonzero, an empty member is appended to supply the zero.
    """
    return bytes(members + compress_gzip_member(b"") if members[-1] else members)[:-1]


def _build_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    record_id: bytes,
    original_id: bytes | None,
    date: str,
) -> bytes:
    fields = {
        "WARC-Type": REVISIT if original_id else RESPONSE,
        "WARC-Record-ID": _format_urn(record_id),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "WARC-Refers-To": original_id and _format_urn(original_id),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize_record(
        fields, _HTTP_HEAD % len(payload) + (b"" if original_id else payload)
    )


def _format_urn(record_id: bytes) -> str:
    return f"<{UUID(bytes=record_id, version=5).urn}>"


def _parse_archives(
    archives: Iterator[tuple[str, bytes]], limit: int
) -> Iterator[tuple]:
    for path, content in archives:
        for entry in scan_archive(content, limit):
            if isinstance(entry, Gap):
                yield path, *entry, None, None, None, None, None, None, None
                continue
            get_field = entry.fields.get
            declared_digest = (
                get_field("warc-payload-digest", "").rpartition(":")[2] or None
            )
            yield (
                path,
                entry.start,
                entry.end,
                None,
                get_field("warc-type"),
                get_field("warc-record-id"),
                get_field("warc-refers-to"),
                get_field("page-id"),
                get_field("warc-target-uri"),
                (
                    declared_digest
                    if get_field("warc-type") == REVISIT
                    else sha1_base32(entry.payload)
                ),
                entry.payload,
            )
