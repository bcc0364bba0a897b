"""Tests for writing WARC archives and recovering records from deliberately corrupted ones."""

import gzip
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.queries import warc_round_trip
from orderloom.llm.warc import (
    index_captures,
    read_archives,
    restore_pages,
    write_archives,
)
from orderloom.llm.warc_format import (
    Gap,
    Record,
    compress_gzip_member,
    serialize_record,
    scan_archive,
    sha1_base32,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    generate_text,
    read_rows,
    table,
    with_colliding_columns,
    write_table,
)

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2024, 5, 1, 12, tzinfo=UTC)


def make_resource_record(record_id: int, block: bytes) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:x:{record_id}>",
        "WARC-Date": "2024",
    }
    return serialize_record(headers, block)


BLOCKS = [generate_text(i, 30).encode() for i in range(4)]
PLAIN_RECORDS = [
    make_resource_record(*indexed_block) for indexed_block in enumerate(BLOCKS)
]
COMPRESSED_RECORDS = [compress_gzip_member(record) for record in PLAIN_RECORDS]


def extract_payloads(entries) -> list[bytes]:
    return [entry.payload for entry in entries if isinstance(entry, Record)]


def expected_index(pages: list[tuple]) -> list[tuple]:
    first_id_by_html = {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        first_id_by_html.setdefault(html or "", page_id)
    return [
        (page_id, len(payload := (html or "").encode()), sha1_base32(payload))
        + (
            ("response", None)
            if first_id_by_html[html or ""] == page_id
            else ("revisit", first_id_by_html[html or ""])
        )
        + (None,)
        for page_id, _, html in pages
    ]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.sampled_from([PLAIN_RECORDS, COMPRESSED_RECORDS]), st.integers(0, 3), st.data()
)
def test_corrupt_record_does_not_affect_other_records(records, corrupt_index, data):
    start = data.draw(st.integers(0, len(records[corrupt_index])))
    end = data.draw(st.integers(start, len(records[corrupt_index])))
    corrupt_record = (
        records[corrupt_index][:start]
        + data.draw(st.binary(max_size=20))
        + records[corrupt_index][end:]
    )
    archive = b"".join(
        [*records[:corrupt_index], corrupt_record, *records[corrupt_index + 1 :]]
    )
    entries = list(scan_archive(archive))
    assert extract_payloads(entries) in (
        BLOCKS,
        BLOCKS[:corrupt_index] + BLOCKS[corrupt_index + 1 :],
    )
    starts, ends = zip(*(entry[:2] for entry in entries), strict=True)
    assert [0, *ends] == [*starts, len(archive)]


@pytest.mark.parametrize(
    ("spoilt", "reason"),
    [
        (b"junk", "no version line"),
        (PLAIN_RECORDS[0].replace(b"Length: ", b"Length: 9"), "wrong content length"),
        (PLAIN_RECORDS[0].replace(BLOCKS[0], BLOCKS[0][::-1]), "wrong digest"),
        (PLAIN_RECORDS[0].replace(b"WARC-Date", b"Other"), "incomplete header"),
        (PLAIN_RECORDS[0][:25], "malformed header"),
        (COMPRESSED_RECORDS[0][:-8] + bytes(8), "corrupt gzip member"),
        (compress_gzip_member(bytes(10**5)), "oversized gzip member"),
    ],
)
def test_gap_reports_byte_range_and_reason(spoilt, reason):
    gap, *rest = scan_archive(
        spoilt + PLAIN_RECORDS[1] + COMPRESSED_RECORDS[2], max_member_bytes=10**4
    )
    assert (gap, extract_payloads(rest)) == (Gap(0, len(spoilt), reason), BLOCKS[1:3])


def test_scan_treats_nested_archive_as_payload_and_reads_multi_record_member():
    nested_archive = PLAIN_RECORDS[0] + COMPRESSED_RECORDS[1]
    assert extract_payloads(
        scan_archive(
            gzip.compress(make_resource_record(9, nested_archive) + PLAIN_RECORDS[2])
        )
    ) == [nested_archive, BLOCKS[2]]


def test_round_trip_handles_edge_case_rows(spark, tmp_path):
    pages = [
        *(
            (page_id, "http://a.example/", "<p>same</p>")
            for page_id in (5, 3, 3, None, 4)
        ),
        *((6, None, None), (7, "", ""), (None, None, "only here")),
        (8, "http://a.example/é x\r\nWARC-Type: revisit", "\r\n\r\n\0\U0001f600"),
        (-(2**63), "http://b.example/", PLAIN_RECORDS[0].decode()),
        (9, "http://long.example/", "long " * 3_500_000),
    ]
    result_df = warc_round_trip(
        spark, write_table(tmp_path, "pages", pages, PAGE_SCHEMA)
    )
    assert_same_rows(result_df.collect(), expected_index(pages))


def test_archives_are_size_limited_standard_gzip_and_recoverable(spark, tmp_path):
    noise_expr = "array_join(transform(sequence(1, 4000), n -> sha2(string(n + 4000 * id), 256)), '')"
    pages_df = spark.range(20, numPartitions=1).selectExpr(
        "id page_id", "'u' url", f"{noise_expr} html"
    )
    write_archives(
        with_colliding_columns(pages_df, "payload"),
        str(tmp_path / "out"),
        CAPTURE_TIME,
        archive_megabytes=1,
    )
    first_path, *other_paths = sorted(tmp_path.glob("out/*.warc.gz"))
    content = first_path.read_bytes()
    assert (
        other_paths
        and gzip.decompress(content).count(b"WARC-Date: 2024-05-01T12:00:00Z") > 2
    )
    records_df = read_archives(spark, str(tmp_path / "out"))
    records_df = records_df.selectExpr("page_id", "url", "string(payload)")
    assert_same_rows(records_df.collect(), pages_df.collect())

    (tmp_path / "damaged.warc.gz").write_bytes(content[:200_000] + content[200_100:])
    entries = (
        read_archives(spark, str(tmp_path / "damaged.warc.gz"))
        .drop("payload")
        .collect()
    )
    assert [(entry.page_id, entry.gap is None) for entry in entries[:3]] == [
        (0, True),
        (None, False),
        (2, True),
    ]
    assert (
        entries[0].end
        == entries[1].start
        < 200_000
        < entries[1].end
        == entries[2].start
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark,
        [(0, "u", "ab"), (1, "u", "ab"), (2, "u", "abc"), (3, "u", "abc")],
        PAGE_SCHEMA,
    )
    write_archives(pages_df, str(tmp_path / "out"), CAPTURE_TIME, min_revisit_bytes=3)
    index_df = index_captures(read_archives(spark, str(tmp_path / "out")))
    assert dict(index_df.select("page_id", "refers_to").collect()) == {
        0: None,
        1: None,
        2: None,
        3: 2,
    }


def test_revisit_records_are_restored_unless_response_is_missing(spark, tmp_path):
    pages = [
        (1, "u", "é"),
        (1, "u", "é"),
        (2, "v", "é"),
        (None, None, "é"),
        (3, "w", ""),
    ]
    write_archives(
        table(spark, pages, PAGE_SCHEMA), str(tmp_path / "out"), CAPTURE_TIME
    )
    entries_df = read_archives(spark, str(tmp_path / "out"))
    assert_same_rows(restore_pages(entries_df).collect(), pages)
    assert_same_rows(
        restore_pages(entries_df.where("page_id = 2")).collect(), [(2, "v", None)]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        warc_round_trip(
            spark, write_table(tmp_path, "pages", [], PAGE_SCHEMA)
        ).collect()
        == []
    )


def test_round_trip_matches_expected_index_on_medium_dataset(spark, medium_dir):
    pages = read_rows(medium_dir, "pages", "page_id", "url", "html")
    assert_same_rows(
        warc_round_trip(spark, medium_dir).collect(), expected_index(pages)
    )
    assert sha1_base32(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
