"""Tests for writing and reading WARC archives. All records are synthetic, and any corruption is deliberate."""

import base64
import gzip
import hashlib

import pytest

from logweir.llm.statements import PAGE_RECORDS_SQL
from logweir.llm.trials import warc_round_trip
from logweir.llm.warc import payload_index, read_archives, write_archives
from logweir.llm.warc_format import split_http
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    LONG_TEXT,
    PAGES_SCHEMA,
    sorted_tuples,
    table,
    with_conflicting_columns,
)
from tests.llm.plain_sql import run_corpus_sql

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
MESSAGE = (
    CHUNKED_HEADERS
    + b"3;note=x\r\n\xff\r\n\r\nA\r\n0123456789\r\n0\r\nExpires: never\r\n\r\n"
)
PAYLOAD = b"\xff\r\n0123456789"


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def make_warc_record(block: bytes, *headers: str) -> bytes:
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}\r\n\r\n"]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def response(record_id: str, block: bytes, *headers: str) -> bytes:
    folded_header = "Content-Type:\r\n application/http"
    return make_warc_record(
        block,
        "WARC-Type: response",
        f"warc-record-id: {record_id}",
        folded_header,
        *headers,
    )


def segments(
    record_id: str, total_length: int = len(MESSAGE), message: bytes = MESSAGE
) -> list[bytes]:
    first_block, *continuation_blocks = (
        message[start : start + 7] for start in range(0, len(message), 7)
    )
    records = [response(record_id, first_block, "WARC-Segment-Number: 1")]
    for segment_number, block in enumerate(continuation_blocks, start=2):
        last_segment_headers = [f"WARC-Segment-Total-Length: {total_length}"] * (
            segment_number > len(continuation_blocks)
        )
        origin_header = f"WARC-Segment-Origin-ID: {record_id}"
        records.append(
            make_warc_record(
                block,
                "WARC-Type: continuation",
                origin_header,
                f"WARC-Segment-Number: {segment_number}",
                *last_segment_headers,
            )
        )
    return records


def test_warc_round_trip_preserves_pages(spark, shop_snapshot):
    actual = warc_round_trip(spark, shop_snapshot).toArrow()
    expected = run_corpus_sql(PAGE_RECORDS_SQL, shop_snapshot)
    assert_same_rows(actual.select(expected.column_names), expected)
    pages = actual.join(
        run_corpus_sql("FROM pages", shop_snapshot), "page_id"
    ).to_pylist()
    assert all(
        page["payload_digest"] == digest(page["html"]) and not page["fault"]
        for page in pages
    )
    assert max(page["segments"] for page in pages) > 1


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    valid_segments = segments("good")
    gap_segments = segments("gap")
    conflicting_segments = [
        *segments("conflict"),
        segments("conflict", message=MESSAGE.lower())[1],
    ]
    records = [
        *reversed(valid_segments),
        valid_segments[3],
        *gap_segments[:2],
        *gap_segments[3:],
        *segments("open")[:-1],
        *segments("long", 5),
        *conflicting_segments,
    ]
    records += [
        response("whole", MESSAGE),
        response("torn", MESSAGE[:-30]),
        make_warc_record(b"a: b", "WARC-Record-ID: info"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2]) + response("cut", MESSAGE)[:-9]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2])) + gzip.compress(b"WARC")[:12]
    )
    actual = (
        read_archives(spark, str(tmp_path))
        .select("record_id", "fault", "payload")
        .collect()
    )
    assert sorted_tuples(actual) == sorted_tuples(
        [
            ("good", None, PAYLOAD),
            ("whole", None, PAYLOAD),
            ("info", None, b"a: b"),
            ("gap", "missing segment", None),
            ("open", "missing segment", None),
            ("long", "wrong total length", None),
            ("conflict", "conflicting segments", None),
            ("torn", "broken chunks", None),
            ("cut", "unreadable record", None),
            (None, "unreadable record", None),
        ]
    )


@pytest.mark.parametrize(
    "body",
    [b"x\r\n", b"5\r\nabc\r\n0\r\n\r\n", b"1\r\na\r\n", b"ffffffffffffffff\r\na"],
)
def test_malformed_chunked_encoding_returns_no_payload(body):
    assert split_http(CHUNKED_HEADERS + body)[1] is None
    assert split_http(b"HTTP/1.0 200 OK\r\n\r\n" + body)[1] == body


def test_handles_edge_case_pages(spark, tmp_path, no_broadcasts):
    nested_warc = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n0\r\n\r\n"
    pages = [
        (7, None, None),
        (3, "a\r\nWARC-Type: x", ""),
        (None, "u", nested_warc),
        (9, "u", nested_warc),
    ]
    pages += [(1, "u", LONG_TEXT)] * 2
    archive_dir = tmp_path / "archives"
    write_archives(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, pages)),
        str(archive_dir),
        "2024-01-01T00:00:00Z",
        100,
        33,
    )
    assert sorted_tuples(
        row[:5]
        for row in payload_index(read_archives(spark, str(archive_dir))).collect()
    ) == [
        (1, len(LONG_TEXT), digest(LONG_TEXT), "response", None),
        (3, 0, digest(""), "response", None),
        (7, 0, digest(""), "revisit", 3),
        (9, len(nested_warc) + 1, digest(nested_warc), "response", None),
        (None, len(nested_warc) + 1, digest(nested_warc), "revisit", 9),
    ]
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert (
        archive_bytes.startswith(b"WARC/1.1\r\n")
        and archive_bytes.count(b"WARC-Type: revisit") == 2
    )
