"""Test WARC round trips and reading handcrafted, deliberately corrupted archives."""

import gzip
import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS, prose, run_duckdb_sql
from tests.support import collect_records, collect_tuples
from tidegust.llm import queries, statements
from tidegust.llm.warc_format import (
    FormatError,
    parse_response,
    decode_transfer_encoding,
    build_response_body,
    build_response_head,
)
from tidegust.llm.warc_reader import list_archives, read_captures, resolve_revisits
from tidegust.llm.warc_writer import ArchiveSizeConfig, write_archives, written_archives
from tidegust.runtime import create_local_dataframe, materialize_as_table

PAGE_SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
RESPONSE = (
    CHUNKED_HEADERS + b"3;note=1\r\nabc\r\nA\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n"
)


def make_warc_record(block, **headers):
    lines = [
        f"WARC-{name.replace('_', '-')}: {value}" for name, value in headers.items()
    ]
    header_text = "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}"])
    return header_text.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_segmented_records(record_id, total=len(RESPONSE)):
    continuation_headers = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        make_warc_record(
            RESPONSE[:20], Type="response", Record_ID=record_id, Segment_Number=1
        ),
        make_warc_record(RESPONSE[20:65], **continuation_headers, Segment_Number=2),
        make_warc_record(
            RESPONSE[65:],
            **continuation_headers,
            Segment_Number=3,
            Segment_Total_Length=total,
        ),
    ]


@given(st.binary(), st.integers(1, 20))
def test_transfer_encoding_round_trip(payload, chunk_size):
    block = build_response_head(len(payload), chunk_size) + build_response_body(
        payload, chunk_size
    )
    assert decode_transfer_encoding(*parse_response(block)[1:]) == payload


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nab", b"3\r\nabcd\r\n0\r\n", b"-1\r\n", b"1\r\na\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(FormatError):
        decode_transfer_encoding(*parse_response(CHUNKED_HEADERS + body)[1:])


def test_reassembles_out_of_order_segments_and_reports_corruption(spark, tmp_path):
    valid = make_segmented_records("good")
    conflicting = make_segmented_records("conflict")
    uncompressed_records = [
        make_warc_record(b"software: none", Type="warcinfo"),
        valid[2],
        valid[1],
        *make_segmented_records("gap")[::2],
        *make_segmented_records("unfinished")[:2],
        *make_segmented_records("orphan")[1:],
        *make_segmented_records("length", total=5),
        *conflicting,
        conflicting[1].replace(b"abc", b"xyz"),
        make_warc_record(RESPONSE[:60], Type="response", Record_ID="framing"),
    ]
    (tmp_path / "a b.warc").write_bytes(b"".join(uncompressed_records))
    (tmp_path / "c.warc.gz").write_bytes(b"".join(map(gzip.compress, valid))[:-30])

    captures = read_captures(list_archives(spark, str(tmp_path)))
    captures_by_id = {row["record_id"]: row for row in collect_records(captures)}
    assert captures_by_id.pop(None)["problem"].startswith("unreadable rest of")
    assert {
        record_id: (row["payload"], row["problem"])
        for record_id, row in captures_by_id.items()
    } == {
        "good": (b"abc0123456789", None),
        "gap": (None, "missing segment"),
        "unfinished": (None, "missing segment"),
        "orphan": (None, "continuation without a first segment"),
        "length": (None, "wrong total length"),
        "conflict": (None, "conflicting segments"),
        "framing": (None, "broken chunked framing"),
    }


def test_edge_case_pages_round_trip_across_multiple_files(spark, tmp_path):
    rows = [
        (9, "http://a/", "é" * 50, 3),
        (3, "http://b/ é\r\nWARC-Type: x", "é" * 50, None),
        (None, None, "é" * 50, 3),
        *[(n, "http://c/", "x" * 99, None) for n in (4, 5)],
        *[(6, "http://d/", prose(1, 5000), None)] * 2,
        (7, "http://e/", prose(1, 5000), 6),
        (8, "", "\r\n\r\nWARC/1.1\r\n0\r\n\r\n", None),
        (10, None, None, None),
    ]
    pages = create_local_dataframe(spark, [row[:3] for row in rows], PAGE_SCHEMA)
    pages = pages.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
    write_archives(
        pages, str(tmp_path), ArchiveSizeConfig(chunk=64, segment=1000, file=20_000)
    )
    files = written_archives(spark, str(tmp_path))
    assert files.count() > 2

    captures = resolve_revisits(materialize_as_table(read_captures(files)))
    expected = [
        (n, (html or "").encode(), original_id, None)
        for n, _, html, original_id in rows
    ]
    actual = collect_tuples(
        captures, "page_id", "payload", "original_page_id", "problem"
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert collect_tuples(captures.filter("page_id IN (3, 10)"), "url") == [
        ("about:blank",),
        ("http://b/%20%C3%A9%0D%0AWARC-Type:%20x",),
    ]


def test_empty_input_writes_no_archives(spark, tmp_path):
    create_local_dataframe(spark, [], PAGE_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert (
        collect_tuples(queries.archived_pages(spark, str(tmp_path), f"{tmp_path}/out"))
        == []
    )
    assert not list(tmp_path.rglob("*.warc.gz"))


def test_sample_with_duplicates_matches_reference_sql(spark, sample, tmp_path):
    duplicates = (
        sample["pages"]
        .filter("page_id % 3 = 0")
        .withColumn("page_id", -F.col("page_id") - 1)
    )
    pages = sample["pages"].union(duplicates)
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    expected = run_duckdb_sql(statements.ARCHIVED_PAGES, pages=pages)
    assert collect_tuples(queries.archived_pages(spark, str(tmp_path))) == expected
    assert expected == list(expected_archive(collect_tuples(pages, "page_id", "html")))


def expected_archive(pages):
    first_id_by_payload = {}
    for page_id, html in pages:
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields
