"""Tests for round-tripping pages through WARC archives and grouping records into captures across files."""

import gzip
import io
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import coalesce, col, get, size, struct

from adshelf.llm import warc
from adshelf.llm.warc_records import MalformedRecordError, format_record, parse_records
from tests.builders import make_df
from tests.compare import rows
from tests.llm.corpus import sort_nulls_first, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
# All pages and records are synthetic. This payload mimics a record to catch parsers that scan for record markers.
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nñ" + "x" * 100


def record(record_type, record_id, *concurrent_to, refers_to=None):
    link_headers = [
        ("warc-concurrent-to", f"<{linked_id}>") for linked_id in concurrent_to
    ]
    headers = [
        ("WARC-Type", record_type),
        ("WARC-Record-ID", record_id and f"<{record_id}>"),
        ("WARC-Refers-To", refers_to),
    ]
    return format_record([*headers, *link_headers], f"block of {record_id}".encode())


def test_pages_round_trip_with_revisits_resolved(spark, tmp_path):
    pages = [
        (5, "http://a.example/x?q=1", FAKE_WARC_RECORD),
        (2, "http://b.example/é \r\nWARC-Type: forged", FAKE_WARC_RECORD),
        (None, None, FAKE_WARC_RECORD),
        (7, None, None),
        (8, "", ""),
        (10, "u", "s" * 99),
        (11, "u", "s" * 99),
        (12, "u", "é" * 50),
        (13, "u", "é" * 50),
        (14, "u", "long " * 400_000),
    ]
    timestamp = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    warc.write_archives(
        add_conflicting_columns(make_df(spark, PAGES_SCHEMA, pages + pages[:2])),
        str(tmp_path),
        timestamp,
        file_bytes=2000,
    )
    page_id_col = get("metadata", 0)["fields"]["page-id"].cast("long").alias("page_id")
    captures_df = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    captures_df = warc.with_originals(
        captures_df, struct(page_id_col, "response.payload")
    )

    payload_col = coalesce("original.payload", "response.payload").cast("string")
    actual_df = captures_df.select(
        page_id_col, payload_col, "original.page_id", size("requests"), size("metadata")
    )
    revisits = {5: 2, None: 2, 13: 12}
    assert rows(actual_df) == sort_nulls_first(
        (page_id, html or "", revisits.get(page_id), 1, 1) for page_id, _, html in pages
    )

    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert content.count(FAKE_WARC_RECORD.encode()) == 1
    assert content.count(b"\r\nWARC-Type: revisit\r\n") == 3
    assert content.count(b"\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n") == 3 * len(pages)
    assert b"GET /x?q=1 HTTP/1.1\r\nHost: a.example\r\n\r\n" in content
    assert b"\nWARC-Type: forged" not in content


def test_records_are_joined_across_files_regardless_of_link_direction(spark, tmp_path):
    first = [
        record("metadata", "m1", "q1"),
        record("response", "r2", "q2"),
        record("warcinfo", "w"),
    ]
    first += [
        record("response", "r1"),
        record("metadata", "m2", "q2"),
        record("request", "lost", "gone"),
    ]
    second = [
        record("request", "q1", "r1"),
        record("request", "q2"),
        record("metadata", "m3", "r2", "q2"),
    ]
    second += [
        record("revisit", "r3", refers_to="<gone>"),
        record("response", "r1"),
        record("request", "q1", "r1"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join([*first, record("response", None)]))
    (tmp_path / "second.warc.gz").write_bytes(b"".join(map(gzip.compress, second)))
    files_df = make_df(spark, "file string", [("first.warc",), ("second.warc.gz",)])
    records_df = warc.read_records(spark, str(tmp_path), files_df)
    captures_df = warc.with_originals(
        warc.assemble_captures(records_df), col("capture_id")
    )
    assert rows(
        captures_df,
        "capture_id",
        "response.payload",
        "requests.record_id",
        "metadata.record_id",
        "original",
    ) == [
        ("<gone>", None, ["<lost>"], [], None),
        ("<r1>", b"block of r1", ["<q1>"], ["<m1>"], None),
        ("<r2>", b"block of r2", ["<q2>"], ["<m2>", "<m3>"], None),
        ("<r3>", b"block of r3", [], [], None),
    ]


@pytest.mark.parametrize(
    "content",
    [record("response", "r")[:-8], b"HTTP/1.1 200\r\n", b"WARC/1.1\r\nA: b\r\n\r\n"],
)
def test_malformed_archive_raises(content):
    with pytest.raises(MalformedRecordError):
        list(parse_records(io.BytesIO(content)))


def test_folded_header_is_unfolded():
    content = b"WARC/1.0\r\nNote: one\r\n\ttwo\r\nCONTENT-LENGTH: 1\r\n\r\nx\r\n\r\n"
    [(fields, block)] = parse_records(io.BytesIO(content))
    assert (fields[0], block) == (("note", "one two"), b"x")


def test_empty_input_produces_no_captures(spark, tmp_path):
    warc.write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert rows(warc.assemble_captures(warc.read_records(spark, str(tmp_path)))) == []
