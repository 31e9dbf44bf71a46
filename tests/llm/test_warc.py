"""Tests for WARC archives. All pages and URLs are synthetic."""

import base64
import hashlib
import re
import struct

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from pullcast.llm.seekable import FrameReader, FrameWriter
from pullcast.llm.warc import read_archive, read_index, write_archive
from tests.llm.texts import sorted_rows, make_pages_df, prose

EDGE_CASE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\U0001f600\x00"
# Each case is (page, expected record type, ID of the page the record refers to).
CASES = [
    ((3, "http://a.example/3", EDGE_CASE_PAYLOAD), "response", None),
    ((9, "http://b.example/é", EDGE_CASE_PAYLOAD), "revisit", 3),
    ((None, "http://a.example/none", EDGE_CASE_PAYLOAD), "revisit", 3),
    ((4, None, None), "response", None),
    ((5, "http://a.example/5", ""), "revisit", 4),
    ((6, "http://a.example/6", prose(1, 300_000)), "response", None),
    ((7, "http://a.example/7", "twice"), "response", None),
    ((7, "http://a.example/7", "twice"), "response", None),
    ((7, "http://a.example/7", "another"), "response", None),
    ((None, None, "alone"), "response", None),
]


def decompress_zstd(data: bytes) -> bytes:
    return (
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    )


def test_frames_are_independent_and_seek_table_matches_spec():
    sink = pa.BufferOutputStream()
    records = [b"a" * 6, b"b" * 4, b"c" * 30, b"d"]
    writer = FrameWriter(sink, frame_bytes=10)
    assert [writer.append(record) for record in records] == [
        (0, 0),
        (0, 6),
        (1, 0),
        (2, 0),
    ]
    writer.finish()
    data = sink.getvalue().to_pybytes()
    assert decompress_zstd(data) == b"".join(records)
    seek_table = struct.unpack("<9IBI", data[-41:])
    assert (seek_table[:2], seek_table[3:8:2], seek_table[8:]) == (
        (0x184D2A5E, 33),
        (10, 30, 1),
        (3, 0, 0x8F92EAB1),
    )
    assert FrameReader(pa.BufferReader(data)).frame(1) == records[2]


def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(
    spark, tmp_path, without_broadcasts
):
    write_archive(
        make_pages_df(spark, [page for page, _, _ in CASES]),
        str(tmp_path),
        frame_bytes=1000,
    )
    archive_df = read_archive(spark, str(tmp_path))
    expected = []
    for (page_id, url, html), record_type, refers_to in CASES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                url,
                record_type,
                refers_to,
                len(payload),
                digest,
                payload if record_type == "response" else None,
            )
        )
    assert sorted_rows(archive_df.drop("record_id", "refers_to_record")) == sorted_rows(
        expected
    )
    page_id_by_record = dict(archive_df.select("record_id", "page_id").collect())
    assert all(
        page_id_by_record[row.refers_to_record] == row.refers_to
        for row in archive_df.filter("payload IS NULL").collect()
    )


def test_records_are_well_formed_and_url_cannot_inject_headers(spark, tmp_path):
    rows = [
        (1, "http://a.example/a b\r\nWARC-Type: revisit", "small"),
        (2, "http://a.example/2", "small"),
    ]
    write_archive(
        make_pages_df(spark, rows).coalesce(1), str(tmp_path), min_revisit_bytes=6
    )
    (bundle_path,) = tmp_path.glob("bundles/*.warc.zst")
    remaining = decompress_zstd(bundle_path.read_bytes())
    for _ in rows:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n") and re.findall(
            rb"\nWARC-Type: (\w+)", header
        ) == [b"response"]
        assert re.search(
            rb"WARC-Record-ID: <urn:uuid:[-0-9a-f]{36}>\r\nWARC-Date: [-0-9]{10}T[:0-9]{8}Z",
            header,
        )
        content_length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert remaining[: content_length + 4].endswith(b"\r\n\r\nsmall\r\n\r\n")
        remaining = remaining[content_length + 4 :]
    assert remaining == b""


def test_record_lookup_by_id_does_not_read_other_frames(spark, tmp_path):
    rows = [
        (page_id, f"http://a.example/{page_id}", prose(page_id))
        for page_id in range(60)
    ]
    write_archive(
        make_pages_df(spark, rows).coalesce(1), str(tmp_path), frame_bytes=4000
    )
    (bundle_path,) = tmp_path.glob("bundles/*")
    # Deliberately corrupt the first frame.
    bundle_path.write_bytes(bytes(100) + bundle_path.read_bytes()[100:])
    selected_index_df = read_index(spark, str(tmp_path)).filter("page_id IN (20, 59)")
    result_df = read_archive(spark, str(tmp_path), selected_index_df).select(
        "page_id", "payload"
    )
    assert sorted_rows(result_df) == [
        (page_id, prose(page_id).encode()) for page_id in (20, 59)
    ]
    with pytest.raises(PythonException, match="ZstdError"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(make_pages_df(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == 0
