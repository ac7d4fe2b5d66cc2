"""Archives read back exactly, chunk by chunk. All pages are made up for the tests."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from kerbline.llm.datasets import SCHEMAS, read_text_dataset
from kerbline.llm.queries import archived_pages
from kerbline.llm.warc import read_chunks, resolve_records, write_archives
from kerbline.llm.warc_format import parse_chunks, write_record
from kerbline.task_files import creating
from tests.comparing import to_multiset
from tests.llm.texts import generate_prose, with_conflicting_columns

LONG_TEXT = "é" + generate_prose(10, 30_000)
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"

# Pairs of (page, original page ID). The ID is None unless a revisit record is expected.
PAGES = [
    ((3, "http://a.test/3", LONG_TEXT), 1),
    ((1, "http://a.test/1", LONG_TEXT), None),
    ((None, "http://a.test/", LONG_TEXT), 1),
    ((4, None, None), None),
    ((5, "http://a.test/\r\nWARC-Type: é x", ""), 4),
    ((5, "http://a.test/\r\nWARC-Type: é x", ""), 4),
    ((6, "http://a.test/6", FAKE_WARC_HEADER), None),
    ((6, "http://a.test/6", FAKE_WARC_HEADER), None),
    ((6, "http://a.test/7", FAKE_WARC_HEADER), 6),
    ((8, "http://a.test/8", "x" * 2000), None),
]


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_expected_record(page: tuple, original_page_id: int | None) -> tuple:
    payload = (page[2] or "").encode()
    record_type = "response" if original_page_id is None else "revisit"
    return page[0], len(payload), sha1(payload), record_type, original_page_id, True


def test_edge_case_pages_round_trip_in_chunks(spark, frame, workspace, tmp_path):
    pages_df = with_conflicting_columns(
        frame(SCHEMAS["pages"], *(page for page, _ in PAGES))
    )
    output_dir = str(tmp_path / "with space")
    assert write_archives(pages_df, output_dir, workspace, chunk_bytes=1000) == len(
        PAGES
    )
    chunks_df = read_chunks(spark, output_dir, chunk_bytes=4096)
    records_df = resolve_records(chunks_df, workspace).drop("record_id", "url")
    assert to_multiset(records_df) == to_multiset(
        build_expected_record(*page) for page in PAGES
    )

    payload = b""
    for chunk in (
        chunks_df.filter("fields['warc-page-id'] = '1'").orderBy("chunk_no").collect()
    ):
        payload += chunk.data
        assert len(chunk.data) <= 4096
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payload),
            sha1(payload),
        )
    assert payload == LONG_TEXT.encode()


def test_writes_small_duplicate_payloads_as_standard_response_records(
    frame, workspace, tmp_path
):
    pages_df = frame(
        SCHEMAS["pages"], (1, "http://a.test/", "hi"), (2, "http://b.test/", "hi")
    )
    captured_at = datetime(2024, 3, 1, tzinfo=UTC)
    write_archives(
        pages_df, str(tmp_path), workspace, captured_at=captured_at, min_revisit_bytes=3
    )
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert (
        warc_bytes.count(
            b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
        )
        == 2
    )
    assert warc_bytes.count(b"\r\nWARC-Date: 2024-03-01T00:00:00Z\r\n") == 2
    assert warc_bytes.count(b"\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n") == 2


def test_reads_third_party_archives_and_rejects_truncated_files(spark, tmp_path):
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nX: a\r\n b\r\nContent-Length: 4\r\n\r\n"
    )
    record = header + b"abcd\r\n\r\n"
    (tmp_path / "whole.warc").write_bytes(record)
    (chunk,) = read_chunks(spark, str(tmp_path)).collect()
    assert (chunk.data, chunk.fields["x"], chunk.is_last) == (b"abcd", "a b", True)
    (tmp_path / "cut.warc").write_bytes(record[:-5])
    with pytest.raises(PythonException, match="Damaged archive .*cut.warc"):
        read_chunks(spark, str(tmp_path)).collect()


def test_streams_large_record_with_bounded_memory():
    buffer, megabyte = io.BytesIO(), bytes(1 << 20)
    tracemalloc.start()
    write_record(buffer, {"Content-Length": 64 << 20}, (megabyte for _ in range(64)))
    buffer.seek(0)
    end_offsets = [
        chunk.end for chunk in parse_chunks(gzip.GzipFile(fileobj=buffer), 1 << 20)
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert end_offsets[-1] == 64 << 20 and peak_bytes < 8 << 20


def test_failed_write_leaves_no_files_and_retry_overwrites_output(tmp_path):
    with pytest.raises(TimeoutError), creating(f"file:{tmp_path}/part") as file:
        file.write(b"half")
        raise TimeoutError
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with creating(f"file:{tmp_path}/part") as file:
            file.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"whole"]


def test_query_reports_every_page(spark, small_data):
    pages = sorted(read_text_dataset(spark, small_data, "pages").collect())
    first_id_by_html = {}
    for page in pages:
        first_id_by_html.setdefault(page.html, page.page_id)
    assert to_multiset(archived_pages(spark, small_data)) == to_multiset(
        build_expected_record(
            page,
            (
                None
                if first_id_by_html[page.html] == page.page_id
                else first_id_by_html[page.html]
            ),
        )
        for page in pages
    )


def test_empty_input_returns_no_rows(spark, frame, workspace, tmp_path):
    assert write_archives(frame(SCHEMAS["pages"]), str(tmp_path), workspace) == 0
    assert resolve_records(read_chunks(spark, str(tmp_path)), workspace).isEmpty()
