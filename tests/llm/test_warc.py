"""Tests that archives are valid WARC, deduplicate payloads and round-trip every page. All pages are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellgauge.llm import queries
from cellgauge.llm.warc import (
    pages_to_responses,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_df

FETCHED_AT = datetime(2024, 6, 30, 12, tzinfo=UTC)
NESTED_WARC_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\r\n\x00é\r\n"
PAGES = [
    (1, "http://example.com/a", "<p>same</p>"),
    (5, "http://example.com/b c\r\nWARC-Type: forged", "<p>same</p>"),
    (5, "http://example.com/b c\r\nWARC-Type: forged", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (2, "", None),
    (3, "http://example.com/é", ""),
    (4, "http://example.com/nested", NESTED_WARC_PAYLOAD),
    (6, "http://example.com/cr", "ends in\r"),
]


def make_responses_df(spark, rows):
    return pages_to_responses(
        make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()),
        FETCHED_AT,
    )


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_warc_records(archive_dir):
    """Yield the headers and content block of each non-empty gzip member, which must hold exactly one record."""
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert decompressor.eof
            if record:
                header, block = re.fullmatch(
                    rb"(?s)WARC/1\.1\r\n(.*?)\r\n\r\n(.*)\r\n\r\n", record
                ).groups()
                yield dict(
                    line.split(": ", 1) for line in header.decode().split("\r\n")
                ), block


def test_edge_case_pages_round_trip_as_valid_records(spark, tmp_path):
    archive_dir = tmp_path / "crawl [1]"
    write_archives(
        make_responses_df(spark, PAGES), str(archive_dir), records_per_archive=3
    )
    resolved_df = resolve_revisits(read_archives(spark, str(archive_dir)))
    assert_same_rows(
        resolved_df.select("page_id", "record_type", "refers_to", "payload"),
        [
            (1, "revisit", 5, b"<p>same</p>"),
            (None, "revisit", 5, b"<p>same</p>"),
            (5, "response", None, b"<p>same</p>"),
            (2, "revisit", 3, b""),
            (3, "response", None, b""),
            (4, "response", None, NESTED_WARC_PAYLOAD.encode()),
            (6, "response", None, b"ends in\r"),
        ],
    )

    records = {
        headers["WARC-Record-ID"]: (headers, block)
        for headers, block in read_warc_records(archive_dir)
    }
    assert len(records) == 7
    for headers, block in records.values():
        assert (int(headers["Content-Length"]), headers["WARC-Block-Digest"]) == (
            len(block),
            f"sha1:{digest(block)}",
        )
        original_headers, original_block = records[
            headers.get("WARC-Refers-To", headers["WARC-Record-ID"])
        ]
        assert (
            original_headers["WARC-Type"] == "response"
            and headers["WARC-Date"] == "2024-06-30T12:00:00Z"
        )
        assert headers["WARC-Payload-Digest"] == "sha1:" + digest(
            original_block.partition(b"\r\n\r\n")[2]
        )


def test_skips_deduplication_of_small_payloads_and_writes_large_payload(
    spark, tmp_path
):
    large_html = "<p>long</p>" * 1_600_000
    write_archives(
        make_responses_df(
            spark, [(1, "a", "hi"), (2, "b", "hi"), (3, "c", large_html)]
        ),
        f"{tmp_path}/out",
        3,
    )
    records_df = read_archives(spark, f"{tmp_path}/out", with_payloads=False).select(
        "record_type", "payload_bytes"
    )
    assert_same_rows(
        records_df, [("response", 2), ("response", 2), ("response", len(large_html))]
    )
    assert len(list(read_warc_records(tmp_path / "out"))) == 3


def test_deduplicates_across_external_archives(spark, tmp_path):
    def make_record(record_type, block, extra_headers=""):
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{extra_headers}Content-Length: {len(block)}\r\n\r\n"
        return f"{header}{block}\r\n\r\n".encode()

    response_headers = (
        "Content-Type: application/http\r\nWARC-Target-URI: <http://example.org/>\r\n"
    )
    external_records = [
        make_record("warcinfo", "software: other\r\n"),
        make_record("revisit", "", "WARC-Payload-Digest: sha1:UNKNOWN\r\n"),
        make_record("response", "HTTP/1.0 200 OK\r\n\r\n<p>same</p>", response_headers),
    ]
    write_archives(make_responses_df(spark, PAGES[:1]), f"{tmp_path}/crawls/ours")
    (tmp_path / "crawls/theirs.warc.gz").write_bytes(
        gzip.compress(b"".join(external_records))
    )
    resolved_df = resolve_revisits(read_archives(spark, f"{tmp_path}/crawls"))
    assert_same_rows(
        resolved_df.filter("payload IS NULL").select("payload_digest"), [("UNKNOWN",)]
    )
    write_archives(resolved_df.filter("payload IS NOT NULL"), f"{tmp_path}/merged")
    merged_df = read_archives(spark, f"{tmp_path}/merged").select("record_type", "url")
    assert_same_rows(
        merged_df,
        [("response", "http://example.com/a"), ("revisit", "http://example.org/")],
    )

    (tmp_path / "crawls/theirs.warc.gz").write_bytes(
        gzip.compress(external_records[2][:-6])
    )
    with pytest.raises(Exception, match="ends inside record|not the header"):
        read_archives(spark, f"{tmp_path}/crawls").collect()


def test_handles_empty_input(spark, tmp_path):
    write_archives(make_responses_df(spark, []), f"{tmp_path}/out")
    assert resolve_revisits(read_archives(spark, f"{tmp_path}/out")).count() == 0


def test_archives_and_deduplicates_sample_pages(spark, sample):
    payloads = {
        row["page_id"]: row["html"].encode()
        for row in pq.read_table(f"{sample}/pages.parquet").to_pylist()
    }
    canonical_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    refers_to = {
        page_id: canonical_ids[html]
        for page_id, html in payloads.items()
        if canonical_ids[html] != page_id
    }
    expected = [
        (
            page_id,
            len(html),
            digest(html),
            "revisit" if page_id in refers_to else "response",
            refers_to.get(page_id),
        )
        for page_id, html in payloads.items()
    ]
    assert_same_rows(queries.archived_pages(spark, sample), expected)
