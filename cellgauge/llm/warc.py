"""Read and write WARC 1.1 archives with payload deduplication.

A *responses* DataFrame has the columns `(page_id, url, date, http_head, payload)`, where `http_head` is the HTTP
status line and header block. Archives are `.warc.gz` files with one gzip member per record. I/O goes through Spark's
built-in file sources, so any file system is supported and failed or retried tasks leave no partial files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    expr,
    lit,
    md5,
    sha1,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cellgauge.filesystem import FileSystem, escape_glob
from cellgauge.llm.frames import BROADCAST_KEYS, to_record_batches, to_utf8_bytes
from cellgauge.operators.skew import salted_lookup
from cellgauge.runtime import (
    release_materialized,
    run_in_parallel,
    materialize,
    materialize_with_aggregates,
)

RECORDS_PER_ARCHIVE = 50_000

_SEPARATOR = b"\r\n\r\n"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# An extension field, which other readers ignore.
_PAGE_ID_HEADER = "WARC-Page-ID"
_INVALID_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f<>]|\s")

_RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def pages_to_responses(pages: DataFrame, fetched_at: datetime) -> DataFrame:
    """Convert pages `(page_id, url, html)` to responses.

    Null html becomes an empty payload. A naive `fetched_at` is interpreted as local time.
    """
    payload = to_utf8_bytes("html")
    return pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        concat(lit(_HTTP_HEADER_PREFIX), F.length(payload), lit(_SEPARATOR.decode()))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    responses: DataFrame,
    folder: str,
    min_payload_bytes: int = 0,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one record per response to a new folder, recomputing record ids, lengths and digests.

    Payloads of at least `min_payload_bytes` are deduplicated: the response with the largest page id is stored in full
    and the others become revisit records that refer to it. Null ids sort lowest. Only headers are shuffled by digest.
    Rows with the same id, url, date and payload produce a single record. A null or empty url is written as
    `about:blank`, and characters that are invalid in a header are percent-encoded.
    """
    with_digest = responses.select(
        col("page_id").cast("long"),
        expr("make_valid_utf8(coalesce(nullif(url, ''), 'about:blank')) AS url"),
        expr("coalesce(date, '1970-01-01T00:00:00Z') AS date"),
        *(to_utf8_bytes(name).alias(name) for name in ("http_head", "payload")),
    ).withColumn("digest", unhex(sha1("payload")))
    records = with_digest.withColumn(
        "record", unhex(md5(to_json(struct("page_id", "url", "date", "digest"))))
    )
    headers = records.withColumn("payload", F.length("payload")).withColumnRenamed(
        "payload", "payload_bytes"
    )
    headers, header_stats = materialize_with_aggregates(
        headers.groupBy(*headers.columns).count(), "headers", repeats=F.max("count")
    )

    dedup_candidates = headers.where(col("payload_bytes") >= min_payload_bytes)
    original = expr("max(struct(page_id, record, url, date)) AS original")
    duplicate_digests = (
        dedup_candidates.groupBy("digest")
        .agg(original, count("*").alias("holders"))
        .where("holders > 1")
        .drop("holders")
    )
    revisits = salted_lookup(dedup_candidates, duplicate_digests, ["digest"]).where(
        "record <> original.record"
    )
    revisits, revisit_stats = materialize_with_aggregates(
        revisits.drop("payload_bytes", "count"), "revisits", rows=count("*")
    )

    revisit_ids = revisits.select("record")
    full_records = records.join(
        (
            broadcast(revisit_ids)
            if revisit_stats["rows"] <= BROADCAST_KEYS
            else revisit_ids
        ),
        "record",
        "left_anti",
    )
    if (header_stats["repeats"] or 0) > 1:
        full_records = full_records.dropDuplicates(["record"])
    _write_gzip_members(
        full_records.unionByName(revisits, allowMissingColumns=True),
        folder,
        records_per_archive,
    )
    release_materialized(headers, revisits)


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Recursively read the response and revisit records of all `.warc.gz` files in a folder.

    The columns are `record_type, record_id, page_id, url, date, payload_digest, payload_bytes, http_head, payload`.
    A response's digest (base32 SHA-1) and size are computed from its payload; a revisit has its declared digest and a
    null size and payload. Each file is streamed by one task. A truncated or malformed archive raises an error.
    """
    options = {
        "lineSep": _SEPARATOR.decode(),
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.warc.gz",
    }
    chunks = (
        spark.read.options(**options)
        .text(escape_glob(folder))
        .select(col("value").cast("binary"))
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _iter_warc_records(
            chunk for batch in batches for chunk in batch["value"].to_pylist()
        )
        supported_records = (
            record
            for record in records
            if record[0].get("warc-type") in ("response", "revisit")
        )
        return to_record_batches(
            (
                (_record_to_row(fields, block, with_payloads), len(block))
                for fields, block in supported_records
            ),
            _RECORD_SCHEMA,
        )

    return chunks.mapInArrow(parse_batches, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response by digest, adding the size, payload and page id (as `refers_to`).

    If several responses match, the one with the largest page id is used. Unmatched revisits keep nulls. The result is
    a valid responses DataFrame, so it can be passed to `write_archives` to deduplicate across crawls.
    """
    records = materialize(records.select(*_RECORD_SCHEMA.names), "records")
    responses = records.where("record_type <=> 'response'")
    revisits = records.where("NOT record_type <=> 'response'")
    referenced_responses = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    originals = referenced_responses.groupBy("payload_digest").agg(
        expr("max(struct(page_id AS refers_to, payload_bytes, payload)) AS original")
    )
    payload_lookup = originals.select("payload_digest", "original.*")
    resolved = salted_lookup(
        revisits.drop("payload_bytes", "payload"),
        payload_lookup,
        ["payload_digest"],
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _write_gzip_members(
    records: DataFrame, folder: str, records_per_archive: int
) -> None:
    """Write each record as a gzip member using Spark's text writer.

    The writer appends a separator to every value, so each member's trailing zero byte is stripped and then restored
    as the line separator.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                members = [
                    _build_gzip_member(_render(record))
                    for record in batch.slice(start, 256).to_pylist()
                ]
                yield pa.record_batch({"value": [member[:-1] for member in members]})

    compressed = records.mapInArrow(compress_batches, "value binary").select(
        col("value").cast("string")
    )
    compressed.write.options(
        lineSep="\0", compression="none", maxRecordsPerFile=records_per_archive
    ).text(folder)
    fs = FileSystem(records.sparkSession, folder)

    def rename_part_file(name: str) -> None:
        if fs.size(f"{folder}/{name}"):
            fs.move(f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.warc.gz")

    run_in_parallel(records.sparkSession, rename_part_file, fs.names(folder))


def _build_gzip_member(record: bytes) -> bytes:
    """Gzip a record, ensuring that the output ends in a zero byte.

    A gzip member ends with its uncompressed length, whose last byte is zero below 16 MB. Larger records are followed
    by an empty member.
    """
    member = zlib.compress(record, 3, wbits=31)
    return member + zlib.compress(b"", wbits=31) if member[-1] else member


def _render(record: dict[str, Any]) -> bytes:
    original = record["original"]
    http_head = record["http_head"]
    block = http_head + (record["payload"] or b"")
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(record),
        "WARC-Date": record["date"],
        "WARC-Target-URI": _escape_uri(record),
        _PAGE_ID_HEADER: record["page_id"],
        "WARC-Payload-Digest": f"sha1:{_encode_base32(record['digest'])}",
        "WARC-Block-Digest": f"sha1:{_encode_base32(hashlib.sha1(block).digest())}",
        "Content-Type": (
            "application/http; msgtype=response"
            if http_head
            else "application/octet-stream"
        ),
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(original),
            "WARC-Refers-To-Target-URI": _escape_uri(original),
            "WARC-Refers-To-Date": original["date"],
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return _SEPARATOR.join(["\r\n".join(lines).encode(), block, b""])


def _format_record_id(record: dict[str, Any]) -> str:
    return f"<{uuid.UUID(bytes=record['record'], version=3).urn}>"


def _escape_uri(record: dict[str, Any]) -> str:
    return _INVALID_URI_CHAR_PATTERN.sub(
        lambda match: quote(match.group()), record["url"]
    )


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _iter_warc_records(
    chunks: Iterator[bytes],
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(header fields, block)` from a stream split on blank lines, delimiting blocks by Content-Length."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk + _SEPARATOR
        while buffer := buffer.lstrip(b"\r\n"):
            header, _, buffer = buffer.partition(_SEPARATOR)
            version, *lines = re.split(
                r"\r\n(?![ \t])", header.decode(errors="replace")
            )
            fields = {
                name.lower(): value.strip()
                for name, _, value in (line.partition(":") for line in lines)
            }
            if (
                not version.startswith("WARC/")
                or not fields.get("content-length", "").isdecimal()
            ):
                raise ValueError(f"not the header of a WARC record: {version[:80]!r}")
            length = int(fields["content-length"])
            while (
                len(buffer) < length + len(_SEPARATOR)
                and (next_chunk := next(chunks, None)) is not None
            ):
                buffer += next_chunk + _SEPARATOR
            if not buffer.startswith(_SEPARATOR, length):
                raise ValueError(
                    f"the archive ends inside record {fields.get('warc-record-id')}, by its stated length"
                )
            yield fields, bytes(buffer[:length])
            del buffer[:length]


def _record_to_row(
    fields: dict[str, str], block: bytes, with_payload: bool
) -> dict[str, Any]:
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head, separator, payload = (
        block.partition(_SEPARATOR) if is_http else (b"", b"", block)
    )
    page_id = fields.get(_PAGE_ID_HEADER.lower())
    row = {
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri", "").strip("<>"),
        "date": fields.get("warc-date"),
        "http_head": http_head + separator,
    }
    if fields["warc-type"] == "revisit":
        return row | {
            "payload_digest": fields.get("warc-payload-digest", "")
            .rpartition(":")[2]
            .upper()
            or None
        }
    payload_metadata = {
        "payload_digest": _encode_base32(hashlib.sha1(payload).digest()),
        "payload_bytes": len(payload),
    }
    return row | payload_metadata | {"payload": payload if with_payload else None}
