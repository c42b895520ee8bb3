"""Read and write indexed WARC 1.1 archives.

The writer indexes each record's offset, length, URL and digest. Readers filter the index and fetch only the selected
records, sorted by position, with nearby ranges coalesced into one request. Each record is a separate gzip member, so it
can be decompressed independently while the file remains a standard ``.warc.gz``.

Null HTML is written as an empty payload, and payloads are never truncated. Every row produces a record. When
deduplicating payloads, null ids sort first and all rows with the highest id are written as responses. The index stores
URLs unchanged; in the record, spaces and control characters are percent-encoded and a missing URL becomes
``about:blank``. Other columns are ignored. Empty input produces an empty index and no files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, struct, unhex

from balancete.llm.batches import SLICE_SIZE, get_value_lengths, slice_by_size
from balancete.llm.columns import text_or_empty
from balancete.llm.partitioning import join_lookup_salted, join_lookup_adaptive
from balancete.llm.record_files import read_index, read_records, write_records
from balancete.sources.scratch import materialize

# Standard WARC profile URI for a revisit record whose payload duplicates another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")

_INDEX_FIELDS = "page_id bigint, url string, record_type string, payload_digest string"
_RECORD_FIELDS = (
    f"{_INDEX_FIELDS}, payload_bytes bigint, refers_to bigint, payload binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    gzip_level: int = 1,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to WARC files and return the index.

    ``folder`` must be new and accessible to all executors. Payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the highest id is stored as a response record and the others as revisit records. ``captured_at`` is
    the record timestamp (default: now), and ``gzip_level`` is the compression level.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
    ).withColumn("sha1", unhex(F.sha1("payload")))
    by_digest = hashed_pages.filter(length("payload") >= min_revisit_bytes).groupBy(
        "sha1"
    )
    digest_counts = by_digest.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("copies")
    )
    originals = materialize(
        digest_counts.filter("copies > 1").drop("copies"), "originals"
    )

    def serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[bytes], Sequence]]:
        for batch in batches:
            for span in slice_by_size(get_value_lengths(batch["payload"]), SLICE_SIZE):
                chunk = batch[span]
                records, record_types, digests = zip(
                    *(
                        _build_page_record(date=date, **page)
                        for page in chunk.to_pylist()
                    )
                )
                members = [
                    zlib.compress(record, gzip_level, _GZIP_WBITS) for record in records
                ]
                yield members, [chunk["page_id"], chunk["url"], record_types, digests]

    pages_with_originals = join_lookup_adaptive(
        hashed_pages, originals, ["sha1"], "page_id"
    )
    preamble = zlib.compress(
        _build_warcinfo_record(folder, date), gzip_level, _GZIP_WBITS
    )
    return write_records(
        pages_with_originals, folder, ".warc.gz", _INDEX_FIELDS, serialize, preamble
    )


def read_warc(index_rows: DataFrame, folder: str) -> DataFrame:
    """Read and parse the records for the given index rows. A payload digest mismatch fails the read.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. For revisit records, ``payload`` is null and
    ``refers_to`` is the id of the page whose response record contains it.
    """
    return read_records(
        index_rows,
        folder,
        _RECORD_FIELDS,
        lambda members: list(zip(*map(_parse_record, members))),
    )


def read_pages(index_rows: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the index rows, resolving revisits. Each payload is read once."""
    responses = read_index(index_rows.sparkSession, folder).filter(
        "record_type = 'response'"
    )
    matched_responses = responses.join(
        index_rows.select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    records = read_warc(matched_responses.dropDuplicates(["payload_digest"]), folder)
    bodies = records.select(
        "payload_digest", col("payload").cast("string").alias("html")
    )
    requested_pages = index_rows.select("page_id", "url", "payload_digest")
    return join_lookup_salted(
        requested_pages, bodies, ["payload_digest"], "page_id"
    ).drop("payload_digest")


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(
        lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _build_warcinfo_record(folder: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(folder, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: balancete\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: bytes,
    original: dict | None,
    date: str,
) -> tuple[bytes, str, str]:
    """Return a page's serialized record, record type and payload digest. Revisits have HTTP headers but no body."""
    is_revisit = original is not None and original["page_id"] != page_id
    digest = base64.b32encode(sha1).decode()
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return (
        _serialize_record(
            headers, http_headers if is_revisit else http_headers + payload
        ),
        headers["WARC-Type"],
        digest,
    )


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body. The start line is skipped."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    fields = (line.partition(":") for line in header_bytes.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" ") for name, _, value in fields}, body


def _parse_record(member: bytes) -> tuple:
    headers, body = _split_message(zlib.decompress(member, _GZIP_WBITS))
    http_headers, payload = _split_message(body[: int(headers["content-length"])])
    record_type = headers["warc-type"]
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if record_type == "revisit":
        payload = None
    elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(
            f"the payload of {headers['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    return (
        page_id,
        headers["warc-target-uri"],
        record_type,
        digest,
        int(http_headers["content-length"]),
        refers_to,
        payload,
    )
