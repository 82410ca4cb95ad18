"""Write web pages to WARC archives and read them back. Each task processes one file at a time."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronscope.llm.warc_format import (
    Record,
    compute_warc_digest,
    pack_record,
    read_records,
)
from patronscope.llm.words import CHUNK_BYTES, rechunk_batches, map_texts
from patronscope.operators.groups import aggregate, with_group_values
from patronscope.runtime import broadcast_if_small, materialize
from patronscope.sources.files import exists, replacing, get_qualified_uri, write_marker

RECORD_SCHEMA = (
    "file string, offset bigint, length bigint, record_id string, record_type string, page_id bigint, url string, "
    "captured_at string, refers_to_record string, payload_bytes bigint, payload_digest string, payload binary, "
    "error string"
)

# WARC profile URI for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> int:
    """Write rows of ``page_id``, ``url`` and ``html`` to WARC files in a new ``folder`` and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is stored as a response
    record and the others as revisit records that reference it. A page without an ID is always a response.

    Null HTML becomes an empty payload, and a null URL or ID is omitted from the headers. Invalid URL characters are
    percent-encoded. Duplicate rows produce duplicate records, and empty input produces no archives. A retried task
    overwrites its entire file. Pages are never truncated, and other columns are ignored.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder!r} is not a new folder.")
    output_uri = get_qualified_uri(spark, folder)
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk in rechunk_batches(batches, "payload")
        )
        if first_row := next(rows, None):
            fs, root = FileSystem.from_uri(output_uri)
            fs.create_dir(root)
            with replacing(
                fs, f"{root}/part-{TaskContext.get().partitionId():05d}.warc.gz"
            ) as stream:
                for count, row in enumerate(chain([first_row], rows), 1):
                    stream.write(_build_gzip_member(warc_date, **row))
            yield pa.record_batch({"records": [count]})

    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    # WARC headers use SHA-1, but it is not collision-resistant enough to be the deduplication key.
    hashed = payloads.selectExpr("*", "unhex(sha2(payload, 256)) AS content_key")
    eligible = hashed.where(f"length(payload) >= {min_revisit_bytes}")
    groups = aggregate(
        eligible, ["content_key"], original_id="max(page_id)", first_id="min(page_id)"
    )
    with_original_ids = with_group_values(
        hashed,
        groups.where("first_id < original_id").drop("first_id"),
        ["content_key"],
        "left",
    )
    partition_counts = map_texts(
        with_original_ids.drop("content_key"), write_partition, "records bigint"
    )
    count = partition_counts.selectExpr("coalesce(sum(records), 0)").first()[0]
    write_marker(spark, f"{folder}/_SUCCESS")
    return count


def read_warc(spark: SparkSession, folder: str, keep_payload: bool = True) -> DataFrame:
    """Read every ``.warc.gz`` file under ``folder`` into one row per record, with schema ``RECORD_SCHEMA``.

    Files are streamed, so they can be any size. Lengths, gzip checksums, block digests and payload digests are
    validated. An invalid record has an ``error`` and no payload, and reading continues with the next record. A revisit
    has a digest but no payload of its own; see :func:`resolve_revisits`. An empty file yields no records.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            fs, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", file))
            with fs.open_input_file(path) as stream:
                for record in read_records(stream, keep_payload):
                    rows.append(_record_to_row(file, record))
                    buffered_bytes += record.length + len(record.payload or b"")
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.selectExpr("_metadata.file_path AS file").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its referenced response, adding its ``payload_bytes`` and its page ID as ``refers_to``.

    A revisit gets an ``error`` if no valid response matches both the referenced record ID and the digest.
    """
    records = materialize(records, columnar=True)
    join_keys = ["refers_to_record", "payload_digest"]
    revisit_keys = broadcast_if_small(
        records.where("record_type = 'revisit'").select(*join_keys).distinct()
    )
    responses = records.where("record_type = 'response' AND error IS NULL").selectExpr(
        "record_id AS refers_to_record", "payload_digest", "page_id", "payload_bytes"
    )
    originals = aggregate(
        responses.join(revisit_keys, join_keys),
        join_keys,
        refers_to="max(page_id)",
        full_bytes="max(payload_bytes)",
    )
    missing_response_expr = "if(record_type = 'revisit' AND full_bytes IS NULL, 'The revisited response is missing.', NULL)"
    overrides = {
        "payload_bytes": "coalesce(payload_bytes, full_bytes)",
        "error": f"coalesce(error, {missing_response_expr})",
    }
    columns = [f"{overrides.get(name, name)} AS {name}" for name in records.columns]
    return with_group_values(records, originals, join_keys, "left").selectExpr(
        *columns, "refers_to"
    )


def _build_gzip_member(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
) -> bytes:
    digest = compute_warc_digest(payload)
    is_revisit = None not in (page_id, original_id) and page_id != original_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(warc_date, page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url and quote(url, _URL_PUNCTUATION),
        "WARC-Page-ID": page_id,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(warc_date, original_id, digest) if is_revisit else None
        ),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return pack_record(
        headers, http_headers.encode() + (b"" if is_revisit else payload)
    )


def _make_record_id(warc_date: str, page_id: int | None, digest: str) -> str:
    """Build a deterministic record ID, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{warc_date} {page_id} {digest}').urn}>"


def _record_to_row(file: str, record: Record) -> dict[str, object]:
    page_id = record.headers.get("warc-page-id", "")
    return vars(record) | {
        "file": file,
        "record_id": record.headers.get("warc-record-id"),
        "record_type": record.headers.get("warc-type"),
        "page_id": (
            int(page_id)
            if re.fullmatch(r"-?\d{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
            else None
        ),
        "url": record.headers.get("warc-target-uri"),
        "captured_at": record.headers.get("warc-date"),
        "refers_to_record": record.headers.get("warc-refers-to"),
    }
