"""Tests for reading and writing WARC archives, using synthetic pages and deliberately corrupted records."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from datetime import UTC, datetime

import pytest

from patronscope.llm import queries, warc_format
from patronscope.llm.warc import read_warc, resolve_revisits, write_warc
from patronscope.llm.warc_format import pack_record, read_records
from patronscope.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
CAPTURE_TIME = datetime(2024, 5, 1, 12, tzinfo=UTC)
VALID_RECORD = pack_record({"WARC-Type": "resource"}, b"sound")


def compute_expected_listing(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    response_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(row for row in payloads if row[0] is not None)
    }
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if page_id in (None, response_id_by_payload.get(payload))
            else ("revisit", response_id_by_payload[payload])
        )
        + (None,)
        for page_id, payload in payloads
    ]


def make_corrupted_record(old, new, **headers):
    return gzip.compress(
        gzip.decompress(pack_record(headers, b"some content")).replace(old, new)
    )


@pytest.mark.parametrize("step", [1, 7, 2**16])
def test_payloads_are_framed_by_length_for_any_read_size(monkeypatch, step):
    monkeypatch.setattr(warc_format, "STEP_BYTES", step)
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        VALID_RECORD,
        random.Random(0).randbytes(20_000),
        b"0" * 50_000,
    ]
    members = [pack_record({"WARC-Type": "resource"}, payload) for payload in payloads]
    archive = b"".join(members)
    records = list(read_records(io.BytesIO(archive)))
    assert [(record.payload, record.error) for record in records] == [
        (payload, None) for payload in payloads
    ]
    assert [archive[record.offset :][: record.length] for record in records] == members


def test_reads_third_party_record_with_folded_headers_and_hex_digest():
    block = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\nbody"
    header = (
        "WARC/1.0\r\nwarc-type: response\r\nNote: one\r\n two\r\nContent-Type: application/http\r\n"
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'body').hexdigest()}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    (record,) = read_records(
        io.BytesIO(gzip.compress(header.encode() + block + b"\r\n\r\n"))
    )
    assert (record.payload, record.headers["note"], record.error) == (
        b"body",
        "one two",
        None,
    )


@pytest.mark.parametrize(
    ("member", "complaint"),
    [
        (make_corrupted_record(b"some", b"SOME"), "warc-block-digest"),
        (
            make_corrupted_record(
                b"", b"", **{"WARC-Payload-Digest": "sha1:" + "A" * 32}
            ),
            "warc-payload-digest",
        ),
        (make_corrupted_record(b"Length: 12", b"Length: 11"), "does not end"),
        (make_corrupted_record(b"Length: 12", b"Length: 99"), "does not end"),
        (make_corrupted_record(b"Length: 12", b"Length: -1"), "no valid length"),
        (gzip.compress(b"plain text"), "not a WARC record"),
        (VALID_RECORD[:-6] + b"\0\0" + VALID_RECORD[-4:], "incorrect data check"),
        (b"junk \x1f\x8b\x08 between members", "incorrect header"),
    ],
    ids=range(8),
)
def test_reports_corrupted_record_and_continues_reading(member, complaint):
    first, corrupted, last = read_records(
        io.BytesIO(VALID_RECORD + member + VALID_RECORD)
    )
    assert (first.payload, corrupted.payload, last.payload) == (
        b"sound",
        None,
        b"sound",
    )
    assert complaint in corrupted.error and (corrupted.offset, corrupted.length) == (
        len(VALID_RECORD),
        len(member),
    )


def test_truncated_archive_reports_error_and_empty_archive_has_no_records():
    assert [
        record.error
        for record in read_records(io.BytesIO(VALID_RECORD + VALID_RECORD[:-3]))
    ] == [
        None,
        "The archive ends inside a record.",
    ]
    assert list(read_records(io.BytesIO())) == []


def test_verifies_large_record_with_bounded_memory():
    archive = io.BytesIO(pack_record({}, bytes(50_000_000)))
    tracemalloc.start()
    (record,) = read_records(archive, keep_payload=False)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (record.payload_bytes, record.error) == (
        50_000_000,
        None,
    ) and peak_bytes < 1_000_000


def test_sample_pages_round_trip(spark, sample_dir):
    pages = queries.read_table(spark, sample_dir, "pages").collect()
    assert_same_rows(
        queries.page_archive(spark, sample_dir), compute_expected_listing(pages)
    )


def test_handles_edge_case_pages_and_revisits_across_files(spark, tmp_path):
    pages = [
        (i - 3, f"http://example.com/{i}", html)
        for i, html in enumerate(EDGE_CASE_TEXTS * 3)
    ]
    pages += [
        (None, None, "one"),
        (None, "", "no id"),
        (90, "http://example.com/é \r\nWARC-Type: x", "p"),
        pages[-1],
    ]
    pages_df = with_conflicting_columns(create_small_df(spark, pages, PAGE_SCHEMA))
    pages_df.repartition(4).write.parquet(f"{tmp_path}/pages.parquet")
    output_dir = f"{tmp_path}/a 100% folder"
    assert_same_rows(
        queries.page_archive(spark, str(tmp_path), output_dir),
        compute_expected_listing(pages),
    )

    records_df = read_warc(spark, output_dir)
    assert {row.payload for row in records_df.collect()} == {
        None,
        *[(html or "").encode() for *_, html in pages],
    }
    assert (
        records_df.filter("page_id = 90").first().url
        == "http://example.com/%C3%A9%20%0D%0AWARC-Type:%20x"
    )
    unresolved_df = resolve_revisits(records_df.filter("record_type = 'revisit'"))
    assert rows(unresolved_df.select("error").distinct()) == [
        ("The revisited response is missing.",)
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_small_df(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGE_SCHEMA,
    )
    assert (
        write_warc(pages_df, f"{tmp_path}/warc", CAPTURE_TIME, min_revisit_bytes=3) == 4
    )
    revisits_df = read_warc(spark, f"{tmp_path}/warc").filter("record_type = 'revisit'")
    assert rows(revisits_df.select("page_id", "captured_at")) == [
        (3, "2024-05-01T12:00:00Z")
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, f"{tmp_path}/warc", CAPTURE_TIME)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_warc(
            create_small_df(spark, [], PAGE_SCHEMA), f"{tmp_path}/warc", CAPTURE_TIME
        )
        == 0
    )
    assert rows(resolve_revisits(read_warc(spark, f"{tmp_path}/warc"))) == []
