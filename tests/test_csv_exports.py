"""Tests for reading CSV exports by header name. All files are synthetic, and some are intentionally malformed."""

from datetime import datetime

import pytest

from patronscope.functions.dates import (
    DEFAULT_DATE_FORMAT,
    DateFormatError,
    parse_invoice_time,
)
from patronscope.operators.scoring import RepeatedEdgesError
from patronscope.plans.loading import score_exports
from patronscope.runtime import create_small_df
from patronscope.sources import text_lines
from patronscope.sources.csv_exports import read_export_folder
from patronscope.sources.csv_files import read_csv_folder
from tests.awkward_tables import MALFORMED_RECORDS, VALID_RECORDS, make_csv_bytes
from tests.support import assert_same_rows, rows

DATE_FORMATS = (DEFAULT_DATE_FORMAT, "yyyy-MM-dd HH:mm:ss", "M/d/yyyy", "d.M.yyyy")


def score_records(spark, base_dir, records):
    """Write the records as one CSV export and score it into ``out``, including a count of web purchases."""
    header = "CustomerID,InvoiceNo,Quantity,UnitPrice,InvoiceDate,Channel"
    (base_dir / "in").mkdir()
    (base_dir / "in" / "shop.csv").write_text("\n".join([header, *records]))
    return score_exports(
        spark,
        f"{base_dir}/in",
        f"{base_dir}/out",
        DATE_FORMATS,
        {"web_purchases": ("Channel", "web")},
    )


def test_parses_only_dates_matching_given_formats_exactly(spark):
    expected = {
        "2024-03-10 02:30:59": datetime(2024, 3, 10, 2, 30, 59),
        "3/4/2024": datetime(2024, 3, 4),
        "3.4.2024": datetime(2024, 4, 3),
    } | dict.fromkeys(
        [
            "2024-3-10 02:30:00",
            "2024-03-10 02:30",
            "2024-03-10 02:30:60",
            "2/30/2024",
            "3x4x2024",
        ]
    )
    input_df = create_small_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(
            input_df.selectExpr(
                "text", parse_invoice_time("text", DATE_FORMATS)
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "date_format", ["yy-MM-dd", "MM/yyyy", "yyyy-MM-dd-dd", "yyyy'MM'dd"]
)
def test_unsupported_date_format_raises(date_format):
    with pytest.raises(DateFormatError):
        parse_invoice_time("text", [date_format])


def test_export_reader_matches_csv_reader_on_standard_header(spark, tmp_path):
    (tmp_path / "all.csv").write_bytes(
        make_csv_bytes([*VALID_RECORDS, *MALFORMED_RECORDS])
    )
    assert_same_rows(
        read_export_folder(spark, str(tmp_path)), read_csv_folder(spark, str(tmp_path))
    )


@pytest.mark.parametrize("whole_file_bytes", [10, 10_000], ids=["split", "whole"])
def test_resolves_column_positions_once_per_file(
    spark, tmp_path, monkeypatch, capsys, whole_file_bytes
):
    monkeypatch.setattr(text_lines, "WHOLE_FILE_BYTES", whole_file_bytes)
    header = "InvoiceNo,Quantity,InvoiceDate,UnitPrice,CustomerID"
    notes = {
        '""': None,
        '""""': '"',
        '"a"",""b"': 'a","b',
        '""","""""': '",""',
        '","': ",",
        "plain": "plain",
    }
    records = [f'"{i}",1,,"",1,{note}' for i, note in enumerate(notes)]
    (tmp_path / "notes.csv").write_text("\n".join([f"{header},Note", *records]))
    (tmp_path / "no records.csv").write_text(f"{header},Unused\n\n")
    parsed_df = read_export_folder(spark, str(tmp_path), keep_further_columns=True)
    assert rows(parsed_df.select("invoice_no", "Note")) == [
        (str(i), note) for i, note in enumerate(notes.values())
    ]
    assert "Unused" not in parsed_df.columns

    parsed_df.explain()
    lookup_nodes = [
        node
        for node in capsys.readouterr().out.splitlines()
        if "array_position" in node
    ]
    assert lookup_nodes and not any("fields#" in node for node in lookup_nodes)


@pytest.mark.parametrize("ending", ["", "\n", "\r\n"])
def test_reads_large_files_with_leading_header_without_sorting(
    spark, tmp_path, monkeypatch, setting, ending
):
    header = "InvoiceNo,Quantity,InvoiceDate,UnitPrice,CustomerID"
    lines = ["", header, *[f"{i},1,,2.5,7" for i in range(40)], header, "last,1,,2.5,7"]
    (tmp_path / "a + 100%.csv").write_bytes(("\r\n".join(lines) + ending).encode())
    whole_file_rows = rows(read_export_folder(spark, str(tmp_path)))

    monkeypatch.setattr(text_lines, "WHOLE_FILE_BYTES", 10)
    monkeypatch.setattr(
        text_lines, "_sorted_ends", lambda *_: pytest.fail("The lines were sorted.")
    )
    setting("spark.sql.files.maxPartitionBytes", "200")
    assert (
        len(whole_file_rows) == 42
        and rows(read_export_folder(spark, str(tmp_path))) == whole_file_rows
    )


@pytest.mark.parametrize("whole_file_bytes", [10, 10_000], ids=["split", "whole"])
def test_merges_and_scores_exports_with_different_schemas(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(text_lines, "WHOLE_FILE_BYTES", whole_file_bytes)
    files = {
        "till.csv": "Country,CustomerID,UnitPrice,InvoiceDate,Quantity,InvoiceNo\n"
        "Côte,1,2.5,1/1/2024 9:00,2,A\n,1,1,soon,1,B",
        "web.csv": 'Channel,"CustomerID",InvoiceDate,InvoiceNo,UnitPrice,Quantity,line\r\n'
        'web,1,2024-01-02 09:00:30,C,1,1,"a, b"\r\nphone,2,1/5/2024,D,9,1,\r\nweb,2,1/5/2024,D,9,many,\r\n',
        "prices.csv": "InvoiceNo,UnitPrice\nA,1",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode(text_lines.ENCODING))
    scores_df = score_exports(
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        DATE_FORMATS,
        {"web_purchases": ("Channel", "web")},
    )
    assert rows(scores_df) == [
        ("1", 2, 1, datetime(2024, 1, 2, 9, 0, 30), 3, 2, 6.0, 1, 5, 1, "151", 7),
        ("2", 1, 0, datetime(2024, 1, 5), 1, 1, 9.0, 5, 1, 5, "515", 11),
    ]
    lines_df = spark.read.parquet(f"{tmp_path}/out/lines")
    assert rows(
        lines_df.select("invoice_no", "country", "Channel", "line_", "outcome")
    ) == [
        (None, None, None, None, "bad_header"),
        (None, None, None, None, "bad_record"),
        ("A", "Côte", None, None, "loaded"),
        ("B", None, None, None, "loaded"),
        ("C", None, "web", "a, b", "loaded"),
        ("D", None, "phone", None, "loaded"),
    ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/out/unreadable_dates").select("invoice_date")
    ) == [("soon",)]


def test_summary_and_scores_share_one_scan_of_stored_lines(
    spark, tmp_path, task_metrics
):
    num_lines, num_customers = 1000, 20
    ids = [i % num_customers + 1 for i in range(num_lines)]
    score_records(spark, tmp_path, [f"{i},A,1,{i},1/{i}/2024,web" for i in ids])
    # The small CSV file counts as one input record. Customers are read twice: once for quintiles and once for scoring.
    assert (
        num_lines
        <= sum(task["Input Metrics"]["Records Read"] for task in task_metrics())
        < num_lines + 3 * num_customers
    )


@pytest.mark.parametrize(
    ("last_buyer", "last_returner", "distinct_ids"),
    [("2", "2", 6), ("2.5", "2", 7), ("2", "2.5", 7), ("2", "9" * 400, 7)],
    ids=["whole", "fraction buys", "fraction returns", "infinite"],
)
def test_rejected_lines_are_counted_in_summary_but_not_scored(
    spark, tmp_path, last_buyer, last_returner, distinct_ids
):
    purchases = [
        "1,A,2,1.5,1/1/2024,web",
        "1,A,2,1.5,1/1/2024,web",
        "1,,1,,1/2/2024,",
        "2,B,1,4,1/5/2024,phone",
    ]
    rejected = [
        "1,C,-1,50,2/1/2024,web",
        "1,,0,50,2/1/2024,web",
        "2,D,1,50,soon,web",
        ",E,1,50,2/1/2024,web",
        ",,,,,",
    ]
    non_buyers = [
        "3,F,-1,50,2/1/2024,web",
        "4,G,1,50,,web",
        "5,H,,50,2/1/2024,web",
        "0,,,,,",
        "-0.0,,,,,",
    ]
    last_records = [
        f"{last_buyer},B,1,5,1/5/2024,web",
        f"{last_returner},I,-1,5,1/6/2024,web",
    ]
    assert rows(
        score_records(
            spark, tmp_path, [*purchases, *rejected, *non_buyers, *last_records]
        )
    ) == [
        ("1", 3, 2, datetime(2024, 1, 2), 4, 1, 6.0, 1, 1, 1, "111", 3),
        ("2", 2, 1, datetime(2024, 1, 5), 1, 1, 9.0, 5, 5, 5, "555", 15),
    ]
    summary = rows(spark.read.parquet(f"{tmp_path}/out/data_summary"))
    assert summary == [
        (16, 2, 3, distinct_ids, datetime(2024, 1, 1), datetime(2024, 2, 1))
    ]


@pytest.mark.parametrize(
    "records", [[], ["1,A,-1,1,1/1/2024,web"]], ids=["no records", "one return"]
)
def test_exports_without_purchases_produce_summary_but_no_scores(
    spark, tmp_path, records
):
    assert score_records(spark, tmp_path, records).isEmpty()
    assert spark.read.parquet(
        f"{tmp_path}/out/data_summary"
    ).first().unique_customers == len(records)


def test_writes_summary_even_if_scoring_fails(spark, tmp_path):
    with pytest.raises(RepeatedEdgesError):
        score_records(spark, tmp_path, ["1,A,1,1,1/1/2024,web", "2,B,1,1,1/1/2024,web"])
    assert (
        spark.read.parquet(f"{tmp_path}/out/data_summary").first().unique_customers == 2
    )


def test_writes_raw_lines_without_buffering(untuned, tmp_path, task_metrics):
    records = [
        "1,A,1,1,1/1/2024,web",
        "broken",
        "1,A,1,1,,web",
        ",,,,,",
        "2,,1,2,1/5/2024,",
    ] * 7
    score_records(untuned, tmp_path, records)
    (write_task,) = [
        task
        for task in task_metrics()
        if task["Output Metrics"]["Records Written"] == len(records)
    ]
    assert write_task["Peak Execution Memory"] == 0
    counts_df = (
        untuned.read.parquet(f"{tmp_path}/out/lines")
        .groupBy("outcome", "date_check")
        .count()
    )
    assert rows(counts_df) == [
        ("bad_record", "passed", 7),
        ("loaded", "failed", 7),
        ("loaded", "passed", 21),
    ]
