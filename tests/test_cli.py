"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from patronscope import cli
from patronscope.queries import ingest_sql, streams_sql
from patronscope.queries.catalogue import get_all_queries
from patronscope.sources.exports import read_exports
from patronscope.streaming.alerts import AlertStream
from tests.awkward_tables import make_csv_bytes
from tests.support import assert_matches_sql, rows


@pytest.fixture
def shop(tmp_path):
    """Write a CSV of transactions for 40 synthetic customers and return its ``--source`` argument."""
    records = [
        f"I{i},S1,Cup,1,{i % 12 + 1}/{i % 28 + 1}/2024 9:00,{i}.5,{i % 40},North"
        for i in range(90)
    ]
    (tmp_path / "shop.csv").write_bytes(make_csv_bytes(records))
    return f"--source=csv:{tmp_path}/shop.csv"


def test_train_monitor_and_retrain_from_csv(spark, shop, tmp_path, capsys):
    common_args = [shop, f"--output={tmp_path}/out", "--clusters=3"]
    strict_args = ["--threshold=ari_warning=1.5", "--fail-on=WARNING"]
    assert cli.main(["train", *common_args, "--run-date=2025-01-01"]) == 0
    assert (
        cli.main(["monitor", *common_args, "--run-date=2025-01-06", *strict_args])
        == cli.EXIT_UNSTABLE
    )
    assert cli.main(["retrain", *common_args, "--run-date=2025-01-06"]) == 0
    assert (
        capsys.readouterr().out
        == "WARNING\nThe model of 2025-01-01 holds; label agreement was 1.0.\n"
    )


def test_train_output_is_unchanged_by_iso_dates_and_reordered_columns(
    spark, shop, tmp_path
):
    records = [
        f"{i % 40},2024-{i % 12 + 1:02}-{i % 28 + 1:02}T09:00,{i}.5,1,I{i}\n"
        for i in range(90)
    ]
    (tmp_path / "iso.csv").write_text(
        "CustomerID,InvoiceDate,UnitPrice,Quantity,InvoiceNo\n" + "".join(records)
    )
    iso_args = [
        f"--source=exports:{tmp_path}/iso.csv",
        "--date-formats",
        "yyyy-MM-ddTHH:mm",
    ]
    for name, source_args in (("usual", [shop]), ("iso", iso_args)):
        assert (
            cli.main(
                [
                    "train",
                    f"--output={tmp_path}/{name}",
                    "--run-date=2025-01-01",
                    *source_args,
                ]
            )
            == 0
        )
    baseline, reordered = (
        rows(read_exports(spark, f"{tmp_path}/{name}/exports"))
        for name in ("usual", "iso")
    )
    assert baseline == reordered and len(baseline) == 40


def test_monitor_reuses_feature_of_single_feature_model(spark, shop, tmp_path, capsys):
    common_args = [shop, f"--output={tmp_path}/out", "--clusters=3"]
    assert (
        cli.main(
            ["train", *common_args, "--run-date=2025-01-01", "--features", "monetary"]
        )
        == 0
    )
    assert cli.main(["monitor", *common_args, "--run-date=2025-01-06"]) == 0
    assert capsys.readouterr().out == "STABLE\n"


def test_replay_prints_status_for_each_monday(spark, shop, tmp_path, capsys):
    assert (
        cli.main(
            [
                "replay",
                shop,
                f"--output={tmp_path}/out",
                "--first=2024-06-20",
                "--last=2024-07-08",
            ]
        )
        == 0
    )
    first_line, second_line = capsys.readouterr().out.splitlines()
    assert first_line == "2024-07-01 STABLE" and second_line.startswith("2024-07-08")


def test_profile_prints_one_row_per_cluster(spark, shop, capsys):
    assert (
        cli.main(["profile", shop, "--clusters=2", "--reference-time=2025-01-01T12:00"])
        == 0
    )
    assert [
        row[:2] for row in capsys.readouterr().out.splitlines() if row.startswith("|")
    ] == ["|c", "|0", "|1"]


def test_query_saves_result(spark, sample_dir, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "cleaning_counts",
                f"--data-dir={sample_dir}",
                f"--save-as={tmp_path}/counts",
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/counts"), sample_dir, ingest_sql.CLEANING_COUNTS
    )


def test_stream_processes_available_data_and_stops(spark, sample_dir, tmp_path):
    assert (
        cli.main(
            [
                "stream",
                "alerts",
                f"--input={sample_dir}/check_results.parquet",
                f"--output={tmp_path}",
            ]
        )
        == 0
    )
    assert_matches_sql(
        AlertStream(spark, str(tmp_path)).read(), sample_dir, streams_sql.OPEN_ALERTS
    )


def test_lists_all_queries_with_descriptions(capsys):
    assert cli.main(["queries"]) == 0
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_all_queries())


def test_missing_input_prints_error_without_traceback(spark, tmp_path, capsys):
    assert (
        cli.main(["profile", f"--source=csv:{tmp_path}/nowhere"]) == cli.EXIT_BAD_INPUT
    )
    assert "No input at" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["profile", "--source=web:shop"], "Unknown source kind"),
        (["train", "--clusters=1"], "at least 2"),
        (["monitor", "--threshold=colour=1"], "Unknown threshold"),
        (["stream", "labels", "--input=in", "--output=out"], "needs --model"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, message, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert message in capsys.readouterr().err


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in get_all_queries() if f"| `{name}` |" not in docs] == []
